"""Inventory analytics for multi-branch retail on Apache Spark.

The package turns raw ERP extracts (stock snapshots, quants, locations,
purchase lines, pickings, transfers, stock moves, open orders and invoices)
into a per product and branch stock report and a set of related analyses.
Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst plans the whole report as one query.

Subpackages:

* ``sources``   declared schemas, typed readers and the loading jobs
* ``functions`` small column expressions shared by the operators
* ``operators`` the building blocks: stock, demand, recency, metrics, quality
* ``plans``     the report and its derived analyses, as runnable jobs
* ``streaming`` incremental versions of the invoice and movement jobs
"""

from shelfwise.rules import Rules

__all__ = ["Rules"]

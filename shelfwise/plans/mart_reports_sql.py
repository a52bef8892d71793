"""DuckDB statements for the analyses over the stored report, which they read
as the view ``report``; ``{as_of}`` is filled in by ``report_sql.with_as_of``."""

from shelfwise.plans.report_sql import LAST_SALE_DATE_SQL

_ROWS = "report r"

SLOW_MOVERS_SQL = f"""
SELECT branch_code, product_code, product_name, product_category, physical_stock_quantity,
       average_sale_60day_quantity, last_sale_order_date
FROM {_ROWS}
WHERE physical_stock_quantity > 0 AND sale_condition = 'no sales'"""

DEAD_STOCK_SQL = f"""
SELECT branch_code, product_code, physical_stock_quantity, last_sale_order_date,
       CAST(date_diff('day', CAST(last_sale_order_date AS DATE), {{as_of}}) AS INTEGER) AS days_since_last_sale
FROM {_ROWS}
WHERE physical_stock_quantity > 0
  AND (last_sale_order_date IS NULL OR last_sale_order_date < CAST({{as_of}} - 180 AS TIMESTAMP))"""

OVERSTOCK_SQL = f"""
SELECT branch_code, product_code, physical_stock_quantity, average_sale_60day_quantity, day_of_inventory,
       physical_stock_quantity - 180.0::DOUBLE * average_sale_60day_quantity AS excess_quantity
FROM {_ROWS}
WHERE day_of_inventory IS NOT NULL AND day_of_inventory > 180"""

STOCKOUT_RISK_SQL = f"""
SELECT * FROM (
  SELECT branch_code, product_code,
         sale_stock_quantity + in_transit_quantity + purhase_order_quantity AS supply,
         average_sale_30day_quantity,
         (sale_stock_quantity + in_transit_quantity + purhase_order_quantity) / average_sale_30day_quantity
             AS cover_days
  FROM {_ROWS}
  WHERE average_sale_30day_quantity > 0) s
WHERE cover_days < 14"""

REORDER_QUANTITY_SQL = f"""
SELECT branch_code, product_code, average_sale_60day_quantity,
       greatest(0.0::DOUBLE, 30.0::DOUBLE * average_sale_60day_quantity - sale_stock_quantity
                - in_transit_quantity - purhase_order_quantity) AS suggested_quantity
FROM {_ROWS}
WHERE average_sale_60day_quantity > 0"""

BRANCH_STOCK_SUMMARY_SQL = f"""
SELECT branch_code, CAST(COUNT(*) AS BIGINT) AS report_rows,
       CAST(SUM(CAST(physical_stock_quantity AS DECIMAL(38,4))) AS DOUBLE) AS physical, CAST(SUM(CAST(sale_stock_quantity AS DECIMAL(38,4))) AS DOUBLE) AS sellable,
       CAST(SUM(CAST(staging_quantity AS DECIMAL(38,4))) AS DOUBLE) AS staging, CAST(SUM(CAST(in_transit_quantity AS DECIMAL(38,4))) AS DOUBLE) AS in_transit,
       CAST(SUM(CAST(purhase_order_quantity AS DECIMAL(38,4))) AS DOUBLE) AS on_order,
       CAST(COUNT(*) FILTER (WHERE sale_condition = 'no sales') AS BIGINT) AS no_sales_rows
FROM {_ROWS}
GROUP BY branch_code"""

CATEGORY_STOCK_SUMMARY_SQL = f"""
SELECT 'sub_category' AS level, product_category, product_sub_category, CAST(COUNT(*) AS BIGINT) AS report_rows,
       CAST(SUM(CAST(physical_stock_quantity AS DECIMAL(38,4))) AS DOUBLE) AS physical, CAST(SUM(CAST(average_sale_60day_quantity AS DECIMAL(38,12))) AS DOUBLE) AS rate_60
FROM {_ROWS} GROUP BY product_category, product_sub_category
UNION ALL
SELECT 'category', product_category, NULL, CAST(COUNT(*) AS BIGINT),
       CAST(SUM(CAST(physical_stock_quantity AS DECIMAL(38,4))) AS DOUBLE),
       CAST(SUM(CAST(average_sale_60day_quantity AS DECIMAL(38,12))) AS DOUBLE)
FROM {_ROWS} GROUP BY product_category
UNION ALL
SELECT 'all', NULL, NULL, CAST(COUNT(*) AS BIGINT), CAST(SUM(CAST(physical_stock_quantity AS DECIMAL(38,4))) AS DOUBLE),
       CAST(SUM(CAST(average_sale_60day_quantity AS DECIMAL(38,12))) AS DOUBLE)
FROM {_ROWS}"""

DUPLICATE_REPORT_KEYS_SQL = f"""
SELECT product_code, branch_code, CAST(COUNT(*) AS BIGINT) AS report_rows
FROM {_ROWS}
GROUP BY product_code, branch_code
HAVING COUNT(*) > 1"""

_CATEGORIES = """categories AS (
  SELECT default_code AS product_code, MIN(product_category) AS product_category
  FROM product_master GROUP BY default_code HAVING MIN(product_category) IS NOT NULL)"""

INVENTORY_TURNOVER_SQL = f"""
WITH {_CATEGORIES},
by_key AS (
  SELECT product_code, branch_code, SUM(physical) AS physical, SUM(sold) AS sold FROM (
    SELECT product AS product_code, branch AS branch_code, physical, 0 AS sold FROM stock_snapshots
    UNION ALL
    SELECT product_code, branch_code, 0, quantity_invoiced FROM invoices
    WHERE invoice_date >= {{as_of}} - 90 AND invoice_date < {{as_of}}) s
  WHERE product_code LIKE 'P%' GROUP BY product_code, branch_code)
SELECT branch_code, product_category, products, physical, sales_90,
       CASE WHEN physical > 0 THEN sales_90 / physical END AS turnover_90,
       CASE WHEN sales_90 > 0 THEN physical / (sales_90 / 90.0::DOUBLE) END AS days_of_stock
FROM (SELECT branch_code, product_category, COUNT(*) AS products,
             COALESCE(CAST(SUM(physical) AS DOUBLE), 0) AS physical, COALESCE(CAST(SUM(sold) AS DOUBLE), 0) AS sales_90
      FROM by_key JOIN categories USING (product_code) GROUP BY branch_code, product_category) t"""

STOCK_VALUATION_SQL = f"""
WITH {_CATEGORIES},
last_sales AS ({LAST_SALE_DATE_SQL}),
stock AS (
  SELECT product AS product_code, branch AS branch_code, SUM(physical) AS physical
  FROM stock_snapshots WHERE product LIKE 'P%' GROUP BY product, branch),
costs AS (
  SELECT product_code, price_unit AS unit_cost FROM (
    SELECT p.default_code AS product_code, l.price_unit,
           row_number() OVER (PARTITION BY p.default_code ORDER BY l.date_order DESC, l.id DESC) AS rn
    FROM purchase_lines l JOIN erp_products p ON p.system = 'A' AND p.id = l.product_id
    WHERE l.order_state IN ('purchase', 'done') AND l.date_order IS NOT NULL AND l.price_unit IS NOT NULL) c
  WHERE rn = 1),
valued AS (
  SELECT s.branch_code, g.product_category, s.physical > 0 AS stocked, c.unit_cost,
         CAST(s.physical AS DECIMAL(18,4)) * c.unit_cost AS value,
         (d.last_so_date IS NULL OR d.last_so_date < CAST({{as_of}} - 180 AS TIMESTAMP)) AS dead
  FROM stock s JOIN categories g ON g.product_code = s.product_code
  LEFT JOIN last_sales d ON d.product_code = s.product_code AND d.branch_code = s.branch_code
  LEFT JOIN costs c ON c.product_code = s.product_code)
SELECT branch_code, product_category, products, stocked_products, unvalued_products, stock_value, dead_stock_value,
       CASE WHEN stock_value <> 0 THEN dead_stock_value / stock_value END AS dead_stock_share
FROM (SELECT branch_code, product_category, CAST(COUNT(*) AS BIGINT) AS products,
             CAST(COUNT(*) FILTER (WHERE stocked) AS BIGINT) AS stocked_products,
             CAST(COUNT(*) FILTER (WHERE stocked AND unit_cost IS NULL) AS BIGINT) AS unvalued_products,
             COALESCE(CAST(ROUND(SUM(CASE WHEN stocked THEN value END), 4) AS DOUBLE), 0) AS stock_value,
             COALESCE(CAST(ROUND(SUM(CASE WHEN stocked AND dead THEN value END), 4) AS DOUBLE), 0)
                 AS dead_stock_value
      FROM valued GROUP BY branch_code, product_category) t"""

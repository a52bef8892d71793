"""Registry of the runnable jobs by name, for the command line."""

from __future__ import annotations

from shelfwise.plans import analysis_jobs, mart_reports, planning_jobs, publish, report_jobs
from shelfwise.sources import load
from shelfwise.streaming import jobs as streaming


def _public(module) -> dict:
    names = [n for n in dir(module) if not n.startswith("_")]
    return {n: getattr(module, n) for n in names if callable(getattr(module, n)) and getattr(module, n).__module__ == module.__name__}


def registry() -> dict:
    jobs = {}
    for module in (report_jobs, mart_reports, analysis_jobs, planning_jobs, publish, load, streaming):
        for name, fn in _public(module).items():
            params = fn.__code__.co_varnames[: fn.__code__.co_argcount]
            if params[:2] == ("spark", "source_dir"):
                jobs[name] = fn
    for helper in ("build_inventory_mart", "merge_invoice_lines", "read_current_lines", "read_ingested"):
        jobs.pop(helper, None)
    return jobs

"""The jobs and reports, one module per data domain.

Each report is available two ways: as a function of DataFrames (the logic)
and as a function of ``(spark, tables_dir)`` that reads the Parquet tables
in ``tables_dir`` and returns the result.  Where a report has a DuckDB
statement of the same result, it lives in ``plans/sql/<function name>.sql``.
"""

from __future__ import annotations

import importlib
import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
MODULES = ["passengers", "postal", "docks", "contacts", "iris", "staffing", "basics",
           "pipelines"]


def reference_sql(name: str) -> str:
    """The DuckDB statement for the report function ``name``."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as handle:
        return handle.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def find_report(name: str):
    """The ``(spark, tables_dir)`` function called ``name`` in any plans module."""
    for module_name in MODULES:
        try:
            module = importlib.import_module(f"landfall.plans.{module_name}")
        except ModuleNotFoundError:
            continue
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)

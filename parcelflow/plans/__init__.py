"""Named queries and end-to-end jobs.

Every query is a function ``(spark, data_dir, ...) -> DataFrame`` that reads
the operational tables under ``data_dir`` and returns a lazy DataFrame;
optional keyword parameters carry the business rules and report dates.
Where a query has a reference SQL statement for DuckDB it sits beside the
code as ``<query>.sql`` and :func:`reference_sql` returns it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB reference SQL of query ``name`` (tables registered as views under their names)."""
    return resources.files("parcelflow.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    folder = resources.files("parcelflow.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))

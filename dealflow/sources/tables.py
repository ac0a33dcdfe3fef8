"""Reading the stored tables of a deal-report warehouse.

A warehouse root holds one Parquet table per name (``deal_reports``,
``report_changes``, ``source_files``, ``saved_searches``, ``exchange_rates``). Reads are lazy, so
Catalyst prunes columns and pushes filters into the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REPORTS = "deal_reports"
CHANGES = "report_changes"
LANDED_FILES = "source_files"
SAVED_SEARCHES = "saved_searches"
EXCHANGE_RATES = "exchange_rates"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, tasks: int | None = None) -> DataFrame:
    """The Parquet table ``name`` under ``root``. ``tasks`` deals its rows out
    to so many tasks, at the price of a shuffle, for a table stored in too few
    row groups; by default each task reads its own split."""
    df = spark.read.parquet(table_path(root, name))
    return df if tasks is None else df.repartition(tasks)

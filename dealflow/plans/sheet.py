"""Named jobs that maintain the current sheet and the report snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealflow.operators import changes as chg
from dealflow.plans.common import raw_reports, reports
from dealflow.session import ensure_checkpoint_dir, work_folder
from dealflow.sources import sinks
from dealflow.sources.tables import CHANGES, read_table


def latest_report_versions(spark: SparkSession, root: str) -> DataFrame:
    """One current row per sheet ID."""
    return chg.latest_report_versions(raw_reports(spark, root))


def merge_changes(spark: SparkSession, sheet: DataFrame, changes: DataFrame, out: str) -> DataFrame:
    """Write the merged current sheet to ``out``/current and the changes of
    unknown kind to ``out``/quarantine (neither may exist yet); returns the
    written sheet."""
    chg.quarantined_changes(changes).write.mode("errorifexists").parquet(f"{out}/quarantine")
    chg.apply_report_changes(sheet, changes).write.mode("errorifexists").parquet(f"{out}/current")
    return spark.read.parquet(f"{out}/current")


def apply_report_changes(spark: SparkSession, root: str) -> DataFrame:
    """The change feed merged into the current sheet (upserts and deletes)."""
    changes = read_table(spark, root, CHANGES)
    return merge_changes(spark, raw_reports(spark, root), changes, work_folder(spark, "current-sheet"))


def report_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every report, to show the sheet as it stood at any time.
    Changes of unknown kind are written beside it."""
    changes, out = read_table(spark, root, CHANGES), work_folder(spark, "report-history")
    chg.quarantined_changes(changes).write.parquet(f"{out}/quarantine")
    chg.report_history(raw_reports(spark, root), changes).write.parquet(f"{out}/versions")
    return spark.read.parquet(f"{out}/versions")


def refresh_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the session's month-partitioned snapshot of cleaned reports in
    full and read it back."""
    return sinks.refresh_snapshot(reports(spark, root), f"{ensure_checkpoint_dir(spark)}/report-snapshot")

"""Named streaming jobs: each runs its stream over everything available in the
tables, in a fresh work folder, and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealflow.session import work_folder
from dealflow.sources.tables import CHANGES, REPORTS, read_table
from dealflow.sources.versions import last_batch
from dealflow.streaming import counts, jobs


def stream_reports_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Sheet rows streamed into the cleaned, month-partitioned snapshot."""
    out = work_folder(spark, "stream-snapshot")
    jobs.snapshot_stream(jobs.table_stream(spark, root, REPORTS), f"{out}/snapshot", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/snapshot")


def stream_report_changes(spark: SparkSession, root: str) -> DataFrame:
    """The change feed streamed into the current-sheet table."""
    out = work_folder(spark, "stream-changes")
    jobs.changes_stream(spark, read_table(spark, root, REPORTS), jobs.table_stream(spark, root, CHANGES),
                        f"{out}/sheet", f"{out}/checkpoint")
    return jobs.current_sheet(spark, f"{out}/sheet")


def stream_monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Deals per month kept up to date while sheet rows stream in."""
    out = work_folder(spark, "stream-monthly")
    jobs.monthly_volume_stream(jobs.table_stream(spark, root, REPORTS), f"{out}/result", f"{out}/checkpoint")
    return last_batch(spark, f"{out}/result")


def stream_top_organizations(spark: SparkSession, root: str) -> DataFrame:
    """The ten most active lead organisations kept up to date while sheet rows
    stream in."""
    out = work_folder(spark, "stream-top")
    jobs.top_organizations_stream(jobs.table_stream(spark, root, REPORTS), f"{out}/result", f"{out}/checkpoint")
    return last_batch(spark, f"{out}/result")


def deal_counts_from_changes(spark: SparkSession, root: str) -> DataFrame:
    """Counts of deals for all charts, kept current while the change feed
    streams in."""
    out = work_folder(spark, "stream-counts")
    counts.deal_counts_stream(spark, read_table(spark, root, REPORTS), jobs.table_stream(spark, root, CHANGES),
                              f"{out}/counts", f"{out}/checkpoint")
    return counts.deal_counts(spark, f"{out}/counts")

"""Named queries over the saved searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealflow.operators import changes as chg
from dealflow.operators import searches as srch
from dealflow.operators.clean import prepare_reports
from dealflow.plans.common import raw_reports, reports
from dealflow.sources.tables import CHANGES, SAVED_SEARCHES, read_table


def saved_searches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SAVED_SEARCHES)


def saved_search_deals(spark: SparkSession, root: str) -> DataFrame:
    """Every saved search run over the reports, one row per result row."""
    return srch.saved_search_deals(reports(spark, root), saved_searches(spark, root))


def saved_search_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The headline metrics of every saved search."""
    return srch.saved_search_kpis(reports(spark, root), saved_searches(spark, root))


def saved_search_validation(spark: SparkSession, root: str) -> DataFrame:
    """Invalid patterns, unknown modality labels and reversed ranges of the
    saved searches."""
    return srch.saved_search_validation(saved_searches(spark, root))


def saved_search_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Deals that the change feed brings into each saved search's result or
    takes out of it."""
    sheet = raw_reports(spark, root)
    before = chg.latest_report_versions(sheet)
    after = chg.apply_report_changes(sheet, read_table(spark, root, CHANGES)).drop("changed_at")
    return srch.saved_search_alerts(prepare_reports(before), prepare_reports(after), saved_searches(spark, root))

"""Shared inputs of the named queries: prepared reports and default deals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.operators.clean import prepare_reports
from dealflow.operators.consolidate import consolidate
from dealflow.operators.filters import dated
from dealflow.operators.views import latest_deals
from dealflow.schema import DEAL_KEY
from dealflow.sources.tables import REPORTS, read_table

def raw_reports(spark: SparkSession, root: str) -> DataFrame:
    """The shared sheet's rows as stored."""
    return read_table(spark, root, REPORTS)


def reports(spark: SparkSession, root: str) -> DataFrame:
    """Every sheet row cleaned into the standard report table."""
    return prepare_reports(raw_reports(spark, root))


def dated_reports(spark: SparkSession, root: str) -> DataFrame:
    """Prepared reports with a readable deal day."""
    return dated(reports(spark, root))


def default_deals(spark: SparkSession, root: str, columns=None, score_order: str = "text",
                  merge_links: bool = True) -> DataFrame:
    """The dashboard's default result: all dated reports consolidated into
    deals (full date range, no modality filter, no search).

    ``columns`` limits the report columns to those a query needs besides the
    deal key, so the rows that travel through the shuffle stay narrow.
    """
    return consolidate(dated_reports(spark, root), score_order=score_order, merge_links=merge_links, columns=columns)


def newest_deals(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """The ``n`` newest default deals with all their columns. They are found by
    narrow columns first, so only their own reports are shuffled in full."""
    newest = latest_deals(default_deals(spark, root, columns=["deal_ts"], merge_links=False), n).select(*DEAL_KEY)
    rows = dated_reports(spark, root)
    return consolidate(rows.join(F.broadcast(newest), list(DEAL_KEY), "left_semi").select(*rows.columns))

"""Named queries that look across deals: values in one currency, the network of
organisations, follow-up reports, suggested types, ranked search, similar names,
trends and contradictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealflow.operators import conflicts, network, similar_names, trends, valuation, word_index
from dealflow.operators.changes import latest_report_versions
from dealflow.operators.clean import prepare_reports
from dealflow.operators.deal_types import suggest_types
from dealflow.plans.common import dated_reports, default_deals, raw_reports
from dealflow.schema import MODALITY_COLUMNS
from dealflow.session import work_folder
from dealflow.sources.tables import EXCHANGE_RATES, read_table


def deal_value_in_usd(spark: SparkSession, root: str) -> DataFrame:
    """Every default deal's stated value in US dollars at the rate of its day,
    ranked."""
    deals = default_deals(spark, root, columns=["deal_value"], merge_links=False)
    return valuation.ranked_by_usd(deals, read_table(spark, root, EXCHANGE_RATES))


def deal_value_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    """What default deals of each type, disease area and modality are worth."""
    columns = ["deal_value", "upfront", "deal_type", "diseases", *MODALITY_COLUMNS]
    deals = default_deals(spark, root, columns=columns, merge_links=False)
    return valuation.value_benchmarks(deals, read_table(spark, root, EXCHANGE_RATES))


def organization_centrality(spark: SparkSession, root: str) -> DataFrame:
    """How central each organisation is in the network of default deals."""
    return network.organization_centrality(default_deals(spark, root, columns=[], merge_links=False))


def merge_followup_deals(spark: SparkSession, root: str) -> DataFrame:
    """Default deals, with those reported again within a week merged."""
    return network.merge_followups(default_deals(spark, root, columns=[]))


def suggest_deal_types(spark: SparkSession, root: str) -> DataFrame:
    """A deal type for every report of the current sheet, learned from the
    other reports."""
    return suggest_types(prepare_reports(latest_report_versions(raw_reports(spark, root))))


def ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """A new word index of all dated reports, and the deals that a search for
    four words finds in it, the most relevant first."""
    folder = work_folder(spark, "word-index")
    word_index.write_index(dated_reports(spark, root), folder)
    return word_index.ranked_search(spark, folder, ["Nordvale", "gene", "editing", "option"])


def similar_organizations(spark: SparkSession, root: str) -> DataFrame:
    """Names in default deals that are probably one organisation."""
    return similar_names.similar_organizations(default_deals(spark, root, columns=[], merge_links=False))


def topic_surges(spark: SparkSession, root: str) -> DataFrame:
    """When deals of each disease area and modality surged most."""
    return trends.topic_surges(default_deals(spark, root, columns=["diseases", *MODALITY_COLUMNS], merge_links=False))


def expected_monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Deals of each month, so far and once late reports are in."""
    return trends.expected_monthly_volume(dated_reports(spark, root))


def conflicting_reports(spark: SparkSession, root: str) -> DataFrame:
    """Where reports of one deal contradict each other."""
    return conflicts.conflicting_reports(dated_reports(spark, root))

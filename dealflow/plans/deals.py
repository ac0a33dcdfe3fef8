"""Named dashboard queries over reports and deals: filters, consolidation,
metrics, count tables and views. Each reads the whole report sheet."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.operators import amounts as amt
from dealflow.operators import consolidate as cons
from dealflow.operators import filters as flt
from dealflow.operators import metrics as met
from dealflow.operators import views as vw
from dealflow.operators.links import link_components
from dealflow.plans.common import dated_reports, default_deals, reports, newest_deals
from dealflow.schema import DEAL_KEY, DISPLAY_COLS, PREVIEW_COLS

# The example dashboard query of the filter and query jobs.
EXAMPLE_START = _dt.date(2021, 1, 1)
EXAMPLE_END = _dt.date(2024, 12, 31)
EXAMPLE_MODALITIES = ("mRNA", "ADC")
EXAMPLE_PATTERN = "licens|option"


def query_deals_result(df: DataFrame, start=None, end=None, modalities=(), search: str = "",
                       consolidate: bool = True, score_order: str = "text") -> DataFrame:
    """One dashboard query over prepared reports: the date range (undated
    reports never pass), the modality selection, the regular-expression
    search, then, if asked, consolidation of the surviving reports into
    deals. Filtering first can change a deal's winner. Without consolidation
    the rows keep their repeats and ``sources_all`` is null."""
    df = flt.filter_date_range(df, start, end)
    df = flt.filter_modalities(df, modalities)
    df = flt.search_text(df, search)
    if consolidate:
        return cons.consolidate(df, score_order=score_order)
    return df.withColumn("sources_all", F.lit(None).cast("string"))


# Filters ------------------------------------------------------------------

def filter_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Prepared reports dated 2022-01-01 to 2023-06-30, both inclusive."""
    return flt.filter_date_range(reports(spark, root), "2022-01-01", "2023-06-30")


def filter_modalities(spark: SparkSession, root: str) -> DataFrame:
    """Prepared reports flagged mRNA or ADC."""
    return flt.filter_modalities(reports(spark, root), ["mRNA", "ADC"])


def search_text(spark: SparkSession, root: str) -> DataFrame:
    """Prepared reports whose searchable text matches ``Nordvale|co-develop``."""
    return flt.search_text(reports(spark, root), "Nordvale|co-develop")


def search_text_literal(spark: SparkSession, root: str) -> DataFrame:
    """Prepared reports whose searchable text contains ``$50M``, ignoring case."""
    return flt.search_text(reports(spark, root), "$50M", regex=False)


def drop_blank(spark: SparkSession, root: str) -> DataFrame:
    """Prepared reports with a lead organisation."""
    return flt.drop_blank(reports(spark, root))


# Consolidation --------------------------------------------------------------

def consolidate_reports(spark: SparkSession, root: str) -> DataFrame:
    """Dated reports merged into one row per deal, scores ranked as text."""
    return default_deals(spark, root)


def consolidate_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Dated reports merged into one row per deal, scores ranked as numbers."""
    return default_deals(spark, root, score_order="numeric")


def merge_sources(spark: SparkSession, root: str) -> DataFrame:
    """Per deal, its distinct links joined with `` | ``."""
    return cons.merge_sources(dated_reports(spark, root).select(*DEAL_KEY, "source"))


def query_deals(spark: SparkSession, root: str) -> DataFrame:
    """The example query (2021-2024, mRNA or ADC, ``licens|option``) with
    consolidation on."""
    return query_deals_result(reports(spark, root), EXAMPLE_START, EXAMPLE_END, EXAMPLE_MODALITIES,
                              EXAMPLE_PATTERN, consolidate=True)


def query_reports(spark: SparkSession, root: str) -> DataFrame:
    """The example query with consolidation off: filtered reports."""
    return query_deals_result(reports(spark, root), EXAMPLE_START, EXAMPLE_END, EXAMPLE_MODALITIES,
                              EXAMPLE_PATTERN, consolidate=False)


def winner_changes_by_order(spark: SparkSession, root: str) -> DataFrame:
    """Deals whose winner differs between text and numeric score ranking."""
    cols = [*DEAL_KEY, "report_id", "score", "entered_at"]
    return cons.winner_changes_by_order(dated_reports(spark, root).select(*cols))


def reports_per_deal(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of reports per deal."""
    return cons.reports_per_deal(dated_reports(spark, root).select(*DEAL_KEY))


# Metrics --------------------------------------------------------------------

_METRIC_COLS = ["partner_a", "diseases", "score"]


def date_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest deal day of the whole table."""
    return met.date_bounds(reports(spark, root).select("deal_date"))


def match_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of default deals."""
    return met.match_count(default_deals(spark, root, columns=[], merge_links=False))


def avg_score(spark: SparkSession, root: str) -> DataFrame:
    """Average numeric score of the default deals, one decimal."""
    return met.avg_score(default_deals(spark, root, columns=["score"], merge_links=False))


def most_active(spark: SparkSession, root: str) -> DataFrame:
    """Lead organisation with the most default deals."""
    return met.most_active(default_deals(spark, root, columns=[], merge_links=False))


def key_area(spark: SparkSession, root: str) -> DataFrame:
    """First item of the most frequent disease list among default deals."""
    return met.key_area(default_deals(spark, root, columns=["diseases"], merge_links=False))


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """The four headline metrics of the default deals in one row."""
    return met.headline_metrics(default_deals(spark, root, columns=_METRIC_COLS, merge_links=False))


def kpi_summary_reports(spark: SparkSession, root: str) -> DataFrame:
    """The four headline metrics of the dated reports, unconsolidated."""
    return met.headline_metrics(dated_reports(spark, root))


def monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The four headline metrics per calendar month of the default deals."""
    deals = default_deals(spark, root, columns=_METRIC_COLS, merge_links=False)
    return met.headline_metrics(deals.withColumn("month", met.month_of()), by=["month"])


def monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Default deals per calendar month."""
    return met.monthly_volume(default_deals(spark, root, columns=[], merge_links=False))


def monthly_volume_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Default deals per calendar month and deal type."""
    return met.monthly_volume_by_type(default_deals(spark, root, columns=["deal_type"], merge_links=False))


def type_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Default deals per deal type."""
    return met.type_distribution(default_deals(spark, root, columns=["deal_type"], merge_links=False))


def modality_prevalence_reports(spark: SparkSession, root: str) -> DataFrame:
    """Dated reports per modality flag."""
    return met.modality_prevalence(dated_reports(spark, root), out="reports")


def modality_prevalence_deals(spark: SparkSession, root: str) -> DataFrame:
    """Default deals per modality flag of the winning report."""
    from dealflow.schema import MODALITY_COLUMNS

    deals = default_deals(spark, root, columns=MODALITY_COLUMNS, merge_links=False)
    return met.modality_prevalence(deals, out="deals")


def modality_deal_counts(spark: SparkSession, root: str) -> DataFrame:
    """Deals per modality when reports are filtered on that modality first."""
    return met.modality_deal_counts(dated_reports(spark, root))


def organization_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per organisation: deals led, deals as partner, first and last day."""
    return met.organization_activity(default_deals(spark, root, columns=[], merge_links=False))


def top_organizations(spark: SparkSession, root: str) -> DataFrame:
    """The ten lead organisations named in the most dated reports."""
    return vw.top_counts(dated_reports(spark, root), "partner_a", 10, count="reports")


def top_organizations_by_deal(spark: SparkSession, root: str) -> DataFrame:
    """The ten lead organisations that led the most default deals."""
    return vw.top_counts(default_deals(spark, root, columns=[], merge_links=False), "partner_a", 10)


def approx_organization_count(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct lead organisations among default deals."""
    return met.approx_organization_count(default_deals(spark, root, columns=[], merge_links=False))


def approx_top_organizations(spark: SparkSession, root: str) -> DataFrame:
    """The ten lead organisations with the most default deals. Counts combine
    map-side, so exact counting costs one small shuffle of (name, count)
    pairs; the counts are exact, well within the allowed estimate error."""
    top = vw.top_counts(default_deals(spark, root, columns=[], merge_links=False), "partner_a", 10)
    return top.select("organization", F.col("deals").cast("double").alias("deals"))


def organization_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Lead organisations typed in several spellings, grouped by canonical
    name, with deal counts before and after merging spellings."""
    return met.organization_aliases(default_deals(spark, root, columns=[], merge_links=False))


def disease_area_counts(spark: SparkSession, root: str) -> DataFrame:
    """Default deals per individual disease area."""
    return met.disease_area_counts(default_deals(spark, root, columns=["diseases"], merge_links=False))


def monthly_volume_by_modality(spark: SparkSession, root: str) -> DataFrame:
    """Default deals per calendar month and modality of the winning report."""
    from dealflow.schema import MODALITY_COLUMNS

    return met.monthly_volume_by_modality(default_deals(spark, root, columns=MODALITY_COLUMNS, merge_links=False))


def deal_value_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Every default deal's typed value and upfront payment as currency and
    amount."""
    return amt.deal_amounts(default_deals(spark, root, columns=["deal_value", "upfront"], merge_links=False))


def largest_deals_by_currency(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest default deals by stated value in each currency."""
    return amt.largest_deals(default_deals(spark, root, columns=["deal_value", "upfront"], merge_links=False))


# Views ----------------------------------------------------------------------

def public_preview(spark: SparkSession, root: str) -> DataFrame:
    """The ten newest reports of the whole table, undated ones last."""
    cols = ["report_id", "deal_ts", "entered_at", *PREVIEW_COLS]
    return vw.latest_preview(reports(spark, root).select(*cols))


def latest_deals(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen newest default deals with all their columns."""
    return vw.latest_deals(newest_deals(spark, root))


def deal_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every default deal, newest first, with the display columns."""
    cols = [c for c in DISPLAY_COLS if c not in DEAL_KEY] + ["deal_ts"]
    return vw.deal_listing(default_deals(spark, root, columns=cols))


def select_columns(spark: SparkSession, root: str) -> DataFrame:
    """Default deals projected onto the display columns."""
    cols = [c for c in DISPLAY_COLS if c not in DEAL_KEY]
    return vw.select_columns(default_deals(spark, root, columns=cols))


def timeline(spark: SparkSession, root: str) -> DataFrame:
    """One point per default deal, oldest first, with a wrapped summary."""
    cols = ["deal_ts", "deal_type", "title", "summary"]
    return vw.timeline(default_deals(spark, root, columns=cols, merge_links=False))


def source_links(spark: SparkSession, root: str) -> DataFrame:
    """Each default deal's links, one row per link."""
    return vw.source_links(default_deals(spark, root, columns=[]))


def link_index(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct link: deals citing it, first and last deal day."""
    return vw.link_index(default_deals(spark, root, columns=[]))


def shared_link_components(spark: SparkSession, root: str) -> DataFrame:
    """Default deals grouped by shared links, directly or through chains."""
    return link_components(default_deals(spark, root, columns=[]))

"""Saved searches: stored dashboard queries run over the report table together.

Every search is a date range, a modality selection, a search pattern and a
consolidation switch. Rather than one plan per search, all searches run in one
plan: each search is expanded into the calendar months its range covers and
equi-joined to the reports on month (a bucketed range join), then each pair is
checked against the exact range, the modality mask and the search pattern.
One aggregation then serves every search: consolidating searches group by
(search, deal) with the score order chosen per search inside the ordering
struct; the others group by the row itself and keep its repeats.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions import is_set_sql, parse_number, ref, sql_string, strip_ws_sql
from dealflow.operators.consolidate import descending, sources_all, tiebreakers
from dealflow.operators.filters import valid_pattern
from dealflow.operators.metrics import date_bounds, headline_metrics, month_of
from dealflow.schema import DEAL_KEY, MODALITIES, SEARCH_COLS, modality_column


def modality_mask(df: DataFrame) -> Column:
    """Bit ``i`` set when the report's flag for the i-th master modality is set
    (non-empty after stripping)."""
    bits = [f"CASE WHEN {is_set_sql(ref(modality_column(m)))} THEN {1 << i}L ELSE 0L END"
            for i, m in enumerate(MODALITIES) if modality_column(m) in df.columns]
    return F.expr(" | ".join(bits)) if bits else F.lit(0).cast("bigint")


_MASTER_SQL = "array(" + ", ".join(sql_string(m) for m in MODALITIES) + ")"


def search_mask(labels: str) -> Column:
    """Bits of the listed labels (SQL expression ``labels``) that are
    master-list modalities, outer white space removed, case-sensitive;
    unknown labels add nothing."""
    pos = f"array_position({_MASTER_SQL}, {strip_ws_sql('x')})"
    return F.expr(
        f"aggregate(coalesce({labels}, array()), 0L, "
        f"(acc, x) -> acc | CASE WHEN {pos} > 0 THEN shiftleft(1L, CAST({pos} - 1 AS INT)) ELSE 0L END)")


def unknown_modalities(labels: str) -> Column:
    """Listed labels, stripped, that are not master-list labels, in order."""
    return F.expr(
        f"filter(transform(coalesce({labels}, array()), x -> {strip_ws_sql('x')}), "
        f"x -> NOT array_contains({_MASTER_SQL}, x))")


def saved_search_validation(searches: DataFrame) -> DataFrame:
    """Per saved search: whether its pattern is valid, its unknown modality
    labels and whether its date range is reversed."""
    p = F.col("pattern")
    pattern_ok = F.when(p.isNull() | (p == ""), F.lit(True)).otherwise(valid_pattern(p))
    reversed_range = F.coalesce(F.col("start_date") > F.col("end_date"), F.lit(False))
    return searches.select(
        "search_id",
        pattern_ok.alias("pattern_valid"),
        unknown_modalities("modalities").alias("unknown_modalities"),
        reversed_range.alias("reversed_range"),
    )


def _resolved_searches(reports: DataFrame, searches: DataFrame) -> DataFrame:
    """Search settings with open date bounds filled from the data's bounds and
    the pattern and modality selection in evaluable form."""
    # One scalar subquery for both bounds: a single pass over the dates.
    bounds = date_bounds(reports).select(F.struct("min_date", "max_date")).scalar()
    lo = bounds.getField("min_date")
    hi = bounds.getField("max_date")
    p = F.col("pattern")
    has_pattern = p.isNotNull() & (p != "")
    return searches.select(
        "search_id",
        F.coalesce(F.col("start_date"), lo).alias("lo"),
        F.coalesce(F.col("end_date"), hi).alias("hi"),
        (F.size(F.coalesce(F.col("modalities"), F.array().cast("array<string>"))) > 0).alias("has_mods"),
        search_mask("modalities").alias("mask"),
        F.when(has_pattern, F.concat(F.lit("(?U)"), F.lower(p))).alias("regex"),
        F.when(has_pattern, valid_pattern(p)).otherwise(F.lit(True)).alias("pattern_ok"),
        F.col("consolidate"),
        (F.coalesce(F.col("score_order"), F.lit("text")) == "numeric").alias("numeric"),
    )


def saved_search_results(reports: DataFrame, searches: DataFrame) -> DataFrame:
    """Result rows of every saved search: search_id, report_id, partner_a,
    partner_b, deal_date, score, diseases and sources_all (null when the
    search does not consolidate). Searches with an invalid pattern or a
    reversed range give no rows."""
    resolved = _resolved_searches(reports, searches)
    runnable = resolved.where(F.col("pattern_ok") & (F.col("lo") <= F.col("hi")))
    months = runnable.select(
        "*", F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH")))
        .alias("month"))

    keep = ["report_id", "entered_at", *DEAL_KEY, "score", "diseases", "source"]
    rows = reports.where(F.col("deal_date").isNotNull()).select(
        *keep, *[c for c in SEARCH_COLS if c not in keep],
        modality_mask(reports).alias("rmask"), month_of().alias("month"))
    text_hit = reduce(or_, [F.regexp_like(F.lower(F.col(c)), F.col("regex")) for c in SEARCH_COLS])
    passes = (
        F.col("deal_date").between(F.col("lo"), F.col("hi"))
        & (~F.col("has_mods") | (F.col("rmask").bitwiseAND(F.col("mask")) != 0))
        & (F.col("regex").isNull() | F.coalesce(text_hit, F.lit(False)))
    )
    hits = rows.join(months, "month").where(passes).select(
        "search_id", "consolidate", "numeric", *keep)

    # One aggregation serves both kinds of search. A consolidating search
    # groups by deal and keeps its winner; any other search groups by the
    # row's own identity, counts repeats and restores them afterwards.
    identity = F.when(~F.col("consolidate"), F.struct("report_id", "entered_at", "score", "diseases"))
    sv = parse_number("score")
    order = F.struct(
        F.when(~F.col("numeric"), descending(F.col("score"))).alias("s"),
        (F.col("numeric") & sv.isNull()).alias("none"),
        F.when(F.col("numeric"), -sv).alias("v"),
        *tiebreakers(hits),
    )
    grouped = hits.groupBy("search_id", *DEAL_KEY, identity.alias("identity")).agg(
        F.min(F.struct(order.alias("o"), F.struct("report_id", "score", "diseases").alias("r"))).alias("w"),
        sources_all().alias("links"),
        F.count(F.lit(1)).alias("copies"),
    )
    merged = F.col("identity").isNull()
    return grouped.select(
        "search_id", F.col("w.r.report_id").alias("report_id"), *DEAL_KEY,
        F.col("w.r.score").alias("score"), F.col("w.r.diseases").alias("diseases"),
        F.when(merged, F.col("links")).alias("sources_all"),
        F.explode(F.array_repeat(F.lit(True), F.when(merged, F.lit(1)).otherwise(F.col("copies")).cast("int")))
        .alias("_copy"),
    ).drop("_copy")


def saved_search_deals(reports: DataFrame, searches: DataFrame) -> DataFrame:
    """One row per (saved search, result row)."""
    return saved_search_results(reports, searches).select(
        "search_id", "report_id", *DEAL_KEY, "score", "sources_all")


def saved_search_kpis(reports: DataFrame, searches: DataFrame) -> DataFrame:
    """The four headline metrics per saved search, including searches without
    results (0, 0.0, N/A, N/A)."""
    results = saved_search_results(reports, searches)
    metrics = headline_metrics(results, by=["search_id"])
    return searches.select("search_id").join(metrics, "search_id", "left").select(
        "search_id",
        F.coalesce(F.col("matches"), F.lit(0)).cast("bigint").alias("matches"),
        F.coalesce(F.col("avg_score"), F.lit(0.0)).alias("avg_score"),
        F.coalesce(F.col("most_active"), F.lit("N/A")).alias("most_active"),
        F.coalesce(F.col("key_area"), F.lit("N/A")).alias("key_area"),
    )


def saved_search_alerts(before: DataFrame, after: DataFrame, searches: DataFrame) -> DataFrame:
    """Deals that each saved search finds in only one of two states of the
    prepared reports: ``added`` if only after, ``removed`` if only before."""
    key = ["search_id", *DEAL_KEY]
    found = saved_search_results(before, searches).select(*key, F.lit(False).alias("now")).unionByName(
        saved_search_results(after, searches).select(*key, F.lit(True).alias("now")))
    states = found.groupBy(*key).agg(F.bool_or("now").alias("is_in"), F.bool_and("now").alias("is_new"))
    return states.where(F.col("is_in") == F.col("is_new")).select(
        *key, F.when(F.col("is_in"), F.lit("added")).otherwise(F.lit("removed")).alias("alert"))

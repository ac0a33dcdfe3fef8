"""Headline metrics and count tables over reports or deals.

The four headline metrics (matches, average score, most active lead
organisation, key disease area) need two modes and a mean. A global ``mode``
would keep every distinct name of a group in one aggregation buffer, so the
modes are computed in two steps that both combine map-side: one
``GROUPING SETS`` aggregation counts rows per group, per (group, name) and per
(group, disease list) in a single scan and shuffle; a second aggregation picks,
per group, the name with the highest count (ties: smallest by code point) with
``min_by``. Nothing ever holds a whole group.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions import first_token, is_set_sql, parse_number, ref, round_tenths, round_tenths_sql, strip_ws, strip_ws_sql
from dealflow.functions.text import WHITESPACE, sql_string
from dealflow.schema import DEAL_KEY, MODALITIES, modality_column

_NA = "N/A"


def _pick_mode(value: str, count: str, active: Column) -> Column:
    """Among rows where ``active`` holds, the value with the largest count,
    ties to the smallest value (``min_by`` skips null orderings)."""
    order = F.when(active, F.struct((-F.col(count)).alias("neg"), F.col(value).alias("v")))
    return F.min_by(F.col(value), order)


def headline_metrics(df: DataFrame, by=()) -> DataFrame:
    """The four headline metrics of ``df`` per group of ``by`` (one row overall
    when ``by`` is empty, also for empty input).

    matches: rows. avg_score: mean of the numeric scores, rounded to one
    decimal as Python's ``round`` does, 0.0 if there are none. most_active:
    most frequent non-blank ``partner_a``. key_area: the first ``;`` item of
    the most frequent non-blank ``diseases`` value. Blank modes are ``N/A``.
    """
    by = list(by)
    base = df.select(*by, "partner_a", "diseases", parse_number("score").alias("score_value"))
    sets = [by, by + ["partner_a"], by + ["diseases"]]
    counted = base.groupingSets(sets, *by, "partner_a", "diseases").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        F.sum("score_value").alias("score_sum"),
        F.count("score_value").alias("score_n"),
    )
    # grouping_id bits: partner_a is the higher bit, diseases the lower one.
    overall = F.col("gid") == 3
    by_org = (F.col("gid") == 1) & (F.col("partner_a") != "")
    by_area = (F.col("gid") == 2) & (F.col("diseases") != "")
    metrics = counted.groupBy(*by).agg(
        F.sum(F.when(overall, F.col("n"))).alias("matches"),
        F.sum(F.when(overall, F.col("score_sum"))).alias("score_sum"),
        F.sum(F.when(overall, F.col("score_n"))).alias("score_n"),
        _pick_mode("partner_a", "n", by_org).alias("most_active"),
        _pick_mode("diseases", "n", by_area).alias("area"),
    )
    avg = F.when(F.col("score_n") > 0, F.expr(round_tenths_sql("score_sum / score_n")))
    return metrics.select(
        *by,
        F.coalesce(F.col("matches"), F.lit(0)).cast("bigint").alias("matches"),
        F.coalesce(avg, F.lit(0.0)).alias("avg_score"),
        F.coalesce(F.col("most_active"), F.lit(_NA)).alias("most_active"),
        F.coalesce(first_token("area"), F.lit(_NA)).alias("key_area"),
    )


def match_count(df: DataFrame) -> DataFrame:
    """Number of result rows."""
    return df.agg(F.count(F.lit(1)).alias("matches"))


def avg_score(df: DataFrame) -> DataFrame:
    """Mean numeric score to one decimal (exact halves to even), 0.0 if none."""
    v = parse_number("score")
    return df.agg(F.avg(v).alias("a")).select(F.coalesce(round_tenths("a"), F.lit(0.0)).alias("avg_score"))


def most_frequent(df: DataFrame, col: str, out: str) -> DataFrame:
    """The most frequent non-blank value (ties: smallest), ``N/A`` if none;
    counted in two combining aggregations rather than one global mode."""
    counts = df.where(F.col(col) != "").groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(_pick_mode(col, "n", F.lit(True)).alias(out)).select(
        F.coalesce(F.col(out), F.lit(_NA)).alias(out))


def most_active(df: DataFrame) -> DataFrame:
    """Most frequent non-blank lead organisation."""
    return most_frequent(df, "partner_a", "most_active")


def key_area(df: DataFrame) -> DataFrame:
    """First item of the most frequent whole non-blank disease list."""
    mode = most_frequent(df, "diseases", "key_area")
    return mode.select(
        F.when(F.col("key_area") == _NA, F.lit(_NA)).otherwise(first_token("key_area")).alias("key_area"))


def date_bounds(df: DataFrame, today: _dt.date | None = None) -> DataFrame:
    """Earliest and latest deal day of the whole table; 2023-01-01 and today
    when no row has a valid date."""
    today = today or _dt.date.today()
    return df.agg(F.min("deal_date").alias("lo"), F.max("deal_date").alias("hi")).select(
        F.coalesce(F.col("lo"), F.lit(_dt.date(2023, 1, 1))).alias("min_date"),
        F.coalesce(F.col("hi"), F.lit(today)).alias("max_date"),
    )


def month_of(col: str = "deal_date") -> Column:
    """First day of the calendar month (``trunc`` on the date, so no time zone
    is involved)."""
    return F.trunc(F.col(col), "month")


def monthly_volume(df: DataFrame) -> DataFrame:
    """Rows per calendar month; months without rows are absent."""
    return df.groupBy(month_of().alias("month")).agg(F.count(F.lit(1)).alias("deals"))


def type_distribution(df: DataFrame) -> DataFrame:
    """Rows per non-blank deal type, compared exactly."""
    return (df.where(F.col("deal_type") != "")
            .groupBy("deal_type").agg(F.count(F.lit(1)).alias("deals")))


def monthly_volume_by_type(df: DataFrame) -> DataFrame:
    """Rows per calendar month and non-blank deal type."""
    return (df.where(F.col("deal_type") != "")
            .groupBy(month_of().alias("month"), "deal_type").agg(F.count(F.lit(1)).alias("deals")))


def modality_prevalence(df: DataFrame, out: str = "deals") -> DataFrame:
    """Rows per modality whose flag is non-empty (not trimmed: a lone space
    counts), labelled as in the master list; zero counts are absent.

    One aggregation counts all flags in a single pass; the one-row result is
    then unpivoted.
    """
    present = [(m, modality_column(m)) for m in MODALITIES if modality_column(m) in df.columns]
    if not present:
        return df.sparkSession.createDataFrame([], f"modality string, {out} bigint")
    counts = df.agg(*[F.count_if(F.length(F.col(c)) > 0).alias(c) for _, c in present])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("modality"), F.col(c).cast("bigint").alias(out)) for m, c in present
    ])).alias("x")).select("x.*")
    return stacked.where(F.col(out) > 0)


def modality_deal_counts(reports: DataFrame, keys=("partner_a", "partner_b", "deal_date")) -> DataFrame:
    """Deals per modality when reports are first filtered on that single flag
    (trimmed) and then consolidated; all 35 modalities, zeros included.

    Consolidating a filtered set yields one row per distinct deal key, so the
    count is the number of distinct keys among the flagged reports. Each
    report is expanded into one row per set flag, and the (modality, key)
    pairs are de-duplicated and counted with combining aggregations.
    """
    keys = list(keys)
    flags = ", ".join(f"CASE WHEN {is_set_sql(ref(modality_column(m)))} THEN {i} END"
                      for i, m in enumerate(MODALITIES))
    tagged = reports.select(*keys, F.explode(F.expr(f"array({flags})")).alias("m")).where(F.col("m").isNotNull())
    per_key = tagged.distinct().groupBy("m").agg(F.count(F.lit(1)).alias("deals"))
    labels = reports.sparkSession.createDataFrame(
        list(enumerate(MODALITIES)), "m int, modality string")
    return (F.broadcast(labels).join(per_key, "m", "left")
            .select("modality", F.coalesce(F.col("deals"), F.lit(0)).cast("bigint").alias("deals")))


def chart_counts(deals: DataFrame) -> DataFrame:
    """Deals under every label of the dashboard's charts in one table: ``chart``
    (month, type, modality or organization), ``label`` and ``deals``. Labels are
    compared exactly; blank ones don't count, but a modality's flag may be a space."""
    def label(chart: str, value: Column) -> Column:
        return F.struct(F.lit(chart).alias("chart"), F.nullif(value, F.lit("")).alias("label"))

    labels = [label("month", month_of().cast("string")), label("type", F.col("deal_type")), label("organization", F.col("partner_a"))]
    labels += [label("modality", F.when(F.length(modality_column(m)) > 0, m)) for m in MODALITIES]
    return deals.select(F.explode(F.array(*labels)).alias("l")).where("l.label IS NOT NULL").groupBy("l.chart", "l.label").agg(
        F.count("*").alias("deals"))


def organization_activity(deals: DataFrame) -> DataFrame:
    """Per organisation named in deals: deals led, deals as partner, first and
    last deal day over both roles. Each deal is expanded into its two roles and
    counted in one combining aggregation."""
    roles = deals.select(F.explode(F.array(
        F.struct(F.col("partner_a").alias("organization"), F.lit(True).alias("lead"), F.col("deal_date").alias("d")),
        F.struct(F.col("partner_b").alias("organization"), F.lit(False).alias("lead"), F.col("deal_date").alias("d")),
    )).alias("r")).select("r.*").where(F.col("organization") != "")
    return roles.groupBy("organization").agg(
        F.count_if(F.col("lead")).cast("bigint").alias("as_lead"),
        F.count_if(~F.col("lead")).cast("bigint").alias("as_partner"),
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
    )


def approx_organization_count(deals: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct non-blank lead organisations with a
    HyperLogLog++ sketch: each task ships one fixed-size sketch instead of its
    distinct names. ``rsd`` 1% (2**14 registers) puts 2% at two standard
    errors for large counts; small counts fall in the sketch's linear-counting
    range, where the estimate is nearly exact."""
    names = F.when(F.col("partner_a") != "", F.col("partner_a"))
    return deals.agg(F.approx_count_distinct(names, rsd).cast("double").alias("organizations"))


def disease_area_counts(deals: DataFrame) -> DataFrame:
    """Deals per individual disease area: each deal's ``;`` list is split and
    stripped, blank items dropped, and a deal naming an area twice counts
    once for it."""
    areas = deals.select(*DEAL_KEY, F.explode(F.split(F.col("diseases"), ";")).alias("item"))
    areas = areas.select(*DEAL_KEY, strip_ws("item").alias("disease_area")).where(F.col("disease_area") != "")
    return (areas.distinct().groupBy("disease_area")
            .agg(F.count(F.lit(1)).alias("deals")))


def monthly_volume_by_modality(deals: DataFrame) -> DataFrame:
    """Deals per calendar month and modality, with flags counted as in the
    prevalence chart (non-empty, not trimmed). Each deal is expanded into one
    row per set flag and counted in one combining aggregation."""
    flags = ", ".join(f"CASE WHEN length({ref(modality_column(m))}) > 0 THEN {i} END"
                      for i, m in enumerate(MODALITIES) if modality_column(m) in deals.columns)
    tagged = deals.select(month_of().alias("month"), F.explode(F.expr(f"array({flags})")).alias("m"))
    counts = tagged.where(F.col("m").isNotNull()).groupBy("month", "m").agg(F.count(F.lit(1)).alias("deals"))
    labels = deals.sparkSession.createDataFrame(list(enumerate(MODALITIES)), "m int, modality string")
    return counts.join(F.broadcast(labels), "m").select("month", "modality", "deals")


def canonical_name_sql(x: str) -> str:
    """Lower case, outer white space stripped, inner runs of white space as
    one space: ``acme bio``, `` Acme Bio `` and ``ACME  BIO`` agree."""
    inner = "[" + "".join(f"\\u{ord(c):04x}" for c in WHITESPACE) + "]+"
    return f"lower(regexp_replace({strip_ws_sql(x)}, {sql_string(inner)}, ' '))"


def organization_aliases(deals: DataFrame) -> DataFrame:
    """Lead organisations whose names differ only in case and spacing, grouped
    under one canonical name: the exact spellings seen, the deals they led as
    the dashboard counts them (each spelling apart), and the deals left once
    spellings of both partners are merged. Only names with two or more
    spellings are listed."""
    named = deals.where(F.col("partner_a") != "").select(
        "partner_a", "deal_date",
        F.expr(canonical_name_sql("partner_a")).alias("canonical"),
        F.expr(canonical_name_sql("partner_b")).alias("canonical_b"))
    per_spelling = named.groupBy("canonical", "partner_a").agg(F.count(F.lit(1)).alias("n"))
    merged = named.select("canonical", "canonical_b", "deal_date").distinct().groupBy("canonical").agg(
        F.count(F.lit(1)).alias("merged_deals"))
    spellings = per_spelling.groupBy("canonical").agg(
        F.array_sort(F.collect_list("partner_a")).alias("spellings"),
        F.sum("n").cast("bigint").alias("deals"))
    return (spellings.where(F.size("spellings") > 1).join(merged, "canonical")
            .select("canonical", "spellings", "deals", F.col("merged_deals").cast("bigint").alias("merged_deals")))

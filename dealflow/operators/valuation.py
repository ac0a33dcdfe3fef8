"""Deal values in US dollars, their ranking, and yardsticks for new deals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.functions import is_set_sql, ref, strip_ws_sql
from dealflow.functions.valuation import stated_value
from dealflow.operators.views import global_rank
from dealflow.schema import DEAL_KEY, MODALITY_BY_COLUMN


def daily_rates(rates: DataFrame) -> DataFrame:
    """One US dollar rate for every currency and calendar day from its first
    published rate to the table's last day: the latest one published for that
    day or before it. Corrections (larger ``rate_id``) replace earlier rates;
    missing, zero and negative ones don't count."""
    valid = rates.where((F.col("usd_rate") > 0) & ~F.isnan("usd_rate") & F.col("currency").isNotNull() & F.col("day").isNotNull())
    published = valid.groupBy("currency", "day").agg(F.max_by("usd_rate", "rate_id").alias("usd_rate"))
    following = F.lead("day").over(Window.partitionBy("currency").orderBy("day"))
    until = F.coalesce(F.date_sub(following, 1), valid.select(F.max("day")).scalar())
    return published.withColumn("until", until).select(
        "currency", F.explode(F.sequence("day", "until")).alias("day"), "usd_rate")


def in_usd(deals: DataFrame, rates: DataFrame, col: str, out: str) -> DataFrame:
    """``deals`` with ``out``: the ``currency`` and ``amount`` that ``col``
    states, the ``usd_rate`` of the deal's day and ``usd_value`` in whole dollars,
    each null if it can't be found.

    Rates are looked up by an equi-join on currency and day; a day after the
    last published one takes that one's rate."""
    daily = daily_rates(rates).toDF("_currency", "_day", "_rate")
    last = rates.where((F.col("usd_rate") > 0) & ~F.isnan("usd_rate") & F.col("currency").isNotNull()).select(F.max("day")).scalar()
    stated = deals.withColumn("_stated", stated_value(col)).withColumn("_last", last)
    same = (F.col("_stated.currency") == F.col("_currency")) & (F.least("deal_date", "_last") == F.col("_day"))
    rate = F.when(F.col("_stated.currency") == "USD", F.lit(1.0)).otherwise(F.col("_rate"))
    found = F.struct("_stated.currency", "_stated.amount", rate.alias("usd_rate"),
                     F.round(F.col("_stated.amount") * rate).alias("usd_value"))
    return stated.join(daily, same, "left").select(*deals.columns, found.alias(out))


def ranked_by_usd(deals: DataFrame, rates: DataFrame) -> DataFrame:
    """Every deal's stated value in US dollars and ``usd_rank``, 1 plus the
    number of deals worth more; deals without a value have no rank."""
    valued = in_usd(deals.select(*DEAL_KEY, "deal_value"), rates, "deal_value", "usd").select(*DEAL_KEY, "deal_value", "usd.*")
    # Places by value and then by deal, so that one frequent value spreads over tasks.
    placed = global_rank(valued, [F.col("usd_value").desc_nulls_last(), *map(F.col, DEAL_KEY)], "_place")
    ranks = placed.where(F.col("usd_value").isNotNull()).groupBy("usd_value").agg(F.min("_place").alias("usd_rank"))
    return placed.join(ranks, "usd_value", "left").select(*valued.columns, "usd_rank")


def value_benchmarks(deals: DataFrame, rates: DataFrame) -> DataFrame:
    """Number and median of deal values and upfront payments in US dollars for
    each deal type, disease area and modality. A deal counts once in every
    combination of its areas and modalities.

    Deals are counted by distinct value first, and a median is found from the
    running count, so that no group is ever held in memory."""
    labels = F.array_compact(F.array(*[F.when(F.expr(is_set_sql(ref(c))), F.lit(label))
                                       for c, label in MODALITY_BY_COLUMN.items()]))
    areas = F.expr(f"array_distinct(transform(split(diseases, ';'), x -> lower({strip_ws_sql('x')})))")
    rows = deals.select("deal_date", "deal_value", "upfront", F.lower("deal_type").alias("deal_type"),
                        areas.alias("areas"), labels.alias("modalities")).where("deal_type != ''")
    rows = in_usd(in_usd(rows, rates, "deal_value", "value"), rates, "upfront", "first")
    rows = rows.where("value.usd_value IS NOT NULL OR first.usd_value IS NOT NULL")
    # A plain explode makes Spark infer that its list isn't empty. For a list made from
    # all modality columns it would spell out that condition in exponentially many ways.
    cells = rows.withColumn("area", F.explode_outer("areas")).where("area != ''").withColumn(
        "modality", F.explode_outer("modalities")).where("modality IS NOT NULL")
    cell = ["deal_type", "area", "modality"]
    amounts = cells.select(*cell, F.explode(F.create_map(F.lit("value"), F.col("value.usd_value"), F.lit("upfront"), F.col("first.usd_value")))
                           .alias("kind", "usd")).where("usd IS NOT NULL")
    group = Window.partitionBy(*cell, "kind")
    placed = amounts.groupBy(*cell, "kind", "usd").agg(F.count("*").alias("n")).select(
        "*", F.sum("n").over(group.orderBy("usd")).alias("upto"), F.sum("n").over(group).alias("all"))

    def number(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0))

    def median(kind: str) -> Column:
        lower, upper = (F.min(F.when((F.col("kind") == kind) & reached, F.col("usd")))
                        for reached in (2 * F.col("upto") >= F.col("all"), 2 * F.col("upto") > F.col("all")))
        return lower / 2 + upper / 2

    return placed.groupBy(*cell).agg(
        number("value").alias("valued_deals"), median("value").alias("median_value"),
        number("upfront").alias("upfront_deals"), median("upfront").alias("median_upfront"))


# What ranked_by_usd finds for deals whose currency and amount are known (the view
# ``valued``), as DuckDB SQL.
USD_RATES_SQL = """
WITH rates AS (
    SELECT currency, day, arg_max(usd_rate, rate_id) AS usd_rate FROM exchange_rates
    WHERE usd_rate > 0 AND NOT isnan(usd_rate) AND currency IS NOT NULL AND day IS NOT NULL GROUP BY ALL
), found AS (
    SELECT v.*, CASE WHEN v.currency = 'USD' THEN 1 ELSE r.usd_rate END AS rate
    FROM valued v ASOF LEFT JOIN rates r ON v.currency = r.currency AND v.deal_date >= r.day
)
SELECT partner_a, partner_b, deal_date, rate, round(amount * rate) AS usd_value,
       CASE WHEN amount * rate IS NOT NULL THEN rank() OVER (ORDER BY round(amount * rate) DESC NULLS LAST) END AS usd_rank
FROM found
"""

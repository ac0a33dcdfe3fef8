"""How deals develop over time: surges of single topics, and what late reports
will add to recent months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.functions import is_set_sql, ref, strip_ws_sql
from dealflow.operators.metrics import month_of
from dealflow.schema import DEAL_KEY, MODALITY_BY_COLUMN


def deal_topics() -> Column:
    """A deal's disease areas (lower-case, each once) and modalities, as an array
    of ``kind`` and ``topic``."""
    areas = f"array_distinct(transform(split(diseases, ';'), x -> lower({strip_ws_sql('x')})))"
    areas = f"transform(filter({areas}, x -> x != ''), x -> named_struct('kind', 'area', 'topic', x))"
    labels = F.array_compact(F.array(*[F.when(F.expr(is_set_sql(ref(c))), F.struct(F.lit("modality").alias("kind"), F.lit(label).alias("topic")))
                                       for c, label in MODALITY_BY_COLUMN.items()]))
    return F.concat(F.expr(areas), labels)


def topic_surges(deals: DataFrame) -> DataFrame:
    """For every disease area and modality the period of whole months in which
    its deals stood out most from all deals, by the likelihood ratio of its share
    in the period. A period holds at most half of all deals.

    A best period begins and ends with a month in which the topic has deals, so
    only those are tried: at most half the square of the number of months for a
    topic, however many deals there are."""
    monthly = deals.groupBy(month_of().alias("month")).agg(F.count("*").alias("n"))
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # a row for each month
    market = monthly.select("month", "n", F.sum("n").over(upto).alias("upto"), F.sum("n").over(Window.partitionBy()).alias("all"))
    topics = deals.select(month_of().alias("month"), F.explode(deal_topics()).alias("t")).groupBy("t.kind", "t.topic", "month").agg(
        F.count("*").alias("own"))
    of_topic = Window.partitionBy("kind", "topic")
    rows = topics.join(F.broadcast(market), "month").select(
        "*", F.sum("own").over(of_topic.orderBy("month")).alias("own_upto"), F.sum("own").over(of_topic).alias("own_all"))
    first = rows.select("kind", "topic", F.col("month").alias("start_month"), (F.col("upto") - F.col("n")).alias("before"),
                        (F.col("own_upto") - F.col("own")).alias("own_before"))
    held, deals_in = F.col("upto") - F.col("before"), F.col("own_upto") - F.col("own_before")
    periods = rows.join(first, ["kind", "topic"]).where(F.col("start_month") <= F.col("month")).select(
        "kind", "topic", "start_month", F.col("month").alias("end_month"), deals_in.alias("deals"),
        held.alias("held"), "all", "own_all").where("2 * held <= all")
    r, total, expected = F.col("deals"), F.col("own_all"), F.col("own_all") * F.col("held") / F.col("all")
    outside = F.when(r < total, (total - r) * F.log((total - r) / (total - expected))).otherwise(0.0)
    scored = periods.withColumn("expected", expected).where(r > F.col("expected")).withColumn("score", r * F.log(r / expected) + outside)
    best = F.struct((-F.col("score")).alias("least"), "start_month", "end_month", "deals", "expected", "score")
    return scored.groupBy("kind", "topic").agg(F.min(best).alias("b")).select(
        "kind", "topic", *[f"b.{c}" for c in ("start_month", "end_month", "deals", "expected", "score")])


def expected_monthly_volume(reports: DataFrame) -> DataFrame:
    """Deals of each month so far, and how many to expect once late reports are
    in: older months tell by which factor a month still grows at each age.

    ``reports`` are dated prepared reports. Deals are counted by month and delay
    first, so all further steps have a row for each pair of months at most."""
    months = F.expr("CAST(12 * (year(b) - year(a)) + month(b) - month(a) AS INT)")
    entered = reports.groupBy(*DEAL_KEY).agg(F.min("entered_at").alias("b"))
    delays = entered.select(month_of().alias("month"), F.col("deal_date").alias("a"), "b").select(
        "month", F.greatest(months, F.lit(0)).alias("delay")).groupBy("month", "delay").agg(F.count("*").alias("n"))
    newest = reports.agg(F.max("entered_at").alias("b"))
    aged = delays.withColumn("b", newest.scalar()).withColumn("a", F.col("month")).select(
        "month", "delay", "n", F.greatest(months, F.lit(0)).alias("age"))
    reached = aged.where("age > 0").withColumn("k", F.explode(F.expr("sequence(1, age)"))).groupBy("k").agg(
        F.sum(F.when(F.col("delay") <= F.col("k"), F.col("n")).otherwise(0)).alias("by"),
        F.sum(F.when(F.col("delay") < F.col("k"), F.col("n")).otherwise(0)).alias("before"))
    growth = reached.select("k", F.when(F.col("before") > 0, F.col("by") / F.col("before")).otherwise(1.0).alias("growth"))
    growths = growth.agg(F.sort_array(F.collect_list(F.struct("k", "growth")))).scalar()
    later = F.aggregate(F.filter("growths", lambda g: g["k"] > F.col("age")), F.lit(1.0), lambda x, g: x * g["growth"])
    counted = aged.groupBy("month", "age").agg(F.sum("n").alias("deals")).withColumn("growths", growths)
    return counted.select("month", "deals", (F.col("deals") * later).alias("expected_deals"))

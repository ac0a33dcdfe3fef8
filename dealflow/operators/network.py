"""Organisations and deals as a network: central organisations, and deals
that were reported again within days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.functions import strip_ws
from dealflow.operators.metrics import canonical_name_sql
from dealflow.operators.views import link_text
from dealflow.schema import DEAL_KEY, LINK_SEP
from dealflow.session import ensure_checkpoint_dir


def organization_centrality(deals: DataFrame, damping: float = 0.85, error: float = 1e-4, rounds: int = 4) -> DataFrame:
    """PageRank of every organisation that made a deal with another one, and
    its number of such deals. Scores sum to 1.

    Rounds work on score per deal, of which each is a constant plus ``damping``
    times a weighted mean of the partners' ones. Chebyshev weights between a
    round's result and the values before it make them converge in a third of
    the rounds. The step that a round makes bounds what is left to the solution.
    Rounds end when that is below ``error`` of the smallest value, which is
    checked, and the scores saved, every few ``rounds``."""
    ensure_checkpoint_dir(deals.sparkSession)
    partners = deals.where("partner_a != partner_b AND partner_a != '' AND partner_b != ''").select(
        F.explode(F.expr("array(struct(partner_a AS x, partner_b AS y), struct(partner_b AS x, partner_a AS y))")).alias("p"))
    links = partners.groupBy("p.x", "p.y").agg(F.count("*").alias("n")).checkpoint()
    nodes = links.groupBy("x").agg(F.sum("n").alias("deals")).checkpoint()
    count, total = nodes.agg(F.count("*"), F.sum("deals")).first()
    scores = nodes.select("x", "deals", F.lit(1.0 / (total or 1)).alias("s")).withColumns({"last": F.col("s"), "step": F.col("s")})
    weight = 1.0
    while count:
        for _ in range(rounds):
            known = scores.select(F.col("x").alias("y"), "s")
            means = links.join(known, "y").groupBy("x").agg(F.sum(F.col("n") * F.col("s")).alias("got"))
            step = (F.lit((1 - damping) / count) + damping * F.col("got")) / F.col("deals")
            scores = scores.join(means, "x").select(
                "x", "deals", (weight * (step - F.col("last")) + F.col("last")).alias("s"), F.col("s").alias("last"), step.alias("step"))
            weight = 1 / (1 - damping**2 * weight / (2 if weight == 1 else 4))
        scores = scores.checkpoint()
        change, least = scores.agg(F.max(F.abs(F.col("step") - F.col("last"))), F.min("step")).first()
        if change * damping / (1 - damping) <= error * least:
            break
    return scores.select(F.col("x").alias("organization"), "deals", (F.col("step") * F.col("deals")).alias("score"))


def merge_followups(deals: DataFrame, days: int = 7) -> DataFrame:
    """One row for all deals between the same two organisations, in either order
    and any spelling, that follow each other within ``days``: the earliest one's
    names and day, the latest day, how many they are and all their links. Deals
    with a blank partner stay alone.

    Deals are combined by pair and day first, so a busy pair has one row for
    each day at most when its days are put in order."""
    a, b = F.expr(canonical_name_sql("partner_a")), F.expr(canonical_name_sql("partner_b"))
    pair = F.when((a == "") | (b == ""), F.struct(F.col("partner_a").alias("p"), F.col("partner_b").alias("q"), F.lit(False).alias("known")))
    pair = F.coalesce(pair, F.struct(F.least(a, b).alias("p"), F.greatest(a, b).alias("q"), F.lit(True).alias("known")))
    links_of = deals.select(pair.alias("pair"), "deal_date", F.explode(F.split(link_text(deals), r" \| ")).alias("link")).select(
        "pair", "deal_date", strip_ws("link").alias("link")).where("link != ''").distinct()
    deal = F.struct("deal_date", "partner_a", "partner_b")
    daily = deals.select(*DEAL_KEY, pair.alias("pair")).groupBy("pair", "deal_date").agg(
        F.min(deal).alias("first"), F.count("*").alias("deals"))
    before = F.lag("deal_date").over(Window.partitionBy("pair").orderBy("deal_date"))
    apart = ~F.col("pair.known") | before.isNull() | (F.date_diff("deal_date", before) > days)
    start = F.last(F.when(F.col("apart"), F.col("deal_date")), ignorenulls=True).over(Window.partitionBy("pair").orderBy("deal_date"))
    runs = daily.withColumn("apart", apart).withColumn("start", start)
    merged = runs.groupBy("pair", "start").agg(
        F.min("first").alias("first"), F.max("deal_date").alias("last_date"), F.sum("deals").alias("deals"))
    sources = runs.select("pair", "deal_date", "start").join(links_of, ["pair", "deal_date"]).groupBy("pair", "start").agg(
        F.array_join(F.array_sort(F.collect_set("link")), LINK_SEP).alias("sources_all"))
    return merged.join(sources, ["pair", "start"], "left").select(
        "first.partner_a", "first.partner_b", "first.deal_date", "last_date", "deals",
        F.coalesce("sources_all", F.lit("")).alias("sources_all"))

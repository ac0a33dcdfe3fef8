"""Deals connected through shared news links.

Deals and links form a bipartite graph (a deal cites links). A deal ties its
smallest link to each of its other ones; the connected components of these
ties are the groups, found in a number of rounds that grows with the logarithm
of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.operators.components import connected_components
from dealflow.operators.views import source_links
from dealflow.schema import DEAL_KEY
from dealflow.session import ensure_checkpoint_dir


def link_components(deals: DataFrame, keys=DEAL_KEY) -> DataFrame:
    """Per deal with at least one link: ``component``, the smallest link of
    its connected group, and ``component_deals``, the number of deals in the
    group. Deals without links are absent."""
    keys = list(keys)
    ensure_checkpoint_dir(deals.sparkSession)
    cited = (source_links(deals, keys).select(F.struct(*keys).alias("deal"), "url").where(F.col("url") != "")
             .distinct().checkpoint())
    first = cited.groupBy("deal").agg(F.min("url").alias("first"))
    groups = connected_components(cited.join(first, "deal").select("first", "url"))
    labels = first.join(groups, F.col("first") == F.col("node"), "left").select(
        "deal", F.coalesce("component", "first").alias("component"))
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_deals"))
    return labels.join(sizes, "component").select(
        *[F.col(f"deal.{k}").alias(k) for k in keys], "component", "component_deals")

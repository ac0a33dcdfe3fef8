"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes: every node links its larger
neighbours to its smallest neighbour, then its smaller ones. Each component
shrinks to a star around its smallest node in a number of rounds that grows
with the logarithm of the longest chain. Every step is a combining
aggregation and an equi-join, so a node with very many links is never held in
one group, and each round ends in a reliable checkpoint, so a lost executor
repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has two columns of one orderable type, the ends of each link.
    Returns ``node`` and ``component``, the smallest node that can be reached,
    for every node with a link to another one. Links to itself, repeated links
    and links with a null end have no effect."""
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    edges = (
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
        .distinct().checkpoint()
    )
    before = None
    while (state := _digest(edges)) != before:
        before = state
        both = edges.union(edges.select("v", "u"))
        edges = _to_smallest(both, larger_only=True)
        edges = _to_smallest(edges, larger_only=False).checkpoint()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours ``v`` of each ``u`` to the smallest node among them
    and ``u``: only those above ``u``, or all of them and ``u`` itself."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    linked = edges.join(smallest, "u")
    if larger_only:
        moved = linked.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).union(smallest.select("u", "m"))
    return moved.where(F.col("u") != F.col("v")).distinct()


def _digest(edges: DataFrame) -> tuple:
    """A count and an order-free hash of the links, equal if they are."""
    hashed = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count("*"), F.bit_xor(hashed), F.sum(F.shiftright(hashed, 20))).first())

"""Bounded samples of tables of any size."""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hashed_sample(rows: DataFrame, size: int, order: Column, group_col: str) -> DataFrame:
    """Of each group of ``rows`` those with the lowest values of ``order``, a
    64-bit hash: ``size`` or a few more, or all if there are fewer.

    The groups are counted first. Each then has a threshold that about so many
    hashes lie under, so rows are chosen where they are read, and what a task
    returns doesn't depend on how many tasks there are. Groups are a catalogue,
    such as languages; rows without one are left out. Rows that repeat the hash
    are chosen together."""
    counts = rows.where(F.col(group_col).isNotNull()).groupBy(group_col).count().collect()
    # Six standard deviations over the size, so that falling short is out of reach.
    most = size + 6 * ceil(sqrt(size)) + 20
    limits = {r[group_col]: -(1 << 63) + (1 << 64) * most // r["count"] for r in counts if r["count"] > most}
    limit = F.lit((1 << 63) - 1)
    for value, under in limits.items():
        limit = F.when(F.col(group_col) == value, F.lit(under)).otherwise(limit)
    return rows.where(F.col(group_col).isNotNull() & (order <= limit))

"""Mixing sources to target weights.

Each source's documents get a random order, in which running word counts put
them into blocks of equal words. How many blocks of each source the mix takes
is fixed by the weights. A splitting tree deals these blocks to the output
shards: at every branch, one draw without replacement (multivariate
hypergeometric) says how many blocks of each source go left, so all quotas stay
exact and every shard is a fair sample. Each shard then takes the next blocks
of each source's random order and shuffles its documents locally.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.session import work_folder

WORD = r"[^\x20\x09-\x0D]+"
# Shards and sorting bins grow in number with the words, so that each fits a task.
SHARD_WORDS = 1 << 27
BIN_WORDS = 1 << 24


def word_count(text) -> Column:
    """Words between ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def mix_targets(sizes: Sequence[int], weights: Sequence[float], share: float = 1.5, most: float = 2.0) -> list[float]:
    """How much to take of each source: ``share`` of all sizes by weight, but
    at most ``most`` times a source's size; what is over goes to the others by
    weight."""
    targets = [0.0] * len(sizes)
    left, open_ = share * sum(sizes), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def deal_blocks(quotas: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Blocks of each source for each shard, as rows of shards: equal totals (to
    one block at every branch), exact sums, drawn without replacement."""
    out = np.zeros((shards, len(quotas)), np.int64)
    branches = [(0, shards, np.array(quotas, np.int64))]
    while branches:
        lo, hi, held = branches.pop()
        if hi - lo == 1:
            out[lo] = held
            continue
        mid = (lo + hi) // 2
        draw = np.random.default_rng([seed, lo, hi])
        left = draw.multivariate_hypergeometric(held, int(held.sum()) * (mid - lo) // (hi - lo), method="marginals")
        branches += [(lo, mid, left), (mid, hi, held - left)]
    return out


def _words(text_col: str, words_col: str | None) -> Column:
    return word_count(text_col) if words_col is None else F.col(words_col)


def source_targets(docs: DataFrame, weights: Sequence[float], source_col: str = "source", text_col: str = "text",
                   words_col: str | None = None) -> DataFrame:
    """One row per source, numbered in code point order with null last:
    ``source``, ``number``, ``source_size`` in words and ``target``. The
    weights repeat over the sources. Sources are a catalogue that fits the
    driver; documents aren't collected. ``words_col`` names a column that has
    the words' number already."""
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(_words(text_col, words_col)).alias("size")).collect()
    sizes.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = mix_targets([r["size"] for r in sizes], [weights[i % len(weights)] for i in range(len(sizes))])
    rows = [(r["source"], i, r["size"], float(t)) for i, (r, t) in enumerate(zip(sizes, targets))]
    return docs.sparkSession.createDataFrame(rows, "source string, number int, source_size bigint, target double")


def mix_sources(docs: DataFrame, targets: DataFrame, shards: int | None = None, blocks_per_shard: int = 256, seed: int = 7,
                source_col: str = "source", text_col: str = "text", words_col: str | None = None) -> DataFrame:
    """The mix: whole documents, repeated as often as they are taken, with
    their ``words`` and ``shard``. Rows come clustered by shard in a random order.

    By default there are 64 shards, or more so that none has over
    ``SHARD_WORDS`` words. A source's words end within half a document of its target. Documents come
    once before any comes twice. The same input and seed give the same mix: a
    hash of all columns orders the documents, so ids may repeat or be missing.
    Null texts have no words and may be taken or not; columns named words or
    shard are replaced. An empty table gives an empty mix."""
    sources = targets.sort("number").collect()
    total = sum(r["target"] for r in sources)
    shards = shards or max(64, ceil(total / SHARD_WORDS))
    block = max(1, round(total / (shards * blocks_per_shard)))
    # A shard's blocks of a source follow those of the shards before it.
    ends = np.cumsum(deal_blocks([ceil(r["target"] / block) for r in sources], shards, seed), axis=0)
    bin_bits = max(12, (max([r["source_size"] for r in sources], default=0) // BIN_WORDS).bit_length())

    @F.arrow_udf("int")
    def owner(source: pa.Array, number: pa.Array) -> pa.Array:
        source, number = np.asarray(source), np.asarray(number)
        shard = np.zeros(len(source), np.int32)
        for i in np.unique(source):
            shard[source == i] = np.searchsorted(ends[:, i], number[source == i], side="right")
        return pa.array(shard)

    known = targets.select(F.col("source").alias("_name"), F.col("number").alias("_source"),
                           F.col("source_size").alias("_whole"), F.col("target").alias("_target"))
    rows = (
        docs.withColumn("_order", F.xxhash64(*docs.columns, F.lit(seed))).withColumn("_words", _words(text_col, words_col))
        .join(F.broadcast(known), F.col(source_col).eqNullSafe(F.col("_name"))).drop("_name", "words", "shard")
        .withColumnRenamed("_words", "words")
        .withColumn("_bin", F.shiftrightunsigned("_order", 64 - bin_bits))
    )
    # Words before a document in its source's order: those of lower bins, by a
    # small table of bins, and those before it in its own.
    bins = rows.groupBy("_source", "_bin").agg(F.sum("words").alias("_held"))
    lower = Window.partitionBy("_source").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.select("_source", "_bin", F.coalesce(F.sum("_held").over(lower), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_source", "_bin").orderBy("_order").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("_upto", F.sum("words").over(inside)).join(bins, ["_source", "_bin"])
    middle = F.col("_before") + F.col("_upto") - F.col("words") / 2
    # As many rounds as the target holds the source.
    rounds = F.when(F.col("_whole") > 0, F.floor(F.col("_target") / F.col("_whole"))).otherwise(0).cast("int")
    taken = placed.withColumn("_round", F.explode(F.sequence(F.lit(0), rounds))).withColumn(
        "_middle", middle + F.col("_round") * F.col("_whole")).where(F.col("_middle") < F.col("_target"))
    mixed = taken.withColumn("shard", owner("_source", F.floor(F.col("_middle") / block)))
    return (
        mixed.repartition("shard").sortWithinPartitions("shard", F.xxhash64("_order", "_round"))
        .select(*[c for c in docs.columns if c not in ("words", "shard")], "words", "shard")
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all sources, weighted 5, 2 and 1 in turn, takes of every
    document, and the shards that take it, one for each time."""
    folder = work_folder(spark, "source-mix")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    # Words are counted once; the mix of ids needs no texts.
    docs.select("doc_id", "source", word_count("text").alias("size")).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    targets = source_targets(sizes, weights=(5, 2, 1), words_col="size")
    taken = mix_sources(sizes, targets, words_col="size").groupBy("doc_id").agg(
        F.sum("words").alias("taken"), F.sort_array(F.collect_list("shard")).alias("shards"))
    known = sizes.alias("d").join(F.broadcast(targets).alias("t"), F.expr("d.source <=> t.source"))
    return known.join(taken.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
        F.coalesce("shards", F.array().cast("array<int>")).alias("shards"))

"""Near duplicates by SimHash fingerprints.

A text's 64-bit fingerprint has each bit set that is set in over half of its
shingles' hashes. Fingerprints at most ``distance`` bits apart are linked, and
linked documents form groups.

Links are found by the pigeonhole principle: of ``blocks`` blocks of bits, two
such fingerprints agree on all but ``distance`` of them, so they share the
bits of at least one choice of ``blocks - distance`` blocks. The fingerprints
are joined on each choice and the bit distance is checked. Where very many
fingerprints agree on a choice (variants of one page), the bits that the
choice leaves open are cut into blocks in turn, as often as it takes: near
fingerprints share a choice of those as well, so no link is lost, and pairs are
only compared in small groups.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dealflow.operators.components import connected_components
from dealflow.session import ensure_checkpoint_dir

BITS = 64


def fingerprint_of(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of one text: words lie between ASCII white space, A-Z are
    lower-cased, shingles hash with XXH64 (seed 42). A text with fewer words
    than a shingle has one shingle; one without words gives 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words, shingle_words = [b" ".join(words)], 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text, shingle_words: int = 3):
    """Column of fingerprints (64 bits as a signed long) of a text column."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py(), shingle_words) for t in texts], pa.int64())

    return fingerprints(text)


def _split(groups: DataFrame, width: int, distance: int, blocks: int) -> tuple[DataFrame, int]:
    """Deals each fingerprint ``f`` of a group ``key`` out to one smaller group
    for every choice of blocks that a near fingerprint may share with it.
    ``open`` holds the ``width`` bits on which a group may still differ; the
    second result is their number afterwards. Groups are named by a hash: were
    two to get one name, only more pairs would be compared."""
    edges = [width * i // blocks for i in range(blocks + 1)]
    sizes = [hi - lo for lo, hi in zip(edges, edges[1:])]
    options, widest = [], 0
    for choice, apart in enumerate(combinations(range(blocks), distance)):
        shared, still_open, filled = F.col("open"), F.lit(0).cast("bigint"), 0
        for i in apart:
            block = F.shiftrightunsigned("open", edges[i]).bitwiseAND(F.lit((1 << sizes[i]) - 1))
            shared = shared.bitwiseXOR(F.shiftleft(block, edges[i]))
            still_open = still_open.bitwiseOR(F.shiftleft(block, filled))
            filled += sizes[i]
        options.append(F.struct(F.xxhash64("key", F.lit(choice), shared).alias("key"), still_open.alias("open")))
        widest = max(widest, filled)
    return groups.select("f", F.explode(F.array(*options)).alias("part")).select("f", "part.*"), widest


def near_links(fingerprints: DataFrame, distance: int = 3, blocks: int = 6, crowd: int = 500) -> DataFrame:
    """All links ``a`` < ``b`` between distinct fingerprints (one column ``f``)
    that are at most ``distance`` bits apart. ``blocks`` must be greater than
    ``distance``. Groups of over ``crowd`` fingerprints are split further before
    pairs are compared."""
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    groups, width, found = fingerprints.select("f", F.lit(0).cast("bigint").alias("key"), F.col("f").alias("open")), BITS, []
    while True:
        groups, width = _split(groups, width, distance, blocks)
        sizes = groups.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
        groups = groups.join(sizes, "key").checkpoint()
        # Fingerprints that differ in so few bits are all near, and few.
        small = groups if width <= distance else groups.where(F.col("n") <= crowd)
        found.append(small.select("key", F.col("f").alias("a")).join(small.select("key", F.col("f").alias("b")), "key")
                     .where((F.col("a") < F.col("b")) & near).select("a", "b"))
        groups = groups.where(F.col("n") > crowd)
        if width <= distance or groups.isEmpty():
            return reduce(DataFrame.union, found).distinct()


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, distance: int, blocks: int) -> DataFrame:
    """Per document its ``id``, ``h`` (a hash that tells texts with one id
    apart), fingerprint ``f`` and ``first``: the id and hash of its group's first
    document. Null ids come last."""
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("h"),
                       simhash(F.col(text_col), shingle_words).alias("f")).checkpoint()
    first = F.struct(F.col("id").isNull().alias("no_id"), "id", "h")
    texts = rows.groupBy("f").agg(F.min(first).alias("own_first")).checkpoint()
    groups = connected_components(near_links(texts.select("f"), distance, blocks)).withColumnRenamed("node", "f")
    grouped = texts.join(groups, "f", "left").withColumn("component", F.coalesce("component", "f"))
    firsts = grouped.groupBy("component").agg(F.min("own_first").alias("first"))
    return rows.join(grouped.join(firsts, "component").select("f", "first"), "f")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    distance: int = 3, blocks: int = 6) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that links reach, its own included.

    Null, empty and blank texts have fingerprint zero and are linked like any
    other. Repeated rows give repeated rows. A null id never names a group
    unless the group has no other. Other columns are ignored."""
    return _grouped(docs, id_col, text_col, shingle_words, distance, blocks).select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                         distance: int = 3, blocks: int = 6) -> DataFrame:
    """The documents, all columns, with only the smallest id of each group of
    near duplicates. Of several texts with that id, one stays; of rows that
    repeat both id and text, a hash of all columns decides which one."""
    found = _grouped(docs, id_col, text_col, shingle_words, distance, blocks)
    stays = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("h") == F.col("first.h"))
    keys = found.groupBy("id", "h").agg(F.first(stays).alias("stays"), F.count("*").alias("n")).where("n > 1 OR NOT stays").checkpoint()

    def matching(keys: DataFrame, how: str) -> DataFrame:
        return docs.join(keys, docs[id_col].eqNullSafe(keys["id"]) & (F.xxhash64(docs[text_col]) == keys["h"]), how)

    # Only repeated rows are grouped, so other texts aren't shuffled for it.
    repeated = matching(keys.where("stays"), "left_semi")
    one = repeated.groupBy(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_h")).agg(
        F.min_by(F.struct(*docs.columns), F.xxhash64(*docs.columns)).alias("_row"))
    return matching(keys, "left_anti").union(one.select("_row.*"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash fingerprint (three-word shingles) and
    the group of near duplicates (3 bits) that it belongs to."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))

"""Shards of nearly equal size in one global order, by histogram sort.

Rows are ordered by their text's hash and then their id, so equal texts lie
side by side. The shards' boundaries in that order are found by counting: each
round counts the exact bytes and rows below some candidate keys in all
partitions, and puts the next candidates where a boundary must lie, until each
is close enough to its place. A boundary amid equal texts then moves beside
them, unless they are too many. The counting reads a narrow table of keys and
sizes; the documents themselves are exchanged once, when all boundaries are
known.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.session import ensure_checkpoint_dir

KEY_END = 1 << 128


def _keys(hashes: pa.Array, ids: pa.Array) -> np.ndarray:
    """16-byte keys that sort by hash, then id; a missing id comes first."""
    ids = ids.fill_null(np.iinfo(np.int64).min)
    halves = [np.asarray(x).view(np.uint64) ^ np.uint64(1 << 63) for x in (hashes, ids)]
    return np.stack(halves, axis=1).astype(">u8").view("S16").ravel()


def _as_keys(numbers: list[int]) -> np.ndarray:
    return np.array([n.to_bytes(16, "big") for n in numbers], "S16")


def _as_number(key: bytes) -> int:
    return int.from_bytes(key.ljust(16, b"\0"), "big")


def _histogram(keys: DataFrame, probes: list[int]) -> list:
    """For each stretch between probes that has rows: its number, bytes, rows,
    first and last key. Each task sends one row for each stretch it met."""
    edges = _as_keys(probes)

    def count(batches):
        size, rows = np.zeros(len(edges) + 1, np.int64), np.zeros(len(edges) + 1, np.int64)
        first: dict[int, bytes] = {}
        last: dict[int, bytes] = {}
        for batch in batches:
            own = _keys(batch["h"], batch["id"])
            order = np.argsort(own)
            own, sizes = own[order], np.asarray(batch["size"])[order]
            part = np.searchsorted(edges, own, side="right")
            np.add.at(size, part, sizes)
            np.add.at(rows, part, 1)
            found, start = np.unique(part, return_index=True)
            for k, lo, hi in zip(found.tolist(), start, [*start[1:], len(own)]):
                first[k] = min(own[lo], first.get(k, own[lo]))
                last[k] = max(own[hi - 1], last.get(k, own[hi - 1]))
        full = sorted(first)
        pad = lambda key: bytes(key).ljust(16, b"\0")
        yield pa.RecordBatch.from_arrays(
            [pa.array(full, pa.int32()), pa.array(size[full]), pa.array(rows[full]),
             pa.array([pad(first[k]) for k in full], pa.binary()), pa.array([pad(last[k]) for k in full], pa.binary())],
            names=["part", "bytes", "rows", "first", "last"])

    counted = keys.mapInArrow(count, "part int, bytes bigint, rows bigint, first binary, last binary")
    return counted.groupBy("part").agg(F.sum("bytes"), F.sum("rows"), F.min("first"), F.max("last")).sort("part").collect()


def find_splitters(keys: DataFrame, total: int, parts: int, tolerance: int, probes: int = 32) -> list[tuple[int, int]]:
    """``parts - 1`` boundaries, as (key, rows below it), that cut the rows of
    ``keys`` (h, id, size) into parts of equal bytes. Each lies within
    ``tolerance`` bytes of its place, or at the row edge nearest to it."""
    wanted = {i: total * i // parts for i in range(1, parts)}
    inside = {i: (0, KEY_END) for i in wanted}
    found: dict[int, tuple[int, int]] = {}
    while inside:
        share: dict[tuple[int, int], int] = {}
        for span in inside.values():
            share[span] = share.get(span, 0) + probes
        candidates = sorted({lo + (hi - lo) * k // (n + 1) for (lo, hi), n in share.items() for k in range(1, n + 1)}
                            | {x for span in share for x in span if 0 < x < KEY_END})
        below, size, rows = [], 0, 0  # (bytes, rows) below each stretch that has rows, and what it holds
        for part, part_bytes, part_rows, first, last in _histogram(keys, candidates):
            below.append((size, rows, part_bytes, part_rows, _as_number(first), _as_number(last)))
            size, rows = size + part_bytes, rows + part_rows
        starts = [b[0] for b in below]
        for i in list(inside):
            at, under, held, n, first, last = below[max(0, bisect_right(starts, wanted[i]) - 1)]
            before, after = wanted[i] - at, at + held - wanted[i]
            if min(before, after) <= tolerance or first == last:
                found[i] = (first, under) if before <= after else (last + 1, under + n)
                del inside[i]
            else:
                inside[i] = (first, last + 1)
    return [found[i] for i in sorted(found)]


def _around_groups(keys: DataFrame, splitters: list[tuple[int, int]], most: int) -> list[tuple[int, int]]:
    """The boundaries, moved to the nearer edge of the group of equal hashes that
    they cut, unless that group has over ``most`` bytes."""
    def parts(key: int) -> tuple[int, int]:
        return (key >> 64) - (1 << 63), (key & (1 << 64) - 1) - (1 << 63)

    # As many rows as there are boundaries.
    cuts = keys.sparkSession.createDataFrame([(key.to_bytes(17, "big"), *parts(key)) for key, _ in splitters if key < KEY_END],
                                             "key binary, h bigint, cut_id bigint")
    below = F.coalesce("id", F.lit(-(1 << 63))) < F.col("cut_id")
    held = keys.join(F.broadcast(cuts), "h").groupBy("key").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows"),
        F.sum(F.when(below, F.col("size")).otherwise(0)).alias("bytes_below"), F.count_if(below).alias("rows_below"))
    groups = {int.from_bytes(r["key"], "big"): r for r in held.collect()}
    moved = []
    for key, rows in splitters:
        group = groups.get(key)
        if group and group["bytes"] <= most:
            up = 2 * group["bytes_below"] > group["bytes"]
            key = ((key >> 64) + up) << 64
            rows += (group["rows"] if up else 0) - group["rows_below"]
        moved.append((key, rows))
    return moved


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", overhead: int = 8,
                   tolerance: float = 0.01, group_share: float = 0.1, piece_bytes: int = 1 << 30) -> DataFrame:
    """The documents with ``size`` (UTF-8 bytes plus ``overhead``), ``shard``
    from 0 and ``slot``, the row's place in its shard from 0.

    Each boundary lies within ``tolerance`` of a shard's size from its place,
    or at the nearest row if rows are larger than that. Equal texts stay in one
    shard, for which a boundary may move by half their bytes, unless they fill
    over ``group_share`` of a shard. Shards of over
    ``piece_bytes`` are sorted in several tasks. A null text has no bytes.
    Rows that repeat both text and id are never separated; a missing id comes
    first among equal texts. Columns named size,
    shard or slot are replaced; an empty table gives an empty result."""
    ensure_checkpoint_dir(docs.sparkSession)
    hashed, size = F.xxhash64(text_col), (F.coalesce(F.octet_length(text_col), F.lit(0)) + overhead).cast("bigint")
    keys = docs.select(hashed.alias("h"), F.col(id_col).cast("bigint").alias("id"), size.alias("size")).checkpoint()
    total = keys.agg(F.sum("size")).first()[0] or 0
    pieces = max(1, -(-total // (shards * piece_bytes)))
    splitters = find_splitters(keys, total, shards * pieces, int(tolerance * total / shards)) if total else []
    splitters = _around_groups(keys, splitters, int(group_share * total / shards)) if splitters else []
    edges = _as_keys([key for key, _ in splitters])
    rows_below = np.array([0, *(rows for _, rows in splitters)], np.int64)
    # A piece's first slot: the rows between its shard's start and its own.
    first_slot = rows_below - rows_below[np.arange(len(rows_below)) // pieces * pieces]

    @F.arrow_udf("piece int, first_slot bigint")
    def place(hashes: pa.Array, ids: pa.Array) -> pa.Array:
        piece = np.searchsorted(edges, _keys(hashes, ids), side="right")
        return pa.StructArray.from_arrays([pa.array(piece, pa.int32()), pa.array(first_slot[piece])], ["piece", "first_slot"])

    order = Window.partitionBy("_place.piece").orderBy("_hash", id_col)
    return (
        docs.withColumn("_hash", hashed)
        .withColumn("_place", place("_hash", F.col(id_col).cast("bigint")))
        .withColumn("size", size)
        .withColumn("slot", F.col("_place.first_slot") + F.row_number().over(order) - 1)
        .withColumn("shard", F.floor(F.col("_place.piece") / pieces).cast("int"))
        .drop("_hash", "_place")
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return shard_by_bytes(docs, shards=24).select(
        "doc_id", "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

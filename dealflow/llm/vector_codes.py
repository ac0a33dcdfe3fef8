"""Compression of vectors to a few bytes by product quantisation, in whole numbers.

Vectors are cut into equal parts. Each part position has a codebook, and a part
is stored as the number of its nearest entry. Codebooks are learned by Lloyd's
rounds: assign all parts, then move each entry to its parts' mean, rounded down.

Vectors are stored in chunks once. In a chunk, each position's parts lie in the
order of a Hilbert curve, so neighbours are alike, and every ``BLOCK`` of them
has a box (its least and greatest values) and a sum. A round compares boxes with
entries first. Entries that are too far for every part in a block aren't looked
at, and a block with a single entry left is counted by its sum. The rest is
compared exactly. All numbers are integers, so the order in which tasks add them
up doesn't change the codebooks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.session import work_folder

CHUNK = 1 << 14
BLOCK = 64
SCALE = 4096
# Values beyond this count as this, so that no distance overflows 64 bits.
MOST = 1 << 27


def whole_parts(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Vectors (a row each) as integers, cut into parts: part, vector, value."""
    n, size = vectors.shape
    width = -(-size // parts)
    out = np.zeros((n, parts * width), np.int64)
    out[:, :size] = np.clip(np.floor(vectors.astype(np.float64) * SCALE), -MOST, MOST)
    return out.reshape(n, parts, width).transpose(1, 0, 2)


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """An order of points (a row each) along a Hilbert curve through their box,
    by Skilling's transform of coordinates. Beyond 32 values a point the rest is
    ignored; the order only affects speed."""
    x = points[:, :32].T
    bits = min(8, 64 // len(x))
    low, high = x.min(axis=1, keepdims=True), x.max(axis=1, keepdims=True)
    x = (x - low) * ((1 << bits) - 1) // np.maximum(high - low, 1)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(len(x)):
            swapped = np.where(x[i] >> bit & 1, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(x[i] >> bit & 1, below, swapped)
            if i:
                x[i] ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned
    key = np.zeros(len(points), np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << np.uint64(1) | (axis >> bit & 1).astype(np.uint64)
    return np.argsort(key, kind="stable")


class Blocks:
    """The parts of one position in one chunk, in blocks along the curve. The
    last block is filled up with its last part, which ``n`` leaves out."""

    def __init__(self, parts: np.ndarray):
        self.n, width = parts.shape
        filled = np.concatenate([parts, np.repeat(parts[-1:], -self.n % BLOCK, axis=0)])
        self.values = filled.reshape(-1, BLOCK, width)
        self.low, self.high = self.values.min(axis=1), self.values.max(axis=1)
        self.sums = np.add.reduceat(parts, np.arange(0, self.n, BLOCK), axis=0)
        self.sizes = np.minimum(BLOCK, self.n - np.arange(0, self.n, BLOCK))

    def shortlists(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each block its entries, those that may be the nearest to a part of
        it first and in ascending order, and how many these are."""
        under, over = self.low[:, None] - entries, entries - self.high[:, None]
        nearest = (np.maximum(np.maximum(under, over), 0) ** 2).sum(axis=2)
        farthest = (np.maximum(np.abs(under), np.abs(over)) ** 2).sum(axis=2)
        close = nearest <= farthest.min(axis=1, keepdims=True)
        return np.argsort(~close, axis=1, kind="stable"), close.sum(axis=1)

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry, the lowest of equals, and its squared
        distance, for each part in curve order."""
        codes, errors = (np.empty(self.values.shape[:2], np.int64) for _ in range(2))
        listed, counts = self.shortlists(entries)
        for k in np.unique(counts):
            blocks = np.flatnonzero(counts == k)
            chosen = listed[blocks, :k]
            away = ((self.values[blocks][:, :, None] - entries[chosen][:, None]) ** 2).sum(axis=3)
            best = away.argmin(axis=2)
            codes[blocks] = np.take_along_axis(chosen, best, axis=1)
            errors[blocks] = np.take_along_axis(away, best[:, :, None], axis=2)[:, :, 0]
        return codes.ravel()[:self.n], errors.ravel()[:self.n]

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many parts each entry has, and their sums."""
        listed, counts = self.shortlists(entries)
        number, total = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
        alone = counts == 1
        np.add.at(number, listed[alone, 0], self.sizes[alone])
        np.add.at(total, listed[alone, 0], self.sums[alone])
        for k in np.unique(counts[~alone]):
            blocks = np.flatnonzero(counts == k)
            chosen, values = listed[blocks, :k], self.values[blocks]
            away = ((values[:, :, None] - entries[chosen][:, None]) ** 2).sum(axis=3)
            codes = np.take_along_axis(chosen, away.argmin(axis=2), axis=1)
            codes[np.arange(BLOCK) >= self.sizes[blocks][:, None]] = -1
            for entry in np.unique(chosen):
                own = values[codes == entry]
                number[entry] += len(own)
                total[entry] += own.sum(axis=0)
        return number, total


def _store_chunks(vectors: DataFrame, parts: int, folder: str) -> DataFrame:
    """Chunks of vectors: their ids and groups, and for each position the parts
    along the curve with their places in the chunk."""

    def chunk(ids: list, groups: list, rows: list[np.ndarray]) -> pa.RecordBatch:
        cut = whole_parts(np.concatenate(rows), parts)
        orders = np.stack([hilbert_order(p) for p in cut])
        ordered = np.take_along_axis(cut, orders[:, :, None], axis=1)
        return pa.RecordBatch.from_arrays(
            [pa.array([ids], pa.list_(pa.int64())), pa.array([groups], pa.list_(pa.string())),
             pa.array([orders.astype("<i4").tobytes()]), pa.array([ordered.astype("<i4").tobytes()])],
            names=["ids", "groups", "orders", "values"])

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, groups, rows = [], [], []
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                part = batch.slice(at, CHUNK)
                if ids and len(ids) + len(part) > CHUNK:
                    yield chunk(ids, groups, rows)
                    ids, groups, rows = [], [], []
                ids += part["id"].to_pylist()
                groups += part["group"].to_pylist()
                rows.append(np.asarray(part["vector"].flatten()).reshape(len(part), -1))
        if ids:
            yield chunk(ids, groups, rows)

    vectors.mapInArrow(store, "ids array<bigint>, groups array<string>, orders binary, values binary").write.parquet(folder)
    return vectors.sparkSession.read.parquet(folder)


def _positions(batch: pa.RecordBatch, parts: int) -> Iterator[tuple[int, list[tuple[np.ndarray, Blocks]]]]:
    """For each chunk of a batch its row, and each position's order and blocks."""
    for row in range(len(batch)):
        orders, values = (np.frombuffer(batch[c][row].as_py(), "<i4").astype(np.int64) for c in ("orders", "values"))
        orders = orders.reshape(parts, -1)
        values = values.reshape(parts, orders.shape[1], -1)
        yield row, [(o, Blocks(v)) for o, v in zip(orders, values)]


def _next_codebooks(chunks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The entries after one round; those without parts stay."""
    shape = codebooks.shape

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, total = np.zeros(shape[:2], np.int64), np.zeros(shape, np.int64)
        for batch in batches:
            for _, positions in _positions(batch, shape[0]):
                for p, (_, blocks) in enumerate(positions):
                    more, sums = blocks.totals(codebooks[p])
                    number[p] += more
                    total[p] += sums
        flat = np.concatenate([number[:, :, None], total], axis=2).reshape(shape[0] * shape[1], -1)
        yield pa.RecordBatch.from_pydict({"entry": np.repeat(np.arange(len(flat)), flat.shape[1]),
                                          "place": np.tile(np.arange(flat.shape[1]), len(flat)), "total": flat.ravel()})

    # As many rows as the codebooks have numbers, whatever the number of vectors.
    sums = chunks.mapInArrow(count, "entry bigint, place bigint, total bigint").groupBy("entry", "place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    found = {(r["entry"], r["place"]): int(r["total"]) for r in sums.collect()}
    after = codebooks.copy()
    for p, e, i in np.ndindex(shape):
        entry = p * shape[1] + e
        if found.get((entry, 0)):
            after[p, e, i] = found[entry, i + 1] // found[entry, 0]
    return after


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label",
                     parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors and the codebooks (part, entry, value).

    The codes have the id, ``code`` (two hex digits for each part), ``error``
    (squared distance from the entries that the code names) and ``group_error``,
    the sum of errors over equal values of ``group_col``, nulls together. Values
    are taken as whole multiples of 1/4096, rounded down. Codebooks begin with
    the vectors of the smallest ids, null ids last; with fewer vectors than
    ``entries`` they are shorter.

    Vectors that are null or empty, hold null, infinite or undefined values, or
    have another length than the first one take no part. Repeated rows count
    each time. Where a length doesn't divide into equal parts, zeros fill the last
    one. Values beyond 32768 count as that. Other columns are ignored."""
    spark, folder = vectors.sparkSession, work_folder(vectors.sparkSession, "vector-codes")
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(group_col).cast("string").alias("group"),
                          F.col(vector_col).alias("vector")).where((F.size(vector_col) > 0) & finite)
    order = [F.col("id").asc_nulls_last(), "vector"]
    first = kept.orderBy(*order).first()
    codes = "id bigint, group string, code string, error bigint"
    if first is None:
        coded = spark.createDataFrame([], codes)
        return coded.select(F.col("id").alias(id_col), "code", "error", F.col("error").alias("group_error")), np.zeros((parts, 0, 0), np.int64)
    kept = kept.where(F.size("vector") == len(first["vector"]))
    seeds = np.array([r["vector"] for r in kept.orderBy(*order).limit(entries).collect()])
    codebooks = whole_parts(seeds, parts)
    chunks = _store_chunks(kept, parts, f"{folder}/chunks")
    for _ in range(rounds):
        codebooks = _next_codebooks(chunks, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, positions in _positions(batch, parts):
                ids, groups = batch["ids"][row].values, batch["groups"][row].values
                code, error = np.zeros((len(ids), parts), np.uint8), np.zeros(len(ids), np.int64)
                for p, (places, blocks) in enumerate(positions):
                    own, away = blocks.assign(codebooks[p])
                    code[places, p] = own
                    error[places] += away
                yield pa.RecordBatch.from_arrays([ids, groups, pa.array([c.tobytes().hex() for c in code]), pa.array(error)],
                                                 names=["id", "group", "code", "error"])

    chunks.mapInArrow(encode, codes).write.parquet(f"{folder}/codes")
    coded = spark.read.parquet(f"{folder}/codes")
    sums = coded.groupBy(F.col("group").alias("_group")).agg(F.sum("error").alias("group_error"))
    return coded.join(sums, F.col("group").eqNullSafe(F.col("_group"))).select(
        F.col("id").alias(id_col), "code", "error", "group_error"), codebooks


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as eight codes, with its error, its label's error and the
    digest of the codebooks."""
    coded, codebooks = compress_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.select("vec_id", "code", "error", F.col("group_error").alias("label_error"),
                        F.lit(digest).alias("codebooks_sha256"))

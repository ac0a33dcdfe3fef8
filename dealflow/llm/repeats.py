"""Removal of long passages that occur more than once, across and within texts.

A passage repeats if a string of ``span`` bytes starts at two places. This is
the question a suffix array answers, and it is answered here by bucket-pointer
refinement: suffixes start in buckets by their first bytes, and each round parts
a bucket by the bucket identifiers found at later offsets. Three things make it
fit a cluster.

An identifier is a 128-bit hash. That of a string is mixed from those of two
shorter ones inside it, the second at a later offset, which are mixed from
shorter ones in turn. So a task refines its suffixes without asking others.

Suffixes go through the first rounds in runs. Of the grams (a quarter of
``span``) in each string, the one with the least hash is its anchor. Equal
strings have equal anchors, so a run of strings with one anchor starts in the
bucket of that gram. A bucket with one run is finished. Runs that are alike as a
whole repeat as a whole, and one of them stands for all from then on. What
remains is cut into shorter runs, finally into single strings, and refined again.

Buckets are only counted, never held in one place, so a passage that a third of
all texts share costs no task more than others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.session import work_folder

# Texts are read in pieces of about so many bytes, which bounds the memory for one.
PIECE = 1 << 18
_ODD = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F]
_U = np.uint64


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, _U)
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done:done + more] = out[:more] * _U(pow(base, done, 1 << 64))
        done += more
    return out


class Identifiers:
    """Identifiers of the substrings of one piece of text, in two lanes of 64
    bits. They depend on the substring alone."""

    _tables: dict[int, list] = {}

    def __init__(self, content: bytes, gram: int):
        self.gram = gram
        letters = np.frombuffer(content, np.uint8)
        n = len(letters)
        self.lanes = []
        for values, up, down in self._lanes(n + 1):
            sums = np.zeros(n + 1, _U)
            np.cumsum(values[letters] * down[:n], out=sums[1:])
            grams = (sums[gram:] - sums[:-gram]) * up[:n - gram + 1]
            grams ^= grams >> _U(29)
            grams *= _U(0xBF58476D1CE4E5B9)
            grams ^= grams >> _U(32)
            self.lanes.append(grams)

    @classmethod
    def _lanes(cls, n: int) -> list:
        size = 1 << max(12, (n - 1).bit_length())
        if size not in cls._tables:
            draw = np.random.default_rng(5)
            cls._tables[size] = [(draw.integers(0, 1 << 63, 256, dtype=_U) * _U(2) + _U(1), _powers(odd, size),
                                  _powers(pow(odd, -1, 1 << 64), size)) for odd in _ODD]
        return cls._tables[size]

    def of(self, start: np.ndarray, length: np.ndarray | int, lane: int) -> np.ndarray:
        """Those of the strings at ``start``. All lengths must lie between one
        doubling of the gram and the next."""
        half = self.gram
        while 2 * half <= np.min(length, initial=1 << 62):
            half *= 2
        return self._joined(start, length, half, lane)

    def _joined(self, start: np.ndarray, length: np.ndarray | int, half: int, lane: int) -> np.ndarray:
        if half < self.gram:
            return self.lanes[lane][start]
        later = start + (length - half)
        first = self._joined(start, half, half // 2, lane)
        second = self._joined(later, half, half // 2, lane)
        mixed = (first ^ (second >> _U(31)) ^ (second << _U(33))) * _U(_ODD[lane]) + second
        return mixed ^ (mixed >> _U(32))


def anchored_runs(ids: Identifiers, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of neighbouring strings of ``span`` bytes that share their
    anchor begin, and the anchors' places. The anchor is the first of the grams
    in a string with the least hash."""
    width = span - ids.gram + 1
    ranked = (ids.lanes[0] >> _U(20) << _U(20)) | np.arange(len(ids.lanes[0]), dtype=_U)
    n = len(ranked)
    blocks = np.full(-(-n // width) * width, ~_U(0), _U)
    blocks[:n] = ranked
    blocks = blocks.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    strings = n - width + 1
    anchor = np.minimum(onward[:strings], upto[width - 1:width - 1 + strings]) & _U((1 << 20) - 1)
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    return first, anchor[first].astype(np.int64)


def _stretches(contents: Iterator[tuple[int, bytes]], beyond: int) -> Iterator[tuple[bytes, np.ndarray]]:
    """Texts (number and content) joined into pieces of about ``PIECE`` bytes.
    Long texts are cut into stretches of that many starts, with ``beyond`` bytes
    after the last one. Gives each piece and, for each stretch in it, its text's
    number, its start in the text, its start in the piece, its length and whether
    it is the text's last."""
    parts, table, held = [], [], 0
    for number, content in contents:
        for offset in range(0, max(1, len(content) - beyond), PIECE):
            part = content[offset:offset + PIECE + beyond]
            parts.append(part)
            table.append((number, offset, held, len(part), offset + PIECE + beyond >= len(content)))
            held += len(part)
            if held >= PIECE:
                yield b"".join(parts), np.array(table).T
                parts, table, held = [], [], 0
    if parts:
        yield b"".join(parts), np.array(table).T


RUN = "bucket bigint, whole_a bigint, whole_b bigint, text_key binary, first int, last int, anchor int, known boolean"


def _runs_of(ids: Identifiers, keys: pa.Array, number, shift, bucket, first, last, anchor, known, span: int) -> pa.RecordBatch:
    """Runs at places in a piece as rows, at places in their texts."""
    whole = [ids.of(first, last - first + span, lane).view(np.int64) for lane in (0, 1)]
    places = [pa.array(x + shift, pa.int32()) for x in (first, last, anchor)]
    columns = [pa.array(bucket.view(np.int64)), *map(pa.array, whole), keys.take(pa.array(number)), *places, pa.array(known)]
    return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in RUN.split(", ")])


def _first_runs(texts: DataFrame, span: int, gram: int) -> DataFrame:
    """The runs of every text (``text_key``, ``text``), in the buckets of their
    anchors."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = ((i, t.as_py().encode()) for i, t in enumerate(batch["text"]))
            for piece, (number, offset, start, size, _) in _stretches(contents, span - 1):
                ids = Identifiers(piece, gram)
                begin, anchor = anchored_runs(ids, span)
                # Strings that cross from one stretch to the next don't count.
                beyond = start + size - span + 1
                edges = np.unique(np.concatenate([begin, start, beyond]))
                first, last = edges[:-1], edges[1:] - 1
                stretch = np.searchsorted(start, first, side="right") - 1
                inside = first < beyond[stretch]
                first, last, stretch = first[inside], last[inside], stretch[inside]
                anchor = anchor[np.searchsorted(begin, first, side="right") - 1]
                yield _runs_of(ids, batch["text_key"], number[stretch], (offset - start)[stretch], ids.lanes[0][anchor],
                               first, last, anchor, np.zeros(len(first), bool), span)

    return texts.select("text_key", "text").mapInArrow(find, RUN)


def _cut_runs(texts: DataFrame, runs: DataFrame, span: int, gram: int, width: int) -> DataFrame:
    """The given runs cut where their strings' distance to the anchor is a
    multiple of ``width``, in the buckets of what the strings between two such
    places have in common."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.asarray(batch["runs"].offsets)
            held = batch["runs"].flatten()
            text_first, text_last, text_anchor = (np.asarray(held.field(i)).astype(np.int64) for i in range(3))
            text_known = np.asarray(held.field(3).cast(pa.int8())).astype(bool)
            owner = np.repeat(np.arange(len(batch)), np.diff(ends))
            order = np.lexsort([text_first, owner])
            place = owner[order] << 32 | text_first[order]
            contents = ((i, t.as_py().encode()) for i, t in enumerate(batch["text"]))
            # A run has fewer than ``span`` strings, each of ``span`` bytes.
            for piece, (number, offset, start, _, final) in _stretches(contents, 2 * span):
                lo = np.searchsorted(place, number << 32 | offset)
                hi = np.searchsorted(place, np.where(final, (number + 1) << 32, number << 32 | offset + PIECE))
                stretch = np.repeat(np.arange(len(number)), hi - lo)
                if not len(stretch):
                    continue
                run = order[np.concatenate([np.arange(a, b) for a, b in zip(lo, hi)])]
                shift = (start - offset)[stretch]
                first, last, anchor = text_first[run] + shift, text_last[run] + shift, text_anchor[run] + shift
                most, least = (anchor - first) // width, (anchor - last) // width
                parts = most - least + 1
                of = np.repeat(np.arange(len(run)), parts)
                step = np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)
                begin = anchor[of] - (most[of] - step) * width
                ids = Identifiers(piece, gram)
                yield _runs_of(ids, batch["text_key"], number[stretch][of], -shift[of], ids.of(begin, span - width + 1, 0),
                               np.maximum(first[of], begin - width + 1), np.minimum(last[of], begin), anchor[of],
                               text_known[run][of], span)

    # A text's runs are no more than its bytes, so its list fits where it does.
    listed = runs.groupBy("text_key").agg(F.collect_list(F.struct("first", "last", "anchor", "known")).alias("runs"))
    # Copies of a text would do the same work again.
    distinct = texts.select("text_key", "text").dropDuplicates(["text_key"])
    return distinct.join(listed, "text_key").select("text_key", "text", "runs").mapInArrow(cut, RUN)


def repeated_spans(texts: DataFrame, span: int = 400) -> DataFrame:
    """What repeats in each distinct text: ``text_key`` and ``spans``, a list of
    first and last starts of strings of ``span`` bytes that also start elsewhere.
    ``texts`` has one row for each document: ``text_key``, equal only for equal
    texts, and ``text``."""
    spark, gram, folder = texts.sparkSession, max(1, span // 4), work_folder(texts.sparkSession, "repeats")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = texts.where(F.octet_length("text") >= span)
    runs, found = _first_runs(texts, span, gram), []
    for width in [*([span // 25] if span >= 50 else []), 1, None]:
        runs = stored(runs, f"runs-{len(found)}")
        buckets = runs.groupBy("bucket").agg(
            F.count("*").alias("n"), (F.min("whole_a") != F.max("whole_a")).alias("mixed")).where("n > 1")
        shared = stored(runs.join(buckets.select("bucket", "mixed"), "bucket").drop("bucket"), f"shared-{len(found)}")
        alike = shared.groupBy("whole_a", "whole_b").agg(
            F.count("*").alias("n"), F.first("mixed").alias("mixed"), F.bool_or("known").alias("known"),
            F.min(F.struct("text_key", "first", "last", "anchor")).alias("run"))
        repeats = shared.groupBy("whole_a", "whole_b").agg(F.count("*").alias("n")).where("n > 1")
        found.append(shared.where(~F.col("known")).join(repeats, ["whole_a", "whole_b"], "left_semi")
                     .select("text_key", "first", "last"))
        if width:
            open_runs = alike.where("mixed").select("run.*", (F.col("known") | (F.col("n") > 1)).alias("known"))
            runs = _cut_runs(texts, open_runs, span, gram, width)
    return reduce(DataFrame.union, found).distinct().groupBy("text_key").agg(
        F.collect_list(F.struct("first", "last")).alias("spans"))


def merged(spans: list[dict], span: int) -> list[list[int]]:
    """Stretches of bytes, from and up to, that the spans' strings cover."""
    out: list[list[int]] = []
    for s in sorted(spans, key=lambda s: s["first"]):
        if out and s["first"] <= out[-1][1]:
            out[-1][1] = max(out[-1][1], s["last"] + span)
        else:
            out.append([s["first"], s["last"] + span])
    return out


def remove_repeats(docs: DataFrame, span: int = 400, text_col: str = "text") -> DataFrame:
    """``docs`` with ``removed``, the stretches of bytes (``start``, ``end``)
    covered by strings of ``span`` bytes that also start elsewhere in any text,
    and ``kept``, the bytes that remain.

    All occurrences go, the first one too. Whether a string repeats is judged on
    the texts as given, and no string crosses from one text to the next. A
    repeated row repeats its text. Null texts count as empty; texts shorter than
    ``span`` stay whole. Columns named removed or kept are replaced."""

    @F.arrow_udf("removed array<struct<start:bigint,end:bigint>>, kept binary")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        removed, kept = [], []
        for text, found in zip(texts, spans):
            content, stretches = text.as_py().encode(), merged(found.as_py() or [], span)
            edges = [0, *(x for s in stretches for x in s), len(content)]
            removed.append([{"start": a, "end": b} for a, b in stretches])
            kept.append(b"".join(content[a:b] for a, b in zip(edges[::2], edges[1::2])))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array(removed, kind), pa.array(kept, pa.binary())], ["removed", "kept"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.unhex(F.md5(text)).alias("text_key"), text.alias("text"))
    spans = repeated_spans(keyed, span).withColumnRenamed("text_key", "_key").withColumnRenamed("spans", "_spans")
    found = docs.withColumn("_text_key", F.unhex(F.md5(text))).join(spans, F.col("_text_key") == F.col("_key"), "left")
    return found.withColumn("_cut", cut(text, "_spans")).select(
        *[c for c in docs.columns if c not in ("removed", "kept")], "_cut.removed", "_cut.kept")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses if passages of 400 bytes that occur more than
    once are removed."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) - F.octet_length("kept")).cast("bigint").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

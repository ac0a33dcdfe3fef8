"""Token ids on disk as directly addressable codes.

A token file keeps the ids of many documents. Each id is cut into 8-bit
chunks: level 0 holds every id's lowest chunk, and a bitmap says which ids go
on; level 1 holds the next chunk of those only, and so on. A directory of ranks
(set bits before every 512th position) finds an id's place on the next level,
so any token or run of tokens is read without decoding what lies before it.

File layout, little-endian: the magic, then 64-bit counts of documents, tokens
and levels; document ids (signed 64-bit, the smallest value for null); each
document's end (64-bit, in tokens); then for each level its length (64-bit),
chunks (a byte each), bitmap (lowest bit first) and ranks (64-bit).
"""

from __future__ import annotations

import posixpath
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.llm.vocabularies import Cache, tokenizer_file
from dealflow.session import work_folder

MAGIC = b"DACTOK01"
BLOCK = 512
NO_ID = np.iinfo(np.int64).min


def pack_tokens(doc_ids: list[int | None], documents: list[bytes]) -> bytes:
    """A token file of documents given as little-endian 32-bit ids."""
    rest = np.frombuffer(b"".join(documents), "<u4")
    ends = np.cumsum([len(d) // 4 for d in documents], dtype="<i8")
    levels = []
    total = len(rest)
    while not levels or len(rest):
        more = rest > 0xFF
        counts = np.add.reduceat(more, np.arange(0, len(rest), BLOCK), dtype="<i8") if len(rest) else np.zeros(0, "<i8")
        ranks = np.concatenate([[0], np.cumsum(counts)]).astype("<i8")
        levels += [np.int64(len(rest)).tobytes(), rest.astype(np.uint8).tobytes(),
                   np.packbits(more, bitorder="little").tobytes(), ranks.tobytes()]
        rest = rest[more] >> 8
    ids = np.array([NO_ID if i is None else i for i in doc_ids], "<i8")
    head = np.array([len(documents), total, len(levels) // 4], "<i8")
    return b"".join([MAGIC, head.tobytes(), ids.tobytes(), ends.tobytes(), *levels])


class TokenFile:
    """Random access to a token file; reads only what it is asked for."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        if source.read_at(8, 0) != MAGIC:
            raise ValueError("not a token file")
        docs, self.n_tokens, levels = self._array(8, "<i8", 3).tolist()
        at = 32
        self.doc_ids = [None if i == NO_ID else i for i in self._array(at, "<i8", docs).tolist()]
        self.ends = self._array(at + 8 * docs, "<i8", docs)
        at += 16 * docs
        self._levels = []
        for _ in range(levels):
            n = int(self._array(at, "<i8", 1)[0])
            chunks, bitmap = at + 8, at + 8 + n
            ranks = bitmap + -(-n // 8)
            self._levels.append((chunks, bitmap, ranks))
            at = ranks + 8 * (-(-n // BLOCK) + 1)

    def _array(self, at: int, kind: str, n: int) -> np.ndarray:
        return np.frombuffer(self._source.read_at(n * np.dtype(kind).itemsize, at), kind)

    def _bits(self, bitmap: int, start: int, stop: int) -> np.ndarray:
        held = self._array(bitmap + start // 8, "u1", -(-stop // 8) - start // 8)
        return np.unpackbits(held, bitorder="little")[start % 8:start % 8 + stop - start].astype(bool)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The ids from position ``start`` up to ``stop``."""
        ids = np.zeros(stop - start, "<u4")
        where = np.arange(stop - start)
        for level, (chunks, bitmap, ranks) in enumerate(self._levels):
            if not len(where):
                break
            ids[where] |= self._array(chunks + start, "u1", stop - start).astype("<u4") << np.uint32(8 * level)
            more = self._bits(bitmap, start, stop)
            block = start // BLOCK
            start = int(self._array(ranks + 8 * block, "<i8", 1)[0]) + int(self._bits(bitmap, block * BLOCK, start).sum())
            where = where[more]
            stop = start + len(where)
        return ids

    def document(self, i: int) -> np.ndarray:
        """The ids of the file's ``i``-th document."""
        return self.tokens(int(self.ends[i - 1]) if i else 0, int(self.ends[i]))


# How byte-level vocabularies write a byte: printable ones as themselves, the
# others as the characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_TEXT = dict(zip([b for b in range(256) if b not in _PRINTABLE], range(256, 512)))


@lru_cache(maxsize=1)
def _word_encoder(tokenizer_json: bytes) -> Cache:
    """Ids of text without white space, cached. The tokenizer drops white space
    and never joins across it, so a text's ids are those of its words. It also
    lower-cases, and parts letters from the signs after them, so such forms of a
    word share what is cached for the plain one. Plain words of Latin letters
    need none of the tokenizer's steps but the last."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    encode, merge = tokenizer.encode, tokenizer.model.tokenize

    def ids_of(word: str) -> bytes:
        stem = word.rstrip(punctuation)
        if stem.isalpha() and max(stem) < "\u0250" and "\u0130" not in stem:  # a capital that lower-cases to two characters
            if stem != word:
                return words[stem] + words[word[len(stem):]]
            if word != (plain := word.lower()):
                return words[plain]
            text = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_TEXT)
            return array("I", [t.id for t in merge(text)]).tobytes()
        if word.isascii() and word != word.lower() and "|" not in word:  # special tokens hold a |
            return words[word.lower()]
        return array("I", encode(word, add_special_tokens=False).ids).tobytes()

    words = Cache(ids_of, limit=400_000)
    return words


def write_tokens(docs: DataFrame, folder: str, tokenizer_json: bytes, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text", file_tokens: int = 1 << 23) -> DataFrame:
    """Encode all texts and write them to token files in ``folder``, in
    ascending order of id; returns the table of files.

    A file ends after the document that brings it to ``file_tokens``. Every
    attempt of a task writes files under names of its own, and the table lists
    only those of finished tasks, so a lost executor or a second attempt leaves
    unlisted files but no wrong ones. A null text counts as empty and still has
    its ``end_id``; null ids come first; repeated rows are all written."""
    end = np.uint32(end_id).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        task, number = TaskContext.get().partitionId(), 0
        words = _word_encoder(tokenizer_json)
        ids, encoded, held = [], [], 0

        def flush() -> pa.RecordBatch:
            name = f"tokens-{task:06d}-{number:06d}-{uuid.uuid4().hex}.dac"
            with store.open_output_stream(posixpath.join(root, name)) as out:
                out.write(pack_tokens(ids, encoded))
            return pa.RecordBatch.from_pylist([{"task": task, "number": number, "name": name, "tokens": held // 4}])

        for batch in batches:
            for doc_id, text in zip(batch["id"], batch["text"]):
                text = (text.as_py() or "").replace("\n", " ").replace("\t", " ")
                ids.append(doc_id.as_py())
                encoded.append(b"".join([*map(words.__getitem__, filter(None, text.split(" "))), end]))
                held += len(encoded[-1])
                if held >= 4 * file_tokens:
                    yield flush()
                    ids, encoded, held, number = [], [], 0, number + 1
        if ids:
            yield flush()

    ordered = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id")
    files = ordered.mapInArrow(write, "task bigint, number bigint, name string, tokens bigint")
    files.write.parquet(f"{folder}/files.parquet")
    return docs.sparkSession.read.parquet(f"{folder}/files.parquet")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder of token files: ``doc_id``, ``start`` (tokens
    of all documents before it) and ``tokens`` (little-endian 32-bit ids)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_stream(posixpath.join(root, row["name"])) as source:
                    file = TokenFile(pa.BufferReader(source.read()))
                starts = row["start"] + np.concatenate([[0], file.ends[:-1]])
                for i in range(0, len(starts), 1000):
                    part = range(i, min(i + 1000, len(starts)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(file.doc_ids[i:i + 1000], pa.int64()), pa.array(starts[i:i + 1000], pa.int64()),
                         pa.array([file.document(k).tobytes() for k in part], pa.binary())],
                        names=["doc_id", "start", "tokens"])

    # One row for each file, so a single task can add up where each begins.
    before = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/files.parquet")
    placed = files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0))).select("name", "start")
    return placed.repartition(max(1, files.count())).mapInArrow(read, "doc_id bigint, start bigint, tokens binary")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's word-level ids to token files, each document
    closed by id 1, and report what the files hold."""
    folder = work_folder(spark, "token-files")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    write_tokens(docs, folder, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_tokens(spark, folder).select(
        "doc_id", "start", F.expr("octet_length(tokens) div 4").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))

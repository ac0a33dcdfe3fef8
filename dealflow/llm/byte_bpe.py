"""Byte-level BPE: text to token ids and back, byte for byte.

Texts are cut into pieces (words with their leading space, numbers, runs of
signs or white space, English contractions) without regular expressions. A
table gives each code point a class, and a small automaton over the classes
says where pieces begin. Its transition functions compose associatively, and
only a few dozen different ones arise, so whole blocks of text are scanned at
once: the functions of each block first, then the state at each block's start,
then every state in it. Pieces are merged into tokens by rank and cached. Each
token's byte offset in the text is kept, so a run of tokens decodes alone.
"""

from __future__ import annotations

import base64
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from dealflow.llm.vocabularies import Cache, tokenizer_file

# Classes of characters. A space or other white space has the _LAST class if a
# character that isn't white space follows: the piece before ends there. An
# apostrophe has a class of its own before the letters of a contraction.
LETTER, NUMBER, SIGN, WHITE, SPACE_LAST, WHITE_LAST, SHORT, LONG, BREAK = range(9)
# States: what the character just read belongs to. READY: a piece is complete;
# JOIN: a space that the next word, number or signs take in; MORE_1 and MORE_2:
# letters that a contraction still needs.
READY, IN_LETTERS, IN_NUMBER, IN_SIGNS, IN_WHITE, JOIN, MORE_1, MORE_2 = range(8)
# The code points of Unicode's White_Space property.
WHITE_SPACE = [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character, and whether a piece begins with it."""
    if kind == LETTER and state in (MORE_1, MORE_2):
        return (READY if state == MORE_1 else MORE_1), False
    if kind in (SHORT, LONG) and state not in (IN_SIGNS, JOIN):
        return (MORE_1 if kind == SHORT else MORE_2), True
    if kind in (LETTER, NUMBER, SIGN, SHORT, LONG):
        run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBER}.get(kind, IN_SIGNS)
        return run, state not in (run, JOIN)
    if kind == WHITE:
        return IN_WHITE, state != IN_WHITE
    return (JOIN if kind == SPACE_LAST else READY), True


STEPS = np.array([[_step(s, k)[0] for s in range(8)] for k in range(9)], np.uint8)
BEGINS = np.array([[_step(s, k)[1] for s in range(8)] for k in range(9)])


def _functions() -> tuple[np.ndarray, np.ndarray]:
    """All functions from state to state that texts can compose, the identity
    last of the first ten and one for each class before it, and the table of
    their compositions (the first applied first)."""
    known = [tuple(row) for row in STEPS.tolist()] + [tuple(range(8))]
    place = {f: i for i, f in reversed(list(enumerate(known)))}
    for f in known:  # grows meanwhile
        for g in known[:9]:
            if (h := tuple(g[s] for s in f)) not in place:
                place[h] = len(known)
                known.append(h)
    table = [[place[tuple(g[s] for s in f)] for g in known] for f in known]
    return np.array(known, np.uint8), np.array(table, np.int32)


FUNCTIONS, COMPOSED = _functions()
IDENTITY = 9


def _scan(kinds: np.ndarray, state: int) -> tuple[np.ndarray, int]:
    """The state before each character, and after the last."""
    width = max(1, int(len(kinds) ** 0.5))
    blocks = -(-len(kinds) // width)
    own = np.full(blocks * width, IDENTITY, np.int32)
    own[: len(kinds)] = kinds
    own = np.ascontiguousarray(own.reshape(blocks, width).T)  # a row holds one character of each block
    whole = np.full(blocks, IDENTITY, np.int32)
    for row in own:
        whole = COMPOSED[whole, row]
    starts = np.empty(blocks, np.uint8)
    for i, f in enumerate(whole.tolist()):
        starts[i] = state
        state = int(FUNCTIONS[f, state])
    before = np.empty(own.shape, np.uint8)
    now = starts
    for i, row in enumerate(own):
        before[i] = now
        now = FUNCTIONS[row, now]
    return before.T.ravel()[: len(kinds)], state


@lru_cache(maxsize=1)
def _class_table() -> np.ndarray:
    groups = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((groups.get(unicodedata.category(chr(i))[0], SIGN) for i in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = WHITE
    return table


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def piece_starts(text: str, breaks: np.ndarray, block: int = 1 << 20) -> np.ndarray:
    """Where the pieces of ``text`` begin. ``breaks``: positions of characters
    that part two texts and are pieces of their own."""
    found, state = [], READY
    for at in range(0, len(text), block):
        # Two characters more: a contraction's letters, or what follows white space.
        points = _code_points(text[at:at + block + 2])
        n = min(block, len(text) - at)
        kinds = _class_table()[points]
        parted = breaks[(breaks >= at) & (breaks < at + len(points))] - at
        kinds[parted] = BREAK
        last = np.append(kinds[1:], BREAK)
        last = (kinds == WHITE) & (last != WHITE) & (last != BREAK)
        apostrophes = np.flatnonzero(points == ord("'"))
        ahead = np.append(points, [0, 0])
        one, two = ahead[apostrophes + 1], ahead[apostrophes + 2]
        kinds[last] = np.where(points[last] == 0x20, SPACE_LAST, WHITE_LAST)
        kinds[apostrophes[np.isin(one, _code_points("stmd"))]] = SHORT
        pairs = one << 32 | two
        long = [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")]
        kinds[apostrophes[np.isin(pairs, long)]] = LONG
        before, state = _scan(kinds[:n], state)
        found.append(at + np.flatnonzero(BEGINS[kinds[:n], before]))
    return np.concatenate(found) if found else np.zeros(0, np.int64)


class Vocabulary:
    """Tokens by rank, read from lines of a base64 token and its rank."""

    def __init__(self, lines: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.array([*map(len, tokens)], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.content = np.frombuffer(b"".join(tokens), np.uint8)
        self.merged = Cache(self._merge)

    def _merge(self, piece: str) -> bytes:
        """Ids of one piece: of all neighbours, those with the lowest rank
        merge first, the leftmost of equals."""
        text, ranks = piece.encode(), self.ranks
        if text in ranks:
            return np.uint32(ranks[text]).tobytes()
        parts: list[bytes | None] = [text[i:i + 1] for i in range(len(text))]
        after, before = [*range(1, len(parts) + 1)], [*range(-1, len(parts) - 1)]
        pairs = [(r, i, text[i:i + 2]) for i in range(len(parts) - 1) if (r := ranks.get(text[i:i + 2])) is not None]
        heapify(pairs)
        while pairs:
            _, i, pair = heappop(pairs)
            j = after[i]
            if parts[i] is None or j >= len(parts) or parts[i] + parts[j] != pair:
                continue  # one of the two has merged meanwhile
            parts[i], parts[j], after[i] = pair, None, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < len(parts) and (r := ranks.get(new := parts[left] + parts[after[left]])) is not None:
                    heappush(pairs, (r, left, new))
        return np.array([ranks[p] for p in parts if p], "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, little-endian 32-bit."""
        ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
        joined = "\n".join([*texts, ""])
        starts = piece_starts(joined, ends - 1)
        cuts = starts.tolist()
        ids = list(map(self.merged.__getitem__, map(joined.__getitem__, map(slice, cuts, cuts[1:] + [len(joined)]))))
        last = np.searchsorted(starts, ends - 1).tolist()
        return [b"".join(ids[i:j]) for i, j in zip([0, *(k + 1 for k in last)], last)]

    def offsets(self, ids: bytes) -> bytes:
        """Where each token begins in the text's UTF-8 bytes, little-endian 32-bit."""
        lengths = self.lengths[np.frombuffer(ids, "<u4")]
        return (np.cumsum(lengths) - lengths).astype("<u4").tobytes()

    def decode(self, ids: bytes, offsets: bytes, block: int = 1 << 18) -> bytes:
        """The bytes of a run of tokens, each put at its offset from the first."""
        tokens, at = np.frombuffer(ids, "<u4"), np.frombuffer(offsets, "<u4").astype(np.int64)
        if not len(tokens):
            return b""
        out = np.empty(int(at[-1] - at[0] + self.lengths[tokens[-1]]), np.uint8)
        for i in range(0, len(tokens), block):
            part, own = tokens[i:i + block], at[i:i + block] - at[0]
            lengths = self.lengths[part]
            shift = np.repeat(self.starts[part] - own, lengths)
            place = np.arange(own[0], own[0] + len(shift))
            out[place] = self.content[place + shift]
        return out.tobytes()


@lru_cache(maxsize=1)
def load_vocabulary(lines: bytes) -> Vocabulary:
    return Vocabulary(lines)


def encode_texts(docs: DataFrame, vocabulary: bytes, text_col: str = "text", decode: bool = False,
                 characters: int = 1 << 18) -> DataFrame:
    """``docs`` with ``ids`` (little-endian 32-bit), ``offsets`` (where each
    token begins in the UTF-8 text, in the same form) and, with ``decode``,
    ``decoded``: the bytes that the ids stand for.

    A null or empty text has no tokens. All rows stay, repeated ones too;
    columns with the new names are replaced. Rows are worked on and passed on
    in groups of about so many ``characters``; a longer text stands alone."""
    added = ["ids", "offsets"] + ["decoded"] * decode
    kept = docs.drop(*added)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = load_vocabulary(vocabulary)
        for batch in batches:
            lengths = pc.fill_null(pc.utf8_length(batch[text_col]), 0).to_numpy(zero_copy_only=False)
            group = np.cumsum(lengths) // characters
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]
            for rows in (batch.slice(i, j - i) for i, j in zip(cuts, cuts[1:]) if j > i):
                ids = words.encode([t or "" for t in rows[text_col].to_pylist()])
                offsets = [words.offsets(i) for i in ids]
                new = [ids, offsets] + [[words.decode(i, o) for i, o in zip(ids, offsets)]] * decode
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, *(pa.array(x, pa.binary()) for x in new)], names=[*rows.schema.names, *added])

    return kept.mapInArrow(encode, StructType([*kept.schema, *(StructField(c, BinaryType()) for c in added)]))


def decode_tokens(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """``encoded`` with ``decoded``, the UTF-8 bytes that its ``ids`` stand for,
    each token at its place in ``offsets``. Null ids stand for no bytes."""

    @F.arrow_udf("binary")
    def decode(ids: pa.Array, offsets: pa.Array) -> pa.Array:
        words = load_vocabulary(vocabulary)
        return pa.array([words.decode(i.as_py() or b"", o.as_py() or b"") for i, o in zip(ids, offsets)], pa.binary())

    return encoded.withColumn("decoded", decode("ids", "offsets"))


def token_report(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Per document: ``n_tokens`` and digests of its ids and of the text that
    they decode to."""
    return encode_texts(docs.select("doc_id", "text"), vocabulary, decode=True).select(
        "doc_id", F.expr("octet_length(ids) div 4").cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document by the 50k byte-level vocabulary, decode it again
    and report digests of both."""
    return token_report(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_file("byte_bpe_50k.tiktoken"))

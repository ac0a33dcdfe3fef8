"""Language identification by compression.

A text compresses best with a dictionary of its own language. Each language
has a dictionary of raw text; a text is cut into pieces, every piece is
compressed with every dictionary, and the language with the smallest total
wins. Where the runner-up comes too close, the text is rejected. How close is
too close depends on the text's length, and is learned from labelled texts that
no dictionary holds, each with and without its own language's dictionary.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dealflow.llm.labels import held_out
from dealflow.llm.sampling import hashed_sample

UNDETERMINED = "und"
# Matches of three bytes and up, since languages differ in short endings.
SETTINGS = {"min_match": 3, "strategy": zstandard.STRATEGY_BTOPT, "window_log": 18}


# Every fifth labelled text of a language is left for the margins.
CHECKED = 5
TIE = 0.001


def _labelled(docs: DataFrame, checked: bool, texts: int, characters: int, text_col: str, lang_col: str, id_col: str) -> list[Row]:
    first = texts * CHECKED if checked else texts * CHECKED // (CHECKED - 1)
    rows = docs.where(F.length(text_col) > 0).select(
        F.col(lang_col).alias("lang"), F.substring(text_col, 1, characters).alias("text"), F.xxhash64(id_col).alias("order"))
    found: dict[str, list[Row]] = {}
    for row in sorted(hashed_sample(rows, first, F.col("order"), "lang").collect(), key=lambda r: (r["lang"], r["order"], r["text"])):
        found.setdefault(row["lang"], []).append(row)
    return [r for rows in found.values() for n, r in enumerate(rows[:first], 1) if (n % CHECKED == 0) == checked]


def learn_dictionaries(docs: DataFrame, texts: int = 200, characters: int = 400, text_col: str = "text",
                       lang_col: str = "lang", id_col: str = "doc_id") -> dict[str, bytes]:
    """Raw text of each language in ``docs``, from a bounded sample: the start
    of up to ``texts`` texts, ``characters`` each, in an order that ids fix.
    Rows without language or text are left out, and so are lines that several
    languages' samples hold, which tell nothing."""
    found: dict[str, dict[str, None]] = {}
    for row in _labelled(docs, False, texts, characters, text_col, lang_col, id_col):
        found.setdefault(row["lang"], {}).update(dict.fromkeys(row["text"].lower().split("\n")))
    languages = Counter(line for lines in found.values() for line in lines)
    return {lang: "\n".join(line for line in lines if languages[line] == 1).encode() for lang, lines in found.items()}


def learn_margins(docs: DataFrame, dictionaries: dict[str, bytes], texts: int = 200, characters: int = 4096, keep: float = 0.99,
                  text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> dict[int, float]:
    """The least margin by length in bytes, for ``dictionaries`` learned from
    the same ``docs``. Up to ``texts`` other texts of each language are cut to
    many lengths. Without its own language's dictionary a text should be
    rejected; the margin does that for nearly all, as far as ``keep`` of each
    language's rightly named texts still pass. Under three languages, or with
    too few texts, only ties are rejected."""
    compressors = _compressors(tuple(sorted(dictionaries.items())))
    held = {line for content in dictionaries.values() for line in content.decode().split("\n")}
    right: dict[int, dict[str, list[float]]] = {}
    foreign: dict[int, list[float]] = {}
    for row in _labelled(docs, True, texts, characters, text_col, lang_col, id_col) if len(dictionaries) > 2 else []:
        text = "\n".join(line for line in row["text"].split("\n") if line.lower() not in held)
        others = [c for c in compressors if c[0] != row["lang"]]
        for length in (1 << bits for bits in range(4, 13)):
            if len(text) < length:
                break
            size = len(text[:length].lower().encode())
            step = 1 << (size.bit_length() - 1)
            lang, margin = language_of(text[:length], compressors)
            if lang == row["lang"] and margin >= TIE:
                right.setdefault(step, {}).setdefault(lang, []).append(margin)
            foreign.setdefault(step, []).append(language_of(text[:length], others)[1])
    margins = {1: TIE}
    for step in sorted(right):
        if min(len(right[step].get(lang, [])) for lang in dictionaries) >= 10:
            passed = min(float(np.quantile(m, 1 - keep)) for m in right[step].values())
            margins[step] = max(TIE, min(passed, float(np.quantile(foreign[step], 0.99)) + TIE))
    return margins


@lru_cache(maxsize=1)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    settings = zstandard.ZstdCompressionParameters.from_level(6, write_content_size=False, write_dict_id=False, **SETTINGS)
    out = []
    for lang, content in dictionaries:
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(compression_params=settings)
        out.append((lang, zstandard.ZstdCompressor(dict_data=known, compression_params=settings)))
    return out


def language_of(text: str | None, compressors: list, piece: int = 4096) -> tuple[str, float]:
    """The language with the smallest compressed size, and by which share of
    the runner-up's size it is smaller (0 to 1)."""
    if not text or not compressors or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    content = text.lower().encode()
    pieces = [content[i:i + piece] for i in range(0, len(content), piece)]
    sizes = sorted((sum(len(c.compress(p)) for p in pieces), lang) for lang, c in compressors)
    runner_up = sizes[1][0] if len(sizes) > 1 else 2 * sizes[0][0]
    return sizes[0][1], 1 - sizes[0][0] / runner_up


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float | dict[int, float] = TIE,
                      text_col: str = "text") -> DataFrame:
    """``docs`` with ``language``: ``lang_pred`` (``und`` for a text that is
    null or has no letter), ``margin`` from 0 to 1, and ``accepted``, false
    where the margin is under ``least_margin`` or there is no language. That is
    one number, or one for each length in bytes from which it holds.

    Only the text is looked at, all of it. All rows stay, repeated ones too; a
    column named language is replaced. Without dictionaries all is ``und``."""
    known = tuple(sorted(dictionaries.items()))
    margins = least_margin if isinstance(least_margin, dict) else {0: least_margin}

    def accepts(text: str | None, lang: str, margin: float) -> bool:
        size = len((text or "").lower().encode())
        return lang != UNDETERMINED and margin >= margins[max((n for n in margins if n <= size), default=min(margins))]

    @F.arrow_udf("lang_pred string, margin double, accepted boolean")
    def identify(texts: pa.Array) -> pa.Array:
        compressors = _compressors(known)
        found = [(*named, accepts(t, *named)) for t in (x.as_py() for x in texts) for named in [language_of(t, compressors)]]
        columns = list(zip(*found)) or [()] * 3
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.float64(), pa.bool_()))], ["lang_pred", "margin", "accepted"])

    return docs.withColumn("language", identify(text_col))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from the labelled documents that
    aren't held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labelled = docs.where(~held_out())
    dictionaries = learn_dictionaries(labelled)
    found = identify_language(docs.select("doc_id", "text"), dictionaries, learn_margins(labelled, dictionaries))
    return found.select("doc_id", held_out().alias("held_out"), "language.lang_pred",
                        F.col("language.margin").alias("score"), "language.accepted")

"""Removal of repeated passages equals a count of all strings."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dealflow.llm.repeats import PIECE, remove_repeats


def kept_by_counting(texts: list[bytes], span: int) -> list[tuple[int, bytes]]:
    """Number of removed stretches and what remains of each text."""
    seen = Counter(t[i:i + span] for t in texts for i in range(len(t) - span + 1))
    out = []
    for t in texts:
        gone = [False] * (len(t) + 1)
        for i in range(len(t) - span + 1):
            if seen[t[i:i + span]] > 1:
                gone[i:i + span] = [True] * span
        stretches = sum(gone[i] and not gone[i - 1] for i in range(len(t) + 1))
        out.append((stretches, bytes(b for b, g in zip(t, gone) if not g)))
    return out


def check(spark, texts: list[str | None], span: int):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, kept string")
    got = {r["doc_id"]: (len(r["removed"]), bytes(r["kept"])) for r in remove_repeats(docs, span).collect()}
    want = kept_by_counting([(t or "").encode() for t in texts], span)
    assert got == dict(enumerate(want))


@pytest.mark.parametrize("span", [8, 60, 400])
def test_repeats_of_edited_copies(spark, span):
    """Texts made up for the test: copies with edits, shared passages, runs of
    one letter and accents."""
    draw = random.Random(span)
    letters = "ab é\n" if span > 8 else "abcdefghijklmnopqrstuvwxyz"
    page = "".join(draw.choices(letters, k=5 * span))
    texts = [None, "", "short", "é" * 3 * span, page, page]
    for _ in range(25):
        at = draw.randrange(len(page))
        texts.append(page[:at] + draw.choice(["", "#", "##"]) + page[at + draw.randrange(3):])
        start = draw.randrange(4 * span)
        passage = page[start:start + span + draw.randrange(-3, 20)]
        texts.append("".join(draw.choices(letters, k=draw.randrange(2 * span))) + passage + "".join(draw.choices(letters, k=20)))
    check(spark, texts, span)


@pytest.mark.parametrize("beyond", [-1, 0, 1, 500])
def test_repeats_where_pieces_of_a_long_text_end(spark, beyond):
    """A passage is found wherever the pieces that a text is read in end."""
    draw = random.Random(1)
    passage = "".join(draw.choices("abcdefgh ", k=900))
    sizes = [PIECE + 800 + beyond - 900, PIECE + 100]
    texts = ["".join(draw.choices("abcdefgh ", k=size - 1)) + mark + passage for size, mark in zip(sizes, "xy")]
    got = remove_repeats(spark.createDataFrame([(t,) for t in texts], "text string")).select(
        F.size("removed").alias("n"), F.octet_length("kept").alias("kept")).collect()
    assert sorted(tuple(r) for r in got) == sorted((1, size) for size in sizes)


def test_no_rows(spark):
    assert remove_repeats(spark.createDataFrame([], "text string")).collect() == []

"""Vector codes equal a plain computation over every vector and entry."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import pytest

from dealflow.llm.vector_codes import compress_vectors, embedding_codes


def plainly(rows: list[tuple], parts: int = 8, rounds: int = 6):
    """Codes and codebooks of rows (id, vector, label), one number at a time."""
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    width = len(rows[0][1]) // parts
    cut = [[[math.floor(4096 * x) for x in v[p * width:(p + 1) * width]] for p in range(parts)] for _, v, _ in rows]
    books = [[v[p] for v in cut[:16]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for v in cut:
                members[nearest(v[p], books[p])[1]].append(v[p])
            books[p] = [[sum(x) // len(members[e]) for x in zip(*members[e])] if e in members else entry
                        for e, entry in enumerate(books[p])]
    out, by_label = {}, defaultdict(int)
    for (vec_id, _, label), v in zip(rows, cut):
        found = [nearest(v[p], books[p]) for p in range(parts)]
        out[vec_id] = ("".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found), label)
        by_label[label] += out[vec_id][1]
    return {i: (code, error, by_label[label]) for i, (code, error, label) in out.items()}, books


@pytest.mark.parametrize("root", ["odd", "sf001"])
def test_embeddings(spark, request, root):
    root = request.getfixturevalue(root)
    table = spark.read.parquet(f"{root}/embeddings.parquet")
    want, books = plainly([(r["vec_id"], r["embedding"], r["label"]) for r in table.collect()])
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    digest = hashlib.sha256(numbers.encode()).hexdigest()
    got = embedding_codes(spark, root).collect()
    assert {tuple(r) for r in got} == {(i, *found, digest) for i, found in want.items()}


def test_small_and_odd_vectors(spark):
    """Ties, repeated vectors, values that are missing or no numbers."""
    draw = random.Random(2)
    vectors = [[draw.choice([0.0, 0.5, -0.5, 1.0]) for _ in range(16)] for _ in range(300)]
    vectors += [None, [], [None] * 16, [math.nan] * 16, [math.inf] * 16, [1.0] * 8]
    rows = [(i, v, i % 3 or None) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<double>, label int, code string")
    codes, books = compress_vectors(table.repartition(5))
    want, plain_books = plainly(rows[:300])
    assert {r[0]: tuple(r)[1:] for r in codes.collect()} == want
    assert books.tolist() == plain_books
    assert compress_vectors(table.where("vec_id > 300"))[0].count() == 1
    assert compress_vectors(table.limit(0))[0].collect() == []

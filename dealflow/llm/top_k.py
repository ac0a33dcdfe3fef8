"""Exact nearest neighbours by inner product, in tiles.

Vectors and queries are cut into tiles of bounded size. One task multiplies a
tile of queries with a tile of vectors as matrices and keeps each query's best
few; these short lists are then merged in a tree, so no task sees more than a
few of them for a query at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FAN_IN = 32


def _matrix(vectors: pa.ChunkedArray, dims: int) -> np.ndarray:
    flat = np.asarray(vectors.combine_chunks().flatten())
    return flat.reshape(-1, dims)


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of integers, exact: in the smallest type that holds every
    possible sum; sums beyond 64 bits become the nearest long."""
    largest = [max(-int(x.min()), int(x.max())) for x in (queries, vectors)]
    bound = largest[0] * largest[1] * queries.shape[1]
    if bound < 1 << 53:
        kind = np.float32 if bound < 1 << 24 else np.float64
        return queries.astype(kind) @ vectors.astype(kind).T
    whole = queries.astype(object) @ vectors.astype(object).T
    return np.clip(whole, -(1 << 63) + 1, (1 << 63) - 1).astype(np.int64)


def _best(key: tuple, queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` best vectors of one tile, ties to the smaller id."""
    out: list[tuple] = []
    dims = key[2].as_py()
    if queries.num_rows and vectors.num_rows and dims:
        vectors = vectors.sort_by("id")
        ids, matrix = np.asarray(vectors["id"]), _matrix(vectors["v"], dims)
        for start in range(0, queries.num_rows, 256):
            part = queries.slice(start, 256)
            asked = np.asarray(part["id"])
            scores = _products(_matrix(part["v"], dims), matrix)
            own = np.searchsorted(ids, asked), np.searchsorted(ids, asked, side="right")
            for query, row, lo, hi in zip(asked.tolist(), scores, *own):
                others = np.concatenate([row[:lo], row[hi:]]) if hi > lo else row
                n = min(k, len(others))
                if not n:
                    continue
                least = np.partition(others, len(others) - n)[len(others) - n]
                above, ties = np.flatnonzero(others > least), np.flatnonzero(others == least)
                for i in [*above, *ties[: n - len(above)]]:
                    out.append((query, int(ids[i if i < lo else i + hi - lo]), int(others[i])))
    columns = zip(*out) if out else ([], [], [])
    tile = [key[0].as_py()] * len(out)
    return pa.table([pa.array(tile, pa.int64()), *(pa.array(c, pa.int64()) for c in columns)],
                    names=["tile", "query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
          vector_tile: int = 16384, query_tile: int = 16384) -> DataFrame:
    """For every row of ``vectors`` where ``is_query`` holds, the ``k`` other
    rows with the highest inner products (all, if fewer): ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``. Ties go to the smaller id.

    Components are whole numbers. Rows with a null id or vector take no part,
    nor does a row that shares the query's id. Vectors of different length
    aren't compared; other columns are ignored. Tile sizes are in rows; larger
    tiles mean fewer partial lists and more memory for each task."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"), is_query.alias("asked")).where(
        F.col("id").isNotNull() & F.col("v").isNotNull())
    n, asked = rows.agg(F.count("*"), F.count_if("asked")).first()
    tiles, query_tiles = -(-n // vector_tile) or 1, -(-asked // query_tile) or 1

    def dealt(df: DataFrame, own: str, own_tiles: int, other: str, other_tiles: int) -> DataFrame:
        """Each row in its own tile, once for every tile of the other side. The
        aliases tell the two sides' columns apart when they are cogrouped."""
        return df.select(F.col("id").alias("id"), F.col("v").alias("v"), F.size("v").alias("dims"),
                         F.pmod(F.xxhash64("id"), F.lit(own_tiles)).alias(own),
                         F.expr(f"explode(sequence(0L, {other_tiles - 1}L))").alias(other))

    cell = ["tile", "query_tile", "dims"]
    queries = dealt(rows.where("asked"), "query_tile", query_tiles, "tile", tiles)
    lists = queries.groupBy(*cell).cogroup(dealt(rows, "tile", tiles, "query_tile", query_tiles).groupBy(*cell)).applyInArrow(
        lambda key, q, v: _best(key, q, v, k), "tile bigint, query_id bigint, vec_id bigint, score bigint")

    best_first = [F.desc("score"), F.asc("vec_id")]
    while tiles > FAN_IN:
        tiles = -(-tiles // FAN_IN)
        lists = lists.withColumn("tile", F.expr(f"tile div {FAN_IN}"))
        place = F.row_number().over(Window.partitionBy("query_id", "tile").orderBy(*best_first))
        lists = lists.withColumn("rank", place).where(F.col("rank") <= k).drop("rank")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(*best_first))
    return lists.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other embeddings of every 50th one, by the inner
    product of components in steps of 1/256. Vectors with a missing or
    non-finite component take no part."""
    table = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return top_k(table.where(finite).withColumn("embedding", steps), F.col("vec_id") % 50 == 0)


# What nearest_embeddings returns, as DuckDB SQL over the same table.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(x::DOUBLE * 256)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NOT NULL AND isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER best AS rank, vec_id, score
FROM scored
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY row_number() OVER best <= 5
"""

"""Exact duplicates among texts, with Spark built-ins only.

Texts are grouped by a 128-bit content hash together with their own bytes, so
two different texts with one hash stay apart. Copies combine in the tasks that
read them: however many copies a text has, each task ships it once. Documents
then find their class by the text's digests, which are all that the second
shuffle carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per document: its id, ``keep_id`` (the smallest or largest id
    among equal texts), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are compared unchanged; a null text equals an empty one. Rows that
    repeat both id and text can't be told apart and share their fate. A null
    id is kept only if all copies have none. Other columns are ignored."""
    pick = {"smallest": F.min, "largest": F.max}[keep]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("body"))
    classes = (
        rows.groupBy(F.md5("body").alias("h"), "body")
        .agg(pick("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("h", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = rows.select("id", F.md5("body").alias("h"), F.sha2("body", 256).alias("text_sha256"))
    return members.join(classes, ["h", "text_sha256"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One row of each distinct text, with all its columns: the one with the
    smallest or largest id.

    A null text equals an empty one. Rows without an id stay only if no copy
    has one. Among rows that share the text and the id, a hash of their other
    columns decides, so repeated rows leave one. An id that comes with several
    texts keeps a row for each."""
    others = [c for c in docs.columns if c != text_col]
    row = F.struct(F.col(text_col).isNull().alias("no_text"), F.struct(*others).alias("others"))
    has_id, tie = F.col(id_col).isNotNull(), F.xxhash64(*others)
    if keep == "smallest":
        kept = F.min_by(row, F.struct(~has_id, F.col(id_col), tie))
    else:
        kept = F.max_by(row, F.struct(has_id, F.col(id_col), tie))
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.groupBy(F.md5(text).alias("_hash"), text.alias("_text")).agg(kept.alias("_row"))
    return texts.select(*[
        F.when(~F.col("_row.no_text"), F.col("_text")).alias(c) if c == text_col else F.col("_row.others")[c].alias(c)
        for c in docs.columns])


def exact_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays: of equal texts, the newest
    (largest ``doc_id``)."""
    return exact_duplicates(spark.read.parquet(f"{root}/documents.parquet"), keep="largest")


# What exact_duplicate_report returns, as DuckDB SQL over the same table.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

"""Ordered views of a result: previews, rankings, listings, timelines, links.

Top-k views use ``orderBy().limit()``, which Spark runs as a per-task top-k
followed by a merge of k rows per task (``TakeOrderedAndProject``); only the
k survivors are numbered. Whole listings are numbered with ``global_rank``,
which never moves the result into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.functions import strip_ws, truncate, wrap_lines
from dealflow.schema import DEAL_KEY, DISPLAY_COLS, HIDDEN_COLS, PREVIEW_COLS
from dealflow.session import ensure_checkpoint_dir

def newest_first() -> list[Column]:
    """Newest first with undated rows last, then the smallest report_id, then
    the earliest entry."""
    return [F.col("deal_ts").desc_nulls_last(), F.col("report_id").asc_nulls_last(),
            F.col("entered_at").asc_nulls_last()]


def oldest_first() -> list[Column]:
    """Oldest first, then the smallest report_id, then the earliest entry."""
    return [F.col("deal_ts").asc_nulls_last(), F.col("report_id").asc_nulls_last(),
            F.col("entered_at").asc_nulls_last()]


def top_ranked(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered from 1 (int)."""
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col), *df.columns)


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row of ``df`` from 1 in ``order`` without a single-task
    window.

    The rows are range-partitioned and sorted on ``order`` and written once
    as a reliable checkpoint; each task then numbers its own rows, a tiny
    aggregation counts rows per task, and the running offsets (one row per
    task) are broadcast back. Both uses read the same checkpointed rows, so
    the numbering is consistent and the input is computed only once.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Without a fixed count, adaptive execution may merge small neighbouring
    # ranges; merged partitions are still contiguous, in order.
    sorted_df = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn("_part", F.spark_partition_id())
                 .withColumn("_pos", F.monotonically_increasing_id())
                 .checkpoint())
    # Within a task, monotonically_increasing_id counts up from task << 33.
    sorted_df = sorted_df.withColumn("_pos", F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    sizes = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    ranked = sorted_df.join(F.broadcast(offsets), "_part")
    return ranked.select(
        (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_pos") + 1).cast("bigint").alias(rank_col),
        *df.columns,
    )


def latest_preview(reports: DataFrame, n: int = 10, cols=PREVIEW_COLS) -> DataFrame:
    """The ``n`` newest reports of the whole table (undated last) with
    report_id and the preview columns that exist."""
    keep = ["report_id"] + [c for c in cols if c in reports.columns]
    top = top_ranked(reports, newest_first(), n)
    return top.select("rank", *keep)


def latest_deals(deals: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` newest rows of a result with all their columns."""
    return top_ranked(deals, newest_first(), n)


def select_columns(df: DataFrame, columns=None) -> DataFrame:
    """Project onto display columns in the order given (default: the standard
    display columns that exist). Hidden columns are never shown and absent
    ones are skipped."""
    wanted = DISPLAY_COLS if columns is None else list(columns)
    return df.select(*[c for c in wanted if c in df.columns and c not in HIDDEN_COLS])


def deal_listing(deals: DataFrame, columns=None) -> DataFrame:
    """The whole result, newest first, numbered, with the display columns."""
    ranked = global_rank(deals, newest_first())
    shown = select_columns(deals, columns).columns
    return ranked.select("rank", *shown)


def timeline(deals: DataFrame, width: int = 50, n: int = 300) -> DataFrame:
    """One point per row, oldest first: timestamp, score text, type, title,
    both partners and the summary cut to ``n`` characters and wrapped into
    lines of ``width`` for hovering."""
    points = deals.select(
        "deal_ts", "report_id", "entered_at", "score", "deal_type", "title", "partner_a", "partner_b",
        wrap_lines(truncate("summary", n), width).alias("hover_summary"),
    )
    ranked = global_rank(points, oldest_first())
    return ranked.select("rank", "deal_ts", "score", "deal_type", "title", "partner_a", "partner_b",
                         "hover_summary")


def top_counts(df: DataFrame, col: str, n: int = 10, label: str = "organization", count: str = "deals") -> DataFrame:
    """The ``n`` most frequent non-blank values of ``col`` with their counts,
    ranked by count then value; counts combine map-side first."""
    counts = (df.where(F.col(col) != "").groupBy(col)
              .agg(F.count(F.lit(1)).alias(count)).withColumnRenamed(col, label))
    return top_ranked(counts, [F.col(count).desc(), F.col(label).asc()], n)


def link_text(deals: DataFrame) -> Column:
    """Merged links if any, else the report's own link."""
    held = [F.nullif(F.col(c), F.lit("")) for c in ("sources_all", "source") if c in deals.columns]
    return F.coalesce(*held)


def source_links(deals: DataFrame, keys=DEAL_KEY) -> DataFrame:
    """One row per link of each deal, in stored order from 0, each piece
    stripped; deals without any link give no rows."""
    text = link_text(deals)
    pieces = deals.where(text.isNotNull()).select(
        *keys, F.posexplode(F.split(text, r" \| ")).alias("pos", "piece"))
    return pieces.select(*keys, F.col("pos").cast("int").alias("pos"), strip_ws("piece").alias("url"))


def link_index(deals: DataFrame, keys=DEAL_KEY) -> DataFrame:
    """Per distinct link: how many distinct deals cite it and their first and
    last deal day."""
    pairs = source_links(deals, keys).select("url", *keys).dropDuplicates(["url", *keys])
    return pairs.groupBy("url").agg(
        F.count(F.lit(1)).alias("deals"),
        F.min("deal_date").alias("first_date"),
        F.max("deal_date").alias("last_date"),
    )

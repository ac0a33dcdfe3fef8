"""Consolidation: many reports of one deal -> one row per deal.

The winner of each deal is the ``min`` of a struct that starts with its rank,
and the links are merged with ``collect_set``, both in one ``groupBy().agg()``.
Both aggregates combine map-side, so each task ships at most one partial row
per deal into the single shuffle: a deal holding a third of all reports
costs one row per task, not a third of the data in one task. (A
``row_number()`` window would instead shuffle every report of the hot deal
into one task.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions import parse_number
from dealflow.schema import DEAL_KEY, LINK_SEP

# Columns that reports of one deal and equal rank have in common.
RANKING_COLS = ["score", "report_id", "entered_at"]
# How many parts (a power of 2) the deals with unsettled ties are looked up by.
TIE_PARTS = 1 << 16


def descending(text: Column, null: str = "G") -> Column:
    """A text that sorts in the reverse code point order of ``text``. Null
    sorts as "" does, after all others, or with ``null="H"`` after that."""
    digits = F.translate(F.hex(text.cast("binary")), "0123456789ABCDEF", "FEDCBA9876543210")
    return F.coalesce(F.concat(digits, F.lit("G")), F.lit(null))


def tiebreakers(df: DataFrame) -> list[Column]:
    """Smallest report_id first, then earliest entry; a missing one last."""
    return [x for c in ("report_id", "entered_at") if c in df.columns
            for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c).alias(c))]


def epoch_micros(df: DataFrame, col: str) -> Column:
    """Microseconds since 1970 of a timestamp column, without passing a
    zone-less timestamp through the session time zone."""
    if dict(df.dtypes)[col] == "timestamp_ntz":
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(col))
    return F.unix_micros(F.col(col))


def text_order(df: DataFrame) -> Column:
    """Best first: scores compared as text by code point, descending (``high``
    > ``9`` > ``85`` > ``100`` > ""), then the tie-breakers."""
    return F.struct(descending(F.col("score")).alias("s"), *tiebreakers(df))


def numeric_order(df: DataFrame) -> Column:
    """Best first: scores compared as numbers, reports without a number last,
    then the tie-breakers."""
    v = parse_number("score")
    return F.struct(v.isNull().alias("none"), (-v).alias("v"), *tiebreakers(df))


def winner_order(df: DataFrame, score_order: str = "text") -> Column:
    if score_order == "text":
        return text_order(df)
    if score_order == "numeric":
        return numeric_order(df)
    raise ValueError(f"score_order must be 'text' or 'numeric', not {score_order!r}")


def sources_all(source: str = "source") -> Column:
    """The distinct non-blank links of a group, sorted by code point and joined
    with `` | ``; "" when there are none."""
    links = F.collect_set(F.nullif(F.col(source), F.lit("")))
    return F.array_join(F.array_sort(links), LINK_SEP)


def consolidate(df: DataFrame, keys=DEAL_KEY, score_order: str = "text", merge_links: bool = True,
                columns: list[str] | None = None) -> DataFrame:
    """Keep the best-scored report of each deal as one whole, unchanged row
    and, when the table has links, add ``sources_all`` with every distinct
    link of the deal's reports.

    Columns keep their input order, ``sources_all`` last. Ties on score go to
    the smallest report_id, then the earliest entry, then the smallest row,
    compared column by column, text by code point and null first.

    ``columns`` limits the result to the keys, the ranking columns and those
    named, with the same winners. Only these are read and shuffled, but for deals
    whose best reports are tied and differ in them. Such deals are consolidated
    again with the columns that decide. They are looked up by a hash of their
    key with ``TIE_PARTS`` values, which bounds what is broadcast; without such
    deals the second pass reads nothing.
    """
    keys = list(keys)
    with_links = merge_links and "source" in df.columns
    if columns is None:
        return _pick(df, keys, score_order, with_links, df.columns)
    wanted = [c for c in df.columns if c in {*keys, *RANKING_COLS, *columns}]
    open_cols = [c for c in wanted if c not in keys and c not in RANKING_COLS]
    if not open_cols:
        return _pick(df, keys, score_order, with_links, wanted)

    order, mark = winner_order(df, score_order), F.xxhash64(*open_cols)
    row = F.struct(*[c for c in wanted if c not in keys])
    part = F.xxhash64(*keys).bitwiseAND(TIE_PARTS - 1)
    grouped = df.groupBy(*keys).agg(
        F.min(F.struct(order.alias("o"), mark.alias("mark"), row.alias("r"))).alias("_winner"),
        F.min(F.struct(order.alias("o"), F.bitwise_not(mark).alias("mark"))).alias("_last"),
        *([sources_all().alias("sources_all")] if with_links else []),
    ).withColumn("_part", part)
    alike = F.col("_winner.mark") == F.bitwise_not("_last.mark")
    tied = grouped.where(~alike).select("_part").distinct()
    # The condition holds for all that remain; with it both uses of the groups
    # need the same columns, so Spark computes them once.
    settled = grouped.where(alike).join(F.broadcast(tied), "_part", "left_anti").select(*_unpacked(keys, wanted, with_links))
    # Columns after the last one wanted can't change its value.
    deciding = df.columns[:1 + max(df.columns.index(c) for c in open_cols)]
    again = df.withColumn("_part", part).join(F.broadcast(tied), "_part", "left_semi").drop("_part")
    return settled.union(_pick(again, keys, score_order, with_links, wanted, deciding))


def _pick(df: DataFrame, keys: list[str], score_order: str, with_links: bool, wanted: list[str],
          deciding: list[str] | None = None) -> DataFrame:
    """The winner of each deal with the ``wanted`` columns; ties are decided by
    the ``deciding`` ones, or else the wanted ones."""
    row = F.struct(*[c for c in df.columns if c not in keys and c in {*wanted, *(deciding or [])}])
    aggs = [F.min(F.struct(winner_order(df, score_order).alias("o"), row.alias("r"))).alias("_winner")]
    if with_links:
        aggs.append(sources_all().alias("sources_all"))
    return df.groupBy(*keys).agg(*aggs).select(*_unpacked(keys, wanted, with_links))


def _unpacked(keys: list[str], wanted: list[str], with_links: bool) -> list[Column]:
    cols = [F.col(c) if c in keys else F.col(f"_winner.r.{c}").alias(c) for c in wanted]
    return cols + [F.col("sources_all")] * with_links


def merge_sources(df: DataFrame, keys=DEAL_KEY) -> DataFrame:
    """Per deal, the distinct non-blank links of its reports joined with `` | ``."""
    return df.groupBy(*keys).agg(sources_all().alias("sources_all"))


def winner_changes_by_order(df: DataFrame, keys=DEAL_KEY) -> DataFrame:
    """Deals whose winner differs between text and numeric ranking of scores,
    with the report_id and score of both winners. One aggregation computes
    both winners."""
    pick = F.struct(F.col("report_id").alias("report_id"), F.col("score").alias("score"))
    both = df.groupBy(*keys).agg(
        F.min_by(pick, text_order(df)).alias("t"),
        F.min_by(pick, numeric_order(df)).alias("n"),
    )
    differ = ~F.col("t.report_id").eqNullSafe(F.col("n.report_id")) | ~F.col("t.score").eqNullSafe(F.col("n.score"))
    return both.where(differ).select(
        *keys,
        F.col("t.report_id").alias("text_report_id"),
        F.col("t.score").alias("text_score"),
        F.col("n.report_id").alias("numeric_report_id"),
        F.col("n.score").alias("numeric_score"),
    )


def reports_per_deal(df: DataFrame, keys=DEAL_KEY) -> DataFrame:
    """Distribution of reports per deal: one row per group size with the
    number of deals of that size."""
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("reports"))
    return sizes.groupBy("reports").agg(F.count(F.lit(1)).alias("deals"))

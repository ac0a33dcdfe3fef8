"""Current-sheet maintenance: de-duplicated sheet rows and the change feed.

The sheet can hold several rows per ID (copies, re-entries) and a change feed
delivers edits at least once and out of order. Both reductions are "latest
wins" per ID, done with one combining ``max_by`` aggregation; the merge of
sheet and changes is one outer join on report_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.functions import strip_ws
from dealflow.operators.consolidate import descending, epoch_micros

# The report fields a change row carries.
CHANGE_FIELDS = [
    "date_raw", "title", "summary", "lead_organization", "partner", "target_diseases",
    "classification", "total_deal_value", "upfront_payment", "milestones", "royalties",
    "link", "score",
]
UPSERT_KINDS = ["insert", "update", "upsert"]
DELETE_KIND = "delete"


def latest_report_versions(sheet: DataFrame) -> DataFrame:
    """One row per report_id: the one entered last; a tie goes to the larger
    score compared as text (null lowest), then to the smallest row, compared
    column by column, null first. Values unchanged."""
    rest = [c for c in sheet.columns if c != "report_id"]
    entered = epoch_micros(sheet, "entered_at")
    order = F.struct(entered.isNull().alias("no_t"), (-entered).alias("t"), descending(F.col("score"), null="H").alias("s"))
    latest = sheet.groupBy("report_id").agg(F.min(F.struct(order.alias("o"), F.struct(*rest).alias("r"))).alias("_w"))
    return latest.select("report_id", *[F.col(f"_w.r.{c}").alias(c) for c in rest])


def change_kind() -> Column:
    """``upsert``, ``delete`` or null (unknown) for a raw change kind, after
    stripping and lower-casing."""
    k = F.lower(strip_ws("change_kind"))
    return F.when(k.isin(UPSERT_KINDS), F.lit("upsert")).when(k == DELETE_KIND, F.lit(DELETE_KIND))


def quarantined_changes(changes: DataFrame) -> DataFrame:
    """Changes with an unknown kind (null included), one row per change_id,
    with the reason."""
    return (changes.where(change_kind().isNull()).dropDuplicates(["change_id"])
            .select("change_id", "report_id", "change_kind", "changed_at",
                    F.lit("unknown_change_kind").alias("reason")))


def latest_changes(changes: DataFrame) -> DataFrame:
    """The one change that counts per report_id: the latest valid one by
    changed_at, ties to the larger change_id. Redelivered copies are equal
    rows, so they cannot change the pick."""
    valid = changes.withColumn("kind", change_kind()).where(F.col("kind").isNotNull())
    order = F.struct(epoch_micros(valid, "changed_at").alias("t"), F.col("change_id").alias("id"))
    pick = F.struct("kind", "changed_at", "change_id", "row")
    latest = valid.groupBy("report_id").agg(F.max_by(pick, order).alias("c"))
    return latest.select("report_id", "c.kind", "c.changed_at", "c.change_id", "c.row")


def apply_changes(base: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge per-report latest changes into a current sheet.

    A delete removes the report. An upsert takes the carried fields from the
    change (nulls kept) and everything else from the base row (null for a
    new report); a new report's entry time is the change time. Reports without
    a change stay as they are, with a null ``changed_at``.

    The sheet is joined to the changes with a left join. New reports are those
    whose ID isn't among the sheet's changed IDs, a set no larger than the
    changes. In each join with the sheet Spark can broadcast the changes, and
    does so if their measured size allows, so wide sheet rows aren't moved.
    """
    c = latest.alias("c")
    b = base.alias("b")
    existing = b.join(c, F.col("b.report_id") == F.col("c.report_id"), "left")
    keep = F.col("c.kind").isNull() | (F.col("c.kind") == "upsert")
    known = latest.select(F.col("report_id").alias("known_id"))
    ids = base.select(F.col("report_id").alias("base_id")).join(known, F.col("base_id") == F.col("known_id"), "left_semi")
    fresh = latest.join(ids, latest["report_id"] == ids["base_id"], "left_anti")
    fresh = fresh.select(*[F.lit(None).cast(t).alias(f"b_{n}") for n, t in base.dtypes],
                         *[F.col(n) for n in latest.columns])
    return existing.where(keep).select(*_merged_columns(base)).unionByName(
        fresh.where(F.col("kind") == "upsert").select(*_merged_columns(base, prefix="b_")))


def _merged_columns(base: DataFrame, prefix: str | None = None) -> list[Column]:
    """Output columns of a merge of base columns (``b.x``, or ``<prefix>x``)
    with a change (``c.*`` or unqualified change columns)."""
    def bcol(name):
        return F.col(f"{prefix}{name}") if prefix else F.col(f"b.{name}")

    def ccol(name):
        return F.col(name) if prefix else F.col(f"c.{name}")

    upsert = ccol("kind") == "upsert"
    cols = [F.coalesce(bcol("report_id"), ccol("report_id")).alias("report_id")]
    for name in base.columns:
        if name == "report_id":
            continue
        if name in CHANGE_FIELDS:
            cols.append(F.when(upsert, ccol("row")[name]).otherwise(bcol(name)).alias(name))
        elif name == "entered_at":
            cols.append(F.coalesce(bcol("entered_at"), ccol("changed_at")).alias(name))
        else:
            cols.append(bcol(name).alias(name))
    cols.append(ccol("changed_at").alias("changed_at"))
    return cols


def apply_report_changes(sheet: DataFrame, changes: DataFrame) -> DataFrame:
    """The current sheet after the change feed: latest version of every
    sheet ID, with each report's latest valid change applied."""
    return apply_changes(latest_report_versions(sheet), latest_changes(changes))


def report_history(sheet: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every report: its row in the sheet and one for each
    upsert, numbered in time order, with ``changed_at`` and ``valid_to``, between
    which it holds. A delete ends a version without starting one. Of several
    changes of a report at one moment, the last delivered counts.

    Only IDs, times and the changes themselves are put in order; the wide sheet
    rows are joined afterwards."""
    base = latest_report_versions(sheet)
    valid = changes.withColumn("kind", change_kind()).where(F.col("kind").isNotNull())
    events = valid.groupBy("report_id", "changed_at").agg(F.max_by(F.struct("kind", "row"), "change_id").alias("e")).select(
        "report_id", "changed_at", "e.kind", "e.row")
    events = base.select("report_id").withColumn("kind", F.lit("sheet")).unionByName(events, allowMissingColumns=True)
    in_time = Window.partitionBy("report_id").orderBy(F.col("changed_at").asc_nulls_first())
    versions = events.withColumns({
        "valid_to": F.lead("changed_at").over(in_time),
        "version": F.sum((F.col("kind") != DELETE_KIND).cast("bigint")).over(in_time),
    }).where(F.col("kind") != DELETE_KIND)
    joined = versions.alias("c").join(base.alias("b"), F.col("b.report_id") == F.col("c.report_id"), "left")
    return joined.select(*_merged_columns(base), "valid_to", "version").select(
        "report_id", "version", *[c for c in base.columns if c != "report_id"], "changed_at", "valid_to")

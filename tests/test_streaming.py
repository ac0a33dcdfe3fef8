"""Streaming jobs: input arrives in several parts, the job stops and restarts
from its checkpoint in between, and the final table equals the batch result."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from pyspark.sql import Window
from pyspark.sql import functions as F

from dealflow.operators import changes as chg
from dealflow.operators.clean import prepare_reports
from dealflow.operators.filters import dated
from dealflow.operators.consolidate import consolidate
from dealflow.operators.metrics import monthly_volume
from dealflow.operators.views import top_counts
from dealflow.plans.landing import ingest_csv_exports, ingest_exports
from dealflow.sources.sinks import current_snapshot, refresh_snapshot, with_month
from dealflow.sources.tables import read_table
from dealflow.sources.versions import last_batch, published
from dealflow.streaming import jobs

PARTS = 4


def arrive(df, folder, part, key):
    """Append one part of a table to a watched folder (late rows included:
    parts are cut by key hash, not by time)."""
    df.where(F.pmod(F.xxhash64(key), F.lit(PARTS)) == part).coalesce(1).write.mode("append").parquet(folder)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_snapshot_and_counts_survive_restart(spark, sf001, scratch):
    raw = read_table(spark, sf001, "deal_reports")
    incoming = f"{scratch}/incoming"
    for part in range(2):
        arrive(raw, incoming, part, "report_id")

    def run_all():
        jobs.snapshot_stream(jobs.read_stream(spark, incoming, 1), f"{scratch}/snap", f"{scratch}/ck-snap")
        jobs.monthly_volume_stream(jobs.read_stream(spark, incoming, 1), f"{scratch}/monthly", f"{scratch}/ck-m")
        jobs.top_organizations_stream(jobs.read_stream(spark, incoming, 1), f"{scratch}/top", f"{scratch}/ck-t")

    run_all()
    earlier = {folder: bag(spark.read.parquet(folder)) for folder in published(spark, f"{scratch}/monthly")}
    for part in range(2, PARTS):
        arrive(raw, incoming, part, "report_id")
    run_all()
    run_all()  # nothing new: nothing changes

    cols = with_month(prepare_reports(raw)).columns
    snap = spark.read.parquet(f"{scratch}/snap").select(*cols)
    assert bag(snap) == bag(with_month(prepare_reports(raw)))

    deals = consolidate(dated(prepare_reports(raw)))
    assert bag(last_batch(spark, f"{scratch}/monthly").select("month", "deals")) == bag(monthly_volume(deals))
    want_top = top_counts(deals, "partner_a", 10).select("rank", "organization", "deals")
    assert bag(last_batch(spark, f"{scratch}/top").select("rank", "organization", "deals")) == bag(want_top)
    # A reader of an earlier result still finds it whole.
    assert earlier and all(bag(spark.read.parquet(folder)) == rows for folder, rows in earlier.items())


def test_change_feed_survives_restart_and_late_changes(spark, sf001, scratch):
    sheet = read_table(spark, sf001, "deal_reports")
    changes = read_table(spark, sf001, "report_changes")
    incoming = f"{scratch}/changes"
    target = f"{scratch}/sheet"
    # Newest changes arrive first, so older ones arrive late.
    ordered = changes.withColumn("arrival", F.ntile(PARTS).over(
        Window.orderBy(F.col("changed_at").desc(), "change_id"))).coalesce(1)
    for part in (1, 2):
        ordered.where(F.col("arrival") == part).drop("arrival").write.mode("append").parquet(incoming)
    jobs.changes_stream(spark, sheet, jobs.read_stream(spark, incoming, 1), target, f"{scratch}/ck")
    for part in (3, 4):
        ordered.where(F.col("arrival") == part).drop("arrival").write.mode("append").parquet(incoming)
    # A redelivered copy of already applied changes has no further effect.
    ordered.where(F.col("arrival") == 1).drop("arrival").write.mode("append").parquet(incoming)
    jobs.changes_stream(spark, sheet, jobs.read_stream(spark, incoming, 1), target, f"{scratch}/ck")

    got = jobs.current_sheet(spark, target)
    want = chg.apply_report_changes(sheet, changes)
    assert bag(got.select(*want.columns)) == bag(want)
    quarantined = spark.read.parquet(f"{target}/quarantine").select("change_id").distinct().count()
    assert quarantined == chg.quarantined_changes(changes).count()


def test_change_feed_repeats_a_batch_that_was_not_committed(spark, sf001, scratch):
    sheet, changes = (read_table(spark, sf001, name) for name in ("deal_reports", "report_changes"))
    for part in range(PARTS):
        arrive(changes, f"{scratch}/changes", part, "change_id")

    def run():
        jobs.changes_stream(spark, sheet, jobs.read_stream(spark, f"{scratch}/changes", 1), f"{scratch}/sheet", f"{scratch}/ck")

    run()
    # As after a stop between writing the last batch's files and committing them.
    last = max(int(p.name) for p in Path(f"{scratch}/ck/commits").iterdir() if p.name.isdigit())
    for log in ("ck/commits", "sheet/changes/_spark_metadata"):
        Path(f"{scratch}/{log}/{last}").unlink()
        Path(f"{scratch}/{log}/.{last}.crc").unlink(missing_ok=True)
    want = chg.apply_report_changes(sheet, changes)
    assert bag(jobs.current_sheet(spark, f"{scratch}/sheet").select(*want.columns)) != bag(want)
    run()
    assert bag(jobs.current_sheet(spark, f"{scratch}/sheet").select(*want.columns)) == bag(want)


def test_refresh_replaces_the_snapshot(spark, sf001, scratch):
    reports = prepare_reports(read_table(spark, sf001, "deal_reports"))
    refresh_snapshot(reports, f"{scratch}/snapshot")
    edited = reports.where("report_id % 2 = 0").withColumn("title", F.lit("edited"))
    refresh_snapshot(edited, f"{scratch}/snapshot")
    now = current_snapshot(spark, f"{scratch}/snapshot")
    assert bag(now.select(*edited.columns)) == bag(edited)


def test_second_ingest_adds_only_new_files(spark, sf001, scratch):
    files = read_table(spark, sf001, "source_files")
    half = files.where(F.pmod(F.xxhash64("path"), F.lit(2)) == 0)
    first = ingest_exports(spark, half, scratch, "csv").count()
    assert ingest_exports(spark, half, scratch, "csv").count() == first
    whole = ingest_exports(spark, files, scratch, "csv")
    assert bag(whole) == bag(ingest_csv_exports(spark, sf001))

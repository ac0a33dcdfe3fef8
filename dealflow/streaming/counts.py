"""Counts of deals kept current from the change feed alone.

An edit can move a deal to another month, type or organisation, show another of
its reports, or end it. So each micro-batch takes back what the deals it touches
counted for before and adds what they count for now. Other deals are neither
merged nor counted again.

The job's folder holds the starting sheet, the changes of each batch, the reports
of the deals it touches, the counts after it, and the changes of unknown kind. Each batch writes new folders
and lists them when they are complete. A batch that a stop cut short runs again
from the counts before it, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.operators import changes as chg
from dealflow.operators.clean import prepare_reports
from dealflow.operators.consolidate import consolidate
from dealflow.operators.filters import dated
from dealflow.operators.metrics import chart_counts
from dealflow.schema import DEAL_KEY, MODALITY_COLUMNS
from dealflow.sources.versions import before_batch, last_batch, new_folder, publish, published, write_batch

COUNTED = ["deal_type", *MODALITY_COLUMNS]


def count_changes(spark: SparkSession, target: str, batch: DataFrame, number: int) -> None:
    """Apply one micro-batch of changes to the counts in ``target``."""
    write_batch(chg.quarantined_changes(batch), f"{target}/quarantine", number)
    earlier = before_batch(published(spark, f"{target}/changes"), number)
    write_batch(batch.where(chg.change_kind().isNotNull()), f"{target}/changes", number)
    new = spark.read.parquet(before_batch(published(spark, f"{target}/changes"), number + 1)[-1])
    start = spark.read.parquet(published(spark, f"{target}/start")[-1])
    old = spark.read.schema(new.schema).parquet(*earlier) if earlier else new.limit(0)

    def state(changes: DataFrame) -> DataFrame:
        return dated(prepare_reports(chg.apply_changes(start, chg.latest_changes(changes)).drop("changed_at")))

    states = state(old).withColumn("now", F.lit(False)).union(state(old.union(new)).withColumn("now", F.lit(True)))
    edited = new.select("report_id").distinct()
    touched = states.join(edited, "report_id", "left_semi").select(*DEAL_KEY).distinct()
    write_batch(states.join(touched, DEAL_KEY, "left_semi").select(*states.columns), f"{target}/touched", number)
    reports = spark.read.parquet(before_batch(published(spark, f"{target}/touched"), number + 1)[-1])
    # Few reports are left here, so they are consolidated with all their columns.
    deals = consolidate(reports, keys=["now", *DEAL_KEY], merge_links=False)
    gone, come = chart_counts(deals.where("NOT now")), chart_counts(deals.where("now"))
    counts = spark.read.parquet(before_batch(published(spark, f"{target}/counts"), number + 1)[-1])
    total = counts.union(come).union(gone.withColumn("deals", -F.col("deals"))).groupBy("chart", "label").agg(F.sum("deals").alias("deals"))
    # Counts of batch n are the starting point of batch n + 1.
    write_batch(total.where("deals != 0"), f"{target}/counts", number + 1)


def deal_counts_stream(spark: SparkSession, sheet: DataFrame, changes: DataFrame, target: str, checkpoint: str) -> None:
    """Keep the counts of deals in ``target`` current while ``changes`` arrive,
    until all that is available now has been read. The first run counts the deals
    of ``sheet``; later ones go on from ``checkpoint``."""
    if not published(spark, f"{target}/counts"):
        start = new_folder(f"{target}/start")
        chg.latest_report_versions(sheet).write.parquet(start)
        publish(spark, start)
        deals = consolidate(dated(prepare_reports(spark.read.parquet(start))), merge_links=False, columns=COUNTED)
        write_batch(chart_counts(deals), f"{target}/counts", 0)
    writer = changes.writeStream.foreachBatch(lambda batch, number: count_changes(spark, target, batch, number))
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def deal_counts(spark: SparkSession, target: str) -> DataFrame:
    """The counts after the last complete batch: ``chart``, ``label``, ``deals``."""
    return last_batch(spark, f"{target}/counts")

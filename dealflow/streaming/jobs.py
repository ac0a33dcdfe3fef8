"""Incremental jobs on Structured Streaming.

Each job reads a table as a stream (new files of the table's folder arrive as
micro-batches), keeps its progress and state in a checkpoint folder and
writes a result table. Restarting a job with the same checkpoint continues
where it stopped: no input row is lost or counted twice.

* ``snapshot_stream``: sheet rows -> cleaned, month-partitioned snapshot.
  Stateless; the file sink commits each batch exactly once.
* ``changes_stream``: change feed -> current sheet. Each batch adds its changes
  to the table's log; the latest change of each report counts when it is read.
* ``monthly_volume_stream`` / ``top_organizations_stream``: sheet rows ->
  deal counts. Deals are de-duplicated across the whole stream in the state
  store (late rows included, so no watermark drops them), then counted. Each
  batch writes its complete counts to a new folder; ``versions.last_batch`` reads
  the newest, so readers always find a whole result.

State grows with the number of distinct deals; on a
cluster use the RocksDB state store provider so state lives on local disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.operators import changes as chg
from dealflow.operators.clean import prepare_reports
from dealflow.operators.filters import dated
from dealflow.operators.metrics import month_of
from dealflow.operators.views import top_ranked
from dealflow.schema import DEAL_KEY
from dealflow.sources.sinks import with_month
from dealflow.sources.tables import table_path
from dealflow.sources.versions import new_folder, publish, published, write_batch


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a stream. A table stored as one file is
    watched through its folder with a file-name filter."""
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = batch.inputFiles()
    norm = path.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(norm.split("://")[-1]):
        folder, name = norm.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(writer, checkpoint: str):
    """Start a query over everything available now and wait for it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# Snapshot --------------------------------------------------------------------

def snapshot_stream(raw: DataFrame, target: str, checkpoint: str):
    """Clean streamed sheet rows and append them to the month-partitioned
    snapshot at ``target``."""
    cleaned = with_month(prepare_reports(raw))
    writer = cleaned.writeStream.format("parquet").outputMode("append").partitionBy("month").option("path", target)
    return _run(writer, checkpoint)


# Change feed -------------------------------------------------------------------

def changes_stream(spark: SparkSession, sheet: DataFrame, changes: DataFrame, target: str, checkpoint: str) -> None:
    """Merge a streamed change feed into the sheet table at ``target``.

    The table is the starting sheet, written once, and a log of changes that
    each micro-batch adds to. ``current_sheet`` merges the two with the rule of
    the batch merge, by which late or redelivered changes undo nothing. No batch
    rewrites rows, and the file sink commits each batch once, so a stop at any
    point neither loses nor repeats a change. Changes of unknown kind go to
    ``target``/quarantine.
    """
    if not published(spark, f"{target}/start"):
        start = new_folder(f"{target}/start")
        chg.latest_report_versions(sheet).write.parquet(start)
        publish(spark, start)
    known = changes.where(chg.change_kind().isNotNull())
    _run(known.writeStream.format("parquet").option("path", f"{target}/changes"), checkpoint)
    quarantine = (changes.where(chg.change_kind().isNull())
                  .select("change_id", "report_id", "change_kind", "changed_at",
                          F.lit("unknown_change_kind").alias("reason")))
    _run(quarantine.writeStream.format("parquet").option("path", f"{target}/quarantine"), checkpoint + "-quarantine")


def current_sheet(spark: SparkSession, target: str) -> DataFrame:
    """The current sheet kept by ``changes_stream``."""
    start = spark.read.parquet(published(spark, f"{target}/start")[-1])
    return chg.apply_changes(start, chg.latest_changes(spark.read.parquet(f"{target}/changes")))


# Running counts --------------------------------------------------------------

def _deals_of(raw: DataFrame) -> DataFrame:
    """Distinct deal keys of streamed sheet rows, with their month."""
    keys = dated(prepare_reports(raw)).select(*DEAL_KEY)
    return keys.dropDuplicates(DEAL_KEY).withColumn("month", month_of())


def monthly_volume_stream(raw: DataFrame, target: str, checkpoint: str):
    """Keep deals per month at ``target`` up to date."""
    counts = _deals_of(raw).groupBy("month").agg(F.count(F.lit(1)).alias("deals"))

    def store(batch: DataFrame, number: int) -> None:
        write_batch(batch, target, number)

    return _run(counts.writeStream.outputMode("complete").foreachBatch(store), checkpoint)


def top_organizations_stream(raw: DataFrame, target: str, checkpoint: str, n: int = 10):
    """Keep the ``n`` lead organisations with the most deals at ``target`` up
    to date."""
    counts = (_deals_of(raw).where(F.col("partner_a") != "")
              .groupBy(F.col("partner_a").alias("organization")).agg(F.count(F.lit(1)).alias("deals")))

    def store(batch: DataFrame, number: int) -> None:
        write_batch(top_ranked(batch, [F.col("deals").desc(), F.col("organization").asc()], n), target, number)

    return _run(counts.writeStream.outputMode("complete").foreachBatch(store), checkpoint)


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, table_path(root, name), max_files_per_trigger)

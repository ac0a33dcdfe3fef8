"""The landing folder: raw export files -> raw report records and a file
inventory.

The landed files arrive as a table with one row per file (path, times, size,
binary content), as Spark's ``binaryFile`` source produces. ``parse_landed``
decodes them in ``mapInArrow``: each task decodes the files of its own
input split, so the work spreads with the number of files and no file ever
passes through the driver. The output carries one status row per file and
one row per record, so a single decode feeds both the accepted records and
the quarantine of rejected files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.operators.clean import prepare_reports
from dealflow.functions import strip_ws
from dealflow.schema import RAW_FIELDS
from dealflow.sources.files import PARSED_SCHEMA, decode_batches

INVENTORY_COLS = ["path", "format", "status", "reason", "records"]


def read_landing_folder(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """Landed files of a folder as (path, modified_at, length, content) with
    Spark's binary-file source."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(path).select("path", F.col("modificationTime").alias("modified_at"), "length", "content")


def parse_landed(files: DataFrame) -> DataFrame:
    """Decode every landed file: one status row per file (``is_file``) and one
    row per accepted record."""
    return files.select("path", "content").mapInArrow(decode_batches, PARSED_SCHEMA)


def accepted_records(parsed: DataFrame, fmt: str | None = None) -> DataFrame:
    """Raw report records of accepted files (of one format if given), keyed by
    (path, record_no)."""
    rows = parsed.where(~F.col("is_file"))
    if fmt is not None:
        rows = rows.where(F.col("format") == fmt)
    return rows.select("path", "record_no", *RAW_FIELDS)


def file_inventory(parsed: DataFrame) -> DataFrame:
    """Per landed file: format, ``ok`` or ``rejected``, the reason and the
    number of records it gave."""
    return parsed.where(F.col("is_file")).select(*INVENTORY_COLS)


def rejected_files(parsed: DataFrame) -> DataFrame:
    """The quarantine list: rejected files with their reason."""
    return file_inventory(parsed).where(F.col("status") == "rejected").select("path", "format", "reason")


def clean_records(records: DataFrame) -> DataFrame:
    """Accepted records cleaned as the sheet's reports are. The ID becomes a
    number only when it is a whole integer."""
    rid = strip_ws("report_id")
    with_id = records.withColumn(
        "report_id", F.when(rid.rlike(r"^[+-]?[0-9]+$"), rid.try_cast("bigint")))
    return prepare_reports(with_id, keep=("date_raw", "path", "record_no"))

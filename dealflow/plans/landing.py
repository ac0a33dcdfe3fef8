"""Named jobs over the landing folder of raw export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.session import work_folder
from dealflow.sources import landing as land
from dealflow.sources.tables import LANDED_FILES, read_table
from dealflow.sources.versions import new_folder, publish, published


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LANDED_FILES)


def ingest_exports(spark: SparkSession, files: DataFrame, out: str, fmt: str | None) -> DataFrame:
    """Decode the landed files that the raw report table at ``out`` doesn't
    have yet, and add their records (of ``fmt``, or all) and the rejected files
    with their reasons to it. Returns all its records. A file is known by its
    path; a run that stops half-way adds nothing."""
    if fmt is not None:
        files = files.where(_format_is(fmt))
    earlier = published(spark, out)
    if earlier:
        files = files.join(spark.read.parquet(*[f"{folder}/files" for folder in earlier]).select("path"), "path", "left_anti")
    folder = new_folder(out)
    parsed = land.parse_landed(files).checkpoint()
    land.file_inventory(parsed).write.parquet(f"{folder}/files")
    land.rejected_files(parsed).write.parquet(f"{folder}/quarantine")
    land.accepted_records(parsed, fmt).write.parquet(f"{folder}/records")
    publish(spark, folder)
    return spark.read.parquet(*[f"{f}/records" for f in [*earlier, folder]])


def _format_is(fmt: str):
    lower = F.lower(F.col("path"))
    return lower.endswith(".csv") if fmt == "csv" else lower.endswith(".xlsx")


def ingest_csv_exports(spark: SparkSession, root: str) -> DataFrame:
    """Every CSV export of the landing folder read into raw report records;
    bad files are quarantined."""
    return ingest_exports(spark, landed_files(spark, root), work_folder(spark, "ingest-csv"), "csv")


def ingest_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """The first sheet of every workbook of the landing folder read into raw
    report records; bad files are quarantined."""
    return ingest_exports(spark, landed_files(spark, root), work_folder(spark, "ingest-xlsx"), "xlsx")


def source_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: format, accepted or not, why not, records given."""
    return land.file_inventory(land.parse_landed(landed_files(spark, root)))


def load_reports(spark: SparkSession, root: str) -> DataFrame:
    """All accepted records of both formats, cleaned as the sheet's reports
    are, written as the cleaned report table (rejected files quarantined)."""
    out = work_folder(spark, "load-reports")
    parsed = land.parse_landed(landed_files(spark, root)).checkpoint()
    land.rejected_files(parsed).write.mode("errorifexists").parquet(f"{out}/quarantine")
    land.clean_records(land.accepted_records(parsed)).write.mode("errorifexists").parquet(f"{out}/reports")
    return spark.read.parquet(f"{out}/reports")

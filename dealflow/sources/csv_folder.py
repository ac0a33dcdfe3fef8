"""CSV exports of the sheet, in files of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.operators.clean import rename_columns
from dealflow.schema import NA_TOKENS
from dealflow.sources.landing import clean_records


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of a folder of CSV exports as text, under standard names. Files
    share one header row. Fields have any length and keep quotes, line ends and
    outer white space; marks for missing values are null. Files are streamed,
    one task for each at a time, since quoted fields can span lines."""
    rows = (spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("enforceSchema", False)
            .option("maxCharsPerColumn", -1).option("recursiveFileLookup", True).csv(folder))
    known = [F.when(~F.col(f"`{c}`").isin(NA_TOKENS), F.col(f"`{c}`")).alias("notes" if c == "Notes" else c) for c in rows.columns]
    return rename_columns(rows.select(*known))


def load_csv_folder(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The folder's exports, cleaned and written as the report table ``out``,
    which may not exist yet."""
    clean_records(read_csv_folder(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)

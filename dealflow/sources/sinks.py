"""Writers: the month-partitioned report snapshot and the CSV deal export."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from dealflow.operators.clean import strip_zero_width
from dealflow.operators.metrics import month_of
from dealflow.operators.views import latest_deals
from dealflow.schema import EXPORT_HEADERS
from dealflow.sources.versions import new_folder, publish, published


def with_month(reports: DataFrame) -> DataFrame:
    """Add ``month``, the first day of the deal month (null when undated)."""
    return reports.withColumn("month", month_of())


def write_snapshot(reports: DataFrame, path: str) -> None:
    """Write ``reports`` plus ``month`` as a complete snapshot at ``path``,
    partitioned by month. The write fails if there is data already.

    A ``REBALANCE(month)`` hint lets adaptive execution size the write tasks
    from the data: months are grouped into tasks of the advisory partition
    size, and a month larger than that is split over several tasks, so
    neither tiny files nor one task per busy month result. Writing the table
    whole from the sheet makes a rerun after a failure give the same table.
    """
    with_month(reports).hint("rebalance", "month").write.partitionBy("month").parquet(path)


def refresh_snapshot(reports: DataFrame, table: str) -> DataFrame:
    """Put a new snapshot in the place of the one that ``table`` has, and
    return it. Readers of the previous one aren't disturbed."""
    folder = new_folder(table)
    write_snapshot(reports, folder)
    publish(reports.sparkSession, folder)
    return current_snapshot(reports.sparkSession, table)


def current_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """The latest complete snapshot of a table that ``refresh_snapshot`` keeps."""
    return read_snapshot(spark, published(spark, table)[-1])


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The snapshot table; filters on ``month`` prune partitions."""
    return spark.read.parquet(path)


def _as_text(df: DataFrame) -> DataFrame:
    """Every column as text: timestamps ``YYYY-MM-DD HH:MM:SS`` (plus the
    fraction when there is one), dates ``YYYY-MM-DD``, numbers in decimal."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (TimestampNTZType, TimestampType)):
            whole = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
            frac = F.date_format(c, "SSSSSS")
            e = F.when(frac == "000000", whole).otherwise(F.concat(whole, F.lit("."), frac))
        elif isinstance(f.dataType, DateType):
            e = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, StringType):
            e = c
        else:
            e = c.cast("string")
        out.append(e.alias(f.name))
    return df.select(*out)


def export_path(folder: str, run_date: _dt.date | None = None) -> str:
    """Location of the export of a run: its name carries the run date."""
    run_date = run_date or _dt.date.today()
    return f"{folder.rstrip('/')}/deals_export_{run_date.isoformat()}.csv"


def export_csv(deals: DataFrame, folder: str, n: int = 15, run_date: _dt.date | None = None) -> str:
    """Write the ``n`` newest rows of a result as one UTF-8 CSV file with a
    header row and every column (hidden ones too) under the standard
    headers, zero-width spaces removed. Returns the file, whose name carries
    the run date.

    Only ``n`` rows reach the single writing task. An export already there
    for the same day is kept, and the write fails.
    """
    top = latest_deals(deals, n).drop("rank")
    text = _as_text(strip_zero_width(top))
    headed = text.select(*[F.col(c).alias(EXPORT_HEADERS.get(c, c)) for c in text.columns])
    path = export_path(folder, run_date)
    jvm = deals.sparkSession.sparkContext._jvm
    target, staging = (jvm.org.apache.hadoop.fs.Path(p) for p in (path, new_folder(folder)))
    files = target.getFileSystem(deals.sparkSession._jsparkSession.sessionState().newHadoopConf())
    if files.exists(target):
        raise FileExistsError(path)
    (headed.coalesce(1).write
     .option("header", True).option("encoding", "UTF-8").option("escape", '"')
     .option("emptyValue", '""').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(staging.toString()))
    part = files.globStatus(jvm.org.apache.hadoop.fs.Path(staging, "part-*"))[0].getPath()
    if not files.rename(part, target):
        raise OSError(f"could not move {part.toString()} to {path}")
    files.delete(staging, True)
    return path


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """An export read back with every value as text and our column names.
    Exports hold no nulls, so the reader's null marker is set to a character
    that never occurs and an empty field reads back as ""."""
    df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
          .option("nullValue", "\u0000").option("inferSchema", False).option("enforceSchema", False)
          .csv(path))
    back = {v: k for k, v in EXPORT_HEADERS.items()}
    return df.select(*[F.col(f"`{c}`").alias(back.get(c, c)) for c in df.columns])

"""Tables kept as a list of complete folders.

A run writes a new folder and lists it last, in one small file. Readers only
look at listed folders, so a run that stops half-way leaves the table as it
was, and nothing that an earlier run wrote is ever changed.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_folder(table: str, batch: int | None = None) -> str:
    """A folder of ``table`` that no reader sees until it is published. That of a
    stream's micro-batch begins with its number."""
    name = uuid.uuid4().hex
    return f"{table.rstrip('/')}/{name if batch is None else f'{batch:012d}-{name}'}"


def before_batch(folders: list[str], batch: int) -> list[str]:
    """The folders of earlier micro-batches, one for each, in their order. A batch
    that ran again after a stop has several; the last one counts."""
    numbered = {int(f.rsplit("/", 1)[1].split("-")[0]): f for f in folders}
    return [numbered[n] for n in sorted(numbered) if n < batch]


def write_batch(rows: DataFrame, table: str, batch: int) -> None:
    """Write the rows of a stream's micro-batch to a new folder and list it."""
    folder = new_folder(table, batch)
    rows.write.parquet(folder)
    publish(rows.sparkSession, folder)


def publish(spark: SparkSession, folder: str) -> None:
    """List a folder from ``new_folder`` once its data is written."""
    table, name = folder.rsplit("/", 1)
    row = spark.range(1).select(F.lit(name).alias("folder"), F.current_timestamp().alias("at"))
    row.coalesce(1).write.mode("append").parquet(f"{table}/published")


def published(spark: SparkSession, table: str) -> list[str]:
    """The listed folders of ``table``, oldest first; none if there is no table."""
    try:
        rows = spark.read.schema("folder string, at timestamp").parquet(f"{table.rstrip('/')}/published")
    except AnalysisException:
        return []
    return [f"{table.rstrip('/')}/{r['folder']}" for r in rows.sort("at").collect()]


def last_batch(spark: SparkSession, table: str) -> DataFrame:
    """What the last complete micro-batch wrote."""
    return spark.read.parquet(before_batch(published(spark, table), 1 << 62)[-1])

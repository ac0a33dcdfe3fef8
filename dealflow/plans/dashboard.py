"""The whole dashboard for one query, and the CSV export of its newest deals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.operators import metrics as met
from dealflow.operators import views as vw
from dealflow.plans.common import newest_deals, raw_reports
from dealflow.plans.deals import query_deals_result
from dealflow.operators.clean import prepare_reports
from dealflow.session import work_folder
from dealflow.sources.sinks import export_csv, read_export, read_snapshot, write_snapshot


def export_latest_deals(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen newest default deals written as one dated CSV file, read
    back as text."""
    path = export_csv(newest_deals(spark, root), work_folder(spark, "export"))
    return read_export(spark, path)


def run_dashboard(spark: SparkSession, reports_raw: DataFrame, out: str, start=None, end=None,
                  modalities=(), search: str = "", consolidate: bool = True) -> DataFrame:
    """Compute every dashboard output for one query and write each under
    ``out``: the public preview and date bounds of the whole table, the query
    result, its headline metrics, the CSV export of its newest rows, the full
    listing, the timeline and the four count tables (monthly volume, deal
    types, modality prevalence, top organisations).

    The cleaned table and the query result are written once and read back,
    so every output starts from stored data instead of recomputing (and a
    failure late in the run does not repeat the early work). Returns one row
    per output with its location and row count. ``out`` must not exist yet:
    nothing already there is replaced.
    """
    write_snapshot(prepare_reports(reports_raw), f"{out}/snapshot")
    snapshot = read_snapshot(spark, f"{out}/snapshot")
    reports = snapshot.drop("month")
    # The query runs on the snapshot with its month column, so the date range
    # prunes month partitions; the month is dropped from the result.
    query_deals_result(snapshot, start, end, modalities, search, consolidate).drop("month").write.mode(
        "errorifexists").parquet(f"{out}/result")
    result = spark.read.parquet(f"{out}/result")

    outputs = {
        "preview": vw.latest_preview(reports),
        "bounds": met.date_bounds(reports),
        "metrics": met.headline_metrics(result),
        "listing": vw.deal_listing(result),
        "timeline": vw.timeline(result),
        "monthly_volume": met.monthly_volume(result),
        "type_distribution": met.type_distribution(result),
        "modality_prevalence": met.modality_prevalence(result),
        "top_organizations": vw.top_counts(result, "partner_a", 10),
    }
    for name, df in outputs.items():
        df.write.mode("errorifexists").parquet(f"{out}/{name}")
    export = export_csv(result, f"{out}/export")

    counts = [spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("output"), F.lit(f"{out}/{name}").alias("path"), "rows")
              for name in ["result", *outputs]]
    counts.append(read_export(spark, export).agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit("export").alias("output"), F.lit(export).alias("path"), "rows"))
    return reduce(DataFrame.unionByName, counts)


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The default dashboard (all dated reports, consolidated) with every
    output written; one row per output."""
    return run_dashboard(spark, raw_reports(spark, root), work_folder(spark, "dashboard"))

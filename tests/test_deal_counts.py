"""Counts kept from the change feed equal a count of the edited sheet."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dealflow.operators import changes as chg
from dealflow.operators import metrics as met
from dealflow.operators.clean import prepare_reports
from dealflow.operators.consolidate import consolidate
from dealflow.operators.filters import dated
from dealflow.plans import streams
from dealflow.sources.tables import read_table
from dealflow.streaming import counts, jobs


def counted(spark, root) -> dict:
    """All charts' counts over the whole edited sheet, by the charts' own queries."""
    sheet = chg.apply_report_changes(read_table(spark, root, "deal_reports"), read_table(spark, root, "report_changes"))
    deals = consolidate(dated(prepare_reports(sheet.drop("changed_at"))))
    charts = {"month": met.monthly_volume(deals), "type": met.type_distribution(deals), "modality": met.modality_prevalence(deals),
              "organization": deals.where("partner_a != ''").groupBy("partner_a").count()}
    return {(chart, str(label)): n for chart, table in charts.items() for label, n in table.collect()}


@pytest.mark.parametrize("root", ["sf001", "odd"])
def test_counts_of_the_whole_feed(spark, request, root):
    root = request.getfixturevalue(root)
    got = {(r.chart, r.label): r.deals for r in streams.deal_counts_from_changes(spark, root).collect()}
    assert got == counted(spark, root)


def test_counts_survive_stops_and_repeated_batches(spark, sf001, scratch):
    changes = read_table(spark, sf001, "report_changes")
    sheet, incoming = read_table(spark, sf001, "deal_reports"), f"{scratch}/incoming"

    def run(part: int) -> None:
        changes.where(F.col("change_id") % 3 == part).coalesce(1).write.mode("append").parquet(incoming)
        counts.deal_counts_stream(spark, sheet, jobs.read_stream(spark, incoming), f"{scratch}/counts", f"{scratch}/checkpoint")

    run(0)
    run(2)
    # A batch that had written its result when the job stopped runs again.
    counts.count_changes(spark, f"{scratch}/counts", changes.where("change_id % 3 = 2"), 1)
    run(1)
    assert {(r.chart, r.label): r.deals for r in counts.deal_counts(spark, f"{scratch}/counts").collect()} == counted(spark, sf001)

"""Physical plan properties that matter at scale."""

from __future__ import annotations

from dealflow.operators.clean import prepare_reports
from dealflow.operators.consolidate import consolidate
from dealflow.operators.filters import dated, filter_date_range
from dealflow.plans import deals, searches
from dealflow.sources.sinks import read_snapshot, write_snapshot
from dealflow.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_one_narrow_projection(spark, sf001):
    text = plan(prepare_reports(spark.read.parquet(f"{sf001}/deal_reports.parquet")))
    assert "Exchange" not in text
    assert "Python" not in text and "ArrowEval" not in text


def test_consolidation_adds_one_shuffle(spark, sf001):
    reports = dated(prepare_reports(spark.read.parquet(f"{sf001}/deal_reports.parquet")))
    text = plan(consolidate(reports))
    assert text.count("Exchange hashpartitioning") == 1
    assert "partial_min" in text and "partial_collect_set" in text


def test_saved_searches_broadcast_the_settings(spark, sf001):
    text = plan(searches.saved_search_deals(spark, sf001))
    assert "BroadcastHashJoin" in text
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_listing_has_no_single_partition_window_over_deals(spark, sf001):
    text = plan(deals.deal_listing(spark, sf001))
    assert "rangepartitioning" in text or "ExistingRDD" in text
    # The only single-partition exchange carries the per-task row counts.
    for line in text.splitlines():
        if "Exchange SinglePartition" in line:
            assert "_part" in text


def test_snapshot_filters_prune_months(spark, sf001, scratch):
    write_snapshot(prepare_reports(read_table(spark, sf001, "deal_reports")), f"{scratch}/snap")
    snap = read_snapshot(spark, f"{scratch}/snap")
    text = plan(filter_date_range(snap, "2022-01-01", "2022-03-31"))
    partition_filters = text.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert ">= 2022-01-01" in partition_filters and "<= 2022-03-01" in partition_filters
    assert "PushedFilters: [IsNotNull(deal_date)" in text
    assert filter_date_range(snap, "2022-01-01", "2022-03-31").count() == \
        filter_date_range(snap.drop("month"), "2022-01-01", "2022-03-31").count()

"""A third of all reports on one deal key: results stay whole and exact, and
the plan combines map-side before the shuffle."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import brute
from dealflow.operators.clean import prepare_reports
from dealflow.operators.consolidate import consolidate
from dealflow.operators.filters import dated
from dealflow.operators.metrics import headline_metrics


def test_hot_deal_key(spark, sf001, scratch):
    raw = pq.read_table(f"{sf001}/deal_reports.parquet").to_pylist()
    # Made-up skew for the test: every third report moves onto one deal.
    for i, r in enumerate(raw):
        if i % 3 == 0:
            r.update(lead_organization="Hot Lead", partner="Hot Partner", date_raw="2024-05-01")
    df = spark.createDataFrame(raw, schema=spark.read.parquet(f"{sf001}/deal_reports.parquet").schema)
    deals = consolidate(dated(prepare_reports(df.repartition(8))))
    plan = deals._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan and "partial_collect_set" in plan

    want = brute.consolidate(brute.dated(brute.prepare(raw)))
    cols = deals.columns
    assert Counter(tuple(r) for r in deals.collect()) == Counter(tuple(r[c] for c in cols) for r in want)
    hot = deals.where((F.col("partner_a") == "Hot Lead") & (F.col("partner_b") == "Hot Partner"))
    assert hot.count() == 1
    (want_hot,) = [r for r in want if (r["partner_a"], r["partner_b"]) == ("Hot Lead", "Hot Partner")]
    assert hot.first()["sources_all"] == want_hot["sources_all"]
    assert len(want_hot["sources_all"].split(" | ")) > 100
    (kpi,) = headline_metrics(deals).collect()
    assert kpi.asDict() == brute.kpis(want)

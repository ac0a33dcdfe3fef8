"""Samples are bounded, whole where rows are few, and the same however rows are dealt."""

from __future__ import annotations

from pyspark.sql import functions as F

from dealflow.llm.sampling import hashed_sample


def test_sample_of_groups(spark):
    rows = spark.range(50_000).selectExpr("id", "CASE WHEN id < 40 THEN 'few' WHEN id % 7 > 0 THEN 'many' END AS kind")
    order = F.xxhash64("id")
    found = hashed_sample(rows.repartition(13), 500, order, "kind").withColumn("h", order).collect()
    again = hashed_sample(rows.coalesce(1), 500, order, "kind").collect()
    assert {r["id"] for r in found} == {r["id"] for r in again}
    assert {r["id"] for r in found if r["kind"] == "few"} == set(range(40))
    many = sorted(r["h"] for r in found if r["kind"] == "many")
    assert 500 <= len(many) <= 900
    lowest = [r["h"] for r in rows.where("kind = 'many'").select(order.alias("h")).sort("h").limit(len(many)).collect()]
    assert many == lowest
    assert hashed_sample(rows.limit(0), 5, order, "kind").count() == 0

"""Properties checked on generated input (all rows are made up by the
generators)."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from dealflow import functions as fn
from dealflow.operators.consolidate import consolidate
from dealflow.operators.metrics import match_count, monthly_volume

WHITE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2007\u200a\u2028\u202f\u205f\u3000"
latin = st.text(alphabet=st.sampled_from(list("abcxyzABCXYZ éÉüÜß'&-.0123456789") + list(WHITE)), max_size=30)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), latin), min_size=1, max_size=20))
def test_clean_matches_python_strip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(fn.clean("v")).collect()]
    assert got == [(v or "").strip() for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(latin, min_size=1, max_size=20))
def test_title_case_matches_rule(spark, values):
    values = [v.replace("ß", "s") for v in values]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(fn.title_case_if_lower("v")).collect()]
    assert got == [brute.title_if_lower(v) for v in values]


report = st.fixed_dictionaries({
    "partner_a": st.sampled_from(["A", "B", "", "a"]),
    "partner_b": st.sampled_from(["X", "", "Y"]),
    "deal_date": st.sampled_from([dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 2, 1)]),
    "score": st.sampled_from(["", "9", "85", "100", "high", "7f", " 42"]),
    "report_id": st.integers(min_value=1, max_value=30),
    "source": st.sampled_from(["", "u1", "u2", "u3"]),
    "entered_at": st.sampled_from([dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2)]),
})
SCHEMA = ("partner_a string, partner_b string, deal_date date, score string, report_id bigint, source string, "
          "entered_at timestamp_ntz")
COLS = ["partner_a", "partner_b", "deal_date", "score", "report_id", "source", "entered_at"]


@settings(max_examples=25, deadline=None)
@given(st.lists(report, min_size=1, max_size=40), st.integers(min_value=1, max_value=6))
def test_consolidation_properties(spark, rows, parts):
    df = spark.createDataFrame([tuple(r[c] for c in COLS) for r in rows], SCHEMA)
    deals = consolidate(df)
    got = deals.collect()
    keys = Counter((r["partner_a"], r["partner_b"], r["deal_date"]) for r in got)
    assert set(keys.values()) == {1}
    assert set(keys) == {(r["partner_a"], r["partner_b"], r["deal_date"]) for r in rows}
    inputs = Counter(tuple(r[c] for c in COLS) for r in rows)
    for d in got:
        assert inputs[tuple(d[c] for c in COLS)] > 0
        mine = {r["source"] for r in rows
                if (r["partner_a"], r["partner_b"], r["deal_date"]) == (d["partner_a"], d["partner_b"], d["deal_date"])}
        assert set(filter(None, d["sources_all"].split(" | "))) == mine - {""}
    assert sum(r["deals"] for r in monthly_volume(deals).collect()) == match_count(deals).first()["matches"]
    again = consolidate(df.repartition(parts, F.rand(seed=parts)))
    assert Counter(tuple(r) for r in again.collect()) == Counter(tuple(r) for r in got)

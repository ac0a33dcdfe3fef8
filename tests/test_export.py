"""The CSV export round trip: what is read back equals the newest deals as
text, with quotes, commas, newlines and empty fields intact."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dealflow.operators.views import latest_deals
from dealflow.plans.common import default_deals
from dealflow.sources.sinks import export_csv, export_path, read_export


def test_export_round_trip(spark, sf001, scratch):
    deals = default_deals(spark, sf001)
    path = export_csv(deals, scratch, run_date=dt.date(2026, 1, 2))
    assert path == export_path(scratch, dt.date(2026, 1, 2)) and "2026-01-02" in path
    assert [f for f in os.listdir(scratch) if not f.startswith(".")] == [os.path.basename(path)]
    with pytest.raises(FileExistsError):
        export_csv(deals, scratch, run_date=dt.date(2026, 1, 2))
    with open(path, encoding="utf-8") as fh:
        header = fh.readline()
    assert header.startswith("ID,Date,Date_Obj,Filter_Date,Title,Summary,Partner A,Partner B")

    back = read_export(spark, path)
    top = latest_deals(deals).drop("rank")
    assert back.columns == top.columns
    assert back.where(F.greatest(*[F.col(c).isNull() for c in back.columns])).count() == 0
    want = {r["report_id"]: r for r in top.collect()}
    for row in back.collect():
        src = want[int(row["report_id"])]
        assert row["summary"] == src["summary"].replace("\u200b", "")
        assert row["title"] == src["title"]
        assert row["deal_ts"] == src["deal_ts"].strftime("%Y-%m-%d %H:%M:%S")
        assert row["deal_date"] == src["deal_date"].isoformat()
        assert row["sources_all"] == src["sources_all"]
        assert row["notes"] == src["notes"]


def test_export_keeps_awkward_text(spark, scratch):
    # Made-up rows with quotes, commas, newlines, blanks and a zero-width space.
    rows = [(1, "2024-01-05", dt.datetime(2024, 1, 5), dt.date(2024, 1, 5), 'He said "yes", twice',
             "line one\nline two", "", "$\u200b5M", dt.datetime(2024, 1, 6, 1, 2, 3), "a | b")]
    df = spark.createDataFrame(rows, "report_id bigint, date_raw string, deal_ts timestamp_ntz, deal_date date, "
                                     "title string, summary string, partner_a string, deal_value string, "
                                     "entered_at timestamp_ntz, sources_all string")
    back = read_export(spark, export_csv(df, scratch)).collect()[0]
    assert back["title"] == 'He said "yes", twice'
    assert back["summary"] == "line one\nline two"
    assert back["partner_a"] == ""
    assert back["deal_value"] == "$5M"
    assert back["entered_at"] == "2024-01-06 01:02:03"

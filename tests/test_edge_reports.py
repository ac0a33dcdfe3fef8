"""Nine made-up reports whose answers are worked out by hand, plus one-column
cases of every cleaning function. All rows here are invented for the test."""

from __future__ import annotations

import datetime as dt
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from dealflow import functions as fn
from dealflow.operators import clean, consolidate as cons, filters as flt, metrics as met, views as vw
from dealflow.operators.links import link_components
from dealflow.plans.deals import query_deals_result
from dealflow.schema import NA_TOKENS

# ID, Date, Title, Lead Organization, Partner, Target Diseases, Classification,
# Total Deal Value, Link, Score, Summary, RNA, mRNA, ADC -- invented reports.
EDGE_CSV = """\
1,2024-01-05,Alpha pact,acme-bio,Borealis,Oncology; Rare,Licensing,$50M,u1,9,Pays $50M upfront,1,0,
2,2024-01-05,Alpha update,Acme-Bio,borealis,Oncology,Licensing,$55M,u2,85,Second report,0,1,
3,2024-01-05,Alpha final, Acme-Bio ,Borealis,Oncology,Licensing,,u2,100,Third report,0,0,x
4,2024-01-05,Reverse pair,Borealis,Acme-Bio,Neurology,Acquisition,0,u3,70,CAR-T buyout,0,0,No
5,2024-01-31,Orphan one,,,Neurology,,N/A,,0,No parties,0,0," "
6,2024-01-31,Orphan two,none,,Cardiology,Funding,,u4,40,Seed round,1,0,
7,2024-03-01,Gamma tie-up,bioNova,Cirrus,Oncology; Rare,Licensing,$1B,u5,high,mRNA platform,0,1,
8,TBD,Undated,Delta,Cirrus,Immunology,Funding,,u6,99,No date,1,1,x
9,2024-03-15,Solo raise,Acme-Bio,,,Funding,,,10,,0,0,
"""
COLS = ["report_id", "date_raw", "title", "lead_organization", "partner", "target_diseases",
        "classification", "total_deal_value", "link", "score", "summary", "mod_rna", "mod_mrna", "mod_adc"]


@pytest.fixture(scope="module")
def raw(spark):
    import csv

    rows = []
    for rec in csv.reader(io.StringIO(EDGE_CSV)):
        vals = [None if v in NA_TOKENS else v for v in rec]
        vals[0] = int(vals[0])
        rows.append(tuple(vals) + (dt.datetime(2024, 6, 1, 0, 0, int(vals[0])),))
    schema = ", ".join(f"{c} {'bigint' if c == 'report_id' else 'string'}" for c in COLS) + ", entered_at timestamp_ntz"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def reports(raw):
    return clean.prepare_reports(raw).cache()


def ids(df):
    return sorted(r["report_id"] for r in df.select("report_id").collect())


def by_id(df, col):
    return {r["report_id"]: r[col] for r in df.select("report_id", col).collect()}


def test_prepare(reports):
    names = by_id(reports, "partner_a")
    assert [names[i] for i in (1, 3, 6, 7)] == ["Acme-Bio", "Acme-Bio", "", "bioNova"]
    assert by_id(reports, "deal_value")[4] == "" and by_id(reports, "deal_value")[5] == ""
    assert by_id(reports, "score")[5] == ""
    assert by_id(reports, "deal_date")[8] is None


def test_bounds_preview_and_date_filter(reports):
    (b,) = met.date_bounds(reports).collect()
    assert (b["min_date"], b["max_date"]) == (dt.date(2024, 1, 5), dt.date(2024, 3, 15))
    preview = vw.latest_preview(reports.select("report_id", "deal_ts", "entered_at", "date_raw", "title"))
    assert [r["report_id"] for r in preview.orderBy("rank").collect()] == [9, 7, 5, 6, 1, 2, 3, 4, 8]
    assert ids(flt.filter_date_range(reports)) == [1, 2, 3, 4, 5, 6, 7, 9]
    assert ids(flt.filter_date_range(reports, "2024-01-31", "2024-03-01")) == [5, 6, 7]
    assert ids(flt.filter_date_range(reports, "2024-03-01", "2024-01-31")) == []


def test_modalities_and_search(reports):
    assert ids(flt.filter_modalities(reports, ["ADC"])) == [3, 4, 8]
    assert ids(flt.filter_modalities(reports, ["RNA", "mRNA"])) == [1, 2, 6, 7, 8]
    assert ids(flt.search_text(reports, "ALPHA")) == [1, 2, 3]
    assert ids(flt.search_text(reports, "car.t")) == [4]
    assert ids(flt.search_text(reports, "licensing")) == []
    assert ids(flt.search_text(reports, r"\$50")) == [1]
    assert ids(flt.search_text(clean.prepare_reports(reports.select(
        *[c for c in reports.columns if c not in ("deal_ts", "deal_date")]), guard=True), r"\$50")) == []
    assert ids(flt.search_text(reports, "$50m", regex=False)) == [1]
    with pytest.raises(ValueError):
        flt.search_text(reports, "(")


def test_consolidation(reports):
    dated = flt.dated(reports)
    assert ids(cons.consolidate(dated)) == [1, 4, 6, 7, 9]
    assert ids(cons.consolidate(dated, score_order="numeric")) == [3, 4, 6, 7, 9]
    links = {r["report_id"]: r["sources_all"] for r in cons.consolidate(dated).collect()}
    assert (links[1], links[6], links[9]) == ("u1 | u2", "u4", "")
    filtered = query_deals_result(reports, modalities=["mRNA"])
    assert ids(filtered) == [2, 7]


def test_metrics(reports):
    dated = flt.dated(reports)
    deals = cons.consolidate(dated)
    assert met.headline_metrics(deals).collect()[0].asDict() == {
        "matches": 5, "avg_score": 32.2, "most_active": "Acme-Bio", "key_area": "Oncology"}
    assert met.headline_metrics(dated).collect()[0].asDict() == {
        "matches": 8, "avg_score": 52.3, "most_active": "Acme-Bio", "key_area": "Neurology"}
    empty = dated.where(F.lit(False))
    assert met.headline_metrics(empty).collect()[0].asDict() == {
        "matches": 0, "avg_score": 0.0, "most_active": "N/A", "key_area": "N/A"}
    assert {r["month"]: r["deals"] for r in met.monthly_volume(deals).collect()} == {
        dt.date(2024, 1, 1): 3, dt.date(2024, 3, 1): 2}
    assert {r["deal_type"]: r["deals"] for r in met.type_distribution(deals).collect()} == {
        "Funding": 2, "Licensing": 2, "Acquisition": 1}
    assert {r["modality"]: r["reports"] for r in met.modality_prevalence(dated, "reports").collect()} == {
        "ADC": 3, "RNA": 2, "mRNA": 2}
    assert {r["modality"]: r["deals"] for r in met.modality_prevalence(deals).collect()} == {
        "RNA": 2, "ADC": 1, "mRNA": 1}
    top = vw.top_counts(deals, "partner_a", 10).orderBy("rank").collect()
    assert [(r["organization"], r["deals"]) for r in top] == [("Acme-Bio", 2), ("Borealis", 1), ("bioNova", 1)]


def test_single_columns(spark):
    def one(values, expr, kind="string"):
        df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
        return [r[0] for r in df.select(expr("v")).collect()]

    assert one(["\t a b \n", "\xa0x\u3000", "\x1cy\x1f", None], fn.clean) == ["a b", "x", "y", ""]
    assert one(["3m", "o'neil", "j&j", "émile", "bioNova", "ACME", "123"], fn.title_case_if_lower) == [
        "3M", "O'Neil", "J&J", "Émile", "bioNova", "ACME", "123"]
    assert one(["nan", "0", "0.0", "None", "False", "10", "No", "NaT", " 0", None], fn.blank_sentinel) == [
        "", "", "", "", "", "10", "No", "NaT", " 0", ""]
    assert one(["0.00", "FALSE", "false", "-0", "1.0", "x"], fn.blank_flag) == ["", "", "", "", "1.0", "x"]
    assert one(["$5"], lambda c: F.expr(fn.strip_zero_width_sql(fn.guard_currency_sql(c)))) == ["$5"]
    assert one(["$5"], fn.guard_currency) == ["$\u200b5"]
    assert one(["85.0", "1e2", " 85", "", "high", "7f", "NaN", "inf", "N/A"], fn.parse_number) == [
        85.0, 100.0, 85.0, None, None, None, None, None, None]
    assert one(["a ; b", ";b", "x"], fn.first_token) == ["a ", "", "x"]
    assert one(["x" * 300, "x" * 301], lambda c: F.length(fn.truncate(c))) == [300, 303]
    assert one(["2024-01-05 23:59:59", "2024-01-05T10:00:00.5", " 2024-01-05 ", "2024-02-30", "2023-13-01",
                "TBD", "27/12/2026", "Q3 2024", "", None], lambda c: fn.parse_deal_ts(c).cast("date")) == [
        dt.date(2024, 1, 5), dt.date(2024, 1, 5), dt.date(2024, 1, 5)] + [None] * 7


def test_explicit_date_format(spark):
    df = spark.createDataFrame([("27/12/2026",), ("2026-12-27",), ("31/02/2026",)], "d string")
    got = [r[0] for r in df.select(fn.parse_deal_ts("d", "dd/MM/yyyy").cast("date")).collect()]
    assert got == [dt.date(2026, 12, 27), None, None]


def test_wrap(spark):
    texts = ["x" * 120, "x" * 44 + " well-known", "", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(fn.wrap_lines("t")).collect()]
    assert got[0] == "<br>".join(["x" * 50, "x" * 50, "x" * 20])
    assert got[1].split("<br>")[1] == "known"
    assert got[2:] == ["", None]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=1000), min_size=1, max_size=40))
def test_rounding_matches_python(spark, scores):
    mean = sum(scores) / len(scores)
    got = spark.createDataFrame([(mean,)], "x double").select(fn.round_tenths("x")).first()[0]
    assert got == round(mean, 1)


def test_rounding_edge_values(spark):
    values = [32.25, 32.15, 0.05, 0.15, 0.25, 0.35, 2.675, 1.45, 7.25, -0.15, 1e16 + 0.5, 123456.75]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "x double")
           .select(fn.round_tenths("x")).collect()]
    assert got == [round(v, 1) for v in values]


def test_wrapped_lines_fit_and_keep_the_text(spark):
    texts = ["a-b " * 40, "word " * 70 + "end", "hyphen-ated-words-in-a-row " * 5, "  two\n\nlines\t", "$1 -- " * 30]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(fn.wrap_lines("t")).collect()]
    assert all(map(brute.wrapped_well, texts, got)), got


def test_raw_sheet_headers_and_typed_columns(spark):
    raw = spark.createDataFrame([(1, "2024-01-05", True, 0, 7), (2, "2024-01-05", False, 3, 0)],
                                "ID bigint, Date string, `CAR-T` boolean, Headcount int, Score int")
    reports = clean.prepare_reports(raw)
    assert [r["report_id"] for r in flt.filter_modalities(reports, ["CAR-T"]).collect()] == [1]
    assert [(r["Headcount"], r["score"]) for r in reports.sort("report_id").collect()] == [("", "7"), ("3", "")]


def test_long_chain_of_shared_links(spark):
    chain = spark.range(2000).selectExpr("id AS deal", "concat('u', id, ' | u', id + 1) AS sources_all", "'' AS source")
    groups = link_components(chain, keys=["deal"]).select("component", "component_deals").distinct().collect()
    assert [tuple(g) for g in groups] == [("u0", 2000)]

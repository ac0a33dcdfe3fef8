"""Queries that look across deals, against plain rules. All rows that a test
writes out are made up for it."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from statistics import median

import duckdb
import numpy as np

from dealflow.functions.valuation import stated_value
from dealflow.operators import network, valuation
from dealflow.plans import insights, searches, sheet
from dealflow.plans.common import default_deals

def test_stated_values(spark):
    texts = ["$50M", "us$ 45 Million", "eur2,5M", "GBP 1,200", "¥2.1B", "£1,200.5k", "$5bn", "up to $3M", "$1,5,5", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "v string").select(stated_value("v").alias("s")).collect()
    assert [r.s and tuple(r.s) for r in rows] == [
        ("USD", 5e7), ("USD", 4.5e7), ("EUR", 2.5e6), ("GBP", 1200.0), ("JPY", 2.1e9), ("GBP", 1200500.0), None, None, None, None, None]


def test_values_in_usd(spark, sf001):
    found = insights.deal_value_in_usd(spark, sf001).toPandas()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW exchange_rates AS SELECT * FROM '{sf001}/exchange_rates.parquet'")
    con.register("valued", found[["partner_a", "partner_b", "deal_date", "currency", "amount"]])
    want = {r[:3]: r[3:] for r in con.execute(valuation.USD_RATES_SQL.replace("v.deal_date", "v.deal_date::DATE")).fetchall()}
    clean = lambda x: None if x is None or x != x else x
    for row in found.itertuples(index=False):
        date = row.deal_date
        assert tuple(map(clean, (row.usd_rate, row.usd_value, row.usd_rank))) == want[(row.partner_a, row.partner_b, date)]


def test_benchmarks(spark):
    day = dt.date(2024, 1, 5)
    rows = [("a", "b", day, "$10M", "$1M", "Option", "Lung; lung ;Skin", "x", " "), ("a", "c", day, "$20M", "", "option", "LUNG", "x", "y"),
            ("a", "d", day, "secret", "", "option", "lung", "x", "y"), ("a", "e", day, "$5M", "", "", "lung", "x", "y")]
    schema = "partner_a string, partner_b string, deal_date date, deal_value string, upfront string, deal_type string, diseases string"
    deals = spark.createDataFrame(rows, schema + ", mod_adc string, mod_rna string")
    for name in set(valuation.MODALITY_BY_COLUMN) - {"mod_adc", "mod_rna"}:
        deals = deals.selectExpr("*", f"'' AS {name}")
    rates = spark.createDataFrame([(1, "EUR", day, 1.1)], "rate_id bigint, currency string, day date, usd_rate double")
    assert sorted(map(tuple, valuation.value_benchmarks(deals, rates).collect())) == [
        ("option", "lung", "ADC", 2, median([1e7, 2e7]), 1, 1e6), ("option", "lung", "RNA", 1, 2e7, 0, None),
        ("option", "skin", "ADC", 1, 1e7, 1, 1e6)]


def test_benchmarks_of_consolidated_deals(spark, data_dir):
    root = str(data_dir / "sf0.001")
    names = list(valuation.MODALITY_BY_COLUMN)
    deals = default_deals(spark, root, columns=["deal_value", "upfront", "deal_type", "diseases", *names], merge_links=False)
    rates = spark.read.parquet(f"{root}/exchange_rates.parquet")
    cells = defaultdict(lambda: ([], []))
    for r in valuation.in_usd(valuation.in_usd(deals, rates, "deal_value", "value"), rates, "upfront", "first").collect():
        for area in {x.strip().lower() for x in r.diseases.split(";")} - {""}:
            for label in {valuation.MODALITY_BY_COLUMN[c] for c in names if r[c].strip()}:
                for found, usd in zip(cells[r.deal_type.lower(), area, label], (r.value.usd_value, r.first.usd_value)):
                    found.extend([usd] * (usd is not None))
    want = {(*cell, *(x for found in both for x in (len(found), median(found) if found else None)))
            for cell, both in cells.items() if cell[0] and any(both)}
    got = list(map(tuple, insights.deal_value_benchmarks(spark, root).collect()))
    assert set(got) == want and len(got) == len(want)


def test_centrality_solves_the_equations(spark, data_dir):
    root = str(data_dir / "sf0.001")
    found = {r.organization: r for r in insights.organization_centrality(spark, root).collect()}
    pairs = [(r.partner_a, r.partner_b) for r in default_deals(spark, root, columns=[], merge_links=False).collect()
             if r.partner_a and r.partner_b and r.partner_a != r.partner_b]
    place = {name: i for i, name in enumerate(sorted({x for p in pairs for x in p}))}
    links = np.zeros((len(place), len(place)))
    for a, b in pairs:
        links[place[a], place[b]] += 1
        links[place[b], place[a]] += 1
    deals = links.sum(axis=0)
    want = np.linalg.solve(np.eye(len(place)) - 0.85 * links / deals, np.full(len(place), 0.15 / len(place)))
    assert {name: r.deals for name, r in found.items()} == {name: deals[i] for name, i in place.items()}
    assert all(abs(found[name].score / want[i] - 1) < 1e-4 for name, i in place.items())


def test_followups(spark):
    day = lambda n: dt.date(2024, 1, n)
    rows = [("Acme", "Bio  X", day(1), "u1 | u2"), ("bio x", "ACME", day(8), "u2"), ("acme", "bio x", day(15), ""), ("acme", "bio x", day(23), "u3"),
            ("", "acme", day(1), ""), ("", "acme", day(2), "u4"), ("Acme", "Other", day(1), "u5")]
    deals = spark.createDataFrame(rows, "partner_a string, partner_b string, deal_date date, sources_all string").selectExpr("*", "'' AS source")
    assert sorted(map(tuple, network.merge_followups(deals).collect())) == [
        ("", "acme", day(1), day(1), 1, ""), ("", "acme", day(2), day(2), 1, "u4"), ("Acme", "Bio  X", day(1), day(15), 3, "u1 | u2"),
        ("Acme", "Other", day(1), day(1), 1, "u5"), ("acme", "bio x", day(23), day(23), 1, "u3")]


def test_suggested_types(spark, sf001):
    rows = insights.suggest_deal_types(spark, sf001).collect()
    typed = [r for r in rows if r.deal_type]
    assert all(r.suggested_type for r in rows)
    assert sum(r.suggested_type == r.deal_type.lower() for r in typed) >= 0.9 * len(typed)


def test_history_ends_in_the_current_sheet(spark, data_dir):
    for root in (str(data_dir / "sf0.01"), str(data_dir / "odd")):
        history = sheet.report_history(spark, root)
        current = sheet.apply_report_changes(spark, root)
        latest = history.where("valid_to IS NULL").select(current.columns)
        assert Counter(latest.collect()) == Counter(current.collect())
        versions = [(r.report_id, r.version) for r in history.collect()]
        assert len(set(versions)) == len(versions)
        assert history.where("changed_at >= valid_to").isEmpty()


def test_alerts_explain_the_difference(spark, data_dir):
    root = str(data_dir / "sf0.001")
    alerts = Counter((r.search_id, r.alert) for r in searches.saved_search_alerts(spark, root).collect())
    assert alerts
    from dealflow.operators.changes import apply_report_changes, latest_report_versions
    from dealflow.operators.clean import prepare_reports
    from dealflow.operators.searches import saved_search_results
    from dealflow.plans.common import raw_reports
    from dealflow.sources.tables import CHANGES, read_table

    raw = raw_reports(spark, root)
    stored = searches.saved_searches(spark, root)
    before, after = (
        Counter(r.search_id for r in saved_search_results(prepare_reports(s), stored).select("search_id", "partner_a", "partner_b", "deal_date").distinct().collect())
        for s in (latest_report_versions(raw), apply_report_changes(raw, read_table(spark, root, CHANGES)).drop("changed_at")))
    for search in {*before, *after}:
        assert before[search] + alerts[search, "added"] - alerts[search, "removed"] == after[search]

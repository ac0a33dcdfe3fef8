"""Deal sizes parsed from free text, and the largest deals per currency."""

from __future__ import annotations

from collections import defaultdict

import brute
from dealflow.functions.money import amount, currency
from dealflow.plans import deals


def test_amount_text(spark):
    texts = ["$50M", "US$ 45 million", "CHF 60M", "£18m", "€30M", "¥2.1B", "$1,200k", " $5M ", "€2,5M",
             "undisclosed", "up to $300M", "$5 per share", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [(r[0], r[1]) for r in df.select(currency("v"), amount("v")).collect()]
    assert got == [("USD", 50e6), ("USD", 45e6), ("CHF", 60e6), ("GBP", 18e6), ("EUR", 30e6), ("JPY", 2.1e9),
                   ("USD", 1.2e6), ("USD", 5e6), ("EUR", 2.5e6), (None, None), (None, None), (None, None), (None, None),
                   (None, None)]


def test_largest_deals_per_currency(spark, sf001):
    raw = brute.load(f"{sf001}/deal_reports.parquet")
    deal_rows = brute.consolidate(brute.dated(brute.prepare(raw)))
    amounts = {r[0]: (r[1], r[2]) for r in spark.createDataFrame(
        [(r["deal_value"],) for r in deal_rows], "v string").distinct()
        .select("v", currency("v"), amount("v")).collect()}
    per = defaultdict(list)
    for r in deal_rows:
        cur, value = amounts[r["deal_value"]]
        if value is not None:
            per[cur].append((-value, r["report_id"], r["partner_a"], r["partner_b"], r["deal_date"]))
    want = set()
    for cur, rows in per.items():
        for i, row in enumerate(sorted(rows)[:10]):
            want.add((cur, i + 1, row[1]))
    got = {(r["value_currency"], r["rank"], r["report_id"])
           for r in deals.largest_deals_by_currency(spark, sf001).collect()}
    assert got == want


def test_disease_areas_and_modality_months(spark, sf001):
    from collections import Counter

    from dealflow.schema import MODALITIES, MODALITY_COLUMNS

    raw = brute.load(f"{sf001}/deal_reports.parquet")
    prepared = brute.dated(brute.prepare(raw))
    areas = Counter()
    for r in brute.consolidate(prepared):
        for area in {a.strip() for a in r["diseases"].split(";")} - {""}:
            areas[area] += 1
    assert {r["disease_area"]: r["deals"] for r in deals.disease_area_counts(spark, sf001).collect()} == areas
    months = Counter()
    for r in brute.consolidate(prepared):
        for m, c in zip(MODALITIES, MODALITY_COLUMNS):
            if len(r[c]) > 0:
                months[(brute.month(r["deal_date"]), m)] += 1
    got = {(r["month"], r["modality"]): r["deals"] for r in deals.monthly_volume_by_modality(spark, sf001).collect()}
    assert got == months


def test_organization_aliases(spark, sf001):
    import re
    from collections import defaultdict

    raw = brute.load(f"{sf001}/deal_reports.parquet")
    deal_rows = brute.consolidate(brute.dated(brute.prepare(raw)))

    def canon(name):
        return re.sub(r"\s+", " ", name.strip()).lower()

    spellings, counts, merged = defaultdict(set), defaultdict(int), defaultdict(set)
    for r in deal_rows:
        if r["partner_a"] == "":
            continue
        c = canon(r["partner_a"])
        spellings[c].add(r["partner_a"])
        counts[c] += 1
        merged[c].add((canon(r["partner_b"]), r["deal_date"]))
    want = {c: (sorted(s), counts[c], len(merged[c])) for c, s in spellings.items() if len(s) > 1}
    got = {r["canonical"]: (r["spellings"], r["deals"], r["merged_deals"])
           for r in deals.organization_aliases(spark, sf001).collect()}
    assert got == want

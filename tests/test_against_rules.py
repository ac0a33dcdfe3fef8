"""Every core query over the sample tables (and the copy with nulls, repeated
rows and repeated keys) equals a row-by-row statement of its rules."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

import brute
from dealflow.plans import deals, searches, sheet
from dealflow.schema import MODALITIES, MODALITY_COLUMNS

ROOTS = ["sf001", "odd"]


@pytest.fixture(params=ROOTS)
def root(request):
    return request.getfixturevalue(request.param)


@pytest.fixture()
def raw(root):
    return brute.load(f"{root}/deal_reports.parquet")


def rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def bag(items, cols):
    return Counter(tuple(r[c] for c in cols) for r in items)


def test_consolidate_text_and_numeric(spark, root, raw):
    prepared = brute.dated(brute.prepare(raw))
    for fn, numeric in ((deals.consolidate_reports, False), (deals.consolidate_numeric, True)):
        got = rows(fn(spark, root))
        want = brute.consolidate(prepared, numeric)
        cols = list(got[0].keys())
        assert cols[-1] == "sources_all"
        assert bag(got, cols) == bag(want, cols)


def test_headline_metrics(spark, root, raw):
    prepared = brute.dated(brute.prepare(raw))
    deal_rows = brute.consolidate(prepared)
    (got,) = rows(deals.kpi_summary(spark, root))
    assert got == brute.kpis(deal_rows)
    (got_reports,) = rows(deals.kpi_summary_reports(spark, root))
    assert got_reports == brute.kpis(prepared)
    by_month = defaultdict(list)
    for r in deal_rows:
        by_month[brute.month(r["deal_date"])].append(r)
    got_monthly = {r["month"]: {k: v for k, v in r.items() if k != "month"} for r in rows(deals.monthly_kpis(spark, root))}
    assert got_monthly == {m: brute.kpis(g) for m, g in by_month.items()}


def test_count_tables(spark, root, raw):
    prepared = brute.dated(brute.prepare(raw))
    deal_rows = brute.consolidate(prepared)
    monthly = Counter(brute.month(r["deal_date"]) for r in deal_rows)
    assert {r["month"]: r["deals"] for r in rows(deals.monthly_volume(spark, root))} == monthly
    types = Counter(r["deal_type"] for r in deal_rows if r["deal_type"] != "")
    assert {r["deal_type"]: r["deals"] for r in rows(deals.type_distribution(spark, root))} == types
    by_type = Counter((brute.month(r["deal_date"]), r["deal_type"]) for r in deal_rows if r["deal_type"] != "")
    got = {(r["month"], r["deal_type"]): r["deals"] for r in rows(deals.monthly_volume_by_type(spark, root))}
    assert got == by_type
    flagged = brute.consolidate(prepared)
    for fn, src, col in ((deals.modality_prevalence_reports, prepared, "reports"),
                         (deals.modality_prevalence_deals, flagged, "deals")):
        want = {m: sum(1 for r in src if len(r[c]) > 0) for m, c in zip(MODALITIES, MODALITY_COLUMNS)}
        want = {m: n for m, n in want.items() if n > 0}
        assert {r["modality"]: r[col] for r in rows(fn(spark, root))} == want
    sizes = Counter(Counter(tuple(r[k] for k in brute.KEY) for r in prepared).values())
    assert {r["reports"]: r["deals"] for r in rows(deals.reports_per_deal(spark, root))} == sizes


def test_modality_deal_counts(spark, root, raw):
    prepared = brute.dated(brute.prepare(raw))
    want = {}
    for m, c in zip(MODALITIES, MODALITY_COLUMNS):
        want[m] = len(brute.consolidate([r for r in prepared if brute.is_set(r[c])]))
    assert {r["modality"]: r["deals"] for r in rows(deals.modality_deal_counts(spark, root))} == want


def test_rankings(spark, root, raw):
    prepared = brute.dated(brute.prepare(raw))
    deal_rows = brute.consolidate(prepared)
    for fn, src, col in ((deals.top_organizations, prepared, "reports"),
                         (deals.top_organizations_by_deal, deal_rows, "deals")):
        counts = Counter(r["partner_a"] for r in src if r["partner_a"] != "")
        top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        got = sorted(rows(fn(spark, root)), key=lambda r: r["rank"])
        assert [(r["rank"], r["organization"], r[col]) for r in got] == [
            (i + 1, k, n) for i, (k, n) in enumerate(top)]


def test_organization_activity(spark, root, raw):
    deal_rows = brute.consolidate(brute.dated(brute.prepare(raw)))
    want = {}
    for r in deal_rows:
        for role, name in (("as_lead", r["partner_a"]), ("as_partner", r["partner_b"])):
            if name == "":
                continue
            w = want.setdefault(name, {"as_lead": 0, "as_partner": 0, "first_date": r["deal_date"],
                                       "last_date": r["deal_date"]})
            w[role] += 1
            w["first_date"] = min(w["first_date"], r["deal_date"])
            w["last_date"] = max(w["last_date"], r["deal_date"])
    got = {r.pop("organization"): r for r in rows(deals.organization_activity(spark, root))}
    assert got == want


def test_winner_changes(spark, root, raw):
    prepared = brute.dated(brute.prepare(raw))
    text = {tuple(r[k] for k in brute.KEY): r for r in brute.consolidate(prepared)}
    num = {tuple(r[k] for k in brute.KEY): r for r in brute.consolidate(prepared, numeric=True)}
    want = {k for k in text if (text[k]["report_id"], text[k]["score"]) != (num[k]["report_id"], num[k]["score"])}
    got = rows(deals.winner_changes_by_order(spark, root))
    assert {tuple(r[k] for k in brute.KEY) for r in got} == want
    for r in got:
        k = tuple(r[c] for c in brute.KEY)
        assert (r["text_report_id"], r["numeric_score"]) == (text[k]["report_id"], num[k]["score"])


def test_query_deals_and_reports(spark, root, raw):
    prepared = brute.prepare(raw)
    regex = re.compile("licens|option")
    hits = [r for r in prepared
            if r["deal_date"] is not None and dt.date(2021, 1, 1) <= r["deal_date"] <= dt.date(2024, 12, 31)
            and (brute.is_set(r["mod_mrna"]) or brute.is_set(r["mod_adc"])) and brute.search_hit(r, regex)]
    got_reports = rows(deals.query_reports(spark, root))
    cols = [c for c in got_reports[0] if c != "sources_all"] if got_reports else ["report_id"]
    assert bag(got_reports, cols) == bag(hits, cols)
    assert all(r["sources_all"] is None for r in got_reports)
    got_deals = rows(deals.query_deals(spark, root))
    want = brute.consolidate(hits)
    if got_deals:
        assert bag(got_deals, list(got_deals[0])) == bag(want, list(got_deals[0]))
    else:
        assert want == []


def test_links(spark, root, raw):
    deal_rows = brute.consolidate(brute.dated(brute.prepare(raw)))
    want_links = []
    for r in deal_rows:
        text = r["sources_all"] if r["sources_all"] != "" else r["source"]
        if text == "":
            continue
        for i, piece in enumerate(text.split(" | ")):
            want_links.append({**{k: r[k] for k in brute.KEY}, "pos": i, "url": piece.strip()})
    got = rows(deals.source_links(spark, root))
    cols = [*brute.KEY, "pos", "url"]
    assert bag(got, cols) == bag(want_links, cols)

    per_url = defaultdict(set)
    for link in want_links:
        per_url[link["url"]].add(tuple(link[k] for k in brute.KEY))
    got_index = {r["url"]: r for r in rows(deals.link_index(spark, root))}
    assert set(got_index) == set(per_url)
    for url, keys in per_url.items():
        assert got_index[url]["deals"] == len(keys)
        assert got_index[url]["first_date"] == min(k[2] for k in keys)
        assert got_index[url]["last_date"] == max(k[2] for k in keys)

    # Components by union-find over deals sharing a url.
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for url, keys in per_url.items():
        for k in keys:
            parent[find(k)] = find(("url", url))
    groups = defaultdict(list)
    for link in want_links:
        groups[find(tuple(link[k] for k in brute.KEY))].append(link)
    want_comp = {}
    for members in groups.values():
        label = min(m["url"] for m in members)
        keys = {tuple(m[k] for k in brute.KEY) for m in members}
        for k in keys:
            want_comp[k] = (label, len(keys))
    got_comp = {tuple(r[k] for k in brute.KEY): (r["component"], r["component_deals"])
                for r in rows(deals.shared_link_components(spark, root))}
    assert got_comp == want_comp


def test_latest_versions_and_changes(spark, root, raw):
    latest = {r["report_id"]: r for r in brute.latest_versions(raw)}
    got = {r["report_id"]: r for r in rows(sheet.latest_report_versions(spark, root))}
    assert got == latest

    changes = brute.load(f"{root}/report_changes.parquet")
    valid = {}
    for c in changes:
        kind = (c["change_kind"] or "").strip().lower()
        kind = "upsert" if kind in ("insert", "update", "upsert") else ("delete" if kind == "delete" else None)
        if kind is None:
            continue
        cur = valid.get(c["report_id"])
        if cur is None or (c["changed_at"], c["change_id"]) > (cur["changed_at"], cur["change_id"]):
            valid[c["report_id"]] = {**c, "kind": kind}
    want = {}
    for rid, base in latest.items():
        want[rid] = {**base, "changed_at": None}
    for rid, c in valid.items():
        if c["kind"] == "delete":
            want.pop(rid, None)
            continue
        base = latest.get(rid)
        row = dict(base) if base else {k: None for k in next(iter(latest.values()))}
        fields = ["date_raw", "title", "summary", "lead_organization", "partner", "target_diseases",
                  "classification", "total_deal_value", "upfront_payment", "milestones", "royalties", "link", "score"]
        row.update(c["row"] or {f: None for f in fields})
        row["report_id"] = rid
        row["entered_at"] = base["entered_at"] if base else c["changed_at"]
        row["changed_at"] = c["changed_at"]
        want[rid] = row
    got_merged = {r["report_id"]: r for r in rows(sheet.apply_report_changes(spark, root))}
    assert got_merged == want


def test_saved_searches(spark, root, raw):
    prepared = brute.prepare(raw)
    searches_rows = brute.load(f"{root}/saved_searches.parquet")
    dates = [r["deal_date"] for r in prepared if r["deal_date"] is not None]
    lo, hi = min(dates), max(dates)
    want_rows = []
    want_kpis = {}
    for s in searches_rows:
        start = s["start_date"] or lo
        end = s["end_date"] or hi
        result = []
        pattern = s["pattern"]
        regex = None
        ok = True
        if pattern:
            try:
                regex = re.compile(pattern.lower())
            except re.error:
                ok = False
        if ok and start <= end:
            labels = [m.strip() for m in (s["modalities"] or [])]
            cols = [MODALITY_COLUMNS[MODALITIES.index(m)] for m in labels if m in MODALITIES]
            for r in prepared:
                if r["deal_date"] is None or not (start <= r["deal_date"] <= end):
                    continue
                if labels and not any(brute.is_set(r[c]) for c in cols):
                    continue
                if regex is not None and not brute.search_hit(r, regex):
                    continue
                result.append(r)
            if s["consolidate"]:
                result = brute.consolidate(result, numeric=(s["score_order"] == "numeric"))
            else:
                result = [{**r, "sources_all": None} for r in result]
        want_kpis[s["search_id"]] = brute.kpis(result)
        want_rows += [{"search_id": s["search_id"], **r} for r in result]
    cols = ["search_id", "report_id", *brute.KEY, "score", "sources_all"]
    got = rows(searches.saved_search_deals(spark, root))
    assert bag(got, cols) == bag(want_rows, cols)
    got_kpis = {r.pop("search_id"): r for r in rows(searches.saved_search_kpis(spark, root))}
    assert got_kpis == want_kpis


def test_timeline(spark, root, raw):
    deal_rows = brute.consolidate(brute.dated(brute.prepare(raw)))
    ordered = sorted(deal_rows, key=lambda r: (r["deal_ts"], r["report_id"], r["entered_at"]))
    want = [(i + 1, r["deal_ts"], r["score"], r["deal_type"], r["title"], r["partner_a"], r["partner_b"],
             ) for i, r in enumerate(ordered)]
    got = sorted(tuple(r) for r in deals.timeline(spark, root).collect())
    assert [r[:-1] for r in got] == want
    for r, deal in zip(got, ordered):
        text = deal["summary"]
        assert brute.wrapped_well(text[:300] + "..." * (len(text) > 300), r[-1])

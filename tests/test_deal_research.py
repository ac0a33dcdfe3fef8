"""Ranked search, similar names, trends and contradictions, against plain
statements of their rules over whole sample tables."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import pytest

import brute
from dealflow.functions.valuation import stated_value
from dealflow.operators import word_index
from dealflow.plans import insights


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


@pytest.fixture()
def prepared(root):
    return brute.dated(brute.prepare(brute.load(f"{root}/deal_reports.parquet")))


def key(r):
    return tuple(r[k] for k in brute.KEY)


def areas(r):
    return {x.strip().lower() for x in r["diseases"].split(";")} - {""}


def test_ranked_search(spark, root, prepared):
    words = {"nordvale", "gene", "editing", "option"}
    texts = [Counter(w.lower() for c in ("title", "summary", "partner_a", "partner_b", "diseases")
                     for w in re.findall(r"[^\W_]+", r[c])) for r in prepared]
    mean = sum(t.total() for t in texts) / len(texts)
    want, reports = defaultdict(float), defaultdict(dict)
    for r, text in zip(prepared, texts):
        score = 0.0
        for w in words & text.keys():
            n = sum(w in t for t in texts) if w not in reports["holding"] else reports["holding"][w]
            reports["holding"][w] = n
            score += math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) * 2.2 * text[w] / (text[w] + 0.3 + 0.9 * text.total() / mean)
        if words & text.keys():
            want[key(r)] = max(want[key(r)], score)
            reports[key(r)][r["report_id"]] = max(score, reports[key(r)].get(r["report_id"], 0))
    got = insights.ranked_search(spark, root).collect()
    assert {key(r): r.relevance for r in got} == pytest.approx(want)
    assert all(reports[key(r)][r.report_id] == pytest.approx(r.relevance) for r in got)
    assert [r.relevance for r in got] == sorted((r.relevance for r in got), reverse=True)


def test_word_index_grows_by_blocks(spark, scratch, monkeypatch):
    """Reports made up for the test: more of them make more files, and a common
    word more blocks, none of them larger."""
    monkeypatch.setattr(word_index, "BLOCK_BITS", 3)
    monkeypatch.setattr(word_index, "FILE_BITS", 4)
    texts = [f"Gene gene{i} GENE, editing {'option ' * (i % 3)}" for i in range(200)] + ["", " - "]
    rows = [(i, "a", "b", None, text, None, "Gene" if i % 2 else "") for i, text in enumerate(texts)]
    reports = spark.createDataFrame(rows, "report_id long, partner_a string, partner_b string, deal_date date, title string, summary string, diseases string")
    word_index.write_index(reports.coalesce(1), f"{scratch}/index")
    postings = spark.read.parquet(f"{scratch}/index/postings")
    ids = {r.row: r.report_id for r in spark.read.parquet(f"{scratch}/index/reports").collect()}
    got = Counter({(r.word, ids[e.row], e.length): e.times for r in postings.collect() for e in r.entries})
    want = Counter()
    for i, a, b, _, text, _, area in rows:
        words = re.findall(r"[^\W_]+", f"{text} {a} {b} {area}".lower())
        want.update((w, i, len(words)) for w in words)
    assert got == want
    assert postings.where("reports > 8 OR reports != size(entries)").isEmpty()
    assert len(list(Path(f"{scratch}/index/postings").glob("*.parquet"))) > 200 >> 5


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def core(name: str) -> str:
    words = [w for w in ("".join(c for c in w if c.isalpha() or c.isdecimal()) for w in name.split(" ")) if w]
    if len(words) > 1 and words[-1] in ("inc", "ltd", "llc", "corp", "plc", "ag", "gmbh"):
        words.pop()
    return " ".join(words)


def similar(named: list[set[str]]) -> dict:
    deals = Counter(re.sub(r"\s+", " ", n.lower()) for names in named for n in {re.sub(r"\s+", " ", x.lower()) for x in names} - {""})
    out = {}
    for a, b in combinations(sorted(deals), 2):
        x, y = core(a), core(b)
        most = max(len(x), len(y)) // 10
        if x and y and abs(len(x) - len(y)) <= most and (found := edits(x, y)) <= most:
            out[a, b] = (found, deals[a], deals[b])
    return out


def test_similar_organizations(spark, root, prepared):
    named = [{a, b} for a, b, _ in {key(r) for r in prepared}]
    got = insights.similar_organizations(spark, root).collect()
    assert {(r.name_a, r.name_b): tuple(r)[2:] for r in got} == similar(named) and len(got) == len(similar(named))


def test_similar_names_with_many_edits(spark):
    """Names made up for the test, up to three edits apart, at any place."""
    from dealflow.operators.similar_names import similar_organizations

    base = "northern vale therapeutics group"
    names = [base, "Northern Vale Therapeutics Group Inc.", "northern-vale therapeutics group", "northern vale therapeutics grouping",
             "nothern vale terapeutics goup", "xorthern vale therapeutics groupx", "thern vale therapeutics group", "vale bio", "vale bi", "inc", "&"]
    names += [base[:i] + "q" + base[i + i % 3:] for i in range(len(base))]
    deals = spark.createDataFrame([(n, names[i // 2], 1) for i, n in enumerate(names)], "partner_a string, partner_b string, deal_date int")
    got = {(r.name_a, r.name_b): tuple(r)[2:] for r in similar_organizations(deals).collect()}
    assert got == similar([{n, names[i // 2]} for i, n in enumerate(names)])


def test_topic_surges(spark, root, prepared):
    deals = brute.consolidate(prepared)
    market = Counter(brute.month(r["deal_date"]) for r in deals)
    topics = defaultdict(Counter)
    for r in deals:
        for t in [("area", a) for a in areas(r)] + [("modality", m) for m, c in zip(brute.MODALITIES, brute.MOD_COLS) if brute.is_set(r[c])]:
            topics[t][brute.month(r["deal_date"])] += 1
    months, want = sorted(market), {}
    for topic, own in topics.items():
        total, best = own.total(), None
        for i, first in enumerate(months):
            d = r = 0
            for last in months[i:]:
                d, r = d + market[last], r + own[last]
                expected = total * d / len(deals)
                if 2 * d <= len(deals) and r > expected:
                    score = r * math.log(r / expected) + ((total - r) * math.log((total - r) / (total - expected)) if r < total else 0)
                    if best is None or score > best[-1] + 1e-9:
                        best = (first, last, r, expected, score)
        if best:
            want[topic] = best
    got = {(r.kind, r.topic): tuple(r)[2:] for r in insights.topic_surges(spark, root).collect()}
    assert got.keys() == want.keys()
    for topic, found in got.items():
        assert found[:3] == want[topic][:3] and found[3:] == pytest.approx(want[topic][3:])


def test_expected_monthly_volume(spark, root, prepared):
    number = lambda d: 12 * d.year + d.month
    entered = {}
    for r in prepared:
        entered[key(r)] = min(r["entered_at"], entered.get(key(r), r["entered_at"]))
    newest = number(max(r["entered_at"] for r in prepared))
    delays = [(number(k[2]), max(0, number(at) - number(k[2]))) for k, at in entered.items()]
    age = lambda month: max(0, newest - month)

    def growth(k):
        by, before = (sum(d <= x for m, d in delays if age(m) >= k) for x in (k, k - 1))
        return by / before if before else 1.0

    counts = Counter(brute.month(k[2]) for k in entered)
    factors = {k: growth(k) for k in range(1, max(age(m) for m, _ in delays) + 1)}
    want = {m: (n, n * math.prod(g for k, g in factors.items() if k > age(number(m)))) for m, n in counts.items()}
    got = {r.month: (r.deals, r.expected_deals) for r in insights.expected_monthly_volume(spark, root).collect()}
    assert got.keys() == want.keys() and all(got[m] == pytest.approx(want[m]) for m in want)


def test_conflicting_reports(spark, root, prepared):
    cells = sorted({r[c] for r in prepared for c in ("deal_value", "upfront")})
    values = {r.v: tuple(r.s) for r in spark.createDataFrame([(c,) for c in cells], "v string").select("v", stated_value("v").alias("s")).collect() if r.s}
    says = {"deal_type": lambda r: r["deal_type"].lower(), "diseases": lambda r: frozenset(areas(r)),
            "deal_value": lambda r: values.get(r["deal_value"]), "upfront": lambda r: values.get(r["upfront"])}
    winners = {key(r): r for r in brute.consolidate(prepared)}
    found = defaultdict(lambda: defaultdict(list))
    for r in prepared:
        if r["partner_a"] and r["partner_b"]:
            for field, of in says.items():
                if of(r):
                    found[key(r), field][of(r)].append(r)
    want = Counter((*k, field, min(r[field] for r in made), len({r["report_id"] for r in made}), says[field](winners[k]) == stated)
                   for (k, field), statements in found.items() if len(statements) > 1 for stated, made in statements.items())
    assert Counter(map(tuple, insights.conflicting_reports(spark, root).collect())) == want

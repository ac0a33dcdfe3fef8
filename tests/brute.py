"""Plain-Python statements of what the queries return, row by row, used as the
expected results in tests. Deliberately naive: loops and sorts over lists of
dicts, no Spark."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq

MODALITIES = [
    "Small Molecule", "Biologics", "Protein Degrader", "Peptide", "GLP-1", "Incretin",
    "RNA", "mRNA", "siRNA", "RNAi", "miRNA", "ASO", "Antisense", "Aptamer",
    "CRISPR", "Gene Therapy", "Gene Editing", "Base Editing", "Prime Editing",
    "AAV", "Lentivirus", "Lenti", "Vector",
    "Tregs", "TCR", "CAR-T", "Cell Therapy", "NK Cells", "TILs",
    "ADC", "Antibody", "Bispecific", "Exosomes", "LNP", "Oral",
]
MOD_COLS = ["mod_" + re.sub(r"[^a-z0-9]", "_", m.lower()) for m in MODALITIES]
RENAME = {"lead_organization": "partner_a", "partner": "partner_b", "target_diseases": "diseases",
          "classification": "deal_type", "total_deal_value": "deal_value", "upfront_payment": "upfront",
          "link": "source"}
TEXT = ["title", "summary", "partner_a", "partner_b", "diseases", "deal_type", "deal_value", "upfront",
        "milestones", "royalties", "source"]
SENT = {"nan", "0", "0.0", "None", "False"}
KEY = ("partner_a", "partner_b", "deal_date")


def load(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def cased(ch: str) -> bool:
    return unicodedata.category(ch) in ("Lu", "Ll", "Lt")


def title_if_lower(s: str) -> str:
    if not any(c.islower() for c in s) or any(c.isupper() or unicodedata.category(c) == "Lt" for c in s):
        return s
    out, prev = [], False
    for ch in s:
        out.append(ch.title() if cased(ch) and not prev else ch)
        prev = cased(ch)
    return "".join(out)


_NUM = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def number(s):
    if s is None:
        return None
    t = s.strip()
    if not _NUM.fullmatch(t):
        return None
    return float(t)


def flag_blank(v):
    if v is None or v in SENT or v.lower() == "false":
        return ""
    if _NUM.fullmatch(v) and float(v) == 0.0:
        return ""
    return v


_DATE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?)?")


def parse_ts(raw):
    if raw is None:
        return None
    m = _DATE.fullmatch(raw.strip())
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        micro = int((frac[1:] + "000000")[:6]) if frac else 0
        return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), micro)
    except ValueError:
        return None


def prepare(rows: list[dict]) -> list[dict]:
    out = []
    for r in rows:
        p = {}
        for k, v in r.items():
            k2 = RENAME.get(k, k)
            p[k2] = v
            if k == "date_raw":
                ts = parse_ts(v)
                p["deal_ts"] = ts
                p["deal_date"] = ts.date() if ts else None
        for c in TEXT:
            v = (p.get(c) or "").strip()
            if c in ("partner_a", "partner_b"):
                v = title_if_lower(v)
            p[c] = "" if v in SENT else v
        for c in ["score", *MOD_COLS]:
            p[c] = flag_blank(p.get(c))
        p["notes"] = "" if p.get("notes") is None or p["notes"] in SENT else p["notes"]
        out.append(p)
    return out


def dated(rows):
    return [r for r in rows if r["deal_date"] is not None]


def descending_text(s):
    """A key that puts larger texts first."""
    return tuple(-ord(c) for c in s) + (1,)


def row_order(r):
    """All of a row's values in column order, null before any value."""
    return [(v is not None, v) for v in r.values()]


def _text_rank(r):
    return (descending_text(r["score"]), r["report_id"], r["entered_at"], row_order(r))


def _num_rank(r):
    v = number(r["score"])
    return (v is None, -(v or 0.0), r["report_id"], r["entered_at"], row_order(r))


def consolidate(rows, numeric=False):
    """The best report of each deal: highest score, then smallest id, earliest
    entry and smallest row."""
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[k] for k in KEY)].append(r)
    out = []
    for g in groups.values():
        links = sorted({r.get("source", "") for r in g} - {""})
        out.append({**min(g, key=_num_rank if numeric else _text_rank), "sources_all": " | ".join(links)})
    return out


def latest_versions(sheet):
    """The row of each id entered last, then of the largest score, then the
    smallest one."""
    best = {}
    for r in sheet:
        score = (1,) if r["score"] is None else (0, descending_text(r["score"]))
        rank = (-r["entered_at"].timestamp(), score, row_order(r))
        if r["report_id"] not in best or rank < best[r["report_id"]][0]:
            best[r["report_id"]] = (rank, r)
    return [r for _, r in best.values()]


def round1(x: float) -> float:
    return round(x, 1)


def kpis(rows):
    vals = [number(r["score"]) for r in rows]
    vals = [v for v in vals if v is not None]
    avg = round1(sum(vals) / len(vals)) if vals else 0.0

    def mode(col):
        c = Counter(r[col] for r in rows if r[col] != "")
        if not c:
            return None
        best = max(c.values())
        return min(k for k, n in c.items() if n == best)

    org = mode("partner_a")
    area = mode("diseases")
    return {"matches": len(rows), "avg_score": avg, "most_active": org or "N/A",
            "key_area": area.split(";")[0] if area is not None else "N/A"}


def month(d: dt.date) -> dt.date:
    return d.replace(day=1)


def wrapped_well(text: str, shown: str, width: int = 50) -> bool:
    """``shown`` has all of ``text`` in lines that fit, none broken too early."""
    lines = shown.split("<br>")
    starts = [re.match(r"[^\s-]*-?", line).group() for line in lines[1:]]
    return ("".join("".join(lines).split()) == "".join(text.split()) and all(len(line) <= width for line in lines)
            and all(len(line) + 1 + len(start) > width for line, start in zip(lines, starts)))


def is_set(v) -> bool:
    return v is not None and v.strip() != ""


def search_hit(row, regex: re.Pattern) -> bool:
    return any(regex.search(row[c].lower()) for c in ("title", "summary", "partner_a", "partner_b", "diseases"))

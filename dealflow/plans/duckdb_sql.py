"""The expected result of many named queries, stated as DuckDB SQL over the
raw tables (views ``deal_reports``, ``report_changes``, ``saved_searches``).

These statements are an independent second implementation for testing: a
different engine, a different regular-expression dialect (RE2) and window
functions where the Spark plans use combining aggregations. Each constant is
named for what it computes.
"""

from __future__ import annotations

from dealflow.schema import MODALITIES, MODALITY_COLUMNS

_WS = r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?"
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_SENT = "('nan', '0', '0.0', 'None', 'False')"
_RAW_TEXT = {
    "title": "title", "summary": "summary", "partner_a": "lead_organization", "partner_b": "partner",
    "diseases": "target_diseases", "deal_type": "classification", "deal_value": "total_deal_value",
    "upfront": "upfront_payment", "milestones": "milestones", "royalties": "royalties", "source": "link",
}
_KEY = "partner_a, partner_b, deal_date"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _clean(x: str) -> str:
    return _strip(f"coalesce({x}, '')")


def _title(x: str) -> str:
    runs = f"regexp_extract_all({x}, '[{_CASED}]+|[^{_CASED}]+')"
    titled = f"array_to_string(list_transform({runs}, lambda w: upper(w[1]) || w[2:]), '')"
    return f"(CASE WHEN lower({x}) = {x} AND upper({x}) <> {x} THEN {titled} ELSE {x} END)"


def _sentinel(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL OR {x} IN {_SENT} THEN '' ELSE {x} END)"


def _flag(x: str) -> str:
    zero = f"(regexp_full_match({x}, '{_NUM}') AND TRY_CAST({x} AS DOUBLE) = 0)"
    return f"(CASE WHEN {x} IS NULL OR {x} IN {_SENT} OR {zero} OR lower({x}) = 'false' THEN '' ELSE {x} END)"


def _number(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '{_NUM}') THEN TRY_CAST({s} AS DOUBLE) END)"


def _is_set(x: str) -> str:
    return f"coalesce({_strip(x)} <> '', false)"


def _round_tenths(x: str) -> str:
    v = f"CAST({x} AS DOUBLE)"
    p = f"({v} * 10.0)"
    big = f"(134217729.0 * {v})"
    hi = f"({big} - ({big} - {v}))"
    lo = f"({v} - {hi})"
    err = f"(({hi} * 10.0 - {p}) + {lo} * 10.0)"
    fl = f"CAST(floor({p}) AS DOUBLE)"
    half = f"(({p} - {fl}) = 0.5)"
    return (f"((CASE WHEN {half} AND {err} > 0 THEN {fl} + 1.0 WHEN {half} AND {err} < 0 THEN {fl} "
            f"ELSE CAST(round_even({p}, 0) AS DOUBLE) END) / 10.0)")


def _text_expr(col: str) -> str:
    e = _clean(_RAW_TEXT[col])
    if col in ("partner_a", "partner_b"):
        e = _title(e)
    return _sentinel(e)


_MODS = ", ".join(f"{_flag(c)} AS {c}" for c in MODALITY_COLUMNS)
_TS = (f"CASE WHEN regexp_full_match({_strip('date_raw')}, '{_DATE}') AND NOT starts_with({_strip('date_raw')}, '0000') "
       f"THEN TRY_CAST({_strip('date_raw')} AS TIMESTAMP) END")

PREPARED_CTE = f"""
WITH prepared AS (
  SELECT report_id, date_raw, deal_ts, CAST(deal_ts AS DATE) AS deal_date,
    {", ".join(f"{_text_expr(c)} AS {c}" for c in _RAW_TEXT)},
    {_flag("score")} AS score, {_MODS}, {_sentinel("notes")} AS notes, entered_at
  FROM (SELECT *, {_TS} AS deal_ts FROM deal_reports)
),
dated AS (SELECT * FROM prepared WHERE deal_date IS NOT NULL),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY {_KEY} ORDER BY score DESC, report_id, entered_at) AS text_rank,
    row_number() OVER (PARTITION BY {_KEY} ORDER BY {_number("score")} DESC NULLS LAST, report_id, entered_at)
      AS numeric_rank,
    coalesce(string_agg(DISTINCT nullif(source, ''), ' | ' ORDER BY nullif(source, ''))
      OVER (PARTITION BY {_KEY}), '') AS sources_all
  FROM dated
),
deals AS (SELECT * EXCLUDE (text_rank, numeric_rank) FROM ranked WHERE text_rank = 1)
"""

_PREPARED_COLS = ("report_id, date_raw, deal_ts, deal_date, title, summary, partner_a, partner_b, diseases, "
                  "deal_type, deal_value, upfront, milestones, royalties, source, score, "
                  + ", ".join(MODALITY_COLUMNS) + ", notes, entered_at")


def _kpis(source: str, group: str = "") -> str:
    """Headline metrics of ``source`` per ``group`` (or overall)."""
    g = f"{group}, " if group else ""
    by = f"GROUP BY {group}" if group else ""
    on = f"USING ({group})" if group else "ON true"
    part = f"PARTITION BY {group}" if group else ""
    return f"""
, src AS (SELECT * FROM {source}),
base AS (SELECT {g}count(*) AS matches, avg({_number("score")}) AS mean FROM src {by}),
orgs AS (SELECT {g}partner_a AS v, count(*) AS n FROM src WHERE partner_a <> '' GROUP BY {g}partner_a),
org_top AS (SELECT {g}v FROM (SELECT *, row_number() OVER ({part} ORDER BY n DESC, v) AS r FROM orgs) WHERE r = 1),
areas AS (SELECT {g}diseases AS v, count(*) AS n FROM src WHERE diseases <> '' GROUP BY {g}diseases),
area_top AS (SELECT {g}v FROM (SELECT *, row_number() OVER ({part} ORDER BY n DESC, v) AS r FROM areas) WHERE r = 1)
SELECT {g}CAST(base.matches AS BIGINT) AS matches,
  coalesce({_round_tenths("base.mean")}, 0.0) AS avg_score,
  coalesce(o.v, 'N/A') AS most_active,
  coalesce(split_part(a.v, ';', 1), 'N/A') AS key_area
FROM base LEFT JOIN org_top o {on} LEFT JOIN area_top a {on}
"""


def _top(source: str, count_name: str) -> str:
    return f"""
SELECT CAST(rank AS INTEGER) AS rank, organization, {count_name} FROM (
  SELECT row_number() OVER (ORDER BY n DESC, partner_a) AS rank, partner_a AS organization,
    CAST(n AS BIGINT) AS {count_name}
  FROM (SELECT partner_a, count(*) AS n FROM {source} WHERE partner_a <> '' GROUP BY partner_a)
) WHERE rank <= 10
"""


def _modality_counts(source: str, out: str) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{m}' AS modality, CAST(count(*) FILTER (WHERE length({c}) > 0) AS BIGINT) AS {out} FROM {source}"
        for m, c in zip(MODALITIES, MODALITY_COLUMNS))
    return f"SELECT * FROM ({parts}) WHERE {out} > 0"


PREPARED_REPORTS_SQL = PREPARED_CTE + f"SELECT {_PREPARED_COLS} FROM prepared"
PARSED_DATES_SQL = PREPARED_CTE + "SELECT report_id, date_raw, deal_ts, deal_date FROM prepared"
CLEANED_TEXT_SQL = ("SELECT report_id, "
                    + ", ".join(f"{_clean(raw)} AS {col}" for col, raw in _RAW_TEXT.items()
                                if col not in ("source",))
                    + f", {_clean('link')} AS source FROM deal_reports")
TITLE_CASED_NAMES_SQL = (f"SELECT report_id, {_title(_clean('lead_organization'))} AS partner_a, "
                         f"{_title(_clean('partner'))} AS partner_b FROM deal_reports")
BLANKED_SENTINELS_SQL = ("SELECT report_id, date_raw, "
                         + ", ".join(f"{_sentinel(c)} AS {c}" for c in
                                     ["title", "summary", "lead_organization", "partner", "target_diseases",
                                      "classification", "total_deal_value", "upfront_payment", "milestones",
                                      "royalties", "link", "score", *MODALITY_COLUMNS, "notes"])
                         + ", entered_at FROM deal_reports")
SCORE_VALUES_SQL = PREPARED_CTE + f"SELECT report_id, score, {_number('score')} AS score_value FROM prepared"
FIRST_DISEASES_SQL = PREPARED_CTE + "SELECT report_id, diseases, split_part(diseases, ';', 1) AS first_disease FROM prepared"
TRUNCATED_SUMMARIES_SQL = PREPARED_CTE + (
    "SELECT report_id, CASE WHEN length(summary) > 300 THEN left(summary, 300) || '...' ELSE summary END "
    "AS summary_short FROM prepared")
UNDATED_REPORTS_SQL = PREPARED_CTE + "SELECT report_id, date_raw, title, entered_at FROM prepared WHERE deal_date IS NULL"
REPORTS_IN_RANGE_SQL = PREPARED_CTE + (
    f"SELECT {_PREPARED_COLS} FROM prepared WHERE deal_date BETWEEN DATE '2022-01-01' AND DATE '2023-06-30'")
REPORTS_WITH_MODALITIES_SQL = PREPARED_CTE + (
    f"SELECT {_PREPARED_COLS} FROM prepared WHERE {_is_set('mod_mrna')} OR {_is_set('mod_adc')}")
_SEARCH = " OR ".join(f"regexp_matches(lower({c}), 'nordvale|co-develop')"
                      for c in ("title", "summary", "partner_a", "partner_b", "diseases"))
REPORTS_MATCHING_PATTERN_SQL = PREPARED_CTE + f"SELECT {_PREPARED_COLS} FROM prepared WHERE {_SEARCH}"
_LITERAL = " OR ".join(f"contains(lower({c}), '$50m')" for c in ("title", "summary", "partner_a", "partner_b", "diseases"))
REPORTS_CONTAINING_PHRASE_SQL = PREPARED_CTE + f"SELECT {_PREPARED_COLS} FROM prepared WHERE {_LITERAL}"
REPORTS_WITH_LEAD_SQL = PREPARED_CTE + f"SELECT {_PREPARED_COLS} FROM prepared WHERE partner_a <> ''"

DEALS_BY_TEXT_SCORE_SQL = PREPARED_CTE + f"SELECT {_PREPARED_COLS}, sources_all FROM ranked WHERE text_rank = 1"
DEALS_BY_NUMERIC_SCORE_SQL = PREPARED_CTE + f"SELECT {_PREPARED_COLS}, sources_all FROM ranked WHERE numeric_rank = 1"
MERGED_SOURCES_SQL = PREPARED_CTE + f"SELECT DISTINCT {_KEY}, sources_all FROM ranked"

_QUERY_FILTER = (f"deal_date BETWEEN DATE '2021-01-01' AND DATE '2024-12-31' "
                 f"AND ({_is_set('mod_mrna')} OR {_is_set('mod_adc')}) AND ("
                 + " OR ".join(f"regexp_matches(lower({c}), 'licens|option')"
                               for c in ("title", "summary", "partner_a", "partner_b", "diseases")) + ")")
QUERY_REPORTS_SQL = PREPARED_CTE + f"SELECT {_PREPARED_COLS}, CAST(NULL AS VARCHAR) AS sources_all FROM prepared WHERE {_QUERY_FILTER}"
QUERY_DEALS_SQL = PREPARED_CTE + f"""
SELECT {_PREPARED_COLS}, sources_all FROM (
  SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY score DESC, report_id, entered_at) AS r,
    coalesce(string_agg(DISTINCT nullif(source, ''), ' | ' ORDER BY nullif(source, ''))
      OVER (PARTITION BY {_KEY}), '') AS sources_all
  FROM prepared WHERE {_QUERY_FILTER}
) WHERE r = 1
"""

DATE_BOUNDS_SQL = PREPARED_CTE + (
    "SELECT coalesce(min(deal_date), DATE '2023-01-01') AS min_date, coalesce(max(deal_date), current_date) "
    "AS max_date FROM prepared")
DEAL_COUNT_SQL = PREPARED_CTE + "SELECT CAST(count(*) AS BIGINT) AS matches FROM deals"
AVERAGE_DEAL_SCORE_SQL = PREPARED_CTE + (
    f"SELECT coalesce({_round_tenths('avg(' + _number('score') + ')')}, 0.0) AS avg_score FROM deals")
MOST_ACTIVE_LEAD_SQL = PREPARED_CTE + """
SELECT coalesce((SELECT partner_a FROM deals WHERE partner_a <> '' GROUP BY partner_a
                 ORDER BY count(*) DESC, partner_a LIMIT 1), 'N/A') AS most_active
"""
KEY_DISEASE_AREA_SQL = PREPARED_CTE + """
SELECT coalesce(split_part((SELECT diseases FROM deals WHERE diseases <> '' GROUP BY diseases
                 ORDER BY count(*) DESC, diseases LIMIT 1), ';', 1), 'N/A') AS key_area
"""
DEAL_KPIS_SQL = PREPARED_CTE + _kpis("deals")
REPORT_KPIS_SQL = PREPARED_CTE + _kpis("dated")
MONTHLY_DEAL_KPIS_SQL = PREPARED_CTE + _kpis(
    "(SELECT *, CAST(date_trunc('month', deal_date) AS DATE) AS month FROM deals)", "month")
MONTHLY_DEALS_SQL = PREPARED_CTE + (
    "SELECT CAST(date_trunc('month', deal_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS deals "
    "FROM deals GROUP BY 1")
DEALS_PER_TYPE_SQL = PREPARED_CTE + (
    "SELECT deal_type, CAST(count(*) AS BIGINT) AS deals FROM deals WHERE deal_type <> '' GROUP BY deal_type")
MONTHLY_DEALS_PER_TYPE_SQL = PREPARED_CTE + (
    "SELECT CAST(date_trunc('month', deal_date) AS DATE) AS month, deal_type, CAST(count(*) AS BIGINT) AS deals "
    "FROM deals WHERE deal_type <> '' GROUP BY 1, 2")
REPORTS_PER_MODALITY_SQL = PREPARED_CTE + _modality_counts("dated", "reports")
DEALS_PER_MODALITY_SQL = PREPARED_CTE + _modality_counts("deals", "deals")
DEALS_PER_FILTERED_MODALITY_SQL = PREPARED_CTE + " UNION ALL ".join(
    f"SELECT '{m}' AS modality, CAST(count(DISTINCT ({_KEY})) AS BIGINT) AS deals FROM dated WHERE {_is_set(c)}"
    for m, c in zip(MODALITIES, MODALITY_COLUMNS))
TOP_LEADS_BY_REPORTS_SQL = PREPARED_CTE + _top("dated", "reports")
TOP_LEADS_BY_DEALS_SQL = PREPARED_CTE + _top("deals", "deals")
ORGANIZATION_ACTIVITY_SQL = PREPARED_CTE + """
SELECT organization, CAST(count(*) FILTER (WHERE lead) AS BIGINT) AS as_lead,
  CAST(count(*) FILTER (WHERE NOT lead) AS BIGINT) AS as_partner, min(deal_date) AS first_date,
  max(deal_date) AS last_date
FROM (SELECT partner_a AS organization, true AS lead, deal_date FROM deals
      UNION ALL SELECT partner_b, false, deal_date FROM deals)
WHERE organization <> '' GROUP BY organization
"""
DEAL_SIZE_DISTRIBUTION_SQL = PREPARED_CTE + f"""
SELECT CAST(reports AS BIGINT) AS reports, CAST(count(*) AS BIGINT) AS deals
FROM (SELECT count(*) AS reports FROM dated GROUP BY {_KEY}) GROUP BY reports
"""
WINNER_CHANGES_SQL = PREPARED_CTE + f"""
SELECT t.partner_a, t.partner_b, t.deal_date, t.report_id AS text_report_id, t.score AS text_score,
  n.report_id AS numeric_report_id, n.score AS numeric_score
FROM (SELECT * FROM ranked WHERE text_rank = 1) t
JOIN (SELECT * FROM ranked WHERE numeric_rank = 1) n USING ({_KEY})
WHERE t.report_id <> n.report_id OR t.score <> n.score
"""
_LINKS = f"""
, links AS (
  SELECT {_KEY}, CAST(pos - 1 AS INTEGER) AS pos, {_strip("piece")} AS url
  FROM (SELECT {_KEY}, string_split(CASE WHEN sources_all <> '' THEN sources_all ELSE source END, ' | ') AS parts
        FROM deals WHERE sources_all <> '' OR source <> '')
  CROSS JOIN LATERAL (SELECT unnest(parts) AS piece, generate_subscripts(parts, 1) AS pos)
)
"""
DEAL_LINKS_SQL = PREPARED_CTE + _LINKS + f"SELECT {_KEY}, pos, url FROM links"
LINK_INDEX_SQL = PREPARED_CTE + _LINKS + f"""
SELECT url, CAST(count(DISTINCT ({_KEY})) AS BIGINT) AS deals, min(deal_date) AS first_date,
  max(deal_date) AS last_date FROM links GROUP BY url
"""
PUBLIC_PREVIEW_SQL = PREPARED_CTE + """
SELECT CAST(rank AS INTEGER) AS rank, report_id, date_raw, title, partner_a, partner_b, deal_value, upfront, milestones
FROM (SELECT *, row_number() OVER (ORDER BY deal_ts DESC NULLS LAST, report_id, entered_at) AS rank FROM prepared)
WHERE rank <= 10
"""
NEWEST_DEALS_SQL = PREPARED_CTE + f"""
SELECT CAST(rank AS INTEGER) AS rank, {_PREPARED_COLS}, sources_all
FROM (SELECT *, row_number() OVER (ORDER BY deal_ts DESC, report_id, entered_at) AS rank FROM deals)
WHERE rank <= 15
"""
DEAL_LISTING_SQL = PREPARED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY deal_ts DESC, report_id, entered_at) AS BIGINT) AS rank,
  date_raw, title, partner_a, partner_b, deal_value, upfront, milestones, royalties, summary, source
FROM deals
"""
DISPLAY_COLUMNS_SQL = PREPARED_CTE + (
    "SELECT date_raw, title, partner_a, partner_b, deal_value, upfront, milestones, royalties, summary, source "
    "FROM deals")
LATEST_SHEET_ROWS_SQL = """
SELECT * EXCLUDE (r) FROM (
  SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY entered_at DESC, score DESC NULLS LAST) AS r
  FROM deal_reports
) WHERE r = 1
"""
_SHEET_FIELDS = ["date_raw", "title", "summary", "lead_organization", "partner", "target_diseases",
                 "classification", "total_deal_value", "upfront_payment", "milestones", "royalties", "link", "score"]
MERGED_SHEET_SQL = f"""
WITH base AS ({LATEST_SHEET_ROWS_SQL}),
kinds AS (
  SELECT *, CASE WHEN lower({_strip("change_kind")}) IN ('insert', 'update', 'upsert') THEN 'upsert'
                 WHEN lower({_strip("change_kind")}) = 'delete' THEN 'delete' END AS kind
  FROM report_changes
),
latest AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY changed_at DESC, change_id DESC) AS r
    FROM kinds WHERE kind IS NOT NULL
  ) WHERE r = 1
)
SELECT coalesce(b.report_id, c.report_id) AS report_id,
  {", ".join(f"CASE WHEN c.kind = 'upsert' THEN c.\"row\".{f} ELSE b.{f} END AS {f}" for f in _SHEET_FIELDS)},
  {", ".join(f"b.{m} AS {m}" for m in MODALITY_COLUMNS)}, b.notes AS notes,
  coalesce(b.entered_at, c.changed_at) AS entered_at, c.changed_at AS changed_at
FROM base b FULL OUTER JOIN latest c ON b.report_id = c.report_id
WHERE c.kind IS NULL OR c.kind = 'upsert'
"""
APPROX_TOP_LEADS_SQL = PREPARED_CTE + f"""
SELECT organization, CAST(deals AS DOUBLE) AS deals FROM ({_top("deals", "deals")})
"""
SNAPSHOT_ROWS_SQL = PREPARED_CTE + (
    f"SELECT {_PREPARED_COLS}, CAST(date_trunc('month', deal_date) AS DATE) AS month FROM prepared")

DEALS_PER_DISEASE_AREA_SQL = PREPARED_CTE + f"""
SELECT disease_area, CAST(count(DISTINCT ({_KEY})) AS BIGINT) AS deals
FROM (SELECT {_KEY}, {_strip("item")} AS disease_area FROM deals, unnest(string_split(diseases, ';')) AS t(item))
WHERE disease_area <> '' GROUP BY disease_area
"""
MONTHLY_DEALS_PER_MODALITY_SQL = PREPARED_CTE + " UNION ALL ".join(
    f"SELECT CAST(date_trunc('month', deal_date) AS DATE) AS month, '{m}' AS modality, "
    f"CAST(count(*) AS BIGINT) AS deals FROM deals WHERE length({c}) > 0 GROUP BY 1"
    for m, c in zip(MODALITIES, MODALITY_COLUMNS))

_AMOUNT = r"^(US\$|\$|€|£|¥|CHF)\s*([0-9]+(?:[.,][0-9]+)*)\s*([A-Za-z]*)$"
_MARKS = {"US$": "USD", "$": "USD", "€": "EUR", "£": "GBP", "¥": "JPY", "CHF": "CHF"}
_SCALES = {"": 1.0, "billion": 1e9, "bn": 1e9, "b": 1e9, "million": 1e6, "mn": 1e6, "m": 1e6,
           "thousand": 1e3, "k": 1e3}


def _currency(x: str) -> str:
    mark = f"regexp_extract({_strip(x)}, '{_AMOUNT}', 1)"
    return "CASE " + " ".join(f"WHEN {mark} = '{m}' THEN '{c}'" for m, c in _MARKS.items()) + " END"


def _amount(x: str) -> str:
    s = _strip(x)
    number = f"TRY_CAST(replace(regexp_extract({s}, '{_AMOUNT}', 2), ',', '') AS DOUBLE)"
    word = f"lower(regexp_extract({s}, '{_AMOUNT}', 3))"
    scale = "CASE " + " ".join(f"WHEN {word} = '{w}' THEN {f!r}" for w, f in _SCALES.items()) + " END"
    return f"CASE WHEN regexp_matches({s}, '{_AMOUNT}') THEN {number} * {scale} END"


DEAL_AMOUNTS_SQL = PREPARED_CTE + f"""
SELECT {_KEY}, report_id, deal_value, {_currency("deal_value")} AS value_currency,
  {_amount("deal_value")} AS value_amount, upfront, {_currency("upfront")} AS upfront_currency,
  {_amount("upfront")} AS upfront_amount
FROM deals
"""
LARGEST_DEALS_PER_CURRENCY_SQL = PREPARED_CTE + f"""
SELECT value_currency, CAST(rank AS INTEGER) AS rank, {_KEY}, report_id, deal_value, value_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY value_currency
                               ORDER BY value_amount DESC, report_id, {_KEY}) AS rank
  FROM (SELECT {_KEY}, report_id, deal_value, {_currency("deal_value")} AS value_currency,
          {_amount("deal_value")} AS value_amount FROM deals)
  WHERE value_amount IS NOT NULL
) WHERE rank <= 10
"""
def _canonical(x: str) -> str:
    return f"lower(regexp_replace({_strip(x)}, '{_WS}+', ' ', 'g'))"



ORGANIZATION_SPELLINGS_SQL = PREPARED_CTE + f"""
, named AS (
  SELECT partner_a, deal_date, {_canonical("partner_a")} AS canonical,
    {_canonical("partner_b")} AS canonical_b
  FROM deals WHERE partner_a <> ''
),
spellings AS (
  SELECT canonical, list_sort(list(DISTINCT partner_a)) AS spellings, CAST(count(*) AS BIGINT) AS deals
  FROM named GROUP BY canonical
),
merged AS (SELECT canonical, CAST(count(DISTINCT (canonical_b, deal_date)) AS BIGINT) AS merged_deals
           FROM named GROUP BY canonical)
SELECT canonical, spellings, deals, merged_deals FROM spellings JOIN merged USING (canonical)
WHERE len(spellings) > 1
"""

# Query name -> the statement of its expected result.
EXPECTED = {
    "filter_date_range": REPORTS_IN_RANGE_SQL,
    "filter_modalities": REPORTS_WITH_MODALITIES_SQL,
    "search_text": REPORTS_MATCHING_PATTERN_SQL,
    "search_text_literal": REPORTS_CONTAINING_PHRASE_SQL,
    "drop_blank": REPORTS_WITH_LEAD_SQL,
    "consolidate_reports": DEALS_BY_TEXT_SCORE_SQL,
    "consolidate_numeric": DEALS_BY_NUMERIC_SCORE_SQL,
    "merge_sources": MERGED_SOURCES_SQL,
    "query_deals": QUERY_DEALS_SQL,
    "query_reports": QUERY_REPORTS_SQL,
    "date_bounds": DATE_BOUNDS_SQL,
    "match_count": DEAL_COUNT_SQL,
    "avg_score": AVERAGE_DEAL_SCORE_SQL,
    "most_active": MOST_ACTIVE_LEAD_SQL,
    "key_area": KEY_DISEASE_AREA_SQL,
    "kpi_summary": DEAL_KPIS_SQL,
    "kpi_summary_reports": REPORT_KPIS_SQL,
    "monthly_kpis": MONTHLY_DEAL_KPIS_SQL,
    "monthly_volume": MONTHLY_DEALS_SQL,
    "type_distribution": DEALS_PER_TYPE_SQL,
    "monthly_volume_by_type": MONTHLY_DEALS_PER_TYPE_SQL,
    "modality_prevalence_reports": REPORTS_PER_MODALITY_SQL,
    "modality_prevalence_deals": DEALS_PER_MODALITY_SQL,
    "modality_deal_counts": DEALS_PER_FILTERED_MODALITY_SQL,
    "top_organizations": TOP_LEADS_BY_REPORTS_SQL,
    "top_organizations_by_deal": TOP_LEADS_BY_DEALS_SQL,
    "approx_top_organizations": APPROX_TOP_LEADS_SQL,
    "organization_activity": ORGANIZATION_ACTIVITY_SQL,
    "reports_per_deal": DEAL_SIZE_DISTRIBUTION_SQL,
    "winner_changes_by_order": WINNER_CHANGES_SQL,
    "disease_area_counts": DEALS_PER_DISEASE_AREA_SQL,
    "deal_value_amounts": DEAL_AMOUNTS_SQL,
    "largest_deals_by_currency": LARGEST_DEALS_PER_CURRENCY_SQL,
    "organization_aliases": ORGANIZATION_SPELLINGS_SQL,
    "monthly_volume_by_modality": MONTHLY_DEALS_PER_MODALITY_SQL,
    "source_links": DEAL_LINKS_SQL,
    "link_index": LINK_INDEX_SQL,
    "public_preview": PUBLIC_PREVIEW_SQL,
    "latest_deals": NEWEST_DEALS_SQL,
    "deal_listing": DEAL_LISTING_SQL,
    "select_columns": DISPLAY_COLUMNS_SQL,
    "latest_report_versions": LATEST_SHEET_ROWS_SQL,
    "apply_report_changes": MERGED_SHEET_SQL,
    "refresh_snapshot": SNAPSHOT_ROWS_SQL,
    "stream_reports_snapshot": SNAPSHOT_ROWS_SQL,
    "stream_report_changes": MERGED_SHEET_SQL,
    "stream_monthly_volume": MONTHLY_DEALS_SQL,
    "stream_top_organizations": TOP_LEADS_BY_DEALS_SQL,
}

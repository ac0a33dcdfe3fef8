"""Column names and fixed value lists of the deal-report data model.

A report row describes one news item about a biotech deal. Several reports can
describe the same deal; a deal is identified by its ordered partner pair and its
calendar day. Raw sheet columns arrive as text; the standard names used by every
operator are snake_case.
"""

from __future__ import annotations

import re

# The 35 modality (technology) labels, in the dashboard's master order.
MODALITIES = [
    "Small Molecule", "Biologics", "Protein Degrader", "Peptide", "GLP-1", "Incretin",
    "RNA", "mRNA", "siRNA", "RNAi", "miRNA", "ASO", "Antisense", "Aptamer",
    "CRISPR", "Gene Therapy", "Gene Editing", "Base Editing", "Prime Editing",
    "AAV", "Lentivirus", "Lenti", "Vector",
    "Tregs", "TCR", "CAR-T", "Cell Therapy", "NK Cells", "TILs",
    "ADC", "Antibody", "Bispecific", "Exosomes", "LNP", "Oral",
]


def modality_column(label: str) -> str:
    """Column name of a modality flag: ``mod_`` plus the lower-cased label with
    every non-alphanumeric character turned into ``_`` (``CAR-T`` -> ``mod_car_t``)."""
    return "mod_" + re.sub(r"[^a-z0-9]", "_", label.lower())


MODALITY_COLUMNS = [modality_column(m) for m in MODALITIES]
MODALITY_BY_COLUMN = dict(zip(MODALITY_COLUMNS, MODALITIES))

# Raw sheet column (snake_case of the sheet header) -> standard column name.
RENAMES = {
    "lead_organization": "partner_a",
    "partner": "partner_b",
    "target_diseases": "diseases",
    "classification": "deal_type",
    "total_deal_value": "deal_value",
    "upfront_payment": "upfront",
    "link": "source",
}

# Sheet headers as typed in exports. The first group is the shared sheet's own
# header row; the second group holds the alternative headers some workbooks use.
SHEET_HEADERS = {
    "ID": "report_id",
    "Date": "date_raw",
    "Title": "title",
    "Summary": "summary",
    "Lead Organization": "lead_organization",
    "Partner": "partner",
    "Target Diseases": "target_diseases",
    "Classification": "classification",
    "Total Deal Value": "total_deal_value",
    "Upfront Payment": "upfront_payment",
    "Milestones": "milestones",
    "Royalties": "royalties",
    "Link": "link",
    "Score": "score",
}
ALTERNATIVE_HEADERS = {
    "Partner A": "lead_organization",
    "Partner B": "partner",
    "Diseases": "target_diseases",
    "Deal Value": "total_deal_value",
    "Upfront": "upfront_payment",
    "Source": "link",
    "Type": "classification",
}

# Columns of the raw report table read from exports, in order.
RAW_FIELDS = [
    "report_id", "date_raw", "title", "summary", "lead_organization", "partner",
    "target_diseases", "classification", "total_deal_value", "upfront_payment",
    "milestones", "royalties", "link", "score",
] + MODALITY_COLUMNS

# The eleven free-text columns that are defaulted to "" and stripped.
TEXT_COLS = [
    "title", "summary", "partner_a", "partner_b", "diseases", "deal_type",
    "source", "deal_value", "upfront", "milestones", "royalties",
]
PARTNER_COLS = ["partner_a", "partner_b"]

# Cells holding exactly one of these values mean "missing".
SENTINELS = ["nan", "0", "0.0", "None", "False"]

# Fields that the CSV reader turns into null.
NA_TOKENS = [
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Columns that the free-text search looks at, each tested separately.
SEARCH_COLS = ["title", "summary", "partner_a", "partner_b", "diseases"]

# A deal is one ordered partner pair on one calendar day.
DEAL_KEY = ["partner_a", "partner_b", "deal_date"]

# Default display columns of the deal listing, in order.
DISPLAY_COLS = [
    "date_raw", "title", "partner_a", "partner_b", "deal_value", "upfront",
    "milestones", "royalties", "summary", "source",
]
# Columns of the public preview: the first seven display columns.
PREVIEW_COLS = DISPLAY_COLS[:7]
# Internal columns that are never offered for display.
HIDDEN_COLS = ["deal_ts", "deal_date", "report_id", "sources_all", "month"]

# Separator of merged source links.
LINK_SEP = " | "

# Headers used when a deal table is exported for people: the standard sheet
# headers, with the derived columns under their dashboard names.
EXPORT_HEADERS = {
    "report_id": "ID",
    "date_raw": "Date",
    "deal_ts": "Date_Obj",
    "deal_date": "Filter_Date",
    "title": "Title",
    "summary": "Summary",
    "partner_a": "Partner A",
    "partner_b": "Partner B",
    "diseases": "Diseases",
    "deal_type": "Type",
    "deal_value": "Deal Value",
    "upfront": "Upfront",
    "milestones": "Milestones",
    "royalties": "Royalties",
    "source": "Source",
    "score": "Score",
    "notes": "Notes",
    "entered_at": "Entered At",
    "sources_all": "Sources_All",
    **dict(zip(MODALITY_COLUMNS, MODALITIES)),
}

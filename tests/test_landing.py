"""Decoding of landed export files. Every file here is made up for the test:
CSV exports with quoting, byte-order marks and defects, and workbooks built
from raw sheet XML."""

from __future__ import annotations

import io
import zipfile

import pytest

from dealflow.sources import landing
from dealflow.sources.files import read_csv_records, read_workbook_records, Rejected


def csv_bytes(text: str, bom: bool = False) -> bytes:
    data = text.replace("\n", "\r\n").encode("utf-8")
    return (b"\xef\xbb\xbf" + data) if bom else data


def test_csv_quoting_and_na_tokens():
    text = 'Title,Date,ID,Link,TILs,Unknown\n"Deal, with comma",2024-01-05,7,"he said ""hi""",x,zzz\n' \
           '"multi\nline",N/A,8,,#N/A,q\n\n'
    recs = read_csv_records(csv_bytes(text, bom=True))
    assert recs[0] == {"title": "Deal, with comma", "date_raw": "2024-01-05", "report_id": "7",
                       "link": 'he said "hi"', "mod_tils": "x"}
    assert recs[1] == {"title": "multi\r\nline", "date_raw": None, "report_id": "8", "link": None,
                       "mod_tils": None}


@pytest.mark.parametrize("content, reason", [
    (b"", "empty"),
    (csv_bytes('Date,Title\n2024-01-01,"open quote\n'), "unreadable"),
    (csv_bytes("Title,Score\nx,1\n"), "no_date_column"),
    (csv_bytes("Date,Link,Source\n2024-01-01,a,b\n"), "duplicate_column"),
    (csv_bytes("Date,Date\n2024-01-01,2024-01-02\n"), "duplicate_column"),
    (b"\xff\xfe\x00bad", "unreadable"),
])
def test_csv_rejections(content, reason):
    with pytest.raises(Rejected) as err:
        read_csv_records(content)
    assert err.value.args[0] == reason


def test_csv_header_only_gives_no_records():
    assert read_csv_records(csv_bytes("Date,Title\n")) == []


def _workbook(rows_xml: str, shared: list[str], second_sheet: bool = True) -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   '<sheet name="Deals" sheetId="1" r:id="rId1"/><sheet name="Scratch" sheetId="2" r:id="rId2"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{main}"><cellXfs count="2"><xf numFmtId="0"/>'
                   '<xf numFmtId="14"/></cellXfs></styleSheet>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{sst}</sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{rows_xml}</sheetData></worksheet>')
        if second_sheet:
            z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{main}"><sheetData><row r="1">'
                       '<c r="A1" t="inlineStr"><is><t>Date</t></is></c></row><row r="2"><c r="A2" t="inlineStr">'
                       '<is><t>scratch</t></is></c></row></sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_cells():
    rows_xml = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>Partner A</t></is></c>'
        '<c r="C1" t="s"><v>1</v></c><c r="D1" t="s"><v>2</v></c><c r="E1" t="s"><v>3</v></c></row>'
        '<row r="2"><c r="A2" s="1"><v>45296</v></c><c r="B2" t="s"><v>4</v></c><c r="C2"><v>85</v></c>'
        '<c r="D2" t="b"><v>1</v></c><c r="E2"><v>2.5</v></c></row>'
        '<row r="4"><c r="A4" s="1"><v>45296.5</v></c><c r="C4"><v>1e2</v></c></row>'
    )
    recs = read_workbook_records(_workbook(rows_xml, ["Date", "Score", "CAR-T", "ID", "acme bio"]))
    assert recs == [
        (1, {"date_raw": "2024-01-05", "lead_organization": "acme bio", "score": "85", "mod_car_t": "TRUE",
             "report_id": "2.5"}),
        (3, {"date_raw": "2024-01-05 12:00:00", "lead_organization": None, "score": "100", "mod_car_t": None,
             "report_id": None}),
    ]


def test_workbook_rejections():
    with pytest.raises(Rejected) as err:
        read_workbook_records(b"PK\x03\x04 truncated")
    assert err.value.args[0] == "unreadable"
    no_date = '<row r="1"><c r="A1" t="inlineStr"><is><t>Title</t></is></c></row>'
    with pytest.raises(Rejected) as err:
        read_workbook_records(_workbook(no_date, []))
    assert err.value.args[0] == "no_date_column"
    both = ('<row r="1"><c r="A1" t="inlineStr"><is><t>Date</t></is></c><c r="B1" t="inlineStr"><is><t>Link</t>'
            '</is></c><c r="C1" t="inlineStr"><is><t>Source</t></is></c></row>')
    with pytest.raises(Rejected) as err:
        read_workbook_records(_workbook(both, []))
    assert err.value.args[0] == "duplicate_column"


def test_landed_table_split_and_inventory(spark):
    good_csv = csv_bytes("ID,Date,Title\n1,2024-01-05,A\n2,2024-02-01,B\n")
    rows_xml = ('<row r="1"><c r="A1" t="inlineStr"><is><t>Date</t></is></c><c r="B1" t="inlineStr"><is><t>ID</t>'
                '</is></c></row><row r="2"><c r="A2" s="1"><v>45296</v></c><c r="B2"><v>9</v></c></row>')
    files = spark.createDataFrame([
        ("drop/a.csv", good_csv), ("drop/b.CSV", b""), ("drop/c.xlsx", _workbook(rows_xml, [])),
        ("drop/d.XLSX", b"not a zip"), ("drop/e.txt", b"Date\n2024-01-01\n"),
    ], "path string, content binary")
    parsed = landing.parse_landed(files).cache()
    inv = {r["path"]: (r["format"], r["status"], r["reason"], r["records"])
           for r in landing.file_inventory(parsed).collect()}
    assert inv == {
        "drop/a.csv": ("csv", "ok", None, 2),
        "drop/b.CSV": ("csv", "rejected", "empty", 0),
        "drop/c.xlsx": ("xlsx", "ok", None, 1),
        "drop/d.XLSX": ("xlsx", "rejected", "unreadable", 0),
        "drop/e.txt": ("other", "rejected", "unreadable", 0),
    }
    cleaned = landing.clean_records(landing.accepted_records(parsed))
    got = sorted((r["path"], r["record_no"], r["report_id"], str(r["deal_date"])) for r in cleaned.collect())
    assert got == [("drop/a.csv", 1, 1, "2024-01-05"), ("drop/a.csv", 2, 2, "2024-02-01"),
                   ("drop/c.xlsx", 1, 9, "2024-01-05")]


def test_sample_landing_folder(spark, sf001):
    from dealflow.plans import landing as jobs

    inv = jobs.source_file_inventory(spark, sf001).collect()
    assert {r["format"] for r in inv} <= {"csv", "xlsx", "other"}
    loaded = jobs.load_reports(spark, sf001)
    ok_records = sum(r["records"] for r in inv if r["status"] == "ok")
    assert loaded.count() == ok_records
    assert loaded.columns[:6] == ["path", "record_no", "report_id", "date_raw", "deal_ts", "deal_date"]


def test_landing_folder_from_disk(spark, scratch):
    import os

    os.makedirs(f"{scratch}/drop/2024", exist_ok=True)
    with open(f"{scratch}/drop/2024/a.csv", "wb") as fh:
        fh.write(csv_bytes("ID,Date,Title\n5,2024-03-01,Landed\n"))
    with open(f"{scratch}/drop/notes.txt", "wb") as fh:
        fh.write(b"not an export")
    files = landing.read_landing_folder(spark, f"{scratch}/drop")
    inv = {r["path"].rsplit("/", 1)[-1]: r["status"] for r in landing.file_inventory(landing.parse_landed(files)).collect()}
    assert inv == {"a.csv": "ok", "notes.txt": "rejected"}
    recs = landing.accepted_records(landing.parse_landed(files)).collect()
    assert [(r["report_id"], r["title"]) for r in recs] == [("5", "Landed")]


def test_long_field_loads_and_an_open_one_is_rejected():
    summary = "word " * 40_000
    (record,) = read_csv_records(csv_bytes(f'ID,Date,Summary\n1,2024-01-01,"{summary}"\n'))
    assert record["summary"] == summary
    with pytest.raises(Rejected):
        read_csv_records(csv_bytes(f'ID,Date,Summary\n1,2024-01-01,"{summary}'))


def test_workbook_without_positions():
    rows = ("<row><c t=\"inlineStr\"><is><t>ID</t></is></c><c t=\"inlineStr\"><is><t>Date</t></is></c></row>"
            "<row><c><v>7</v></c><c t=\"inlineStr\"><is><t>2024-01-01</t></is></c></row>")
    (record,) = [r for r in read_workbook_records(_workbook(rows, []))]
    assert "2024-01-01" in str(record) and "7" in str(record)

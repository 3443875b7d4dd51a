import datetime as dt
import io
import tempfile
import zipfile

import pytest

from retainkit.sources.csv import read_headed_csv, write_headed_csv
from retainkit.sources.documents import read_json_document, write_json_document
from retainkit.sources.invoice_files import parse_invoice_csv, parse_invoice_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def workbook(rows, notes=True):
    """A minimal xlsx: shared strings, numeric cells, a date-styled serial; a second sheet."""
    strings, index = [], {}

    def s(text):
        if text not in index:
            index[text] = len(strings)
            strings.append(text)
        return index[text]

    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, str):
            return f'<c r="{ref}" t="s"><v>{s(v)}</v></c>'
        return f'<c r="{ref}"><v>{v!r}</v></c>'

    header = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
    body = []
    for r, values in enumerate([header] + rows, start=1):
        cells = "".join(cell(f"{chr(65 + i)}{r}", v) for i, v in enumerate(values))
        body.append(f'<row r="{r}">{cells}</row>')
    sheet = f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(body)}</sheetData></worksheet>'
    sst = f'<sst xmlns="{MAIN}">' + "".join(f'<si><t xml:space="preserve">{t}</t></si>' for t in strings) + "</sst>"
    wb = (
        f'<workbook xmlns="{MAIN}" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        '<sheets><sheet name="Invoices" sheetId="1" r:id="rId1"/><sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>'
    )
    rels = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>'
    )
    notes_sheet = f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>ignore me</t></is></c></row></sheetData></worksheet>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/worksheets/sheet2.xml", notes_sheet)
        z.writestr("xl/sharedStrings.xml", sst)
    return buf.getvalue()


FILES_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def files_frame(spark, items):
    return spark.createDataFrame([(p, dt.datetime(2024, 1, 1), len(c), bytearray(c)) for p, c in items], FILES_SCHEMA)


def test_workbook_ingest(spark):
    # invoice lines made up for the test
    content = workbook(
        [
            [536365.0, 85123.0, "WHITE HANGING HEART ", 6.0, 45271.39861111111, 2.55, 17850.0, "United Kingdom"],
            ["C536379", "D", None, -1.0, 45271.5, 27.5, None, "Éire"],
        ]
    )
    df = parse_invoice_workbooks(files_frame(spark, [("in/a.XLSX", content), ("in/b.csv", b"x")]))
    got = {r.sheet_row: r for r in df.collect()}
    assert set(got) == {2, 3}
    a, b = got[2], got[3]
    assert (a.InvoiceNo, a.StockCode, a.Description, a.Quantity) == ("536365", "85123", "WHITE HANGING HEART ", 6)
    assert a.InvoiceDate == dt.datetime(2023, 12, 11, 9, 34, 0) and a.CustomerID == 17850.0
    assert (b.InvoiceNo, b.StockCode, b.Description, b.CustomerID, b.Country) == ("C536379", "D", None, None, "Éire")
    assert b.InvoiceDate == dt.datetime(2023, 12, 11, 12, 0, 0)


def test_csv_ingest_latin1_quotes(spark):
    # an export made up for the test
    text = (
        "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
        '5536051,32406,"note: ""fragile"", side gate",6,6/9/2024 14:32,0.48,,United Kingdom\n'
        "5536052,A1,CAFÉ SET,2,12/10/2024 9:05,3.5,12954.0,Éire\n"
    ).encode("iso-8859-1")
    df = parse_invoice_csv(files_frame(spark, [("in/x.CSV", text), ("in/y.xlsx", b"")]))
    got = {r.record: r for r in df.collect()}
    assert got[1].Description == 'note: "fragile", side gate' and got[1].CustomerID is None
    assert got[1].InvoiceDate == dt.datetime(2024, 6, 9, 14, 32)
    assert got[2].Description == "CAFÉ SET" and got[2].Country == "Éire" and got[2].CustomerID == 12954.0


def test_csv_ingest_bad_date_fails(spark):
    text = b"InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n1,2,x,1,not a date,1.0,,UK\n"
    with pytest.raises(Exception) as err:
        parse_invoice_csv(files_frame(spark, [("in/x.csv", text)])).collect()
    assert "unparsable InvoiceDate" in str(err.value)


def test_csv_round_trip_keeps_nulls_blanks_and_text(spark):
    # made-up rows for the test: blanks, quotes, a line break, non-ASCII text
    rows = [(1, "a", None), (2, "", 1.5), (3, " ", 2.0), (4, 'he said "hi", ok', None), (5, "two\nlines É", 3.0), (6, None, None), (6, None, None)]
    df = spark.createDataFrame(rows, "id int, s string, d double")
    path = tempfile.mkdtemp() + "/out"
    write_headed_csv(df, path)
    write_headed_csv(df, path)  # overwrite leaves one copy
    back = read_headed_csv(spark, path, df.schema)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_json_document_keeps_nulls_and_missing_gives_no_row(spark):
    df = spark.createDataFrame(
        [("telco", 3, None, (None, 0.5), {"a": None})],
        "domain string, n bigint, rate double, auc struct<lr:double,rf:double>, m map<string,string>",
    )
    path = tempfile.mkdtemp() + "/doc"
    write_json_document(df, path)
    text = spark.read.text(path).first()[0]
    assert '"rate":null' in text and '"lr":null' in text
    back = read_json_document(spark, path, df.schema)
    assert back.collect() == df.collect()
    assert read_json_document(spark, path + "-missing", df.schema).count() == 0


def test_json_document_reads_indented(spark):
    import json
    import os

    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "doc.json"), "w") as f:
        json.dump({"domain": "x", "n": 2, "rate": None}, f, indent=2)
    back = read_json_document(spark, folder, "domain string, n bigint, rate double")
    assert [tuple(r) for r in back.collect()] == [("x", 2, None)]


def test_read_invoice_exports_from_storage(spark):
    import os

    from retainkit.sources.invoice_files import read_invoice_export

    folder = tempfile.mkdtemp(prefix="exports-")
    # exports made up for the test
    text = (
        "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
        '1,A,"CAFÉ, ""large""",2,1/26/2024 16:51,1.5,12954.0,Éire\n'
        "2,B,,1,1/27/2024 9:05,2.0,,UK\n"
    ).encode("iso-8859-1")
    with open(os.path.join(folder, "a.CSV"), "wb") as f:
        f.write(text)
    with open(os.path.join(folder, "b.xlsx"), "wb") as f:
        f.write(workbook([[3.0, "C", "MUG", 4.0, 45271.5, 1.25, 17850.0, "UK"]]))
    csv_rows = {r.InvoiceNo: r for r in read_invoice_export(spark, os.path.join(folder, "a.CSV")).collect()}
    assert csv_rows["1"].Description == 'CAFÉ, "large"' and csv_rows["1"].Country == "Éire"
    assert csv_rows["2"].Description is None and csv_rows["2"].CustomerID is None
    assert csv_rows["1"].InvoiceDate == dt.datetime(2024, 1, 26, 16, 51)
    both = read_invoice_export(spark, folder).collect()
    assert sorted(r.InvoiceNo for r in both) == ["1", "2", "3"]


def test_run_document_round_trip_keeps_microseconds(spark):
    import json
    import os

    from retainkit.plans.reports import RUN_DOCUMENT_SCHEMA

    row = (
        dt.datetime(2027, 1, 10, 12, 0, 0, 123456, tzinfo=dt.timezone.utc),
        {"telco": '{"n":1}', "media": None},
        {"telco": None, "media": "skipped (no CSV path provided)"},
        None,
        "failed for the test",
        "[]",
    )
    doc = spark.createDataFrame([row], RUN_DOCUMENT_SCHEMA)
    path = tempfile.mkdtemp() + "/doc"
    write_json_document(doc, path)
    assert read_json_document(spark, path, RUN_DOCUMENT_SCHEMA).collect() == doc.collect()
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "doc.json"), "w") as f:
        json.dump({"generated_at": "2027-01-10T12:00:00Z", "domains": {}, "domain_errors": {}}, f, indent=2)
    assert read_json_document(spark, folder, RUN_DOCUMENT_SCHEMA).first().generated_at == dt.datetime(2027, 1, 10, 12, 0)


def test_last_run_document_is_the_latest_of_its_folder(spark, tmp_path):
    from retainkit.plans.reports import RUN_DOCUMENT_SCHEMA, last_run_document, publish_run_document
    from retainkit.session import OUTPUT_DIR_CONF

    spark.conf.set(OUTPUT_DIR_CONF, str(tmp_path))
    try:
        assert last_run_document(spark, "shop").count() == 0
        for day, folder in ((1, "shop"), (2, "shop"), (3, "other")):
            at = dt.datetime(2024, 1, day)
            doc = spark.createDataFrame([(at, {"telco": None}, {"telco": "failed"}, None, None, "[]")], RUN_DOCUMENT_SCHEMA)
            publish_run_document(doc, folder, f"{tmp_path}/run-{day}")
        found = last_run_document(spark, "shop").collect()
        assert [(r.generated_at.day, r.domains, r.domain_errors) for r in found] == [(2, {"telco": None}, {"telco": "failed"})]
    finally:
        spark.conf.unset(OUTPUT_DIR_CONF)

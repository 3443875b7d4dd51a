"""Invoice exports as they land in storage: CSV (ISO-8859-1) and xlsx workbooks.

Input is a binary-file listing (``path``, ``content``, ...) such as
``spark.read.format("binaryFile")`` produces.  Each file is parsed whole inside
one task (``mapInPandas``); files are spread over tasks by path, so many files
parse in parallel.  Parsing yields text; typing (dates, numbers) then happens
in Spark expressions, and a date that does not parse fails the job.
"""

from __future__ import annotations

import csv
import io
import math
import zipfile
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INVOICE_HEADER = ("InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country")
# Day zero of spreadsheet date serials.
SERIAL_EPOCH = "1899-12-30 00:00:00"

_CSV_TEXT_SCHEMA = (
    "path string, record int, InvoiceNo string, StockCode string, Description string, Quantity string, "
    "InvoiceDate string, UnitPrice string, CustomerID string, Country string"
)
_XLSX_RAW_SCHEMA = (
    "path string, sheet_row int, InvoiceNo string, StockCode string, Description string, Quantity double, "
    "date_seconds bigint, UnitPrice double, CustomerID double, Country string"
)

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def is_csv_path(path: F.Column) -> F.Column:
    return F.lower(path).endswith(".csv")


def is_xlsx_path(path: F.Column) -> F.Column:
    return F.lower(path).endswith(".xlsx")


def _ship(df: DataFrame) -> None:
    import retainkit
    from retainkit.session import ship_package

    ship_package(df.sparkSession, retainkit)


# ---------------------------------------------------------------- CSV


def export_date(column: str) -> Column:
    """A "month/day/year hour:minute" text as zone-less time; null where it is none.

    Built from its parts, so the session's time zone and its clock changes play no role.
    """
    part = lambda i: F.regexp_extract(column, r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$", i).try_cast("int")
    return F.try_make_timestamp_ntz(part(3), part(1), part(2), part(4), part(5), F.lit(0))


def _csv_records(path: str, content: bytes):
    text = content.decode("iso-8859-1")
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=",", quotechar='"', doublequote=True)
    header = next(reader, None)
    if header is None:
        return
    index = {name: i for i, name in enumerate(header)}
    missing = [h for h in INVOICE_HEADER if h not in index]
    if missing:
        raise ValueError(f"{path}: header lacks {missing}")
    for number, fields in enumerate(filter(None, reader), start=1):  # blank lines are no records
        row = [path, number]
        for name in INVOICE_HEADER:
            i = index[name]
            row.append(fields[i] if i < len(fields) else None)
        yield row


def _parse_csv_batches(batches):
    cols = ["path", "record", *INVOICE_HEADER]
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = list(_csv_records(path, bytes(content)))
            if rows:
                yield pd.DataFrame(rows, columns=cols)


def parse_invoice_csv(files: DataFrame) -> DataFrame:
    """Typed invoice lines from every '.csv' file (any case), keyed by (path, record)."""
    _ship(files)
    texts = (
        files.filter(is_csv_path(F.col("path")))
        .select("path", "content")
        .repartition("path")
        .mapInPandas(_parse_csv_batches, _CSV_TEXT_SCHEMA)
    )
    date = export_date("InvoiceDate")
    bad_date = F.raise_error(
        F.concat(F.lit("unparsable InvoiceDate '"), F.col("InvoiceDate"), F.lit("' in "), F.col("path"))
    )
    return texts.select(
        "path",
        "record",
        "InvoiceNo",
        "StockCode",
        F.when(F.col("Description") != "", F.col("Description")).alias("Description"),
        F.col("Quantity").cast("int").alias("Quantity"),
        F.when(date.isNull() & F.col("InvoiceDate").isNotNull(), bad_date.cast("timestamp_ntz"))
        .otherwise(date)
        .alias("InvoiceDate"),
        F.col("UnitPrice").cast("double").alias("UnitPrice"),
        F.when(F.col("CustomerID") != "", F.col("CustomerID")).cast("double").alias("CustomerID"),
        "Country",
    )


# ---------------------------------------------------------------- xlsx


def _column_letters(ref: str) -> str:
    return "".join(ch for ch in ref if ch.isalpha())


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out = []
    for _, el in ET.iterparse(z.open("xl/sharedStrings.xml")):
        if el.tag == _MAIN + "si":
            out.append("".join(t.text or "" for t in el.iter(_MAIN + "t")))
            el.clear()
    return out


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    first = wb.find(f"{_MAIN}sheets/{_MAIN}sheet")
    if first is None:
        raise ValueError("workbook has no sheets")
    rid = first.get(_REL + "id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(_PKG_REL + "Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    raise ValueError(f"first sheet relation {rid} not found")


def _cell_value(cell, shared):
    kind = cell.get("t")
    v = cell.find(_MAIN + "v")
    if kind == "s":
        return shared[int(v.text)] if v is not None else None
    if kind == "inlineStr":
        node = cell.find(_MAIN + "is")
        return "".join(t.text or "" for t in node.iter(_MAIN + "t")) if node is not None else None
    if kind in ("str", "e"):
        return v.text if v is not None else None
    if kind == "b":
        return bool(int(v.text)) if v is not None else None
    if v is None or v.text is None:
        return None
    return float(v.text)


def _sheet_rows(content: bytes):
    """(sheet row number, {header name: value}) for every row after the header."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = _shared_strings(z)
    header: dict[str, str] | None = None
    for _, el in ET.iterparse(z.open(_first_sheet_path(z))):
        if el.tag != _MAIN + "row":
            continue
        cells = {}
        for c in el.iter(_MAIN + "c"):
            cells[_column_letters(c.get("r", ""))] = _cell_value(c, shared)
        number = int(el.get("r"))
        el.clear()
        if header is None:
            header = {col: str(name) for col, name in cells.items() if name is not None}
            continue
        yield number, {header[col]: value for col, value in cells.items() if col in header}


def _as_text(value):
    if value is None:
        return None
    if isinstance(value, float):
        return str(int(value)) if value.is_integer() else repr(value)
    return str(value)


def _as_number(value):
    if value is None or value == "":
        return None
    return float(value)


def _serial_seconds(value):
    if value is None or value == "":
        return None
    return int(math.floor(float(value) * 86400.0 + 0.5))


def _parse_xlsx_batches(batches):
    cols = ["path", "sheet_row", *INVOICE_HEADER[:4], "date_seconds", "UnitPrice", "CustomerID", "Country"]
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = []
            for number, rec in _sheet_rows(bytes(content)):
                rows.append(
                    [
                        path,
                        number,
                        _as_text(rec.get("InvoiceNo")),
                        _as_text(rec.get("StockCode")),
                        _as_text(rec.get("Description")) or None,
                        _as_number(rec.get("Quantity")),
                        _serial_seconds(rec.get("InvoiceDate")),
                        _as_number(rec.get("UnitPrice")),
                        _as_number(rec.get("CustomerID")),
                        _as_text(rec.get("Country")),
                    ]
                )
            if rows:
                yield pd.DataFrame(rows, columns=cols)


def parse_invoice_workbooks(files: DataFrame) -> DataFrame:
    """Invoice lines from the first sheet of every '.xlsx' file, keyed by (path, sheet_row)."""
    _ship(files)
    raw = (
        files.filter(is_xlsx_path(F.col("path")))
        .select("path", "content")
        .repartition("path")
        .mapInPandas(_parse_xlsx_batches, _XLSX_RAW_SCHEMA)
    )
    epoch = F.lit(SERIAL_EPOCH).cast("timestamp_ntz")
    return raw.select(
        "path",
        "sheet_row",
        "InvoiceNo",
        "StockCode",
        "Description",
        F.col("Quantity").cast("int").alias("Quantity"),
        F.timestamp_add("SECOND", F.col("date_seconds"), epoch).cast("timestamp_ntz").alias("InvoiceDate"),
        "UnitPrice",
        "CustomerID",
        "Country",
    )


def parse_landed_file(path: str, content: bytes):
    """Rows of one landed file as plain tuples (used by the streaming ingest)."""
    lower = path.lower()
    if lower.endswith(".csv"):
        return "csv", list(_csv_records(path, content))
    if lower.endswith(".xlsx"):
        return "xlsx", [(n, r) for n, r in _sheet_rows(content)]
    return "skip", []


# ---------------------------------------------------------------- files in storage

_CSV_TEXT_FIELDS = ", ".join(f"{c} string" for c in INVOICE_HEADER)


def read_invoice_csv_files(spark, path: str) -> DataFrame:
    """Invoice lines from headed ISO-8859-1 CSV files under ``path`` (Spark's CSV reader).

    Fields are read as text with quotes doubled inside, then typed in Spark; an
    empty Description or CustomerID is null and a date that does not parse
    fails the job.
    """
    raw = (
        spark.read.option("header", "true")
        .option("encoding", "ISO-8859-1")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("pathGlobFilter", "*.[cC][sS][vV]")
        .option("recursiveFileLookup", "true")
        .schema(_CSV_TEXT_FIELDS)
        .csv(path)
    )
    date = export_date("InvoiceDate")
    bad = F.raise_error(F.concat(F.lit("unparsable InvoiceDate '"), F.col("InvoiceDate"), F.lit("'"))).cast("timestamp_ntz")
    return raw.select(
        "InvoiceNo",
        "StockCode",
        F.when(F.col("Description") != "", F.col("Description")).alias("Description"),
        F.col("Quantity").cast("int").alias("Quantity"),
        F.when(date.isNull() & F.col("InvoiceDate").isNotNull(), bad).otherwise(date).alias("InvoiceDate"),
        F.col("UnitPrice").cast("double").alias("UnitPrice"),
        F.when(F.col("CustomerID") != "", F.col("CustomerID")).cast("double").alias("CustomerID"),
        "Country",
    )


def read_invoice_workbook_files(spark, path: str) -> DataFrame:
    """Invoice lines from the first sheet of every '.xlsx' file under ``path``."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.[xX][lL][sS][xX]")
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    return parse_invoice_workbooks(files).drop("path", "sheet_row")


def read_invoice_export(spark, path: str) -> DataFrame:
    """One export file or folder: '.csv' in any case reads as ISO-8859-1 CSV, anything else as xlsx."""
    if path.lower().endswith(".csv"):
        return read_invoice_csv_files(spark, path)
    if path.lower().endswith(".xlsx"):
        return read_invoice_workbook_files(spark, path)
    return read_invoice_csv_files(spark, path).unionByName(read_invoice_workbook_files(spark, path))

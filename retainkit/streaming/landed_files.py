"""Invoice export files picked up as they land, each file exactly once.

A ``binaryFile`` stream lists new files (oldest modification time first); the
stream checkpoint remembers finished files across restarts.  Each micro-batch
parses its files in parallel (one task per file at most), appends the lines
under a folder keyed by batch id (``overwrite`` keeps a replay idempotent) and
records files that fail to parse, with their error, instead of stopping.
"""

from __future__ import annotations

import re
import traceback

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retainkit.sources.invoice_files import SERIAL_EPOCH, export_date, parse_landed_file, _as_text, _serial_seconds

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
LANDED_LINE_SCHEMA = (
    "path string, row_number int, InvoiceNo string, StockCode string, Description string, Quantity string, "
    "InvoiceDate string, date_seconds bigint, UnitPrice string, CustomerID string, Country string, kind string, error string"
)
_COLS = [f.split(" ")[0] for f in LANDED_LINE_SCHEMA.split(", ")]


def _rows_of(path: str, content: bytes):
    kind, records = parse_landed_file(path, content)
    if kind == "csv":
        for r in records:
            _, number, inv, stock, desc, qty, date, price, cust, country = r
            yield [path, number, inv, stock, desc or None, qty, date, None, price, cust or None, country, "csv", None]
    elif kind == "xlsx":
        for number, rec in records:
            yield [
                path, number, _as_text(rec.get("InvoiceNo")), _as_text(rec.get("StockCode")),
                _as_text(rec.get("Description")) or None, _as_text(rec.get("Quantity")), None,
                _serial_seconds(rec.get("InvoiceDate")), _as_text(rec.get("UnitPrice")),
                _as_text(rec.get("CustomerID")), _as_text(rec.get("Country")), "xlsx", None,
            ]


_NUMBERS = {_COLS.index("Quantity"): r"-?\d+(\.0*)?", _COLS.index("UnitPrice"): r"-?\d*\.?\d+([eE]-?\d+)?", _COLS.index("CustomerID"): r"\d+(\.0*)?"}


def _check_numbers(rows: list[list]) -> None:
    """Refuse a file with a value that its column's type would drop or change."""
    for row in rows:
        for i, pattern in _NUMBERS.items():
            if row[i] and not re.fullmatch(pattern, row[i].strip()):
                raise ValueError(f"record {row[1]}: {_COLS[i]} is {row[i]!r}")


def _parse_batches(batches):
    for pdf in batches:
        for path, content in zip(pdf["rel_path"], pdf["content"]):
            try:
                rows = list(_rows_of(path, bytes(content)))
                _check_numbers(rows)
                if rows:
                    yield pd.DataFrame(rows, columns=_COLS)
            except Exception as exc:  # one bad file is recorded, not fatal
                detail = f"{type(exc).__name__}: {exc}"
                yield pd.DataFrame([[path] + [None] * 10 + ["error", detail + "\n" + traceback.format_exc(limit=2)]], columns=_COLS)


def _typed(parsed: DataFrame) -> DataFrame:
    csv_date = export_date("InvoiceDate")
    xlsx_date = F.timestamp_add("SECOND", F.col("date_seconds"), F.lit(SERIAL_EPOCH).cast("timestamp_ntz"))
    return parsed.select(
        "path",
        "row_number",
        "InvoiceNo",
        "StockCode",
        "Description",
        F.col("Quantity").try_cast("double").cast("int").alias("Quantity"),
        F.when(F.col("kind") == "csv", csv_date).otherwise(xlsx_date).cast("timestamp_ntz").alias("InvoiceDate"),
        F.col("UnitPrice").try_cast("double").alias("UnitPrice"),
        F.col("CustomerID").try_cast("double").alias("CustomerID"),
        "Country",
        "kind",
    )


def ingest_batch(files: DataFrame, batch_id: int, landing_root: str, output_dir: str, errors_dir: str) -> None:
    rel = F.regexp_replace(F.col("path"), "^" + _regex_quote(landing_root.rstrip("/")) + "/", "")
    parsed = (
        files.select(rel.alias("rel_path"), "content")
        .repartition("rel_path")
        .mapInPandas(_parse_batches, LANDED_LINE_SCHEMA)
        .persist()
    )
    try:
        good = parsed.filter(F.col("kind") != "error")
        typed = _typed(good)
        # a date or number that does not parse makes its file an error, not a silent null
        bad_rows = typed.filter(
            F.col("InvoiceDate").isNull() | F.col("Quantity").isNull() | F.col("UnitPrice").isNull()
        ).select("path").distinct()
        errors = parsed.filter(F.col("kind") == "error").select("path", "error").unionByName(
            bad_rows.select("path", F.lit("unparsable date or number").alias("error"))
        )
        typed.join(bad_rows, "path", "left_anti").drop("kind").write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")
        errors.write.mode("overwrite").parquet(f"{errors_dir}/batch_id={batch_id}")
    finally:
        parsed.unpersist()


def _regex_quote(text: str) -> str:
    import re

    return re.escape(text)


def qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hpath).toString())


def start_landed_file_ingest(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    errors_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Ingest every '.xlsx' and '.csv' (any case) file that lands below ``landing_dir``."""
    import retainkit
    from retainkit.session import ship_package

    ship_package(spark, retainkit)
    root = qualified(spark, landing_dir)
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(landing_dir)
    )
    wanted = files.filter(F.lower("path").endswith(".csv") | F.lower("path").endswith(".xlsx"))
    writer = wanted.writeStream.foreachBatch(
        lambda df, batch_id: ingest_batch(df, batch_id, root, output_dir, errors_dir)
    ).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landed_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(output_dir).drop("batch_id")


def landed_errors(spark: SparkSession, errors_dir: str) -> DataFrame:
    return spark.read.parquet(errors_dir).drop("batch_id")

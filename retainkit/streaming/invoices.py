"""Invoice lines as a stream: an exactly-once clean sink and a maintained RFM table.

Both jobs read parquet files of invoice lines as they land and checkpoint
their progress, so a stop at any point resumes without loss or double counts.

The RFM job adds up what each micro-batch brings: per customer and country the
lines, the spend, the first and last purchase, and how many invoices and
products are new to the customer.  What is new, the stream's own state knows: it
holds every (customer, invoice) and (customer, product) pair seen so far, spread
by pair.  So a batch costs what its lines cost, however long the history is.

The figures of a batch are one piece of the table.  Whenever ten pieces of a
size are complete they are merged into one of the next size, so a reader adds up
few pieces.  Recency, tenure and the label depend on the snapshot (latest
purchase of anyone plus a day), so they are derived when the table is read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retainkit.operators.invoices import clean_invoice_lines
from retainkit.operators.rfm import CHURN_DAYS, MONEY, RFM_COLUMNS, label_rollup
from retainkit.session import reliable_checkpoint

INVOICE_LINE_SCHEMA = (
    "InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate timestamp_ntz, "
    "UnitPrice double, CustomerID double, Country string, received_at timestamp_ntz"
)
MERGED_PIECES = 10


def read_line_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1000, schema: str = INVOICE_LINE_SCHEMA) -> DataFrame:
    """Invoice-line parquet files landing under ``source_dir``, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(source_dir)
    )


def start_clean_line_sink(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1000, available_now: bool = True
) -> StreamingQuery:
    """Append clean lines (plus ``received_at``) to a parquet table, exactly once.

    The file sink commits each batch's files in its metadata log, and readers of
    ``output_dir`` see only committed files, so a restart writes no row twice.
    """
    clean = clean_invoice_lines(read_line_stream(spark, source_dir, max_files_per_trigger), keep=("received_at",))
    writer = clean.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output_dir)


def _figures(lines: DataFrame) -> DataFrame:
    """What each clean line of a stream adds to its customer's figures.

    A customer's new invoices and products come as rows of their own, without a country.
    """
    blank = lambda kind: F.lit(None).cast(kind)
    spent = lines.select(
        "CustomerID", "Country", F.lit(1).cast("bigint").alias("lines"), F.col("TotalPrice").cast(MONEY).alias("money"),
        F.col("InvoiceDate").alias("first"), F.col("InvoiceDate").alias("last"), F.lit(0).alias("invoices"), F.lit(0).alias("products"),
    )
    seen = F.array(*(F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in ("InvoiceNo", "StockCode")))
    new = lines.select("CustomerID", F.inline(seen)).filter("value IS NOT NULL").dropDuplicates(["CustomerID", "kind", "value"])
    added = new.select(
        "CustomerID", blank("string").alias("Country"), F.lit(0).cast("bigint").alias("lines"), F.lit(0).cast(MONEY).alias("money"),
        blank("timestamp_ntz").alias("first"), blank("timestamp_ntz").alias("last"),
        F.col("kind").eqNullSafe("InvoiceNo").cast("int").alias("invoices"), F.col("kind").eqNullSafe("StockCode").cast("int").alias("products"),
    )
    return spent.unionByName(added)


def _added_up(figures: DataFrame, *by: str) -> DataFrame:
    totals = {c: F.sum(c).cast("bigint") for c in ("lines", "invoices", "products")}
    totals |= {"money": F.sum("money").cast(MONEY), "first": F.min("first"), "last": F.max("last")}
    return figures.groupBy(*by).agg(*(total.alias(c) for c, total in totals.items()))


def _pieces(start: int, end: int) -> Iterator[tuple[int, int]]:
    """The fewest merged pieces, as (level, first batch), that hold the batches from start to end."""
    while start < end:
        level = 0
        while start % MERGED_PIECES ** (level + 1) == 0 and start + MERGED_PIECES ** (level + 1) <= end:
            level += 1
        yield level, start
        start += MERGED_PIECES**level


def _piece_path(state_dir: str, level: int, start: int) -> str:
    return f"{state_dir}/pieces/level={level}/{start}"


def _write_piece(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Write a batch's figures, and the merged piece that it completes, if any.

    A replayed batch overwrites exactly its own output.  The batch's own piece comes last: readers
    count these, so they never look for a merged piece that isn't there yet.
    """
    figures = _added_up(batch, "CustomerID", "Country").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        end, level = batch_id + 1, 0
        while end % MERGED_PIECES ** (level + 1) == 0:
            level += 1
        if level:
            start = end - MERGED_PIECES**level
            earlier = batch.sparkSession.read.schema(figures.schema).parquet(*(_piece_path(state_dir, *p) for p in _pieces(start, batch_id)))
            merged = _added_up(earlier.unionByName(figures), "CustomerID", "Country")
            merged.write.mode("overwrite").parquet(_piece_path(state_dir, level, start))
        figures.write.mode("overwrite").parquet(_piece_path(state_dir, 0, batch_id))
    finally:
        figures.unpersist()


def start_rfm_stream(
    spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1000, available_now: bool = True
) -> StreamingQuery:
    """Keep the RFM table under ``state_dir`` current as invoice lines land.

    With very many customers and products, give the session the RocksDB state store.
    """
    clean = clean_invoice_lines(read_line_stream(spark, source_dir, max_files_per_trigger))
    writer = (
        _figures(clean).writeStream.foreachBatch(lambda df, batch_id: _write_piece(df, batch_id, state_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _finished_batches(spark: SparkSession, state_dir: str) -> int:
    """Number of batches whose own piece is complete."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{state_dir}/pieces/level=0")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return 0
    done = files.globStatus(folder.suffix("/*/_SUCCESS"))
    return 1 + max((int(f.getPath().getParent().getName()) for f in done), default=-1)


def current_rfm(spark: SparkSession, state_dir: str, churn_days: int = CHURN_DAYS) -> DataFrame:
    """The RFM table over all lines of the finished batches; empty before the first clean line."""
    paths = [_piece_path(state_dir, *p) for p in _pieces(0, _finished_batches(spark, state_dir))]
    schema = f"CustomerID bigint, Country string, lines bigint, invoices bigint, products bigint, money {MONEY}, first timestamp_ntz, last timestamp_ntz"
    figures = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    by_country = reliable_checkpoint(_added_up(figures, "CustomerID", "Country"))
    # most lines first, ties to the smallest country
    country = F.min_by("Country", F.when(F.col("Country").isNotNull(), F.struct(-F.col("lines"), "Country"))).alias("Country")
    named = by_country.groupBy("CustomerID").agg(country)
    rollup = _added_up(by_country, "CustomerID").join(named, "CustomerID").select(
        "CustomerID",
        F.col("last").alias("LastPurchase"),
        F.col("invoices").alias("Frequency"),
        F.col("money").cast("double").alias("Monetary"),
        F.col("first").alias("FirstPurchase"),
        F.col("products").alias("ProductDiversity"),
        "Country",
    )
    latest = by_country.agg(F.max("last")).first()[0]
    return label_rollup(rollup, latest and latest + dt.timedelta(days=1), churn_days).select(*RFM_COLUMNS)

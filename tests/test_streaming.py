import datetime as dt
import tempfile

from pyspark.sql import functions as F

from retainkit.operators.invoices import clean_invoice_lines
from retainkit.operators.rfm import RFM_COLUMNS, rfm_table
from retainkit.streaming.invoices import INVOICE_LINE_SCHEMA, current_rfm, start_clean_line_sink, start_rfm_stream


def batches(spark):
    """Two arrivals of invoice lines, made up for the test."""
    t = dt.datetime
    base = [
        ("1", "P1", None, 2, t(2024, 1, 1, 10), 1.5, 7.0, "UK", t(2024, 1, 1, 10, 5)),
        ("1", "P2", None, 1, t(2024, 1, 1, 10), 2.0, 7.0, "FR", t(2024, 1, 1, 10, 6)),
        ("2", "P1", None, 1, t(2024, 2, 1, 9), 1.5, 8.0, None, t(2024, 2, 1, 9, 1)),
    ]
    later = [
        ("3", "P3", None, 1, t(2024, 3, 1, 9), 4.0, 7.0, "FR", t(2024, 3, 1, 9, 2)),
        ("1", "P1", None, 2, t(2024, 1, 1, 10), 1.5, 7.0, "UK", t(2024, 3, 2, 0, 0)),   # delivered twice, late
        ("C4", "P3", None, -1, t(2024, 3, 1, 9), 4.0, 7.0, "FR", t(2024, 3, 1, 9, 3)),  # cancellation
        ("5", "P4", None, 3, t(2024, 5, 20, 9), 1.0, 9.0, "DE", t(2024, 5, 20, 9, 1)),
    ]
    return [spark.createDataFrame(rows, INVOICE_LINE_SCHEMA) for rows in (base, later)]


def test_rfm_stream_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-rfm-")
    landing, state, ckpt = f"{root}/landing", f"{root}/state", f"{root}/ckpt"
    parts = batches(spark)
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(landing)
        start_rfm_stream(spark, landing, state, ckpt).awaitTermination()
    got = current_rfm(spark, state)
    expected = rfm_table(clean_invoice_lines(parts[0].unionByName(parts[1]))).select(*RFM_COLUMNS)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    row7 = got.filter("CustomerID = 7").first()
    assert (row7.Frequency, row7.Monetary, row7.Country) == (2, 12.0, "FR")


def test_rfm_table_follows_the_stream(spark):
    """Twelve batches, read after each: the first without a clean line, every later one with a new customer."""
    root = tempfile.mkdtemp(prefix="stream-follow-")
    landing, state, ckpt = f"{root}/landing", f"{root}/state", f"{root}/ckpt"
    assert current_rfm(spark, state).count() == 0
    arrived = spark.createDataFrame([], INVOICE_LINE_SCHEMA)
    for day in range(12):
        time = dt.datetime(2024, 1, 1 + day)
        # made-up lines; customer 1 buys again each day, one product always the same
        lines = [(f"{day}", x, None, 1 if day else -1, time, 2.0, float(c), "UK" if day % 3 else "FR", time) for c in (1, day) for x in ("P", f"P{day}")]
        part = spark.createDataFrame(lines, INVOICE_LINE_SCHEMA)
        part.coalesce(1).write.mode("append").parquet(landing)
        start_rfm_stream(spark, landing, state, ckpt).awaitTermination()
        arrived = arrived.unionByName(part)
        got = current_rfm(spark, state).collect()
        assert len(got) == day
        assert all(r.Frequency == r.ProductDiversity - 1 == day for r in got if r.CustomerID == 1)
    expected = rfm_table(clean_invoice_lines(arrived)).select(*RFM_COLUMNS).collect()
    assert sorted(got) == sorted(expected)


def test_clean_sink_exactly_once(spark):
    root = tempfile.mkdtemp(prefix="stream-clean-")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    parts = batches(spark)
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(landing)
        start_clean_line_sink(spark, landing, out, ckpt).awaitTermination()
    # a restart with nothing new writes nothing twice
    start_clean_line_sink(spark, landing, out, ckpt).awaitTermination()
    table = spark.read.parquet(out)
    expected = clean_invoice_lines(parts[0].unionByName(parts[1]), keep=("received_at",))
    assert table.exceptAll(expected).count() == 0 and expected.exceptAll(table).count() == 0
    assert table.filter((F.col("CustomerID") == 7) & (F.col("InvoiceNo") == "1") & (F.col("StockCode") == "P1")).count() == 2

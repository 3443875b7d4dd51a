"""Invoice-line cleaning: which lines count as purchases by a known customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainkit.functions.cleaning import customer_key, is_cancellation


def drop_null_customers(lines: DataFrame, key: str = "CustomerID") -> DataFrame:
    """Drop lines without a customer and turn the customer number into bigint."""
    return lines.filter(F.col(key).isNotNull()).withColumn(key, customer_key(key))


def drop_cancellations(lines: DataFrame, invoice: str = "InvoiceNo") -> DataFrame:
    """Drop invoices whose number starts with upper-case 'C'; null numbers stay."""
    return lines.filter(~is_cancellation(invoice))


def keep_positive_lines(lines: DataFrame, quantity: str = "Quantity", price: str = "UnitPrice") -> DataFrame:
    """Keep lines with quantity > 0 and unit price > 0 (a null drops the line)."""
    return lines.filter((F.col(quantity) > 0) & (F.col(price) > 0))


def clean_invoice_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The purchase lines of known customers, one output row per kept input row.

    Repeated lines all count.  Adjustments ('A...') drop out through their
    negative price.  All three filters reach the parquet scan as pushed filters.
    ``keep`` names extra input columns to carry along (e.g. arrival time).
    """
    kept = keep_positive_lines(drop_cancellations(lines.filter(F.col("CustomerID").isNotNull())))
    return kept.select(
        "InvoiceNo",
        "StockCode",
        F.col("Quantity").cast("int").alias("Quantity"),
        F.col("UnitPrice").cast("double").alias("UnitPrice"),
        F.col("InvoiceDate").cast("timestamp_ntz").alias("InvoiceDate"),
        "Country",
        customer_key("CustomerID").alias("CustomerID"),
        (F.col("Quantity") * F.col("UnitPrice").cast("double")).alias("TotalPrice"),
        *keep,
    )


def lines_per_customer(lines: DataFrame) -> DataFrame:
    """Count of lines per known customer (repeated lines included)."""
    return drop_null_customers(lines).groupBy("CustomerID").agg(F.count(F.lit(1)).alias("lines"))


def kept_lines_by_prefix(lines: DataFrame) -> DataFrame:
    """Lines left after dropping cancellations, counted by first-character class."""
    first = F.substring(F.col("InvoiceNo"), 1, 1)
    prefix = (
        F.when(F.col("InvoiceNo").isNull(), F.lit(None).cast("string"))
        .when(first == "A", F.lit("A"))
        .when(first.rlike("^[0-9]$"), F.lit("digit"))
        .otherwise(F.lit("other"))
    )
    return (
        drop_cancellations(lines)
        .select(prefix.alias("prefix"))
        .groupBy("prefix")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def positive_line_totals(lines: DataFrame) -> DataFrame:
    """One row: lines with positive quantity and price, their units and revenue."""
    return keep_positive_lines(lines).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("Quantity").cast("bigint")).cast("bigint").alias("units"),
        F.sum(F.col("Quantity") * F.col("UnitPrice").cast("double")).alias("revenue"),
    )

"""Returned items traced to the purchases they belong to, and revenue net of refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainkit.operators.rfm import MONEY

PURCHASE = ["InvoiceNo", "StockCode"]


def trace_returns(returns: DataFrame, clean: DataFrame) -> DataFrame:
    """``returns`` without exact repeats, plus the ``CustomerID`` that made the purchase.

    A return belongs to the customer with a clean line of the same invoice and product, of
    several to the smallest number; it is null where no line matches.
    """
    once = returns.distinct()
    buyers = clean.groupBy(*PURCHASE).agg(F.min("CustomerID").alias("CustomerID"))
    # Returns without an invoice number match nothing; they stay out of the join's shuffle.
    known = once.filter(F.col("InvoiceNo").isNotNull()).join(buyers, PURCHASE, "left").select(*once.columns, "CustomerID")
    unknown = once.filter(F.col("InvoiceNo").isNull()).withColumn("CustomerID", F.lit(None).cast("bigint"))
    return known.unionByName(unknown)


def net_revenue(clean: DataFrame, traced: DataFrame) -> DataFrame:
    """Purchases, refunds and their difference per customer with a clean line, to the penny."""
    gross = clean.groupBy("CustomerID").agg(F.sum(F.col("TotalPrice").cast(MONEY)).alias("bought"))
    refunds = (
        traced.filter(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID")
        .agg(F.count(F.lit(1)).alias("returns"), F.sum(F.col("refund").cast(MONEY)).alias("paid_back"))
    )
    back = F.coalesce("paid_back", F.lit(0).cast(MONEY))

    def pounds(amount):
        return F.round(amount, 2).cast("double")

    return gross.join(refunds, "CustomerID", "left").select(
        "CustomerID",
        pounds(F.col("bought")).alias("gross"),
        F.coalesce("returns", F.lit(0)).cast("bigint").alias("return_count"),
        pounds(back).alias("refunded"),
        pounds(F.col("bought") - back).alias("net"),
    )

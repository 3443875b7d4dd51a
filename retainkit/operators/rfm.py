"""Recency / frequency / monetary roll-up of clean invoice lines.

Every stage is a keyed aggregate with map-side partial aggregation.  The first
level is keyed by (customer, invoice), (customer, product) or (customer,
country), so a customer holding a large share of all lines is spread over many
tasks; the second level and the joins between its results see one row per
customer.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHURN_DAYS = 90

RFM_COLUMNS = (
    "CustomerID",
    "Recency",
    "Frequency",
    "Monetary",
    "FirstPurchase",
    "ProductDiversity",
    "Country",
    "TenureDays",
    "AvgOrderValue",
    "Churn",
)


# Line totals carry at most a few decimals; summing them as decimals gives the
# exact total whatever the order of the partial sums, so results do not depend
# on partitioning.
MONEY = "decimal(28,12)"


def exact_money_sum(column: str):
    return F.sum(F.col(column).cast(MONEY)).cast("double")


def customer_rollup(clean: DataFrame, approximate: bool = False, rsd: float = 0.019) -> DataFrame:
    """Per customer: last and first purchase, invoices, spend, products, modal country.

    Exact counts aggregate in two levels: lines -> (customer, invoice) and
    distinct (customer, product) pairs, each shuffled on the pair, so a customer
    holding a large share of all lines is spread over many tasks; the second
    level and the joins see one row per customer.  With ``approximate`` the two
    distinct counts are HyperLogLog++ sketches (relative standard deviation
    ``rsd``) merged map-side in a single aggregate, floored at 1.  The default
    keeps 99% of the counts within 5%, with a quarter of the memory that 1% takes.
    """
    if approximate:
        base = clean.groupBy("CustomerID").agg(
            F.max("InvoiceDate").alias("LastPurchase"),
            F.greatest(F.approx_count_distinct("InvoiceNo", rsd), F.lit(1)).cast("bigint").alias("Frequency"),
            exact_money_sum("TotalPrice").alias("Monetary"),
            F.min("InvoiceDate").alias("FirstPurchase"),
            F.greatest(F.approx_count_distinct("StockCode", rsd), F.lit(1)).cast("bigint").alias("ProductDiversity"),
        )
    else:
        per_invoice = clean.groupBy("CustomerID", "InvoiceNo").agg(
            F.max("InvoiceDate").alias("last"),
            F.min("InvoiceDate").alias("first"),
            F.sum(F.col("TotalPrice").cast(MONEY)).alias("money"),
        )
        invoices = per_invoice.groupBy("CustomerID").agg(
            F.max("last").alias("LastPurchase"),
            # distinct invoice numbers; a null number is not an invoice
            F.count("InvoiceNo").alias("Frequency"),
            F.sum("money").cast("double").alias("Monetary"),
            F.min("first").alias("FirstPurchase"),
        )
        products = (
            clean.select("CustomerID", "StockCode")
            .distinct()
            .groupBy("CustomerID")
            .agg(F.count("StockCode").alias("ProductDiversity"))
        )
        base = invoices.join(products, "CustomerID")
    return base.join(modal_country(clean), "CustomerID", "left").select(
        "CustomerID", "LastPurchase", "Frequency", "Monetary", "FirstPurchase", "ProductDiversity", "Country"
    )


def snapshot_of(rollup: DataFrame) -> _dt.datetime | None:
    """Latest clean purchase time plus exactly 24 hours; None without purchases."""
    latest = rollup.agg(F.max("LastPurchase")).first()[0]
    return latest and latest + _dt.timedelta(days=1)


def snapshot_frame(clean: DataFrame) -> DataFrame:
    """One row with ``snapshot`` = latest clean InvoiceDate + 1 day (zone-less)."""
    return clean.agg(
        (F.max("InvoiceDate") + F.expr("INTERVAL 1 DAY")).cast("timestamp_ntz").alias("snapshot")
    )


def whole_days(start, end):
    """Elapsed 24-hour periods from ``start`` to ``end``, floored."""
    return F.timestamp_diff("DAY", start, end)


def label_rollup(rollup: DataFrame, snapshot: _dt.datetime | None, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Recency, tenure, order value and the inactivity label against ``snapshot``."""
    # as text: a datetime literal would pass through the session time zone
    snap = F.lit(snapshot and str(snapshot)).cast("timestamp_ntz")
    recency = whole_days(F.col("LastPurchase"), snap).cast("int")
    return rollup.select(
        "CustomerID",
        recency.alias("Recency"),
        F.col("Frequency").cast("bigint").alias("Frequency"),
        F.col("Monetary").cast("double").alias("Monetary"),
        "FirstPurchase",
        F.col("ProductDiversity").cast("bigint").alias("ProductDiversity"),
        "Country",
        F.greatest(whole_days(F.col("FirstPurchase"), snap), F.lit(1)).cast("int").alias("TenureDays"),
        F.try_divide(F.col("Monetary"), F.col("Frequency")).cast("double").alias("AvgOrderValue"),
        (recency > F.lit(churn_days)).cast("int").alias("Churn"),
    )


def rfm_table(clean: DataFrame, churn_days: int = CHURN_DAYS, approximate: bool = False) -> DataFrame:
    """The customer RFM table with its inactivity label.

    The roll-up is checkpointed (it is far smaller than the lines and is read
    twice: once for the snapshot scalar and once for the labelled table).
    """
    from retainkit.session import reliable_checkpoint

    rollup = reliable_checkpoint(customer_rollup(clean, approximate=approximate))
    return label_rollup(rollup, snapshot_of(rollup), churn_days)


def modal_country(clean: DataFrame) -> DataFrame:
    """Each customer's most common country (ties to the smallest, nulls ignored).

    Counts per (customer, country) first, then keeps per customer the country
    with the most lines; only customers with a non-null country get a row.
    """
    counts = clean.filter(F.col("Country").isNotNull()).groupBy("CustomerID", "Country").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("CustomerID").agg(
        F.min_by("Country", F.struct((-F.col("n")).alias("k"), F.col("Country"))).alias("Country")
    )

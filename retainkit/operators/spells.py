"""Active spells of shop customers, parted by long gaps without a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainkit.operators.rfm import CHURN_DAYS, MONEY, whole_days
from retainkit.session import reliable_checkpoint


def purchase_spells(clean: DataFrame, gap_days: int = CHURN_DAYS) -> DataFrame:
    """One row per customer and spell, numbered from 1 by time.

    A spell ends where the next line comes more than ``gap_days`` whole days later.  The last
    spell has lapsed if it ended more than ``gap_days`` before the latest purchase of all plus
    one day.  Lines shrink to one row per customer and day before they are put in order, so the
    ordered rows of a customer are bounded by the calendar, not by its number of lines.
    """
    invoices = reliable_checkpoint(
        clean.groupBy("CustomerID", F.to_date("InvoiceDate").alias("day"), "InvoiceNo").agg(
            F.min("InvoiceDate").alias("first"),
            F.max("InvoiceDate").alias("last"),
            F.sum(F.col("TotalPrice").cast(MONEY)).alias("money"),
        )
    )
    snapshot = invoices.agg((F.max("last") + F.expr("INTERVAL 1 DAY")).alias("snapshot"))
    in_order = Window.partitionBy("CustomerID").orderBy("day")
    days = (
        invoices.groupBy("CustomerID", "day")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("money").alias("money"))
        .withColumn("away", whole_days(F.lag("last").over(in_order), F.col("first")))
        .withColumn("spell", (1 + F.count_if(F.col("away") > gap_days).over(in_order)).cast("int"))
    )
    counts = (
        invoices.join(days.select("CustomerID", "day", "spell"), ["CustomerID", "day"])
        .select("CustomerID", "spell", "InvoiceNo")
        .distinct()
        .groupBy("CustomerID", "spell")
        .agg(F.count("InvoiceNo").alias("invoices"))
    )
    spells = days.groupBy("CustomerID", "spell").agg(
        F.min("first").alias("started"),
        F.max("last").alias("ended"),
        F.sum("money").cast("double").alias("spend"),
        F.min_by("away", "day").cast("int").alias("days_away"),
    )
    last = F.max("spell").over(Window.partitionBy("CustomerID"))
    status = (
        F.when(F.col("spell") < last, "returned")
        .when(whole_days(F.col("ended"), F.col("snapshot")) > gap_days, "lapsed")
        .otherwise("active")
    )
    return (
        spells.join(counts, ["CustomerID", "spell"])
        .crossJoin(F.broadcast(snapshot))  # one row
        .select("CustomerID", "spell", "started", "ended", "invoices", "spend", "days_away", status.alias("status"))
    )

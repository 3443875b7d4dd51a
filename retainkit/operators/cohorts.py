"""Shop customers by month of first purchase: who comes back, and what they spend over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainkit.operators.rfm import MONEY
from retainkit.session import reliable_checkpoint


def purchase_cohorts(clean: DataFrame) -> DataFrame:
    """One row per cohort and calendar month, up to the month of the latest clean line.

    A customer belongs to the month of its first line.  ``retained`` is the share of the cohort
    that buys in the month, ``value_to_date`` its spend per customer up to the month's end.
    Months without a purchase have a row too.  Lines shrink to one row per customer and month
    first, so a customer with very many lines costs no more than its months.
    """
    months = clean.groupBy("CustomerID", F.trunc("InvoiceDate", "month").alias("month")).agg(F.sum(F.col("TotalPrice").cast(MONEY)).alias("money"))
    joined = months.withColumn("cohort", F.min("month").over(Window.partitionBy("CustomerID")))
    cells = reliable_checkpoint(joined.groupBy("cohort", "month").agg(F.count("*").alias("active"), F.sum("money").alias("money")))
    sizes = cells.filter("month = cohort").select("cohort", F.col("active").alias("customers"))
    latest = cells.agg(F.max("month").alias("latest"))
    grid = sizes.crossJoin(latest).select("cohort", "customers", F.explode(F.expr("sequence(cohort, latest, INTERVAL 1 MONTH)")).alias("month"))
    so_far = Window.partitionBy("cohort").orderBy("month")
    active = F.coalesce("active", F.lit(0))
    return grid.join(cells, ["cohort", "month"], "left").select(
        "cohort",
        "month",
        "customers",
        active.alias("active"),
        (active / F.col("customers")).alias("retained"),
        F.coalesce(F.col("money").cast("double"), F.lit(0.0)).alias("spend"),
        (F.sum("money").over(so_far).cast("double") / F.col("customers")).alias("value_to_date"),
    )

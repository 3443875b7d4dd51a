"""Most frequent categories and folding of rare ones.

The kept-level table has at most ``k`` rows, so broadcasting it is bounded by
construction whatever the size of the customer table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OTHER = "Other"


def top_categories(df: DataFrame, column: str, k: int, count_name: str = "customers") -> DataFrame:
    """The k most frequent non-null values with ``position`` 1..k.

    Order: count descending, then value in code-point order.  Counting is a
    keyed aggregate; only the (small) per-value counts are sorted.
    """
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    top = counts.orderBy(F.desc(count_name), F.asc(column)).limit(k)
    return top.select(
        F.row_number().over(_order_window(count_name, column)).cast("int").alias("position"),
        column,
        count_name,
    )


def _order_window(count_name: str, column: str):
    from pyspark.sql import Window

    # ``top`` holds at most k rows, so this window never sees more than k rows
    return Window.orderBy(F.desc(count_name), F.asc(column))


def collapse_rare(df: DataFrame, column: str, k: int, other: str = OTHER) -> DataFrame:
    """Keep the k most frequent values of ``column``; all others and null become ``other``."""
    kept = top_categories(df, column, k).select(F.col(column).alias("_kept"))
    joined = df.join(F.broadcast(kept), df[column] == kept["_kept"], "left")
    return joined.withColumn(column, F.coalesce(F.col("_kept"), F.lit(other))).drop("_kept")


def rate_in_top_categories(
    df: DataFrame, column: str, label: str, k: int, count_name: str = "customers", rate_name: str = "churn_rate"
) -> DataFrame:
    """Mean of ``label`` within the k largest categories, highest rate first."""
    kept = top_categories(df, column, k).select(column)
    return (
        df.join(F.broadcast(kept), column, "left_semi")
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name), F.avg(F.col(label).cast("double")).alias(rate_name))
        .orderBy(F.desc(rate_name), F.asc(column))
    )

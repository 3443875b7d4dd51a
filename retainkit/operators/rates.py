"""Headline rates: size and mean of a 0/1 flag, overall or per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overall_rate(df: DataFrame, flag: str, domain: str, rate_name: str) -> DataFrame:
    """One row (domain, rate_name, n, rate)."""
    return df.agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(flag).cast("double")).alias("rate")
    ).select(F.lit(domain).alias("domain"), F.lit(rate_name).alias("rate_name"), "n", "rate")


def rate_by_group(df: DataFrame, group: str, flag: str, count_name: str, rate_name: str) -> DataFrame:
    """Per non-null group value: row count and mean of ``flag``."""
    return (
        df.filter(F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias(count_name), F.avg(F.col(flag).cast("double")).alias(rate_name))
    )

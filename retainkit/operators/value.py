"""Lifetime value, value and risk tiers, actions and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainkit.functions.value import (
    ACTION_CODES,
    clv_tier,
    lifetime_value,
    recommended_action,
    risk_tier,
)
from retainkit.operators.ranking import Ranked, exact_median, global_rank


def with_clv(df: DataFrame, monthly_value, score: str = "ChurnProb", out: str = "CLV", horizon: int = 24) -> DataFrame:
    """Add ``out`` = monthly value x expected remaining months."""
    return df.withColumn(out, lifetime_value(monthly_value, score, horizon))


def clv_ranking(df: DataFrame, key: str, clv: str = "CLV", rank_col: str = "clv_rank") -> Ranked:
    """Ascending rank of customers with a non-null CLV by (CLV, key)."""
    return global_rank(df.filter(F.col(clv).isNotNull()), [clv, key], rank_col=rank_col)


def priority_matrix(
    df: DataFrame,
    key: str,
    score: str = "ChurnProb",
    clv: str = "CLV",
    include_lowest: bool = False,
    keep_rank: bool = False,
) -> tuple[DataFrame, Ranked]:
    """Add ``CLVTier``, ``RiskTier`` and ``RecommendedAction`` to every row.

    Rows whose CLV is null are not ranked; they get no value tier and MONITOR.
    Returns the scored frame and the CLV ranking it was cut from (for medians).
    """
    ranked = clv_ranking(df, key, clv)
    tiered = ranked.frame.withColumn("CLVTier", clv_tier("clv_rank", ranked.n))
    missing = (
        df.filter(F.col(clv).isNull())
        .withColumn("clv_rank", F.lit(None).cast("bigint"))
        .withColumn("CLVTier", F.lit(None).cast("string"))
    )
    out = tiered.unionByName(missing)
    out = out.withColumn("RiskTier", risk_tier(score, include_lowest)).withColumn(
        "RecommendedAction", recommended_action("CLVTier", "RiskTier")
    )
    if not keep_rank:
        out = out.drop("clv_rank")
    return out, ranked


def action_counts(scored: DataFrame, action: str = "RecommendedAction") -> DataFrame:
    """Customers per action that occurs, largest first."""
    return (
        scored.groupBy(action)
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.desc("customers"), F.asc(action))
    )


def action_cohort(scored: DataFrame, code: str, action: str = "RecommendedAction") -> DataFrame:
    """Customers whose action starts with ``code`` (case-sensitive)."""
    return scored.filter(F.col(action).startswith(code))


def action_cohorts(scored: DataFrame, key: str, columns: list[str], codes=ACTION_CODES) -> DataFrame:
    """Rows (code, key, columns...) for every code's cohort."""
    parts = [action_cohort(scored, c).select(F.lit(c).alias("code"), key, *columns) for c in codes]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clv_summary(ranked: Ranked, clv: str = "CLV") -> DataFrame:
    """One row: mean, exact median and total of the ranked (non-null) CLV values."""
    stats = ranked.frame.agg(F.avg(clv).cast("double").alias("mean"), F.sum(clv).cast("double").alias("total"))
    return stats.crossJoin(exact_median(ranked, clv)).select("mean", "median", "total")


def tier_bounds(tiered: DataFrame, clv: str = "CLV", tier: str = "CLVTier") -> DataFrame:
    """Per value tier: customers and the lowest and highest CLV."""
    return (
        tiered.filter(F.col(tier).isNotNull())
        .groupBy(tier)
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.min(clv).cast("double").alias("min_clv"),
            F.max(clv).cast("double").alias("max_clv"),
        )
    )


def approx_quantiles(df: DataFrame, value: str, qs: list[float], rank_error: float = 0.001) -> DataFrame:
    """Rows (q, value, mean, total): sketch quantiles with rank error below ``rank_error`` x n.

    ``percentile_approx`` merges bounded-size summaries map-side in one pass, so
    no sort or single task sees all values; its rank error is n / accuracy.
    Mean and total are exact.
    """
    accuracy = int(max(1.0, 4.0 / rank_error))
    row = df.filter(F.col(value).isNotNull()).agg(
        F.percentile_approx(value, [float(q) for q in qs], accuracy).alias("_qv"),
        F.avg(value).cast("double").alias("mean"),
        F.sum(value).cast("double").alias("total"),
    )
    return row.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_qv").alias("value"))),
        "mean",
        "total",
    ).select(F.col("q").cast("double"), F.col("value").cast("double"), "mean", "total")

"""Comparing uplift targeting with plain response targeting.

Two exact descending rankings (by uplift score and by plain score, ties by
key) are computed once with :func:`global_rank`; every figure below is then a
single conditional aggregate over the ranked rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainkit.operators.ranking import exact_fraction_count, global_rank


def treated_minus_control(treatment: Column, outcome: Column) -> tuple[Column, Column, Column]:
    """(treated rows, control rows, lift) aggregates; lift null when an arm is empty."""
    treated = F.sum((treatment == 1).cast("bigint"))
    control = F.sum((treatment == 0).cast("bigint"))
    lift = F.avg(F.when(treatment == 1, outcome.cast("double"))) - F.avg(F.when(treatment == 0, outcome.cast("double")))
    return F.coalesce(treated, F.lit(0)).cast("bigint"), F.coalesce(control, F.lit(0)).cast("bigint"), lift


def lift_by_group(df: DataFrame, treatment: str, outcome: str, group: str | None = None, all_label: str = "all") -> DataFrame:
    """Rows (grp, treated, control, lift) for all rows and, if given, each non-null group."""
    t, c, lift = treated_minus_control(F.col(treatment), F.col(outcome))
    overall = df.agg(t.alias("treated"), c.alias("control"), lift.alias("lift")).select(
        F.lit(all_label).alias("grp"), "treated", "control", "lift"
    )
    if group is None:
        return overall
    per = (
        df.filter(F.col(group).isNotNull())
        .groupBy(F.col(group).cast("string").alias("grp"))
        .agg(t.alias("treated"), c.alias("control"), lift.alias("lift"))
    )
    return overall.unionByName(per)


@dataclass
class TargetingRanks:
    frame: DataFrame  # rows with ``rank_uplift`` and ``rank_plain`` (descending, ties by key)
    n: int


def rank_both(df: DataFrame, key: str, uplift: str, plain: str) -> TargetingRanks:
    by_uplift = global_rank(df, [uplift, key], descending=[True, False], rank_col="rank_uplift")
    both = global_rank(by_uplift.frame, [plain, key], descending=[True, False], rank_col="rank_plain")
    return TargetingRanks(both.frame, both.n)


def targeting_overlap(ranks: TargetingRanks, top_pct: float = 0.2) -> DataFrame:
    """One row (n_top, overlap, share): top groups by each score and their intersection."""
    k = exact_fraction_count(ranks.n, top_pct)
    both = ((F.col("rank_uplift") <= k) & (F.col("rank_plain") <= k)).cast("bigint")
    return ranks.frame.agg(F.coalesce(F.sum(both), F.lit(0)).alias("overlap")).select(
        F.lit(k).cast("bigint").alias("n_top"),
        F.col("overlap").cast("bigint"),
        (F.col("overlap") / F.lit(k) if k > 0 else F.lit(0.0)).cast("double").alias("share"),
    )


def decile_lift(ranks: TargetingRanks, treatment: str, outcome: str, pct: float = 0.1) -> DataFrame:
    """Rows (tail, rows, lift) for the first and last floor(n x pct) rows by uplift."""
    n = ranks.n
    k = exact_fraction_count(n, pct)
    tail = (
        F.when(F.col("rank_uplift") <= k, F.lit("top"))
        .when(F.col("rank_uplift") > n - k, F.lit("bottom"))
    )
    t, _, lift = treated_minus_control(F.col(treatment), F.col(outcome))
    found = (
        ranks.frame.select(tail.alias("tail"), treatment, outcome)
        .filter(F.col("tail").isNotNull())
        .groupBy("tail")
        .agg(F.count(F.lit(1)).alias("rows"), lift.alias("lift"))
    )
    spark = ranks.frame.sparkSession
    tails = spark.createDataFrame([("top",), ("bottom",)], "tail string")
    return tails.join(found, "tail", "left").select(
        "tail", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"), F.col("lift").cast("double")
    )


def compare_targeting(ranks: TargetingRanks, treatment: str, outcome: str, top_pct: float = 0.2) -> DataFrame:
    """One record: overlap of the top groups and measured lift in both tails."""
    ov = targeting_overlap(ranks, top_pct)
    lifts = decile_lift(ranks, treatment, outcome).groupBy().agg(
        F.max(F.when(F.col("tail") == "top", F.col("lift"))).alias("actual_uplift_top_decile"),
        F.max(F.when(F.col("tail") == "bottom", F.col("lift"))).alias("actual_uplift_bottom_decile"),
    )
    return ov.crossJoin(lifts).select(
        F.lit(float(top_pct)).alias("top_pct_compared"),
        F.col("n_top").alias("n_customers_in_top_group"),
        F.col("overlap").alias("overlap_count"),
        F.col("share").alias("overlap_pct_of_top_group"),
        "actual_uplift_top_decile",
        "actual_uplift_bottom_decile",
    )


def qini_points(ranks: TargetingRanks, treatment: str, outcome: str, bins: int = 10) -> DataFrame:
    """Qini curve by tiles of the uplift ranking: (tile, rows, qini, random) per tile 1..bins.

    Over the first t tiles: qini = treated conversions - control conversions x
    treated rows / control rows (0 when no control rows yet); ``random`` is the
    same figure for untargeted selection of that many rows.  Tiles are exact
    equal-count cuts of the rank, and only ``bins`` rows are accumulated.
    """
    from pyspark.sql import Window

    n = max(1, ranks.n)
    tile = F.ceil(F.col("rank_uplift") * F.lit(bins) / F.lit(n)).cast("int")
    t, y = F.col(treatment), F.col(outcome).cast("double")
    per = ranks.frame.groupBy(tile.alias("tile")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((t == 1).cast("double")).alias("nt"),
        F.sum((t == 0).cast("double")).alias("nc"),
        F.sum(F.when(t == 1, y).otherwise(0.0)).alias("yt"),
        F.sum(F.when(t == 0, y).otherwise(0.0)).alias("yc"),
    )
    # one row per tile: the running sums see at most ``bins`` rows
    w = Window.orderBy("tile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per.select(
        "tile",
        F.sum("rows").over(w).alias("rows"),
        F.sum("nt").over(w).alias("nt"),
        F.sum("nc").over(w).alias("nc"),
        F.sum("yt").over(w).alias("yt"),
        F.sum("yc").over(w).alias("yc"),
    )
    totals = per.agg(
        F.sum("nt").alias("all_nt"),
        F.sum("nc").alias("all_nc"),
        F.sum("yt").alias("all_yt"),
        F.sum("yc").alias("all_yc"),
        F.sum("rows").alias("all_rows"),
    )
    overall = F.col("all_yt") - F.when(
        F.col("all_nc") > 0, F.col("all_yc") * F.col("all_nt") / F.col("all_nc")
    ).otherwise(0.0)
    qini = F.col("yt") - F.when(F.col("nc") > 0, F.col("yc") * F.col("nt") / F.col("nc")).otherwise(0.0)
    return cum.crossJoin(totals).select(
        "tile",
        F.col("rows").cast("bigint").alias("rows"),
        qini.alias("qini"),
        (overall * F.col("rows") / F.col("all_rows")).alias("random"),
    )


def qini_area(points: DataFrame) -> DataFrame:
    """One row (qini_area): mean gap between the Qini curve and random targeting over the tiles."""
    return points.agg(F.avg(F.col("qini") - F.col("random")).alias("qini_area"))

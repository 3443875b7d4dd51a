"""Summary records and findings built from a finished churn or uplift job.

Every summary is a one-row DataFrame of structs, arrays and maps assembled from
small aggregates (segments, actions, drivers), so nothing row-level reaches the
driver.  Rates, AUCs and importances are rounded half-up to 4 places, means
and money to 2, and only here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainkit.functions.value import ACTION_CODES
from retainkit.operators.categories import rate_in_top_categories
from retainkit.operators.models import top_drivers
from retainkit.operators.ranking import exact_median
from retainkit.plans.churn import ChurnResult, profile

SUMMARY_DRIVERS = 8

UPLIFT_DOMAIN = "Cross-cutting: Uplift/Persuadability (email marketing, randomized)"


def churn_summary(result: ChurnResult) -> DataFrame:
    spec = result.spec
    scored = result.scored
    spark: SparkSession = scored.sparkSession
    head = scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_customers"),
        F.round(F.avg(F.col(spec.label).cast("double")), 4).alias("churn_rate"),
    )
    lr, rf = result.auc.get("logistic_regression"), result.auc.get("random_forest")
    auc = F.struct(
        (F.round(F.lit(lr), 4) if lr is not None else F.lit(None).cast("double")).alias("logistic_regression"),
        (F.round(F.lit(rf), 4) if rf is not None else F.lit(None).cast("double")).alias("random_forest"),
    )
    drivers = top_drivers(result.importances, SUMMARY_DRIVERS).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("position", "feature", "importance"))),
            lambda s: F.struct(s["feature"].alias("feature"), F.round(s["importance"], 4).alias("importance")),
        ).alias("top_drivers")
    )
    prof = profile(scored, spec)
    means = F.create_map(*[x for c in spec.cluster_features for x in (F.lit(c), F.round(F.col(c), 2))])
    by_segment = lambda a, b: F.when(a["segment"] < b["segment"], -1).when(a["segment"] > b["segment"], 1).otherwise(0)
    segments = prof.agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("Segment").cast("int").alias("segment"),
                    F.col("customers").cast("bigint").alias("count"),
                    F.round("churn_rate", 4).alias("churn_rate"),
                    means.alias("means"),
                )
            ),
            by_segment,
        ).alias("segments")
    )
    actions = scored.groupBy("RecommendedAction").agg(F.count(F.lit(1)).alias("c")).agg(
        F.map_from_entries(F.collect_list(F.struct("RecommendedAction", F.col("c").cast("bigint")))).alias("priority_matrix")
    )
    clv = clv_summary_of(result).select(
        F.struct(
            F.round("mean", 2).alias("mean"), F.round("median", 2).alias("median"), F.round("total", 2).alias("total")
        ).alias("clv_summary")
    )
    if spec.plan_column and spec.plan_column in scored.columns:
        plans = (
            scored.filter(F.col(spec.plan_column).isNotNull())
            .groupBy(spec.plan_column)
            .agg(F.round(F.avg(F.col(spec.label).cast("double")), 4).alias("r"))
            .agg(F.map_from_entries(F.collect_list(F.struct(spec.plan_column, "r"))).alias("churn_by_plan"))
        )
    else:
        plans = spark.range(1).select(F.lit(None).cast("map<string,double>").alias("churn_by_plan"))
    out = (
        head.crossJoin(drivers)
        .crossJoin(segments)
        .crossJoin(actions)
        .crossJoin(clv)
        .crossJoin(plans)
        .select(
            F.lit(spec.name).alias("domain"),
            "n_customers",
            "churn_rate",
            auc.alias("model_auc"),
            "top_drivers",
            "segments",
            "priority_matrix",
            "clv_summary",
            "churn_by_plan",
            F.lit(spec.churn_definition).cast("string").alias("churn_definition"),
        )
    )
    return out


def clv_summary_of(result: ChurnResult) -> DataFrame:
    ranked = result.clv_ranked
    stats = ranked.frame.agg(F.avg("CLV").cast("double").alias("mean"), F.sum("CLV").cast("double").alias("total"))
    return stats.crossJoin(exact_median(ranked, "CLV", rank_col="clv_rank")).select("mean", "median", "total")


def churn_findings(result: ChurnResult) -> DataFrame:
    """(domain, metric, value) rows: top driver, cohort sizes, retail country rates."""
    spec, scored = result.spec, result.scored
    driver = top_drivers(result.importances, 1).select(
        F.lit("strongest_driver").alias("metric"), F.col("feature").alias("value")
    )
    names = {"PRIORITIZE": "prioritize_count", "REWARD": "reward_count", "DO NOT": "do_not_invest_count"}
    counts = scored.agg(
        *[F.sum(F.col("RecommendedAction").startswith(code).cast("bigint")).alias(names[code]) for code in ACTION_CODES]
    )
    cohort_rows = counts.select(
        F.inline(
            F.array(*[F.struct(F.lit(names[c]).alias("metric"), F.coalesce(F.col(names[c]), F.lit(0)).cast("string").alias("value")) for c in ACTION_CODES])
        )
    )
    out = driver.unionByName(cohort_rows)
    if spec.name == "retail":
        rate = scored.agg(
            F.round(F.avg(F.col(spec.label).cast("double")) * 100, 1).cast("string").alias("value")
        ).select(F.lit("churn_rate_pct").alias("metric"), "value")
        top = rate_in_top_categories(scored, "Country", spec.label, 5).select(
            F.concat(F.lit("top_country_churn_"), F.col("Country")).alias("metric"),
            F.round("churn_rate", 4).cast("string").alias("value"),
        )
        out = out.unionByName(rate).unionByName(top)
    return out.select(F.lit(spec.name).alias("domain"), "metric", "value")


def comparison_from_summaries(summaries: DataFrame) -> DataFrame:
    """Side-by-side figures of every finished domain, from its summary row."""
    return summaries.select(
        "domain",
        "churn_rate",
        F.col("model_auc.logistic_regression").alias("auc_logistic"),
        F.col("model_auc.random_forest").alias("auc_forest"),
        F.get(F.col("top_drivers"), 0)["feature"].alias("top_driver"),
        "n_customers",
        F.col("clv_summary.mean").alias("mean_clv"),
    )


def calibration_table(result: ChurnResult, bins: int = 10) -> DataFrame:
    """Observed churn per bin of the forest probability: (domain, bin, customers, mean_prob, churn_rate).

    Class weights make the forest's probability uncalibrated; this shows by how
    much.  Bins are exact equal-count tiles of one ascending rank by (score,
    key): bin = ceil(rank x bins / n).
    """
    from retainkit.operators.ranking import global_rank

    spec = result.spec
    ranked = global_rank(result.scored.select(spec.key, "ChurnProb", spec.label), ["ChurnProb", spec.key], rank_col="_r")
    n = max(1, ranked.n)
    tile = F.ceil(F.col("_r") * F.lit(bins) / F.lit(n)).cast("int")
    return (
        ranked.frame.groupBy(tile.alias("bin"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg("ChurnProb").alias("mean_prob"),
            F.avg(F.col(spec.label).cast("double")).alias("churn_rate"),
        )
        .select(F.lit(spec.name).alias("domain"), "bin", "customers", "mean_prob", "churn_rate")
    )


def clv_by_segment(result: ChurnResult) -> DataFrame:
    """Lifetime value per segment: (domain, segment, customers, mean_clv, total_clv, share_of_total)."""
    spec = result.spec
    per = result.scored.groupBy("Segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("CLV").alias("mean_clv"),
        F.sum("CLV").alias("total_clv"),
    )
    total = result.scored.agg(F.sum("CLV").alias("_all"))
    return per.crossJoin(total).select(
        F.lit(spec.name).alias("domain"),
        F.col("Segment").alias("segment"),
        "customers",
        "mean_clv",
        "total_clv",
        (F.col("total_clv") / F.col("_all")).alias("share_of_total"),
    )

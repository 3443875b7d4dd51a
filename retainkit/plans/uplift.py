"""Two-model (T-learner) uplift study on a randomized e-mail campaign.

Treatment folds every mailed arm into 1.  A 30% holdout, stratified by
treatment with exact sizes, is scored by P(convert | treated model) -
P(convert | control model), each forest fitted on its own arm's training rows
with class-balancing weights, and by a plain response forest that ignores
treatment.  The two rankings are then compared on the holdout.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainkit.functions.cleaning import treatment_flag
from retainkit.operators.features import FeatureSpec, assemble, fit_feature_spec
from retainkit.operators.forest import Forest, load_forest, save_forest
from retainkit.operators.models import ForestParams, class1_probability, fit_forest, require_both_classes, spread_for_scoring
from retainkit.operators.split import balanced_weights, stratified_holdout
from retainkit.operators.targeting import TargetingRanks, compare_targeting, rank_both
from retainkit.plans.summaries import UPLIFT_DOMAIN
from retainkit.session import table_checkpoint

NUMERIC = ("recency", "history", "mens", "womens", "newbie")
CATEGORICAL = ("channel", "zip_code")
TEST_FRACTION = 0.3
TOP_PCT = 0.2


@dataclass(frozen=True)
class UpliftParams:
    seed: int = 42
    test_fraction: float = TEST_FRACTION
    top_pct: float = TOP_PCT
    forest: ForestParams = field(default_factory=ForestParams)


@dataclass
class UpliftModels:
    feature_spec: FeatureSpec
    treated: Forest | RandomForestClassificationModel
    control: Forest | RandomForestClassificationModel
    plain: Forest | RandomForestClassificationModel


@dataclass
class UpliftResult:
    holdout: DataFrame  # row_id, actual_treatment, actual_conversion, p_treated, p_control, uplift_score, plain_response_score
    ranks: TargetingRanks
    models: UpliftModels
    split_sizes: DataFrame      # stratum, rows, test_rows


def with_treatment(raw: DataFrame) -> DataFrame:
    return raw.withColumn("treatment", treatment_flag("segment"))


def score_with(models: UpliftModels, df: DataFrame) -> DataFrame:
    """Add p_treated, p_control, uplift_score and plain_response_score (no shuffle)."""
    vec = assemble(df, models.feature_spec)
    out = class1_probability(models.treated, vec, "p_treated")
    out = class1_probability(models.control, out, "p_control")
    out = class1_probability(models.plain, out, "plain_response_score")
    return out.drop("features").withColumn("uplift_score", F.col("p_treated") - F.col("p_control"))


def run_uplift(raw: DataFrame, params: UpliftParams = UpliftParams()) -> UpliftResult:
    df = with_treatment(raw)
    fspec = fit_feature_spec(df, list(NUMERIC), list(CATEGORICAL))
    split, sizes = stratified_holdout(df, "row_id", "treatment", params.test_fraction, params.seed)
    # feature vectors take more disk than their columns do, and less time to build than to read
    rows = table_checkpoint(spread_for_scoring(split.select("row_id", "treatment", "conversion", "is_test", *CATEGORICAL, *NUMERIC)))
    train = assemble(rows.filter(~F.col("is_test")), fspec)
    treated_train = train.filter(F.col("treatment") == 1)
    control_train = train.filter(F.col("treatment") == 0)
    require_both_classes(treated_train, "conversion", "treated arm")
    require_both_classes(control_train, "conversion", "control arm")

    def fit(rows):
        return fit_forest(balanced_weights(rows, "conversion"), "conversion", params.forest)

    # three independent fits over the same table: run them as concurrent jobs
    with ThreadPoolExecutor(max_workers=3) as pool:
        jobs = [pool.submit(fit, rows) for rows in (treated_train, control_train, train)]
        treated_model, control_model, plain_model = [j.result() for j in jobs]
    models = UpliftModels(fspec, treated_model, control_model, plain_model)
    scored = score_with(models, rows.filter("is_test")).select(
        "row_id",
        F.col("treatment").cast("int").alias("actual_treatment"),
        F.col("conversion").cast("int").alias("actual_conversion"),
        "p_treated",
        "p_control",
        "uplift_score",
        "plain_response_score",
    )
    scored = table_checkpoint(scored)
    ranks = rank_both(scored, "row_id", "uplift_score", "plain_response_score")
    return UpliftResult(scored, ranks, models, sizes)


def uplift_summary(result: UpliftResult, top_pct: float = TOP_PCT) -> DataFrame:
    """One row: rows scored, holdout conversion rate (4 places) and the targeting record."""
    comp = compare_targeting(result.ranks, "actual_treatment", "actual_conversion", top_pct)
    head = result.holdout.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_customers_scored"),
        F.round(F.avg(F.col("actual_conversion").cast("double")), 4).alias("overall_conversion_rate"),
    )
    return head.crossJoin(comp.select(F.struct(*comp.columns).alias("targeting_overlap"))).select(
        F.lit(UPLIFT_DOMAIN).alias("domain"), "n_customers_scored", "overall_conversion_rate", "targeting_overlap"
    )


def uplift_findings(result: UpliftResult, top_pct: float = TOP_PCT) -> DataFrame:
    """(domain, metric, value) rows of the measured numbers; no prose claims."""
    comp = compare_targeting(result.ranks, "actual_treatment", "actual_conversion", top_pct)
    rows = comp.select(
        F.inline(
            F.array(
                F.struct(F.lit("overlap_pct").alias("metric"), F.round(F.col("overlap_pct_of_top_group") * 100, 1).cast("string").alias("value")),
                F.struct(F.lit("top_decile_lift_pts").alias("metric"), F.format_string("%.2f", F.col("actual_uplift_top_decile") * 100).alias("value")),
                F.struct(F.lit("bottom_decile_lift_pts").alias("metric"), F.format_string("%.2f", F.col("actual_uplift_bottom_decile") * 100).alias("value")),
            )
        )
    )
    return rows.select(F.lit("campaign").alias("domain"), "metric", F.when(F.col("value") != "null", F.col("value")).alias("value"))


def save_models(models: UpliftModels, path: str) -> None:
    """Write the three forests and the feature coding under ``path`` (overwriting)."""
    spark = SparkSession.getActiveSession()
    save_forest(spark, models.treated, f"{path}/treated")
    save_forest(spark, models.control, f"{path}/control")
    save_forest(spark, models.plain, f"{path}/plain")
    spec = json.dumps(models.feature_spec.to_json())
    spark.createDataFrame([(spec,)], "spec string").coalesce(1).write.mode("overwrite").text(f"{path}/feature_spec")


def load_models(spark: SparkSession, path: str) -> UpliftModels:
    spec_text = spark.read.text(f"{path}/feature_spec").first()[0]
    return UpliftModels(
        FeatureSpec.from_json(json.loads(spec_text)),
        load_forest(spark, f"{path}/treated"),
        load_forest(spark, f"{path}/control"),
        load_forest(spark, f"{path}/plain"),
    )

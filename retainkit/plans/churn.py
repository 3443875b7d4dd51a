"""The churn pipeline shared by all customer domains.

prepare -> checkpoint -> k-means segments -> dummy levels (learned on all rows)
-> exact stratified holdout -> weighted logistic yardstick and forest on the
training rows -> forest probability for every customer -> lifetime value ->
value and risk tiers -> action.  Tables that later steps read more than once
are checkpointed, so a lost executor recomputes from a short lineage.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainkit.operators.features import FeatureSpec, assemble, fit_feature_spec
from retainkit.operators.forest import Forest
from retainkit.operators.metrics import classification_report, roc_auc_exact
from retainkit.operators.models import (
    ForestParams,
    class1_probability,
    feature_importances,
    fit_forest,
    fit_logistic,
    spread_for_scoring,
)
from retainkit.operators.ranking import Ranked
from retainkit.operators.segments import Segmentation, assign_segments, kmeans_segments, segment_profile
from retainkit.operators.split import balanced_weights, stratified_holdout
from retainkit.operators.value import priority_matrix, with_clv
from retainkit.plans.domains import DomainSpec
from retainkit.session import table_checkpoint

TEST_FRACTION = 0.25


@dataclass(frozen=True)
class ChurnParams:
    clusters: int = 4
    restarts: int = 10
    seed: int = 42
    test_fraction: float = TEST_FRACTION
    forest: ForestParams = field(default_factory=ForestParams)
    logistic_max_iter: int = 1000
    horizon_months: int = 24


@dataclass
class ChurnResult:
    spec: DomainSpec
    prepared: DataFrame        # one cleaned row per customer
    segmentation: Segmentation
    scored: DataFrame          # prepared + Segment, is_test, ChurnProb, CLV, tiers, action, clv_rank
    clv_ranked: Ranked
    feature_spec: FeatureSpec
    forest: Forest | RandomForestClassificationModel
    horizon_months: int
    importances: DataFrame     # (feature, importance)
    auc: dict                  # {"logistic_regression": x, "random_forest": y}, unrounded
    logistic_holdout: DataFrame  # (key, p) on the holdout
    split_sizes: DataFrame      # stratum, rows, test_rows
    timings: dict = field(default_factory=dict)  # seconds per step

    def output(self) -> DataFrame:
        """The scored customer table with the domain's published columns."""
        return self.scored.select(*self.spec.output_columns)

    def holdout_report(self) -> DataFrame:
        """Precision, recall, F1 and support of both models on the holdout, cut at 0.5."""
        label = self.spec.label
        forest = self.scored.filter("is_test").select(label, F.col("ChurnProb").alias("p"))
        models = {"logistic": self.logistic_holdout.select(label, "p"), "forest": forest}
        reports = [
            classification_report(rows.withColumn("predicted", F.col("p") > 0.5), label, "predicted").select(
                F.lit(self.spec.name).alias("domain"), F.lit(model).alias("model"), "*"
            )
            for model, rows in models.items()
        ]
        return reports[0].unionByName(reports[1])


def segment_customers(prepared: DataFrame, spec: DomainSpec, params: ChurnParams) -> Segmentation:
    return kmeans_segments(
        prepared,
        list(spec.cluster_features),
        spec.segment_order,
        k=params.clusters,
        restarts=params.restarts,
        seed=params.seed,
    )


def profile(segmented: DataFrame, spec: DomainSpec, names: dict[str, str] | None = None) -> DataFrame:
    """Per segment size, churn rate and cluster-feature means, by segment number."""
    means = names or {c: c for c in spec.cluster_features}
    return segment_profile(segmented, "Segment", spec.label, means).orderBy("Segment")


def auc_of(df: DataFrame, score: str, label: str, key: str) -> float | None:
    row = roc_auc_exact(df, score, [label], key).first()
    return None if row is None or row["auc"] is None else float(row["auc"])


def run_churn(raw: DataFrame, spec: DomainSpec, params: ChurnParams = ChurnParams()) -> ChurnResult:
    spark: SparkSession = raw.sparkSession
    timings: dict = {}
    clock = [time.time()]

    def lap(step: str) -> None:
        now = time.time()
        timings[step] = round(now - clock[0], 3)
        clock[0] = now

    prepared = table_checkpoint(spec.prepare(raw))
    lap("prepare")

    # segments are not model inputs: fit them while the models train
    pool = ThreadPoolExecutor(max_workers=3)
    seg_job = pool.submit(segment_customers, prepared, spec, params)

    fspec = fit_feature_spec(prepared, list(spec.numeric_features), list(spec.categorical_features))
    split, sizes = stratified_holdout(prepared, spec.key, spec.label, params.test_fraction, params.seed)
    # feature vectors take more disk than their columns do, and less time to build than to read
    vec = assemble(table_checkpoint(spread_for_scoring(split)), fspec)
    lap("split")

    train = balanced_weights(vec.filter(~F.col("is_test")), spec.label)
    # the two fits are independent jobs over the same table
    try:
        forest_job = pool.submit(fit_forest, train, spec.label, params.forest)
        logistic_job = pool.submit(fit_logistic, train, spec.label, max_iter=params.logistic_max_iter)
        forest, logistic = forest_job.result(), logistic_job.result()
        lap("fit")
        seg = seg_job.result()
        lap("segments")
    finally:
        pool.shutdown(wait=True)

    holdout = vec.filter(F.col("is_test"))
    logistic_holdout = class1_probability(logistic, holdout, "p").select(spec.key, spec.label, "p")
    # scores feed the value ranking and the final table: materialize them once
    with_segment = assign_segments(vec, seg, list(spec.cluster_features))
    scored = table_checkpoint(class1_probability(forest, with_segment, "ChurnProb").drop("features"))
    lap("score")
    scored = with_clv(scored, spec.monthly_value(), "ChurnProb", "CLV", params.horizon_months)
    final, ranked = priority_matrix(scored, spec.key, keep_rank=True)
    lap("value_tiers")

    auc = {
        "logistic_regression": auc_of(logistic_holdout, "p", spec.label, spec.key),
        "random_forest": auc_of(final.filter(F.col("is_test")), "ChurnProb", spec.label, spec.key),
    }
    lap("auc")
    importances = feature_importances(spark, forest, fspec.names)
    clv_ranked = Ranked(final.filter(F.col("clv_rank").isNotNull()), ranked.n)
    return ChurnResult(
        spec=spec,
        prepared=prepared,
        segmentation=seg,
        scored=final,
        clv_ranked=clv_ranked,
        feature_spec=fspec,
        forest=forest,
        horizon_months=params.horizon_months,
        importances=importances,
        auc=auc,
        logistic_holdout=logistic_holdout,
        split_sizes=sizes,
        timings=timings,
    )

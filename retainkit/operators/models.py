"""Churn and response models with class-balancing weights.

* :func:`fit_forest` - random forest, each split drawing sqrt(#features)
  candidates, rows weighted so both classes weigh the same.
* :func:`fit_logistic` - L2 logistic regression on unscaled features minimizing
  sum(weight x log loss) + 0.5 |w|^2 (intercept not penalized).  Solved by Newton
  steps, each a weighted least-squares fit: dummy columns that repeat each other
  make a gradient method take hundreds of passes where these take about ten.
"""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainkit.operators.forest import Forest, grow_forest


@dataclass(frozen=True)
class ForestParams:
    """Forest settings.  Depth is bounded (MLlib allows at most 30)."""

    num_trees: int = 300
    max_depth: int = 10
    max_bins: int = 32
    min_instances_per_node: int = 1
    seed: int = 42
    # for MLlib's forest: node statistics per pass over the data; larger means fewer passes
    max_memory_mb: int = 1024
    cache_node_ids: bool = True


# Rows per partition for each kind of fit: a forest does far more work per row
# per pass than a logistic or k-means pass, so it is spread more thinly.
FOREST_ROWS_PER_PARTITION = 1_000
LINEAR_ROWS_PER_PARTITION = 20_000
# In every pass each partition sends its own copy of the statistics (for a forest, those of all tree
# nodes), so from this many partitions on they first grow to full ones before more are added.
FIT_PARTITIONS = 24
ROWS_IN_FULL_PARTITION = 200_000


def fit_partitions(rows: int, rows_per_partition: int) -> int:
    """How many partitions a fit's input is dealt into; depends on the number of rows alone."""
    return max(1, min(-(-rows // rows_per_partition), max(FIT_PARTITIONS, -(-rows // ROWS_IN_FULL_PARTITION))))


def spread_for_fit(df: DataFrame, rows_per_partition: int = LINEAR_ROWS_PER_PARTITION) -> DataFrame:
    """Cache a fit's input in a layout that depends on its rows alone.

    MLlib draws bootstrap samples per partition and in row order, so a seed repeats a fit only if
    the rows lie the same way.  They are dealt by a hash of their values into :func:`fit_partitions`
    and sorted there; cores and the input's own partitions don't matter.
    """
    values = {
        f"_by_{i}": vector_to_array(F.col(f.name)) if f.dataType.typeName() in ("vector", "vectorudt", "udt") else F.col(f.name)
        for i, f in enumerate(df.schema.fields)
    }
    parts = fit_partitions(df.count(), rows_per_partition)
    dealt = df.repartition(parts, F.xxhash64(*values.values()))
    laid_out = dealt.withColumns(values).sortWithinPartitions(*values).drop(*values)
    laid_out = laid_out.persist(StorageLevel.MEMORY_AND_DISK)
    laid_out.count()
    return laid_out


# Wider rows are kept sparse, which only MLlib's forest can read.
MOST_CODED_FEATURES = 1_000


def fit_forest(
    train: DataFrame, label: str, params: ForestParams = ForestParams(), features: str = "features", weight: str = "weight"
) -> Forest | RandomForestClassificationModel:
    """A forest on byte-coded rows; MLlib's for very many features or weights that vary within a class."""
    train = train.select(features, F.col(label).cast("double").alias(label), weight)
    classes = {r[0]: r for r in train.groupBy(label).agg(F.min(weight).alias("low"), F.max(weight).alias("high")).collect()}
    width = train.first()[features].size if classes else 0
    if 0 < width <= MOST_CODED_FEATURES and classes.keys() <= {0.0, 1.0} and all(r.low == r.high for r in classes.values()):
        weights = tuple(classes[c].low if c in classes else 1.0 for c in (0.0, 1.0))
        return grow_forest(train.select(features, label), width, weights, params, params.seed)
    rows = spread_for_fit(train)
    try:
        return _library_forest(rows, label, params, features, weight)
    finally:
        rows.unpersist()


def _library_forest(rows: DataFrame, label: str, params: ForestParams, features: str, weight: str) -> RandomForestClassificationModel:
    return RandomForestClassifier(
        featuresCol=features,
        labelCol=label,
        weightCol=weight,
        numTrees=params.num_trees,
        maxDepth=params.max_depth,
        maxBins=params.max_bins,
        minInstancesPerNode=params.min_instances_per_node,
        featureSubsetStrategy="sqrt",
        seed=params.seed,
        maxMemoryInMB=params.max_memory_mb,
        cacheNodeIds=params.cache_node_ids,
        probabilityCol="_probability",
        rawPredictionCol="_raw",
        predictionCol="_prediction",
    ).fit(rows)


@dataclass(frozen=True)
class LogisticFit:
    """A logistic model, kept as the linear model of its log-odds."""

    log_odds: LinearRegressionModel  # predicts into ``_raw``

    @property
    def coefficients(self) -> Vector:
        return self.log_odds.coefficients

    @property
    def intercept(self) -> float:
        return self.log_odds.intercept

    def transform(self, df: DataFrame) -> DataFrame:
        p = 1 / (1 + F.exp(-F.col("_raw")))
        return self.log_odds.transform(df).withColumn("_probability", array_to_vector(F.array(1 - p, p)))


# A least-squares fit takes at most 4,096 features and gathers their products, the square of their number.
MOST_NEWTON_FEATURES = 1_000
NEWTON_STEPS = 50


def fit_logistic(
    train: DataFrame, label: str, features: str = "features", weight: str = "weight", max_iter: int = 1000
) -> LogisticFit | LogisticRegressionModel:
    """Newton steps; L-BFGS for very many features, a single class, or steps that don't settle."""
    rows = spread_for_fit(train.select(features, F.col(label).cast("double").alias(label), weight))
    try:
        return _newton_logistic(rows, label, features, weight) or _gradient_logistic(rows, label, features, weight, max_iter)
    finally:
        rows.unpersist()


def _newton_logistic(rows: DataFrame, label: str, features: str, weight: str) -> LogisticFit | None:
    """The optimum, or None where this method can't be used or doesn't reach it."""
    first, classes = rows.first(), rows.agg(F.min(label).alias("low"), F.max(label).alias("high")).first()
    if first is None or first[features].size > MOST_NEWTON_FEATURES or classes.low == classes.high:
        return None
    model, beta, least = None, [0.0] * (first[features].size + 1), math.inf
    y, margin = F.col(label), F.col("_raw")
    # log-odds beyond 30 would leave a row without any weight
    p = 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), margin))))
    loss = F.greatest(margin, F.lit(0.0)) - y * margin + F.log1p(F.exp(-F.abs(margin)))
    pull, target = F.col("_pull"), F.col("_target")
    for _ in range(NEWTON_STEPS):
        scored = model.transform(rows) if model else rows.withColumn("_raw", F.lit(0.0))
        step = scored.select(features, (F.col(weight) * p * (1 - p)).alias("_pull"), (margin + (y - p) / (p * (1 - p))).alias("_target"), (F.col(weight) * loss).alias("_loss"))
        sums = step.agg(F.sum(pull).alias("n"), F.sum(pull * target).alias("t"), F.sum(pull * target * target).alias("tt"), F.sum("_loss").alias("loss")).first()
        total = sums.loss + 0.5 * sum(b * b for b in beta[:-1])
        if not total <= least + 1e-6 * abs(least):
            return None
        least = min(least, total)
        # MLlib divides the data term by the total weight and the penalty by the target's deviation
        deviation = math.sqrt(max(0.0, sums.tt / sums.n - (sums.t / sums.n) ** 2))
        squares = LinearRegression(
            featuresCol=features, labelCol="_target", weightCol="_pull", predictionCol="_raw",
            regParam=deviation / sums.n, elasticNetParam=0.0, standardization=False, solver="normal",
        )
        model = squares.fit(step.drop("_loss"))
        after = [*model.coefficients.toArray().tolist(), model.intercept]
        if all(abs(a - b) <= 1e-6 * max(1.0, abs(a)) for a, b in zip(after, beta)):
            return LogisticFit(model)
        beta = after
    return None


def _gradient_logistic(rows: DataFrame, label: str, features: str, weight: str, max_iter: int) -> LogisticRegressionModel:
    # MLlib divides the data term by the total weight
    total = rows.agg(F.sum(weight)).first()[0] or 1.0
    model = LogisticRegression(
        featuresCol=features,
        labelCol=label,
        weightCol=weight,
        regParam=1.0 / float(total),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=1e-10,
        probabilityCol="_probability",
        rawPredictionCol="_raw",
        predictionCol="_prediction",
    ).fit(rows)
    if model.summary.totalIterations >= max_iter:
        warnings.warn(f"the logistic fit on {label} stopped after {max_iter} iterations, before it converged")
    return model


def spread_for_scoring(df: DataFrame) -> DataFrame:
    """``df`` over at least as many partitions as there are cores.

    Scoring a row with a forest costs far more than moving it, and a small input in one partition
    would keep all cores but one idle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def class1_probability(model, df: DataFrame, out: str) -> DataFrame:
    """``df`` plus ``out`` = the model's class-1 probability (map-side, no shuffle)."""
    if isinstance(model, Forest):
        return df.withColumn(out, model.score("features"))
    scored = model.transform(df)
    return scored.withColumn(out, vector_to_array(F.col("_probability"))[1]).drop(
        "_probability", "_raw", "_prediction"
    )


def feature_importances(spark: SparkSession, model: Forest | RandomForestClassificationModel, names: list[str]) -> DataFrame:
    """(feature, importance): the normalized mean decrease in weighted impurity."""
    values = model.featureImportances.toArray().tolist()
    rows = [(n, float(v)) for n, v in zip(names, values)]
    return spark.createDataFrame(rows, "feature string, importance double")


def top_drivers(importances: DataFrame, k: int = 10) -> DataFrame:
    """Features by importance descending (ties by name), ``position`` 1..k."""
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    # one row per feature: a small, bounded table
    return (
        importances.withColumn("position", F.row_number().over(w).cast("int"))
        .filter(F.col("position") <= k)
        .select("position", "feature", "importance")
    )


def require_both_classes(df: DataFrame, label: str, what: str) -> dict:
    """Fail with a clear message when ``df`` does not hold both label classes."""
    counts = {r[0]: int(r[1]) for r in df.groupBy(label).agg(F.count(F.lit(1))).collect()}
    if len([c for c, n in counts.items() if n > 0 and c is not None]) < 2:
        raise ValueError(f"{what}: training rows hold one outcome class only ({counts}); cannot fit a model")
    return counts

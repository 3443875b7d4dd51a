import random
import warnings

import numpy as np
from pyspark.sql import functions as F

from retainkit.operators.features import FeatureSpec, assemble
from retainkit.operators.metrics import roc_auc_exact
from retainkit.operators.models import (
    ForestParams,
    class1_probability,
    feature_importances,
    fit_forest,
    fit_logistic,
    fit_partitions,
    require_both_classes,
    spread_for_fit,
)
from retainkit.operators.segments import kmeans_segments
from retainkit.operators.split import balanced_weights

SMALL_FOREST = ForestParams(num_trees=30, max_depth=6, seed=42)


def planted(spark, n=600, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        driver = rng.random()
        noise = rng.random()
        const = 1.0
        y = int(driver + 0.15 * rng.random() > 0.6)
        rows.append((i, driver, noise, const, y))
    return spark.createDataFrame(rows, "id long, driver double, noise double, const double, y int")


def test_forest_recovers_planted_driver(spark):
    df = planted(spark)
    spec = FeatureSpec(("driver", "noise", "const"), ())
    vec = balanced_weights(assemble(df, spec), "y")
    model = fit_forest(vec, "y", SMALL_FOREST)
    imp = {r.feature: r.importance for r in feature_importances(spark, model, spec.names).collect()}
    assert max(imp, key=imp.get) == "driver"
    assert abs(sum(imp.values()) - 1.0) < 1e-9 and imp["const"] == 0.0
    scored = class1_probability(model, vec, "p")
    assert roc_auc_exact(scored, "p", ["y"], "id").first().auc > 0.9
    same = scored.groupBy("driver", "noise").agg(F.countDistinct("p").alias("k")).filter("k > 1").count()
    assert same == 0


def test_logistic_matches_hand_solved_optimum(spark):
    rng = np.random.default_rng(0)
    n = 300
    x = rng.normal(size=(n, 2)) * np.array([1.0, 3.0])
    y = (x[:, 0] - 0.3 * x[:, 1] + rng.normal(size=n) > 0).astype(int)
    rows = [(i, float(x[i, 0]), float(x[i, 1]), int(y[i])) for i in range(n)]
    df = balanced_weights(assemble(spark.createDataFrame(rows, "id long, a double, b double, y int"), FeatureSpec(("a", "b"), ())), "y")
    model = fit_logistic(df, "y")
    # Newton's method on sum(w * logloss) + 0.5 |beta|^2 with an unpenalized intercept
    w = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    X = np.hstack([x, np.ones((n, 1))])
    beta = np.zeros(3)
    pen = np.diag([1.0, 1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-X @ beta))
        grad = X.T @ (w * (p - y)) + pen @ beta
        hess = X.T @ (X * (w * p * (1 - p))[:, None]) + pen
        beta -= np.linalg.solve(hess, grad)
    assert np.allclose(model.coefficients.toArray(), beta[:2], atol=1e-4)
    assert abs(model.intercept - beta[2]) < 1e-4


def newton_optimum(x, y, w, steps=50):
    """Coefficients and intercept that minimize sum(w * logloss) + 0.5 |beta|^2."""
    X = np.hstack([x, np.ones((len(x), 1))])
    beta, pen = np.zeros(X.shape[1]), np.diag([1.0] * x.shape[1] + [0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-X @ beta))
        beta -= np.linalg.solve(X.T @ (X * (w * p * (1 - p))[:, None]) + pen, X.T @ (w * (p - y)) + pen @ beta)
    return beta


def test_logistic_reaches_the_optimum_with_repeated_dummies_on_unscaled_features(spark):
    rng = np.random.default_rng(3)
    n = 4000
    none = (rng.random(n) < 0.3).astype(float)
    months = rng.integers(1, 72, n).astype(float)
    fee = 20 + 80 * rng.random(n)
    x = np.column_stack([none, none, none, 1 - none, months, fee, months * fee + rng.normal(size=n)])
    y = (none - 0.05 * months + 0.01 * fee + rng.logistic(size=n) > 0).astype(int)
    columns = [f"x{i}" for i in range(x.shape[1])]
    rows = [(*map(float, r), int(c)) for r, c in zip(x, y)]
    df = assemble(spark.createDataFrame(rows, [*columns, "y"]), FeatureSpec(tuple(columns), ())).withColumn("weight", F.lit(1.0))
    with warnings.catch_warnings():
        warnings.simplefilter("error", UserWarning)
        model = fit_logistic(df, "y", max_iter=20)
    best = newton_optimum(x, y, np.ones(n))
    assert np.allclose([*model.coefficients.toArray(), model.intercept], best, atol=1e-4)


def test_partitions_of_a_fit_grow_before_there_are_more(spark):
    rows = spark.range(100_000)
    laid_out = spread_for_fit(rows, 1_000)
    assert laid_out.rdd.getNumPartitions() == 24 and laid_out.count() == 100_000
    laid_out.unpersist()
    assert [fit_partitions(n, 1_000) for n in (0, 1, 5_001, 24_000, 4_800_000, 20_000_000)] == [1, 1, 6, 24, 24, 100]


def test_one_class_training_rows_fail_clearly(spark):
    df = spark.createDataFrame([(1, 0), (2, 0)], "id int, y int")
    try:
        require_both_classes(df, "y", "treated arm")
    except ValueError as err:
        assert "one outcome class" in str(err)
    else:
        raise AssertionError("expected a failure")


def test_kmeans_recovers_separated_clusters_and_laws(spark):
    rng = random.Random(5)
    centres = [(0, 0), (10, 0), (0, 10), (10, 10)]
    rows = []
    for c, (cx, cy) in enumerate(centres):
        for j in range(50):
            rows.append((c * 100 + j, cx + rng.gauss(0, 0.5), cy + rng.gauss(0, 0.5), float(c)))
    df = spark.createDataFrame(rows, "id long, x double, y double, value double")
    seg = kmeans_segments(df, ["x", "y"], "value", k=4, restarts=3, seed=42)
    got = {r.id: r.Segment for r in seg.frame.collect()}
    # segments are numbered by descending mean value: planted cluster 3 is segment 0
    for r in rows:
        assert got[r[0]] == 3 - int(r[3])
    # every point is nearest its own centre; each centre is its points' mean
    z = seg.frame.toPandas()
    cs = np.array(seg.centres)
    pts = z[["z_x", "z_y"]].to_numpy()
    d = ((pts[:, None, :] - cs[None, :, :]) ** 2).sum(axis=2)
    assert (d.argmin(axis=1) == z["Segment"].to_numpy()).all()
    for s in range(4):
        assert np.allclose(pts[z["Segment"].to_numpy() == s].mean(axis=0), cs[s], atol=1e-6)
    assert seg.within_ss <= min(seg.start_costs) + 1e-6

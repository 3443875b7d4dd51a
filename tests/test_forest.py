import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import functions as F

from retainkit.operators import forest
from retainkit.operators.features import FeatureSpec, assemble
from retainkit.operators.models import ForestParams, class1_probability, fit_forest

PARAMS = ForestParams(num_trees=12, max_depth=5)


@pytest.fixture(scope="module")
def rows(spark):
    table = spark.range(4_000).selectExpr("id", "cast(abs(hash(id)) % 1000 as double) AS a", "cast(abs(hash(id, 1)) % 2 as double) AS b", "1.0D AS same")
    table = table.selectExpr("*", "cast(a + 300 * b + abs(hash(id, 2)) % 400 > 800 as int) AS y", "1.5D AS weight")
    return assemble(table, FeatureSpec(("a", "b", "same"), ())).cache()


def walked(model: forest.Forest, x) -> float:
    """The mean leaf probability, one comparison at a time."""
    total = 0.0
    for node in range(model.trees):
        while model.left[node] != node:
            node = model.left[node] + int(x[model.feature[node]] > model.threshold[node])
        total += model.probability[node]
    return total / model.trees


def test_scores_are_the_mean_over_the_leaves_reached(spark, rows, tmp_path):
    model = fit_forest(rows, "y", PARAMS)
    assert isinstance(model, forest.Forest) and model.depth == 5
    forest.save_forest(spark, model, str(tmp_path / "forest"))
    again = forest.load_forest(spark, str(tmp_path / "forest"))
    scored = class1_probability(again, class1_probability(model, rows, "p"), "q").limit(200).collect()
    assert all(r.p == r.q and abs(r.p - walked(model, r.features.toArray())) < 1e-12 for r in scored)
    assert len({r.p for r in scored}) > 20


def test_forest_is_the_same_when_its_rows_are_shared_out(rows, monkeypatch):
    whole = fit_forest(rows, "y", PARAMS)
    monkeypatch.setattr(forest, "BYTES_PER_TASK", 3_000)
    shared = fit_forest(rows, "y", PARAMS)
    for name in ("feature", "threshold", "left", "probability", "importances"):
        assert np.array_equal(getattr(whole, name), getattr(shared, name))


def test_best_split_equals_trying_every_cut():
    rng = np.random.default_rng(4)
    bins, tried, weights = np.array([4, 2, 6]), np.array([[0, 2], [1, 0], [2, 1]]), np.array([0.6, 2.5])
    sizes = bins[tried.ravel()]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    # both candidates of a node count the same rows
    counts = np.concatenate([rng.multinomial(50 + n // 2, np.ones(2 * size) / (2 * size)).reshape(-1, 2) for n, size in enumerate(sizes)])
    got = forest.best_splits(counts, tried, starts, weights, 3)
    gini = lambda c: (c * weights).sum() * (1 - (((c * weights) / (c * weights).sum()) ** 2).sum())
    for node, split in enumerate(got):
        gains = {}
        for k in range(2):
            part = counts[starts[2 * node + k] : starts[2 * node + k + 1]]
            for cut in range(len(part) - 1):
                below, above = part[: cut + 1].sum(axis=0), part[cut + 1 :].sum(axis=0)
                if min(below.sum(), above.sum()) >= 3:
                    gains[int(tried[node, k]), cut] = gini(part.sum(axis=0)) - gini(below) - gini(above)
        best = max(gains, key=gains.get)
        assert (split["feature"], split["cut"]) == best and abs(split["decrease"] - gains[best]) < 1e-9


def test_cuts_lie_between_values_at_even_shares(spark):
    dense = spark.range(10_000).select(F.array(F.col("id").cast("double"), F.col("id") % 3 * 1.0, F.lit(7.0)).alias("x"))
    cuts = forest.learn_cuts(dense, 3, 32)
    assert sorted(cuts) == [0, 1] and cuts[1].tolist() == [0.5, 1.5]
    assert len(cuts[0]) == 31 and np.abs(np.diff(cuts[0], prepend=0, append=10_000) - 312.5).max() < 30


def test_weights_that_vary_within_a_class_are_kept(spark, rows, tmp_path):
    model = fit_forest(rows.withColumn("weight", F.col("a") + 1), "y", PARAMS)
    assert isinstance(model, RandomForestClassificationModel)
    forest.save_forest(spark, model, str(tmp_path / "forest"))
    assert forest.load_forest(spark, str(tmp_path / "forest")).getNumTrees == 12


def test_equal_rows_are_drawn_as_often_as_apart():
    times = np.repeat([1, 3, 400], 20_000)
    draws = forest.sample_counts(times, [7, 1]).reshape(3, -1)
    # a Poisson variable's mean and variance are equal
    assert np.allclose(draws.mean(axis=1) / [1, 3, 400], 1, atol=0.03) and np.allclose(draws.var(axis=1) / [1, 3, 400], 1, atol=0.05)


def test_copies_of_rows_add_no_work_to_the_trees(rows, monkeypatch):
    seen = []
    grow = forest._grow
    monkeypatch.setattr(forest, "_grow", lambda work, *rest: seen.append(work.select(F.sum(F.length("labels"))).first()[0] / rest[2]) or grow(work, *rest))
    for copies in (rows, rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(9))))):
        model = fit_forest(copies, "y", PARAMS)
        assert abs(model.importances.sum() - 1) < 1e-9
    assert seen[0] == seen[1] <= 4_000


def test_cuts_tell_near_values_apart_in_any_layout(spark):
    near = spark.range(6_000).select(F.array(1e9 + F.col("id") % 600 / 64, -F.col("id").cast("double"), F.when(F.col("id") % 5 > 0, 1e12 + F.col("id")).otherwise(0.0)).alias("x"))
    cuts = [forest.learn_cuts(rows, 3, 32) for rows in (near.repartition(2), near.repartition(7, "x"))]
    for f in range(3):
        assert np.array_equal(cuts[0][f], cuts[1][f]) and len(cuts[0][f]) >= 25
    held = np.diff(np.searchsorted(np.sort(np.arange(6_000) % 600 / 64 + 1e9), cuts[0][0]))
    assert held.min() > 150 and held.max() < 225


def test_training_rows_are_moved_only_as_codes(rows, monkeypatch):
    from retainkit.operators import models

    monkeypatch.setattr(models, "spread_for_fit", lambda *_: pytest.fail("whole feature vectors were dealt out anew"))
    assert fit_forest(rows, "y", PARAMS).trees == 12

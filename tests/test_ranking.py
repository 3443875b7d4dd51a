import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from retainkit.operators.ranking import (
    bottom_fraction,
    exact_fraction_count,
    exact_median,
    global_rank,
    rank_quantiles,
    top_fraction,
)


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_rank_equals_row_number_under_heavy_ties(spark, parts):
    df = spark.range(0, 3000).withColumn("v", (F.col("id") * 37 % 7).cast("double")).repartition(5)
    for desc in (False, True):
        ranked = global_rank(df, ["v", "id"], descending=[desc, False], rank_col="rk", num_partitions=parts)
        order = F.col("v").desc() if desc else F.col("v").asc()
        ref = df.withColumn("rn", F.row_number().over(Window.orderBy(order, "id")))
        assert ranked.n == 3000
        assert ranked.frame.join(ref, "id").filter(F.col("rk") != F.col("rn")).count() == 0


def test_rank_plan_has_no_window(spark):
    df = spark.range(0, 100).withColumn("v", F.col("id") % 3)
    plan = global_rank(df, ["v", "id"], rank_col="rk").frame._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


def test_empty_input(spark):
    df = spark.range(0, 0).withColumn("v", F.col("id") * 1.0)
    ranked = global_rank(df, ["v", "id"])
    assert ranked.n == 0 and ranked.frame.count() == 0


def test_fractions_truncate(spark):
    df = spark.range(1, 5).withColumn("v", F.col("id") * 1.0)
    ranked = global_rank(df, ["v", "id"], descending=[True, False])
    assert top_fraction(ranked, 0.2).count() == 0  # floor(4 x 0.2) = 0
    df = spark.range(1, 21).withColumn("v", F.col("id") * 1.0)
    ranked = global_rank(df, ["v", "id"], descending=[True, False])
    assert sorted(r.id for r in top_fraction(ranked, 0.1).collect()) == [19, 20]
    assert sorted(r.id for r in bottom_fraction(ranked, 0.1).collect()) == [1, 2]


def test_exact_fraction_count_has_no_float_drift():
    assert exact_fraction_count(10, 0.3, "ceil") == 3
    assert exact_fraction_count(64000, 0.3, "ceil") == 19200
    assert exact_fraction_count(10, 0.7, "floor") == 7


@pytest.mark.parametrize("values,median", [([1, 2, 3, 4], 2.5), ([5, 1, 3], 3.0), ([7], 7.0)])
def test_exact_median(spark, values, median):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "id long, x double")
    ranked = global_rank(df, ["x", "id"])
    assert exact_median(ranked, "x").first().median == median


def test_rank_quantiles(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 101)], "id long, x double")
    got = {r.q: r.value for r in rank_quantiles(global_rank(df, ["x", "id"]), "x", [0.25, 0.5, 0.75]).collect()}
    assert got == {0.25: 25.0, 0.5: 50.0, 0.75: 75.0}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=5), min_size=1, max_size=60))
def test_rank_property(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    got = {r.id: r.rk for r in global_rank(df, ["v", "id"], rank_col="rk", num_partitions=3).frame.collect()}
    expected = {i: r + 1 for r, (_, i) in enumerate(sorted((v, i) for i, v in enumerate(values)))}
    assert got == expected

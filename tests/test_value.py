import pytest
from pyspark.sql import functions as F

from retainkit.functions.value import (
    ACTION_DO_NOT_INVEST,
    ACTION_MONITOR,
    ACTION_PRIORITIZE,
    ACTION_REWARD,
    expected_months,
    lifetime_value,
    risk_tier,
    transactional_monthly_value,
)
from retainkit.operators.value import action_cohort, action_counts, clv_summary, priority_matrix


def test_subscription_clv(spark):
    df = spark.createDataFrame([(0, 0.0), (1, 0.5), (2, 0.75), (3, 1.0), (4, None)], "i int, p double")
    got = [r[0] for r in df.orderBy("i").select(lifetime_value(F.lit(10.0), "p")).collect()]
    assert got == [240.0, 240.0, 160.0, 120.0, None]


def test_expected_months_bounds(spark):
    df = spark.createDataFrame([(x / 100.0,) for x in range(0, 101)], "p double")
    months = [r[0] for r in df.select(expected_months("p")).collect()]
    assert min(months) == 12.0 and max(months) == 24.0


def test_transactional_clv(spark):
    df = spark.createDataFrame([(300.0, 10), (300.0, 90)], "m double, t int")
    got = [r[0] for r in df.select(lifetime_value(transactional_monthly_value("m", "t"), F.lit(1.0))).collect()]
    assert got == [3600.0, 1200.0]


def test_risk_tiers_left_open(spark):
    ps = [0.0, 0.01, 0.3, 0.31, 0.6, 0.61, 1.0, None, 1.5]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(ps)], "i int, p double")
    got = [r[0] for r in df.orderBy("i").select(risk_tier("p")).collect()]
    assert got == [None, "Low Risk", "Low Risk", "Medium Risk", "Medium Risk", "High Risk", "High Risk", None, None]
    assert df.filter("i = 0").select(risk_tier("p", include_lowest=True)).first()[0] == "Low Risk"


@pytest.mark.parametrize("n,sizes", [(2, (1, 0, 1)), (4, (1, 1, 2)), (5, (2, 1, 2)), (6, (2, 2, 2)), (7043, (2348, 2347, 2348))])
def test_clv_tier_sizes(spark, n, sizes):
    df = spark.range(n).withColumn("CLV", (F.col("id") % 17).cast("double")).withColumn("ChurnProb", F.lit(0.5))
    scored, ranked = priority_matrix(df, "id")
    counts = {r.CLVTier: r["count"] for r in scored.groupBy("CLVTier").count().collect()}
    assert (counts.get("Low CLV", 0), counts.get("Mid CLV", 0), counts.get("High CLV", 0)) == sizes
    assert ranked.n == n


def test_actions(spark):
    # ids 0..5 get ascending CLV; n = 6 -> Low: 0,1  Mid: 2,3  High: 4,5
    rows = [(0, 1.0, 0.5), (1, 2.0, 0.9), (2, 3.0, 0.9), (3, 4.0, 0.0), (4, 5.0, 0.1), (5, 6.0, 0.5), (6, None, 0.9)]
    df = spark.createDataFrame(rows, "id long, CLV double, ChurnProb double")
    scored, _ = priority_matrix(df, "id")
    got = {r.id: r.RecommendedAction for r in scored.collect()}
    assert got == {
        0: ACTION_MONITOR, 1: ACTION_DO_NOT_INVEST, 2: ACTION_MONITOR, 3: ACTION_MONITOR,
        4: ACTION_REWARD, 5: ACTION_PRIORITIZE, 6: ACTION_MONITOR,
    }
    high_zero = spark.createDataFrame([(0, 1.0, 0.5), (1, 2.0, 0.5), (2, 9.0, 0.0)], "id long, CLV double, ChurnProb double")
    assert priority_matrix(high_zero, "id")[0].filter("id = 2").first().RecommendedAction == ACTION_MONITOR
    counts = action_counts(scored).collect()
    assert sum(r.customers for r in counts) == 7 and counts[0].customers == max(r.customers for r in counts)
    assert [r.id for r in action_cohort(scored, "DO NOT").collect()] == [1]


def test_clv_summary(spark):
    df = spark.createDataFrame([(i, float(v), 0.5) for i, v in enumerate([1, 2, 3, 4])], "id long, CLV double, ChurnProb double")
    _, ranked = priority_matrix(df, "id")
    from retainkit.operators.ranking import Ranked

    row = clv_summary(Ranked(ranked.frame.withColumnRenamed("clv_rank", "rank"), ranked.n)).first()
    assert (row.mean, row.median, row.total) == (2.5, 2.5, 10.0)

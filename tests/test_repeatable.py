"""Fits that repeat for a seed, and times that don't depend on the session's zone."""

import pytest
from pyspark.sql import functions as F

from retainkit.functions.cleaning import numeric_or_zero
from retainkit.operators.models import ForestParams, class1_probability, fit_forest
from retainkit.plans import retail
from retainkit.sources.invoice_files import export_date


def test_forest_repeats_for_any_input_layout(spark):
    from pyspark.ml.feature import VectorAssembler

    rows = spark.range(3_000).selectExpr("id", "cast(hash(id) % 97 as double) AS a", "cast(hash(id, 1) % 89 as double) AS b")
    rows = rows.selectExpr("*", "cast(a + b + hash(id, 2) % 50 > 0 as int) AS label", "1.0D AS weight")
    rows = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(rows)
    scores = []
    for layout in (rows.repartition(2), rows.repartition(7, "a"), rows.orderBy("b")):
        model = fit_forest(layout, "label", ForestParams(num_trees=10, max_depth=5))
        scores.append({r.id: r.p for r in class1_probability(model, rows, "p").select("id", "p").collect()})
    assert scores[0] == scores[1] == scores[2]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_times_ignore_the_session_zone(spark, sf001, zone):
    figures = lambda: {tuple(r) for r in retail.rfm(spark, sf001).select("CustomerID", "Recency", "TenureDays", "Churn").collect()}
    # 2:30 doesn't exist in New York on that day
    dates = spark.createDataFrame([("3/10/2024 2:30",), ("13/10/2024 2:30",), ("soon",)], "d string")
    times = lambda: [r[0] for r in dates.select(export_date("d").cast("string")).collect()]
    expected = figures()
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert figures() == expected
        assert times() == ["2024-03-10 02:30:00", None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_only_decimal_numbers_count(spark):
    rows = [("12f",), ("0x1p3",), ("Infinity",), (" 12.5 ",), ("1e2",), (".5",), (None,), ("",)]
    got = spark.createDataFrame(rows, "t string").select(numeric_or_zero(F.col("t"))).collect()
    assert [r[0] for r in got] == [0.0, 0.0, 0.0, 12.5, 100.0, 0.5, 0.0, 0.0]

import pytest
from pyspark.sql import functions as F

from retainkit.functions.cleaning import (
    customer_key,
    is_cancellation,
    normalized_label,
    numeric_or_zero,
    service_count,
    treatment_flag,
    yes_flag,
)


def col_values(spark, values, dtype, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_numeric_or_zero(spark):
    assert col_values(spark, ["29.85", " ", "abc", "NaN", None, " 12.5 "], "string", numeric_or_zero) == [
        29.85, 0.0, 0.0, 0.0, 0.0, 12.5,
    ]


def test_yes_flag_is_exact(spark):
    assert col_values(spark, ["Yes", "yes", "No", None, "Yes "], "string", yes_flag) == [1, 0, 0, 0, 0]


def test_service_count(spark):
    cols = ["PhoneService", "MultipleLines", "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies"]
    rows = [("Yes", "yes", "No", None, "No internet service", "No phone service", "Yes ", "YES"), tuple(["Yes"] * 8)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    assert [r[0] for r in df.select(service_count()).collect()] == [1, 8]


def test_normalized_label(spark):
    assert col_values(spark, [" Yes ", "NO", "1", "0", "no ", "\tyes"], "string", normalized_label) == [1, 0, 1, 0, 0, 1]


@pytest.mark.parametrize("bad", ["maybe", None])
def test_normalized_label_fails_on_unknown(spark, bad):
    df = spark.createDataFrame([(bad,)], "v string")
    with pytest.raises(Exception) as err:
        df.select(normalized_label("v")).collect()
    assert "unknown churn label" in str(err.value)


def test_treatment_flag_null_is_treated(spark):
    assert col_values(spark, ["No E-Mail", "Mens E-Mail", None, "no e-mail"], "string", treatment_flag) == [0, 1, 1, 1]


def test_customer_key_from_double_and_text(spark):
    assert col_values(spark, ["17850.0", None], "string", customer_key) == [17850, None]
    assert col_values(spark, [12340.0], "double", customer_key) == [12340]


def test_cancellation_prefix_is_case_sensitive(spark):
    assert col_values(spark, ["536365", "C536379", "c1", None], "string", is_cancellation) == [False, True, False, False]

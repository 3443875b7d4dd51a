"""Scale guards on physical plans and on partitioning independence."""

import datetime
import re

import pytest

from retainkit.operators import subscriptions
from retainkit.operators.invoices import clean_invoice_lines
from retainkit.operators.rfm import rfm_table
from retainkit.plans import campaign, reports, retail, subscribers
from retainkit.plans.domains import clean_media

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")

JVM_ONLY = [
    retail.invoice_lines_clean,
    retail.rfm,
    retail.top_countries,
    retail.churn_by_top_countries,
    subscribers.telco_clean,
    subscribers.feature_matrix,
    campaign.treatment_lift,
    reports.overall_rates,
    reports.holdout_split,
]


def plan_text(df):
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("query", JVM_ONLY, ids=[q.__name__ for q in JVM_ONLY])
def test_no_python_in_plan(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_clean_lines_reach_the_scan(spark, sf001):
    text = plan_text(retail.invoice_lines_clean(spark, sf001))
    for pushed in ("IsNotNull(CustomerID)", "GreaterThan(Quantity,0)", "GreaterThan(UnitPrice,0.0)"):
        assert pushed in text
    # the roll-up reads only the columns it uses
    rollup = plan_text(retail.modal_countries(spark, sf001))
    assert "Description" not in rollup and "received_at" not in rollup


def test_rfm_does_not_depend_on_partitioning(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/invoice_lines.parquet")
    a = rfm_table(clean_invoice_lines(lines.repartition(1)))
    b = rfm_table(clean_invoice_lines(lines.repartition(13)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_media_job_rejects_non_binary_label(spark):
    df = spark.createDataFrame([("a", "2"), ("b", "yes")], "customer_id string, churned string")
    with pytest.raises(Exception) as err:
        clean_media(df).collect()
    assert "not yes/no/1/0" in str(err.value)
    assert {r.churned for r in clean_media(df, binary=False).collect()} == {2, 1}


def test_more_periods_are_dealt_into_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(subscriptions, "PERIODS_PER_TASK", 10)
    day = "DATE '2024-01-15'"
    periods = spark.range(95).selectExpr("id AS period_id", "'media' AS domain", "CAST(id AS string) AS customer", f"{day} AS start_date", "CAST(NULL AS date) AS end_date", "9.0D AS monthly_fee")
    text = plan_text(subscriptions.departures_after_changes(periods, datetime.date(2024, 6, 1)))
    assert re.search(r"hashpartitioning\(.*customer#\d+, 10\), REPARTITION_BY_NUM", text)

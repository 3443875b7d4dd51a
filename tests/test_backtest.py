"""The shop's backtest on made-up invoice lines."""

import datetime as dt
import random

import pytest

from retainkit.operators.models import ForestParams
from retainkit.plans.backtest import backtest, customers_at, forecast_churn

LIGHT = ForestParams(num_trees=20, max_depth=4)
END = dt.datetime(2024, 12, 1)
SCHEMA = "InvoiceNo string, StockCode string, Quantity int, InvoiceDate timestamp_ntz, UnitPrice double, CustomerID double, Country string"


def line(customer, days_before_end, n=0):
    return (f"{customer}-{days_before_end}-{n}", "P1", 2, END - dt.timedelta(days=days_before_end), 1.5, float(customer), "UK")


@pytest.fixture(scope="module")
def lines():
    """Odd customers buy every three weeks; even ones stop at some time."""
    pick, rows = random.Random(1), [line(1, 0)]
    for customer in range(2, 160):
        last = 0 if customer % 2 else pick.randrange(20, 330)
        rows += [line(customer, d) for d in range(360 - customer % 20, last, -21)]
    return rows


def test_features_stop_at_the_cutoff_and_outcomes_start_there(spark):
    cutoff = END - dt.timedelta(days=100)
    rows = [line(1, 150), line(1, 100), line(2, 101), line(2, 10), line(3, 99), line(4, 130), line(4, 10.5)]
    got = {r.CustomerID: r for r in customers_at(spark.createDataFrame(rows, SCHEMA).selectExpr("* EXCEPT (CustomerID)", "bigint(CustomerID) AS CustomerID", "Quantity * UnitPrice AS TotalPrice"), cutoff).collect()}
    assert set(got) == {1, 2, 4}
    assert (got[1].Frequency, got[1].Recency, got[1].actual) == (1, 50, 0)  # bought at the cut-off itself
    assert (got[2].Recency, got[2].actual) == (1, 1)  # 90 days on counts no more
    assert got[4].actual == 0


def test_score_foresees_and_ignores_later_lines(spark, lines):
    scored, report = backtest(spark.createDataFrame(lines, SCHEMA), LIGHT)
    assert report.first().auc > 0.9 and report.first().customers == scored.count()
    first = {r.CustomerID: r.ChurnProb for r in scored.collect()}
    later = lines + [line(c, d) for c in range(2, 160, 2) for d in (80, 5)]
    again = {r.CustomerID: r.ChurnProb for r in backtest(spark.createDataFrame(later, SCHEMA), LIGHT)[0].collect()}
    assert again == first


def test_one_outcome_or_no_past(spark, lines):
    present = spark.range(3)
    past = spark.createDataFrame([(1, 1)], "id int, actual int")
    assert {r.ChurnProb for r in forecast_churn(past, present).collect()} == {1.0}
    assert {r.ChurnProb for r in forecast_churn(past.limit(0), present).collect()} == {None}
    assert backtest(spark.createDataFrame([], SCHEMA), LIGHT)[0].count() == 0

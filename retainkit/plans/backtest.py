"""Does the churn score foresee who stops buying?

A forest learns from what customers had done by an earlier date and whether they bought in the
days after it.  It then scores all customers as they stood at a later date.  What these did next
shows how good the score is.  Nothing from after a date reaches the features of that date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainkit.operators.features import assemble, fit_feature_spec
from retainkit.operators.invoices import clean_invoice_lines
from retainkit.operators.models import ForestParams, class1_probability, fit_forest
from retainkit.operators.rfm import CHURN_DAYS, customer_rollup, label_rollup, snapshot_frame
from retainkit.operators.split import balanced_weights
from retainkit.plans.churn import auc_of
from retainkit.session import fresh_path, table_checkpoint
from retainkit.sources.documents import write_json_document
from retainkit.sources.tables import read_table

NUMERIC = ("Recency", "Frequency", "Monetary", "AvgOrderValue", "ProductDiversity", "TenureDays")


def customers_at(clean: DataFrame, cutoff: dt.datetime, days: int = CHURN_DAYS) -> DataFrame:
    """RFM features of every customer from lines before ``cutoff``, and what came after.

    ``actual`` is 1 if the customer buys nothing in the ``days`` from the cut-off on, else 0.
    """
    at = lambda time: F.lit(str(time)).cast("timestamp_ntz")
    features = label_rollup(customer_rollup(clean.filter(F.col("InvoiceDate") < at(cutoff))), cutoff).drop("Churn")
    after = (F.col("InvoiceDate") >= at(cutoff)) & (F.col("InvoiceDate") < at(cutoff + dt.timedelta(days=days)))
    buyers = clean.filter(after).select("CustomerID").distinct().withColumn("bought", F.lit(True))
    return features.join(buyers, "CustomerID", "left").withColumn("actual", F.col("bought").isNull().cast("int")).drop("bought")


def forecast_churn(past: DataFrame, present: DataFrame, params: ForestParams = ForestParams()) -> DataFrame:
    """``present`` with ChurnProb from a class-balanced forest fitted on ``past``.

    If all past customers share one outcome, that is the probability; without any it is null.
    """
    outcomes = [r[0] for r in past.select("actual").distinct().collect()]
    if len(outcomes) < 2:
        return present.withColumn("ChurnProb", F.lit(float(outcomes[0]) if outcomes else None).cast("double"))
    coding = fit_feature_spec(past, list(NUMERIC), ["Country"])
    forest = fit_forest(balanced_weights(assemble(past, coding), "actual"), "actual", params)
    return class1_probability(forest, assemble(present, coding), "ChurnProb").drop("features")


def backtest(lines: DataFrame, params: ForestParams = ForestParams(), days: int = CHURN_DAYS) -> tuple[DataFrame, DataFrame]:
    """Customers scored ``days`` before the snapshot by a forest fitted twice as long before it.

    Returns them with their features, actual and ChurnProb, and one row with both dates, the
    number of customers and the AUC.  The snapshot is the latest purchase plus a day.
    """
    clean = clean_invoice_lines(lines)
    snapshot = snapshot_frame(clean).first()[0] or dt.datetime.max
    fitted_at, scored_at = (snapshot - dt.timedelta(days=n * days) for n in (2, 1))
    past, present = (table_checkpoint(customers_at(clean, t, days)) for t in (fitted_at, scored_at))
    scored = table_checkpoint(forecast_churn(past, present, params))
    report = [(fitted_at, scored_at, scored.count(), auc_of(scored, "ChurnProb", "actual", "CustomerID"))]
    return scored, lines.sparkSession.createDataFrame(report, "fitted_at timestamp_ntz, scored_at timestamp_ntz, customers bigint, auc double")


def retail_churn_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The shop's backtest; dates and AUC are written beside it as JSON."""
    scored, report = backtest(read_table(spark, folder, "invoice_lines"))
    write_json_document(report, fresh_path(spark, "retail_churn_backtest"))
    return scored.select("CustomerID", "Recency", "Frequency", "Monetary", "actual", "ChurnProb")

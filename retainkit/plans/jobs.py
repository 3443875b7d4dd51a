"""Running the domain jobs against a folder of source tables.

A fitted job is remembered per Spark application and version of its input table, so the
reports that read one job's results (summary, drivers, findings, comparison)
reuse one fit instead of refitting.  A table that changes is fitted anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retainkit.plans.churn import ChurnParams, ChurnResult, run_churn
from retainkit.plans.domains import DOMAINS
from retainkit.plans.summaries import churn_summary
from retainkit.plans.uplift import UpliftParams, UpliftResult, run_uplift, uplift_summary
from retainkit.session import fresh_path, reliable_checkpoint
from retainkit.sources.documents import write_json_document, write_scored_table
from retainkit.sources.tables import read_table, table_path, table_version

# Source table of each domain.
SOURCE_TABLES = {
    "telco": "telco_subscribers",
    "media": "media_subscribers",
    "retail": "invoice_lines",
    "campaign": "email_campaign",
}

_RESULTS: dict = {}


def forget_results() -> None:
    _RESULTS.clear()


def _key(spark: SparkSession, kind: str, folder: str, domain: str, params):
    version = table_version(spark, table_path(folder, SOURCE_TABLES[domain]))
    return spark.sparkContext.applicationId, kind, folder, domain, version, params


def churn_result(spark: SparkSession, folder: str, domain: str, params: ChurnParams = ChurnParams()) -> ChurnResult:
    key = _key(spark, "churn", folder, domain, params)
    if key not in _RESULTS:
        raw = read_table(spark, folder, SOURCE_TABLES[domain])
        _RESULTS[key] = run_churn(raw, DOMAINS[domain], params)
    return _RESULTS[key]


def uplift_result(spark: SparkSession, folder: str, params: UpliftParams = UpliftParams()) -> UpliftResult:
    key = _key(spark, "uplift", folder, "campaign", params)
    if key not in _RESULTS:
        _RESULTS[key] = run_uplift(read_table(spark, folder, SOURCE_TABLES["campaign"]), params)
    return _RESULTS[key]


def summary_of(spark: SparkSession, folder: str, domain: str, params: ChurnParams = ChurnParams()) -> DataFrame:
    key = _key(spark, "summary", folder, domain, params)
    if key not in _RESULTS:
        _RESULTS[key] = reliable_checkpoint(churn_summary(churn_result(spark, folder, domain, params)))
    return _RESULTS[key]


def publish_churn_job(
    spark: SparkSession, folder: str, domain: str, output_dir: str | None = None, params: ChurnParams = ChurnParams()
) -> tuple[ChurnResult, str]:
    """Run one churn domain; write its scored table, summary and model report (overwriting)."""
    result = churn_result(spark, folder, domain, params)
    out = output_dir or fresh_path(spark, f"{domain}_churn")
    write_churn_result(result, result.output(), summary_of(spark, folder, domain, params), out)
    return result, out


def write_churn_result(result: ChurnResult, scored: DataFrame, summary: DataFrame, out: str) -> None:
    write_scored_table(scored, f"{out}/scored")
    write_json_document(summary, f"{out}/summary")
    write_json_document(result.holdout_report(), f"{out}/model_report")


def publish_uplift_job(
    spark: SparkSession, folder: str, output_dir: str | None = None, params: UpliftParams = UpliftParams()
) -> tuple[UpliftResult, str]:
    """Run the uplift study and write holdout scores and its summary (overwriting)."""
    result = uplift_result(spark, folder, params)
    out = output_dir or fresh_path(spark, "uplift")
    write_scored_table(
        result.holdout.select("row_id", "actual_treatment", "actual_conversion", "uplift_score", "plain_response_score"),
        f"{out}/scored",
    )
    write_json_document(uplift_summary(result), f"{out}/summary")
    return result, out

"""Campaign queries: treatment, measured lift, the uplift models and their summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retainkit.operators.targeting import lift_by_group
from retainkit.plans.jobs import publish_uplift_job, uplift_result
from retainkit.plans.uplift import load_models, save_models, score_with, uplift_summary, with_treatment
from retainkit.session import fresh_path
from retainkit.sources.tables import read_table


def _campaign(spark: SparkSession, folder: str) -> DataFrame:
    return with_treatment(read_table(spark, folder, "email_campaign"))


def treatment_flag(spark: SparkSession, folder: str) -> DataFrame:
    return _campaign(spark, folder).select("row_id", "treatment")


def treatment_lift(spark: SparkSession, folder: str) -> DataFrame:
    return lift_by_group(_campaign(spark, folder), "treatment", "conversion", "zip_code")


def uplift_t_learner(spark: SparkSession, folder: str) -> DataFrame:
    return uplift_result(spark, folder).holdout.select("row_id", "p_treated", "p_control", "uplift_score")


def plain_response_score(spark: SparkSession, folder: str) -> DataFrame:
    return uplift_result(spark, folder).holdout.select("row_id", "plain_response_score")


def uplift_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    return uplift_summary(uplift_result(spark, folder))


def uplift_qini(spark: SparkSession, folder: str) -> DataFrame:
    """Qini points of the holdout uplift ranking with the area over random targeting."""
    from pyspark.sql import functions as F

    from retainkit.operators.targeting import qini_area, qini_points

    ranks = uplift_result(spark, folder).ranks
    points = qini_points(ranks, "actual_treatment", "actual_conversion")
    return points.crossJoin(qini_area(points)).orderBy("tile").select(
        "tile", "rows", "qini", "random", F.col("qini_area")
    )


def uplift_campaign_job(spark: SparkSession, folder: str) -> DataFrame:
    result, _ = publish_uplift_job(spark, folder)
    return result.holdout.select("row_id", "actual_treatment", "actual_conversion", "uplift_score", "plain_response_score")


def campaign_holdout_scoring(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Save the fitted uplift models, reload them and score every campaign row."""
    path = model_dir or fresh_path(spark, "uplift_models")
    save_models(uplift_result(spark, folder).models, path)
    models = load_models(spark, path)
    rows = read_table(spark, folder, "email_campaign")
    return score_with(models, rows).select("row_id", "uplift_score", "plain_response_score")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names).

TREATMENT_FLAG_SQL = """
SELECT row_id, CAST(segment IS DISTINCT FROM 'No E-Mail' AS INTEGER) AS treatment FROM email_campaign"""

TREATMENT_LIFT_SQL = """
WITH c AS (SELECT *, CAST(segment IS DISTINCT FROM 'No E-Mail' AS INTEGER) AS t FROM email_campaign)
SELECT 'all' AS grp, CAST(sum(t) AS BIGINT) AS treated, CAST(sum(1 - t) AS BIGINT) AS control,
       avg(CASE WHEN t = 1 THEN conversion END) - avg(CASE WHEN t = 0 THEN conversion END) AS lift
FROM c
UNION ALL
SELECT zip_code, CAST(sum(t) AS BIGINT), CAST(sum(1 - t) AS BIGINT),
       avg(CASE WHEN t = 1 THEN conversion END) - avg(CASE WHEN t = 0 THEN conversion END)
FROM c WHERE zip_code IS NOT NULL GROUP BY zip_code"""

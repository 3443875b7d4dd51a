"""Subscriber queries: telecom and video-streaming cleaning, segments, models, jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainkit.functions.cleaning import numeric_or_zero
from retainkit.operators.features import fit_feature_spec, long_feature_matrix
from retainkit.operators.rates import rate_by_group
from retainkit.operators.split import balanced_weights
from retainkit.plans.churn import ChurnParams, segment_customers
from retainkit.plans.domains import MEDIA, TELCO, clean_media, clean_telco
from retainkit.plans.jobs import churn_result, publish_churn_job
from retainkit.operators.features import standardize
from retainkit.session import fresh_path, table_checkpoint
from retainkit.sources.documents import write_json_document
from retainkit.sources.tables import read_table


def _telco(spark: SparkSession, folder: str) -> DataFrame:
    return clean_telco(read_table(spark, folder, "telco_subscribers"))


def _media(spark: SparkSession, folder: str, binary: bool = True) -> DataFrame:
    return clean_media(read_table(spark, folder, "media_subscribers"), binary)


def telco_clean(spark: SparkSession, folder: str) -> DataFrame:
    return _telco(spark, folder).select(
        "customerID", "tenure", "MonthlyCharges", "TotalCharges", "Churn", "ServiceCount", "Contract", "InternetService"
    )


def total_charges_numeric(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, "telco_subscribers")
    return raw.select("customerID", "tenure", numeric_or_zero("TotalCharges").alias("TotalCharges"))


def service_count(spark: SparkSession, folder: str) -> DataFrame:
    return _telco(spark, folder).select("customerID", "ServiceCount")


def media_label_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return _media(spark, folder, binary=False).select("customer_id", F.col("churned").cast("int").alias("churned"))


def churn_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    return rate_by_group(_media(spark, folder, binary=False), "subscription_type", "churned", "subscribers", "churn_rate")


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    cols = list(TELCO.cluster_features)
    z, _ = standardize(_telco(spark, folder), cols)
    return z.select("customerID", *[f"z_{c}" for c in cols])


def _telco_segments(spark: SparkSession, folder: str):
    return segment_customers(table_checkpoint(_telco(spark, folder)), TELCO, ChurnParams())


def kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segment per subscriber; the within-segment sum of squares is written beside it as JSON."""
    seg = _telco_segments(spark, folder)
    record = spark.createDataFrame([(seg.within_ss, seg.start_costs)], "within_ss double, start_costs array<double>")
    write_json_document(record, fresh_path(spark, "telco_segments"))
    return seg.frame.select("customerID", "Segment")


def telco_segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    seg = _telco_segments(spark, folder).frame
    return (
        seg.groupBy(F.col("Segment").alias("segment"))
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.avg(F.col("Churn").cast("double")).alias("churn_rate"),
            F.avg("tenure").alias("avg_tenure"),
            F.avg("ServiceCount").alias("avg_service_count"),
            F.avg("MonthlyCharges").alias("avg_monthly_charges"),
            F.avg("TotalCharges").alias("avg_total_charges"),
        )
        .orderBy("segment")
    )


def media_segments(spark: SparkSession, folder: str) -> DataFrame:
    seg = segment_customers(table_checkpoint(_media(spark, folder, binary=False)), MEDIA, ChurnParams()).frame
    return (
        seg.groupBy(F.col("Segment").alias("segment"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg(F.col("churned").cast("double")).alias("churn_rate"),
            F.avg("last_login_days").alias("avg_recency_days"),
            F.avg("watch_hours").alias("avg_frequency"),
            F.avg("monthly_fee").alias("avg_monetary"),
        )
        .orderBy("segment")
    )


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    telco = table_checkpoint(_telco(spark, folder))
    spec = fit_feature_spec(telco, list(TELCO.numeric_features), list(TELCO.categorical_features))
    return long_feature_matrix(telco, "customerID", spec)


def balanced_weights_query(spark: SparkSession, folder: str) -> DataFrame:
    telco = _telco(spark, folder).select("customerID", F.col("Churn").alias("label"))
    return balanced_weights(telco, "label").select("customerID", "label", "weight")


def churn_logistic(spark: SparkSession, folder: str) -> DataFrame:
    res = churn_result(spark, folder, "telco")
    return res.logistic_holdout.select("customerID", "p")


def churn_forest(spark: SparkSession, folder: str) -> DataFrame:
    res = churn_result(spark, folder, "telco")
    return res.scored.select("customerID", F.col("ChurnProb").alias("p"), "is_test")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    return churn_result(spark, folder, "telco").importances


def telco_churn_job(spark: SparkSession, folder: str) -> DataFrame:
    result, _ = publish_churn_job(spark, folder, "telco")
    return result.output()


def media_churn_job(spark: SparkSession, folder: str) -> DataFrame:
    result, _ = publish_churn_job(spark, folder, "media")
    return result.output()


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names).

TELCO_CLEAN_CTE = """
t AS (SELECT DISTINCT * FROM telco_subscribers),
tc AS (
    SELECT *,
           coalesce(CASE WHEN isnan(try_cast(trim(TotalCharges) AS DOUBLE)) THEN 0.0
                         ELSE try_cast(trim(TotalCharges) AS DOUBLE) END, 0.0) AS tc_num,
           CAST(Churn IS NOT DISTINCT FROM 'Yes' AS INTEGER) AS churn_flag,
           CAST((PhoneService IS NOT DISTINCT FROM 'Yes')::INT + (MultipleLines IS NOT DISTINCT FROM 'Yes')::INT
              + (OnlineSecurity IS NOT DISTINCT FROM 'Yes')::INT + (OnlineBackup IS NOT DISTINCT FROM 'Yes')::INT
              + (DeviceProtection IS NOT DISTINCT FROM 'Yes')::INT + (TechSupport IS NOT DISTINCT FROM 'Yes')::INT
              + (StreamingTV IS NOT DISTINCT FROM 'Yes')::INT + (StreamingMovies IS NOT DISTINCT FROM 'Yes')::INT
              AS INTEGER) AS service_count
    FROM t
)"""

TELCO_CLEAN_SQL = "WITH" + TELCO_CLEAN_CTE + """
SELECT customerID, tenure, MonthlyCharges, tc_num AS TotalCharges, churn_flag AS Churn,
       service_count AS ServiceCount, Contract, InternetService
FROM tc"""

TOTAL_CHARGES_NUMERIC_SQL = """
SELECT customerID, tenure,
       coalesce(CASE WHEN isnan(try_cast(trim(TotalCharges) AS DOUBLE)) THEN 0.0
                     ELSE try_cast(trim(TotalCharges) AS DOUBLE) END, 0.0) AS TotalCharges
FROM telco_subscribers"""

SERVICE_COUNT_SQL = "WITH" + TELCO_CLEAN_CTE + """
SELECT customerID, service_count AS ServiceCount FROM tc"""

MEDIA_LABEL_CTE = """
m AS (SELECT DISTINCT * FROM media_subscribers),
ml AS (
    SELECT *, CASE lower(regexp_replace(churned, '^\\s+|\\s+$', '', 'g'))
                  WHEN 'yes' THEN 1 WHEN 'no' THEN 0
                  ELSE CAST(lower(regexp_replace(churned, '^\\s+|\\s+$', '', 'g')) AS INTEGER) END AS label
    FROM m
)"""

MEDIA_LABEL_NORMALIZE_SQL = "WITH" + MEDIA_LABEL_CTE + """
SELECT customer_id, label AS churned FROM ml"""

CHURN_BY_PLAN_SQL = "WITH" + MEDIA_LABEL_CTE + """
SELECT subscription_type, count(*) AS subscribers, avg(label) AS churn_rate
FROM ml WHERE subscription_type IS NOT NULL GROUP BY subscription_type"""

STANDARDIZE_FEATURES_SQL = "WITH" + TELCO_CLEAN_CTE + """,
s AS (
    SELECT avg(tenure) AS m1, stddev_pop(tenure) AS s1, avg(service_count) AS m2, stddev_pop(service_count) AS s2,
           avg(MonthlyCharges) AS m3, stddev_pop(MonthlyCharges) AS s3, avg(tc_num) AS m4, stddev_pop(tc_num) AS s4
    FROM tc
)
SELECT customerID,
       CASE WHEN s1 = 0 THEN 0.0 ELSE (tenure - m1) / s1 END AS z_tenure,
       CASE WHEN s2 = 0 THEN 0.0 ELSE (service_count - m2) / s2 END AS z_ServiceCount,
       CASE WHEN s3 = 0 THEN 0.0 ELSE (MonthlyCharges - m3) / s3 END AS z_MonthlyCharges,
       CASE WHEN s4 = 0 THEN 0.0 ELSE (tc_num - m4) / s4 END AS z_TotalCharges
FROM tc CROSS JOIN s"""

BALANCED_WEIGHTS_SQL = "WITH" + TELCO_CLEAN_CTE + """,
c AS (SELECT churn_flag, count(*) AS k FROM tc GROUP BY churn_flag),
n AS (SELECT count(*) AS n FROM tc)
SELECT customerID, churn_flag AS label, CAST(n.n AS DOUBLE) / (2 * c.k) AS weight
FROM tc JOIN c USING (churn_flag) CROSS JOIN n"""


def _feature_matrix_sql() -> str:
    numeric = [
        ("SeniorCitizen", "SeniorCitizen"),
        ("tenure", "tenure"),
        ("ServiceCount", "service_count"),
        ("MonthlyCharges", "MonthlyCharges"),
        ("TotalCharges", "tc_num"),
    ]
    cats = list(TELCO.categorical_features)
    num_rows = " UNION ALL ".join(
        f"SELECT customerID, {i + 1} AS position, '{name}' AS feature, CAST({expr} AS DOUBLE) AS value FROM tc"
        for i, (name, expr) in enumerate(numeric)
    )
    long_values = " UNION ALL ".join(
        f"SELECT customerID, {i} AS ci, '{c}' AS col, {c} AS v FROM tc" for i, c in enumerate(cats)
    )
    return (
        "WITH" + TELCO_CLEAN_CTE + f""",
longv AS ({long_values}),
lv AS (
    SELECT ci, col, v AS lvl, row_number() OVER (PARTITION BY ci ORDER BY v) AS r
    FROM (SELECT DISTINCT ci, col, v FROM longv WHERE v IS NOT NULL)
),
feat AS (
    SELECT ci, col, lvl, {len(numeric)} + row_number() OVER (ORDER BY ci, r) AS position FROM lv WHERE r > 1
)
SELECT customerID, CAST(position AS INTEGER) AS position, feature, value FROM ({num_rows})
UNION ALL
SELECT longv.customerID, CAST(feat.position AS INTEGER), feat.col || '_' || feat.lvl,
       CASE WHEN longv.v IS NOT DISTINCT FROM feat.lvl THEN 1.0 ELSE 0.0 END
FROM longv JOIN feat ON longv.ci = feat.ci"""
    )


FEATURE_MATRIX_SQL = _feature_matrix_sql()

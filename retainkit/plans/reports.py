"""Cross-domain reports and the multi-domain run that publishes one document."""

from __future__ import annotations

import datetime as _dt
import traceback
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retainkit.operators.models import top_drivers as rank_drivers
from retainkit.operators.rates import overall_rate
from retainkit.operators.split import stratified_holdout
from retainkit.plans.churn import ChurnParams
from retainkit.plans.domains import clean_media, clean_telco
from retainkit.plans.jobs import SOURCE_TABLES, churn_result, publish_churn_job, publish_uplift_job, summary_of, uplift_result
from retainkit.plans.retail import customers
from retainkit.plans.summaries import calibration_table, churn_findings, clv_by_segment, comparison_from_summaries
from retainkit.plans.uplift import uplift_findings, uplift_summary, with_treatment
from retainkit.session import fresh_path, output_root
from retainkit.sources.documents import read_json_document, write_json_document
from retainkit.sources.invoice_files import parse_invoice_csv, parse_invoice_workbooks
from retainkit.sources.tables import read_table, table_path, table_version

T_ = TypeVar("T_")

CHURN_DOMAINS = ("telco", "media", "retail")
MEDIA_SKIPPED = "skipped (no CSV path provided)"

RUN_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("generated_at", T.TimestampType()),
        T.StructField("domains", T.MapType(T.StringType(), T.StringType())),
        T.StructField("domain_errors", T.MapType(T.StringType(), T.StringType())),
        T.StructField("uplift", T.StringType()),
        T.StructField("uplift_error", T.StringType()),
        T.StructField("cross_domain_comparison", T.StringType()),
    ]
)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def overall_rates(spark: SparkSession, folder: str) -> DataFrame:
    telco = clean_telco(read_table(spark, folder, "telco_subscribers"))
    media = clean_media(read_table(spark, folder, "media_subscribers"), binary=False)
    campaign = with_treatment(read_table(spark, folder, "email_campaign"))
    return _union(
        [
            overall_rate(telco, "Churn", "telco", "churn"),
            overall_rate(media, "churned", "media", "churn"),
            overall_rate(customers(spark, folder), "Churn", "retail", "churn"),
            overall_rate(campaign, "treatment", "campaign", "treatment"),
            overall_rate(campaign, "conversion", "campaign", "conversion"),
        ]
    )


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and test rows per (split, stratum) after marking each row ``is_test``."""
    telco = clean_telco(read_table(spark, folder, "telco_subscribers")).select("customerID", "Churn")
    campaign = with_treatment(read_table(spark, folder, "email_campaign")).select("row_id", "treatment")
    marked = [
        ("telco", stratified_holdout(telco, "customerID", "Churn", 0.25)[0], "Churn"),
        ("campaign", stratified_holdout(campaign, "row_id", "treatment", 0.3)[0], "treatment"),
    ]
    return _union(
        [
            df.groupBy(F.col(stratum).cast("int").alias("stratum"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("is_test").cast("bigint")).alias("test_rows"))
            .select(F.lit(name).alias("split"), "stratum", "rows", "test_rows")
            for name, df, stratum in marked
        ]
    )


def churn_scores(spark: SparkSession, folder: str) -> DataFrame:
    frames = []
    for d in CHURN_DOMAINS:
        res = churn_result(spark, folder, d)
        frames.append(
            res.scored.select(
                F.lit(d).alias("domain"),
                F.col(res.spec.key).cast("string").alias("customer"),
                "ChurnProb",
                "is_test",
            )
        )
    return _union(frames)


def top_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return _union(
        [
            rank_drivers(churn_result(spark, folder, d).importances, 10).select(
                F.lit(d).alias("domain"), "position", "feature", "importance"
            )
            for d in CHURN_DOMAINS
        ]
    )


def churn_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _union([summary_of(spark, folder, d) for d in CHURN_DOMAINS])


def retention_findings(spark: SparkSession, folder: str) -> DataFrame:
    frames = [churn_findings(churn_result(spark, folder, d)) for d in CHURN_DOMAINS]
    frames.append(uplift_findings(uplift_result(spark, folder)))
    return _union(frames)


def calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Observed churn rate per decile of the forest probability, every churn domain."""
    return _union([calibration_table(churn_result(spark, folder, d)) for d in CHURN_DOMAINS])


def holdout_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Classification report of both trained churn models, every churn domain."""
    return _union([churn_result(spark, folder, d).holdout_report() for d in CHURN_DOMAINS])


def segment_value(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime value mean, total and share per k-means segment, every churn domain."""
    return _union([clv_by_segment(churn_result(spark, folder, d)) for d in CHURN_DOMAINS])


def guarded(action: Callable[[], T_]) -> tuple[T_ | None, str | None]:
    """The action's result, or what went wrong: one domain must not stop the others."""
    try:
        return action(), None
    except Exception as exc:
        traceback.print_exc()
        return None, f"{type(exc).__name__}: {exc}".strip()


def cross_domain_comparison(spark: SparkSession, folder: str, params: ChurnParams = ChurnParams()) -> DataFrame:
    """The domains that finish, side by side; those without input or with an unreadable one are left out."""
    there = [d for d in CHURN_DOMAINS if table_version(spark, table_path(folder, SOURCE_TABLES[d]))]
    finished = [summary for d in there if (summary := guarded(lambda: summary_of(spark, folder, d, params))[0])]
    if not finished:
        raise ValueError(f"no churn domain of {folder} could be run")
    return comparison_from_summaries(_union(finished))


def run_all_domains(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    include_media: bool | None = None,
    params: ChurnParams = ChurnParams(),
) -> tuple[DataFrame, str]:
    """Run telco, retail, uplift, then media (when its input is supplied); publish one document.

    Each domain runs inside its own guard and is materialized there (Spark is
    lazy), so a failure is recorded as that domain's error and the rest finish.
    Returns the one-row run document and the folder it was written to.
    """
    out = output_dir or fresh_path(spark, "run")
    if include_media is None:
        include_media = table_version(spark, table_path(folder, SOURCE_TABLES["media"])) is not None
    summaries: dict[str, str | None] = {d: None for d in CHURN_DOMAINS}
    errors: dict[str, str | None] = {d: None for d in CHURN_DOMAINS}
    finished: list[DataFrame] = []

    as_text = lambda record: record.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).first()[0]

    def publish(d: str) -> str:
        publish_churn_job(spark, folder, d, f"{out}/{d}", params)
        summary = summary_of(spark, folder, d, params)
        text = as_text(summary)
        finished.append(summary)
        return text

    def run_domain(d: str) -> None:
        summaries[d], errors[d] = guarded(lambda: publish(d))

    run_domain("telco")
    run_domain("retail")
    uplift_text, uplift_error = guarded(lambda: as_text(uplift_summary(publish_uplift_job(spark, folder, f"{out}/uplift")[0])))
    if include_media:
        run_domain("media")
    else:
        errors["media"] = MEDIA_SKIPPED

    if finished:
        comp = comparison_from_summaries(_union(finished))
        comparison = comp.agg(F.to_json(F.collect_list(F.struct(*comp.columns)), {"ignoreNullFields": "false"})).first()[0]
    else:
        comparison = "[]"
    doc = spark.createDataFrame(
        [(_dt.datetime.now(_dt.timezone.utc), summaries, errors, uplift_text, uplift_error, comparison)],
        RUN_DOCUMENT_SCHEMA,
    )
    publish_run_document(doc, folder, f"{out}/run_document")
    return doc, out


def publish_run_document(doc: DataFrame, folder: str, path: str) -> None:
    """Write the document to ``path`` and note it as the latest one of ``folder``."""
    write_json_document(doc, path)
    published = doc.select(F.lit(folder).alias("folder"), "generated_at", F.lit(path).alias("path"))
    published.coalesce(1).write.mode("append").parquet(_published_runs(doc.sparkSession))


def _published_runs(spark: SparkSession) -> str:
    """The table of all published run documents: folder, generated_at, path."""
    return f"{output_root(spark)}/published_runs"


def last_run_document(spark: SparkSession, folder: str) -> DataFrame:
    """The document that the latest multi-domain run over ``folder`` published; no row without one.

    Only the document is read: no domain runs again, and the source tables may be gone.
    """
    runs = _published_runs(spark)
    path = None
    if table_version(spark, runs):
        path = spark.read.parquet(runs).filter(F.col("folder") == folder).agg(F.max_by("path", "generated_at")).first()[0]
    return read_json_document(spark, path, RUN_DOCUMENT_SCHEMA) if path else spark.createDataFrame([], RUN_DOCUMENT_SCHEMA)


def multi_domain_run(spark: SparkSession, folder: str) -> DataFrame:
    doc, _ = run_all_domains(spark, folder)
    return doc


def workbook_invoice_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return parse_invoice_workbooks(read_table(spark, folder, "source_files"))


def csv_invoice_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return parse_invoice_csv(read_table(spark, folder, "source_files"))




# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names).

def _overall_rates_sql() -> str:
    from retainkit.plans.retail import RFM_CTE
    from retainkit.plans.subscribers import MEDIA_LABEL_CTE, TELCO_CLEAN_CTE

    return (
        "WITH" + TELCO_CLEAN_CTE + "," + MEDIA_LABEL_CTE + "," + RFM_CTE + """,
camp AS (SELECT *, CAST(segment IS DISTINCT FROM 'No E-Mail' AS INTEGER) AS t FROM email_campaign)
SELECT 'telco' AS domain, 'churn' AS rate_name, count(*) AS n, avg(churn_flag) AS rate FROM tc
UNION ALL SELECT 'media', 'churn', count(*), avg(label) FROM ml
UNION ALL SELECT 'retail', 'churn', count(*), avg(Churn) FROM rfm
UNION ALL SELECT 'campaign', 'treatment', count(*), avg(t) FROM camp
UNION ALL SELECT 'campaign', 'conversion', count(*), avg(conversion) FROM camp"""
    )


OVERALL_RATES_SQL = _overall_rates_sql()


def _holdout_sizes_sql() -> str:
    from retainkit.plans.subscribers import TELCO_CLEAN_CTE

    # test rows T = ceil(n x pct / 100) in integers; floor shares, then largest remainders
    return (
        "WITH" + TELCO_CLEAN_CTE + """,
strata AS (
    SELECT 'telco' AS split, churn_flag AS stratum, count(*) AS rows, 25 AS pct FROM tc GROUP BY churn_flag
    UNION ALL
    SELECT 'campaign', CAST(segment IS DISTINCT FROM 'No E-Mail' AS INTEGER), count(*), 30 FROM email_campaign GROUP BY 2
),
tot AS (SELECT split, sum(rows) AS n, (sum(rows) * max(pct) + 99) // 100 AS t FROM strata GROUP BY split),
share AS (
    SELECT s.split, s.stratum, s.rows, (tot.t * s.rows) // tot.n AS base, (tot.t * s.rows) % tot.n AS rem, tot.t
    FROM strata s JOIN tot USING (split)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY split ORDER BY rem DESC, stratum ASC) AS rr,
           t - sum(base) OVER (PARTITION BY split) AS left_over
    FROM share
)
SELECT split, stratum, CAST(rows AS BIGINT) AS rows,
       CAST(base + CASE WHEN rr <= left_over THEN 1 ELSE 0 END AS BIGINT) AS test_rows
FROM ranked"""
    )


HOLDOUT_SIZES_SQL = _holdout_sizes_sql()

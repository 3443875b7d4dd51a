"""Queries over subscription periods: revenue movements, survival curves, agreement with exports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainkit.functions.cleaning import readable_label, yes_flag
from retainkit.operators.subscriptions import departures_after_changes, disagreements, revenue_movements, survival_curves
from retainkit.sources.tables import read_table

#: The day on which the subscriber exports were drawn.
EXPORT_DAY = _dt.date(2024, 12, 1)
#: The last month whose following six months are known by then.
LAST_FOLLOWED_MONTH = _dt.date(2024, 6, 1)


def recurring_revenue_movements(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_movements(read_table(spark, folder, "subscription_periods"))


def subscriber_survival(spark: SparkSession, folder: str) -> DataFrame:
    return survival_curves(read_table(spark, folder, "subscription_periods"), EXPORT_DAY)


def fee_change_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Departures within six months of a fee change, next to those expected without it."""
    return departures_after_changes(read_table(spark, folder, "subscription_periods"), LAST_FOLLOWED_MONTH)


def subscription_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Telecom and media subscribers whose exported label or fee their periods contradict."""
    telco = read_table(spark, folder, "telco_subscribers").select(
        F.lit("telco").alias("domain"), F.col("customerID").alias("customer"), yes_flag("Churn").alias("label"), F.col("MonthlyCharges").cast("double").alias("fee")
    )
    media = read_table(spark, folder, "media_subscribers").select(
        F.lit("media").alias("domain"), F.col("customer_id").alias("customer"), readable_label("churned").alias("label"), F.col("monthly_fee").cast("double").alias("fee")
    )
    return disagreements(telco.unionByName(media), read_table(spark, folder, "subscription_periods"), EXPORT_DAY)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).  Fees are looked up on every month's first day.

RECURRING_REVENUE_MOVEMENTS_SQL = """
WITH periods AS (SELECT DISTINCT * FROM subscription_periods WHERE monthly_fee > 0),
bounds AS (SELECT date_trunc('month', min(start_date)) AS lo,
                  date_trunc('month', greatest(max(start_date), max(end_date))) + INTERVAL 1 MONTH AS hi FROM periods),
months AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM bounds),
subscribers AS (SELECT DISTINCT domain, customer FROM periods),
fees AS (
    SELECT s.domain, s.customer, m.month,
           coalesce(sum(CAST(p.monthly_fee AS DECIMAL(28, 12))), 0) AS fee
    FROM subscribers s CROSS JOIN months m
    LEFT JOIN periods p ON p.domain = s.domain AND p.customer = s.customer
         AND p.start_date <= m.month AND (p.end_date IS NULL OR m.month < p.end_date)
    GROUP BY ALL
),
steps AS (
    SELECT domain, month, fee, coalesce(lag(fee) OVER w, 0) AS old,
           coalesce(max(fee) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS best
    FROM fees WINDOW w AS (PARTITION BY domain, customer ORDER BY month)
)
SELECT domain, month, CAST(round(sum(old), 2) AS DOUBLE) AS opening,
       CAST(round(sum(CASE WHEN old = 0 AND best = 0 THEN fee ELSE 0 END), 2) AS DOUBLE) AS new_fees,
       CAST(round(sum(CASE WHEN old = 0 AND best > 0 THEN fee ELSE 0 END), 2) AS DOUBLE) AS returned_fees,
       CAST(round(sum(CASE WHEN old > 0 AND fee > old THEN fee - old ELSE 0 END), 2) AS DOUBLE) AS raised,
       CAST(round(sum(CASE WHEN fee > 0 AND fee < old THEN old - fee ELSE 0 END), 2) AS DOUBLE) AS lowered,
       CAST(round(sum(CASE WHEN fee = 0 THEN old ELSE 0 END), 2) AS DOUBLE) AS lost,
       CAST(round(sum(fee), 2) AS DOUBLE) AS closing
FROM steps GROUP BY domain, month HAVING max(abs(fee - old)) >= 0.005"""

SUBSCRIBER_SURVIVAL_SQL = """
WITH people AS (
    SELECT domain, customer, min(start_date) AS joined, max(end_date) AS gone,
           bool_or(end_date IS NULL OR end_date > DATE '2024-12-01') AS there
    FROM (SELECT DISTINCT * FROM subscription_periods)
    WHERE start_date < DATE '2024-12-01' AND (end_date IS NULL OR end_date > start_date)
    GROUP BY domain, customer
),
ages AS (
    SELECT domain, CAST(year(joined) AS INTEGER) AS cohort, there,
           CAST(floor(date_diff('day', joined, CASE WHEN there THEN DATE '2024-12-01' ELSE gone END) / 30) AS INTEGER) AS age
    FROM people
),
leavers AS (SELECT domain, cohort, age AS month, count(*) AS left_count FROM ages WHERE NOT there GROUP BY ALL),
risk AS (
    SELECT l.domain, l.cohort, l.month, l.left_count, count(*) AS at_risk
    FROM leavers l JOIN ages a ON a.domain = l.domain AND a.cohort = l.cohort AND a.age >= l.month
    GROUP BY ALL
)
SELECT r.domain, r.cohort, r.month, r.at_risk, r.left_count,
       (SELECT product(1 - q.left_count / q.at_risk) FROM risk q
        WHERE q.domain = r.domain AND q.cohort = r.cohort AND q.month <= r.month) AS survival
FROM risk r"""

SUBSCRIPTION_RECONCILIATION_SQL = """
WITH exported AS (
    SELECT DISTINCT 'telco' AS domain, customerID AS customer, CAST(Churn IS NOT DISTINCT FROM 'Yes' AS INTEGER) AS label, MonthlyCharges AS fee
    FROM telco_subscribers
    UNION
    SELECT 'media', customer_id, CASE lower(trim(churned)) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 ELSE try_cast(trim(churned) AS INTEGER) END, monthly_fee
    FROM media_subscribers
),
billed AS (
    SELECT domain, customer, CAST(count(*) FILTER (end_date IS NULL OR end_date > DATE '2024-12-01') = 0 AS INTEGER) AS label,
           last(monthly_fee ORDER BY start_date, period_id) AS fee
    FROM subscription_periods GROUP BY domain, customer
),
matched AS (
    SELECT domain, customer, e.label AS exported_label, e.fee AS exported_fee, b.label AS billed_label, b.fee AS billed_fee
    FROM exported e JOIN billed b USING (domain, customer)
)
SELECT domain, customer, 'no periods' AS finding, CAST(NULL AS DOUBLE) AS exported, CAST(NULL AS DOUBLE) AS billed
FROM exported ANTI JOIN billed USING (domain, customer)
UNION ALL SELECT domain, customer, 'not exported', NULL, NULL FROM billed ANTI JOIN exported USING (domain, customer)
UNION ALL SELECT domain, customer, 'label', exported_label, billed_label FROM matched WHERE exported_label IS DISTINCT FROM billed_label
UNION ALL SELECT domain, customer, 'fee', exported_fee, billed_fee FROM matched WHERE abs(exported_fee - billed_fee) >= 0.005"""

FEE_CHANGE_DEPARTURES_SQL = """
WITH periods AS (SELECT DISTINCT * FROM subscription_periods WHERE monthly_fee > 0),
joined AS (SELECT domain, customer, year(min(start_date)) AS joined FROM periods GROUP BY domain, customer),
days AS (
    SELECT CAST(unnest(generate_series((SELECT date_trunc('month', min(start_date)) FROM periods), TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS d
),
fees AS (
    SELECT domain, customer, d, sum(CAST(monthly_fee AS DECIMAL(22, 6))) AS fee
    FROM periods JOIN days ON start_date <= d AND (end_date IS NULL OR end_date > d) GROUP BY ALL
),
steps AS (
    SELECT f.domain, f.d, j.joined, CAST(l.fee IS NULL AS INTEGER) AS gone,
           CASE WHEN f.fee - b.fee >= 0.005 THEN 'raised' WHEN b.fee - f.fee >= 0.005 THEN 'lowered' ELSE 'unchanged' END AS change
    FROM fees f
    JOIN joined j USING (domain, customer)
    JOIN fees b ON b.domain = f.domain AND b.customer = f.customer AND b.d = f.d - INTERVAL 1 MONTH
    LEFT JOIN fees l ON l.domain = f.domain AND l.customer = f.customer AND l.d = f.d + INTERVAL 6 MONTH
    WHERE f.d <= DATE '2024-06-01'
),
peers AS (SELECT domain, d, joined, avg(gone) AS share FROM steps WHERE change = 'unchanged' GROUP BY ALL)
SELECT domain, CAST(year(d) AS INTEGER) AS year, change, count(*) AS changes, sum(gone) AS left_count, sum(share) AS expected_left
FROM steps JOIN peers USING (domain, d, joined) WHERE change <> 'unchanged' GROUP BY ALL"""

"""Shop queries over raw invoice lines: cleaning, RFM, countries, segments, churn job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainkit.operators import invoices as inv
from retainkit.operators.categories import collapse_rare, rate_in_top_categories, top_categories
from retainkit.operators.cohorts import purchase_cohorts as cohorts_of
from retainkit.operators.returns import net_revenue, trace_returns
from retainkit.operators.rfm import RFM_COLUMNS, modal_country, rfm_table, snapshot_frame
from retainkit.operators.spells import purchase_spells as spells_of
from retainkit.plans.churn import ChurnParams, segment_customers
from retainkit.plans.domains import RETAIL
from retainkit.plans.jobs import publish_churn_job
from retainkit.session import fresh_path, reliable_checkpoint
from retainkit.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "invoice_lines")


def customers(spark: SparkSession, folder: str) -> DataFrame:
    """The RFM customer table of a folder's invoice lines (checkpointed)."""
    return rfm_table(inv.clean_invoice_lines(_lines(spark, folder)))


def _countries(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer with its modal country, from the two columns that it takes."""
    clean = inv.clean_invoice_lines(_lines(spark, folder))
    return clean.select("CustomerID").distinct().join(modal_country(clean), "CustomerID", "left")


def invoice_lines_clean(spark: SparkSession, folder: str) -> DataFrame:
    return inv.clean_invoice_lines(_lines(spark, folder))


def drop_null_customers(spark: SparkSession, folder: str) -> DataFrame:
    return inv.lines_per_customer(_lines(spark, folder))


def drop_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    return inv.kept_lines_by_prefix(_lines(spark, folder))


def keep_positive_lines(spark: SparkSession, folder: str) -> DataFrame:
    return inv.positive_line_totals(_lines(spark, folder))


def snapshot_date(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_frame(inv.clean_invoice_lines(_lines(spark, folder)))


def rfm(spark: SparkSession, folder: str) -> DataFrame:
    return customers(spark, folder).select(*RFM_COLUMNS)


def approx_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return rfm_table(inv.clean_invoice_lines(_lines(spark, folder)), approximate=True).select(*RFM_COLUMNS)


def modal_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Modal country of every RFM customer (null when all its countries are null)."""
    return _countries(spark, folder)


def lapsed_customer_value(spark: SparkSession, folder: str) -> DataFrame:
    """Inactive customers (Recency above 90 days) with spend, frequency and tenure."""
    return (
        customers(spark, folder)
        .filter(F.col("Churn") == 1)
        .select("CustomerID", "Recency", "Frequency", "Monetary", "TenureDays", "Country")
    )


def collapse_rare_countries(spark: SparkSession, folder: str) -> DataFrame:
    return collapse_rare(reliable_checkpoint(_countries(spark, folder)), "Country", 8).select("CustomerID", "Country")


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    cust = reliable_checkpoint(_countries(spark, folder))
    parts = [
        top_categories(cust, "Country", k).select(F.lit(k).alias("k"), "position", "Country", "customers")
        for k in (5, 8)
    ]
    return parts[0].unionByName(parts[1])


def churn_by_top_countries(spark: SparkSession, folder: str) -> DataFrame:
    collapsed = reliable_checkpoint(collapse_rare(customers(spark, folder), "Country", 8))
    return rate_in_top_categories(collapsed, "Country", "Churn", 5)


def retail_rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Four k-means RFM segments of the shop's customers, profiled."""
    cust = customers(spark, folder)
    seg = segment_customers(cust, RETAIL, ChurnParams())
    return (
        seg.frame.groupBy(F.col("Segment").alias("segment"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg(F.col("Churn").cast("double")).alias("churn_rate"),
            F.avg("Recency").alias("avg_recency_days"),
            F.avg("Frequency").alias("avg_frequency"),
            F.avg("Monetary").alias("avg_monetary"),
        )
        .orderBy("segment")
    )


def purchase_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Active spells of every customer: who lapsed, and who came back."""
    return spells_of(inv.clean_invoice_lines(_lines(spark, folder)))


def purchase_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly return rate and spend of shop customers by month of first purchase."""
    return cohorts_of(inv.clean_invoice_lines(_lines(spark, folder)))


def publish_net_revenue(spark: SparkSession, folder: str, output_dir: str | None = None) -> tuple[DataFrame, str]:
    """Net revenue per customer; all returns with their buyers are written below the output folder.

    ``traced`` holds returns of a known customer, ``unmatched`` those without a matching purchase.
    """
    clean = inv.clean_invoice_lines(_lines(spark, folder))
    out = output_dir or fresh_path(spark, "net_revenue")
    traced = reliable_checkpoint(trace_returns(read_table(spark, folder, "return_lines"), clean))
    traced.filter("CustomerID IS NOT NULL").write.parquet(f"{out}/traced")
    traced.filter("CustomerID IS NULL").drop("CustomerID").write.parquet(f"{out}/unmatched")
    return net_revenue(clean, traced), out


def net_revenue_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    return publish_net_revenue(spark, folder)[0]


def retail_churn_job(spark: SparkSession, folder: str) -> DataFrame:
    result, _ = publish_churn_job(spark, folder, "retail")
    return result.output()


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names).
# Tests compare each query above with the statement that states its result.

CLEAN_LINES_CTE = """
clean AS (
    SELECT InvoiceNo, StockCode, Quantity, UnitPrice, InvoiceDate, Country,
           CAST(CustomerID AS BIGINT) AS CustomerID,
           CAST(Quantity AS DOUBLE) * UnitPrice AS TotalPrice
    FROM invoice_lines
    WHERE CustomerID IS NOT NULL
      AND NOT coalesce(starts_with(InvoiceNo, 'C'), false)
      AND Quantity > 0 AND UnitPrice > 0
)"""

RFM_CTE = CLEAN_LINES_CTE + """,
snap AS (SELECT max(InvoiceDate) + INTERVAL 1 DAY AS s FROM clean),
modal AS (
    SELECT CustomerID, Country FROM (
        SELECT CustomerID, Country,
               row_number() OVER (PARTITION BY CustomerID ORDER BY count(*) DESC, Country ASC) AS rn
        FROM clean WHERE Country IS NOT NULL GROUP BY CustomerID, Country
    ) WHERE rn = 1
),
agg AS (
    SELECT CustomerID, max(InvoiceDate) AS last_ts, count(DISTINCT InvoiceNo) AS f,
           CAST(sum(CAST(TotalPrice AS DECIMAL(22, 6))) AS DOUBLE) AS m, min(InvoiceDate) AS first_ts,
           count(DISTINCT StockCode) AS pd
    FROM clean GROUP BY CustomerID
),
rfm AS (
    SELECT a.CustomerID,
           CAST(floor((epoch(snap.s) - epoch(a.last_ts)) / 86400) AS INTEGER) AS Recency,
           CAST(a.f AS BIGINT) AS Frequency,
           a.m AS Monetary,
           a.first_ts AS FirstPurchase,
           CAST(a.pd AS BIGINT) AS ProductDiversity,
           modal.Country AS Country,
           CAST(greatest(floor((epoch(snap.s) - epoch(a.first_ts)) / 86400), 1) AS INTEGER) AS TenureDays,
           a.m / a.f AS AvgOrderValue,
           CAST(floor((epoch(snap.s) - epoch(a.last_ts)) / 86400) > 90 AS INTEGER) AS Churn
    FROM agg a CROSS JOIN snap LEFT JOIN modal USING (CustomerID)
)"""

INVOICE_LINES_CLEAN_SQL = "WITH" + CLEAN_LINES_CTE + """
SELECT InvoiceNo, StockCode, Quantity, UnitPrice, InvoiceDate, Country, CustomerID, TotalPrice FROM clean"""

LINES_PER_CUSTOMER_SQL = """
SELECT CAST(CustomerID AS BIGINT) AS CustomerID, count(*) AS lines
FROM invoice_lines WHERE CustomerID IS NOT NULL GROUP BY 1"""

KEPT_LINES_BY_PREFIX_SQL = """
SELECT CASE WHEN InvoiceNo IS NULL THEN NULL
            WHEN left(InvoiceNo, 1) = 'A' THEN 'A'
            WHEN regexp_matches(left(InvoiceNo, 1), '^[0-9]$') THEN 'digit'
            ELSE 'other' END AS prefix,
       count(*) AS lines
FROM invoice_lines
WHERE NOT coalesce(starts_with(InvoiceNo, 'C'), false)
GROUP BY 1"""

POSITIVE_LINE_TOTALS_SQL = """
SELECT count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS units,
       sum(CAST(Quantity AS DOUBLE) * UnitPrice) AS revenue
FROM invoice_lines WHERE Quantity > 0 AND UnitPrice > 0"""

SNAPSHOT_DATE_SQL = "WITH" + CLEAN_LINES_CTE + """
SELECT max(InvoiceDate) + INTERVAL 1 DAY AS snapshot FROM clean"""

RFM_TABLE_SQL = "WITH" + RFM_CTE + """
SELECT * FROM rfm"""

MODAL_COUNTRY_SQL = "WITH" + RFM_CTE + """
SELECT CustomerID, Country FROM rfm"""

LAPSED_CUSTOMER_VALUE_SQL = "WITH" + RFM_CTE + """
SELECT CustomerID, Recency, Frequency, Monetary, TenureDays, Country FROM rfm WHERE Churn = 1"""

COUNTRY_RANK_CTE = RFM_CTE + """,
country_rank AS (
    SELECT Country, count(*) AS customers,
           row_number() OVER (ORDER BY count(*) DESC, Country ASC) AS position
    FROM rfm WHERE Country IS NOT NULL GROUP BY Country
),
collapsed AS (
    SELECT r.CustomerID, r.Churn,
           CASE WHEN c.position <= 8 THEN r.Country ELSE 'Other' END AS Country
    FROM rfm r LEFT JOIN country_rank c ON r.Country = c.Country
)"""

COLLAPSED_COUNTRIES_SQL = "WITH" + COUNTRY_RANK_CTE + """
SELECT CustomerID, Country FROM collapsed"""

TOP_COUNTRIES_SQL = "WITH" + COUNTRY_RANK_CTE + """
SELECT k, CAST(position AS INTEGER) AS position, Country, customers
FROM country_rank CROSS JOIN (VALUES (5), (8)) AS ks(k) WHERE position <= k"""

CHURN_BY_TOP_COUNTRIES_SQL = "WITH" + COUNTRY_RANK_CTE + """,
top5 AS (
    SELECT Country FROM collapsed GROUP BY Country ORDER BY count(*) DESC, Country ASC LIMIT 5
)
SELECT Country, count(*) AS customers, avg(Churn) AS churn_rate
FROM collapsed WHERE Country IN (SELECT Country FROM top5)
GROUP BY Country ORDER BY churn_rate DESC, Country"""


PURCHASE_SPELLS_SQL = "WITH" + CLEAN_LINES_CTE + """,
snap AS (SELECT max(InvoiceDate) + INTERVAL 1 DAY AS s FROM clean),
gaps AS (
    SELECT *, floor((epoch(InvoiceDate) - epoch(lag(InvoiceDate) OVER w)) / 86400) AS away
    FROM clean WINDOW w AS (PARTITION BY CustomerID ORDER BY InvoiceDate)
),
numbered AS (
    SELECT *, CAST(1 + sum(CASE WHEN away > 90 THEN 1 ELSE 0 END) OVER (
        PARTITION BY CustomerID ORDER BY InvoiceDate) AS INTEGER) AS spell
    FROM gaps
),
spells AS (
    SELECT CustomerID, spell, min(InvoiceDate) AS started, max(InvoiceDate) AS ended,
           count(DISTINCT InvoiceNo) AS invoices,
           CAST(sum(CAST(TotalPrice AS DECIMAL(22, 6))) AS DOUBLE) AS spend,
           CAST(max(CASE WHEN away > 90 THEN away END) AS INTEGER) AS days_away
    FROM numbered GROUP BY CustomerID, spell
)
SELECT CustomerID, spell, started, ended, invoices, spend, days_away,
       CASE WHEN spell < max(spell) OVER (PARTITION BY CustomerID) THEN 'returned'
            WHEN floor((epoch(s) - epoch(ended)) / 86400) > 90 THEN 'lapsed' ELSE 'active' END AS status
FROM spells CROSS JOIN snap"""

PURCHASE_COHORTS_SQL = "WITH" + CLEAN_LINES_CTE + """,
people AS (SELECT CustomerID, CAST(date_trunc('month', min(InvoiceDate)) AS DATE) AS cohort FROM clean GROUP BY CustomerID),
sizes AS (SELECT cohort, count(*) AS customers FROM people GROUP BY cohort),
months AS (
    SELECT cohort, customers, CAST(unnest(generate_series(cohort, (SELECT max(InvoiceDate) FROM clean), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM sizes
),
bought AS (
    SELECT cohort, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month, count(DISTINCT CustomerID) AS active, sum(TotalPrice) AS spend
    FROM clean JOIN people USING (CustomerID) GROUP BY ALL
)
SELECT cohort, month, customers, coalesce(active, 0) AS active, coalesce(active, 0) / customers AS retained, coalesce(spend, 0) AS spend,
       sum(coalesce(spend, 0)) OVER (PARTITION BY cohort ORDER BY month) / customers AS value_to_date
FROM months LEFT JOIN bought USING (cohort, month)"""

NET_REVENUE_SQL = "WITH" + CLEAN_LINES_CTE + """,
owned AS (
    SELECT r.refund, (SELECT min(c.CustomerID) FROM clean c
                      WHERE c.InvoiceNo = r.InvoiceNo AND c.StockCode = r.StockCode) AS CustomerID
    FROM (SELECT DISTINCT * FROM return_lines) r
),
back AS (
    SELECT CustomerID, count(*) AS n, sum(CAST(refund AS DECIMAL(22, 6))) AS refunded FROM owned GROUP BY CustomerID
),
bought AS (SELECT CustomerID, sum(CAST(TotalPrice AS DECIMAL(22, 6))) AS gross FROM clean GROUP BY CustomerID)
SELECT CustomerID, CAST(round(gross, 2) AS DOUBLE) AS gross, coalesce(n, 0) AS return_count,
       CAST(round(coalesce(refunded, 0), 2) AS DOUBLE) AS refunded,
       CAST(round(gross - coalesce(refunded, 0), 2) AS DOUBLE) AS net
FROM bought LEFT JOIN back USING (CustomerID)"""

"""Per-domain settings of the one churn algorithm.

The telecom, video-streaming and shop pipelines differ only in how raw input
becomes one row per customer and in which columns play which role.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainkit.functions.cleaning import SERVICE_COLUMNS, normalized_label, numeric_or_zero, service_count, yes_flag
from retainkit.functions.value import transactional_monthly_value
from retainkit.operators.categories import collapse_rare
from retainkit.operators.invoices import clean_invoice_lines
from retainkit.operators.rfm import rfm_table

TELCO_CATEGORICAL = (
    "gender",
    "Partner",
    "Dependents",
    "PhoneService",
    "MultipleLines",
    "InternetService",
    "OnlineSecurity",
    "OnlineBackup",
    "DeviceProtection",
    "TechSupport",
    "StreamingTV",
    "StreamingMovies",
    "Contract",
    "PaperlessBilling",
    "PaymentMethod",
)
MEDIA_CATEGORICAL = ("gender", "subscription_type", "region", "device", "payment_method", "favorite_genre")
RETAIL_CHURN_DEFINITION = "No purchase in 90+ days (inferred, not a real label)"
RETAIL_TOP_COUNTRIES = 8


def clean_telco(raw: DataFrame) -> DataFrame:
    """One row per subscriber: numeric TotalCharges, 0/1 Churn, ServiceCount.

    Subscribers equal in key are exact copies, so one row per key is kept
    (a shuffle on the key only).  Every other column passes through.
    """
    return telco_features(raw.dropDuplicates(["customerID"])).withColumn("Churn", yes_flag("Churn"))


def telco_features(raw: DataFrame) -> DataFrame:
    """The model inputs that the export lacks or holds as text, row by row; reads no label."""
    services = [c for c in SERVICE_COLUMNS if c in raw.columns]
    return raw.withColumns({"TotalCharges": numeric_or_zero("TotalCharges"), "ServiceCount": service_count(services)})


def clean_media(raw: DataFrame, binary: bool = True) -> DataFrame:
    """One row per subscriber with ``churned`` normalized (unknown labels fail).

    With ``binary`` (the churn job), a label that normalizes to anything but 0
    or 1 also fails, since the models need a two-class label.
    """
    label = normalized_label("churned")
    if binary:
        label = F.when(label.isin(0, 1), label).otherwise(
            F.raise_error(F.concat(F.lit("churn label is not yes/no/1/0: "), F.col("churned").cast("string"))).cast("int")
        )
    return raw.dropDuplicates(["customer_id"]).withColumn("churned", label)


def prepare_retail(lines: DataFrame, top_countries: int = RETAIL_TOP_COUNTRIES) -> DataFrame:
    """RFM customers from raw invoice lines, rare countries folded into 'Other'."""
    return collapse_rare(rfm_table(clean_invoice_lines(lines)), "Country", top_countries)


@dataclass(frozen=True)
class DomainSpec:
    name: str
    key: str
    label: str
    prepare: Callable[[DataFrame], DataFrame]
    cluster_features: tuple[str, ...]
    segment_order: str
    numeric_features: tuple[str, ...]
    categorical_features: tuple[str, ...]
    monthly_value: Callable[[], Column]
    churn_definition: str | None = None
    plan_column: str | None = None
    output_columns: tuple[str, ...] = field(default_factory=tuple)
    # model inputs of single rows, for scoring without a label
    features: Callable[[DataFrame], DataFrame] = lambda rows: rows
    derived: tuple[str, ...] = ()  # columns that ``features`` adds
    # types of an export's columns that aren't text
    column_types: dict[str, str] = field(default_factory=dict, hash=False)


SCORE_COLUMNS = ("Segment", "ChurnProb", "CLV", "CLVTier", "RiskTier", "RecommendedAction")

TELCO = DomainSpec(
    name="telco",
    key="customerID",
    label="Churn",
    prepare=clean_telco,
    cluster_features=("tenure", "ServiceCount", "MonthlyCharges", "TotalCharges"),
    segment_order="TotalCharges",
    numeric_features=("SeniorCitizen", "tenure", "ServiceCount", "MonthlyCharges", "TotalCharges"),
    categorical_features=TELCO_CATEGORICAL,
    monthly_value=lambda: F.col("MonthlyCharges"),
    features=telco_features,
    derived=("ServiceCount",),
    column_types={"SeniorCitizen": "int", "tenure": "int", "MonthlyCharges": "double"},
    output_columns=(
        "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure", "PhoneService",
        "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
        "TechSupport", "StreamingTV", "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
        "MonthlyCharges", "TotalCharges", "Churn", "ServiceCount",
    ) + SCORE_COLUMNS,
)

MEDIA = DomainSpec(
    name="media",
    key="customer_id",
    label="churned",
    prepare=clean_media,
    cluster_features=("last_login_days", "watch_hours", "monthly_fee"),
    segment_order="monthly_fee",
    numeric_features=("age", "last_login_days", "watch_hours", "monthly_fee", "number_of_profiles"),
    categorical_features=MEDIA_CATEGORICAL,
    monthly_value=lambda: F.col("monthly_fee"),
    plan_column="subscription_type",
    column_types={
        "age": "int", "watch_hours": "double", "last_login_days": "int", "monthly_fee": "double",
        "number_of_profiles": "int", "avg_watch_time_per_day": "double",
    },
    output_columns=(
        "customer_id", "age", "gender", "subscription_type", "watch_hours", "last_login_days", "region",
        "device", "monthly_fee", "churned", "payment_method", "number_of_profiles",
        "avg_watch_time_per_day", "favorite_genre",
    ) + SCORE_COLUMNS,
)

RETAIL = DomainSpec(
    name="retail",
    key="CustomerID",
    label="Churn",
    prepare=prepare_retail,
    cluster_features=("Recency", "Frequency", "Monetary"),
    segment_order="Monetary",
    # Recency defines the label, so it is not a model input
    numeric_features=("Frequency", "Monetary", "AvgOrderValue", "ProductDiversity", "TenureDays"),
    categorical_features=("Country",),
    monthly_value=lambda: transactional_monthly_value("Monetary", "TenureDays"),
    churn_definition=RETAIL_CHURN_DEFINITION,
    output_columns=(
        "CustomerID", "Recency", "Frequency", "Monetary", "FirstPurchase", "ProductDiversity", "Country",
        "TenureDays", "AvgOrderValue", "Churn",
    ) + SCORE_COLUMNS,
)

DOMAINS = {d.name: d for d in (TELCO, MEDIA, RETAIL)}

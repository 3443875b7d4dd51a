"""Each exact query compared with the DuckDB statement that states its result."""

import pytest

from retainkit.plans import campaign, reports, retail, subscribers, subscriptions
from tests.oracle import same_rows

CASES = [
    (retail.invoice_lines_clean, retail.INVOICE_LINES_CLEAN_SQL),
    (retail.drop_null_customers, retail.LINES_PER_CUSTOMER_SQL),
    (retail.drop_cancellations, retail.KEPT_LINES_BY_PREFIX_SQL),
    (retail.keep_positive_lines, retail.POSITIVE_LINE_TOTALS_SQL),
    (retail.snapshot_date, retail.SNAPSHOT_DATE_SQL),
    (retail.rfm, retail.RFM_TABLE_SQL),
    (retail.modal_countries, retail.MODAL_COUNTRY_SQL),
    (retail.lapsed_customer_value, retail.LAPSED_CUSTOMER_VALUE_SQL),
    (retail.collapse_rare_countries, retail.COLLAPSED_COUNTRIES_SQL),
    (retail.top_countries, retail.TOP_COUNTRIES_SQL),
    (retail.churn_by_top_countries, retail.CHURN_BY_TOP_COUNTRIES_SQL),
    (retail.purchase_spells, retail.PURCHASE_SPELLS_SQL),
    (retail.purchase_cohorts, retail.PURCHASE_COHORTS_SQL),
    (retail.net_revenue_by_customer, retail.NET_REVENUE_SQL),
    (subscriptions.recurring_revenue_movements, subscriptions.RECURRING_REVENUE_MOVEMENTS_SQL),
    (subscriptions.subscriber_survival, subscriptions.SUBSCRIBER_SURVIVAL_SQL),
    (subscriptions.fee_change_departures, subscriptions.FEE_CHANGE_DEPARTURES_SQL),
    (subscriptions.subscription_reconciliation, subscriptions.SUBSCRIPTION_RECONCILIATION_SQL),
    (subscribers.telco_clean, subscribers.TELCO_CLEAN_SQL),
    (subscribers.total_charges_numeric, subscribers.TOTAL_CHARGES_NUMERIC_SQL),
    (subscribers.service_count, subscribers.SERVICE_COUNT_SQL),
    (subscribers.media_label_normalize, subscribers.MEDIA_LABEL_NORMALIZE_SQL),
    (subscribers.churn_by_plan, subscribers.CHURN_BY_PLAN_SQL),
    (subscribers.standardize_features, subscribers.STANDARDIZE_FEATURES_SQL),
    (subscribers.feature_matrix, subscribers.FEATURE_MATRIX_SQL),
    (subscribers.balanced_weights_query, subscribers.BALANCED_WEIGHTS_SQL),
    (campaign.treatment_flag, campaign.TREATMENT_FLAG_SQL),
    (campaign.treatment_lift, campaign.TREATMENT_LIFT_SQL),
    (reports.overall_rates, reports.OVERALL_RATES_SQL),
    (reports.holdout_split, reports.HOLDOUT_SIZES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, data_root, scale, query, sql):
    folder = f"{data_root}/{scale}"
    ok, detail = same_rows(query(spark, folder), folder, sql)
    assert ok, detail

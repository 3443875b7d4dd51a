"""End-to-end jobs: per-domain churn pipelines, the uplift study, reports."""

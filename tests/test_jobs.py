"""End-to-end jobs on the smallest tables with a light model profile."""

import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from retainkit.operators.models import ForestParams
from retainkit.plans.churn import ChurnParams, run_churn
from retainkit.plans.domains import TELCO
from retainkit.plans.reports import MEDIA_SKIPPED, run_all_domains
from retainkit.plans.uplift import UpliftParams, run_uplift
from retainkit.sources.tables import read_table

LIGHT = ChurnParams(restarts=2, forest=ForestParams(num_trees=20, max_depth=5))


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_telco_job_shape_and_laws(spark, small):
    res = run_churn(read_table(spark, small, "telco_subscribers"), TELCO, LIGHT)
    out = res.output()
    assert out.columns == list(TELCO.output_columns)
    n = out.count()
    assert n == out.select("customerID").distinct().count()
    bad = out.filter((F.col("ChurnProb") < 0) | (F.col("ChurnProb") > 1)).count()
    assert bad == 0
    assert set(r.Segment for r in out.select("Segment").distinct().collect()) == {0, 1, 2, 3}
    prof = out.groupBy("Segment").agg(F.avg("TotalCharges").alias("v")).orderBy("Segment").collect()
    assert all(a.v >= b.v for a, b in zip(prof, prof[1:]))
    imp = res.importances.collect()
    assert abs(sum(r.importance for r in imp) - 1.0) < 1e-9
    fitted = {r.customerID: r.Segment for r in res.segmentation.frame.select("customerID", "Segment").collect()}
    assert fitted == {r.customerID: r.Segment for r in out.select("customerID", "Segment").collect()}


def test_calibration_and_segment_value(spark, small):
    from retainkit.plans.summaries import calibration_table, clv_by_segment

    res = run_churn(read_table(spark, small, "telco_subscribers"), TELCO, LIGHT)
    n = res.scored.count()
    cal = calibration_table(res).collect()
    assert sorted(r.bin for r in cal) == list(range(1, 11))
    assert sum(r.customers for r in cal) == n and max(r.customers for r in cal) - min(r.customers for r in cal) <= 1
    means = [r.mean_prob for r in sorted(cal, key=lambda r: r.bin)]
    assert means == sorted(means)
    seg = clv_by_segment(res).collect()
    assert sum(r.customers for r in seg) == n
    assert abs(sum(r.share_of_total for r in seg) - 1.0) < 1e-9


def test_uplift_holdout_size_and_ranges(spark, small):
    res = run_uplift(read_table(spark, small, "email_campaign"), UpliftParams(forest=ForestParams(num_trees=10, max_depth=4)))
    n = read_table(spark, small, "email_campaign").count()
    h = res.holdout
    assert h.count() == -(-3 * n // 10)
    row = h.agg(F.min("uplift_score"), F.max("uplift_score"), F.min("plain_response_score"), F.max("plain_response_score")).first()
    assert -1 <= row[0] <= row[1] <= 1 and 0 <= row[2] <= row[3] <= 1


def test_run_isolates_a_failing_domain(spark, small):
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in ("telco_subscribers", "email_campaign"):
        shutil.copytree(f"{small}/{name}.parquet", f"{folder}/{name}.parquet") if _is_dir(f"{small}/{name}.parquet") else shutil.copy(f"{small}/{name}.parquet", folder)
    with open(f"{folder}/invoice_lines.parquet", "w") as f:
        f.write("not parquet")  # made-up unreadable file for the test
    doc, _ = run_all_domains(spark, folder, params=LIGHT)
    row = doc.first()
    assert row.domains["telco"] is not None and row.domain_errors["telco"] is None
    assert row.domains["retail"] is None and row.domain_errors["retail"]
    assert row.domain_errors["media"] == MEDIA_SKIPPED
    assert row.uplift is not None and row.uplift_error is None


def test_comparison_leaves_out_an_unreadable_domain(spark, small, tmp_path):
    from retainkit.plans.reports import cross_domain_comparison

    for name in ("telco_subscribers", "invoice_lines"):
        read_table(spark, small, name).write.parquet(f"{tmp_path}/{name}.parquet")
    (tmp_path / "media_subscribers.parquet").write_text("not parquet")  # made-up unreadable file for the test
    rows = cross_domain_comparison(spark, str(tmp_path), LIGHT).collect()
    assert sorted(r.domain for r in rows) == ["retail", "telco"]


def test_a_changed_table_is_fitted_anew(spark, small, tmp_path):
    from retainkit.plans.jobs import churn_result

    table = read_table(spark, small, "telco_subscribers")
    table.write.parquet(f"{tmp_path}/telco_subscribers.parquet")
    first = churn_result(spark, str(tmp_path), "telco", LIGHT)
    assert churn_result(spark, str(tmp_path), "telco", LIGHT) is first
    table.filter("tenure < 60").write.mode("overwrite").parquet(f"{tmp_path}/telco_subscribers.parquet")
    assert churn_result(spark, str(tmp_path), "telco", LIGHT).scored.count() < first.scored.count()


def _is_dir(path):
    import os

    return os.path.isdir(path)


def test_model_report_covers_the_holdout_with_both_models(spark, data_root):
    from retainkit.operators.models import ForestParams
    from retainkit.plans.churn import ChurnParams
    from retainkit.plans.jobs import churn_result

    result = churn_result(spark, f"{data_root}/sf0.001", "telco", ChurnParams(restarts=1, forest=ForestParams(num_trees=5)))
    rows = {(r["model"], r["class"]): r for r in result.holdout_report().collect()}
    size = result.scored.filter("is_test").count()
    assert len(rows) == 10
    for model in ("logistic", "forest"):
        assert rows[model, "0"]["support"] + rows[model, "1"]["support"] == size == rows[model, "accuracy"]["support"]
        assert abs(rows[model, "weighted avg"]["recall"] - rows[model, "accuracy"]["recall"]) < 1e-12

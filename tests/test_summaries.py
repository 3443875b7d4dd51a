"""Summaries and findings against figures computed from the scored rows themselves."""

import statistics

import pytest

from retainkit.operators.models import ForestParams
from retainkit.plans.churn import ChurnParams, run_churn
from retainkit.plans.domains import MEDIA, RETAIL
from retainkit.plans.summaries import churn_findings, churn_summary
from retainkit.plans.uplift import UpliftParams, run_uplift, uplift_summary
from retainkit.sources.tables import read_table

LIGHT = ChurnParams(restarts=1, forest=ForestParams(num_trees=10, max_depth=4))


def mean(values, places):
    """Rounded half up, as reports do."""
    return pytest.approx(statistics.fmean(values), abs=0.51 * 10**-places)


@pytest.mark.parametrize(("spec", "table"), [(MEDIA, "media_subscribers"), (RETAIL, "invoice_lines")])
def test_churn_summary_and_findings(spark, data_root, spec, table):
    result = run_churn(read_table(spark, f"{data_root}/sf0.001", table), spec, LIGHT)
    rows, summary = result.output().collect(), churn_summary(result).first()
    label = [r[spec.label] for r in rows]
    assert summary.domain == spec.name and summary.n_customers == len(rows) and summary.churn_rate == mean(label, 4)
    assert summary.model_auc.random_forest == pytest.approx(result.auc["random_forest"], abs=1e-4)
    value = [r.CLV for r in rows]
    assert summary.clv_summary.mean == mean(value, 2) and summary.clv_summary.total == pytest.approx(sum(value), abs=0.01)
    assert summary.clv_summary.median == pytest.approx(statistics.median(value), abs=0.006)
    actions = [r.RecommendedAction for r in rows]
    assert summary.priority_matrix == {a: actions.count(a) for a in set(actions)}
    for s in summary.segments:
        members = [r for r in rows if r.Segment == s["segment"]]
        assert s["count"] == len(members) and s.churn_rate == mean([r[spec.label] for r in members], 4)
        assert all(s.means[c] == mean([float(r[c]) for r in members], 2) for c in spec.cluster_features)
    strongest = sorted(result.importances.collect(), key=lambda r: (-r.importance, r.feature))
    assert [d.feature for d in summary.top_drivers] == [r.feature for r in strongest[:8]]
    if spec is MEDIA:
        plans = {r.subscription_type for r in rows} - {None}
        assert summary.churn_by_plan.keys() == plans
        assert all(summary.churn_by_plan[p] == mean([r.churned for r in rows if r.subscription_type == p], 4) for p in plans)
    found = {r.metric: r.value for r in churn_findings(result).collect()}
    assert found["strongest_driver"] == strongest[0].feature
    for metric, code in (("prioritize_count", "PRIORITIZE"), ("reward_count", "REWARD"), ("do_not_invest_count", "DO NOT")):
        assert int(found[metric]) == sum(a.startswith(code) for a in actions)


def test_uplift_summary(spark, data_root):
    result = run_uplift(read_table(spark, f"{data_root}/sf0.001", "email_campaign"), UpliftParams(forest=ForestParams(num_trees=10, max_depth=4)))
    rows, summary = result.holdout.collect(), uplift_summary(result).first()
    assert summary.n_customers_scored == len(rows)
    assert summary.overall_conversion_rate == mean([r.actual_conversion for r in rows], 4)
    top = int(len(rows) * 0.2)
    assert summary.targeting_overlap.n_customers_in_top_group == top and 0 <= summary.targeting_overlap.overlap_count <= top

"""The choice between e-mails, on a made-up campaign."""

import random

from retainkit.operators.models import ForestParams
from retainkit.plans.arms import choose_arms
from retainkit.plans.uplift import UpliftParams

SCHEMA = (
    "row_id bigint, recency int, history double, history_segment string, mens int, womens int, zip_code string, "
    "newbie int, channel string, segment string, visit int, conversion int, spend double"
)


def test_each_customer_gets_the_mail_that_sells(spark):
    pick, rows = random.Random(2), []
    for i in range(3_000):
        mens, arm = i % 2, ["Mens E-Mail", "Womens E-Mail", "No E-Mail", "Other", None][i % 5 if i < 100 else i % 3]
        bought = int(arm in ("Mens E-Mail", "Womens E-Mail") and (arm == "Mens E-Mail") == bool(mens) and pick.random() < 0.8)
        rows.append((i, 1 + i % 12, 50.0, "1) $0 - $100", mens, 1 - mens, "Urban", 0, "Web", arm, bought, bought, 0.0))
    known = sum(r[9] in ("Mens E-Mail", "Womens E-Mail", "No E-Mail") for r in rows)
    chosen, report = choose_arms(spark.createDataFrame(rows, SCHEMA), UpliftParams(forest=ForestParams(num_trees=20, max_depth=4)))
    got = chosen.collect()
    assert len(got) == -(-3 * known // 10)
    for r in got:
        assert r.best_arm == ("Mens E-Mail" if rows[r.row_id][4] else "Womens E-Mail")
        assert r.p_none == 0.0  # nobody bought without an e-mail
    rates = {r.received: r.conversion_rate for r in report.collect()}
    assert rates["best arm"] > 0.7 > max(rates["Mens E-Mail"], rates["Womens E-Mail"]) and rates["No E-Mail"] == 0


def test_ties_go_to_no_mail(spark):
    rows = [(i, 1, 50.0, "1) $0 - $100", 0, 0, "Urban", 0, "Web", arm, 0, 0, 0.0) for i, arm in enumerate(["Mens E-Mail", "Womens E-Mail", "No E-Mail"] * 20)]
    assert {r.best_arm for r in choose_arms(spark.createDataFrame(rows, SCHEMA))[0].collect()} == {"No E-Mail"}

import random


from retainkit.operators.metrics import classification_report, roc_auc_binned, roc_auc_exact
from retainkit.operators.targeting import lift_by_group


def brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([(1, 0, 0.1), (2, 0, 0.5), (3, 1, 0.5), (4, 1, 0.9)], "id long, y int, p double")
    row = roc_auc_exact(df, "p", ["y"], "id").first()
    assert (row.positives, row.negatives, row.auc) == (2, 2, 0.875)


def test_auc_matches_brute_force_and_binned_is_close(spark):
    rng = random.Random(3)
    rows = [(i, int(rng.random() < 0.3), round(rng.random(), 2)) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, y int, p double")
    exact = roc_auc_exact(df, "p", ["y"], "id").first().auc
    assert abs(exact - brute_auc([r[1] for r in rows], [r[2] for r in rows])) < 1e-12
    assert abs(roc_auc_binned(df, "p", ["y"]).first().auc - exact) < 0.01


def test_binned_auc_of_bunched_scores(spark):
    rng = random.Random(5)
    rows = [(i, int(rng.random() < i / 2000), i / 2_000_000) for i in range(2000)] + [(2000, 1, 1.0)]
    df = spark.createDataFrame(rows, "id long, y int, p double")
    exact = brute_auc([r[1] for r in rows], [r[2] for r in rows])
    assert abs(roc_auc_binned(df, "p", ["y"], bins=200).first().auc - exact) < 0.01


def test_auc_null_for_one_class(spark):
    df = spark.createDataFrame([(1, 0, 0.1), (2, 0, 0.5)], "id long, y int, p double")
    assert roc_auc_exact(df, "p", ["y"], "id").first().auc is None
    assert roc_auc_binned(df, "p", ["y"]).first().auc is None


def test_classification_report(spark):
    # tp=2 fp=1 fn=1 tn=3
    rows = [(1, 1), (1, 1), (0, 1), (1, 0), (0, 0), (0, 0), (0, 0)]
    df = spark.createDataFrame(rows, "y int, pred int")
    got = {r["class"]: r for r in classification_report(df, "y", "pred").collect()}
    assert got["1"].precision == 2 / 3 and got["1"].recall == 2 / 3 and got["1"].support == 3
    assert got["0"].precision == 3 / 4 and got["0"].recall == 3 / 4 and got["0"].support == 4
    assert got["accuracy"].f1 == 5 / 7 and got["accuracy"].support == 7
    assert abs(got["macro avg"].precision - (2 / 3 + 3 / 4) / 2) < 1e-12
    assert abs(got["weighted avg"].recall - (2 / 3 * 3 + 3 / 4 * 4) / 7) < 1e-12


def test_classification_report_zero_denominator(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "y int, pred int")
    got = {r["class"]: r for r in classification_report(df, "y", "pred").collect()}
    assert got["1"].precision == 0.0 and got["1"].f1 == 0.0


def test_treatment_lift(spark):
    rows = [(1, 1), (1, 0), (0, 0), (0, 0), (0, 0), (0, 1)]
    df = spark.createDataFrame(rows, "t int, y int")
    assert lift_by_group(df, "t", "y").first().lift == 0.25
    assert lift_by_group(df.filter("t = 1"), "t", "y").first().lift is None


def test_qini_brute_force(spark):
    from retainkit.operators.targeting import qini_area, qini_points, rank_both

    rng = random.Random(11)
    rows = []
    for i in range(200):
        t = i % 2
        persuadable = i < 60
        y = int(rng.random() < (0.6 if (t and persuadable) else 0.1))
        rows.append((i, t, y, float(200 - i), rng.random()))
    df = spark.createDataFrame(rows, "row_id long, t int, y int, u double, s double")
    ranks = rank_both(df, "row_id", "u", "s")
    got = {r.tile: r for r in qini_points(ranks, "t", "y", bins=4).collect()}
    order = sorted(rows, key=lambda r: (-r[3], r[0]))
    NT = sum(r[1] for r in rows); NC = len(rows) - NT
    YT = sum(r[2] for r in rows if r[1]); YC = sum(r[2] for r in rows if not r[1])
    for tile in range(1, 5):
        top = order[: 50 * tile]
        nt = sum(r[1] for r in top); nc = len(top) - nt
        yt = sum(r[2] for r in top if r[1]); yc = sum(r[2] for r in top if not r[1])
        assert abs(got[tile].qini - (yt - yc * nt / nc)) < 1e-9
        assert abs(got[tile].random - (YT - YC * NT / NC) * len(top) / len(rows)) < 1e-9
    assert qini_area(qini_points(ranks, "t", "y", bins=4)).first().qini_area > 0

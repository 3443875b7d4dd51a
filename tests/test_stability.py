"""Agreement between k-means starts, on made-up points and labels."""

import random
from itertools import combinations

import pytest

from retainkit.operators.segments import kmeans_segments, seeded_starts
from retainkit.operators.stability import pair_agreement, settled_starts


def adjusted_rand(a, b):
    """From all pairs of members."""
    pairs = [(a[i] == a[j], b[i] == b[j]) for i, j in combinations(range(len(a)), 2)]
    both, in_a, in_b = (sum(p) for p in ([x and y for x, y in pairs], [x for x, _ in pairs], [y for _, y in pairs]))
    chance, most = in_a * in_b / len(pairs), (in_a + in_b) / 2
    return 1.0 if most == chance else (both - chance) / (most - chance)


def test_agreement_equals_counting_pairs(spark):
    pick = random.Random(4)
    labels = [[pick.randrange(4), pick.randrange(3), 0] for _ in range(80)]
    labels = [[*x, (x[0] + 1) % 4, 0] for x in labels]
    got = pair_agreement(spark.createDataFrame(list(enumerate(labels)), "id int, labels array<int>"), 5).collect()
    assert len(got) == 10
    for r in got:
        a, b = ([x[i] for x in labels] for i in (r.start_a, r.start_b))
        assert r.ari == pytest.approx(adjusted_rand(a, b), abs=1e-12)
    assert {(r.start_a, r.start_b): r.ari for r in got}[0, 3] == 1.0


def test_every_start_settles(spark):
    pick = random.Random(9)
    points = [(i, pick.gauss(i % 5, 0.4), pick.gauss(i % 3, 0.4)) for i in range(400)]
    df = spark.createDataFrame(points, "id int, x double, y double")
    starts = settled_starts(df, "id", ["x", "y"], restarts=4)
    labels = {r.id: r.labels for r in starts.labels.collect()}
    scaled = []
    for axis in (1, 2):
        values = [p[axis] for p in points]
        mean = sum(values) / len(values)
        deviation = (sum((v - mean) ** 2 for v in values) / len(values)) ** 0.5
        scaled.append([(v - mean) / deviation for v in values])
    for start, within in enumerate(starts.within):
        members = {}
        for i, place in enumerate(zip(*scaled)):
            members.setdefault(labels[i][start], []).append(place)
        centres = {s: [sum(v) / len(v) for v in zip(*m)] for s, m in members.items()}
        gap = lambda p, c: sum((a - b) ** 2 for a, b in zip(p, c))
        assert len(centres) == 4 and within == pytest.approx(sum(gap(p, centres[s]) for s, m in members.items() for p in m))
        for s, m in members.items():
            assert all(gap(p, centres[s]) <= min(gap(p, c) for c in centres.values()) + 1e-9 for p in m)


def test_more_starts_need_no_more_passes(spark):
    pick = random.Random(3)
    df = spark.createDataFrame([(pick.gauss(i % 4 * 9, 0.5), pick.gauss(i % 2 * 9, 0.5)) for i in range(200)], "x double, y double")
    context = spark.sparkContext

    def jobs_so_far() -> int:
        context.setJobGroup("counted", "")
        df.count()
        return max(context.statusTracker().getJobIdsForGroup("counted"))

    seen = [jobs_so_far()]
    for restarts in (1, 12):
        assert len(seeded_starts(df, ["x", "y"], 4, restarts, 42)) == restarts
        seen.append(jobs_so_far())
    assert seen[2] - seen[1] < 3 * (seen[1] - seen[0])


def test_published_segments_are_those_of_the_best_start(spark):
    pick = random.Random(7)
    df = spark.createDataFrame([(i, pick.random(), pick.random()) for i in range(1_500)], "id int, x double, y double")
    published = kmeans_segments(df, ["x", "y"], "x", restarts=5)
    starts = settled_starts(df, "id", ["x", "y"], restarts=5)
    assert published.start_costs == pytest.approx(starts.within, rel=1e-12)
    assert published.within_ss == pytest.approx(min(starts.within), rel=1e-12)

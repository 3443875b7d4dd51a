"""Source mixing against a direct computation.  All documents here are made up for the tests."""

import random

import pytest

from retainkit.llm.source_mixing import mix_sources

SCHEMA = "doc_id bigint, text string, source string, size int, origin string"


def expected_targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted(sizes, key=lambda x: (x is None, x or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        rest, open_ = total - sum(most * sizes[s] for s in full), [s for s in names if s not in full]
        target = {s: most * sizes[s] if s in full else rest * weight[s] / sum(weight[x] for x in open_) for s in names}
        above = {s for s in open_ if target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    sources = ["a"] * 600 + ["B"] * 30 + ["é"] * 200 + [None] * 90 + ["tiny"] + ["z"] * 400
    rows = [(i, "word \t" * pick.randrange(1, 60), s, 7, "x") for i, s in enumerate(sources)]
    return [*rows, (9_001, None, "a", 7, "x"), (9_002, "", "void", 7, "x"), (None, "no id", "a", None, None), rows[5], rows[5]]


def test_sources_come_near_their_targets(spark, rows):
    got = mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(5)).selectExpr("document.*", "size AS words", "source_size", "target", "copies").collect()
    assert len(got) == len(rows)
    sizes, taken, largest = {}, {}, {}
    for r in got:
        assert r.words == len((r.text or "").split()) and 0 <= r.copies <= 3
        sizes[r.source] = sizes.get(r.source, 0) + r.words
        taken[r.source] = taken.get(r.source, 0) + r.words * r.copies
        largest[r.source] = max(largest.get(r.source, 0), r.words)
    targets = expected_targets(sizes)
    assert any(t == 3 * sizes[s] for s, t in targets.items())
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= largest[source] / 2 + 1e-6


def test_layout_does_not_matter_and_budgets_nest(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    chosen = lambda df, **settings: sorted((str(r.document), r.copies) for r in mix_sources(df, **settings).collect())
    first = chosen(docs.repartition(2))
    assert first == chosen(docs.repartition(7))
    less, more = (chosen(docs.filter("source IN ('a', 'z')"), weights=w) for w in ((1, 9), (2, 8)))
    assert all(x[1] <= y[1] for x, y in zip(less, more) if "source='a'" in x[0])


def test_no_documents(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    assert {r.copies for r in mix_sources(spark.createDataFrame([(1, "", "a", 1, "x")], SCHEMA)).collect()} == {0}

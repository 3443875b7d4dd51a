import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from retainkit.operators.features import fit_feature_spec, long_feature_matrix, standardize
from retainkit.operators.split import balanced_weights, stratified_holdout, stratum_quotas


def test_standardize_population_and_constant(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 3.0, 5.0)], "id int, a double, b double")
    z, _ = standardize(df, ["a", "b"])
    got = {r.id: (r.z_a, r.z_b) for r in z.collect()}
    assert got == {1: (-1.0, 0.0), 2: (1.0, 0.0)}


def test_dummy_coding_drops_first_level_and_codes_null_as_zero(spark):
    df = spark.createDataFrame([(1, "a", 2.0), (2, "b", 3.0), (3, None, None)], "id int, c string, x double")
    spec = fit_feature_spec(df, ["x"], ["c"])
    assert spec.names == ["x", "c_b"]
    got = {(r.id, r.feature): r.value for r in long_feature_matrix(df, "id", spec).collect()}
    assert got == {(1, "x"): 2.0, (1, "c_b"): 0.0, (2, "x"): 3.0, (2, "c_b"): 1.0, (3, "x"): 0.0, (3, "c_b"): 0.0}


def test_many_levels_code_as_sparse_vectors(spark):
    from retainkit.operators.features import assemble

    df = spark.range(12_000).selectExpr("id", "concat('c', lpad(id, 5, '0')) AS code", "double(id) AS x", "if(id % 2 = 0, 'a', 'b') AS s")
    spec = fit_feature_spec(df, ["x"], ["code", "s"])
    assert len(spec.names) == 12_001 and spec.names[:2] == ["x", "code_c00001"]
    extra = spark.createDataFrame([(-1, None, 0.0, "b"), (-2, "new", 0.0, "a")], "id bigint, code string, x double, s string")
    for r in assemble(df.filter("id % 997 = 0").unionByName(extra), spec).collect():
        hot = {i: v for i, v in zip(r.features.indices.tolist(), r.features.values.tolist()) if v}
        expected = {0: r.x, r.id: 1.0} if r.id > 0 else {}
        assert hot == expected | ({12_000: 1.0} if r.s == "b" else {})


def test_level_names_keep_spaces(spark):
    df = spark.createDataFrame([(1, "One year"), (2, "Two year"), (3, "Month-to-month")], "id int, Contract string")
    assert fit_feature_spec(df, [], ["Contract"]).names == ["Contract_One year", "Contract_Two year"]


def test_stratified_split_exact_sizes(spark):
    rows = [(i, 0) for i in range(12)] + [(100 + i, 1) for i in range(4)]
    df = spark.createDataFrame(rows, "id long, y int")
    flagged, sizes = stratified_holdout(df, "id", "y", 0.25, seed=7)
    got = {r.y: r.t for r in flagged.groupBy("y").agg(F.sum(F.col("is_test").cast("int")).alias("t")).collect()}
    assert got == {0: 3, 1: 1} and sorted(map(tuple, sizes.collect())) == [(0, 12, 3), (1, 4, 1)]


def test_split_repeats_and_ignores_partitioning(spark):
    df = spark.range(0, 500).withColumn("y", (F.col("id") % 3 == 0).cast("int"))
    a, _ = stratified_holdout(df.repartition(2), "id", "y", 0.3, seed=42)
    b, _ = stratified_holdout(df.repartition(7), "id", "y", 0.3, seed=42)
    ta = {r.id for r in a.filter("is_test").collect()}
    tb = {r.id for r in b.filter("is_test").collect()}
    assert ta == tb and len(ta) == 150


def largest_remainders(counts, fraction):
    n = sum(counts.values())
    total = math.ceil(Fraction(str(fraction)) * n)
    quotas = {s: total * c // n for s, c in counts.items()}
    for s in sorted(counts, key=lambda s: (-(total * counts[s] % n), s))[: total - sum(quotas.values())]:
        quotas[s] += 1
    return quotas


@pytest.mark.parametrize("fraction", [0.1, 0.25, 0.3, 0.5, 1.0])
@pytest.mark.parametrize("counts", [{0: 1}, {0: 7, 1: 7, 2: 7}, {0: 500, 1: 3, 2: 41, 3: 1}, {i: 1 + i % 9 for i in range(200)}])
def test_quotas_go_to_the_largest_remainders(spark, counts, fraction):
    sizes = spark.createDataFrame(list(counts.items()), "y int, rows bigint")
    assert {r.y: r.test_rows for r in stratum_quotas(sizes, "y", fraction).collect()} == largest_remainders(counts, fraction)


def test_more_strata_than_fit_a_driver_list(spark):
    df = spark.range(60_000).selectExpr("id", "concat('s', id % 12000) AS y")
    flagged, sizes = stratified_holdout(df, "id", "y", 0.25)
    assert sizes.count() == 12_000 and flagged.filter("is_test").count() == 15_000
    taken = flagged.groupBy("y").agg(F.sum(F.col("is_test").cast("int")).alias("n"))
    assert {r.n for r in taken.collect()} == {1, 2}


def test_smallest_hashes_are_held_out(spark):
    df = spark.range(500).selectExpr("id", "cast(id % 7 = 0 as int) AS y")
    rows = stratified_holdout(df, "id", "y", 0.3)[0].withColumn("h", F.xxhash64(F.lit(42), "id")).collect()
    for y in (0, 1):
        held, rest = ([r.h for r in rows if r.y == y and r.is_test == test] for test in (True, False))
        assert max(held) < min(rest)


def test_balanced_weights(spark):
    df = spark.createDataFrame([(1, 0), (2, 0), (3, 0), (4, 1)], "id int, y int")
    got = {r.id: r.weight for r in balanced_weights(df, "y").collect()}
    assert got == {1: 2 / 3, 2: 2 / 3, 3: 2 / 3, 4: 2.0}


def test_id_like_column_is_not_dummy_coded(spark):
    from retainkit.operators import features

    df = spark.range(0, 200).selectExpr("id", "cast(id as string) as code")
    old = features.MAX_LEVELS
    features.MAX_LEVELS = 50
    try:
        with pytest.raises(ValueError) as err:
            features.learn_levels(df, ["code"])
        assert "too many levels" in str(err.value)
    finally:
        features.MAX_LEVELS = old


def test_null_stratum_fails(spark):
    df = spark.createDataFrame([(1, 0), (2, None)], "id long, y int")
    with pytest.raises(ValueError):
        stratified_holdout(df, "id", "y", 0.5)

"""Seeded holdout with exact, stratified sizes, and class-balancing weights."""

from __future__ import annotations

from fractions import Fraction
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainkit.operators.ranking import global_rank
from retainkit.session import reliable_checkpoint

HASH_BUCKET_BITS = 16
#: Tables of one short row per stratum are broadcast up to this many strata.
BROADCAST_STRATA = 100_000


def stratum_quotas(sizes: DataFrame, stratum: str, fraction: float) -> DataFrame:
    """``sizes`` (stratum, rows) with ``test_rows``: T = ceil(fraction x n), shared out by stratum.

    Each stratum gets the whole part of its share.  Left-over rows go one each to the strata with
    the largest remainders, ties to the smaller stratum.  All arithmetic is exact.
    """
    n = sizes.agg(F.sum("rows")).first()[0] or 0
    total = math.ceil(Fraction(repr(float(fraction))) * n)
    exact = "CAST({} AS DECIMAL(19, 0))".format
    share = f"{exact('rows')} * {exact(total)}"
    shared = sizes.withColumns({"test_rows": F.expr(f"({share}) div {exact(max(n, 1))}"), "rest_": F.expr(f"-(({share}) % {exact(max(n, 1))})")})
    ranked = global_rank(shared, ["rest_", stratum], rank_col="place_").frame
    left = total - (ranked.agg(F.sum("test_rows")).first()[0] or 0)
    return ranked.select(stratum, "rows", (F.col("test_rows") + (F.col("place_") <= left).cast("bigint")).alias("test_rows"))


def stratified_holdout(df: DataFrame, key: str, stratum: str, fraction: float, seed: int = 42, flag: str = "is_test") -> tuple[DataFrame, DataFrame]:
    """Mark exactly ceil(fraction x n) rows ``is_test``, shared out by stratum.

    Within each stratum the rows with the smallest seeded hash of the key are taken, so membership
    repeats for a fixed seed and ignores partitioning.  Rows are counted by bucket of the hash;
    only the bucket in which a stratum's quota is met is sorted, to find the last hash to take.
    ``df`` itself is neither moved nor sorted, but read three times.  Returns it with the flag, and
    stratum, rows and test_rows per stratum.
    """
    hashed = df.select(stratum, key, F.xxhash64(F.lit(seed), F.col(key)).alias("hash_")).withColumn("bucket_", F.shiftright("hash_", 64 - HASH_BUCKET_BITS))
    buckets = reliable_checkpoint(hashed.groupBy(stratum, "bucket_").agg(F.count("*").alias("n_")))
    if not buckets.filter(F.col(stratum).isNull()).isEmpty():
        raise ValueError(f"stratum column {stratum} holds nulls")
    sizes = reliable_checkpoint(stratum_quotas(buckets.groupBy(stratum).agg(F.sum("n_").alias("rows")), stratum, fraction))
    few = sizes.count() <= BROADCAST_STRATA
    per_stratum = lambda table: F.broadcast(table) if few else table

    upto = F.sum("n_").over(Window.partitionBy(stratum).orderBy("bucket_"))
    counted = buckets.withColumn("upto_", upto).join(per_stratum(sizes), stratum)
    last = counted.filter("upto_ >= test_rows AND upto_ - n_ < test_rows").select(stratum, "bucket_", (F.col("test_rows") - F.col("upto_") + F.col("n_")).alias("missing_"))
    order = Window.partitionBy(stratum).orderBy("hash_", key)
    border = hashed.join(per_stratum(last), [stratum, "bucket_"]).withColumn("place_", F.row_number().over(order))
    ends = reliable_checkpoint(border.filter("place_ = missing_").select(stratum, F.struct("hash_", key).alias("end_")))
    taken = F.struct(F.xxhash64(F.lit(seed), F.col(key)).alias("hash_"), F.col(key)) <= F.col("end_")
    marked = df.join(per_stratum(ends), stratum, "left").withColumn(flag, F.coalesce(taken, F.lit(False)))
    return marked.select(*(c for c in df.columns if c != flag), flag), sizes


def balanced_weights(df: DataFrame, label: str, out: str = "weight") -> DataFrame:
    """weight = n / (2 x rows with the same label), so both classes weigh n / 2."""
    counts = {r[0]: int(r[1]) for r in df.groupBy(label).agg(F.count(F.lit(1))).collect()}
    n = sum(counts.values())
    expr = F.lit(None).cast("double")
    for value, cnt in counts.items():
        expr = F.when(F.col(label) == F.lit(value), F.lit(n / (2 * cnt))).otherwise(expr)
    return df.withColumn(out, expr)

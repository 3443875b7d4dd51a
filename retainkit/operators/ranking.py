"""Exact global ranks without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
:func:`global_rank` instead range-partitions on the ordering (which must end in
a unique key, so heavy ties are spread across partitions), sorts inside each
partition, tags each row with its partition and position, and materializes that
to the reliable checkpoint folder, because sampled range bounds could change on
recomputation.  Only the per-partition row counts (one number per partition)
reach the driver; they become offsets in a small broadcast table.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainkit.session import table_checkpoint

_PID = "_rank_pid"
_MID = "_rank_mid"
_OFF = "_rank_off"


@dataclass(frozen=True)
class Ranked:
    """A ranked frame and its row count."""

    frame: DataFrame
    n: int


def _sort_exprs(order: list[str], descending) -> list[Column]:
    if isinstance(descending, bool):
        descending = [descending] * len(order)
    return [
        (F.col(c).desc_nulls_last() if d else F.col(c).asc_nulls_first())
        for c, d in zip(order, descending)
    ]


def global_rank(
    df: DataFrame,
    order: list[str],
    descending: bool | list[bool] = False,
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> Ranked:
    """Add ``rank_col`` = 1..n in the given order; ``order`` must end in a unique key.

    The result equals ``row_number()`` over the same ordering and does not
    depend on how the input is partitioned.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_exprs = _sort_exprs(order, descending)
    staged = (
        df.repartitionByRange(max(1, parts), *sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    staged = table_checkpoint(staged)
    counts = sorted(
        (int(r[0]), int(r[1])) for r in staged.groupBy(_PID).agg(F.count(F.lit(1))).collect()
    )
    offsets, running = [], 0
    for pid, cnt in counts:
        offsets.append((pid, running))
        running += cnt
    offset_df = spark.createDataFrame(offsets or [(0, 0)], f"{_PID} int, {_OFF} bigint")
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    ranked = (
        staged.join(F.broadcast(offset_df), _PID)
        .withColumn(rank_col, (F.col(_OFF) + local + F.lit(1)).cast("bigint"))
        .drop(_PID, _MID, _OFF)
    )
    return Ranked(ranked, running)


def exact_fraction_count(n: int, pct: float, rounding: str = "floor") -> int:
    """floor or ceil of n x pct with the decimal fraction taken exactly."""
    value = Fraction(repr(float(pct))) * n
    return math.floor(value) if rounding == "floor" else math.ceil(value)


def top_fraction(ranked: Ranked, pct: float, rank_col: str = "rank") -> DataFrame:
    """The first floor(n x pct) rows of a ranking (none when that is 0)."""
    k = exact_fraction_count(ranked.n, pct)
    return ranked.frame.filter(F.col(rank_col) <= F.lit(k))


def bottom_fraction(ranked: Ranked, pct: float, rank_col: str = "rank") -> DataFrame:
    """The last floor(n x pct) rows of the same ranking."""
    k = exact_fraction_count(ranked.n, pct)
    return ranked.frame.filter(F.col(rank_col) > F.lit(ranked.n - k))


def exact_median(ranked: Ranked, value_col: str, rank_col: str = "rank") -> DataFrame:
    """One row ``median``: the middle value, or the mean of the two middle values.

    Reads only the one or two middle ranks of an ascending ranking, so no task
    ever buffers the whole column.
    """
    n = ranked.n
    lo, hi = (n + 1) // 2, (n + 2) // 2
    return ranked.frame.filter(F.col(rank_col).isin(lo, hi)).agg(
        F.avg(value_col).cast("double").alias("median")
    )


def rank_quantiles(ranked: Ranked, value_col: str, qs: list[float], rank_col: str = "rank") -> DataFrame:
    """Rows (q, value): the value at rank ceil(q x n) (at least 1) for each q."""
    n = ranked.n
    wanted = [(float(q), max(1, exact_fraction_count(n, q, "ceil"))) for q in qs]
    lookup = ranked.frame.sparkSession.createDataFrame(wanted, "q double, _target bigint")
    picked = ranked.frame.filter(F.col(rank_col).isin([r for _, r in wanted])).select(
        F.col(rank_col).alias("_target"), F.col(value_col).cast("double").alias("value")
    )
    return picked.join(F.broadcast(lookup), "_target").select("q", "value")

"""K-means segments with restarts, a Lloyd fix-point and value-ordered ids.

Each seeded start draws its centres like k-means++: a point is the next centre with a
probability in proportion to its squared distance from those drawn before.  All starts then
take their Lloyd passes together, so one pass over the points serves all of them, until every
start is a fixed point: every point sits with its nearest centre (ties to the lower segment
number) and every centre is the mean of its points.  The start with the least within-segment
sum of squares is kept.  Segments are numbered by descending mean of a value column.  Only
sums per segment reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import retainkit
from retainkit.operators.features import standardize
from retainkit.operators.models import spread_for_fit
from retainkit.session import ship_package

#: Points whose distances a task holds at once.
POINTS_AT_ONCE = 8_192


@dataclass
class Segmentation:
    frame: DataFrame            # input rows plus ``Segment`` (and z columns)
    centres: list[list[float]]  # standardized centres, by segment number
    within_ss: float            # within-segment sum of squared distances
    start_costs: list[float]    # within-segment sum of squares of every seeded start
    stats: dict                 # population mean / deviation per feature


def _dists_sql(cols: list[str], centres: list[list[float]]) -> str:
    """SQL text of the array of squared distances to each centre (one JVM call to build)."""

    def term(c, v):
        return f"(`{c}` - ({float(v)!r}D)) * (`{c}` - ({float(v)!r}D))"

    return "array(" + ", ".join(" + ".join(term(c, v) for c, v in zip(cols, cen)) for cen in centres) + ")"


def _argmin(dists: Column) -> tuple[Column, Column]:
    """(first index of the minimum, minimum): ties go to the lower index."""
    best = F.array_min(dists)
    return (F.array_position(dists, best) - 1).cast("int"), best


def _assign(df: DataFrame, zcols: list[str], centres: list[list[float]], out: str) -> DataFrame:
    """Nearest centre (ties to the lower number) and its squared distance ``_dmin``."""
    staged = df.withColumn("_dists", F.expr(_dists_sql(zcols, centres)))
    idx, best = _argmin(F.col("_dists"))
    return staged.withColumn(out, idx).withColumn("_dmin", best).drop("_dists")


def seeded_starts(
    zdf: DataFrame, zcols: list[str], k: int, restarts: int, seed: int, max_iter: int = 1000, tol: float = 1e-9
) -> list[tuple[float, list[list[float]]]]:
    """Within-segment sum of squares and centres of each seeded start, in the order of their seeds."""
    ship_package(zdf.sparkSession, retainkit)
    vec = VectorAssembler(inputCols=zcols, outputCol="_zvec").transform(zdf.select(*zcols))
    rows = spread_for_fit(vec.select("_zvec"))
    try:
        points = rows.select(vector_to_array("_zvec").alias("x")).mapInArrow(_joined, "points binary")
        points = points.persist(StorageLevel.MEMORY_AND_DISK)
        points.count()
    finally:
        rows.unpersist()
    try:
        within, centres = _settled(points, _first_centres(points, len(zcols), k, restarts, seed), max_iter, tol)
        return list(zip(within.tolist(), centres.tolist()))
    finally:
        points.unpersist()


def _joined(batches):
    """All points of a partition as one row."""
    found = b"".join(batch.column("x").flatten().to_numpy().tobytes() for batch in batches)
    if found:
        yield pa.RecordBatch.from_pydict({"points": [found]})


def _points(batches, width: int):
    for batch in batches:
        for points in batch.column("points"):
            yield np.frombuffer(points.as_buffer()).reshape(-1, width)


def _first_centres(points: DataFrame, width: int, k: int, restarts: int, seed: int) -> np.ndarray:
    """By start: k centres, drawn one after the other."""
    centres = np.empty((restarts, 0, width))
    for n in range(k):
        rows = points.mapInArrow(partial(_candidates, centres=centres, seed=seed), "start int, weight double, point binary").collect()
        drawn = []
        for start in range(restarts):
            found = [r for r in rows if r.start == start]
            upto = np.cumsum([r.weight for r in found])
            place = np.searchsorted(upto, np.random.default_rng([seed, start, n]).random() * upto[-1], "right")
            drawn.append(np.frombuffer(found[min(place, len(found) - 1)].point))
        centres = np.concatenate([centres, np.array(drawn)[:, None]], axis=1)
    return centres


def _candidates(batches, centres: np.ndarray, seed: int):
    """Per start, a point of this partition and the weight of all its points."""
    starts, n, width = centres.shape
    for points in _points(batches, width):
        for start in range(starts):
            weight = np.ones(len(points))
            if n:
                weight = np.min([((points - c) ** 2).sum(axis=1) for c in centres[start]], axis=0)
            upto = np.cumsum(weight)
            # the first ``n`` centres and the partition make each draw another one
            draw = np.random.default_rng([seed, start, n, TaskContext.get().partitionId()]).random()
            place = min(np.searchsorted(upto, draw * upto[-1], "right"), len(points) - 1)
            yield pa.RecordBatch.from_pydict({"start": pa.array([start], pa.int32()), "weight": [upto[-1]], "point": [points[place].tobytes()]})


def _settled(points: DataFrame, centres: np.ndarray, max_iter: int, tol: float) -> tuple[np.ndarray, np.ndarray]:
    """Lloyd passes for all starts together; those that have settled drop out."""
    within, moving = np.zeros(len(centres)), np.arange(len(centres))
    for _ in range(max_iter):
        now = centres[moving]
        rows = points.mapInArrow(partial(_segment_sums, centres=now), "sums binary, within binary").collect()
        sums = sum(np.frombuffer(r.sums) for r in rows).reshape(len(now), -1, now.shape[1])
        within[moving] = sum(np.frombuffer(r.within) for r in rows)
        sizes = sums[:, :1]
        # a centre that lost all its points stays where it is
        means = np.where(sizes > 0, sums[:, 1:] / np.maximum(sizes, 1), now.transpose(0, 2, 1)).transpose(0, 2, 1)
        centres[moving] = means
        moving = moving[np.abs(means - now).max(axis=(1, 2)) > tol]
        if not len(moving):
            break
    return within, centres


def _segment_sums(batches, centres: np.ndarray):
    """By start: the number and the sum of each segment's points, and their squared distances."""
    starts, k, width = centres.shape
    sums, within = np.zeros((starts, width + 1, k)), np.zeros(starts)
    flat = centres.reshape(-1, width)
    for points in _points(batches, width):
        for at in range(0, len(points), POINTS_AT_ONCE):
            columns = points[at : at + POINTS_AT_ONCE].T.copy()
            # squared distances but for the point's own square, which is the same for all centres
            gaps = ((flat**2).sum(axis=1)[:, None] - 2 * flat @ columns).reshape(starts, k, -1)
            within += (columns**2).sum()
            for start, gap in enumerate(gaps):
                least, nearest = gap[0], np.zeros(gap.shape[1], np.intp)
                for segment in range(1, k):
                    nearest = np.where(gap[segment] < least, segment, nearest)
                    least = np.minimum(gap[segment], least)
                within[start] += least.sum()
                sums[start, 0] += np.bincount(nearest, minlength=k)
                for c, column in enumerate(columns):
                    sums[start, c + 1] += np.bincount(nearest, column, k)
    yield pa.RecordBatch.from_pydict({"sums": [sums.tobytes()], "within": [within.tobytes()]})


def kmeans_segments(
    df: DataFrame,
    features: list[str],
    order_by: str,
    k: int = 4,
    restarts: int = 10,
    seed: int = 42,
    max_refine: int = 1000,
    out: str = "Segment",
) -> Segmentation:
    """Cluster ``df`` on standardized ``features``; number segments by ``order_by`` desc.

    ``df`` is read several times, so it should be a table and not a long computation.
    """
    zdf, stats = standardize(df, features)
    zcols = [f"z_{c}" for c in features]
    fits = seeded_starts(zdf, zcols, k, restarts, seed, max_refine)
    costs = [c for c, _ in fits]
    # least cost wins; equal costs go to the earliest seed
    best = min(fits, key=lambda f: f[0])

    centres = best[1]
    assigned = None
    for _ in range(max_refine):
        assigned = _assign(zdf, zcols, centres, "_seg")
        prof = (
            assigned.groupBy("_seg")
            .agg(F.avg(F.col(order_by).cast("double")).alias("_v"), *[F.avg(z).alias(z) for z in zcols])
            .collect()
        )
        by_seg = {r["_seg"]: r for r in prof}
        # keep a centre that lost all its points, so k segments remain addressable
        means = [[by_seg[j][z] for z in zcols] if j in by_seg else centres[j] for j in range(len(centres))]
        value = [by_seg[j]["_v"] if j in by_seg else float("-inf") for j in range(len(centres))]
        order = sorted(range(len(centres)), key=lambda j: (-(value[j] if value[j] is not None else float("-inf")), j))
        new_centres = [means[j] for j in order]
        moved = max(abs(a - b) for c0, c1 in zip(centres, new_centres) for a, b in zip(c0, c1))
        centres = new_centres
        if moved <= 1e-9:
            break
    else:
        raise RuntimeError(f"segments still move after {max_refine} passes")
    final = _assign(zdf, zcols, centres, out)
    wss = final.agg(F.sum("_dmin")).first()[0] or 0.0
    return Segmentation(final.drop("_dmin"), centres, float(wss), costs, stats)


def assign_segments(df: DataFrame, seg: Segmentation, features: list[str], out: str = "Segment") -> DataFrame:
    """Label any frame holding ``features`` with the segments of a finished fit.

    Uses the fit's z-score statistics and final centres, so rows of the fitted
    frame get exactly the segment the fit assigned them.
    """
    zcols = [f"z_{c}" for c in features]
    staged = df
    for c, z in zip(features, zcols):
        mean, sd = seg.stats[c]
        if mean is None or sd is None or sd == 0.0:
            expr = F.lit(0.0)
        else:
            expr = (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)
        staged = staged.withColumn(z, expr)
    return _assign(staged, zcols, seg.centres, out).drop("_dmin", *zcols)


def segment_profile(
    df: DataFrame, segment: str, label: str, means: dict[str, str], order_by: str | None = None
) -> DataFrame:
    """Per segment: ``customers``, ``churn_rate`` and the named feature means.

    ``means`` maps output name -> column.  Rows come ordered by ``order_by``
    (an output name) descending, ties by segment.
    """
    aggs = [F.count(F.lit(1)).alias("customers"), F.avg(F.col(label).cast("double")).alias("churn_rate")]
    aggs += [F.avg(F.col(c).cast("double")).alias(name) for name, c in means.items()]
    prof = df.groupBy(segment).agg(*aggs)
    if order_by:
        from pyspark.sql import Window

        # one row per segment: the window sees only k rows
        w = Window.orderBy(F.desc(order_by), F.asc(segment))
        prof = prof.withColumn("position", F.row_number().over(w).cast("int")).orderBy("position")
    return prof

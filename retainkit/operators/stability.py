"""How far k-means segments depend on the start they grew from."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainkit.operators.features import standardize
from retainkit.operators.segments import seeded_starts
from retainkit.session import reliable_checkpoint, table_checkpoint


@dataclass(frozen=True)
class Starts:
    labels: DataFrame     # key, labels (the segment in each start)
    within: list[float]   # within-segment sum of squares of each start


def _nearest(zcols: list[str], centres: Column, k: int) -> tuple[Column, Column]:
    """Number of the nearest of the k ``centres`` (ties to the lower one) and its squared distance."""
    gaps = [[F.col(z) - centres[j][i] for i, z in enumerate(zcols)] for j in range(k)]
    distances = F.array(*(sum((g * g for g in gap[1:]), gap[0] * gap[0]) for gap in gaps))
    least = F.array_min(distances)
    return (F.array_position(distances, least) - 1).cast("int").alias("label"), least.alias("distance")


def settled_starts(df: DataFrame, key: str, features: list[str], k: int = 4, restarts: int = 10, seed: int = 42, max_refine: int = 1000) -> Starts:
    """Every seeded start's partition, each a k-means fixed point.

    All starts are refined together: one pass over the points gives the means of all their
    segments, and only these reach the driver.
    """
    zdf, _ = standardize(df, features)
    zcols = [f"z_{c}" for c in features]
    points = table_checkpoint(zdf.select(key, *zcols))
    centres = [c for _, c in seeded_starts(points, zcols, k, restarts, seed, max_refine)]
    for _ in range(max_refine):
        of_starts = F.lit(centres)
        each = points.select(*zcols, F.posexplode(of_starts).alias("start", "centres"))
        found = each.select("start", *zcols, *_nearest(zcols, F.col("centres"), k)).groupBy("start", "label")
        rows = found.agg(F.sum("distance").alias("within"), *(F.avg(z).alias(z) for z in zcols)).collect()
        # a centre that lost all its points stays where it is
        means = [[list(c) for c in start] for start in centres]
        within = [0.0] * len(centres)
        for r in rows:
            means[r.start][r.label] = [r[z] for z in zcols]
            within[r.start] += r.within
        moved = max(abs(a - b) for old, new in zip(centres, means) for x, y in zip(old, new) for a, b in zip(x, y))
        if moved <= 1e-9:
            return Starts(points.select(key, F.transform(of_starts, lambda c: _nearest(zcols, c, k)[0]).alias("labels")), within)
        centres = means
    raise RuntimeError(f"segments still move after {max_refine} passes")


def pair_agreement(labels: DataFrame, starts: int) -> DataFrame:
    """start_a, start_b and ari: the adjusted Rand index of every two columns of ``labels``.

    Counted from the sizes of the overlaps between segments; no pairs of customers are formed.
    Equal partitions have 1, also trivial ones.
    """
    pairs = F.array(
        *(
            F.struct(F.lit(a).alias("start_a"), F.lit(b).alias("start_b"), F.col("labels")[a].alias("in_a"), F.col("labels")[b].alias("in_b"))
            for a in range(starts)
            for b in range(a + 1, starts)
        )
    )
    alike = labels.groupBy("labels").agg(F.count("*").alias("n"))
    cells = alike.select(F.inline(pairs), "n").groupBy("start_a", "start_b", "in_a", "in_b").agg(F.sum("n").cast("double").alias("n"))
    # at most k x k rows for each pair of starts from here on
    cells = reliable_checkpoint(cells)

    def pairs_within(*segment: str) -> DataFrame:
        sizes = cells.groupBy("start_a", "start_b", *segment).agg(F.sum("n").alias("n"))
        name = "_".join(("same", *segment))
        return sizes.groupBy("start_a", "start_b").agg(F.sum(F.col("n") * (F.col("n") - 1) / 2).alias(name))

    counts = pairs_within("in_a", "in_b")
    for segment in (("in_a",), ("in_b",), ()):
        counts = counts.join(pairs_within(*segment), ["start_a", "start_b"])
    chance = F.try_divide(F.col("same_in_a") * F.col("same_in_b"), F.col("same"))
    most = (F.col("same_in_a") + F.col("same_in_b")) / 2
    ari = F.coalesce(F.try_divide(F.col("same_in_a_in_b") - chance, most - chance), F.lit(1.0))
    return counts.select("start_a", "start_b", ari.alias("ari"))

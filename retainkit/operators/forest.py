"""Random forests grown level by level over byte-coded rows, and fast scoring with them.

Feature values become small codes between quantile cuts, so a training row takes a byte per feature.
Rows with equal codes and label are kept once, with their number: to draw each of n rows Poisson(1)
times is to draw their kind Poisson(n) times.
For every level of all trees, tasks count the outcomes on either side of each possible cut; the
counts of a tree are then added up and give the best cut of each of its nodes.  Only cuts reach the
driver.  Counts are whole numbers, so a seed repeats a forest however the work is spread.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import retainkit
from retainkit.session import ship_package
from retainkit.sources.tables import table_version

#: Bytes of coded rows that one task reads; smaller inputs are shared out by trees instead.
BYTES_PER_TASK = 1 << 24
LEAST_TASKS = 24
#: Values are first counted by sign, exponent and 10 more bits, and where that isn't enough by 10 more at a time.
VALUE_SHIFTS = (42, 32, 22, 12, 2, 0)
SCORING_ROWS = 8_192
KINDS_PER_PARTITION = 100_000
NEVER = 1 << 30  # no code is greater: rows stay in a leaf
SPLIT = np.dtype([("feature", "i4"), ("cut", "i4"), ("decrease", "f8"), ("below", "i8", 2), ("above", "i8", 2)])
# how often a row is drawn into a tree's sample: Poisson with mean 1, looked up by a random 16-bit number
DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


@dataclass(frozen=True)
class Forest:
    """Nodes of all trees; node ``t`` is the root of tree ``t``.

    A row goes to ``left``, or to the node after it where its feature exceeds the threshold.
    A leaf has itself as ``left`` and an infinite threshold.
    """

    trees: int
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    probability: np.ndarray  # of class 1
    importances: np.ndarray

    @property
    def featureImportances(self) -> DenseVector:  # named as on MLlib's models
        return DenseVector(self.importances)

    def score(self, features: str):
        """Column with the class-1 probability, the mean over all trees."""
        ship_package(SparkSession.getActiveSession(), retainkit)
        inner = np.isfinite(self.threshold)
        cuts = {int(f): np.unique(self.threshold[inner & (self.feature == f)]) for f in np.unique(self.feature[inner])}
        code = np.full(len(self.feature), NEVER, np.int32)
        for f, values in cuts.items():
            at = inner & (self.feature == f)
            code[at] = np.searchsorted(values, self.threshold[at])
        parts = (self.trees, self.depth, cuts, self.feature, code, self.left, self.probability)

        def probabilities(rows: pd.Series) -> pd.Series:
            return pd.Series(mean_probability(np.stack(rows.to_numpy()), *parts) if len(rows) else [], dtype="float64")

        return F.pandas_udf(probabilities, "double")(vector_to_array(F.col(features)))


def save_forest(spark: SparkSession, forest: Forest | RandomForestClassificationModel, path: str) -> None:
    """Write a forest under ``path``, overwriting; :func:`load_forest` reads it back."""
    if isinstance(forest, RandomForestClassificationModel):
        return forest.write().overwrite().save(path)
    nodes = pa.table({f.name: [getattr(forest, f.name)] for f in fields(Forest)})
    spark.createDataFrame(nodes).coalesce(1).write.mode("overwrite").parquet(path)


def load_forest(spark: SparkSession, path: str) -> Forest | RandomForestClassificationModel:
    if table_version(spark, f"{path}/metadata"):  # only MLlib's models have that folder
        return RandomForestClassificationModel.load(path)
    nodes = spark.read.parquet(path).toArrow()
    values = {f.name: nodes[f.name].combine_chunks()[0] for f in fields(Forest)}
    return Forest(**{name: v.values.to_numpy() if isinstance(v, pa.ListScalar) else v.as_py() for name, v in values.items()})


def mean_probability(x, trees, depth, cuts, feature, code, left, probability) -> np.ndarray:
    feature, left = feature.astype(np.intp), left.astype(np.intp)
    out = []
    for start in range(0, len(x), SCORING_ROWS):
        rows = x[start : start + SCORING_ROWS]
        codes = encode(rows, cuts, np.uint16).ravel()
        first, total = np.arange(len(rows)) * x.shape[1], np.zeros(len(rows))
        for tree in range(trees):
            total += probability[descend(tree, depth, codes, first, feature, code, left)]
        out.append(total / trees)
    return np.concatenate(out)


def descend(tree, depth, codes, first, feature, code, left) -> np.ndarray:
    """The node of ``tree`` that each row reaches; ``first`` is where the row's codes begin."""
    node = np.full(len(first), tree, np.intp)
    for _ in range(depth):
        # "clip" only spares the check of each index
        node = left.take(node, mode="clip") + (codes.take(first + feature.take(node, mode="clip"), mode="clip") > code.take(node, mode="clip"))
    return node


def encode(x: np.ndarray, cuts: dict[int, np.ndarray], dtype) -> np.ndarray:
    """Per row and feature, how many cuts lie below the value."""
    codes = np.zeros(x.shape, dtype)
    for f, values in cuts.items():
        codes[:, f] = (x[:, f] > values[0]) if len(values) == 1 else np.searchsorted(values, x[:, f])
    return codes


def grow_forest(rows: DataFrame, width: int, class_weights: tuple[float, float], params, seed: int) -> Forest:
    """Fit on ``rows`` (features, a 0/1 label), which are read as they lie and only moved as codes."""
    ship_package(rows.sparkSession, retainkit)
    features, label = rows.columns
    dense = rows.select(vector_to_array(F.col(features)).alias("x"), F.col(label).cast("int").alias("y"))
    cuts = learn_cuts(dense, width, params.max_bins)
    dtype = np.min_scalar_type(params.max_bins)
    coded = dense.mapInArrow(partial(_coded_rows, width=width, cuts=cuts, dtype=dtype), "codes binary, label int")
    kinds = coded.groupBy("codes", "label").agg(F.count("*").alias("times")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        size = kinds.count()
        parts = max(1, -(-size * width * dtype.itemsize // BYTES_PER_TASK))
        groups = min(params.num_trees, -(-LEAST_TASKS // parts))
        # blocks hold the same kinds in the same order, however the rows came
        dealt = kinds.repartition(-(-size // KINDS_PER_PARTITION), F.xxhash64("codes", "label")).sortWithinPartitions("codes", "label")
        blocks = dealt.mapInArrow(_blocks, "part int, block int, codes binary, labels binary, times binary")
        work = blocks.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
        work = work.repartitionById(parts * groups, (F.col("part") + F.col("block")) % parts * groups + F.col("group"))
        work = work.persist(StorageLevel.MEMORY_AND_DISK)
        work.count()
    finally:
        kinds.unpersist()
    try:
        return _grow(work, width, parts, groups, cuts, dtype, np.array(class_weights), params, seed)
    finally:
        work.unpersist()


def learn_cuts(dense: DataFrame, width: int, max_bins: int) -> dict[int, np.ndarray]:
    """At most ``max_bins - 1`` cuts per feature, between neighbouring values; none for a constant one.

    Near values are counted together as long as they hold a small part of a bin's rows.
    """
    found, crowded = [], None
    for shift, before in zip(VALUE_SHIFTS, (None, *VALUE_SHIFTS)):
        counted = dense.mapInArrow(partial(_value_counts, width=width, shift=shift, crowded=crowded, before=before), "feature int, bits long, low double, high double, rows long")
        ranges = counted.groupBy("feature", "bits").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("rows").alias("rows"))
        feature, bits, low, high, rows = (c.to_numpy() for c in ranges.toArrow().columns)
        total = total if found else rows[feature == 0].sum()
        many = (low < high) & (rows * 16 * max_bins > total)
        found.append(np.stack([feature, low, high, rows])[:, ~many])
        crowded = {f: bits[many & (feature == f)] for f in np.unique(feature[many]).tolist()}
        if not crowded:
            break
    feature, low, high, rows = np.concatenate(found, axis=1)
    cuts = {}
    for f in range(width):
        mine = np.flatnonzero(feature == f)
        mine = mine[np.argsort(low[mine])]
        upper, lower = high[mine][:-1], low[mine][1:]
        with np.errstate(invalid="ignore"):
            between = upper / 2 + lower / 2
        between = np.where(np.isfinite(between), between, upper)
        if len(mine) > max_bins:
            below = np.cumsum(rows[mine])
            at = np.unique(np.searchsorted(below, below[-1] * np.arange(1, max_bins) / max_bins))
            between = between[at[at < len(between)]]
        if len(between):
            cuts[f] = np.unique(between)
    return cuts


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _value_counts(batches, width: int, shift: int, crowded: dict[int, np.ndarray] | None, before: int | None):
    """Rows by feature and leading bits of the value; after the first time only where it was ``crowded``."""
    for batch in batches:
        for f, column in enumerate(_matrix(batch, width).T):
            values = np.sort(column + 0.0)  # no negative zeros
            if crowded is not None:
                values = values[np.isin(values.view(np.int64) >> before, crowded.get(f, []))]
            if len(values):
                bits = values.view(np.int64) >> shift
                first = np.flatnonzero(np.diff(bits, prepend=~bits[0]))
                ends = np.append(first[1:], len(values))
                yield pa.RecordBatch.from_pydict(
                    {"feature": pa.array(np.full(len(first), f, np.int32)), "bits": bits[first], "low": values[first], "high": values[ends - 1], "rows": ends - first}
                )


def _coded_rows(batches, width: int, cuts, dtype):
    for batch in batches:
        codes = encode(_matrix(batch, width), cuts, dtype)
        rows = pa.Array.from_buffers(pa.binary(width * dtype.itemsize), len(codes), [None, pa.py_buffer(codes.tobytes())])
        yield pa.RecordBatch.from_pydict({"codes": rows.cast(pa.binary()), "label": batch.column("y")})


def _blocks(batches):
    """Many kinds of rows as one: their codes, labels and numbers of rows, each end to end."""
    part = TaskContext.get().partitionId()
    for block, batch in enumerate(batches):
        place = {"part": pa.array([part], pa.int32()), "block": pa.array([block], pa.int32())}
        codes, labels = b"".join(batch.column("codes").to_pylist()), batch.column("label").to_numpy().astype(np.uint8)
        yield pa.RecordBatch.from_pydict(place | {"codes": [codes], "labels": [labels.tobytes()], "times": [batch.column("times").to_numpy().tobytes()]})


def sample_counts(times: np.ndarray, seed: list[int]) -> np.ndarray:
    """How often the rows of each kind, ``times`` in number, are drawn into a tree's sample."""
    rng = np.random.Generator(np.random.SFC64(seed))
    draws = DRAWS[rng.integers(0, 1 << 16, len(times), np.uint16)].astype(float)
    several = np.flatnonzero(times > 1)
    draws[several] = rng.poisson(times[several])
    return draws


@dataclass(frozen=True)
class Level:
    """The nodes to split next, ordered by tree, and the way to them."""

    depth: int
    seed: int
    groups: int
    feature: np.ndarray
    code: np.ndarray
    left: np.ndarray
    number: np.ndarray      # per node: its place among the nodes to split, or -1
    bounds: np.ndarray      # where each tree's nodes begin among them
    candidates: np.ndarray  # features to try, per node to split
    bins: np.ndarray        # codes per feature

    def layout(self, tree: int) -> tuple[np.ndarray, np.ndarray]:
        """Candidate features of the tree's nodes and where the counts of each begin (last: their end)."""
        tried = self.candidates[self.bounds[tree] : self.bounds[tree + 1]]
        return tried, np.concatenate([[0], np.cumsum(self.bins[tried.ravel()])])


def _outcome_counts(batches, level: Level, width: int, dtype):
    """Per tree: rows of the sample by node, candidate feature, code and label."""
    found = defaultdict(list)
    for batch in batches:
        for r in batch.to_pylist():
            labels = np.frombuffer(r["labels"], np.uint8)
            codes = np.frombuffer(r["codes"], dtype)
            # the counts of a code's two outcomes lie side by side
            outcomes = (codes.reshape(-1, width).astype(np.uint16) * 2 + labels[:, None]).ravel()
            found[r["group"]].append(((r["part"], r["block"]), codes, outcomes, np.frombuffer(r["times"], np.int64), np.arange(len(labels)) * width))
    feature, left = level.feature.astype(np.intp), level.left.astype(np.intp)
    for group, blocks in found.items():
        for tree in range(group, len(level.bounds) - 1, level.groups):
            tried, starts = level.layout(tree)
            if not len(tried):
                continue
            counts = np.zeros(2 * starts[-1])
            begin = 2 * starts[:-1].reshape(tried.shape)
            columns = [(tried[:, k].astype(np.intp), begin[:, k].copy()) for k in range(tried.shape[1])]
            for place, codes, outcomes, rows, first in blocks:
                draws = sample_counts(rows, [level.seed, tree, *place])
                drawn = np.flatnonzero(draws > 0)
                node = level.number[descend(tree, level.depth, codes, first[drawn], feature, level.code, left)]
                open_ = np.flatnonzero(node >= 0)
                drawn, node = drawn[open_], node[open_] - level.bounds[tree]
                start, times = first[drawn], draws[drawn]
                for features, begins in columns:
                    at = begins.take(node, mode="clip")
                    at += outcomes.take(start + features.take(node, mode="clip"), mode="clip")
                    np.add.at(counts, at, times)
            yield pa.RecordBatch.from_pydict({"tree": pa.array([tree], pa.int32()), "counts": [counts.astype(np.uint32).tobytes()]})


def impurity(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Gini impurity times weight of rows with these outcome counts."""
    a, b = counts[..., 0] * weights[0], counts[..., 1] * weights[1]
    return 2 * a * b / np.maximum(a + b, 1e-300)


def _best_splits(batches, level: Level, weights: np.ndarray, least: int):
    """Per tree, the cut of each of its nodes; ``batches`` hold all counts of the trees in them."""
    found = {}
    for batch in batches:
        for tree, counts in zip(batch.column("tree").to_pylist(), batch.column("counts").to_pylist()):
            found[tree] = found.get(tree, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
    for tree, counts in found.items():
        splits = best_splits(counts.reshape(-1, 2), *level.layout(tree), weights, least)
        yield pa.RecordBatch.from_pydict({"tree": pa.array([tree], pa.int32()), "splits": [splits.tobytes()]})


def best_splits(counts: np.ndarray, tried: np.ndarray, starts: np.ndarray, weights: np.ndarray, least: int) -> np.ndarray:
    """The cut of each node that lowers impurity most; ties go to the first candidate."""
    sizes, upto = np.diff(starts), np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(counts, axis=0)])
    below = upto[1:] - np.repeat(upto[starts[:-1]], sizes, axis=0)
    above = np.repeat(upto[starts[1:]], sizes, axis=0) - upto[1:]
    decrease = impurity(below + above, weights) - impurity(below, weights) - impurity(above, weights)
    decrease[np.minimum(below.sum(axis=1), above.sum(axis=1)) < least] = 0.0
    begin = starts[:-1].reshape(tried.shape)[:, 0]
    most = np.maximum.reduceat(decrease, begin)
    places = np.arange(len(decrease))
    best = np.minimum.reduceat(np.where(decrease == np.repeat(most, np.diff([*begin, starts[-1]])), places, len(places)), begin)
    candidate = np.searchsorted(starts, best, "right") - 1
    splits = np.zeros(len(tried), SPLIT)
    splits["feature"], splits["cut"], splits["decrease"] = tried.ravel()[candidate], best - starts[candidate], most
    splits["below"], splits["above"] = below[best], above[best]
    return splits


def _candidates(nodes: int, width: int, rng: np.random.Generator) -> np.ndarray:
    """The square root of all features, drawn anew for each node."""
    tried = math.ceil(math.sqrt(width))
    draw = lambda n: np.argsort(rng.random((n, width), np.float32), axis=1)[:, :tried].astype(np.int32)
    return np.concatenate([draw(min(10_000, nodes - start)) for start in range(0, nodes, 10_000)])


def _grow(work: DataFrame, width: int, parts: int, groups: int, cuts, dtype, weights: np.ndarray, params, seed: int) -> Forest:
    trees = params.num_trees
    bins = np.ones(width, np.int64)
    for f, values in cuts.items():
        bins[f] += len(values)
    feature, code, left = np.zeros(trees, np.int32), np.full(trees, NEVER, np.int32), np.arange(trees, dtype=np.int32)
    threshold, probability = np.full(trees, np.inf), np.full(trees, 0.5)
    tree_of, live, depth = np.arange(trees), np.arange(trees), 0
    decreases = np.zeros((trees, width))

    def share(counts: np.ndarray) -> np.ndarray:
        weighted = counts * weights
        total = weighted.sum(axis=1)
        return np.where(total > 0, weighted[:, 1] / np.maximum(total, 1e-300), 0.5)

    while depth < params.max_depth and len(live):
        number = np.full(len(feature), -1)
        number[live] = np.arange(len(live))
        bounds = np.searchsorted(tree_of[live], np.arange(trees + 1))
        level = Level(depth, seed, groups, feature, code, left, number, bounds, _candidates(len(live), width, np.random.default_rng([seed, depth])), bins)
        counted = work.mapInArrow(partial(_outcome_counts, level=level, width=width, dtype=dtype), "tree int, counts binary")
        if parts > 1:  # else each task has counted all rows of its trees
            counted = counted.repartition(LEAST_TASKS, "tree")
        found = counted.mapInArrow(partial(_best_splits, level=level, weights=weights, least=params.min_instances_per_node), "tree int, splits binary").collect()
        splits = np.concatenate([np.frombuffer(r.splits, SPLIT) for r in sorted(found, key=lambda r: r.tree)])
        probability[live] = share(splits["below"] + splits["above"])
        good = splits["decrease"] > 1e-9
        parents, splits = live[good], splits[good]
        np.add.at(decreases, (tree_of[parents], splits["feature"]), splits["decrease"])
        new = len(feature) + np.arange(2 * len(parents), dtype=np.int32)
        feature[parents], code[parents], left[parents] = splits["feature"], splits["cut"], new[::2]
        threshold[parents] = [cuts[f][c] for f, c in zip(splits["feature"].tolist(), splits["cut"].tolist())]
        counts = np.stack([splits["below"], splits["above"]], axis=1).reshape(-1, 2)
        feature, code, left = np.append(feature, np.zeros_like(new)), np.append(code, np.full_like(new, NEVER)), np.append(left, new)
        threshold, probability = np.append(threshold, np.full(len(new), np.inf)), np.append(probability, share(counts))
        tree_of = np.append(tree_of, np.repeat(tree_of[parents], 2))
        live = new[(counts.min(axis=1) > 0) & (counts.sum(axis=1) >= 2 * params.min_instances_per_node)]
        depth += 1
    shares = decreases / np.maximum(decreases.sum(axis=1, keepdims=True), 1e-300)
    importances = shares.sum(axis=0) / max(shares.sum(), 1e-300)
    return Forest(trees, depth, feature, threshold, left, probability, importances)

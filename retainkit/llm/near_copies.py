"""Near duplicates by a chosen-path join on word n-grams, verified exactly.

Texts are sets of five-word shingles.  A run splits all sets on a shared token that a random
order of all shingles picks from each set; buckets that are still large are split again on a
further token.  Small buckets are compared by brute force.  A pair of similarity s stays
together through d splits with probability s^d, so runs are repeated until the target recall
is reached.  Buckets compare short sketches and yield groups of likely copies.  Inside these
groups the whole shingle sets are compared, every pair once, so similarities are exact.

Equal texts are one set with a weight.  Groups too large for one task are cut into blocks that
meet pairwise in separate tasks; tasks return counts and spanning links, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainkit.llm.common import BoundedCache, documents, map_batches, stored, text_of
from retainkit.llm.components import components

FUNCTIONS = 64
_random = np.random.default_rng(20_240_229)
FACTORS = _random.integers(1, 1 << 63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACES = _random.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Shingler:
    """64-bit codes of the word n-grams of texts whose words are parted by single spaces."""

    def __init__(self, words: int):
        self.words = words
        self.code = BoundedCache(lambda w: int.from_bytes(blake2b(w.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little"))

    def codes(self, text: str) -> np.ndarray:
        """Sorted and distinct; a text shorter than n words is one shingle, an empty one none."""
        if not text:
            return np.zeros(0, np.uint64)
        words = text.split(" ")
        single = np.fromiter(map(self.code.__getitem__, words), np.uint64, len(words))
        n = min(self.words, len(words))
        grams = np.full(len(words) - n + 1, n, np.uint64)
        for k in range(n):
            grams = (grams ^ (grams >> np.uint64(29))) * PLACES[0] + single[k : len(words) - n + 1 + k] * PLACES[k + 1]
        return np.unique(grams ^ (grams >> np.uint64(32)))


def sketch(codes: np.ndarray) -> bytes:
    """Per random order, 32 bits of the shingle that comes first."""
    least = np.full(FUNCTIONS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(codes), 8_192):
        mixed = codes[None, at : at + 8_192] * FACTORS[:, None]
        mixed ^= mixed >> np.uint64(31)
        mixed *= PLACES[1]
        np.minimum(least, mixed.min(1), out=least)
    return (least >> np.uint64(32)).astype("<u4").tobytes()


def runs_needed(similarity: float, depth: int, recall: float) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**depth))


def in_cells(rows: DataFrame, group: str, limit: int) -> DataFrame:
    """Rows of each ``group`` dealt into cells so that any two rows meet in exactly one cell.

    Groups up to ``limit`` rows are one cell.  Larger ones are cut into blocks; a cell holds one
    block, or two whose rows then meet only across.  Adds cell, block and alone (one block).
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("rows_")).filter("rows_ > 1")
    n = F.ceil(F.col("rows_") / limit).cast("int")
    dealt = rows.join(sizes, group).withColumns({"blocks_": n, "block": F.pmod(F.xxhash64("key"), n).cast("int")})
    return dealt.withColumn("other_", F.explode(F.sequence(F.lit(0), F.col("blocks_") - 1))).select(
        F.xxhash64(group, F.least("block", "other_"), F.greatest("block", "other_")).alias("cell"),
        "block",
        (F.col("block") == F.col("other_")).alias("alone"),
        *(c for c in rows.columns if c != group),
    )


def linked(matches: np.ndarray) -> np.ndarray:
    """For each row of a symmetric match matrix, the smallest row connected to it."""
    root = np.arange(len(matches))
    while True:
        near = np.where(matches, root[None, :], len(root)).min(1, initial=len(root))
        new = np.minimum(root, near)
        new = np.minimum(new, new[new])
        if (new == root).all():
            return root
        root = new


def compare_cells(cells: DataFrame, similar: Callable[[list], np.ndarray], content: str) -> DataFrame:
    """Compare all rows of each cell; returns a (key), b (its root in the cell) and links.

    ``similar`` turns the cell's ``content`` values into a match matrix.  ``links`` is the weight
    of all matches of a row.  Rows without a match are left out.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, rows = None, {}

        def result() -> list[tuple[bytes, bytes, int]]:
            if len(rows) < 2:
                return []
            keys = [k for k, _ in rows]
            block, alone, weight, values = zip(*rows.values())
            matches = similar(list(values))
            np.fill_diagonal(matches, False)
            if not alone[0]:
                block = np.array(block)
                matches &= block[:, None] != block[None, :]
            root = linked(matches)
            links = matches @ np.array(weight, np.int64)
            return [(keys[i], keys[root[i]], int(links[i])) for i in np.flatnonzero(matches.any(1))]

        out: list[tuple[bytes, bytes, int]] = []
        for batch in batches:
            for c, *row in zip(*(batch[x].to_pylist() for x in ("cell", "key", "alone", "block", "weight", content))):
                if c != cell:
                    out += result()
                    cell, rows = c, {}
                key, alone, block, weight, value = row
                rows[key, alone] = block, alone, weight, value
            if len(out) > 10_000:
                yield _links(out)
                out = []
        out += result()
        if out:
            yield _links(out)

    by_cell = cells.repartition("cell").sortWithinPartitions("cell")
    return map_batches(by_cell, compare, "a binary, b binary, links bigint")


def _links(rows: list[tuple[bytes, bytes, int]]) -> pa.RecordBatch:
    a, b, links = zip(*rows)
    return pa.record_batch([pa.array(a, pa.binary()), pa.array(b, pa.binary()), pa.array(links, pa.int64())], ["a", "b", "links"])


def like_sketches(least: float) -> Callable[[list[bytes]], np.ndarray]:
    def similar(sketches: list[bytes]) -> np.ndarray:
        values = np.frombuffer(b"".join(sketches), "<u4").reshape(len(sketches), FUNCTIONS)
        if len(values) <= 64:
            return (values[:, None] == values[None]).sum(-1) >= least * FUNCTIONS
        same = np.zeros((len(values), len(values)), np.uint8)
        for column in values.T:
            same += column[:, None] == column[None]
        return same >= least * FUNCTIONS

    return similar


def like_sets(similarity: float, words: int) -> Callable[[list[str]], np.ndarray]:
    shingler = None

    def similar(texts: list[str]) -> np.ndarray:
        nonlocal shingler
        shingler = shingler or Shingler(words)
        sets = [shingler.codes(x) for x in texts]
        sizes = np.array([len(x) for x in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = count > 1  # the others are in no intersection
        place = np.cumsum(shared) - 1
        use = shared[column]
        owner, column = owner[use], place[column[use]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for at in range(0, int(shared.sum()), 4_096):
            low, high = np.searchsorted(column, [at, at + 4_096])
            part = np.zeros((len(sets), 4_096), np.float32)
            part[owner[low:high], column[low:high] - at] = 1
            common += part @ part.T
        return common >= similarity * (sizes[:, None] + sizes[None] - common) - 1e-3

    return similar


def likely_groups(sets: DataFrame, similarity: float, recall: float, depth: int, limit: int) -> DataFrame:
    """node and root of texts that belong together by their sketches (chosen-path join)."""
    runs = runs_needed(similarity, depth, recall)
    token = lambda run, level: F.expr(f"substring(sketch, 4 * (({run} * {depth} + {level}) % {FUNCTIONS}) + 1, 4)")
    # Tokens of different levels come from different orders.
    buckets = sets.select("key", "sketch", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"))
    waiting = buckets.select("key", "run", F.xxhash64("run", token("run", 0)).alias("bucket"))
    found = []
    for level in range(1, depth + 1):
        sizes = waiting.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
        sized = stored(waiting.join(sizes, "bucket"))
        small = sized if level == depth else sized.filter(F.col("n") <= limit)
        found.append(small.select("key", "bucket"))
        large = sized.filter(F.col("n") > limit)
        if level == depth or large.isEmpty():
            break
        waiting = large.join(sets, "key").select("key", "run", F.xxhash64("bucket", token("run", level)).alias("bucket"))
    rows = found[0]
    for part in found[1:]:
        rows = rows.unionByName(part)
    cells = in_cells(rows.join(sets.select("key", "sketch", "weight"), "key"), "bucket", limit)
    # Four standard deviations of a sketch's estimate below the threshold.
    least = similarity - 4 * math.sqrt(similarity * (1 - similarity) / FUNCTIONS)
    return components(compare_cells(cells, like_sketches(least), "sketch").select("a", "b"))


def near_copies(docs: DataFrame, similarity: float = 0.8, words: int = 5, recall: float = 0.995, depth: int = 3, limit: int = 500) -> DataFrame:
    """One row per document: doc_id, class_id, n_links, class_size, kept and text_key.

    Documents are linked if the Jaccard similarity of their sets of ``words``-word shingles is at
    least ``similarity``; classes are what links connect.  ``n_links`` counts a document's links,
    ``class_id`` is the smallest doc_id of its class, whose row is kept.  Letter case and the
    kind of white space don't count.  Texts shorter than a shingle are one shingle; texts without
    words are linked to each other.  Missing doc_ids are kept only where a class has no other.
    """
    normal = F.trim(F.regexp_replace(F.lower(text_of()), r"\s+", " "))
    base = docs.select("doc_id", normal.alias("words")).withColumn("key", F.unhex(F.md5("words")))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            made = pa.array([sketch(shingler.codes(x)) for x in batch["words"].to_pylist()], pa.binary())
            yield pa.record_batch([batch["doc_id"], batch["key"], made], ["doc_id", "key", "sketch"])

    rows = stored(map_batches(base, sketched, f"doc_id {id_type}, key binary, sketch binary"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "key"))
    sets = stored(rows.groupBy("key").agg(first.alias("first"), F.count("*").alias("weight"), F.max("sketch").alias("sketch")))
    groups = likely_groups(sets, similarity, recall, depth, limit)
    members = groups.withColumnRenamed("node", "key").join(sets.select("key", "first.doc_id", "weight"), "key")
    # One copy of each text is fetched, by its id and key.
    texts = base.withColumn("id", F.struct("doc_id", "key")).select("id", "words")
    texts = members.select("key", "root", "weight", F.struct("doc_id", "key").alias("id")).join(texts, "id").drop("id")
    links = stored(compare_cells(in_cells(texts, "root", limit), like_sets(similarity, words), "words"))
    counts = links.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links"))
    roots = components(links.select("a", "b")).withColumnRenamed("node", "key")
    known = (
        sets.select("key", "first", "weight")
        .join(counts, "key", "left")
        .join(roots, "key", "left")
        .withColumns({"root": F.coalesce("root", "key"), "n_links": F.coalesce("links", F.lit(0)) + F.col("weight") - 1})
    )
    classes = known.groupBy("root").agg(F.min("first").alias("class"), F.sum("weight").alias("class_size"))
    by_text = known.join(classes, "root").select("key", "n_links", "class", "class_size")
    return rows.select("doc_id", "key").join(by_text, "key").select(
        "doc_id",
        F.col("class.doc_id").alias("class_id"),
        "n_links",
        "class_size",
        (F.struct("doc_id", "key") == F.struct("class.doc_id", "class.key")).alias("kept"),
        F.lower(F.hex("key")).alias("text_key"),
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with all their columns and one document of each class."""
    normal = F.trim(F.regexp_replace(F.lower(text_of()), r"\s+", " "))
    kept = near_copies(docs).filter("kept").select(F.struct("doc_id", "text_key").alias("id"))
    rows = docs.select(F.struct("*").alias("document"), F.struct("doc_id", F.md5(normal).alias("text_key")).alias("id"))
    once = Window.partitionBy("id").orderBy("id")  # rows that repeat both doc_id and text
    return rows.join(kept, "id", "left_semi").withColumn("copy", F.row_number().over(once)).filter("copy = 1").select("document.*")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near copies among all documents."""
    return near_copies(documents(spark, folder))

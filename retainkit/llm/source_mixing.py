"""Mixing sources to target weights by nested hash thresholds.

Every document has a fixed place on a line, drawn by a hash.  A source's budget is a threshold on
that line: documents below it are taken, so a smaller budget always takes a part of what a larger
one takes.  To find the threshold, sizes are summed by source and by 4,096 buckets of the line.
Only the bucket in which the budget runs out is cut into finer ones, until it holds one document.
Nothing is sorted, and choosing the documents is a filter on the scan.

A budget above a source's size takes whole passes first; the threshold settles the last, partial
pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainkit.llm.common import documents, stored
from retainkit.operators.ranking import global_rank

PLACE_BITS = 60
BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a missing text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """``sizes`` (origin, source_size) with the target of each source.

    Sources in the order of their names, a missing name last, get the ``weights`` in turn and
    share the sum of all sizes.  A target stops at ``most`` times the source's size; what it gives
    up is shared again by weight until no target is above its limit.
    """
    named = sizes.withColumns({"source_": F.col("origin.source"), "unnamed_": F.col("origin.source").isNull()})
    rank = global_rank(named, ["unnamed_", "source_"], rank_col="rank_").frame
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), ((F.col("rank_") - 1) % len(weights) + 1).cast("int"))
    weighted = stored(rank.select("origin", "source_size", weight.alias("weight"), (F.col("source_size") * float(most)).alias("limit")))
    per_weight = 0.0
    while True:
        full = F.col("limit") <= F.col("weight") * per_weight
        total, given, open_weight = weighted.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("limit")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if not open_weight or (total - given) / open_weight <= per_weight:
            break
        per_weight = (total - given) / open_weight
    return weighted.select("origin", "source_size", F.least("limit", F.col("weight") * per_weight).alias("target"))


def budget_ends(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Where each source's budget runs out: origin, end_place and end_taken.

    ``rows`` has origin, place and size; ``budgets`` has origin and budget, at most the sum of the
    source's sizes.  Documents before ``end_place`` are within the budget.  The one at that place
    is taken if this comes nearer to the budget.
    """
    left, waiting = budgets, rows.filter("size > 0")
    by_bucket = Window.partitionBy("origin").orderBy("bucket")
    for shift in range(PLACE_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        bucket = F.shiftright("place", shift).alias("bucket")
        sums = waiting.groupBy("origin", bucket).agg(F.sum("size").alias("size"), F.count_distinct("place").alias("places"))
        # At most 4,096 buckets of a source are left to add up.
        upto = sums.withColumn("upto", F.sum("size").over(by_bucket)).join(left, "origin").filter("upto > budget")
        first = upto.groupBy("origin").agg(F.min_by(F.struct("bucket", "places", F.expr("budget - (upto - size)").alias("budget")), "bucket").alias("end"))
        ends = stored(first.select("origin", "end.*"))
        waiting = stored(waiting.withColumn("bucket", bucket).join(ends.select("origin", "bucket"), ["origin", "bucket"], "left_semi").drop("bucket"))
        left = ends.select("origin", "budget")
        if ends.filter("places > 1").isEmpty():
            break
    last = waiting.groupBy("origin", "place").agg(F.sum("size").alias("size")).join(left, "origin")
    return last.select("origin", F.col("place").alias("end_place"), (F.col("budget") * 2 > F.col("size")).alias("end_taken"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """``docs`` as ``document`` with size, source_size, target and copies.

    ``copies`` says how often the mix takes the document, at most ``most`` times rounded up.  Sizes are
    words.  Each source's taken words differ from its target by at most half of one document.
    The choice rests on hashes of doc_id and text alone, so it is the same in every run.  Rows
    that repeat both are taken together.  Documents without a source form a source of their own,
    the last one.  Missing and empty texts have size 0 and are never taken.
    """
    place = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    sized = docs.select(F.struct("*").alias("document"), F.struct("source").alias("origin"), place.alias("place"), word_count(F.col("text")).alias("size"))
    rows = stored(sized.select("origin", "place", "size"))
    targets = stored(source_targets(rows.groupBy("origin").agg(F.sum("size").alias("source_size")), weights, most))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("passes", passes.cast("bigint"))
    ends = budget_ends(rows, targets.select("origin", (F.col("target") - F.col("passes") * F.col("source_size")).alias("budget")))
    plan = stored(targets.join(ends, "origin", "left"))
    within = (F.col("place") < F.col("end_place")) | (F.col("place") == F.col("end_place")) & F.col("end_taken")
    copies = F.when(F.col("size") > 0, F.col("passes") + F.coalesce(within, F.lit(False)).cast("bigint")).otherwise(0)
    return sized.join(plan, "origin").select("document", "size", "source_size", "target", copies.alias("copies"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the words that a mix of their sources by weights 5, 2, 1 takes of each."""
    mix = mix_sources(documents(spark, folder))
    return mix.select("document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "document.source")

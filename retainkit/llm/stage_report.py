"""What each stage of a corpus pipeline removes, by source and language."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainkit.llm.common import stored, text_of
from retainkit.llm.token_counts import token_counts

SIZES = ["documents", "bytes", "tokens"]


def _text_sizes(docs: DataFrame, known: DataFrame | None, vocabulary_path: str) -> DataFrame:
    """text_key, n_bytes and n_tokens of all texts of ``docs`` and the ``known`` ones; counts only new texts."""
    texts = docs.select(F.md5(text_of()).alias("text_key"), text_of().alias("text"))
    if known is not None:
        new = stored(texts.select("text_key").distinct().join(known, "text_key", "left_anti"))
        texts = texts.join(new, "text_key", "left_semi")
    counted = token_counts(texts.withColumnRenamed("text_key", "doc_id"), vocabulary_path, limit=0)
    sizes = stored(counted.groupBy(F.col("doc_id").alias("text_key")).agg(F.max("n_bytes").alias("n_bytes"), F.max("n_tokens").alias("n_tokens")))
    return sizes if known is None else known.unionByName(sizes)


def _totals(docs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Documents, bytes and tokens by source and language; copies of a text are counted before they meet its size."""
    rows = docs.groupBy("source", "lang", F.md5(text_of()).alias("text_key")).agg(F.count("*").alias("rows"))
    total = lambda size: F.sum(F.col("rows") * F.col(size))
    return rows.join(sizes, "text_key").groupBy("source", "lang").agg(
        F.sum("rows").alias("documents"), total("n_bytes").alias("bytes"), total("n_tokens").alias("tokens")
    )


def stage_losses(
    spark: SparkSession, docs: DataFrame, folder: str, stages: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]], vocabulary_path: str
) -> DataFrame:
    """One row per stage, source and language with documents that reached the stage.

    ``stages`` are applied in turn; each must return the columns of its documents.  Columns:
    position (from 1), stage, source, lang, then documents, bytes and tokens that reached the
    stage and ``removed_`` ones.  A stage that makes texts longer removes a negative amount.
    Missing texts count as empty; missing sources and languages are groups of their own.
    """
    sizes, changes = None, []
    for position in range(len(stages) + 1):
        if position:
            docs = stored(stages[position - 1][1](spark, docs, folder))
        sizes = _text_sizes(docs, sizes, vocabulary_path)
        totals = stored(_totals(docs, sizes))
        if position < len(stages):
            changes.append((position, totals, 1))
        if position:
            changes.append((position - 1, totals, -1))
    result = None
    for position, totals, sign in changes:
        reached = [(F.col(c) if sign > 0 else F.lit(0).cast("bigint")).alias(c) for c in SIZES]
        removed = [(F.col(c) * sign).alias(f"removed_{c}") for c in SIZES]
        part = totals.select(F.lit(position + 1).alias("position"), F.lit(stages[position][0]).alias("stage"), "source", "lang", *reached, *removed)
        result = part if result is None else result.unionByName(part)
    columns = [*SIZES, *(f"removed_{c}" for c in SIZES)]
    return result.groupBy("position", "stage", "source", "lang").agg(*(F.sum(c).alias(c) for c in columns))

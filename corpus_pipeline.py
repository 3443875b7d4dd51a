"""A corpus pipeline from raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a table, which is written as Parquet and read
again as the next stage's documents: toxic documents go, exact copies go, one document of each
group of near copies stays, personal identifiers give way to tags, and what is left is packed
into sequences.  All stages but the last return the columns of their documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainkit.llm import exact_copies, identifiers, near_copies, residual_packing, toxicity
from retainkit.llm.common import documents, stored, tokenizer_file
from retainkit.llm.stage_report import stage_losses
from retainkit.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    field = toxicity.fit_on_labels(docs, read_table(spark, folder, "labels"))
    return toxicity.toxic_scores(docs, field).filter("predicted = 0").select("document.*")


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return exact_copies.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_copies.drop_near_copies(docs)


def without_identifiers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    redacted = identifiers.redacted_documents(docs)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return redacted


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return residual_packing.packed_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_copies", without_exact_copies),
    ("near_copies", without_near_copies),
    ("identifiers", without_identifiers),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces with their token ids."""
    docs = documents(spark, folder)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs


def report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, bytes and tokens that each stage before packing removes, by source and language."""
    return stage_losses(spark, documents(spark, folder), folder, STAGES[:-1], tokenizer_file("byte_bpe_50k.json"))

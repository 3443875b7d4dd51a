"""Exact duplicates by a tree merge of sorted digest runs.

Every input partition starts as one run: its distinct text digests, each with the number of
its rows and the row to keep.  In each round, ``fan_in`` neighbouring runs merge into one
(a sort-based aggregate on run and digest), until one run is left.  An entry is verified at
every level by a second, independent hash and the text's length next to the SHA-256 digest.
The result then flows back down the same tree: a digest's verdict first goes to the runs that
hold it and from there to their rows, so a text with a third of all rows is still handled in
pieces of one partition each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainkit.llm.common import documents, stored, text_of

ENTRY = ["digest", "second_hash", "n_bytes"]


def exact_copies(docs: DataFrame, keep: str = "largest", fan_in: int = 16) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal if identical byte by byte; a missing text equals the empty one.  Of each
    group exactly one row is kept: that with the ``keep`` ("largest" or "smallest") doc_id.  A
    missing doc_id is kept only if the group has no other, and of rows that repeat a doc_id and
    its text one is kept.  Further columns are ignored; no rows give no rows.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError("keep is 'largest' or 'smallest'")
    best, known = (F.max, F.col("doc_id").isNotNull()) if keep == "largest" else (F.min, F.col("doc_id").isNull())
    text = text_of()
    rows = stored(
        docs.select(
            "doc_id",
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.xxhash64(text).alias("second_hash"),
            F.octet_length(text).alias("n_bytes"),
            F.spark_partition_id().alias("run"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    runs = rows.groupBy("run", *ENTRY).agg(
        best(F.struct(known.alias("known"), "doc_id", "row")).alias("best"), F.count("*").alias("group_size")
    )
    merged, last_run = runs, rows.agg(F.max("run")).first()[0] or 0
    while last_run:
        merged = merged.groupBy(F.floor(F.col("run") / fan_in).cast("int").alias("run"), *ENTRY).agg(
            best("best").alias("best"), F.sum("group_size").alias("group_size")
        )
        last_run //= fan_in
    by_run = runs.select("run", *ENTRY).join(merged.drop("run"), ENTRY)
    return rows.join(by_run, ["run", *ENTRY]).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """``docs`` with all their columns and one row for each text."""
    kept = exact_copies(docs, keep).filter("kept").select(F.struct("doc_id", F.unhex("text_sha256")).alias("id"))
    row = docs.select(F.struct("*").alias("document"), F.struct("doc_id", F.unhex(F.sha2(text_of(), 256))).alias("id"))
    once = Window.partitionBy("id").orderBy("id")  # rows that repeat both doc_id and text
    return (
        row.join(kept, "id", "left_semi").withColumn("copy", F.row_number().over(once)).filter("copy = 1").select("document.*")
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Copies among all documents; of equal texts the largest doc_id stays."""
    return exact_copies(documents(spark, folder), keep="largest")

"""Losses by stage on a small table made up for the test."""

import os

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retainkit.llm.common import tokenizer_file
from retainkit.llm.stage_report import stage_losses


def test_losses_by_stage(spark):
    rows = [(1, "web", "en", "one two three"), (2, "web", "en", "one two three"), (3, "web", None, None), (4, None, "de", "eins, zwei"), (5, "news", "en", "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, text string")
    stages = [
        ("no news", lambda spark, d, folder: d.filter("source IS NULL OR source <> 'news'")),
        ("longer", lambda spark, d, folder: d.withColumn("text", F.when(F.col("doc_id") == 2, "one two three four five").otherwise(F.col("text")))),
        ("nothing left", lambda spark, d, folder: d.filter("doc_id < 0")),
    ]
    path = tokenizer_file("byte_bpe_50k.json")
    n = lambda text: len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)
    short, long, german = n("one two three"), n("one two three four five"), n("eins, zwei")
    got = {tuple(r)[1:] for r in stage_losses(spark, docs, "", stages, path).collect()}
    assert got == {
        ("no news", "web", "en", 2, 26, 2 * short, 0, 0, 0),
        ("no news", "web", None, 1, 0, 0, 0, 0, 0),
        ("no news", None, "de", 1, 10, german, 0, 0, 0),
        ("no news", "news", "en", 1, 0, 0, 1, 0, 0),
        ("longer", "web", "en", 2, 26, 2 * short, 0, -10, short - long),
        ("longer", "web", None, 1, 0, 0, 0, 0, 0),
        ("longer", None, "de", 1, 10, german, 0, 0, 0),
        ("nothing left", "web", "en", 2, 36, short + long, 2, 36, short + long),
        ("nothing left", "web", None, 1, 0, 0, 1, 0, 0),
        ("nothing left", None, "de", 1, 10, german, 1, 10, german),
    }
    assert stage_losses(spark, docs.filter("false"), "", stages, path).count() == 0

"""Reading documents, storing intermediate tables and running Python per Arrow batch."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import retainkit
from retainkit.session import ensure_checkpoint_dir, ship_package
from retainkit.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def text_of(name: str = "text") -> Column:
    """The text, with a missing one as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def stored(df: DataFrame, **options: str) -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder and read back.

    Cuts lineage and freezes values such as partition numbers, so a lost executor cannot
    change them.  ``options`` go to the Parquet writer.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this package available to the executors."""
    ship_package(df.sparkSession, retainkit)
    return df.mapInArrow(function, schema)


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class BoundedCache(dict):
    """Values by key, computed on first use; emptied when ``limit`` keys are held.

    ``map(cache.__getitem__, keys)`` then runs at dictionary speed.  Keys longer than
    ``longest`` are computed each time, so memory stays bounded.
    """

    def __init__(self, compute: Callable, limit: int = 600_000, longest: int = 48):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, key: str):
        value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value

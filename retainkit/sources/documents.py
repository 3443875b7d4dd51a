"""JSON documents (summaries, run documents) and the scored-table CSV sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from retainkit.sources.csv import read_headed_csv, write_headed_csv


# Timestamps keep microseconds, so a document reads back equal to what was written.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def write_json_document(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as JSON lines, writing null fields as null."""
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .json(path)
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_json_document(spark: SparkSession, path: str, schema: StructType, multi_line: bool = True) -> DataFrame:
    """Read a written document with a declared schema; a missing path gives no rows.

    ``multi_line`` reads each file as one JSON value, so both one-line and
    indented documents load; use False for files of many JSON lines.
    """
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return (
        spark.read.schema(schema)
        .option("multiLine", str(multi_line).lower())
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .json(path)
    )


def write_scored_table(df: DataFrame, path: str) -> None:
    """The scored customers as headed CSV, overwriting; vector columns are dropped."""
    write_headed_csv(df, path, mode="overwrite")


def read_scored_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return read_headed_csv(spark, path, schema)

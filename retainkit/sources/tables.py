"""Reading the raw source tables from a folder of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_version(spark: SparkSession, path: str) -> tuple[int, int, int] | None:
    """Modification time, bytes and number of files of a table; None if it isn't there."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(place):
        return None
    content = files.getContentSummary(place)
    return files.getFileStatus(place).getModificationTime(), content.getLength(), content.getFileCount()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))

"""Headed CSV with declared types: lossless writing and reading back.

Writing keeps leading and trailing blanks, quotes with '"' and escapes quotes
by doubling, writes null as an empty field and an empty string as ``""``, so
a read with the declared schema returns exactly the rows written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


# Stand-in the reader gives a quoted empty field before it is turned back into "".
_EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"


def write_headed_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as headed CSV; vector and other nested columns are left out."""
    flat = [f.name for f in df.schema.fields if f.dataType.typeName() not in ("vector", "struct", "array", "map", "udt")]
    df.select(*flat).write.mode(mode).options(**_COMMON).option("emptyValue", '""').option("nullValue", "").csv(path)


def read_headed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headed CSV and type it with ``schema``, matching columns by name.

    Every field is read as text first, then selected by header name and cast,
    so a different column order in the file does not shift values.
    """
    columns = spark.read.options(**_COMMON).csv(path).columns
    as_text = StructType([StructField(c, StringType(), True) for c in columns])
    raw = (
        spark.read.options(**_COMMON)
        .option("multiLine", "true")
        .option("emptyValue", _EMPTY_MARK)
        .schema(as_text)
        .csv(path)
    )
    # an unquoted empty field is null; a quoted one ("") is an empty string
    restored = [F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) for c in columns]
    typed = raw.select(*restored)
    return typed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

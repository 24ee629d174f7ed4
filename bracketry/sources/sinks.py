"""Writing tables, reports and single-record summaries, and reading them back.

Every writer replaces what was at its location. Spark writes through its
commit protocol, so a folder only gains its ``_SUCCESS`` marker once every
task has committed; ``is_complete`` uses that marker to tell a finished table
from the remains of a stopped run.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, *, partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df`` as Parquet, optionally partitioned."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_delimited(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as headed comma-separated part files, blanks around text kept."""
    kept = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode("overwrite").options(**kept).csv(path)


# Null marker for reading delimited files: Spark writes null as an empty field
# and an empty string as "", and reading with a marker that never occurs keeps
# the two apart (an unquoted empty field still reads as null).
READ_NULL_MARKER = "\u0001"


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed comma-separated part files, binding columns by header name.

    Empty text written as "" reads back as the empty string; empty fields
    read back as null.
    """
    raw = spark.read.option("header", True).option("nullValue", READ_NULL_MARKER).csv(path)
    return raw.select(*[raw[f"`{field.name}`"].cast(field.dataType).alias(field.name) for field in schema.fields])


def write_record(record: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a one-row DataFrame as a single JSON object.

    The input must hold exactly one row (a summary), so gathering it into one
    output file moves one row, not a table.
    """
    record.coalesce(1).write.mode("overwrite").json(path)


def read_record(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write job committed."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS").limit(1).collect()
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return False
        raise
    return True

"""Reading a stored table as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bracketry.schemas import TABLE_SCHEMAS
from bracketry.sources import conform, table_path


def stream_table(spark: SparkSession, folder: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """``<folder>/<table>.parquet`` as a streaming DataFrame with the declared schema.

    A table stored as a folder of part files streams that folder, and files
    added to it later join the stream; a table stored as one file streams
    just that file.
    """
    path = table_path(folder, table)
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{table}.parquet"):
        stream = reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)
    else:
        stream = reader.parquet(path)
    return conform(stream, table)

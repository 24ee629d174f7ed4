"""Helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketry.session import scratch_path

#: The six ASCII white-space characters that separate words.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in shared storage and read it back.

    Cuts the lineage: a lost executor costs a re-read, and later joins know
    the table's size. The folder is left for the deployment's clean-up.
    """
    path = scratch_path(df.sparkSession, name)
    schema = df.schema
    df.write.parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def packed(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as one struct column ``row``.

    Columns an operator adds then cannot clash with columns the table has.
    """
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))


def whole_text(text: Column | str) -> Column:
    """The text, with null counted as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text: maximal runs of anything but ASCII white space."""
    for c in WHITE_SPACE[1:]:
        text = F.replace(text, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def with_texts(docs: DataFrame, text: Column) -> DataFrame:
    """Packed rows ``row`` with the text replaced and ``n_chars`` brought in line, as plain columns again."""
    names = docs.select("row.*").columns
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return docs.select(*[new[c].alias(c) if c in new else F.col(f"row.`{c}`") for c in names])


def without(docs: DataFrame, dropped: DataFrame, text_key: Column) -> DataFrame:
    """The rows of ``docs`` whose id and text are not in ``dropped`` (doc_id, text_key).

    A null id is an id like any other. Rows repeated with the same id and text
    stay or go together.
    """
    gone = dropped.select(F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key")).distinct()
    rows = packed(docs)
    left = rows.join(gone, F.col("row.doc_id").eqNullSafe(F.col("gone_id")) & (text_key == F.col("gone_key")), "left_anti")
    return left.select("row.*")


def shipped(spark: SparkSession, value: object) -> Callable[[], object]:
    """Broadcast an object of this package's own classes to tasks that cannot import the package.

    Returns a function for the tasks. Each Python worker unpacks the object
    once and keeps it, with all that it has learned, for its later tasks.
    """
    box = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def unpacked() -> object:
        held = box.value
        if "value" not in held:
            held["value"] = pickle.loads(held.pop("packed"))
        return held["value"]

    return unpacked


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/pages.parquet")

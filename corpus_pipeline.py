"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a table that is written and
read again as the next stage's documents.

Defined results: a null text is empty and, like every text under 50 words, goes
at the first stage; of equal texts the row with the largest id stays, of near
duplicates that with the smallest; rows repeated with the same id and text stay or go together;
an empty table gives an empty result; other columns are carried to the last stage
and play no part there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bracketry.llm import exact_dedup, packing, personal_data, quality, simhash
from bracketry.llm.common import documents, stored
from bracketry.llm.queries import tokenizer_file


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules; take boilerplate lines out of the rest."""
    return quality.good_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave one of each group of equal texts."""
    return exact_dedup.distinct_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave one of each group of near duplicates."""
    return simhash.representatives(docs, shingle=3, radius=3)


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and the terms that disclose it."""
    return personal_data.sanitised(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every remaining document in a training sequence."""
    return packing.packed_sequences(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("personal data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents; returns the packed pieces."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

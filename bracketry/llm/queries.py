"""The corpus operators applied to whole stored tables.

Every query takes a session and a folder holding ``<name>.parquet``. Tokenizer
files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, exact_dedup, html_text, language, packing, personal_data, quality, simhash, substring_dedup, toxicity, warc
from .common import documents, pages


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are byte-identical, and which one of each group stays."""
    return exact_dedup.exact_duplicates(documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of every document and whether it passes the quality rules."""
    return quality.quality_verdicts(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in sequences of 2048 tokens."""
    return packing.packed_sequences(documents(spark, folder), tokenizer_file("word_bpe_49k.json"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups they form."""
    return simhash.near_duplicates(documents(spark, folder)).drop("text_key")


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and disclosing terms in every document."""
    found = personal_data.private_spans(documents(spark, folder))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    return bpe.round_trip_digests(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of poor quality, and then toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")
    return toxicity.toxicity_scores(documents(spark, folder), labels, ["poor", "toxic"])


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.main_texts(pages(spark, folder))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page as a record of a seekable archive, read back."""
    return warc.archived(pages(spark, folder)).drop("url")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = language.document_languages(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 20-word passages that stand earlier in the corpus."""
    found = substring_dedup.without_repeats(documents(spark, folder))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))

"""Quality rules: word statistics and cross-document line frequency.

A document fails when it is short or repeats itself. Lines that recur in many
of a host's documents (licences, notices, menus) are removed, and a document
that consists almost only of such lines is rejected.

Everything is built from DataFrame functions. Copies count once: documents are
told apart by a hash of their whole text, so a much-copied article does not
turn its own sentences into boilerplate.

Defined results: a null text is empty and fails the length rule; documents
without a host (null) form one host; repeated rows get the same verdict each;
an empty table gives an empty result; extra columns are ignored or carried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import packed, stored, whole_text, words

#: Characters counted as symbols.
SYMBOLS = "#*$%&|<>"


def _line_hashes(lines: Column) -> Column:
    return F.transform(lines, lambda line: F.xxhash64(line))


def _normal_lines(text: Column) -> Column:
    """The non-empty lines in lower case, with white space collapsed."""
    flat = F.regexp_replace(F.lower(text), "[ \\t\\x0B\\f\\r]+", " ")
    return F.filter(F.transform(F.split(flat, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def _document(host: Column, text: Column) -> Column:
    return F.xxhash64(host, text)


def frequent_lines(docs: DataFrame, host: str = "source", min_documents: int = 20) -> DataFrame:
    """Per distinct document: hashes of its lines found in more than ``min_documents`` of its host's.

    Returns document, line_hashes; documents without such lines are left out.
    """
    name, text = F.coalesce(F.col(host), F.lit("")).cast("string"), whole_text("text")
    keyed = docs.select(name.alias("host"), _document(name, text).alias("document"), F.array_distinct(_line_hashes(_normal_lines(text))).alias("lines"))
    seen = stored(keyed, "document-lines").select("host", "document", F.explode("lines").alias("line"))
    counts = seen.distinct().groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents"))
    frequent = stored(counts.where(F.col("documents") > min_documents).select("host", "line"), "frequent-lines")
    # Both sides are stored tables, so a line that most documents hold is split over tasks as its size asks.
    held = seen.join(frequent, ["host", "line"])
    return held.groupBy("document").agg(F.collect_set("line").alias("line_hashes"))


def _repeated_words(hashes: Column) -> Column:
    """How many words lie in a three-word window that the text holds more than once.

    ``hashes``: one hash for each window. Sorting (hash, position) puts equal
    windows side by side.
    """

    def covered(ordered: Column) -> Column:
        again = F.filter(ordered, lambda w, k: (F.get(ordered, k - 1)["h"] == w["h"]) | (F.get(ordered, k + 1)["h"] == w["h"]))
        places = F.flatten(F.transform(again, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2)))
        return F.size(F.array_distinct(places))

    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    bound = F.get(F.transform(F.array(ordered), covered), F.lit(0))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(bound)


def rated(docs: DataFrame, host: str = "source", min_words: int = 50, max_repeated_percent: int = 50, min_left: float = 0.2, min_documents: int = 20, clean: bool = True) -> DataFrame:
    """Each row of ``docs`` as ``row``, with its statistics, clean text and verdict.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, n_words_left, clean_text and kept. ``min_left`` is the share
    of words that must be left once the frequent lines are gone. Without
    ``clean``, there is no clean_text and ``row`` holds the doc_id alone, so
    that no text is shuffled.
    """
    common = stored(frequent_lines(docs, host, min_documents), "documents-with-frequent-lines")
    text = whole_text("row.text")
    document = _document(F.coalesce(F.col(f"row.`{host}`"), F.lit("")).cast("string"), text)
    rows = packed(docs).select("row", document.alias("document"), text.alias("text"), words(text).alias("words"))
    # Bound to a name of its own: a filter on the verdict would otherwise make
    # Spark split the text anew for every window.
    hashed = lambda w: F.when(
        F.size(w) >= 3, F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
    ).otherwise(F.array().cast("array<bigint>"))
    windows = F.get(F.transform(F.array("words"), hashed), F.lit(0))
    without_symbols = F.col("text")
    for c in SYMBOLS:
        without_symbols = F.replace(without_symbols, F.lit(c), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^ \\t\\x0B\\f\\r]"))
    counted = rows.select(
        "row" if clean else F.struct(F.col("row.doc_id").alias("doc_id")).alias("row"),
        "document",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.octet_length("text") - F.octet_length(without_symbols)).cast("long").alias("n_symbols"),
        F.get(F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0)).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
        F.transform(_normal_lines(F.col("text")), lambda line: F.struct(F.xxhash64(line).alias("line"), F.size(F.split(line, " ")).alias("words"))).alias("lines"),
    )
    counted = counted.select("*", _repeated_words(F.col("windows")).cast("long").alias("n_repeat_words")).drop("windows")
    # Joined after the text is counted: where only the verdict is wanted, the text stays behind.
    counted = counted.join(common, "document", "left")
    gone = F.filter("lines", lambda x: F.array_contains("line_hashes", x["line"]))
    n_gone = F.coalesce(F.aggregate(gone, F.lit(0), lambda n, x: n + x["words"]), F.lit(0))
    counted = counted.withColumn("n_words_left", F.col("n_words") - n_gone)
    if clean:
        normal = lambda line: F.trim(F.regexp_replace(F.lower(line), "[ \\t\\x0B\\f\\r]+", " "))
        left = F.array_join(F.filter(F.split("row.text", "\n"), lambda line: ~F.array_contains("line_hashes", F.xxhash64(normal(line)))), "\n")
        counted = counted.withColumn("clean_text", F.when(F.col("line_hashes").isNull(), whole_text("row.text")).otherwise(left))
    counted = counted.drop("document", "lines", "line_hashes")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("n_words_left") >= min_left * F.col("n_words")))


def quality_verdicts(docs: DataFrame, **limits) -> DataFrame:
    """One row for each document: its statistics and whether it is kept."""
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_words_left"]
    return rated(docs, clean=False, **limits).select(F.col("row.doc_id").alias("doc_id"), *columns)


def good_documents(docs: DataFrame, **limits) -> DataFrame:
    """The kept documents with their frequent lines removed, in the columns of ``docs``."""
    found = rated(docs, **limits)
    names = found.select("row.*").columns
    new = {"text": F.col("clean_text"), "n_chars": F.char_length("clean_text").cast("long")}
    changed = F.struct(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in names]).alias("row")
    return stored(found.select(changed, "kept"), "rated-documents").where("kept").select("row.*")

"""Removal of passages that repeat word for word, by prefix-partitioned suffix trees.

Every word of every text begins a suffix. Suffixes are put in order by the
path from the root of the corpus's suffix tree: the codes of their first
words, of twice as many, and so on down to the passage length. Range
partitioning cuts that order into groups of equal size, each the subtrees
below a set of prefixes; prefixes that many suffixes share are cut further
down. A task walks its subtrees in suffix order. Suffixes below the same
internal node at the passage length begin with the same words: the earliest
occurrence stays, all others are repeats.

Before that, suffixes that cannot repeat are left out. Of all short word runs
in a passage the one with the smallest code is its anchor; equal passages have
equal anchors, so a passage whose anchor stands in one text only is unique.
Each task sends the earliest occurrence of a passage among its texts, and
texts that are exact copies are settled whole, so a passage that stands in a
third of all texts reaches its subtree as a few suffixes.

Defined results: a null text is empty; texts shorter than a passage lose
nothing; a null id comes before all others; of different texts with one id
that with the smaller hash comes first; rows repeated with id and text count
as one text and get the same result; an empty table gives an empty result;
other columns play no part. Words and passages are compared by 64-bit codes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import word_codes
from .common import stored, whole_text

#: Words in an anchor.
ANCHOR = 6
_NO_ID = -(2**63)
_KEY = ["doc", "tag"]


def _texts(docs: DataFrame) -> DataFrame:
    """doc, tag and text: a text's place in the order of all texts, and the text."""
    text = whole_text("text")
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc"), F.hash(text).alias("tag"), text.alias("text"))


def _windows(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every passage: its word codes' index, text number, first word's number, and anchor; and all word codes."""
    words, counts = word_codes.codes(texts)
    text = np.repeat(np.arange(len(counts)), counts)
    n = max(0, len(words) - length + 1)
    at = np.flatnonzero(text[:n] == text[len(words) - n :])
    anchors, reach = word_codes.sequence_codes(words, min(ANCHOR, length)), length - min(ANCHOR, length) + 1
    size = 1
    while 2 * size <= reach:
        anchors, size = np.minimum(anchors[:-size], anchors[size:]), 2 * size
    if size < reach and n:
        anchors = np.minimum(anchors[: size - reach], anchors[reach - size :])
    firsts = np.cumsum(counts) - counts
    return words, at, text[at], at - firsts[text[at]], anchors[at]


def _anchors(length: int):
    """Task step: the distinct anchors of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, size in word_codes.slices(batch.column("text")):
                part = batch.slice(low, size)
                _, _, text, _, anchor = _windows(part.column("text"), length)
                new = np.ones(len(text), bool)
                new[1:] = (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])
                text, anchor = text[new], anchor[new]
                order = np.lexsort((anchor, text))
                text, anchor = text[order], anchor[order]
                new = np.ones(len(text), bool)
                new[1:] = (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])
                row = pa.array(text[new])
                yield pa.RecordBatch.from_arrays([pa.array(anchor[new].view(np.int64)), *(part.column(c).take(row) for c in ("doc", "tag", "text_key"))], ["anchor", "doc", "tag", "text_key"])

    return run


def _suspects(texts: DataFrame, length: int) -> DataFrame:
    """doc, tag, anchors, copy: the anchors of a text that other texts have too, and whether an earlier text equals it."""
    keyed = texts.withColumn("text_key", F.xxhash64("text"))
    anchors = keyed.mapInArrow(_anchors(length), "anchor bigint, doc bigint, tag int, text_key bigint")
    shared = anchors.groupBy("anchor").agg(F.min("text_key").alias("one"), F.max("text_key").alias("other")).where("one != other").select("anchor")
    held = anchors.select("anchor", *_KEY).join(stored(shared, "shared-anchors").hint("merge"), "anchor")
    firsts = keyed.groupBy("text_key").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first != last")
    copies = keyed.select(*_KEY, "text_key").join(stored(firsts, "copied-texts").hint("merge"), "text_key").where("doc != first")
    marks = held.withColumn("copy", F.lit(False)).unionByName(copies.select(F.lit(None).cast("long").alias("anchor"), *_KEY, F.lit(True).alias("copy")))
    return marks.groupBy(*_KEY).agg(F.collect_list("anchor").alias("anchors"), F.max("copy").alias("copy"))


_SUFFIX = {"p1": pa.int32(), "p2": pa.int32(), "path": pa.int64(), "doc": pa.int64(), "tag": pa.int32(), "start": pa.int32(), "stop": pa.int32()}


def _suffixes(length: int):
    """Task step: suffixes that may repeat in other tasks, and passages known to repeat (``stop`` set).

    ``p1``, ``p2`` and ``path`` name a suffix's tree nodes at a quarter, half and all of the length.
    """

    def known(part: pa.RecordBatch, text: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
        doc, tag = (part.column(c).take(pa.array(text)) for c in _KEY)
        spread = word_codes.mixed(doc.to_numpy().view(np.uint64)).view(np.int64)
        columns = [(spread >> 32).astype(np.int32), np.zeros(len(text), np.int32), spread]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), doc, tag, pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32))], list(_SUFFIX))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, size in word_codes.slices(batch.column("text")):
                part = batch.slice(low, size)
                words, at, text, start, anchor = _windows(part.column("text"), length)
                copy = part.column("copy").fill_null(False).to_numpy(zero_copy_only=False)
                n = np.bincount(text, minlength=size)
                whole = np.flatnonzero(copy & (n > 0))
                yield known(part, whole, np.zeros(len(whole), np.int64), n[whole])
                own = ~copy[text]
                at, text, start, anchor = at[own], text[own], start[own], anchor[own]
                path = word_codes.sequence_codes(words, length)[at]
                # Within the task only the earliest occurrence of a passage goes on.
                doc, tag = (part.column(c).to_numpy() for c in _KEY)
                order = np.argsort(path)
                same = np.zeros(len(path) + 1, bool)
                same[1:-1] = path[order[1:]] == path[order[:-1]]
                twice = order[same[:-1] | same[1:]]
                twice = twice[np.lexsort((start[twice], tag[text[twice]], doc[text[twice]], path[twice]))]
                new = np.ones(len(twice), bool)
                new[1:] = path[twice[1:]] != path[twice[:-1]]
                first = twice[new][np.cumsum(new) - 1]
                later = (start[twice] != start[first]) | (doc[text[twice]] != doc[text[first]]) | (tag[text[twice]] != tag[text[first]])
                later = np.sort(twice[later])
                new = np.ones(len(later) + 1, bool)
                new[1:-1] = np.diff(at[later]) != 1
                new[1:-1] |= text[later[1:]] != text[later[:-1]]
                begin, end = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
                yield known(part, text[later[begin]], start[later[begin]], start[later[end]] + 1)
                goes = np.isin(anchor, part.column("anchors").flatten().to_numpy().view(np.uint64))
                goes[later] = False
                at, text, start, path = at[goes], text[goes], start[goes], path[goes]
                prefixes = [(word_codes.sequence_codes_at(words, at, max(1, length // k)) >> np.uint64(32)).astype(np.uint32).view(np.int32) for k in (4, 2)]
                row = pa.array(text)
                columns = [*map(pa.array, prefixes), pa.array(path.view(np.int64)), *(part.column(c).take(row) for c in _KEY), pa.array(start.astype(np.int32)), pa.nulls(len(text), pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, list(_SUFFIX))

    return run


def _walk_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task step over suffixes in order: every occurrence below a deep node but its first, as doc, tag, start, stop."""
    node = first = None
    for batch in batches:
        if not batch.num_rows:
            continue
        known = batch.column("stop").is_valid().to_numpy(zero_copy_only=False)
        yield batch.filter(pa.array(known)).select(["doc", "tag", "start", "stop"])
        rows = batch.filter(pa.array(~known))
        if not rows.num_rows:
            continue
        p1, p2, path, doc, tag, start = (rows.column(c).to_numpy() for c in ("p1", "p2", "path", "doc", "tag", "start"))
        new = np.ones(len(path), bool)
        new[1:] = (path[1:] != path[:-1]) | (p2[1:] != p2[:-1]) | (p1[1:] != p1[:-1])
        new[0] = node != (p1[0], p2[0], path[0])
        group = np.cumsum(new) - 1
        heads = np.flatnonzero(new)
        had = [np.concatenate([[f], c[heads]]) if not new[0] else c[heads] for f, c in zip(first or (0, 0, 0), (doc, tag, start))]
        group += not new[0]
        later = (doc != had[0][group]) | (tag != had[1][group]) | (start != had[2][group])
        node, first = (p1[-1], p2[-1], path[-1]), tuple(h[-1] for h in had)
        found = rows.filter(pa.array(later)).select(["doc", "tag", "start"])
        yield pa.RecordBatch.from_arrays([*found.columns, pa.array(start[later] + np.int32(1))], ["doc", "tag", "start", "stop"])


def _cut(length: int):
    """Task step: each text without the words that repeated passages cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, size in word_codes.slices(batch.column("text")):
                part = batch.slice(low, size)
                rows = []
                for text, spans in zip(part.column("text").cast(pa.large_binary()), part.column("spans")):
                    words = text.as_py().split()
                    kept, free = [], 0
                    if spans.is_valid:
                        begin, end = (spans.values.field(k).to_numpy() for k in (0, 1))
                        order = np.argsort(begin)
                        for b, e in zip(begin[order].tolist(), (end[order] + (length - 1)).tolist()):
                            if b > free:
                                kept += words[free:b]
                            free = max(free, e)
                    kept += words[free:]
                    rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
                yield pa.RecordBatch.from_arrays([part.column("doc"), *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string())))], ["doc", "n_words", "n_removed", "kept_text"])

    return run


def without_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """One row for each document: doc_id, n_words, n_removed, kept_text.

    Removes every word covered by a passage of ``length`` words that also
    starts earlier: in a document with a smaller id, or before in the same one.
    """
    texts = _texts(docs)
    # Both joins ask for the texts by the same key, so Spark shuffles them once.
    suspected = texts.join(_suspects(texts, length).hint("merge"), _KEY, "left")
    suspected = suspected.select(*_KEY, "text", F.coalesce("anchors", F.array().cast("array<bigint>")).alias("anchors"), "copy")
    suffixes = suspected.mapInArrow(_suffixes(length), "p1 int, p2 int, path bigint, doc bigint, tag int, start int, stop int")
    path = ["p1", "p2", "path"]
    ordered = suffixes.repartitionByRange(*path).sortWithinPartitions(*path, *_KEY, "start")
    repeats = ordered.mapInArrow(_walk_subtrees, "doc bigint, tag int, start int, stop int")
    spans = repeats.groupBy(*_KEY).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    found = texts.join(spans.hint("merge"), _KEY, "left").select("doc", "text", "spans")
    cut = found.mapInArrow(_cut(length), "doc bigint, n_words bigint, n_removed bigint, kept_text string")
    return cut.select(F.when(F.col("doc") != _NO_ID, F.col("doc")).alias("doc_id"), "n_words", "n_removed", "kept_text")

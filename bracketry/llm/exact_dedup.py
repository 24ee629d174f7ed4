"""Exact duplicates through an extendible-hash index on shared files.

The directory maps the leading bits of a text's 64-bit key to a bucket. It
starts with one bucket; a bucket over its capacity is split on its next bit,
and the directory doubles when the bucket already uses all of its bits. Every
owner task has one bucket or, in large indexes, a range of neighbouring ones.
It gets the texts of its key range in key order, chains different texts that
share a key, compares whole texts byte by byte and writes one index entry for
each distinct text.

Copies are merged batch by batch before they are shuffled, so a text that
makes up a third of all rows reaches its owner as a few rows.

Defined results: a null text equals the empty text; of equal texts the row
with the largest id stays; rows repeated with the same id are copies that all
carry the id that stays; an empty table gives an empty result; other columns
play no part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import packed, stored, whole_text

#: Bytes of distinct text after which a bucket is split.
BUCKET_BYTES = 32 << 20
#: Most owner tasks of one index; beyond so many buckets, tasks own several.
MOST_OWNERS = 20_000


def grow_directory(loads: np.ndarray, capacity: int) -> tuple[int, np.ndarray]:
    """Split buckets until none is over capacity; returns the depth and each slot's bucket.

    ``loads``: bytes of distinct text under each prefix of the finest
    resolution (a power of two of them). A bucket of a single finest prefix
    cannot be split further here.
    """
    finest = len(loads).bit_length() - 1
    total = np.concatenate([[0], np.cumsum(loads)])
    depth, directory = 0, np.zeros(1, np.int64)
    local, start = [0], [0]  # of each bucket: bits it uses, its first finest prefix
    overfull = [0]
    while overfull:
        bucket = overfull.pop()
        width = 1 << (finest - local[bucket])
        if width == 1 or total[start[bucket] + width] - total[start[bucket]] <= capacity:
            continue
        if local[bucket] == depth:
            directory, depth = np.repeat(directory, 2), depth + 1
        local[bucket] += 1
        local.append(local[bucket])
        start.append(start[bucket] + width // 2)
        shift = finest - depth
        directory[start[-1] >> shift : (start[-1] + width // 2) >> shift] = len(local) - 1
        overfull += [bucket, len(local) - 1]
    return depth, directory


def bucket_owners(directory: np.ndarray, most: int = MOST_OWNERS) -> np.ndarray:
    """Each slot's owner task: buckets in key order, dealt evenly to at most ``most`` tasks."""
    place = np.cumsum(np.diff(directory, prepend=directory[0]) != 0)
    buckets = int(place[-1]) + 1
    return place * min(most, buckets) // buckets


def _prefix(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("long")


def _loads(keys: DataFrame, capacity: int, most_bits: int = 19) -> np.ndarray:
    """Bytes of distinct text by key prefix.

    The resolution follows the data's size up to ``most_bits``, which bounds what
    reaches the driver and still leaves many prefixes to each owner task.
    """
    total = keys.agg(F.sum("bytes")).first()[0] or 0
    bits = min(most_bits, max(1, int(total // capacity).bit_length() + 4))
    loads = np.zeros(1 << bits, np.int64)
    for prefix, size in keys.groupBy(_prefix(F.col("key"), bits).alias("prefix")).agg(F.sum("bytes").alias("size")).toLocalIterator():
        loads[prefix] = size
    return loads


def _merge_copies(depth: int, owners: np.ndarray):
    """Task step: one row for each distinct text of an Arrow batch, with its owner."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = pa.Table.from_batches([batch]).group_by(["key", "text"]).aggregate([("doc_id", "max"), ("text", "count")])
            slots = found["key"].to_numpy().astype(np.int64).view(np.uint64) >> np.uint64(64 - depth) if depth else np.zeros(found.num_rows, np.uint64)
            columns = [pa.array(owners[slots.astype(np.int64)].astype(np.int32)), found["key"].combine_chunks(), found["text"].combine_chunks(), found["doc_id_max"].combine_chunks(), found["text_count"].combine_chunks()]
            yield pa.RecordBatch.from_arrays(columns, ["owner", "key", "text", "keep_id", "group_size"])

    return merge


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Owner task: rows come in key order; texts of one key form a chain compared byte by byte."""
    key, chain = None, {}

    def entries() -> pa.RecordBatch:
        rows = [(k, place, hashlib.sha256(text).hexdigest(), ids, size) for k, c in done for place, (text, (ids, size)) in enumerate(c.items())]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64()))], ["key", "place", "text_sha256", "keep_id", "group_size"])

    for batch in batches:
        done = []
        texts = batch.column("text").cast(pa.large_binary()) if batch.num_rows else []
        for k, text, keep, size in zip(batch.column("key").to_pylist(), texts, batch.column("keep_id").to_pylist(), batch.column("group_size").to_pylist()):
            if k != key:
                if chain:
                    done.append((key, chain))
                key, chain = k, {}
            text = text.as_py()
            had, n = chain.get(text, (None, 0))
            chain[text] = (keep if had is None else had if keep is None else max(had, keep), n + size)
        if done:
            yield entries()
    if chain:
        done = [(key, chain)]
        yield entries()


def text_index(docs: DataFrame, key: Column, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The stored index over ``docs`` (doc_id, text): key, place in chain, text_sha256, keep_id, group_size."""
    texts = docs.select("doc_id", "text", key.alias("key"))
    sizes = stored(texts.groupBy("key").agg(F.max(F.octet_length("text")).cast("long").alias("bytes")), "text-keys")
    depth, directory = grow_directory(_loads(sizes, bucket_bytes), bucket_bytes)
    owners = bucket_owners(directory)
    merged = texts.mapInArrow(_merge_copies(depth, owners), "owner int, key bigint, text string, keep_id bigint, group_size bigint")
    owned = merged.repartitionById(int(owners.max()) + 1, F.col("owner")).sortWithinPartitions("key")
    return stored(owned.mapInArrow(_own, "key bigint, place int, text_sha256 string, keep_id bigint, group_size bigint"), "text-index")


def exact_duplicates(docs: DataFrame, key: Column | None = None, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row for each document: doc_id, keep_id, group_size, kept, text_sha256.

    ``key`` (default: a 64-bit hash of ``text``) only places texts; equality
    is decided on the texts themselves.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text("text").alias("text"))
    key = F.xxhash64("text") if key is None else key
    index = text_index(texts, key, bucket_bytes).select("text_sha256", "keep_id", "group_size")
    found = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256")).join(index, "text_sha256")
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with one document left of each group of equal texts.

    Rows are looked up by id and text, so that no group of copies meets in one task.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text("text").alias("text"))
    index = text_index(texts, F.xxhash64("text")).select("keep_id", "text_sha256")
    stays = F.col("row.doc_id").eqNullSafe(F.col("keep_id")) & (F.sha2(whole_text("row.text"), 256) == F.col("text_sha256"))
    return packed(docs).join(index, stays, "left_semi").select("row.*")

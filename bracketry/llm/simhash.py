"""Near duplicates by SimHash fingerprints compared bit-sliced.

Each text becomes a 64-bit fingerprint: bit k is 1 when more than half of the
text's three-word shingles have bit k set in their hash. Texts are linked when
their fingerprints differ in at most ``radius`` bits, and linked texts form
components.

Candidates: the 64 bits are cut into ``radius`` + 1 or more blocks. Two
fingerprints within the radius agree on all but ``radius`` blocks, so grouping
by every choice of the other blocks brings each such pair together in some
group. More blocks are used as the number of fingerprints grows, which keeps
groups small without losing a link. A group that is still large is cut into
tiles, and each pair of tiles is compared by another task.

Comparison: 64 fingerprints lie side by side, one machine word for each bit
position. A query's bit is XORed with such a word, and carry-save counters add
up 64 distances at once. A word is abandoned as soon as all of its distances
exceed the radius. Links are reduced to a spanning forest inside the task;
pairs are never written out.

Defined results: a text without words has fingerprint zero and is linked like
any other; null counts as empty; shorter texts hash their whole word sequence;
repeated rows share a component; the component's id is its smallest doc_id;
a null doc_id never names a component unless all its ids are null; other
columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored, whole_text, without
from .components import components

#: Fingerprints of one group compared by one task; larger groups are tiled.
TILE = 4096
#: Words of 64 distances held at once while comparing.
STRIP = 1 << 16
#: Ids lie below this number.
NO_ID = 1 << 62
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of a whole text, as an unsigned 64-bit number."""
    tokens = text.encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - shingle + 1)
    set_bits = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        part = tokens[start : start + (1 << 16) + shingle - 1]
        grams = zip(*(part[k:] for k in range(shingle))) if len(tokens) >= shingle else [tokens]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(g), seed) for g in grams], np.uint64)
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, text_key (a hash that tells rows of one id apart) and fingerprint (signed 64-bit)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(found)], ["doc_id", "text_key", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text("text").alias("text")).withColumn("text_key", F.xxhash64("text"))
    return texts.mapInArrow(run, "doc_id bigint, text_key bigint, fingerprint bigint")


def near_pairs(groups: np.ndarray, prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i < j) of fingerprints of one group that differ in at most ``radius`` bits.

    ``groups`` is sorted; equal values mark a group.
    """
    n = len(prints)
    blocks = -(-n // 64)
    bits = np.unpackbits(prints.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = np.zeros((64, blocks * 64), np.uint8)
    planes[:, :n] = bits.T
    planes = np.packbits(planes, axis=1, bitorder="little").view(np.uint64)
    end = np.searchsorted(groups, groups, side="right")
    first = (np.arange(n) + 1) // 64
    spans = np.where(end > np.arange(n) + 1, (end - 1) // 64 - first + 1, 0)
    total = np.concatenate([[0], np.cumsum(spans)])
    counters = int(radius).bit_length()
    spare = (1 << counters) - 1 - radius  # preloaded, so that the counters overflow just beyond the radius
    for low in range(0, int(total[-1]), STRIP):
        flat = np.arange(low, min(low + STRIP, int(total[-1])))
        query = np.searchsorted(total, flat, side="right") - 1
        block = first[query] + flat - total[query]
        over = np.zeros(len(flat), np.uint64)
        counts = [np.full(len(flat), ALL if spare >> k & 1 else 0, np.uint64) for k in range(counters)]
        value = prints[query]
        for bit in range(64):
            carry = planes[bit, block] ^ (np.uint64(0) - (value >> np.uint64(bit) & np.uint64(1)))
            for k in range(counters):
                counts[k], carry = counts[k] ^ carry, counts[k] & carry
            over |= carry
            if bit % 8 == 7:
                alive = over != ALL
                if not alive.all():
                    query, block, value, over, counts = query[alive], block[alive], value[alive], over[alive], [c[alive] for c in counts]
                    if not len(query):
                        break
        if not len(query):
            continue
        lanes = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, lane = np.nonzero(lanes)
        i, j = query[row], block[row] * 64 + lane
        inside = (j > i) & (j < end[i])
        yield i[inside], j[inside]


def spanning_forest(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` positions the smallest position that the pairs connect it to."""
    root = np.arange(n)
    for i, j in pairs:
        while True:
            a, b = root[i], root[j]
            apart = a != b
            if not apart.any():
                break
            i, j = i[apart], j[apart]
            np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while not np.array_equal(up := root[root], root):
                root = up
    return root


def _compare(radius: int):
    """Task step: rows sorted by group; yields links from each fingerprint's node to its forest root."""

    def links(groups: np.ndarray, prints: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        root = spanning_forest(len(nodes), near_pairs(groups, prints, radius))
        tied = root != np.arange(len(nodes))
        return pa.RecordBatch.from_arrays([pa.array(nodes[tied]), pa.array(nodes[root[tied]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            group, prints, nodes = (batch.column(c).to_numpy() for c in ("group", "fingerprint", "node"))
            cut = int(np.searchsorted(group, group[-1]))  # the last group may go on in the next batch
            if cut or held and held[0][0][0] != group[0]:
                held.append((group[:cut], prints[:cut], nodes[:cut]))
                whole = [np.concatenate(x) for x in zip(*held)]
                yield links(whole[0], whole[1].view(np.uint64), whole[2])
                held = []
            held.append((group[cut:], prints[cut:], nodes[cut:]))
        if held:
            whole = [np.concatenate(x) for x in zip(*held)]
            yield links(whole[0], whole[1].view(np.uint64), whole[2])

    return run


def block_masks(count: int, radius: int) -> list[int]:
    """Masks of the bits a pair must share: all choices of all but ``radius`` blocks.

    The number of blocks grows until a random group holds few fingerprints.
    """
    blocks = radius + 1
    while blocks < 2 * radius + 2 and count >> (64 * (blocks - radius) // blocks) > 64:
        blocks += 1
    edges = [64 * k // blocks for k in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - radius)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_links(prints: DataFrame, radius: int = 3, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect all nodes whose fingerprints lie within the radius.

    ``prints``: fingerprint (distinct) and node (long).
    """
    masks = block_masks(prints.count(), radius)
    grouped = prints.select(
        "fingerprint", "node", F.explode(F.array(*[F.struct(F.lit(k).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("shared")) for k, m in enumerate(masks)])).alias("key")
    )
    large = stored(grouped.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("tiles")).where("tiles > 1"), "large-groups")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    tiled = grouped.join(large, "key", "left").select("fingerprint", "node", "key", F.coalesce("tiles", F.lit(1)).alias("tiles"))
    tiled = tiled.withColumn("own", own).select(
        "fingerprint", "node", "key", F.explode(F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.struct(F.least(t, "own").alias("low"), F.greatest(t, "own").alias("high")))).alias("pair")
    )
    # One number names the group; two groups that share it by chance are only compared with each other as well.
    spread = tiled.select(F.xxhash64("key.mask", "key.shared", "pair.low", "pair.high").alias("group"), "fingerprint", "node")
    return spread.repartition("group").sortWithinPartitions("group").mapInArrow(_compare(radius), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, tile: int = TILE) -> DataFrame:
    """One row for each document: doc_id, text_key, fingerprint (16 hex digits), component_id."""
    found = stored(fingerprints(docs, shingle), "fingerprints")
    # A fingerprint's node is its smallest id; one that only rows without an id have gets a number beyond all ids.
    node = F.coalesce(F.min("doc_id"), F.lit(NO_ID) + F.pmod("fingerprint", F.lit(NO_ID >> 1)))
    prints = stored(found.groupBy("fingerprint").agg(node.alias("node")), "distinct-fingerprints")
    roots = components(near_links(prints, radius, tile))
    root = F.coalesce("root", "node")
    named = prints.join(roots, "node", "left").select("fingerprint", F.when(root < NO_ID, root).alias("component_id"))
    named = stored(named, "components")
    digits: Column = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.join(named, "fingerprint").select("doc_id", "text_key", digits.alias("fingerprint"), "component_id")


def representatives(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document left of each component: the one with the smallest id."""
    others = near_duplicates(docs, shingle, radius).where(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    return without(docs, others, F.xxhash64(whole_text("row.text")))

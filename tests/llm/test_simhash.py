"""SimHash near-dedup against all-pairs comparison."""

import os
import random

import numpy as np
import pytest
import xxhash

from bracketry.llm.components import components
from bracketry.llm.simhash import NO_ID, block_masks, fingerprint, near_duplicates, near_links, near_pairs, representatives
from rows import CLASHING, ODD, documents


def plain_print(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius=3):
    """prints: node -> fingerprint."""
    nodes, root = sorted(prints), {n: n for n in prints}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[i + 1 :]:
            if (prints[a] ^ prints[b]).bit_count() <= radius:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {n: top(n) for n in nodes}


def check(df, **options):
    prints = {r.doc_id: plain_print(r.text) for r in df.select("doc_id", "text").collect()}
    expected = plain_components(prints)
    found = near_duplicates(df, **options).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{p:016x}", expected[i]) for i, p in prints.items()}


def test_odd_texts(spark):
    check(documents(spark, ODD, extra=CLASHING))


def test_stored_documents(spark):
    check(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")))


def test_long_text_in_parts():
    text = " ".join(f"w{k % 977}" for k in range(70_000))
    assert fingerprint(text) == plain_print(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_sliced_pairs(radius):
    draw = random.Random(radius)
    centres = [draw.getrandbits(64) for _ in range(12)]
    rows = sorted((draw.randrange(3), draw.choice(centres) ^ sum(1 << draw.randrange(64) for _ in range(draw.randrange(4)))) for _ in range(400))
    groups, prints = np.array([r[0] for r in rows]), np.array([r[1] % (1 << 64) for r in rows], np.uint64)
    found = {(int(i), int(j)) for a, b in near_pairs(groups, prints, radius) for i, j in zip(a, b)}
    assert found == {(i, j) for i in range(400) for j in range(i + 1, 400) if groups[i] == groups[j] and (int(prints[i]) ^ int(prints[j])).bit_count() <= radius}


@pytest.mark.parametrize("count", [10, 1 << 26, 1 << 40])
def test_every_near_pair_shares_some_blocks(count):
    masks = block_masks(count, 3)
    draw = random.Random(count)
    for _ in range(500):
        apart = sum({1 << draw.randrange(64) for _ in range(3)})
        assert any(apart & m == 0 for m in masks)


def test_large_groups_are_tiled_without_losing_links(spark):
    draw = random.Random(5)
    base = draw.getrandbits(64)
    prints = {k: v for k, v in enumerate({base ^ sum({1 << draw.randrange(64) for _ in range(draw.randrange(9))}) for _ in range(400)})}
    df = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, k) for k, p in prints.items()], "fingerprint bigint, node bigint")
    roots = {r.node: r.root for r in components(near_links(df, 3, tile=50)).collect()}
    assert {n: roots.get(n, n) for n in prints} == plain_components(prints)


def test_components_of_chain_and_star(spark):
    links = [(k, k + 1) for k in range(20, 60)] + [(100, k) for k in range(101, 200)] + [(7, 7), (3, 5), (5, 3)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{k: 20 for k in range(21, 61)}, **{k: 100 for k in range(101, 200)}, 5: 3}


def test_stage_keeps_one_of_each_group(spark):
    base = " ".join(f"w{k}" for k in range(400))
    df = documents(spark, [(9, base), (4, base + " end"), (5, None), (6, ""), (7, "quite another text")], extra=CLASHING)
    assert sorted(r.doc_id for r in representatives(df).collect()) == [4, 5, 7]
    assert near_duplicates(documents(spark, [])).count() == 0
    unnamed = near_duplicates(documents(spark, [(None, "a b c d"), (None, "e f g h i"), (1, "x y z")])).collect()
    assert sorted((r.component_id is None, r.doc_id) for r in unnamed if r.doc_id) == [(False, 1)] and max(r.component_id or 0 for r in unnamed) < NO_ID

"""Periodic runs of words: stretches that repeat a short sequence over and over.

Maximal pairs are two equal stretches of words that can be extended neither to
the left nor to the right. Two overlapping ones at a distance of one period
make up exactly one run. They are listed from the text's tree of
longest-common-prefix intervals, from the bottom up: every interval keeps its
suffixes in lists by the word to their left, and where two intervals meet,
suffixes of lists with different left words are paired. Only pairs close enough
for the wanted number of periods are looked at, so nothing has to be extended
or checked afterwards.

Suffixes are sorted for many texts at once by prefix doubling; intervals
without two suffixes close enough for their depth are left out before the tree
is walked.

Defined results: a null text is empty; texts without runs get an empty list and
keep all words; repeated rows get equal results; an empty table gives an empty
result; other columns play no part. Words are compared by 64-bit codes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import word_codes
from .common import whole_text


def suffix_order(words: np.ndarray, text: np.ndarray, fewest: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share their first ``fewest`` words with their neighbour, sorted, and how many words they share.

    ``text`` numbers the text of every word. The order is by the words' codes;
    suffixes end with their text. Each shared length belongs to a suffix and
    the one before it, and is 0 where a new tree begins.
    """
    n = len(words)
    longest = int(np.bincount(text).max(initial=0))
    names = word_codes.joined(words, text.astype(np.uint64))  # words of different texts never match
    order = np.argsort(names)
    new = np.ones(n, bool)
    new[1:] = names[order[1:]] != names[order[:-1]]
    group = np.flatnonzero(new)[np.cumsum(new) - 1]
    rank = np.full(n + 1, -1, np.int64)
    rank[order] = group
    levels, step = [rank.copy()], 1
    while step < longest:
        # Only suffixes that still share a rank are told apart further.
        count = np.bincount(rank[:n], minlength=n)
        open_ = np.flatnonzero(count[rank[:n]] > 1)
        if not len(open_):
            break
        ahead = open_ + step
        after = np.where((ahead < n) & (text[np.minimum(ahead, n - 1)] == text[open_]), rank[np.minimum(ahead, n)], -1)
        order = np.lexsort((after, rank[open_]))
        one, two = rank[open_][order], after[order]
        group_new, new = np.ones(len(one), bool), np.ones(len(one), bool)
        group_new[1:] = one[1:] != one[:-1]
        new[1:] = group_new[1:] | (two[1:] != two[:-1])
        place = np.arange(len(one))
        rank[open_[order]] = one + place[new][np.cumsum(new) - 1] - place[group_new][np.cumsum(group_new) - 1]
        step *= 2
        levels.append(rank.copy())
    # Ranks count the suffixes that come before, so they are the order itself.
    order = np.empty(n, np.int64)
    order[rank[:n]] = np.arange(n)
    one, two, shared = order[:-1].copy(), order[1:].copy(), np.zeros(max(0, n - 1), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        # A rank is shared by whole sequences only: a text's last words have the end in theirs.
        same = (one < n) & (two < n)
        same[same] = (levels[k][one[same]] == levels[k][two[same]]) & (text[one[same]] == text[two[same]])
        one[same] += 1 << k
        two[same] += 1 << k
        shared[same] += 1 << k
    shared = np.concatenate([[0], shared])[:n]
    shared[shared < fewest] = 0
    kept = shared > 0
    kept[:-1] |= shared[1:] > 0
    return order[kept], shared[kept]


def maximal_pairs(order: list[int], shared: list[int], left: np.ndarray, periods: int, fewest: int) -> Iterator[tuple[int, int, int]]:
    """(start, end, distance) of each maximal pair in one tree that spans at least ``periods`` distances and ``fewest`` words.

    ``left`` holds the code of the word before each word, unequal to all others at a text's start.
    """
    place = {suffix: k for k, suffix in enumerate(order)}

    def meet(depth: int, low: int, one: tuple, two: tuple) -> tuple:
        """The union of two neighbouring intervals (lists by left word, size, lowest place), after pairing their suffixes."""
        small, large = (one, two) if one[1] <= two[1] else (two, one)
        lists, size, first = large
        reach = depth // (periods - 1)
        for word, suffixes in small[0].items():
            others = size - len(lists.get(word, ()))
            if not others:
                continue
            for x in suffixes:
                if others <= 2 * reach:
                    near = (y for w, ys in lists.items() if w != word for y in ys if abs(x - y) <= reach)
                else:
                    near = (y for q in range(1, reach + 1) for y in (x - q, x + q) if first <= place.get(y, -1) < first + size and left[y] != word)
                for y in near:
                    if depth + abs(x - y) >= fewest:
                        found.append((min(x, y), max(x, y) + depth, abs(x - y)))
        for word, suffixes in small[0].items():
            if word in lists:
                lists[word] += suffixes
            else:
                lists[word] = suffixes
        return lists, size + small[1], low

    found: list[tuple[int, int, int]] = []
    stack: list[tuple[int, tuple]] = []
    for k, suffix in enumerate(order):
        node = ({left[suffix]: [suffix]}, 1, k)
        depth = shared[k + 1] if k + 1 < len(order) else 0
        while stack and stack[-1][0] > depth:
            above, inner = stack.pop()
            node = meet(above, inner[2], inner, node)
        if stack and stack[-1][0] == depth:
            node = meet(depth, stack[-1][1][2], stack.pop()[1], node)
        stack.append((depth, node))
    yield from found


def runs(words: np.ndarray, text: np.ndarray, periods: int = 4, fewest: int = 6) -> list[tuple[int, int, int]]:
    """All runs as (first word, word after the last, period), sorted; each lies in one text."""
    if not len(words):
        return []
    # A run of n words with period q is a pair of n - q equal words, and q is at most n / periods.
    order, shared = suffix_order(words, text, fewest - fewest // periods)
    if not len(order):
        return []
    tree = np.cumsum(shared == 0) - 1
    by_place = np.lexsort((order, tree))
    gap = np.diff(order[by_place], append=0)
    gap[np.flatnonzero(np.diff(tree, append=-1))] = len(words)
    begins = np.flatnonzero(shared == 0)
    able = np.minimum.reduceat(gap, begins) * (periods - 1) <= np.maximum.reduceat(shared, begins)
    ends = np.append(begins[1:], len(order))
    left = np.empty(len(words), np.int64)
    left[1:] = words[:-1].view(np.int64)
    starts = np.flatnonzero(np.diff(text, prepend=-1))
    best: dict[tuple[int, int], int] = {}
    # The word before a text differs from every word: each text start is a class of its own.
    before = left.tolist()
    for s in starts.tolist():
        before[s] = None
    for b, e in zip(begins[able].tolist(), ends[able].tolist()):
        for start, end, period in maximal_pairs(order[b:e].tolist(), shared[b:e].tolist(), before, periods, fewest):
            if period < best.get((start, end), period + 1):
                best[start, end] = period
    return sorted((s, e, q) for (s, e), q in best.items())


def _find(periods: int, fewest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [pa.field(n, pa.int64()) for n in ("start", "length", "period")]
        for batch in batches:
            for low, size in word_codes.slices(batch.column("text"), 1 << 20):
                part = batch.slice(low, size)
                codes, counts = word_codes.codes(part.column("text"))
                firsts = np.cumsum(counts) - counts
                text = np.repeat(np.arange(size), counts)
                found: list[list[tuple[int, int, int]]] = [[] for _ in range(size)]
                for start, end, period in runs(codes, text, periods, fewest):
                    k = text[start]
                    found[k].append((start - int(firsts[k]), end - start, period))
                collapsed = []
                for words, own in zip(part.column("text").cast(pa.large_binary()), found):
                    words, kept, free = words.as_py().split(), [], 0
                    for start, end in sorted((s + q, s + n) for s, n, q in own):
                        kept += words[free:start]
                        free = max(free, end)
                    collapsed.append(b" ".join(kept + words[free:]).decode())
                flat = [r for own in found for r in own]
                columns = [pa.array(c, pa.int64()) for c in zip(*flat)] if flat else [pa.array([], pa.int64())] * 3
                offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                listed = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, fields=fields))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), listed, pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"])

    return run


def periodic_runs(docs: DataFrame, periods: int = 4, fewest: int = 6) -> DataFrame:
    """One row for each document: doc_id, runs (start, length, period; sorted), collapsed.

    A run has at least ``periods`` periods and ``fewest`` words, numbered from
    0. ``collapsed`` is the text's words with one period left of each run.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text("text").alias("text"))
    return texts.mapInArrow(_find(periods, fewest), "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")

"""Packing documents into training sequences with few gaps.

Documents are tokenised, closed with an end id and, only when longer than a
sequence, cut into pieces. Which piece goes where depends on lengths alone,
and there are at most ``capacity`` different lengths, so the plan is made from
one count for each length, at any corpus size:

1. Reduction by dominance (Martello and Toth): where one set of up to three
   lengths provably dominates every other way to fill a sequence that holds
   the longest of them, that set is fixed for good, as often as it occurs.
2. Best fit, longest first, for what the reduction leaves.

Pieces of equal length are interchangeable. Each gets a running number within
its length, and the plan maps that number to a sequence and an offset.

Defined results: a null text is empty and holds only the end id; repeated rows
are packed once each; null ids are kept; an empty table gives an empty result;
columns other than doc_id and text play no part.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .bpe import Merges
from .common import shipped, stored, whole_text

#: Words whose ids a Python worker remembers, and the longest such word in bytes.
REMEMBERED, LONGEST = 600_000, 64
#: Marks that may close a word; several in a row form one piece.
MARKS = ".,;:!?#*$%&"
#: Letters that end in a mark once they are composed and in lower case, such as the Hindi ones with a dot below.
ENDING_IN_MARK = "".join(c for c in map(chr, range(0x80, 0x10000)) if c.isalpha() and unicodedata.category(unicodedata.normalize("NFC", c).lower()[-1])[0] not in "LN")
#: A full stop or comma before a space that follows neither a letter, a digit nor white space.
AFTER_MARK = re.compile(rf"[.,](?<![^\W_{ENDING_IN_MARK}][.,])(?<![^\S\x1c-\x1f][.,]) ")


def dominant_set(counts: np.ndarray, size: int) -> list[int] | None:
    """Lengths that dominate every other filling of a sequence holding a piece of ``size``.

    One set dominates another if the other's pieces can be sorted into the
    first's pieces without any of them overflowing. None if no set of up to
    three lengths is proven to dominate.
    """
    room = len(counts) - 1 - size
    left = counts[: room + 1].copy()
    if size <= room:
        left[size] -= 1
    fits = np.flatnonzero(left > 0)
    if not len(fits):
        return [size]
    largest = int(fits[-1])
    if largest == room:
        return [size, largest]
    smallest = np.repeat(fits[:3], np.minimum(left[fits[:3]], 3))[:3]
    if len(smallest) < 2 or smallest[0] + smallest[1] > room:
        return [size, largest]
    if len(smallest) > 2 and smallest.sum() <= room:
        return None  # three more pieces may fit
    partner = np.searchsorted(fits, room - fits, side="right") - 1
    partner = np.where((partner >= 0) & (fits[partner] == fits) & (left[fits] < 2), partner - 1, partner)
    if largest >= (fits + fits[partner])[partner >= 0].max():
        return [size, largest]
    left[largest] -= 1
    second = np.flatnonzero(left[: room - largest + 1] > 0)
    if not len(second):
        return None
    left[largest] += 1
    above = np.flatnonzero(left > 0)
    above = np.repeat(above[above > second[-1]][:2], 2)[:2] if (left[above[above > second[-1]][:1]] > 1).any() else above[above > second[-1]][:2]
    return [size, largest, int(second[-1])] if len(above) < 2 or above.sum() > room else None


def reduce_by_dominance(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Fix dominating sets until none is left; takes them out of ``counts``. Returns (lengths, times)."""
    fixed, changed = [], True
    while changed:
        changed = False
        for size in range(len(counts) - 1, 0, -1):
            while counts[size] and (chosen := dominant_set(counts, size)):
                times = min(int(counts[x]) // n for x, n in Counter(chosen).items())
                for x in chosen:
                    counts[x] -= times
                fixed.append((chosen, times))
                changed = True
    return fixed


def best_fit(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Best fit, longest first, over counts of equal lengths. Returns (lengths, times)."""
    capacity = len(counts) - 1
    unfinished: dict[int, list[tuple[list[int], int]]] = {}  # by room left
    for size in range(capacity, 0, -1):
        todo = int(counts[size])
        while todo:
            room = min((r for r in unfinished if r >= size), default=None)
            filled, times = unfinished[room].pop() if room is not None else ([], todo)
            if room is not None and not unfinished[room]:
                del unfinished[room]
            room = capacity if room is None else room
            each = min(room // size, todo)
            used = min(times, todo // each)
            unfinished.setdefault(room - each * size, []).append((filled + [size] * each, used))
            if filled and times > used:
                unfinished.setdefault(room, []).append((filled, times - used))
            todo -= used * each
    return [group for groups in unfinished.values() for group in groups]


def plan_sequences(counts: np.ndarray) -> np.ndarray:
    """Slots for the pieces of each length: rows (first piece, first sequence, offset), sorted.

    Pieces are numbered by length and then by their number within it. Each row
    holds for the pieces up to the next row's, one sequence after the other.
    ``counts[n]`` is the number of pieces of length n.
    """
    left = counts.copy()
    groups = reduce_by_dominance(left)
    groups += best_fit(left)
    free = np.concatenate([[0], np.cumsum(counts)])
    rows, sequence = [], 0
    for lengths, times in groups:
        offset = 0
        for length in lengths:
            rows.append((free[length], sequence, offset))
            free[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 3)


def split_words(text: str) -> list[bytes]:
    """The words of a text, ASCII letters in lower case.

    Case is kept where a text may hold special tokens: only those written
    exactly count.

    A full stop or comma that closes a word is a word of its own, unless the
    text has one after another mark, with which it would form one piece.
    """
    words = text.encode("utf-8", "surrogatepass")
    if "<|" not in text:
        words = words.lower()
    if not AFTER_MARK.search(text):
        words = words.replace(b". ", b" . ").replace(b", ", b" , ")
    return words.split()


class WordEncoder:
    """Token ids of whole texts, word by word, for lower-case tokenizers that drop white space.

    No token of such a tokenizer spans white space, so a word's ids are the
    same in every text. Ids are packed as little-endian unsigned 32-bit. Plain
    words are merged side by side; all others go through the library.
    """

    def __init__(self, tokenizer: str, merges: Merges):
        from tokenizers import Tokenizer

        self.tokenizer, self.merges = Tokenizer.from_str(tokenizer), merges
        self.known: dict[bytes, bytes] = {}

    def _merge(self, pieces: Iterable[bytes]) -> None:
        new = [p for p in pieces if p not in self.known]
        self.known |= zip(new, self.merges.merge_all(new))

    def _learn(self, new: set[bytes]) -> None:
        self._merge(w for w in new if w.isalpha() and w.islower())
        marked, others = [], []
        for word in new.difference(self.known):
            text = word.decode()
            core = text.rstrip(MARKS)
            if core.isalpha() and (core.isascii() or max(core) < "\u0100"):
                marked.append((word, core.lower().encode(), text[len(core) :].encode()))
            else:
                others.append(word)
        self._merge({piece for _, core, marks in marked for piece in (core, marks)})
        for word, core, marks in marked:
            self.known[word] = self.known[core] + self.known[marks]
        for start in range(0, len(others), 10_000):
            part = others[start : start + 10_000]
            for word, found in zip(part, self.tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)):
                self.known[word] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        split = [split_words(t) for t in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = set().union(*split)
        self._learn(new)
        for tokens in split:
            yield b"".join(map(self.known.__getitem__, tokens))
        for word in new:
            if len(word) > LONGEST:
                text = word.decode()
                core = text.rstrip(MARKS)
                for piece in (text, core.lower(), text[len(core) :]):
                    if len(piece) > LONGEST // 4:
                        self.known.pop(piece.encode(), None)


def _pieces(shared: Callable[[], WordEncoder], capacity: int, end_id: int):
    """Task step: tokenise, cut, and number the pieces of each length within the task.

    A Python worker keeps the broadcast encoder, so words learned in one task
    are known to the worker's next ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder, task = shared(), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            ids, rows = batch.column("doc_id").to_pylist(), []
            for low in range(0, len(ids), 500):
                texts = batch.column("text").slice(low, 500).to_pylist()
                for doc_id, tokens in zip(ids[low : low + 500], encoder.encode(texts)):
                    tokens += end
                    for piece, at in enumerate(range(0, len(tokens), 4 * capacity)):
                        part = tokens[at : at + 4 * capacity]
                        length = len(part) // 4
                        rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), task, int(seen[length])))
                        seen[length] += 1
            if rows:
                names, types = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"], (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return run


def packed_sequences(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """One row for each piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    ``tokenizer_file``: a ``tokenizers`` JSON file, read on the driver and
    sent to the tasks. Its tokenizer must drop white space and letter case.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text("text").alias("text"))
    content = Path(tokenizer_file).read_text(encoding="utf-8")
    run = _pieces(shipped(docs.sparkSession, WordEncoder(content, Merges(content))), capacity, end_id)
    pieces = stored(texts.mapInArrow(run, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, place bigint"), "pieces")
    by_task = stored(pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("n")).collect():  # at most one row for each length
        counts[length] = n
    slots = plan_sequences(counts)
    first = np.concatenate([[0], np.cumsum(counts)])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = first[batch.column("length").to_numpy()] + batch.column("number").to_numpy()
            slot = slots[np.searchsorted(slots[:, 0], number, side="right") - 1] if batch.num_rows else np.zeros((0, 3), np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(slot[:, 1] + number - slot[:, 0]), pa.array(np.ascontiguousarray(slot[:, 2]))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    before = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    bases = by_task.select("task", "length", F.coalesce(before, F.lit(0)).alias("before"))
    numbered = pieces.join(bases, ["task", "length"]).select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("place") + F.col("before")).alias("number"))
    return numbered.mapInArrow(place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")

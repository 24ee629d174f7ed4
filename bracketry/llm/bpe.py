"""Byte-level BPE as a streaming transducer, and its inverse.

A merge can only depend on a bounded stretch of text to its right: whether it
happens changes only if an earlier merge takes one of its parts away, and
that merge in turn depends on still earlier ones. ``sufficient_lookahead``
follows these chains through the merge list and returns the longest stretch in
bytes. The transducer therefore reads a piece of text in windows, emits the
tokens that end at least that far before the window's end, and keeps only the
rest: memory stays constant however long the piece is. Text is cut beforehand
where the tokenizer's own pattern always cuts, and the ids of short parts are
remembered. The ids of a long text leave the task in several rows, so that
they are never held as a whole.

Decoding is a state machine too: each id appends bytes, and characters come
out as soon as their bytes are complete.

Defined results: a null text is empty and has no tokens; repeated rows are
encoded once each; null ids are kept; an empty table gives an empty result;
columns other than doc_id and text play no part.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import shipped, whole_text

#: White space as the tokenizer's pattern knows it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The split pattern of byte-level BPE vocabularies of this family.
PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
#: Parts a Python worker remembers, and the longest such part in characters.
REMEMBERED, LONGEST = 600_000, 48
#: Characters after which a text is cut at the next safe place, and its ids are passed on.
STRETCH = 1 << 15
NONE = np.int32(2**31 - 1)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes to the right of a token that can still change it."""
    never = -(1 << 60)
    after: dict[bytes, int] = {}  # by left part: reach of the earlier merges that start with it
    inside: dict[bytes, int] = {}  # by token: reach beyond its end of merges that break it up
    longest = 0
    for left, right in merges:
        reach = max(len(right) + max(0, inside.get(right, 0), after.get(right, 0)), inside.get(left, 0), after.get(left, 0))
        broken = max(inside.get(left, never) - len(right), after.get(left, never) - len(right), inside.get(right, never), after.get(right, never))
        inside[left + right] = max(inside.get(left + right, never), broken)
        after[left] = max(after.get(left, 0), reach)
        longest = max(longest, reach)
    return longest


class Merges:
    """The merge list as arrays, with the token bytes of every id."""

    def __init__(self, tokenizer: str):
        found = json.loads(tokenizer)
        letters, vocabulary = byte_letters(), found["model"]["vocab"]
        suffix = found["model"].get("end_of_word_suffix") or ""  # carried by the last letter of a piece
        raw = lambda token: bytes(map(letters.__getitem__, token.removesuffix(suffix)))
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in found["model"]["merges"]]
        self.specials = {t["content"]: t["id"] for t in found.get("added_tokens", [])}
        self.size = max([*vocabulary.values(), *self.specials.values()]) + 1
        self.token_bytes = [b""] * self.size
        for token, k in vocabulary.items():
            if token not in self.specials:
                self.token_bytes[k] = raw(token)
        for token, k in self.specials.items():
            self.token_bytes[k] = token.encode()
        self.of_byte, self.of_last = (np.array([vocabulary[c + end] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int32) for end in ("", suffix))
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int32)
        self.lookahead = sufficient_lookahead([(raw(a), raw(b)) for a, b in pairs])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of ids; NONE where there is none (an id of -1 is padding)."""
        key = np.where((left >= 0) & (right >= 0), left.astype(np.int64) * self.size + right, -1)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NONE)

    def merge_all(self, parts: list[bytes]) -> list[bytes]:
        """The ids (packed, unsigned 32-bit) of many short byte strings, merged side by side."""
        out: list[bytes] = [b""] * len(parts)
        by_length = sorted(range(len(parts)), key=lambda k: len(parts[k]))
        for low in range(0, len(by_length), 8192):
            rows = np.array(by_length[low : low + 8192])
            width = max(1, len(parts[rows[-1]]))
            lengths = np.array([len(parts[k]) for k in rows])
            filled = np.arange(width) < lengths[:, None]
            ids = np.full((len(rows), width + 1), -1, np.int32)
            letters = np.frombuffer(b"".join(parts[k] for k in rows), np.uint8)
            ids[:, :width][filled] = self.of_byte[letters]
            some = lengths > 0
            ids[some, lengths[some] - 1] = self.of_last[letters[np.cumsum(lengths)[some] - 1]]
            ranks = np.full((len(rows), width + 1), NONE, np.int32)
            ranks[:, :width] = self.rank(ids[:, :-1], ids[:, 1:])
            while len(rows):
                at = ranks.argmin(1)
                line = np.arange(len(rows))
                best = ranks[line, at]
                ready = best == NONE
                if ready.any():
                    done = ids[ready]
                    flat, end = done[done >= 0].astype("<u4").tobytes(), 0
                    for k, size in zip(rows[ready].tolist(), (4 * (done >= 0).sum(1)).tolist()):
                        out[k] = flat[end : end + size]
                        end += size
                    rows, ids, ranks, at, best = rows[~ready], ids[~ready], ranks[~ready], at[~ready], best[~ready]
                    line = line[: len(rows)]
                    if not len(rows):
                        break
                moved = np.minimum(np.arange(ids.shape[1]) + (np.arange(ids.shape[1]) > at[:, None]), ids.shape[1] - 1)
                ids, ranks = np.take_along_axis(ids, moved, 1), np.take_along_axis(ranks, moved, 1)
                ids[line, at] = self.merged[best]
                ranks[line, at] = self.rank(ids[line, at], ids[line, np.minimum(at + 1, ids.shape[1] - 1)])
                before = np.maximum(at - 1, 0)
                ranks[line, before] = np.where(at > 0, self.rank(ids[line, before], ids[line, at]), ranks[line, before])
        return out


class Encoder:
    """Text to ids, part by part."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.pattern = regex.compile(PATTERN)
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(merges.specials, key=len, reverse=True))) + ")") if merges.specials else None
        self.cut = re.compile(r"(?<=\S) (?=\S)")  # no token reaches across the start of such a space
        self.uneven = re.compile(r"\s\s|^\s|\s$")
        self.known: dict[str, bytes] = {}

    def stream(self, piece: Iterable[bytes]) -> Iterator[bytes]:
        """Packed ids of one piece that arrives in chunks; each comes out once it is stable."""
        window, held = 8 * self.merges.lookahead, b""
        for chunk in piece:
            held += chunk
            while len(held) > window:
                found = np.frombuffer(self.merges.merge_all([held[:window]])[0], "<u4")
                ends = np.cumsum([len(self.merges.token_bytes[k]) for k in found])
                stable = int(np.searchsorted(ends, window - self.merges.lookahead, side="right"))
                yield found[:stable].tobytes()
                held = held[ends[stable - 1] :]
        yield self.merges.merge_all([held])[0]

    def _long(self, part: str) -> Iterator[bytes]:
        """The ids of a part too long to remember."""
        short: list[bytes] = []
        for m in self.pattern.finditer(part):
            piece = m[0].encode()
            if len(piece) > 8 * self.merges.lookahead:
                yield from self.merges.merge_all(short)
                yield from self.stream(piece[k : k + 65536] for k in range(0, len(piece), 65536))
                short = []
            else:
                short.append(piece)
                if len(short) == 8192:
                    yield from self.merges.merge_all(short)
                    short = []
        yield from self.merges.merge_all(short)

    def _learn(self, parts: list[str]) -> None:
        """Encode new short parts side by side and remember them."""
        split = []
        for part in parts:
            word = part.rstrip(".,")  # the common case: one word, then perhaps punctuation
            plain = word.isalpha() or word[:1] == " " and word[1:].isalpha()
            split.append((word, part[len(word) :]) if plain else self.pattern.findall(part))
        pieces = list(set(chain.from_iterable(split)).difference(self.known))
        self.known |= zip(pieces, self.merges.merge_all([p.encode() for p in pieces]))
        for part, found in zip(parts, split):
            self.known[part] = b"".join(map(self.known.__getitem__, found))

    def parts(self, text: str) -> list[str]:
        """Cuts a text before single spaces between other characters, where no token reaches across."""
        cut = self.cut.split(text) if self.uneven.search(text) else text.split(" ")
        return [cut[0], *[" " + p for p in cut[1:]]]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Packed ids of each text."""
        split: list[list[str | int]] = []
        for text in texts:
            if self.special and self.special.search(text):
                found: list[str | int] = []
                for k, stretch in enumerate(self.special.split(text)):
                    found += [self.merges.specials[stretch]] if k % 2 else self.parts(stretch) if stretch else []
                split.append(found)
            else:
                split.append(self.parts(text))
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = set().union(*split)
        fixed = {k: np.array([k], "<u4").tobytes() for k in new if isinstance(k, int)}
        long = {p for p in new if isinstance(p, str) and len(p) > LONGEST}
        self._learn([p for p in new if p not in fixed and p not in long])
        self.known |= fixed
        once = {p: b"".join(self._long(p)) for p in long}
        for parts in split:
            if once and not long.isdisjoint(parts):
                yield b"".join(once[p] if p in once else self.known[p] for p in parts)
            else:
                yield b"".join(map(self.known.__getitem__, parts))

    def stretches(self, text: str) -> Iterator[bytes]:
        """Packed ids of a long text, stretch by stretch."""
        start = 0
        while start < len(text):
            place = self.cut.search(text, start + STRETCH)
            end = place.start() if place else len(text)
            stretch, start = text[start:end], end
            if len(stretch) <= 2 * STRETCH:
                yield from self.encode([stretch])
                continue
            for k, between in enumerate(self.special.split(stretch) if self.special else [stretch]):
                if k % 2:
                    yield np.array([self.merges.specials[between]], "<u4").tobytes()
                else:
                    yield from self._long(between)


class Decoder:
    """Ids to text: a state machine whose state is the bytes of an unfinished character."""

    def __init__(self, token_bytes: list[bytes]):
        self.token_bytes = token_bytes
        self.state = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def feed(self, ids: list[int], last: bool = False) -> str:
        return self.state.decode(b"".join(map(self.token_bytes.__getitem__, ids)), last)


def encoded(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The ids of every document: doc_id, stretch (from 0), ids (packed little-endian unsigned 32-bit).

    Texts of up to ``STRETCH`` characters have one row; the rows of longer ones follow each other.
    """
    # A Python worker keeps the broadcast encoder, and with it the parts learned in earlier tasks.
    shared = shipped(docs.sparkSession, Encoder(Merges(Path(tokenizer_file).read_text(encoding="utf-8"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared()

        def rows(part: pa.RecordBatch) -> Iterator[tuple]:
            texts = part.column("text").to_pylist()
            short = iter(list(encoder.encode([t for t in texts if len(t) <= STRETCH])))
            for doc_id, text in zip(part.column("doc_id").to_pylist(), texts):
                for k, ids in enumerate([next(short)] if len(text) <= STRETCH else encoder.stretches(text)):
                    yield doc_id, k, ids

        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                found = rows(batch.slice(low, 500))
                while some := list(islice(found, 500)):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), (pa.int64(), pa.int32(), pa.binary()))], ["doc_id", "stretch", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text("text").alias("text")).mapInArrow(run, "doc_id bigint, stretch int, ids binary")


def round_trip_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode every text: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    merges = Merges(Path(tokenizer_file).read_text(encoding="utf-8"))
    token_bytes = docs.sparkSession.sparkContext.broadcast(merges.token_bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = [str(k) for k in range(len(token_bytes.value))]

        def digests() -> Iterator[tuple]:
            state = None
            for batch in batches:
                for doc_id, stretch, packed in zip(batch.column("doc_id").to_pylist(), batch.column("stretch").to_pylist(), batch.column("ids")):
                    if stretch == 0:
                        if state:
                            yield finished(*state)
                        state = doc_id, [0], hashlib.sha256(), hashlib.sha256(), Decoder(token_bytes.value)
                    _, count, listed, text, decoder = state
                    ids = np.frombuffer(packed.as_buffer(), "<u4").tolist()
                    if ids:
                        listed.update(("," * (count[0] > 0) + ",".join(map(digits.__getitem__, ids))).encode())
                        text.update(decoder.feed(ids).encode())
                        count[0] += len(ids)
            if state:
                yield finished(*state)

        def finished(doc_id, count, listed, text, decoder) -> tuple:
            text.update(decoder.feed([], last=True).encode())
            return doc_id, count[0], listed.hexdigest(), text.hexdigest()

        found = digests()
        while some := list(islice(found, 5000)):
            types = (pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded(docs, tokenizer_file).mapInArrow(run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")

"""Language of every word by a linear-chain conditional random field.

A word's features are its letter n-grams, of which those at its edges are its
affixes, and whether it is in the lexicon of words seen in training. Learned
transition weights say how languages follow each other in code-switched text,
and forward-backward turns both into a probability of each language for each
word. A document's language is the one with the largest share of its words.

Training uses a bounded sample of labelled documents, cut into passages that
are put together in random order, so the chains switch languages. Scoring
covers every word of every text. The chain is scanned in blocks side by side,
which gives the same result as word by word.

Defined results: a text without letters (or null) is ``und`` with score 0, as
is every text when nothing is labelled; repeated rows get equal results; other
columns play no part in a prediction.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import whole_text

WORD = re.compile(r"[^\W\d_]+")
#: Weights for hashed n-grams and lexicon words.
SLOTS = 1 << 16
UNKNOWN = "und"


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words in one array, and where each word's begin.

    Byte n-grams of 2 to 5 over the word between two boundary marks, and one
    feature for the word as a whole.
    """
    joined = np.frombuffer(("\x02" + "\x03\x02".join(words) + "\x03").encode(), np.uint8).astype(np.uint64)
    start = np.flatnonzero(joined == 2)
    position = np.arange(len(joined))
    owner = np.searchsorted(start, position, side="right") - 1
    end = np.append(start[1:], len(joined))
    hashes, owners = [], []
    rolling = np.zeros(len(joined), np.uint64)
    for n in range(1, 6):
        shifted = np.zeros(len(joined), np.uint64)
        shifted[: max(0, len(joined) - n + 1)] = joined[n - 1 :]
        rolling = (rolling * np.uint64(0x100000001B3)) ^ (shifted + np.uint64(n << 8))
        if n > 1:
            whole = position + n <= end[owner]
            hashes.append(rolling[whole])
            owners.append(owner[whole])
    place = (position - start[owner]).astype(np.uint64)
    letters = (joined * np.uint64(0x9E3779B97F4A7C15)) ^ ((place + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F))
    hashes.append(np.add.reduceat((letters ^ (letters >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9), start))
    owners.append(np.arange(len(words)))
    owner, found = np.concatenate(owners), np.concatenate(hashes)
    order = np.argsort(owner, kind="stable")
    found = (found[order] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
    return found.astype(np.int64), np.searchsorted(owner[order], np.arange(len(words)))


def scan(steps: np.ndarray, block: int = 128) -> np.ndarray:
    """Row vectors v, v S1, v S1 S2, ... scaled to sum 1, for steps S (n, k, k) and v = all ones.

    Each block's product is built for all blocks at once, the blocks are
    chained, and the vectors inside them again follow for all at once.
    """
    n, k = len(steps), steps.shape[1]
    blocks = -(-n // block)
    padded = np.concatenate([steps, np.broadcast_to(np.eye(k, dtype=steps.dtype), (blocks * block - n, k, k))]).reshape(blocks, block, k, k)
    product = np.broadcast_to(np.eye(k, dtype=steps.dtype), (blocks, k, k))
    for c in range(block if blocks > 1 else 0):
        product = product @ padded[:, c]
        product = product / product.max((1, 2), keepdims=True)
    vector = np.full((blocks, 1, k), 1 / k, steps.dtype)
    for b in range(1, blocks):
        following = vector[b - 1] @ product[b - 1]
        vector[b] = following / following.sum()
    out = np.empty((blocks, block, k), steps.dtype)
    for c in range(block):
        vector = vector @ padded[:, c]
        vector = vector / vector.sum(2, keepdims=True)
        out[:, c] = vector[:, 0]
    return out.reshape(-1, k)[:n]


def marginals(scores: np.ndarray, change: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over chains laid end to end.

    ``scores``: a weight for each word and label; ``change``: for each pair of
    labels; ``first``: true where a chain begins. Returns each word's label
    probabilities, and the scaled forward and backward messages.
    """
    emission = np.exp(scores - scores.max(1, keepdims=True))
    steps = np.where(first[:, None, None], 1.0, np.exp(change)) * emission[:, None, :]
    forward = scan(steps)
    later = np.concatenate([steps[1:], np.ones((1, *steps.shape[1:]))])
    backward = scan(later[::-1].transpose(0, 2, 1))[::-1]
    both = forward * backward
    return both / both.sum(1, keepdims=True), forward, backward


class Tagger:
    """The fitted field: feature weights and transition weights."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.weights = np.zeros((SLOTS, len(languages)))
        self.change = np.zeros((len(languages), len(languages)))

    def scores(self, words: list[str]) -> np.ndarray:
        found, start = word_features(words)
        return np.add.reduceat(self.weights[found], start)

    def fit(self, texts: list[list[str]], labels: np.ndarray, passes: int = 20, passage: int = 40, seed: int = 1) -> Tagger:
        """Maximum likelihood by adaptive gradient steps on chains of shuffled passages."""
        cut = [(t[k : k + passage], y) for t, y in zip(texts, labels) for k in range(0, len(t), passage)]
        cut = [cut[k] for k in np.random.default_rng(seed).permutation(len(cut))]
        number: defaultdict[str, int] = defaultdict()
        number.default_factory = number.__len__
        word = np.array([number[w] for part, _ in cut for w in part])
        truth = np.repeat([y for _, y in cut], [len(part) for part, _ in cut])
        first = np.zeros(len(word), bool)
        first[:: 20 * passage] = True
        gold = np.eye(len(self.languages))[truth]
        found, start = word_features(list(number))
        size = np.diff(start, append=len(found))
        seen, seen_change = np.full_like(self.weights, 1e-8), np.full_like(self.change, 1e-8)
        inner = ~first[1:]
        for _ in range(passes):
            scores = np.add.reduceat(self.weights[found], start)[word]
            p, forward, backward = marginals(scores, self.change, first)
            missing = np.stack([np.bincount(word, c, len(number)) for c in (gold - p).T], 1) / len(word)
            slope = np.stack([np.bincount(found, np.repeat(c, size), SLOTS) for c in missing.T], 1) - 1e-7 * self.weights
            seen += slope**2
            self.weights += 0.5 * slope / np.sqrt(seen)
            emission = np.exp(scores - scores.max(1, keepdims=True))
            pairs = forward[:-1, :, None] * np.exp(self.change) * (emission * backward)[1:, None, :]
            pairs = (pairs / pairs.sum((1, 2), keepdims=True))[inner].sum(0)
            slope = (np.einsum("ti,tj->ij", gold[:-1][inner], gold[1:][inner]) - pairs) / len(word)
            seen_change += slope**2
            self.change += 0.3 * slope / np.sqrt(seen_change)
        return self

    def shares(self, texts: list[list[str]]) -> np.ndarray:
        """For each text the mean label probabilities of its words; zero for a text without words."""
        number: defaultdict[str, int] = defaultdict()
        number.default_factory = number.__len__
        ids = [list(map(number.__getitem__, t)) for t in texts]
        lengths = np.array([len(t) for t in texts])
        out = np.zeros((len(texts), len(self.languages)))
        if not number:
            return out
        word = np.concatenate([np.array(x, np.int64) for x in ids])
        start = np.concatenate([[0], np.cumsum(lengths)[:-1]])[lengths > 0]
        first = np.zeros(len(word), bool)
        first[start] = True
        p, _, _ = marginals(self.scores(list(number))[word], self.change, first)
        out[lengths > 0] = np.add.reduceat(p, start) / lengths[lengths > 0, None]
        return out


def split_words(text: str) -> list[str]:
    """The text's words in lower case; numerals such as ½ are no letters."""
    return [w for w in WORD.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))]


def training_sample(docs: DataFrame, usable: Column, per_language: int, most_chars: int) -> list:
    """About ``per_language`` labelled documents of each language, chosen by hash: (text, lang).

    Up to ``most_chars`` of each text are read.
    """
    labelled = docs.where(usable & F.col("lang").isNotNull()).select(F.substring(whole_text("text"), 1, most_chars).alias("text"), "lang", F.xxhash64("doc_id").alias("draw"))
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return []
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))]), F.col("lang"))
    return labelled.where(F.pmod("draw", F.lit(1_000_003)) < share * 1_000_003).orderBy("draw", "text").select("text", "lang").collect()


def document_languages(docs: DataFrame, usable: Column, per_language: int = 150, sample_chars: int = 20_000) -> DataFrame:
    """One row for each document: doc_id, lang_pred, score.

    ``usable`` tells which rows of ``docs`` may be learned from;
    ``per_language`` and ``sample_chars`` bound how many of each language are,
    and how much of each text. Predictions read whole texts.
    """
    sample = [(split_words(text), lang) for text, lang in training_sample(docs, usable, per_language, sample_chars)]
    sample = [(t, lang) for t, lang in sample if t]
    languages = sorted({lang for _, lang in sample})
    place = {lang: k for k, lang in enumerate(languages)}
    tagger = Tagger(languages).fit([t for t, _ in sample], np.array([place[lang] for _, lang in sample])) if sample else None
    if tagger:
        tagger.weights = tagger.weights.astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                part = batch.slice(low, 200)
                texts = [split_words(t) for t in part.column("text").to_pylist()]
                shares = tagger.shares(texts) if tagger else np.zeros((len(texts), 1))
                best, score = shares.argmax(1), np.minimum(shares.max(1), 1)
                named = [languages[k] if s > 0 else UNKNOWN for k, s in zip(best, score)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(named, pa.string()), pa.array(score.astype(float))], ["doc_id", "lang_pred", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text("text").alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, lang_pred string, score double")

"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other. The model of each category sees
the words of the text and the probabilities of the categories before it. While
training, those earlier probabilities are out-of-fold predictions, so a later
model learns from values as uncertain as the ones it will see.

Training uses a bounded sample of labelled documents; scoring reads every
whole text. The models know a fixed number of telling words, so a task keeps
one small table whatever the corpus.

Defined results: a null text is empty and gets the probabilities of a text
without any known word; repeated rows get equal scores; labels that are null
or belong to no document are not used; without usable labels every
probability is 0; an empty table gives an empty result; other columns play no
part.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored, whole_text

WORD = re.compile(r"[^\W\d_]+|[^\w\s]+")
FOLDS = 4


def features(text: str) -> set[str]:
    """The distinct lower-case words and runs of symbols of a whole text."""
    return set(WORD.findall(text.lower()))


def telling_words(texts: list[set[str]], labels: np.ndarray, most: int, fewest: int = 5) -> list[str]:
    """The words whose presence says most about a label, by signed log-likelihood ratio."""
    counts = [Counter(w for t, y in zip(texts, labels) if y == side for w in t) for side in (0, 1)]
    sizes = [max(1, int((labels == side).sum())) for side in (0, 1)]
    scores = {}
    for word in counts[0].keys() | counts[1].keys():
        n0, n1 = counts[0][word], counts[1][word]
        if n0 + n1 < fewest:
            continue
        mean = (n0 + n1) / sum(sizes)
        scores[word] = sum(n * np.log(n / (size * mean)) for n, size in ((n0, sizes[0]), (n1, sizes[1])) if n)
        scores[word] += sum((size - n) * np.log((size - n) / (size * (1 - mean))) for n, size in ((n0, sizes[0]), (n1, sizes[1])) if size > n and mean < 1)
    return sorted(scores, key=lambda w: (-scores[w], w))[:most]


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, passes: int = 25) -> np.ndarray:
    """Logistic regression by Newton steps; the last weight is the unpenalised constant."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(passes):
        p = sigmoid(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (p - y) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


class Chain:
    """Linear models for the categories in order; each takes the earlier probabilities as inputs."""

    def __init__(self, categories: list[str], most_words: int = 300):
        self.categories, self.most_words = categories, most_words
        self.words: dict[str, int] = {}
        self.weights: list[np.ndarray] = []

    def matrix(self, texts: list[set[str]]) -> np.ndarray:
        x = np.zeros((len(texts), len(self.words)))
        for k, t in enumerate(texts):
            x[k, [self.words[w] for w in self.words.keys() & t]] = 1
        return x

    def fit(self, texts: list[set[str]], labels: np.ndarray) -> Chain:
        """``labels``: one column of 0 and 1 for each category."""
        chosen = dict.fromkeys(w for c in range(labels.shape[1]) for w in telling_words(texts, labels[:, c], self.most_words))
        self.words = {w: k for k, w in enumerate(chosen)}
        x, fold = self.matrix(texts), np.arange(len(texts)) % FOLDS
        for c in range(labels.shape[1]):
            y = labels[:, c]
            self.weights.append(fit_linear(x, y))
            held_out = np.zeros(len(texts))
            for k in range(FOLDS):
                w = fit_linear(x[fold != k], y[fold != k])
                held_out[fold == k] = sigmoid(x[fold == k] @ w[:-1] + w[-1])
            x = np.column_stack([x, held_out])
        return self

    def predict(self, texts: list[set[str]]) -> np.ndarray:
        x = self.matrix(texts)
        for w in self.weights:
            x = np.column_stack([x, sigmoid(x @ w[:-1] + w[-1])])
        return x[:, len(self.words) :]


def labelled_sample(docs: DataFrame, labels: DataFrame, categories: list[str], rows: int, most_chars: int) -> list:
    """At most ``rows`` labelled documents in hash order: (text, category ...).

    They are chosen by id alone; only their texts are then read, up to ``most_chars`` of each.
    """
    known = labels.select(F.col("doc_id").alias("labelled"), *categories).dropna()
    usable = stored(known.join(docs.select("doc_id"), F.col("doc_id") == F.col("labelled")).select("labelled", *categories), "usable-labels")
    # Hashes are spread evenly, so a share of their range holds about that share of the documents.
    share = min(1.0, (1.5 * rows + 100) / max(1, usable.count()))
    place = F.xxhash64("labelled")
    chosen = usable.where(place <= F.lit(int(-(2**63) + share * (2**64 - 2**12)))).orderBy(place, "labelled").limit(rows)
    chosen = stored(chosen, "labelled-sample")
    found = docs.select("doc_id", F.substring(whole_text("text"), 1, most_chars).alias("text")).join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
    return found.orderBy(place, "labelled").select("text", *categories).collect()


def toxicity_scores(docs: DataFrame, labels: DataFrame, categories: list[str], sample_rows: int = 4000, sample_chars: int = 20_000, threshold: float = 0.5) -> DataFrame:
    """One row for each document: doc_id, a probability p_<category> each, and ``toxic``.

    ``labels``: doc_id and a 0/1 column for each category, the deciding one
    last. ``sample_rows`` and ``sample_chars`` bound the labelled documents that
    are learned from; scores are those of whole texts.
    """
    rows = labelled_sample(docs, labels, categories, sample_rows, sample_chars)
    known = np.array([[float(r[c]) for c in categories] for r in rows]).reshape(-1, len(categories))
    model = Chain(categories).fit([features(r.text) for r in rows], known) if len(rows) >= FOLDS else None
    names = ["doc_id", *(f"p_{c}" for c in categories)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                texts = [features(t) for t in part.column("text").to_pylist()]
                found = model.predict(texts) if model else np.zeros((len(texts), len(categories)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(np.ascontiguousarray(c)) for c in found.T)], names)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text("text").alias("text"))
    scored = texts.mapInArrow(run, ", ".join(["doc_id bigint", *(f"`{n}` double" for n in names[1:])]))
    return scored.withColumn("toxic", F.col(names[-1]) >= threshold)

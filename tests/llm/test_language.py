"""Language of words: exact forward-backward, code-switched text, held-out accuracy."""

import itertools
import os

import numpy as np
from pyspark.sql import functions as F

from bracketry.llm.language import Tagger, document_languages, marginals, split_words
from rows import CLASHING, ODD, documents


def test_marginals_equal_enumeration():
    draw = np.random.default_rng(1)
    scores, change = draw.normal(size=(9, 3)), draw.normal(size=(3, 3))
    first = np.array([1, 0, 0, 0, 1, 0, 0, 0, 0], bool)
    total = np.zeros((9, 3))
    for labels in itertools.product(range(3), repeat=9):
        weight = np.exp(sum(scores[t, y] for t, y in enumerate(labels)) + sum(change[labels[t - 1], labels[t]] for t in range(1, 9) if not first[t]))
        total[np.arange(9), labels] += weight
    assert np.allclose(marginals(scores, change, first)[0], total / total.sum(1, keepdims=True))


def test_blocks_equal_one_pass():
    draw = np.random.default_rng(2)
    scores, change, first = draw.normal(size=(1000, 4)), draw.normal(size=(4, 4)), draw.random(1000) < 0.01
    first[0] = True
    whole = marginals(scores, change, first)[0]
    starts = [*np.flatnonzero(first), 1000]
    parts = [marginals(scores[a:b], change, first[a:b])[0] for a, b in zip(starts, starts[1:])]
    assert np.allclose(whole, np.concatenate(parts))


def test_code_switched_words(spark):
    rows = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).where("lang in ('de', 'fr')").limit(160).collect()
    texts, labels = [split_words(r.text) for r in rows], np.array([int(r.lang == "fr") for r in rows])
    tagger = Tagger(["de", "fr"]).fit(texts[:120], labels[:120])
    de, fr = (next(t for t, y in zip(texts[120:], labels[120:]) if y == want and len(t) > 30)[:30] for want in (0, 1))
    mixed = [*de, *fr]
    p, _, _ = marginals(tagger.scores(mixed), tagger.change, np.arange(60) == 0)
    assert (p.argmax(1) == np.repeat([0, 1], 30)).mean() > 0.9
    assert tagger.change[0, 0] > tagger.change[0, 1]


def test_held_out_accuracy_and_odd_rows(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = document_languages(docs, ~held_out).join(docs.select("doc_id", "lang", "text", held_out.alias("held_out")), "doc_id").toPandas()
    test = found[found.held_out & found.lang.notna() & found.text.notna()]
    assert (test.lang == test.lang_pred).mean() > 0.97
    assert (found.lang_pred[found.text.isna()] == "und").all() and found.score.between(0, 1).all()
    odd = documents(spark, ODD, extra=CLASHING)
    assert {r.doc_id: r.lang_pred for r in document_languages(odd, F.lit(True)).collect()} == {k: "en" if any(c.isalpha() for c in t or "") else "und" for k, t in enumerate(ODD)}
    assert {r.lang_pred for r in document_languages(odd, F.lit(False)).collect()} == {"und"}
    assert document_languages(documents(spark, []), F.lit(True)).count() == 0

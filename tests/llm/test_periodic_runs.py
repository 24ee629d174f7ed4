"""Periodic runs against a brute-force search over all periods."""

import os
import random
import re

import pytest

from bracketry.llm.periodic_runs import periodic_runs
from rows import CLASHING, ODD, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text, periods=4, fewest=6):
    words = WORD.findall(text or "")
    best = {}
    for q in range(1, len(words) // periods + 1):
        k = 0
        while k + q < len(words):
            end = k
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > k and end + q - k >= max(fewest, periods * q):
                best.setdefault((k, end + q), q)
            k = end + 1
    gone = {i for (s, e), q in best.items() for i in range(s + q, e)}
    return sorted((s, e - s, q) for (s, e), q in best.items()), " ".join(w for k, w in enumerate(words) if k not in gone)


def check(df, *limits):
    texts = {r.doc_id: r.text for r in df.collect()}
    for r in periodic_runs(df, *limits).collect():
        assert ([tuple(x) for x in r.runs], r.collapsed) == expected(texts[r.doc_id], *limits), texts[r.doc_id]


@pytest.mark.parametrize("limits", [(), (2, 4), (3, 3), (4, 11)])
def test_texts_of_few_words(spark, limits):
    rnd = random.Random(1)
    texts = [" ".join(rnd.choice("ab" if k % 3 else "abc") for _ in range(rnd.randrange(70))) for k in range(150)]
    for k in range(60):  # nested runs with broken periods
        unit = [rnd.choice("abcd") for _ in range(rnd.randrange(1, 9))] * rnd.randrange(2, 9)
        unit[rnd.randrange(len(unit))] = "a"
        texts.append(" ".join(["x", *unit * rnd.randrange(1, 6), "y"]))
    check(documents(spark, texts + ODD, extra=CLASHING), *limits)


def test_long_runs(spark):
    unit = " ".join(map(str, range(100)))
    check(documents(spark, ["a " * 3000, f"{unit} " * 30, f"b {'a b ' * 1000} a a a a a a"]))


def test_stored_documents(spark):
    check(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")).dropDuplicates(["doc_id"]))
    assert periodic_runs(documents(spark, [])).count() == 0

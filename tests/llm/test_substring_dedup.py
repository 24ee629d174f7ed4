"""Repeated passages against a plain dictionary of all word windows."""

import os
import random
import re

import pyarrow as pa
import pytest

from bracketry.llm import word_codes
from bracketry.llm.substring_dedup import without_repeats
from rows import CLASHING, ODD, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(texts, length):
    seen, result = set(), []
    for doc_id, text in sorted(texts, key=lambda t: t[0]):
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - length + 1):
            passage = tuple(words[k : k + length])
            if passage in seen:
                gone |= set(range(k, k + length))
            seen.add(passage)
        result.append((doc_id, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return result


def check(df, length=20):
    texts = [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]
    assert sorted(map(tuple, without_repeats(df, length).collect())) == expected(texts, length)


@pytest.mark.parametrize("length", [1, 3, 4, 20])
def test_texts_of_few_words(spark, length):
    rnd = random.Random(length)
    texts = [" ".join(rnd.choice("ab" if k % 2 else "abcdefgh") for _ in range(rnd.randrange(60))) for k in range(80)]
    check(documents(spark, texts + texts[:9] + ODD, extra=CLASHING).repartition(7), length)


def test_stored_documents(spark):
    check(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).repartition(5))


def test_rows_with_one_id_or_none(spark):
    passage = " ".join(map(str, range(30)))
    df = documents(spark, [(7, passage), (7, passage), (None, f"x {passage}"), (7, f"{passage} y")])
    found = sorted((r.doc_id or 0, r.n_removed) for r in without_repeats(df).collect())
    assert found == [(0, 0), (7, 30), (7, 30), (7, 30)]
    assert without_repeats(documents(spark, [])).count() == 0


def test_word_codes_tell_words_apart():
    texts = pa.array(["a b", "", "ab a\x00 \t é", "b" * 3_000_000, "a b a"])
    codes, counts = word_codes.codes(texts[1:])
    assert counts.tolist() == [0, 3, 1, 3]
    assert codes[4] == codes[6] and len(set(codes.tolist())) == 6
    assert word_codes.sequence_codes(codes, 3)[0] != word_codes.sequence_codes(codes[::-1], 3)[-1]

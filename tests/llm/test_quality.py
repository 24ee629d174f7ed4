"""Quality rules against a plain Python version."""

import os
import random
import re
from collections import Counter

from bracketry.llm.quality import good_documents, quality_verdicts, rated
from rows import CLASHING, ODD, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(covered), failed


def check(df):
    texts = {r.doc_id: r.text for r in df.select("doc_id", "text").collect()}
    found = quality_verdicts(df).collect()
    assert len(found) == df.count()
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain(texts[r.doc_id]), r.doc_id
        assert not (r.base_failed and r.kept)


def test_statistics_of_odd_texts(spark):
    check(documents(spark, [*ODD, "a b c a b c x a b", "l 1\nl 1\n\n\nl 1 \nq", "#*$%&|<> # b"], extra=CLASHING))


def test_statistics_of_stored_documents(spark):
    check(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")))


def sentence(k, n=60):
    return " ".join(f"w{k}x{i}" for i in range(n))


def test_frequent_lines_go_and_depleted_documents_are_rejected(spark):
    notice = "Shared   notice " + sentence(0, 70)
    texts = [f"{sentence(k)}\n{notice.upper() if k % 2 else notice}\nend {k}" for k in range(1, 60)]
    texts += [f"{notice}\nonly {k}" for k in range(3)]
    df = documents(spark, texts, source="a")
    kept = {r.doc_id: r.text for r in good_documents(df).collect()}
    assert set(kept) == set(range(59))
    assert kept[0] == f"{sentence(1)}\nend 1"
    assert good_documents(df).columns == df.columns


def test_copies_do_not_turn_an_article_into_boilerplate(spark):
    article = "\n".join(sentence(k, 20) for k in range(5))
    texts = [article] * 40 + [article + f"\nreader {k}" for k in range(10)] + [sentence(k) for k in range(10, 40)]
    assert quality_verdicts(documents(spark, texts, source=None)).where("kept").count() == 80


def test_documents_made_mostly_of_shared_lines_count_in_full(spark):
    notice = "\n".join(sentence(k, 10) for k in range(20))
    texts = [f"{notice}\nown {k}" for k in range(60)] + [sentence(k) for k in range(100, 160)]
    kept = {r.doc_id for r in quality_verdicts(documents(spark, texts, source="a")).where("kept").collect()}
    assert kept == set(range(60, 120))


def test_the_limit_does_not_rise_with_the_host(spark):
    texts = [f"{sentence(0)}\nown {k}" for k in range(25)] + [sentence(k) for k in range(1, 600)]
    kept = {r.doc_id for r in quality_verdicts(documents(spark, texts, source="a")).where("kept").collect()}
    assert kept == set(range(25, 624))


def test_verdicts_equal_a_count_of_all_lines(spark):
    draw = random.Random(5)
    shared = [sentence(k, 8) for k in range(40)]
    texts = []
    for k in range(300):
        lines = [draw.choice(shared[: draw.choice([4, 40])]).replace(" ", draw.choice([" ", "\t "])) for _ in range(draw.randrange(12))]
        texts.append("\n".join([*lines, sentence(1000 + k, draw.choice([5, 20, 60]))]))
    texts += texts[:50]
    host = lambda k: None if k % 3 else "a"
    normal = lambda text: [" ".join(line.lower().split()) for line in text.split("\n")]
    holders = Counter((h, line) for h, text in {(host(k), t) for k, t in enumerate(texts)} for line in set(normal(text)))
    expected = set()
    for k, text in enumerate(texts):
        left = sum(len(line.split()) for line in normal(text) if holders[host(k), line] <= 9)
        if not plain(text)[-1] and left >= 0.2 * len(text.split()):
            expected.add(k)
    found = quality_verdicts(documents(spark, texts, source=host), min_documents=9)
    assert {r.doc_id for r in found.where("kept").collect()} == expected and 20 < len(expected) < 330


def test_words_left_are_those_of_the_clean_text(spark):
    texts = [f"{sentence(k)}\n \tA\x0b notice\r\n{sentence(-k)}\na  Notice\n" for k in range(1, 30)]
    found = rated(documents(spark, texts, source="a")).collect()
    assert all(r.n_words_left == len(WORD.findall(r.clean_text)) == 120 and r.n_words == 124 for r in found)


def test_empty_table(spark):
    assert quality_verdicts(documents(spark, [])).count() == 0

"""Personal data: patterns against plain regular expressions, and disclosing terms (all data is made up)."""

import math
import os
import random
import re
from itertools import product

import pytest

from bracketry.llm.personal_data import disclosing_terms, entities, private_spans, redact, sanitised
from rows import CLASHING, ODD, documents

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(d):
    return sum(sum(map(int, str(int(c) * (1 + k % 2)))) for k, c in enumerate(reversed(d))) % 10 == 0


def plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [("email", *m.span()) for m in EMAIL.finditer(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return found + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]


def test_patterns_on_random_text():
    draw = random.Random(1)
    for _ in range(30_000):
        text = "".join(draw.choices(["a", "B.", "@", "@x.", ".", "-", " ", "1", "25", "255", "0", "+1", "(", ")", "é", "4111 1111 1111 1111"], k=draw.randrange(14)))
        assert entities(text) == plain(text), text


def test_long_runs_take_linear_time():
    assert entities("a" * 2_000_000 + "1" * 2_000_000 + "@" * 1_000_000) == []


def test_stored_and_odd_documents(spark):
    stored = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet"))
    for df in (stored, documents(spark, [*ODD, "é x.y@mail.example.org, 10.0.0.1 +1 (415) 555-2671"], extra=CLASHING)):
        texts = {r.doc_id: r.text or "" for r in df.select("doc_id", "text").collect()}
        found = private_spans(df).collect()
        assert len(found) == len(texts)
        for r in found:
            base = plain(texts[r.doc_id])
            assert r.base_spans == ",".join(f"{k}:{a}:{b}" for k, a, b in base)
            assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == s[0] for s in base) for k in ("email", "ip", "card", "phone")]
            assert r.spans.startswith(r.base_spans)


@pytest.fixture()
def letters(spark):
    filler = [" ".join(f"plain{(k * 7 + i) % 90:02d}".translate(str.maketrans("0123456789", "abcdefghij")) for i in range(12)) for k in range(60)]
    texts = [f"{filler[k]} ask Quimbledorf at q@mail.example.org {filler[k + 20]}" for k in range(5)]
    texts += [f"{filler[30]} the Quimbledorf report, {filler[31]}"]
    texts += [f"{filler[40]} ask zanzibar at z@mail.example.org {filler[41]}"] * 9  # copies prove nothing
    return documents(spark, texts + [f"{f} ask at the" for f in filler], source="a")


def test_terms_that_reveal_an_entity(letters):
    terms = {r.term: r.removed for r in disclosing_terms(letters).collect()}
    assert terms == {"quimbledorf": False}
    spans = {r.doc_id: r.spans for r in private_spans(letters).collect()}
    text = letters.where("doc_id = 5").first().text
    at = text.index("Quimbledorf")
    assert spans[5] == f"term:{at}:{at + 11}"
    clean = {r.doc_id: r.text for r in sanitised(letters).collect()}
    assert "the [TERM] report" in clean[5] and "ask [TERM] at [EMAIL]" in clean[0] and "zanzibar" in clean[6]


def test_terms_far_from_the_entity_short_names_and_identifiers(spark):
    filler = [" ".join(f"w{(k * 37 + i * i) % 997}" for i in range(60)) for k in range(100)]
    letters = [f"Dear Xu of unit k17b, {filler[k]} write to x@mail.example.org" for k in range(5)]
    copies = [f"Zanzibar {filler[50]} write to z@mail.example.org {k}" for k in range(5)]  # near copies prove nothing
    terms = {r.term for r in disclosing_terms(documents(spark, letters + copies + filler, source="a")).collect()}
    assert {"xu", "k17b"} <= terms and not {"zanzibar", "x", "mail"} & terms


def test_disclosing_terms_equal_a_count_of_all_pairs(spark):
    draw = random.Random(6)
    texts = []
    for k in range(400):
        person = draw.randrange(40)
        names = [f"name{person if draw.random() < 0.9 else draw.randrange(40)}"] * (draw.random() < 0.8)
        address = [f"p{person}@mail.example.org"] * (draw.random() < 0.7)
        texts.append(" ".join([*(f"w{draw.randrange(3000)}" for _ in range(20)), *names, *address]))
    terms = [{w for w in t.split() if "@" not in w} for t in texts]
    addresses = [{w for w in t.split() if "@" in w} for t in texts]
    count = lambda sets, x: sum(x in s for s in sets)
    expected = {}
    for entity, term in product(set().union(*addresses), set().union(*terms)):
        both = sum(entity in a and term in t for a, t in zip(addresses, terms))
        if both >= 3:
            n = count(addresses, entity)
            share = math.log(both * len(texts) / (n * count(terms, term))) / math.log(len(texts) / n)
            if share >= 0.8:
                expected[term] = max(share, expected.get(term, 0))
    found = {r.term: r.disclosed for r in disclosing_terms(documents(spark, texts)).collect()}
    assert found == pytest.approx(expected) and len(found) > 5


def test_redaction_and_empty_table(spark):
    assert redact("a Bob x@y.example.org Ann", {"bob": True, "ann": False}) == "a  [EMAIL] [TERM]"
    df = documents(spark, ["call +1 (415) 555-2671 now", None], extra=CLASHING)
    assert [r.text for r in sanitised(df).orderBy("doc_id").collect()] == ["call [PHONE] now", ""]
    assert private_spans(documents(spark, [])).count() == 0 and sanitised(documents(spark, [])).columns == df.columns[:5]

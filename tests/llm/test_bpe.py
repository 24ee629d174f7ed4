"""The BPE transducer against the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from bracketry.llm.bpe import STRETCH, Decoder, Encoder, Merges, encoded, round_trip_digests
from rows import CLASHING, ODD, documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
sha = lambda s: hashlib.sha256(s.encode()).hexdigest()


@pytest.fixture(scope="module")
def merges():
    return Merges(open(FILE, encoding="utf-8").read())


def same(merges, texts):
    library = Tokenizer.from_file(FILE)
    for text, ids in zip(texts, Encoder(merges).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text[:200]


def test_random_texts(merges):
    draw = random.Random(2)
    bits = ["the", "ing", " ", "  ", "\n", "'ll", "'s", "é", "ß", "12", "½", "<|endoftext|>", "😀", "###", "a", "tion", "\t", "-", "_", "你好"]
    bits += ["\x1c", "\x85", "\xa0", "\u1680", "\u2003", "\u200a", "\u200b", "\u2028", "\u202f", "\u205f", "\u3000", "\u0301", "\u180e", "\ufeff"]
    same(merges, ["".join(draw.choices(bits, k=draw.randrange(30))) for _ in range(4000)])


def test_long_pieces_stream_exactly(merges):
    draw = random.Random(3)
    letters = ["".join(draw.choices("etaoinshr", k=6000)), "a" * 9000, "".join(draw.choices(["tion", "ing", "er", "th", "re", "s", "an"], k=4000)), "é" * 3000, "-=" * 3000]
    letters += [" ".join(["x" * 3000] * 2) + "\n" * 5000 + "y"]
    same(merges, letters)
    assert merges.lookahead < 1000


def long_texts():
    draw = random.Random(4)
    words = ["the", "é", "<|endoftext|>", "end.", "a  b", "\n", "'ll", "你好", "12", "x" * 60, " "]
    return [" ".join(draw.choices(words, k=12_000)), "<|endoftext|>".join(["ab,c" * 9_000] * 3), "\n" * 40_000 + "z", "word " * 20_000, "q" * STRETCH]


def test_long_texts_leave_in_short_stretches(merges):
    library = Tokenizer.from_file(FILE)
    for text in long_texts():
        found = list(Encoder(merges).stretches(text))
        assert np.frombuffer(b"".join(found), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert max(map(len, found)) <= 8 * STRETCH


def test_stretches_of_a_text_share_its_digests(spark):
    df, library = documents(spark, ["short", *long_texts(), None, "short"]), Tokenizer.from_file(FILE)
    texts = {r.doc_id: r.text or "" for r in df.collect()}
    found = {r.doc_id: r for r in round_trip_digests(df, FILE).collect()}
    assert {k: (r.n_tokens, r.decoded_sha256) for k, r in found.items()} == {k: (len(library.encode(t, add_special_tokens=False).ids), sha(t)) for k, t in texts.items()}
    assert encoded(df, FILE).where("stretch > 0").count() > 0


def test_decoder_keeps_unfinished_characters(merges):
    ids = np.frombuffer(next(Encoder(merges).encode(["a 😀 é"])), "<u4").tolist()
    decoder = Decoder(merges.token_bytes)
    assert "".join(decoder.feed([k]) for k in ids) + decoder.feed([], last=True) == "a 😀 é"


def test_digests_of_odd_and_stored_documents(spark):
    library = Tokenizer.from_file(FILE)
    for df in (documents(spark, ODD, extra=CLASHING), spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")), documents(spark, [])):
        expected = []
        for r in df.select("doc_id", "text").collect():
            ids = library.encode(r.text or "", add_special_tokens=False).ids
            expected.append((r.doc_id, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))))
        assert sorted(map(tuple, round_trip_digests(df, FILE).collect())) == sorted(expected)

"""Packing: exact token pieces, gapless sequences, few of them, and proven dominance."""

import itertools
import os
import random
import subprocess
import sys
import unicodedata
import zlib
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from bracketry.llm.bpe import Merges
from bracketry.llm.packing import WordEncoder, dominant_set, packed_sequences, plan_sequences
from rows import CLASHING, ODD, documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(df, capacity=2048):
    tokenizer = Tokenizer.from_file(FILE)
    ids = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0] for r in df.select("doc_id", "text").collect()}
    rows = packed_sequences(df, FILE, capacity).collect()
    expected = {(i, k): (k * capacity, t[k * capacity : (k + 1) * capacity]) for i, t in ids.items() for k in range(-(-len(t) // capacity))}
    assert len(rows) == len(expected)
    sequences = {}
    for r in rows:
        start, part = expected[r.doc_id, r.piece]
        assert (r.start, r.length, r.ids_crc32) == (start, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences), sum(map(len, ids.values())) / capacity


def test_odd_texts(spark):
    check(documents(spark, [*ODD, "x<|endoftext|>y", "İstanbul ΑΣ Σ", "Été, ÀB. Word. word, .,. µm ªº ÿ ŸÏ "+"y"*90+". don't we'll 12 ½ a\x1cb"], extra=CLASHING), 64)
    assert packed_sequences(documents(spark, []), FILE).count() == 0


def test_words_encode_like_whole_texts():
    content = Path(FILE).read_text(encoding="utf-8")
    encoder, whole = WordEncoder(content, Merges(content)), Tokenizer.from_str(content)
    draw = random.Random(1)
    letters = [*"ab.,'  \n\t!#É\u0301éΣ9²_½中ß\u2003\u00a0İẞªº", ". ", ", ", "<|endoftext|>", "<|ENDOFTEXT|>", "'s", "x" * 90]
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 30))) for _ in range(5000)]
    for low in range(0, len(texts), 500):
        part = texts[low : low + 500]
        for text, found, expected in zip(part, encoder.encode(part), whole.encode_batch(part, add_special_tokens=False)):
            assert np.frombuffer(found, "<u4").tolist() == expected.ids, text


def test_stored_documents_fill_their_sequences(spark):
    used, least = check(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")))
    assert used <= np.ceil(least) * 1.02 + 1


def dominates(one, other):
    """Whether ``other``'s pieces fit into ``one``'s pieces."""
    return any(all(sum(x for x, p in zip(other, places) if p == k) <= one[k] for k in range(len(one))) for places in itertools.product(range(len(one)), repeat=len(other)))


def test_fixed_sets_dominate_every_other_filling():
    draw = random.Random(3)
    proven = 0
    for _ in range(400):
        capacity = draw.randrange(8, 25)
        sizes = sorted((draw.randrange(1, capacity + 1) for _ in range(draw.randrange(1, 9))), reverse=True)
        counts = np.bincount(sizes, minlength=capacity + 1)
        chosen = dominant_set(counts, sizes[0])
        if chosen is None:
            continue
        proven += 1
        rest = sizes[1:]
        assert sum(chosen) <= capacity and not (np.bincount(chosen, minlength=capacity + 1) > counts).any()
        for n in range(len(rest) + 1):
            for other in itertools.combinations(rest, n):
                if sum(other) + sizes[0] <= capacity and other:
                    assert dominates(chosen[1:] or [0], other), (sizes, capacity, chosen, other)
    assert proven > 200


def test_plan_covers_every_piece_once():
    draw = random.Random(4)
    for _ in range(50):
        counts = np.zeros(65, np.int64)
        for _ in range(draw.randrange(1, 60)):
            counts[draw.randrange(1, 65)] += draw.randrange(1, 2000)
        slots, total = plan_sequences(counts), int(counts.sum())
        lengths = np.repeat(np.arange(65), counts)
        slot = slots[np.searchsorted(slots[:, 0], np.arange(total), side="right") - 1]
        sequence = slot[:, 1] + np.arange(total) - slot[:, 0]
        order = np.lexsort((slot[:, 2], sequence))
        filled = np.bincount(sequence, weights=lengths)
        assert filled.max() <= 64 and filled.min() > 0
        ends = np.where(np.diff(sequence[order], append=-1) == 0, (slot[:, 2] + lengths)[order], 0)
        assert (ends[:-1] == np.where(np.diff(sequence[order]) == 0, slot[order][1:, 2], 0)).all()


def test_every_character_before_closing_marks():
    """Token ids equal the library's for every assigned character before a comma or a full stop."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    content = Path(file).read_text()
    chars = [c for c in map(chr, range(0x110000)) if unicodedata.category(c) not in ("Cn", "Cs", "Co")]
    for form in ("ab{0}, cd", "{0}. e"):
        texts = [form.format(c) for c in chars]
        found = WordEncoder(content, Merges(content)).encode(texts)
        library = Tokenizer.from_file(file).encode_batch(texts, add_special_tokens=False)
        assert [c for c, ids, known in zip(chars, found, library) if np.frombuffer(ids, "<u4").tolist() != known.ids] == []


def test_tasks_without_the_package(tmp_path):
    """Packing, encoding and passage removal run where only the driver can import the library."""
    script = tmp_path / "driver.py"
    script.write_text(
        "import sys, tempfile\n"
        f"sys.path.insert(0, {str(Path(__file__).resolve().parents[2])!r})\n"
        "from pyspark.sql import SparkSession\n"
        "from bracketry.llm import bpe, packing, periodic_runs, substring_dedup\n"
        "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').config('spark.sql.shuffle.partitions', '2').getOrCreate()\n"
        f"spark.sparkContext.setCheckpointDir({str(tmp_path)!r})\n"
        "docs = spark.createDataFrame([(1, 'a b c')], 'doc_id bigint, text string')\n"
        "def imports(batches):\n"
        "    import importlib.util\n"
        "    for b in batches:\n"
        "        yield b.assign(doc_id=int(importlib.util.find_spec('bracketry') is not None))[['doc_id']]\n"
        "assert docs.mapInPandas(imports, 'doc_id bigint').first()[0] == 0\n"
        f"folder = {os.environ['TOKENIZER_DIR']!r}\n"
        "assert packing.packed_sequences(docs, folder + '/word_bpe_49k.json').count() == 1\n"
        "assert bpe.round_trip_digests(docs, folder + '/byte_bpe_50k.json').count() == 1\n"
        "assert substring_dedup.without_repeats(docs).first().n_words == 3\n"
        "assert periodic_runs.periodic_runs(docs).first().collapsed == 'a b c'\n"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, str(script)], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-3000:]

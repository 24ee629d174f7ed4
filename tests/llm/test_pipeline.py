"""The corpus pipeline: every stage's decisions take effect and clean documents stay."""

import os
import sys
from pathlib import Path

from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

import corpus_pipeline
from rows import documents


def text(k, n=80):
    return " ".join(f"w{(k * 131 + i * i) % 9973}q{k}" for i in range(n))


def test_stages_one_after_the_other(spark):
    texts = [text(k) for k in range(20)] + [text(3), "too short", None, text(5) + " z", f"{text(30)} mail a.b@mail.example.org now"]
    docs = documents(spark, texts, source="a").withColumn("kept", F.lit(1))
    columns = docs.columns
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == columns, name
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert left[0] == {*range(25)} - {21, 22}
    assert left[1] == left[0] - {3}
    assert left[2] == left[3] <= left[1] and len(left[1] - left[2]) <= 1 and {*range(20)} - {3} <= left[2]
    assert "mail [EMAIL] now" in docs.where("doc_id = 24").first().text
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r.doc_id for r in packed.collect()} == left[3]


def test_whole_run_on_odd_tables(spark):
    packed = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
    assert packed.select("doc_id").distinct().count() > 500


def test_empty_table_and_repeated_rows(spark, tmp_path):
    rows = [(7, text(7)), (7, text(7)), (3, text(7)), (8, None), (9, ""), (None, text(9))]
    for name, given, left in (("none", [], []), ("repeated", rows, [-1, 7, 7])):
        documents(spark, given, source="a").write.parquet(str(tmp_path / name / "documents.parquet"))
        packed = corpus_pipeline.run(spark, str(tmp_path / name))
        assert sorted(-1 if r.doc_id is None else r.doc_id for r in packed.where("piece = 0").collect()) == left

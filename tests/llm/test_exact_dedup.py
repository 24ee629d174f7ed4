"""Exact dedup against plain grouping, with forced key collisions and directory splits."""

import hashlib
import os

import numpy as np
from pyspark.sql import functions as F

from bracketry.llm.exact_dedup import bucket_owners, distinct_documents, exact_duplicates, grow_directory
from rows import CLASHING, ODD, documents


def check(df, **options):
    groups = {}
    for r in df.select("doc_id", "text").collect():
        groups.setdefault(r.text or "", []).append(r.doc_id)
    expected = sorted((i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids)
    assert sorted(map(tuple, exact_duplicates(df, **options).collect())) == expected


def test_odd_texts(spark):
    check(documents(spark, ODD, extra=CLASHING))


def test_stored_documents_with_small_buckets(spark):
    check(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")), bucket_bytes=50_000)


def test_texts_sharing_a_key_are_told_apart(spark):
    texts = [f"text {k % 40}" for k in range(300)]
    check(documents(spark, texts), key=F.length("text").cast("long"))


def test_stage_keeps_one_of_each_group_and_all_columns(spark):
    df = documents(spark, ["a", "b", "a", None, "", "c"], extra=CLASHING)
    left = distinct_documents(df)
    assert left.columns == df.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 2, 4, 5]
    assert exact_duplicates(documents(spark, [])).count() == 0


def test_directory_doubles_only_where_buckets_overflow():
    loads = np.zeros(256, np.int64)
    loads[:4] = 10
    loads[200] = 5
    depth, directory = grow_directory(loads, 12)
    assert len(directory) == 1 << depth and depth == 8
    totals = np.bincount(directory, weights=loads)
    assert totals.max() <= 12 and totals.sum() == loads.sum()
    assert len(set(directory[128:])) == 1  # the light half was never split
    assert grow_directory(np.array([50]), 12)[0] == 0


def test_owners_take_ranges_of_neighbouring_buckets():
    _, directory = grow_directory(np.arange(256), 300)
    buckets = len(set(directory))
    owners = bucket_owners(directory, 7)
    assert set(owners) == set(range(7)) and (np.diff(owners) >= 0).all()
    assert all(len(set(owners[directory == b])) == 1 for b in set(directory))
    assert len(set(bucket_owners(directory))) == buckets
    assert bucket_owners(np.zeros(1, np.int64)).tolist() == [0]

"""Toxicity: held-out accuracy, and the chain's use of earlier categories (all labels are made up)."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from bracketry.llm.toxicity import Chain, toxicity_scores
from rows import CLASHING, ODD, documents


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    labels = labels.withColumn("poor", 1 - F.col("quality"))
    learned = labels.where("doc_id % 2 = 0")
    found = toxicity_scores(docs, learned, ["poor", "toxic"]).withColumnRenamed("toxic", "found").join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    assert (found.found == (found.toxic == 1)).mean() > 0.93
    assert found.found[found.toxic == 0].mean() < 0.02
    assert ((found.p_poor > 0.5) == (found.poor == 1)).mean() > 0.9


def test_later_models_use_earlier_categories():
    draw = random.Random(1)
    labels = np.array([[k % 2, k % 2] for k in range(400)], float)
    texts = [{f"word{draw.randrange(50)}", "bad" if y[0] else "good"} for y in labels]
    model = Chain(["a", "b"]).fit(texts, labels)
    assert len(model.weights[1]) == len(model.weights[0]) + 1 and model.weights[1][-2] > 0.1
    assert ((model.predict(texts) > 0.5) == labels.astype(bool)).all()


def test_odd_rows(spark):
    labels = spark.createDataFrame([(k, k % 2) for k in range(5)] + [(99, 1), (5, None)], "doc_id bigint, toxic int")
    for known in (labels, labels.limit(0)):
        found = toxicity_scores(documents(spark, ODD, extra=CLASHING), known, ["toxic"]).collect()
        assert sorted(r.doc_id for r in found) == list(range(len(ODD))) and all(0 <= r.p_toxic <= 1 for r in found)
    assert toxicity_scores(documents(spark, []), labels, ["toxic"]).count() == 0

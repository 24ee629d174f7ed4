"""Small document tables for the corpus operator tests, with odd rows (all text is made up)."""

from __future__ import annotations

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, texts, source=None, extra=None):
    """A documents table from texts; ``texts`` may hold (doc_id, text) pairs."""
    rows = [(t if isinstance(t, tuple) else (k, t)) for k, t in enumerate(texts)]
    df = spark.createDataFrame([(i, t, "en", source(i) if callable(source) else source, None if t is None else len(t)) for i, t in rows], SCHEMA)
    for name, value in (extra or {}).items():
        from pyspark.sql import functions as F

        df = df.withColumn(name, F.lit(value))
    return df


ODD = [None, "", " \n\t ", "one", "one two", "ä é ß 你好 á", "x" * 5000, "a\x0bb\x0cc\rd", "word " * 3000, None, "one", "  \u0085 z", "😀 😀 😀 😀", "½ ②"]

#: Columns whose names the operators use themselves.
CLASHING = {"key": 1, "kept": "x", "row": 2, "words": None, "fingerprint": 3, "terms": "t", "host": 0, "clean_text": 1.5, "n_words": 7}

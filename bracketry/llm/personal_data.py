"""Personal data: pattern matches, and terms that give protected entities away.

Emails, IP addresses, card and phone numbers are found by pattern in whole
texts. These are the protected entities. The corpus then tells which terms
reveal them: a term reveals an entity when most of what the entity's presence
says (its information content, -log p(e)) is already said by the term (their
pointwise mutual information). Terms that disclose at least ``generalise_at``
of it are replaced by a general label, those at ``remove_at`` or more are
removed.

Co-occurrence is counted over whole distinct texts. Near copies count as one
piece of evidence, so copies of one document prove nothing.

Defined results: a null text is empty and has no spans; positions are code
points, end exclusive; repeated rows have the same spans each; an empty table
gives an empty result; columns other than doc_id and text play no part.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import packed, stored, whole_text, with_texts

KINDS = ["email", "ip", "card", "phone"]
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Names of any length, numbers and identifiers; TERM_SQL is the same for Spark.
TERM = re.compile(r"[^\W_]+")
TERM_SQL = r"[\p{L}\p{N}]+"

Span = tuple[int, int]


def emails(text: str) -> list[Span]:
    """Spans of email addresses, in time linear in the text: each @ is extended to both sides."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        end = at + 1
        if start < at and (domain := DOMAIN.match(text, end)):
            end = domain.end()
            found.append((start, end))
        free = end
        at = text.find("@", end)
    return found


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 3 or len(part) == 3 and part <= "255"


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def entities(text: str) -> list[tuple[str, int, int]]:
    """All pattern matches as (kind, start, end), by kind and then start."""
    found = [("email", *s) for s in emails(text)]
    found += [("ip", *m.span()) for m in ADDRESS.finditer(text) if all(map(_small, m.groups()))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task step: of each text with entities, these, the terms outside them, and an origin that near copies share.

    The origin is the smallest hash among the text's runs of three terms.
    """
    kinds = {"text_key": pa.int64(), "origin": pa.int64(), "entities": pa.list_(pa.string()), "terms": pa.list_(pa.string())}
    for batch in batches:
        rows = []
        for key, text in zip(batch.column("text_key").to_pylist(), batch.column("text")):
            text = text.as_py()
            spans = entities(text)
            if not spans:
                continue
            outside, free = [], 0
            for start, end in sorted((a, b) for _, a, b in spans):
                outside.append(text[free:start])
                free = max(free, end)
            terms = TERM.findall(" | ".join([*outside, text[free:]]).lower())
            origin = min((zlib.crc32(" ".join(w).encode("utf-8", "replace")) for w in zip(terms, terms[1:], terms[2:])), default=0)
            rows.append((key, origin, list({text[a:b].lower() for _, a, b in spans}), list(set(terms))))
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values())], list(kinds))


def disclosing_terms(docs: DataFrame, min_evidence: int = 3, generalise_at: float = 0.8, remove_at: float = 0.95) -> DataFrame:
    """term, disclosed (0 to 1), removed: the terms that reveal some protected entity.

    ``disclosed`` is the mutual information of term and entity over the
    entity's information content, over all distinct texts. A pair needs
    ``min_evidence`` texts that are no near copies of each other.
    """
    texts = docs.select(whole_text("text").alias("text")).withColumn("text_key", F.xxhash64("text"))
    total = texts.select("text_key").distinct().count()
    found = texts.mapInArrow(_evidence, "text_key bigint, origin bigint, entities array<string>, terms array<string>")
    read = stored(found.dropDuplicates(["text_key"]), "texts-with-entities")
    holding = read.select("text_key", F.explode("entities").alias("entity"))
    known = holding.groupBy("entity").agg(F.count(F.lit(1)).alias("of_entity")).where((F.col("of_entity") >= min_evidence) & (F.col("of_entity") < total))
    known = stored(known, "repeated-entities")

    def disclosed(of_term: str) -> Column:
        shared = F.log(F.col("both") * total / (F.col("of_entity") * F.col(of_term)))
        return shared / F.log(F.lit(float(total)) / F.col("of_entity"))

    # The texts with entities alone rule out nearly all terms: no term is in fewer texts than among these.
    terms = read.select("text_key", "origin", F.explode("terms").alias("term"))
    seen = stored(terms.groupBy("term").agg(F.count(F.lit(1)).alias("seen")).where(F.col("seen") >= min_evidence), "terms-by-entities")
    rare = F.log(F.lit(float(total)) / F.col("seen")) >= (generalise_at - 1e-9) * F.log(F.lit(float(total)) / F.col("of_entity"))
    holders = stored(holding.join(known, "entity"), "texts-by-entity")
    pairs = terms.join(seen, "term").join(holders, "text_key").where(rare)
    both = pairs.groupBy("entity", "term", "of_entity", "seen").agg(F.count(F.lit(1)).alias("both"), F.count_distinct("origin").alias("evidence"))
    able = stored(both.where((F.col("evidence") >= min_evidence) & (disclosed("seen") >= generalise_at)), "suspected-terms")
    if able.isEmpty():
        return able.select("term", F.lit(1.0).alias("disclosed"), F.lit(True).alias("removed"))
    # Only suspected terms are counted in all other texts.
    suspected = able.select("term").distinct()
    held = texts.select("text_key", F.explode(_distinct_terms("text")).alias("term")).join(suspected, "term")
    others = held.join(read.select("text_key"), "text_key", "left_anti").groupBy("term").agg(F.count_distinct("text_key").alias("others"))
    counted = able.join(others, "term", "left").withColumn("of_term", F.col("seen") + F.coalesce("others", F.lit(0)))
    worst = counted.groupBy("term").agg(F.max(disclosed("of_term")).alias("disclosed"))
    return stored(worst.where(F.col("disclosed") >= generalise_at).withColumn("removed", F.col("disclosed") >= remove_at), "disclosing-terms")


def _distinct_terms(text: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM_SQL), F.lit(0)))


def term_spans(text: str, terms: dict[str, bool], taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Where the terms stand outside the spans already taken."""
    covered = sorted((s, e) for _, s, e in taken)
    found, k = [], 0
    for m in TERM.finditer(text) if terms else ():
        while k < len(covered) and covered[k][1] <= m.start():
            k += 1
        removed = terms.get(m[0].lower())
        if removed is not None and not (k < len(covered) and covered[k][0] < m.end()):
            found.append(("removed" if removed else "term", *m.span()))
    return sorted(found)


def _with_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Packed rows with the disclosing terms their text holds (null: none)."""
    rows = packed(docs).withColumn("text", whole_text("row.text")).withColumn("text_key", F.xxhash64("text"))
    if terms.isEmpty():
        return rows.withColumn("terms", F.lit(None).cast("map<string,boolean>"))
    # Joined before repeated texts are merged: most words disclose nothing, so little is left to shuffle.
    held = rows.select("text_key", F.explode(_distinct_terms("text")).alias("term"))
    found = held.join(terms, "term").groupBy("text_key").agg(F.map_from_entries(F.collect_set(F.struct("term", "removed"))).alias("terms"))
    return rows.join(stored(found, "texts-with-terms"), "text_key", "left")


def _listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, terms in zip(batch.column("text"), batch.column("terms").to_pylist()):
            text = text.as_py()
            base = entities(text)
            count = [sum(kind == s[0] for s in base) for kind in KINDS]
            rows.append((*count, _listed(base), _listed(base + term_spans(text, dict(terms or ()), base))))
        columns = zip(*rows) if rows else [[]] * 6
        arrays = [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.string()] * 2)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], ["doc_id", *(f"n_{k}" for k in KINDS), "base_spans", "spans"])


def private_spans(docs: DataFrame, **limits) -> DataFrame:
    """One row for each document: doc_id, n_email, n_ip, n_card, n_phone, base_spans, spans.

    Spans read ``kind:start:end``, comma-joined. ``spans`` goes on with the
    disclosing terms: kind ``removed`` or, for those to generalise, ``term``.
    """
    rows = _with_terms(docs, disclosing_terms(docs, **limits)).select(F.col("row.doc_id").cast("long").alias("doc_id"), "text", "terms")
    return rows.mapInArrow(_report, "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_spans string, spans string")


def redact(text: str, terms: dict[str, bool]) -> str:
    """The text with entities and terms replaced by their labels; removed terms leave nothing."""
    base = entities(text)
    out, free = [], 0
    for kind, start, end in sorted(base + term_spans(text, terms, base), key=lambda s: (s[1], -s[2])):
        if end <= free:
            continue
        out.append(text[free:start] if start > free else "")
        if start >= free:
            out.append("" if kind == "removed" else f"[{kind.upper()}]")
        free = end
    return "".join(out) + text[free:]


def sanitised(docs: DataFrame, **limits) -> DataFrame:
    """``docs`` with personal data and disclosing terms replaced in the texts."""

    @F.pandas_udf("string")
    def clean(texts, terms):
        import pandas as pd

        return pd.Series([redact(t, dict(m) if m is not None else {}) for t, m in zip(texts, terms)], dtype=object)

    return with_texts(_with_terms(docs, disclosing_terms(docs, **limits)).withColumn("clean", clean("text", "terms")), F.col("clean"))

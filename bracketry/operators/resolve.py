"""Resolving team references (an ID in digits or a name in any case) to team IDs,
and suggesting close names for references that resolve to nothing.

Resolution is one equi-join per side against a lookup keyed by ``i<id>`` for
numeric references and ``n<case-folded name>`` for names. Suggestions are an
exact similarity search: references and names are dealt into blocks, and each
task compares one block with another in memory, so that no candidate pair is
ever shuffled or stored. Upper bounds of the score leave few pairs to score in
full: those that can still be among a reference's best.
"""

from __future__ import annotations

import difflib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bracketry.functions import ascii_digits, casefold, strip_unicode_space
from bracketry.schemas import ROW_ORDER

SUGGESTION_CUTOFF = 0.6
SUGGESTION_COUNT = 3
# References and names that one task compares with each other.
REFERENCE_BLOCK = 2_000
NAME_BLOCK = 100_000


def reference_key(reference: Column) -> Column:
    """Lookup key of a raw reference; null for null or blank references."""
    trimmed = strip_unicode_space(reference)
    numeric = ascii_digits(trimmed)
    id_key = F.concat(F.lit("i"), trimmed.try_cast(T.LongType()).cast(T.StringType()))
    name_key = F.concat(F.lit("n"), casefold(trimmed))
    return F.when(reference.isNull() | (trimmed == ""), F.lit(None).cast(T.StringType())).when(numeric, id_key).otherwise(name_key)


def reference_lookup(teams: DataFrame) -> DataFrame:
    """Key -> TeamID for every listed ID and every case-folded listed name.

    Names are not trimmed; when several IDs share a folded name the greatest
    ID wins.
    """
    ids = teams.select(F.concat(F.lit("i"), F.col("TeamID").cast(T.StringType())).alias("Key"), "TeamID")
    names = teams.select(F.concat(F.lit("n"), casefold(F.col("TeamName"))).alias("Key"), "TeamID")
    return ids.unionByName(names).where(F.col("TeamID").isNotNull()).groupBy("Key").agg(F.max("TeamID").alias("TeamID"))


def resolution_status(reference: Column, team_id: Column) -> Column:
    numeric = ascii_digits(strip_unicode_space(reference))
    return (
        F.when(reference.isNull(), F.lit("missing"))
        .when(numeric & team_id.isNotNull(), F.lit("id"))
        .when(numeric, F.lit("unknown_id"))
        .when(team_id.isNotNull(), F.lit("name"))
        .otherwise(F.lit("unknown_name"))
    )


def resolve_column(df: DataFrame, reference: str, lookup: DataFrame, id_alias: str, status_alias: str) -> DataFrame:
    """Add ``id_alias`` (resolved TeamID) and ``status_alias`` for column ``reference``."""
    key = f"_key_{reference}"
    keyed = df.withColumn(key, reference_key(F.col(reference)))
    resolved = keyed.join(lookup.select(F.col("Key").alias(key), F.col("TeamID").alias(id_alias)), key, "left")
    return resolved.withColumn(status_alias, resolution_status(F.col(reference), F.col(id_alias))).drop(key)


def team_references(requests: DataFrame) -> DataFrame:
    """One row per request and side: RequestID, Season, Side ('A'/'B'), Reference."""
    return requests.select(
        "RequestID",
        "Season",
        F.inline(
            F.array(
                F.struct(F.lit("A").alias("Side"), F.col("TeamA").alias("Reference")),
                F.struct(F.lit("B").alias("Side"), F.col("TeamB").alias("Reference")),
            )
        ),
    )


def resolve_teams(requests: DataFrame, teams: DataFrame | None, *, lookup: DataFrame | None = None) -> DataFrame:
    """Every request side with its resolved TeamID and a status.

    Status is 'id', 'unknown_id', 'name', 'unknown_name' or 'missing'.
    ``lookup`` may be given stored (from ``reference_lookup``) instead of
    ``teams``: the join of a team named by very many requests can then be split.
    """
    refs = team_references(requests)
    lookup = reference_lookup(teams) if lookup is None else lookup
    resolved = resolve_column(refs, "Reference", lookup, "TeamID", "Status")
    return resolved.select("RequestID", "Side", "Reference", "TeamID", "Status")


# ---------------------------------------------------------------------------
# Suggestions


def _closest_names(count: int, cutoff: float):
    """A function on a block of ``Query`` and a block of ``Candidate`` texts: the ``count`` best candidates of each query.

    The score is the Ratcliff/Obershelp ratio 2M / (|candidate| + |query|) with
    the candidate as the first string (difflib's ``ratio``). Two bounds hold M
    from above: the characters both texts have, in whatever order, which one
    matrix product gives for many pairs, and their longest common subsequence.
    Candidates are scored by falling bound until none can be among the best.
    The function is a closure so it travels to executors by value.
    """
    word = 64  # bits that hold one query in the subsequence search
    masks = np.zeros(0x110000, np.uint64)

    def frequent_tokens(texts, most=128):
        # A token is a character with its occurrence number: multiset overlap becomes set overlap.
        tokens = []
        for char, _ in Counter("".join(texts)).most_common(most):
            counts = np.bincount(np.minimum([text.count(char) for text in texts], most))
            having = counts[::-1].cumsum()[::-1]
            tokens += [(int(n), char, k) for k, n in enumerate(having) if k and n]
        return [(char, k) for _, char, k in sorted(tokens, reverse=True)[:most]]

    def token_matrix(texts, lengths, tokens):
        counts = {char: np.array([text.count(char) for text in texts]) for char in {char for char, _ in tokens}}
        matrix = np.stack([counts[char] >= k for char, k in tokens], axis=1).astype(np.float32)
        return matrix, lengths - matrix.sum(axis=1)

    def common_subsequence(query, codes, lengths):
        # Bit-parallel over the query, for all candidates (shortest first) at once.
        for i, char in enumerate(query):
            masks[ord(char)] |= np.uint64(1 << i)
        state = np.full(len(lengths), np.uint64(2**word - 1))
        for place in range(int(lengths[-1])):
            longer = int(np.searchsorted(lengths, place, side="right"))
            rows = state[longer:]
            matched = rows & masks[codes[longer:, place]]
            state[longer:] = (rows + matched) | (rows - matched)
        masks[[ord(char) for char in query]] = 0
        return np.bitwise_count(~state)

    def best_of(query, matcher, names, near, bounds):
        matcher.set_seq2(query)
        best = []
        for i in np.argsort(-bounds, kind="stable"):
            if bounds[i] < (best[-1][0] if len(best) == count else cutoff):
                break
            name = names[near[i]]
            matcher.set_seq1(name)
            score = matcher.ratio()
            if score >= cutoff:
                best = sorted([*best, (score, name)], reverse=True)[:count]
        return best

    def run(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        texts, names = list(queries["Query"]), sorted(candidates["Candidate"], key=len)
        rows, matcher = [], difflib.SequenceMatcher()
        if texts and names:
            query_lengths, lengths = np.array([len(t) for t in texts]), np.array([len(n) for n in names])
            tokens = frequent_tokens(names)
            (wanted, wanted_rest), (offered, offered_rest) = token_matrix(texts, query_lengths, tokens), token_matrix(names, lengths, tokens)
            # No candidate longer than 2 / cutoff - 1 times the query can reach the cutoff.
            short = int(np.searchsorted(lengths, word * (2 / cutoff - 1), side="right"))
            codes = np.array(names[:short], dtype=np.str_).view(np.uint32).reshape(short, -1) if short else None
            for start in range(0, len(texts), word):
                part = slice(start, start + word)
                shared = wanted[part] @ offered.T + np.minimum(wanted_rest[part, None], offered_rest)
                for text, length, common in zip(texts[part], query_lengths[part], shared):
                    total = lengths + length
                    near = np.flatnonzero(2.0 * common / total >= cutoff)
                    if len(near):
                        if length <= word:
                            common = common_subsequence(text, codes[near], lengths[near])
                        else:
                            common = common[near]
                        rows += [(text, name, score) for score, name in best_of(text, matcher, names, near, 2.0 * common / total[near])]
        return pd.DataFrame(rows, columns=["Query", "Candidate", "Score"])

    return run


def _blocks(texts: DataFrame, name: str, size: int) -> tuple[DataFrame, int]:
    """The texts with the number of their block, and the number of blocks of about ``size`` texts."""
    count = max(1, -(-texts.count() // size))
    return texts.withColumn(name, F.pmod(F.xxhash64(texts.columns[0]), F.lit(count)).cast("int")), count


def suggest_teams(resolved: DataFrame, teams: DataFrame) -> DataFrame:
    """Up to three close team names for each unresolved name reference.

    Query, Rank, Suggestion (the spelling listed last) and Score >= 0.6, best
    first; equal scores rank the greater folded name first. Suggestions never resolve a
    request.
    """
    queries = (
        resolved.where(F.col("Status") == "unknown_name")
        .select(casefold(strip_unicode_space(F.col("Reference"))).alias("Query"))
        .where(F.col("Query") != "")
        .distinct()
    )
    listed = F.col(ROW_ORDER) if ROW_ORDER in teams.columns else F.monotonically_increasing_id()
    candidates = (
        teams.select(casefold(F.col("TeamName")).alias("Candidate"), "TeamName", F.struct(listed.alias("listed"), "TeamID").alias("place"))
        .groupBy("Candidate")
        .agg(F.max_by("TeamName", "place").alias("Suggestion"))
        .where(F.length("Candidate") > 0)
    )
    queries, candidates = queries.checkpoint(), candidates.checkpoint()
    asked, asked_blocks = _blocks(queries, "QueryBlock", REFERENCE_BLOCK)
    offered, offered_blocks = _blocks(candidates.select("Candidate"), "NameBlock", NAME_BLOCK)
    pairs = ["QueryBlock", "NameBlock"]
    every_query = asked.withColumn("NameBlock", F.explode(F.sequence(F.lit(0), F.lit(offered_blocks - 1))))
    every_name = offered.withColumn("QueryBlock", F.explode(F.sequence(F.lit(0), F.lit(asked_blocks - 1))))
    # Blocks are few and small but take long to compare: a fixed number of partitions keeps them apart.
    spread = 2 * asked_blocks * offered_blocks
    closest = every_query.repartition(spread, *pairs).groupBy(*pairs).cogroup(every_name.repartition(spread, *pairs).groupBy(*pairs)).applyInPandas(
        _closest_names(SUGGESTION_COUNT, SUGGESTION_CUTOFF), "Query string, Candidate string, Score double"
    )
    best_first = Window.partitionBy("Query").orderBy(F.desc("Score"), F.desc("Candidate"))
    best = closest.withColumn("Rank", F.row_number().over(best_first)).where(F.col("Rank") <= SUGGESTION_COUNT)
    return best.join(candidates, "Candidate").select("Query", "Rank", "Suggestion", "Score")

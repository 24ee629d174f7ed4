"""Resolving references, suggestions, pair scoring and the holdout evaluation."""

from __future__ import annotations

import difflib
import itertools
import math

import pytest
from pyspark.sql import functions as F
from bracketry.operators import model as mdl
from bracketry.operators import resolve as rs
from bracketry.operators import scoring as sc
from bracketry.operators.quality import holdout_audit, require_holdout_audit
from bracketry.plans import queries
from bracketry.schemas import TABLE_SCHEMAS
from fixtures import teams
from plan_rows import shuffled_rows

REQUEST_SCHEMA = TABLE_SCHEMAS["pair_requests"]


def team_seasons(spark, rows):
    return spark.createDataFrame(rows, "Season int, TeamID bigint, AvgPointMargin double, SeedNumber int")


def requests(spark, rows):
    return spark.createDataFrame([(i + 1, season, a, b) for i, (season, a, b) in enumerate(rows)], REQUEST_SCHEMA)


def test_references_resolve_by_id_or_folded_name(spark):
    named = teams(spark, [(1, "Alpha"), (2, "Beta"), (3, "Straße"), (4, "76")])
    reqs = requests(spark, [(2026, " ALPHA\t", "2"), (2026, "99", "-1"), (2026, None, "STRASSE"), (2026, "", "76"), (2026, "0002", "　beta ")])
    got = {(row.RequestID, row.Side): (row.TeamID, row.Status) for row in rs.resolve_teams(reqs, named).collect()}
    assert got[(1, "A")] == (1, "name") and got[(1, "B")] == (2, "id")
    assert got[(2, "A")] == (None, "unknown_id") and got[(2, "B")] == (None, "unknown_name")
    assert got[(3, "A")] == (None, "missing") and got[(3, "B")] == (3, "name")
    assert got[(4, "A")] == (None, "unknown_name")
    # An all-digit reference is an ID, never a name, even when a team is named that way.
    assert got[(4, "B")] == (None, "unknown_id")
    assert got[(5, "A")] == (2, "id") and got[(5, "B")] == (2, "name")


def test_shared_folded_names_resolve_to_the_greatest_id(spark):
    named = teams(spark, [(7, "Delta"), (9, "DELTA"), (8, "delta ")])
    row = rs.resolve_teams(requests(spark, [(2026, "delta", "x")]), named).where("Side = 'A'").first()
    assert (row.TeamID, row.Status) == (9, "name")


def brute_force_suggestions(queries_, names, n=3, cutoff=0.6):
    folded = {}
    for team_id, name in sorted(names):
        folded[name.casefold()] = name
    out = {}
    for q in queries_:
        scored = []
        for candidate in folded:
            score = difflib.SequenceMatcher(None, candidate, q).ratio()
            if score >= cutoff:
                scored.append((score, candidate))
        scored.sort(reverse=True)
        out[q] = [(folded[c], s) for s, c in scored[:n]]
    return out


def test_suggestion_uses_the_spelling_listed_last(spark):
    named = teams(spark, [(9, "Ullin Valley"), (2, "ULLIN VALLEY"), (1, "Ullin valley")]).coalesce(1)
    resolved = rs.resolve_teams(requests(spark, [(2026, "ulin valley", "1")]), named)
    assert [r.Suggestion for r in rs.suggest_teams(resolved, named).collect()] == ["Ullin valley"]


def test_suggestions_match_brute_force(spark):
    names = [(1, "Michigan"), (2, "Michigan St"), (3, "abw"), (4, "abx"), (5, "aby"), (6, "abz"), (7, "Ohio St"), (8, "Ohio"), (9, "Indiana")]
    named = teams(spark, names)
    refs = ["michgan", "ab", "ohio state", "zzzz", "Indana", "x" * 250 + "michigan"]
    reqs = requests(spark, [(2026, r, "1") for r in refs])
    resolved = rs.resolve_teams(reqs, named)
    got: dict = {}
    for row in rs.suggest_teams(resolved, named).orderBy("Query", "Rank").collect():
        got.setdefault(row.Query, []).append((row.Suggestion, row.Score))
    expected = brute_force_suggestions([r.strip().casefold() for r in refs], names)
    for q, items in expected.items():
        assert [s for s, _ in got.get(q, [])] == [s for s, _ in items], q
        for (_, a), (_, b) in zip(got.get(q, []), items):
            assert a == pytest.approx(b, rel=1e-12)
    assert [s for s, _ in got["michgan"]][:2] == ["Michigan", "Michigan St"]
    assert got["michgan"][0][1] == pytest.approx(0.9333, abs=1e-4) and got["michgan"][1][1] == pytest.approx(0.7778, abs=1e-4)
    assert [s for s, _ in got["ab"]] == ["abz", "aby", "abx"]


def test_suggestions_on_real_requests_match_brute_force(spark, sf001):
    named = queries._teams(spark, sf001)
    resolved = rs.resolve_teams(queries.read_table(spark, sf001, "pair_requests"), named)
    unresolved = sorted({row.Reference.strip().casefold() for row in resolved.where("Status = 'unknown_name'").collect()} - {""})
    names = [(row.TeamID, row.TeamName) for row in named.collect()]
    expected = brute_force_suggestions(unresolved, names)
    got: dict = {}
    for row in rs.suggest_teams(resolved, named).orderBy("Query", "Rank").collect():
        got.setdefault(row.Query, []).append((row.Suggestion, row.Score))
    assert {q: [s for s, _ in v] for q, v in got.items()} == {q: [s for s, _ in v] for q, v in expected.items() if v}


STUB = mdl.WinModel(feature_columns=["Diff_AvgPointMargin", "Diff_SeedNumber"], coefficients=[0.08, -0.12], intercept=0.3, trained_through_season=2025)


def test_pair_probabilities_are_complementary(spark):
    named = teams(spark, [(1, "Alpha"), (2, "Beta"), (3, "Gamma")])
    features = team_seasons(spark, [(2026, 1, 5.0, 1), (2026, 2, -2.0, 8), (2026, 3, 1.0, None)])
    reqs = requests(spark, [(2026, "alpha", "Beta"), (2026, "Beta", "alpha"), (2026, "Alpha", "ALPHA"), (2026, "Alpha", "Gamma"), (2025, "1", "2"), (2026, "Nope", "2")])
    rows = {row.RequestID: row for row in sc.predict_pairs(reqs, named, features, STUB).collect()}
    assert rows[1].TeamAWinProbability + rows[2].TeamAWinProbability == pytest.approx(1.0, rel=1e-15)
    assert rows[1].PredictedWinnerID == rows[2].PredictedWinnerID == 1
    assert (rows[1].TeamAName, rows[1].TeamBName) == ("Alpha", "Beta")
    assert rows[3].Status == "same_team" and rows[3].TeamAWinProbability is None
    assert rows[4].Status == "missing_features"
    assert rows[5].Status == "no_features"
    assert rows[6].Status == "unknown_team" and rows[6].TeamAID is None and rows[6].TeamBID == 2
    expected = 1 / (1 + math.exp(-(0.3 + 0.08 * 7.0 - 0.12 * -7)))
    assert rows[1].TeamAWinProbability == pytest.approx(expected, rel=1e-12)


def test_even_probability_picks_first_named_team(spark):
    named = teams(spark, [(1, "Alpha"), (2, "Beta")])
    features = team_seasons(spark, [(2026, 1, 0.0, 1), (2026, 2, 0.0, 1)])
    even = mdl.WinModel(feature_columns=["Diff_AvgPointMargin"], coefficients=[1.0], intercept=0.0, trained_through_season=2025)
    rows = {row.RequestID: row for row in sc.predict_pairs(requests(spark, [(2026, "2", "1"), (2026, "1", "2")]), named, features, even).collect()}
    assert rows[1].TeamAWinProbability == 0.5 and rows[1].PredictedWinnerID == 2
    assert rows[2].PredictedWinnerID == 1


def holdout_rows(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["holdout_results"])


def test_holdout_audit_counts_each_rule(spark):
    results = holdout_rows(
        spark,
        [
            (2026, "R64", "East", 1, "A", 70, 2, "B", 60),
            (2026, "R64", "East", 1, "A", 70, 2, "B", 60),
            (2025, "R64", "East", 3, "C", 60, 3, "C", 60),
        ],
    )
    rules = {row.Rule: row.Violations for row in holdout_audit(results, 2026, expected_rows=67).collect()}
    assert rules == {"row_count": 1, "season": 1, "same_team": 1, "score_order": 1, "duplicate_game": 2}
    with pytest.raises(ValueError, match="duplicate_game"):
        require_holdout_audit(results, 2026)
    require_holdout_audit(results.limit(1), 2026, expected_rows=1)


def test_winner_decision_flags(spark):
    scored = spark.createDataFrame(
        [(2020, 1, 1, 2, 1, 0.5), (2020, 1, 3, 4, 1, 0.2)], "Season int, DayNum int, TeamAID bigint, TeamBID bigint, TeamAWin int, PredictedProbability double"
    )
    rows = {row.TeamAID: row for row in sc.winner_decision(scored).collect()}
    assert (rows[1].PredictedWinner, rows[1].PredictedWinnerID, rows[1].Correct) == (1, 1, 1)
    assert (rows[3].PredictedWinner, rows[3].PredictedWinnerID, rows[3].Correct) == (0, 4, 0)


def test_baseline_pairs_on_real_tables_are_complementary(spark, sf001):
    swapped = queries.read_table(spark, sf001, "pair_requests").select("RequestID", "Season", F.col("TeamB").alias("TeamA"), F.col("TeamA").alias("TeamB"))
    named = queries._teams(spark, sf001)
    features = queries._team_seasons(spark, sf001)
    forward = {r.RequestID: r for r in sc.predict_pairs(queries.read_table(spark, sf001, "pair_requests"), named, features, mdl.MARGIN_SEED_BASELINE).collect()}
    backward = {r.RequestID: r for r in sc.predict_pairs(swapped, named, features, mdl.MARGIN_SEED_BASELINE).collect()}
    assert len(forward) == queries.read_table(spark, sf001, "pair_requests").count()
    for key, row in forward.items():
        other = backward[key]
        assert row.Status == other.Status
        if row.Status == "ok":
            assert row.TeamAWinProbability + other.TeamAWinProbability == pytest.approx(1.0, abs=1e-12)


def test_suggestions_shuffle_no_candidate_pairs(spark):
    # Names of the same letters: every reference is a candidate pair with every name.
    names = ["".join(letters) for letters in itertools.islice(itertools.permutations("abcdefg"), 400)]
    named = teams(spark, [(k, name) for k, name in enumerate(names)])
    resolved = rs.resolve_teams(requests(spark, [(2026, f"{name}h", "1") for name in names[:100]]), named)
    found = rs.suggest_teams(resolved, named)
    assert shuffled_rows(found) < 5 * 500
    assert found.count() == 300

"""Requested teams compared against plain loops over the games."""

from __future__ import annotations

import pytest

from bracketry.operators import resolve as rs
from bracketry.operators.comparison import compare_requested_teams, compared_pairs, opponent_records
from bracketry.plans import queries
from bracketry.sources import read_table
from fixtures import game, games, teams
from plan_rows import shuffled_rows

REQUEST = "RequestID bigint, Season int, TeamA string, TeamB string"


def expected_row(played, season, a, b):
    if a is None or b is None or a == b:
        return (None,) * 9
    sides = [(w, l, 1, ws - ls) for s, w, ws, l, ls in played if s == season] + [(l, w, 0, ls - ws) for s, w, ws, l, ls in played if s == season]
    met = {t: {o for x, o, _, _ in sides if x == t} for t in (a, b)}
    shared = (met[a] & met[b]) - {a, b}
    wins = [sum(won for x, o, won, _ in sides if (x, o) == pair) for pair in ((a, b), (b, a))]
    common = []
    for t in (a, b):
        of = [(won, margin) for x, o, won, margin in sides if x == t and o in shared]
        common += [len(of), sum(w for w, _ in of), sum(m for _, m in of) / len(of) if of else None]
    return (*wins, len(shared), *common)


@pytest.mark.parametrize("which", ["odd", "built"])
def test_comparison_matches_plain_loops(spark, odd, which):
    if which == "odd":
        stored, found = read_table(spark, odd, "regular_games"), queries.compare_requested_teams(spark, odd).collect()
        assert len(found) == read_table(spark, odd, "pair_requests").count()
    else:
        rows = [(1, 2), (2, 1), (1, 2), (1, 3), (3, 2), (2, 3), (1, 4), (4, 5), (5, 2), (4, 1), (1, 1)]
        stored = games(spark, [game(2025, k, w, 70 + k, l, 60) for k, (w, l) in enumerate(rows)])
        asked = [("1", "two"), ("TWO", "1"), ("1", "1"), ("1", "nobody"), (None, "2"), ("4", "2"), ("5", "3"), ("1", "6")]
        requests = spark.createDataFrame([(k, 2025, a, b) for k, (a, b) in enumerate(asked)] + [(99, 1990, "1", "2")], REQUEST)
        lookup = rs.reference_lookup(teams(spark, [(1, "One"), (2, "Two"), (3, "Three"), (4, "Four"), (5, "Five"), (6, "Six")]))
        found = compare_requested_teams(requests, stored, lookup, lambda df: df.checkpoint()).collect()
        assert len(found) == 9
        assert tuple(next(r for r in found if r.RequestID == 0))[2:7] == (1, 2, 2, 1, 1)
    played = [tuple(r) for r in stored.select("Season", "WTeamID", "WScore", "LTeamID", "LScore").collect()]
    for r in found:
        assert tuple(r)[4:] == pytest.approx(expected_row(played, r.Season, r.TeamAID, r.TeamBID)), r


def test_a_team_that_meets_all_others_is_compared_by_the_few_opponents_of_each(spark):
    met = spark.range(2, 402).selectExpr("2025 as Season", "cast(1 as bigint) as WTeamID", "id as LTeamID", "70 as WScore", "60 as LScore")
    records = opponent_records(met.union(met.selectExpr("Season", "LTeamID", "LTeamID % 400 + 2", "70", "60"))).checkpoint()
    pairs = spark.range(2, 402).selectExpr("2025 as Season", "cast(1 as bigint) as Lower", "id as Higher")
    found = compared_pairs(pairs, records)
    assert shuffled_rows(found) < 20 * 400
    assert {(r.LowerMeetingWins, r.HigherMeetingWins, r.CommonOpponents) for r in found.collect()} == {(1, 0, 2)}

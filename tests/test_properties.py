"""Property checks against a plain-Python computation on random small tables."""

from __future__ import annotations

from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bracketry.operators import features as feat
from bracketry.operators import quality as qa
from bracketry.plans import jobs
from fixtures import LOSER_LINE, WINNER_LINE, game, games, seeds

# A game: season, winner, loser (drawn from few teams so repeats, self-games
# and hot teams are common), scores and whether the winner's offensive
# rebounds are missing.
game_rows = st.lists(
    st.tuples(
        st.sampled_from([2020, 2021]),
        st.integers(1, 5),
        st.integers(1, 5),
        st.integers(40, 99),
        st.integers(40, 99),
        st.booleans(),
    ),
    min_size=1,
    max_size=25,
)


def expected_features(rows):
    sides = []
    for season, w, l, ws, ls, null_or in rows:
        w_or = None if null_or else WINNER_LINE["OR"]
        sides.append((season, w, l, 1, ws, ls, w_or, WINNER_LINE["DR"]))
        sides.append((season, l, w, 0, ls, ws, LOSER_LINE["OR"], LOSER_LINE["DR"]))
    games_of = defaultdict(list)
    for side in sides:
        games_of[(side[0], side[1])].append(side)
    win_pct = {key: sum(s[3] for s in v) / len(v) for key, v in games_of.items()}
    out = {}
    for key, v in games_of.items():
        rebounds = [s[6] for s in v if s[6] is not None]
        totals = [s[6] + s[7] for s in v if s[6] is not None]
        out[key] = {
            "Games": len(v),
            "Wins": sum(s[3] for s in v),
            "AvgPointMargin": sum(s[4] - s[5] for s in v) / len(v),
            "AvgOffensiveRebounds": sum(rebounds) / len(rebounds) if rebounds else None,
            "AvgTotalRebounds": sum(totals) / len(totals) if totals else None,
            "StrengthOfSchedule": sum(win_pct[(s[0], s[2])] for s in v) / len(v),
        }
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=game_rows)
def test_team_season_features_match_plain_python(spark, rows):
    built = []
    for day, (season, w, l, ws, ls, null_or) in enumerate(rows):
        line = dict(WINNER_LINE, OR=None) if null_or else WINNER_LINE
        built.append(game(season, day, w, ws, l, ls, wline=line))
    table = feat.team_season_features(games(spark, built).repartition(3), seeds(spark, [(2020, "W01", 1)]))
    got = {(r.Season, r.TeamID): r for r in table.collect()}
    want = expected_features(rows)
    assert set(got) == set(want)
    for key, expected in want.items():
        row = got[key]
        for name, value in expected.items():
            if value is None:
                assert getattr(row, name) is None, (key, name)
            else:
                assert getattr(row, name) == pytest.approx(value, rel=1e-12), (key, name)


def test_strict_validation_fails_with_a_bounded_sample(spark, odd):
    summary = jobs.validation_summary(spark, odd)
    failed = [row.Check for row in summary.collect() if not row.Passed]
    assert failed, "the odd tables carry planted faults"
    with pytest.raises(ValueError, match="sample"):
        jobs.validation_summary(spark, odd, strict=True)


def test_unknown_ids_do_not_depend_on_partitioning(spark):
    rows = [game(2020, d, d % 7, 70, 100 + d % 3, 60) for d in range(30)]
    known = spark.createDataFrame([(t, "T", 1985, 2026) for t in range(0, 7)], "TeamID bigint, TeamName string, FirstD1Season int, LastD1Season int")
    one = sorted(r.TeamID for r in qa.unknown_team_ids(games(spark, rows).coalesce(1), games(spark, rows).limit(0), seeds(spark, []), known).collect())
    many = sorted(r.TeamID for r in qa.unknown_team_ids(games(spark, rows).repartition(6), games(spark, rows).limit(0), seeds(spark, []), known).collect())
    assert one == many == [100, 101, 102]


def test_a_team_in_a_third_of_all_games_gives_whole_results(spark):
    # Team 1 plays in every third game; the other games spread over 40 teams.
    rows = []
    for i in range(600):
        season = 2020 + i % 2
        if i % 3 == 0:
            w, l = (1, 2 + i % 40) if i % 2 == 0 else (2 + i % 40, 1)
        else:
            w, l = 2 + i % 40, 2 + (i * 7 + 1) % 40
        rows.append((season, w, l, 70 + i % 9, 60 + i % 7, i % 11 == 0))
    built = []
    for day, (season, w, l, ws, ls, null_or) in enumerate(rows):
        line = dict(WINNER_LINE, OR=None) if null_or else WINNER_LINE
        built.append(game(season, day % 130, w, ws, l, ls, wline=line))
    table = feat.team_season_features(games(spark, built).repartition(12), seeds(spark, []))
    got = {(r.Season, r.TeamID): r for r in table.collect()}
    want = expected_features(rows)
    assert set(got) == set(want)
    assert got[(2020, 1)].Games == sum(1 for r in rows if r[0] == 2020 and 1 in (r[1], r[2])) + sum(1 for r in rows if r[0] == 2020 and r[1] == r[2] == 1)
    for key, expected in want.items():
        for name, value in expected.items():
            actual = getattr(got[key], name)
            assert (actual is None) if value is None else actual == pytest.approx(value, rel=1e-12), (key, name)

"""Team-game rows and team-season features on small built tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bracketry.operators import features as feat
from bracketry.operators import matchups as mu
from bracketry.sources import read_table
from fixtures import game, games, seeds, teams, two_game_season
from plan_rows import shuffled_rows


def by_team(df):
    return {row.TeamID: row for row in df.collect()}


def test_two_game_season_record_margin_and_seed(spark):
    g, s = two_game_season(spark)
    team = by_team(feat.team_season_features(g, s))[1]
    assert (team.Games, team.Wins, team.WinPct) == (2, 1, 0.5)
    assert team.AvgPointMargin == pytest.approx(-2.5)
    assert team.SeedNumber == 1
    assert team.AvgPoints == pytest.approx(67.5)
    assert team.AvgPointsAllowed == pytest.approx(70.0)
    assert team.AvgTotalRebounds == pytest.approx(28.0)
    assert team.FieldGoalPct == pytest.approx(45 / 100)
    assert team.ThreePointPct == pytest.approx(13 / 40)
    assert team.FreeThrowPct == pytest.approx(22 / 30)
    assert team.StrengthOfSchedule == pytest.approx(0.5)


def test_feature_table_has_28_columns_in_order(spark):
    g, s = two_game_season(spark)
    df = feat.team_season_features(g, s)
    assert len(df.columns) == 28
    assert df.columns[:5] == ["Season", "TeamID", "Games", "Wins", "WinPct"]
    assert df.columns[-3:] == ["StrengthOfSchedule", "Seed", "SeedNumber"]
    assert len(feat.feature_columns(df)) == 25


def test_two_rows_per_game_and_margins_cancel(spark):
    g, _ = two_game_season(spark)
    rows = feat.team_game_rows(g)
    assert rows.count() == 2 * g.count()
    per_game = rows.groupBy("Season", "DayNum", "Points", "PointsAllowed").count()
    assert per_game.count() == 4
    assert rows.agg(F.sum("PointMargin")).first()[0] == 0


def test_meetings_are_counted_once_per_pair(spark):
    played = spark.range(0, 300, numPartitions=2).selectExpr("2025 as Season", "if(id < 150, id % 100, 100 + id % 100) as WTeamID", "if(id < 150, 100 + id % 100, id % 100) as LTeamID")
    met = feat.meetings(played)
    rows = {(r.TeamID, r.OpponentID): (r.Meetings, r.MeetingWins) for r in met.collect()}
    assert len(rows) == 200 and rows[7, 107] == (3, 2) and rows[107, 7] == (3, 1) and rows[60, 160] == (3, 1)
    assert shuffled_rows(met) == 200  # 100 pairs from each of two tasks


def test_schedule_strength_counts_repeat_opponents(spark):
    # 1 beats 2 twice, 3 beats 1, 2 beats 3.
    g = games(spark, [game(2020, 1, 1, 70, 2, 60), game(2020, 2, 1, 70, 2, 60), game(2020, 3, 3, 70, 1, 60), game(2020, 4, 2, 70, 3, 60)])
    strength = by_team(feat.schedule_strength(g))
    assert strength[1].StrengthOfSchedule == pytest.approx(7 / 18)
    assert strength[2].StrengthOfSchedule == pytest.approx(11 / 18)
    assert strength[3].StrengthOfSchedule == pytest.approx(1 / 2)


def test_seed_codes_and_unseeded_teams(spark):
    g = games(spark, [game(2020, 1, 1, 70, 2, 60), game(2020, 2, 3, 70, 4, 60)])
    s = seeds(spark, [(2020, "W16a", 1), (2020, "X01", 2), (2020, "W", 3), (2020, " x03 ", 9)])
    numbers = {row.TeamID: row.SeedNumber for row in feat.seed_numbers(s).collect()}
    assert numbers == {1: 16, 2: 1, 3: None, 9: 3}
    table = by_team(feat.team_season_features(g, s))
    assert set(table) == {1, 2, 3, 4}
    assert table[4].Seed is None and table[4].SeedNumber is None
    assert table[3].Seed == "W" and table[3].SeedNumber is None


def test_repeated_seed_codes_pick_the_smallest(spark):
    g = games(spark, [game(2020, 1, 1, 70, 2, 60)])
    s = seeds(spark, [(2020, "W05", 1), (2020, "W05", 1), (2020, "X02", 1)])
    assert by_team(feat.team_season_features(g, s))[1].Seed == "W05"


def test_zero_free_throw_attempts_give_null_rate(spark):
    line = dict(FGM=25, FGA=50, FGM3=8, FGA3=20, FTM=0, FTA=0, OR=10, DR=20, Ast=15, TO=9, Stl=5, Blk=3, PF=14)
    g = games(spark, [game(2020, 1, 1, 58, 2, 50, wline=line, lline=line)])
    rates = by_team(feat.shooting_rates(feat.team_season_totals(feat.team_game_rows(g))))
    assert rates[1].FreeThrowPct is None and rates[1].FieldGoalPct == pytest.approx(0.5)


def test_null_stats_are_skipped_in_means_and_sums(spark):
    line = dict(WINNER_NULLS)
    g = games(spark, [game(2020, 1, 1, 70, 2, 60, wline=line), game(2020, 2, 1, 70, 2, 60)])
    totals = by_team(feat.team_season_totals(feat.team_game_rows(g)))
    assert totals[1].AvgOffensiveRebounds == pytest.approx(10.0)
    assert totals[1].AvgTotalRebounds == pytest.approx(30.0)
    assert totals[1].TotalFreeThrowsMade == 12


WINNER_NULLS = dict(FGM=25, FGA=50, FGM3=8, FGA3=20, FTM=None, FTA=16, OR=None, DR=20, Ast=15, TO=9, Stl=5, Blk=3, PF=14)


def test_loser_location_swaps_and_unknown_codes(spark):
    g = games(spark, [game(2020, 1, 1, 70, 2, 60, wloc="H"), game(2020, 2, 1, 70, 2, 60, wloc="X"), game(2020, 3, 1, 70, 2, 60, wloc=" N")])
    rows = {(row.DayNum, row.Won): row.Location for row in feat.team_game_rows(g).collect()}
    assert rows[(1, 1)] == "H" and rows[(1, 0)] == "A"
    assert rows[(2, 1)] == "X" and rows[(2, 0)] is None
    assert rows[(3, 1)] == " N" and rows[(3, 0)] is None


def test_self_game_counts_twice(spark):
    g = games(spark, [game(2020, 1, 5, 70, 5, 60), game(2020, 2, 5, 70, 6, 60)])
    totals = by_team(feat.team_season_totals(feat.team_game_rows(g)))
    assert totals[5].Games == 3 and totals[5].Wins == 2


def test_results_survive_repartitioning(spark):
    g = games(spark, [game(2020, d, 1 + d % 4, 70 + d % 5, 5 + d % 3, 60, wloc="H") for d in range(40)])
    s = seeds(spark, [(2020, "W01", 1)])
    one = sorted(map(tuple, feat.team_season_features(g.coalesce(1), s).collect()))
    many = sorted(map(tuple, feat.team_season_features(g.repartition(7), s).collect()))
    assert [r[:4] for r in one] == [r[:4] for r in many]
    for a, b in zip(one, many):
        for x, y in zip(a, b):
            assert x == pytest.approx(y) if isinstance(x, float) else x == y


def test_matchup_orientation_and_names(spark):
    g, s = two_game_season(spark)
    features = feat.team_season_features(g, s)
    tourney = games(spark, [game(2025, 136, 1, 70, 2, 60)]).select("Season", "DayNum", "WTeamID", "LTeamID")
    named = teams(spark, [(1, "Alpha"), (2, "Beta")])
    oriented = mu.oriented_matchups(tourney, features, mu.dedupe_teams(named))
    row = mu.training_matchups(oriented).first()
    assert (row.TeamAID, row.TeamBID, row.TeamAWin, row.TeamAName) == (1, 2, 1, "Alpha")
    assert row.Diff_SeedNumber == -1
    assert row.Diff_AvgPoints == pytest.approx(-2.5)
    assert row.Diff_AvgPointMargin == pytest.approx(-5.0)
    assert row.Diff_Games == 0


def test_swapping_winner_flips_label_only(spark):
    tourney = games(spark, [game(2025, 136, 7, 70, 3, 60), game(2025, 136, 3, 70, 7, 60)])
    rows = sorted(mu.canonical_pairs(tourney).collect(), key=lambda r: r.TeamAWin)
    assert [(r.TeamAID, r.TeamBID, r.TeamAWin) for r in rows] == [(3, 7, 0), (3, 7, 1)]


def test_incomplete_games_name_missing_features(spark):
    g = games(spark, [game(2025, 10, 1, 70, 2, 60), game(2025, 11, 2, 70, 1, 60)])
    s = seeds(spark, [(2025, "W01", 1), (2025, "W", 2)])
    features = feat.team_season_features(g, s)
    tourney = games(spark, [game(2025, 136, 1, 70, 2, 60), game(2025, 137, 1, 70, 99, 60)])
    oriented = mu.oriented_matchups(tourney, features, teams(spark, [(1, "A"), (2, "B")]))
    missing = {row.TeamBID: row.MissingFeatures for row in mu.incomplete_matchups(oriented).collect()}
    assert missing[2] == ["SeedNumber"]
    assert len(missing[99]) == 25 and missing[99] == sorted(missing[99])
    assert mu.training_matchups(oriented).count() == 0


def test_first_listing_wins_after_repartitioning(spark, tmp_path):
    path = str(tmp_path / "teams.parquet")
    teams(spark, [(1, "Alpha"), (2, "Beta"), (1, "ALPHA"), (3, "Gamma")]).coalesce(1).write.parquet(path)
    loaded = read_table(spark, str(tmp_path), "teams", with_row_order=True).repartition(5)
    names = {row.TeamID: row.TeamName for row in mu.dedupe_teams(loaded).collect()}
    assert names == {1: "Alpha", 2: "Beta", 3: "Gamma"}

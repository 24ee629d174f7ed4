"""Profiles, distinct-team estimates and bounded previews of check failures."""

from __future__ import annotations

from pyspark.sql import functions as F

from bracketry.operators import quality as qa
from bracketry.plans import queries
from fixtures import game, games, seeds, teams


def test_approx_distinct_teams_within_five_percent(spark, sf001):
    approx = {(r.TableName, r.Season): r.ApproxTeams for r in queries.approx_distinct_teams_per_season(spark, sf001).collect()}
    for table in ["regular_games", "tourney_games"]:
        df = queries.read_table(spark, sf001, table)
        exact = df.select("Season", F.explode(F.array("WTeamID", "LTeamID")).alias("t")).groupBy("Season").agg(F.count_distinct("t").alias("n"))
        for row in exact.collect():
            assert abs(approx[(table, row.Season)] - row.n) <= 0.05 * row.n


def test_dataset_load_counts_rows_and_stored_columns(spark, odd):
    shapes = {r.TableName: (r.Rows, r.Columns) for r in queries.dataset_load(spark, odd).collect()}
    assert set(shapes) == {"teams", "regular_games", "tourney_games", "tourney_seeds", "seasons", "rankings"}
    assert shapes["teams"] == (queries.read_table(spark, odd, "teams").count(), 4)
    assert shapes["regular_games"][1] == 34


def test_load_and_profile_reports_unknown_ids_on_every_row(spark, odd):
    rows = queries.load_and_profile_dataset(spark, odd).collect()
    unknown = queries.unknown_team_ids(spark, odd).count()
    assert len(rows) == 5 and all(r.UnknownTeamIDs == unknown for r in rows)
    teams_row = next(r for r in rows if r.TableName == "teams")
    assert teams_row.SeasonRange is None and teams_row.FirstSeason is None


def test_violation_preview_is_bounded_and_ordered(spark):
    unknown = spark.createDataFrame([(i,) for i in range(30, 0, -1)], "TeamID bigint")
    incomplete = spark.createDataFrame(
        [(2020, 140 - i, 1, 2, ["SeedNumber"]) for i in range(8)], "Season int, DayNum int, TeamAID bigint, TeamBID bigint, MissingFeatures array<string>"
    )
    rows = qa.violation_preview(unknown, incomplete).collect()
    ids = [(r.Position, r.TeamID) for r in rows if r.Check == "unknown_team_ids"]
    assert ids == [(i, i) for i in range(1, 11)]
    days = [(r.Position, r.DayNum) for r in rows if r.Check == "incomplete_matchups"]
    assert days == [(1, 133), (2, 134), (3, 135), (4, 136), (5, 137)]


def test_duplicate_keys_count_rows_and_distinct_values(spark):
    s = seeds(spark, [(2020, "W01", 1), (2020, "W01", 1), (2020, "w01", 1), (2020, "X02", 2)])
    t = teams(spark, [(1, "Alpha"), (1, "ALPHA"), (2, "Beta")])
    rows = {(r.TableName, r.TeamID): (r.Season, r.Rows, r.DistinctValues) for r in qa.duplicate_keys(s, t).collect()}
    assert rows == {("tourney_seeds", 1): (2020, 3, 2), ("teams", 1): (None, 2, 2)}


def test_unknown_ids_ignore_rankings_and_repeat_once(spark):
    g = games(spark, [game(2020, 1, 1, 70, 50, 60), game(2020, 2, 1, 70, 50, 60)])
    t = teams(spark, [(1, "Alpha")])
    ids = [r.TeamID for r in qa.unknown_team_ids(g, g.limit(0), seeds(spark, [(2020, "W01", 60)]), t).collect()]
    assert sorted(ids) == [50, 60]

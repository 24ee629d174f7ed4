"""Joins on a team that takes part in most rows are split over several tasks."""

from __future__ import annotations

import pytest

from bracketry.operators import features as feat
from bracketry.operators import matchups as mu
from bracketry.operators import resolve as rs
from fixtures import teams

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture()
def small_partitions(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def hot_games(spark):
    """60,000 games; team 1 plays in nine of ten."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "2025 as Season", "cast(id % 120 as int) as DayNum", "if(id % 10 = 0, 2 + id % 50, 1) as WTeamID", "70 as WScore", "60 + id % 300 as LTeamID", "cast(id % 60 as int) as LScore"
    )


def plan_of(df):
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("operator", ["opponent_join", "team_names", "resolve_teams"])
def test_hot_team_joins_are_split(spark, small_partitions, operator):
    games = hot_games(spark).checkpoint()
    listed = teams(spark, [(k, f"Team {k}") for k in range(1, 400)])
    if operator == "opponent_join":
        found = feat.game_opponents(games, feat.season_win_rates(games).checkpoint())
    elif operator == "team_names":
        found = mu.team_names(mu.canonical_pairs(games), mu.dedupe_teams(listed).checkpoint())
    else:
        requests = games.selectExpr("cast(DayNum as bigint) as RequestID", "Season", "concat('Team ', WTeamID) as TeamA", "concat('team ', WTeamID) as TeamB")
        found = rs.resolve_teams(requests, None, lookup=rs.reference_lookup(listed).checkpoint())
    assert "skew=true" in plan_of(found)

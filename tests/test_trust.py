"""Accuracy of ranking systems on built games."""

from __future__ import annotations

import pytest

from bracketry.operators.trust import ranking_accuracy
from plan_rows import shuffled_rows


@pytest.fixture()
def shuffled_joins(spark):
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {name: spark.conf.get(name, None) for name in names}
    for name in names:
        spark.conf.set(name, "-1")
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_joins_hold_no_row_per_game_and_system(spark, shuffled_joins):
    games = spark.range(0, 400, numPartitions=1).selectExpr("2025 as Season", "cast(10 + id % 50 as int) as DayNum", "id % 20 as WTeamID", "20 + id div 20 as LTeamID")
    ranks = spark.range(0, 40 * 40, numPartitions=1).selectExpr("2025 as Season", "cast(5 + 30 * (id % 2) as int) as RankingDayNum", "concat(' S', id div 40) as SystemName", "id % 40 as TeamID", "cast(id % 40 as int) as OrdinalRank")
    found = ranking_accuracy(games, ranks, lambda df: df.checkpoint())
    rows = found.collect()
    assert {r.SystemName for r in rows} == {f"s{k}" for k in range(40)} and all(r.Accuracy == 1.0 for r in rows)
    # Each of the 40 systems ranks even teams from day 5 and odd ones from day 35.
    days = [(10 + k % 50, k % 20, 20 + k // 20) for k in range(400)]
    assert {r.Games for r in rows} == {sum(day >= 35 or (w % 2 == 0 and l % 2 == 0) for day, w, l in days)}
    assert shuffled_rows(found) < 2_500

"""Physical plans keep the shape the operators are designed for."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from bracketry.operators import features as feat
from bracketry.plans import queries
from bracketry.sources import read_table


def plan_of(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_schedule_strength_reads_only_team_columns(spark, sf001):
    plan = plan_of(feat.schedule_strength(read_table(spark, sf001, "regular_games")))
    assert read_schemas(plan) and all(schema == "Season:int,WTeamID:bigint,LTeamID:bigint" for schema in read_schemas(plan))


def test_opponent_and_enrichment_scans_read_no_box_scores(spark, sf001):
    for query in (queries.opponent_join, queries.feature_enrichment):
        schemas = read_schemas(plan_of(query(spark, sf001)))
        assert schemas and all(len(schema.split(",")) <= 6 for schema in schemas)


def test_enrichment_sorts_meetings_in_a_fixed_number_of_partitions(spark, sf001):
    plan = plan_of(queries.feature_enrichment(spark, sf001))
    assert re.search(r"hashpartitioning\(Season#\d+, OpponentID#\d+L, \d+\), REPARTITION_BY_NUM", plan)


def test_games_are_dealt_by_pair_before_they_are_counted(spark, sf001):
    games = read_table(spark, sf001, "regular_games")
    for found in (feat.schedule_strength(games), feat.season_win_rates(games)):
        tree = plan_of(found).split("\n\n")[0]
        below = tree[tree.rindex("Exchange") :]
        assert "HashAggregate" not in below and "Scan parquet" in below
        assert re.search(r"hashpartitioning\(Season#\d+, CASE WHEN .*, \d+\), REPARTITION_BY_NUM", plan_of(found))


def test_feature_table_scans_skip_unused_columns(spark, sf001):
    plan = plan_of(queries.team_season_features(spark, sf001))
    for schema in read_schemas(plan):
        assert "DayNum" not in schema and "NumOT" not in schema and "WLoc" not in schema


def test_totals_combine_before_the_shuffle(spark, sf001):
    plan = plan_of(queries.team_season_totals(spark, sf001))
    assert "partial_count" in plan and "partial_avg" in plan


def test_single_season_features_push_the_season_into_the_scan(spark, sf001):
    games = read_table(spark, sf001, "regular_games").where(F.col("Season") == 2026)
    seeds = read_table(spark, sf001, "tourney_seeds").where(F.col("Season") == 2026)
    plan = plan_of(feat.team_season_features(games, seeds))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert pushed and all("EqualTo(Season,2026)" in filters for filters in pushed)

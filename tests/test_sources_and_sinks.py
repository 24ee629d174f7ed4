"""Reading by column name, stored tables and reports, and whole jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bracketry.operators import features as feat
from bracketry.operators import model as mdl
from bracketry.plans import jobs, queries
from bracketry.schemas import TABLE_SCHEMAS
from bracketry.sources import (
    is_complete,
    read_games_csv,
    read_holdout,
    read_record,
    read_table,
    write_record,
)
from compare import assert_same_rows
from fixtures import game, games


def test_csv_binds_columns_by_name_and_keeps_extras(spark, scratch):
    df = games(spark, [game(2020, 1, 1, 70, 2, 60, wloc=" N"), game(2020, 2, 3, 71, 4, 61, wloc=None)])
    path = f"{scratch}/games"
    reordered = df.select(*reversed(df.columns), F.lit("x").alias("Note"))
    reordered.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    read = read_games_csv(spark, path)
    assert read.columns == [*df.columns, "Note"]
    assert read.schema["WTeamID"].dataType == TABLE_SCHEMAS["regular_games"]["WTeamID"].dataType
    assert_same_rows(read.toPandas(), reordered.select(*df.columns, "Note").toPandas())


def test_csv_missing_columns_and_files_fail(spark, scratch):
    path = f"{scratch}/narrow"
    spark.createDataFrame([(2020, 1)], "Season int, DayNum int").write.option("header", True).csv(path)
    with pytest.raises(ValueError, match="LScore, LTeamID, NumOT, WLoc, WScore, WTeamID"):
        read_games_csv(spark, path)
    with pytest.raises(FileNotFoundError):
        read_games_csv(spark, f"{scratch}/absent")


def test_holdout_blank_text_becomes_empty_string(spark):
    rows = spark.createDataFrame([(1, 2026, "Final Four", None, 5, "A", 70, 6, "B", 60)], "Extra int, Season int, Round string, Region string, WTeamID bigint, WTeamName string, WScore int, LTeamID bigint, LTeamName string, LScore int")
    read = read_holdout(rows)
    assert read.columns == [f.name for f in TABLE_SCHEMAS["holdout_results"].fields]
    assert read.first().Region == ""
    with pytest.raises(ValueError, match="LScore, Round"):
        read_holdout(rows.drop("Round", "LScore"))


def test_training_table_is_reused_only_when_complete(spark, sf001, scratch):
    path = f"{scratch}/training"
    os.makedirs(path)
    # Leftovers of a stopped run: a part file but no commit marker.
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{scratch}/partial")
    for name in os.listdir(f"{scratch}/partial"):
        if name.startswith("part-"):
            os.link(f"{scratch}/partial/{name}", f"{path}/{name}")
    assert not is_complete(spark, path)
    built = jobs.training_read_or_build(spark, sf001, path)
    assert is_complete(spark, path) and "Diff_Games" in built.columns
    again = jobs.training_read_or_build(spark, sf001, path)
    assert_same_rows(again.toPandas(), built.toPandas())
    assert_same_rows(built.toPandas(), queries.training_matchups(spark, sf001).toPandas())


def test_feature_sink_round_trip_partitioned_by_season(spark, sf001, scratch):
    tables = jobs.build_feature_tables(spark, sf001, f"{scratch}/features", f"{scratch}/matchups")
    assert any(name.startswith("Season=") for name in os.listdir(f"{scratch}/features"))
    expected = queries.team_season_features(spark, sf001)
    # Stored columns come back nullable; names, order and types are kept.
    assert [(f.name, f.dataType) for f in tables.team_seasons.schema] == [(f.name, f.dataType) for f in expected.schema]
    assert_same_rows(tables.team_seasons.toPandas(), expected.toPandas())
    assert_same_rows(tables.matchups.toPandas(), queries.training_matchups(spark, sf001).toPandas())
    one_season = jobs.read_features(spark, f"{scratch}/features").where("Season = 2020")
    assert one_season.count() == expected.where("Season = 2020").count()


def test_upsert_replaces_only_changed_seasons(spark, sf001, scratch):
    path = f"{scratch}/features"
    all_games = read_table(spark, sf001, "regular_games")
    seeds = read_table(spark, sf001, "tourney_seeds")
    fewer = all_games.where(~((F.col("Season") == 2026) & (F.col("DayNum") > 70)))
    jobs.write_features(feat.team_season_features(fewer, seeds), path)
    untouched = sorted(os.listdir(f"{path}/Season=2010"))
    jobs.upsert_season_features(spark, all_games, seeds, path, [2026])
    result = jobs.upsert_season_features(spark, all_games, seeds, path, [2026])
    assert sorted(os.listdir(f"{path}/Season=2010")) == untouched
    assert_same_rows(result.toPandas(), queries.team_season_features(spark, sf001).toPandas())


def test_upsert_empties_a_season_without_games(spark, sf001, scratch):
    path = f"{scratch}/features"
    games, seeds = read_table(spark, sf001, "regular_games"), read_table(spark, sf001, "tourney_seeds")
    jobs.write_features(feat.team_season_features(games, seeds), path)
    fewer = games.where("Season != 2012")
    result = jobs.upsert_season_features(spark, fewer, seeds, path, [2012, 2013])
    assert_same_rows(result.toPandas(), feat.team_season_features(fewer, seeds).toPandas())


def test_model_save_metadata(spark, sf001):
    meta = queries.model_save(spark, sf001).first()
    assert meta.feature_columns == sorted(meta.feature_columns) and len(meta.feature_columns) == 25
    assert meta.target_column == "TeamAWin"
    assert meta.training_rows == queries.training_matchups(spark, sf001).count()


def test_holdout_job_refuses_a_model_trained_on_the_holdout_season(spark, scratch):
    late = mdl.WinModel(feature_columns=["Diff_AvgPointMargin"], coefficients=[0.1], intercept=0.0, trained_through_season=2026)
    with pytest.raises(ValueError):
        jobs.evaluate_holdout_season(spark, f"{scratch}/no-such-folder", late, f"{scratch}/features", f"{scratch}/report")


def test_summary_record_is_one_json_object(spark, scratch):
    record = spark.createDataFrame([(5, 100, 0.5)], "TestSeasons int, TestRows bigint, Accuracy double")
    write_record(record, f"{scratch}/summary")
    parts = [n for n in os.listdir(f"{scratch}/summary") if n.startswith("part-")]
    assert len(parts) == 1
    with open(f"{scratch}/summary/{parts[0]}") as handle:
        assert len(handle.read().strip().splitlines()) == 1
    assert read_record(spark, f"{scratch}/summary", record.schema).first().TestRows == 100


def test_loaded_model_has_the_fitted_coefficients(spark, sf001):
    loaded = {r.Feature: r.Coefficient for r in queries.model_load(spark, sf001).collect()}
    fitted = {r.Feature: r.Coefficient for r in queries.fit_win_model(spark, sf001).collect()}
    assert set(loaded) == set(fitted) and len(loaded) == 26
    for name, value in fitted.items():
        assert loaded[name] == pytest.approx(value, rel=1e-9, abs=1e-12)

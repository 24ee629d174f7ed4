"""Streams give the batch answer, also across a stop and restart."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from bracketry.operators import model as mdl
from bracketry.operators import scoring as sc
from bracketry.plans import queries
from bracketry.streaming import daily, records
from bracketry.streaming import scoring as stream_scoring
from bracketry.streaming.sources import stream_table
from compare import assert_same_rows
from fixtures import game, games


def batch_records(games):
    return records.season_record_updates(games)


def split_table(spark, folder, table, target, parts, seed=7):
    """Copy a table into ``parts`` files in shuffled order, as ``<target>/<table>.parquet/``."""
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    shuffled = df.withColumn("_k", F.rand(seed)).orderBy("_k").drop("_k")
    shuffled.repartition(parts).write.mode("overwrite").parquet(f"{target}/{table}.parquet")


def test_season_records_match_batch_after_restart(spark, odd, scratch):
    source = f"{scratch}/source"
    games = spark.read.parquet(f"{odd}/regular_games.parquet")
    first, second = games.randomSplit([0.5, 0.5], seed=3)
    first.repartition(3).write.parquet(f"{source}/regular_games.parquet")
    out, ckpt = f"{scratch}/records", f"{scratch}/checkpoint"
    records.start_season_records(stream_table(spark, source, "regular_games", files_per_trigger=1), out, ckpt).awaitTermination()
    # New files arrive, including late rows for early seasons; the stream resumes from its checkpoint.
    second.repartition(4).write.mode("append").parquet(f"{source}/regular_games.parquet")
    records.start_season_records(stream_table(spark, source, "regular_games", files_per_trigger=2), out, ckpt).awaitTermination()
    # A restart with nothing new changes nothing.
    records.start_season_records(stream_table(spark, source, "regular_games"), out, ckpt).awaitTermination()
    actual = records.read_season_records(spark, out).toPandas()
    expected = batch_records(queries.read_table(spark, odd, "regular_games")).select(*records.RECORD_COLUMNS).toPandas()
    assert_same_rows(actual, expected)


def test_self_games_count_twice_in_records(spark):
    games = spark.createDataFrame([(2020, 5, 70, 5, 60), (2020, 5, 70, 6, 60)], "Season int, WTeamID bigint, WScore int, LTeamID bigint, LScore int")
    rows = {row.TeamID: row for row in records.season_record_updates(games).collect()}
    assert (rows[5].Games, rows[5].Wins, rows[5].PointsFor, rows[5].PointsAgainst) == (3, 2, 200, 190)


def test_streamed_requests_match_batch_scoring(spark, odd, scratch):
    split_table(spark, odd, "pair_requests", f"{scratch}/source", 4)
    teams = queries._teams(spark, odd)
    features = queries._team_seasons(spark, odd)
    lookups = stream_scoring.store_lookups(spark, teams, features, f"{scratch}/static")
    out, ckpt = f"{scratch}/scores", f"{scratch}/checkpoint"
    stream = stream_table(spark, f"{scratch}/source", "pair_requests", files_per_trigger=1)
    stream_scoring.start_request_scoring(stream, lookups, mdl.MARGIN_SEED_BASELINE, out, ckpt).awaitTermination()
    stream_scoring.start_request_scoring(stream, lookups, mdl.MARGIN_SEED_BASELINE, out, ckpt).awaitTermination()
    actual = spark.read.parquet(out).toPandas()
    expected = sc.predict_pairs(queries.read_table(spark, odd, "pair_requests"), teams, features, mdl.MARGIN_SEED_BASELINE).toPandas()
    assert actual["RequestID"].is_unique
    assert_same_rows(actual[list(expected.columns)], expected)


def test_compacted_records_equal_the_full_log(spark, odd, scratch):
    source = f"{scratch}/source"
    games = spark.read.parquet(f"{odd}/regular_games.parquet")
    first, second = games.randomSplit([0.6, 0.4], seed=5)
    first.repartition(3).write.parquet(f"{source}/regular_games.parquet")
    out, ckpt = f"{scratch}/records", f"{scratch}/checkpoint"
    records.start_season_records(stream_table(spark, source, "regular_games", files_per_trigger=1), out, ckpt).awaitTermination()
    covered = records.compact_season_records(spark, out, f"{scratch}/snapshot")
    second.repartition(2).write.mode("append").parquet(f"{source}/regular_games.parquet")
    records.start_season_records(stream_table(spark, source, "regular_games", files_per_trigger=1), out, ckpt).awaitTermination()
    assert covered >= 2
    combined = records.read_season_records(spark, out, f"{scratch}/snapshot").toPandas()
    expected = batch_records(queries.read_table(spark, odd, "regular_games")).select(*records.RECORD_COLUMNS).toPandas()
    assert_same_rows(combined, expected)
    records.compact_season_records(spark, out, f"{scratch}/snapshot2", f"{scratch}/snapshot")
    assert_same_rows(records.read_season_records(spark, out, f"{scratch}/snapshot2").toPandas(), expected)


def test_daily_records_correct_later_days(spark, odd, scratch):
    source = f"{scratch}/source"
    games = spark.read.parquet(f"{odd}/regular_games.parquet")
    first, second = games.randomSplit([0.5, 0.5], seed=11)
    first.repartition(3).write.parquet(f"{source}/regular_games.parquet")
    out, ckpt = f"{scratch}/daily", f"{scratch}/checkpoint"
    daily.start_daily_records(stream_table(spark, source, "regular_games", files_per_trigger=1), out, ckpt).awaitTermination()
    second.repartition(3).write.mode("append").parquet(f"{source}/regular_games.parquet")
    for _ in range(2):  # the second start finds nothing new
        daily.start_daily_records(stream_table(spark, source, "regular_games", files_per_trigger=2), out, ckpt).awaitTermination()
    days = records.season_record_updates(queries.read_table(spark, odd, "regular_games"), daily.KEYS)
    actual = daily.read_daily_records(spark, out).toPandas()
    assert_same_rows(actual, daily.running_records(days).toPandas())
    last = actual.sort_values("DayNum").groupby(["Season", "TeamID"], as_index=False).last()
    expected = batch_records(queries.read_table(spark, odd, "regular_games")).toPandas()
    assert_same_rows(last[records.RECORD_COLUMNS], expected[records.RECORD_COLUMNS])


def test_daily_records_need_no_state_store(spark, scratch):
    games(spark, [game(2025, 10, 1, 70, 2, 60)]).write.parquet(f"{scratch}/source/regular_games.parquet")
    daily.start_daily_records(stream_table(spark, f"{scratch}/source", "regular_games"), f"{scratch}/daily", f"{scratch}/checkpoint").awaitTermination()
    assert daily.read_daily_records(spark, f"{scratch}/daily").count() == 2
    assert (Path(scratch) / "checkpoint" / "offsets").exists() and not (Path(scratch) / "checkpoint" / "state").exists()

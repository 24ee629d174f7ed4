"""Importing text files, and setting aside rows that strict loading refuses."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from bracketry.operators.features import team_season_features
from bracketry.operators.profile import column_profile
from bracketry.plans import jobs, queries
from bracketry.schemas import TABLE_SCHEMAS
from bracketry.sources import read_table
from bracketry.sources.tables import CORE_TABLES, read_table_csv
from compare import assert_same_rows
from fixtures import game, games, seeds, teams

NAMES = ["a,b", 'say "no"', "two\nlines", " blank ", "back\\slash", "é", "\r\nx", '"', "tab\t", "'", "\\\"", "#x"]


def write_csv(df, path):
    df.select(*reversed(df.columns), F.lit("more").alias("Extra")).repartition(2).write.options(
        header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)


def test_import_keeps_every_value(spark, odd, scratch):
    tables = {name: read_table(spark, odd, name) for name in [*CORE_TABLES, "rankings"]}
    tables["teams"] = tables["teams"].unionByName(spark.createDataFrame([(k, n, 1985, None) for k, n in enumerate(NAMES)], TABLE_SCHEMAS["teams"]))
    for name, df in tables.items():
        write_csv(df, f"{scratch}/csv/{name}.csv")
    profile = jobs.import_csv_dataset(spark, f"{scratch}/csv", f"{scratch}/stored").where("ColumnName <> 'Extra'").toPandas()
    blank = {n: df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else c for c, t in df.dtypes]) for n, df in tables.items()}
    assert_same_rows(profile, column_profile(blank).toPandas())
    stored = read_table(spark, f"{scratch}/stored", "teams")
    assert {r.TeamName for r in stored.where("TeamID < 100").collect()} == set(NAMES)


def test_import_names_what_is_missing(spark, scratch):
    with pytest.raises(FileNotFoundError):
        jobs.import_csv_dataset(spark, f"{scratch}/none", f"{scratch}/stored")
    spark.createDataFrame([(1, 2)], "TeamID bigint, Other int").write.option("header", True).csv(f"{scratch}/csv/teams.csv")
    with pytest.raises(ValueError, match="FirstD1Season, LastD1Season, TeamName"):
        jobs.import_csv_dataset(spark, f"{scratch}/csv", f"{scratch}/stored")


@pytest.mark.parametrize("name, shared", [("Team, A", True), ("", True), ("two\nlines", False), ('a "b"', False), ("a\rb", False), ('",\n,"', False)])
def test_tasks_share_a_file_unless_a_value_may_break_its_line(spark, scratch, name, shared):
    listed = teams(spark, [(k, name if k == 700 else f"Team {k}") for k in range(2000)])
    listed.coalesce(1).write.options(header=True, escape='"').csv(f"{scratch}/teams.csv")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        found = read_table_csv(spark, f"{scratch}/teams.csv", "teams")
        assert (found.rdd.getNumPartitions() > 1) == shared
        assert {r.TeamID: r.TeamName for r in found.collect()} == {k: (name or None) if k == 700 else f"Team {k}" for k in range(2000)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def store(spark, folder, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")


def test_each_row_is_accepted_or_set_aside(spark, scratch):
    source = f"{scratch}/in"
    regular = [game(2025, 10, 1, 70, 2, 60), game(2025, 11, 2, 70, 1, 60), game(2025, 12, 1, 70, 9, 60), game(2025, 12, 1, 70, 9, 60), game(2025, 13, 3, 70, 1, 60)]
    tourney = [game(2025, 134, 1, 70, 2, 60), game(2025, 134, 3, 70, 1, 60), game(2025, 135, 9, 70, 3, 60), game(2024, 134, 1, 70, 2, 60)]
    seeded = [(2025, "W01", 1), (2025, "W01", 1), (2025, "W02", 2), (2025, "X01", 3), (2025, "x01", 3), (2025, "Y01", 9), (2025, "Y02", 9)]
    store(spark, source, teams=teams(spark, [(1, "A"), (2, "B"), (3, "C")]), regular_games=games(spark, regular), tourney_games=games(spark, tourney), tourney_seeds=seeds(spark, seeded), seasons=spark.createDataFrame([], TABLE_SCHEMAS["seasons"]))
    paths = [f"{scratch}/{n}" for n in ("aside", "features", "matchups")]
    rows = [tuple(r) for r in jobs.quarantine_and_build_features(spark, source, *paths).collect()]
    assert Counter(rows) == Counter(
        [("regular_games", "unknown_team", 2025, 12, 1, 9, None)] * 2
        + [("tourney_games", "incomplete_features", 2025, 134, 3, 1, None), ("tourney_games", "unknown_team", 2025, 135, 9, 3, None)]
        + [("tourney_games", "incomplete_features", 2024, 134, 1, 2, None)]
        + [("tourney_seeds", "conflicting_seed", 2025, None, 3, None, code) for code in ("X01", "x01")]
        + [("tourney_seeds", "unknown_team", 2025, None, 9, None, code) for code in ("Y01", "Y02")]
    )
    expected = team_season_features(games(spark, [g for g in regular if g[4] != 9]), seeds(spark, seeded[:3]))
    assert_same_rows(jobs.read_features(spark, paths[1]).toPandas(), expected.toPandas())
    assert spark.read.parquet(paths[2]).count() == 1
    with pytest.raises(ValueError, match="9 input rows"):
        jobs.quarantine_and_build_features(spark, source, *[f"{p}-strict" for p in paths], strict=True)


def test_stored_tables_add_up(spark, sf001):
    refused = {r.TableName: r["count"] for r in queries.quarantine_and_build_features(spark, sf001).groupBy("TableName").count().collect()}
    assert 0 < refused["tourney_games"] < read_table(spark, sf001, "tourney_games").count()

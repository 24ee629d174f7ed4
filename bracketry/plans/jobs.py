"""Whole jobs: load and validate, build features, train and backtest, predict,
evaluate a held-out season and refresh stored features.

Each job takes its input folder and output locations as arguments. Tables
that later steps read several times (the feature table, the training table)
are written to storage and read back, which cuts their lineage: a lost
executor costs a re-read of stored files, not a rebuild from raw games.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketry.operators import backtest as bt
from bracketry.operators import features as feat
from bracketry.operators import forecast as fc
from bracketry.operators import form as fm
from bracketry.operators import holdout as ho
from bracketry.operators import matchups as mu
from bracketry.operators import model as mdl
from bracketry.operators import profile as pf
from bracketry.operators import quality as qa
from bracketry.operators import quarantine as qu
from bracketry.operators import resent as rg
from bracketry.operators import resolve as rs
from bracketry.operators import scoring as sc
from bracketry.schemas import FEATURE_TABLE_SCHEMA
from bracketry.sources import (
    Dataset,
    is_complete,
    load_dataset,
    read_delimited,
    read_holdout,
    read_table,
    read_table_csv,
    report_unknown_team_ids,
    table_path,
    write_delimited,
    write_record,
    write_table,
)
from bracketry.sources.tables import CORE_TABLES

log = logging.getLogger(__name__)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for tables that several branches of a plan read (the feature table
    joined to both sides of every game): without it each branch would rescan
    and reshuffle the raw games. The checkpoint is reliable storage, so a lost
    executor does not force a rebuild.
    """
    return df.checkpoint(eager=True)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored team-season table (partitioned by Season) in column order."""
    stored = spark.read.schema(FEATURE_TABLE_SCHEMA).parquet(path)
    return stored.select(*[field.name for field in FEATURE_TABLE_SCHEMA.fields])


def write_features(features: DataFrame, path: str) -> None:
    """Replace the stored feature table, one folder per season.

    Rows are range-partitioned on (Season, TeamID) first, so each task holds
    a contiguous block of seasons and writes to one or two season folders:
    few files per season, while the write stays spread over many tasks
    (a shuffle on the few season values alone would not be).
    """
    write_table(features.repartitionByRange("Season", "TeamID"), path, partition_by=["Season"])


def report_incomplete(oriented: DataFrame, sample: int = 5) -> int:
    """Log how many tournament games lack features, with the first few."""
    incomplete = mu.incomplete_matchups(oriented)
    count = incomplete.count()
    if count:
        first = [row.asDict() for row in incomplete.orderBy("Season", "DayNum", "TeamAID", "TeamBID").limit(sample).collect()]
        log.warning("%d tournament games lack regular-season features and are left out; first: %s", count, first)
    return count


def store_training_matchups(data: Dataset, team_seasons: DataFrame, path: str) -> None:
    """Orient every tournament game once, report the incomplete ones, store the rest.

    The oriented table is persisted while the report and the write both read
    it, so the feature joins run once.
    """
    oriented = mu.oriented_matchups(data.tourney_games, team_seasons, materialize(mu.dedupe_teams(data.teams))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report_incomplete(oriented)
        write_table(mu.training_matchups(oriented), path)
    finally:
        oriented.unpersist()


@dataclass(frozen=True)
class FeatureTables:
    team_seasons: DataFrame
    matchups: DataFrame
    features_path: str
    matchups_path: str


def build_feature_tables(spark: SparkSession, data_dir: str, features_path: str, matchups_path: str) -> FeatureTables:
    """Load and validate raw tables, build both feature tables and store them.

    Unknown team IDs and games lacking features are reported (logged with a
    bounded sample); incomplete games are left out of the training table.
    Both outputs replace whatever was at their locations and are returned as
    read back from storage.
    """
    data = load_dataset(spark, data_dir)
    report_unknown_team_ids(qa.unknown_team_ids(data.regular_games, data.tourney_games, data.tourney_seeds, data.teams))
    write_features(feat.team_season_features(data.regular_games, data.tourney_seeds), features_path)
    team_seasons = read_features(spark, features_path)
    store_training_matchups(data, team_seasons, matchups_path)
    return FeatureTables(team_seasons, spark.read.parquet(matchups_path), features_path, matchups_path)


def import_csv_dataset(spark: SparkSession, csv_dir: str, target_dir: str) -> DataFrame:
    """Store ``<csv_dir>/<table>.csv`` for every table as typed tables under ``target_dir``; returns their column profile.

    All files and their headers are checked before anything is written.
    Unknown team IDs are reported.
    """
    tables = {name: read_table_csv(spark, f"{csv_dir.rstrip('/')}/{name}.csv", name) for name in [*CORE_TABLES, "rankings"]}
    for name, df in tables.items():
        write_table(df, table_path(target_dir, name))
    data = load_dataset(spark, target_dir)
    report_unknown_team_ids(qa.unknown_team_ids(data.regular_games, data.tourney_games, data.tourney_seeds, data.teams))
    return pf.column_profile({name: read_table(spark, target_dir, name) for name in tables})


def quarantine_and_build_features(
    spark: SparkSession, data_dir: str, set_aside_path: str, features_path: str, matchups_path: str, *, strict: bool = False, sample: int = 5
) -> DataFrame:
    """Set aside every row that strict loading refuses and build both feature tables from the rest.

    Returns the stored rows set aside, each with the first reason that applies.
    Strict mode stores nothing if there are any: it raises ``ValueError`` with
    their number and a few of them.
    """
    data = load_dataset(spark, data_dir)
    unknown = materialize(qa.unknown_team_ids(data.regular_games, data.tourney_games, data.tourney_seeds, data.teams))
    regular = qu.checked_games(data.regular_games, unknown)
    seeds = materialize(qu.checked_seeds(data.tourney_seeds, unknown, materialize(qu.conflicting_seeds(data.tourney_seeds))))
    team_seasons = materialize(feat.team_season_features(qu.accepted(regular), qu.accepted(seeds)))
    tourney = materialize(qu.checked_matchups(qu.checked_games(data.tourney_games, unknown), team_seasons))
    refused = qu.set_aside({"regular_games": regular, "tourney_games": tourney, "tourney_seeds": seeds})
    if strict:
        first = [row.asDict() for row in refused.orderBy("TableName", "Season", "DayNum", "TeamID").limit(sample).collect()]
        if first:
            raise ValueError(f"{refused.count()} input rows would be set aside, among them: {first}")
    write_table(refused, set_aside_path)
    write_features(team_seasons, features_path)
    store_training_matchups(replace(data, tourney_games=qu.accepted(tourney)), team_seasons, matchups_path)
    return spark.read.parquet(set_aside_path)


def merge_resent_games(
    spark: SparkSession, data_dir: str, merged_path: str, superseded_path: str, features_path: str, max_differences: int = 3
) -> DataFrame:
    """Merge repeated and corrected reports into one row per game; store games, superseded reports and features.

    Returns the stored games with the number of reports behind each.
    """
    reports = read_table(spark, data_dir, "regular_games", with_row_order=True)
    single, several = rg.split_reports(reports, materialize)
    versions = materialize(rg.report_versions(several))
    grouped = materialize(rg.same_games(versions, max_differences, materialize))
    alone = single.select(*rg.GAME_COLUMNS, F.lit(1).cast("bigint").alias("Reports"))
    write_table(alone.unionByName(rg.merged_games(grouped)), merged_path)
    write_table(rg.superseded_reports(grouped), superseded_path)
    merged = spark.read.parquet(merged_path)
    write_features(feat.team_season_features(merged, read_table(spark, data_dir, "tourney_seeds")), features_path)
    return merged


def training_read_or_build(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """The stored training table when a complete copy exists, else build and store it.

    A copy counts as complete only when its write committed, so the remains
    of a stopped run are rebuilt rather than reused. There is no staleness
    check.
    """
    if not is_complete(spark, path):
        data = load_dataset(spark, data_dir)
        team_seasons = materialize(feat.team_season_features(data.regular_games, data.tourney_seeds))
        store_training_matchups(data, team_seasons, path)
    return spark.read.parquet(path)


def train_and_backtest(
    spark: SparkSession,
    data_dir: str,
    training_path: str,
    report_dir: str,
    model_path: str,
    test_seasons: list[int] | None = None,
) -> tuple[bt.BacktestResult, mdl.WinModel]:
    """Backtest on the latest seasons, fit the final model on all rows, store both.

    Writes predictions and season metrics as headed delimited tables and the
    pooled summary as one JSON object under ``report_dir``; saves the final
    model with its metadata at ``model_path``.
    """
    training = training_read_or_build(spark, data_dir, training_path)
    result = bt.walk_forward_backtest(training, test_seasons, include_final=True)
    write_backtest_report(result, report_dir)
    mdl.save_model(spark, result.final_model, model_path)
    return result, result.final_model


def tune_win_model(spark: SparkSession, training: DataFrame, model_path: str, strengths: list[float]) -> DataFrame:
    """Backtest every regularisation strength and store the final model with the best, all fitted in shared passes."""
    scores, best = bt.compare_strengths(training, strengths)
    mdl.save_model(spark, best, model_path)
    return scores


def backtest_regular_season(games: DataFrame, training_path: str) -> bt.BacktestResult:
    """Store every regular-season game with both teams' form before it, then backtest on those rows."""
    # Both joins read the stored form, which is computed once.
    write_table(fm.form_matchups(games, materialize(fm.form_before_day(games))), training_path)
    return bt.walk_forward_backtest(games.sparkSession.read.parquet(training_path))


def write_backtest_report(result: bt.BacktestResult, report_dir: str) -> None:
    write_delimited(result.season_metrics, f"{report_dir}/season_metrics")
    write_delimited(result.predictions, f"{report_dir}/predictions")
    write_record(result.summary, f"{report_dir}/summary")


def predict_requested_games(
    spark: SparkSession, requests: DataFrame, teams: DataFrame, features_path: str, model_path: str, output_path: str
) -> DataFrame:
    """Score every request with the stored model and stored features; write the rows."""
    model = mdl.load_model(spark, model_path)
    lookup = materialize(rs.reference_lookup(teams))
    names = materialize(mu.dedupe_teams(teams))
    predictions = sc.predict_pairs(requests, None, read_features(spark, features_path), model, lookup=lookup, names=names)
    write_table(predictions, output_path)
    return spark.read.parquet(output_path)


def report_holdout_audit(results: DataFrame, holdout_season: int, expected_rows: int | None = None) -> dict[str, int]:
    """Run the holdout audit (one small job) and log the rules with violations."""
    counts = {row.Rule: row.Violations for row in qa.holdout_audit(results, holdout_season, expected_rows).collect()}
    broken = [f"{rule}={n}" for rule, n in counts.items() if n]
    if broken:
        log.warning("Held-out results break audit rules: %s", ", ".join(broken))
    return counts


@dataclass(frozen=True)
class HoldoutReport:
    predictions: DataFrame
    round_metrics: DataFrame
    summary: DataFrame


def evaluate_holdout(
    results: DataFrame, team_seasons: DataFrame, teams: DataFrame, model: mdl.WinModel, holdout_season: int = ho.DEFAULT_HOLDOUT_SEASON
) -> HoldoutReport:
    """Predictions, per-round metrics and a summary for a held-out season; games are scored once."""
    predictions = materialize(ho.holdout_evaluation(results, team_seasons, teams, model, holdout_season))
    return HoldoutReport(predictions, ho.round_accuracy(predictions), ho.holdout_summary(predictions, model, holdout_season))


def write_holdout_report(report: HoldoutReport, report_dir: str) -> None:
    write_delimited(report.predictions, f"{report_dir}/predictions")
    write_delimited(report.round_metrics, f"{report_dir}/round_metrics")
    write_record(report.summary, f"{report_dir}/summary")


def evaluate_holdout_season(
    spark: SparkSession,
    data_dir: str,
    model: mdl.WinModel,
    features_path: str,
    report_dir: str,
    holdout_season: int = ho.DEFAULT_HOLDOUT_SEASON,
    expected_rows: int | None = None,
) -> DataFrame:
    """Score the held-out results, write predictions, round metrics and summary.

    A model trained through the holdout season or later is refused before
    any data is read. The holdout audit runs on the rows read and its
    violations are reported.
    """
    ho.require_holdout_model(model, holdout_season)
    results = read_holdout(read_table(spark, data_dir, "holdout_results"))
    report_holdout_audit(results, holdout_season, expected_rows)
    teams = read_table(spark, data_dir, "teams", with_row_order=True)
    report = evaluate_holdout(results, read_features(spark, features_path), teams, model, holdout_season)
    write_holdout_report(report, report_dir)
    return read_delimited(spark, f"{report_dir}/predictions", ho.PREDICTION_SCHEMA)


def forecast_tournament(
    results: DataFrame, teams: DataFrame, team_seasons: DataFrame, model: mdl.WinModel, output_path: str, holdout_season: int = ho.DEFAULT_HOLDOUT_SEASON
) -> DataFrame:
    """Every team's chance to reach and to win each round of the held-out bracket, stored and read back.

    Refuses a model trained through the holdout season, and results that form no knock-out bracket.
    """
    ho.require_holdout_model(model, holdout_season)
    season = F.col("Season") == holdout_season
    sides = materialize(fc.bracket_sides(results.where(season)))
    fc.require_knock_out(sides)
    strengths, constant = fc.team_strengths(team_seasons.where(season), model)
    forecast = fc.forecast_bracket(sides, materialize(strengths), constant, materialize)
    named = forecast.join(mu.dedupe_teams(teams), "TeamID", "left").select("Round", "TeamID", "TeamName", "ReachProbability", "WinProbability")
    write_table(named, output_path)
    return results.sparkSession.read.parquet(output_path)


def upsert_season_features(spark: SparkSession, games: DataFrame, seeds: DataFrame, table_path: str, changed_seasons: list[int]) -> DataFrame:
    """Recompute the changed seasons from all their current rows and replace only them.

    A season's features depend only on that season's games and seeds, so the
    season filter is pushed into the scans and only those partitions are
    rewritten (dynamic partition overwrite); other seasons' files are not
    touched. Rerunning gives the same table. The partition of a changed season
    left with no games is replaced by an empty one.
    """
    seasons = sorted({int(s) for s in changed_seasons})
    fresh = materialize(feat.team_season_features(games.where(F.col("Season").isin(seasons)), seeds.where(F.col("Season").isin(seasons))))
    present = {row.Season for row in fresh.select("Season").distinct().collect()}
    fresh.repartitionByRange("Season", "TeamID").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("Season").parquet(
        table_path
    )
    for season in set(seasons) - present:
        write_table(fresh.drop("Season").limit(0), f"{table_path}/Season={season}")
    return read_features(spark, table_path)


def validation_checks(data: Dataset, results: DataFrame, unknown: DataFrame, oriented: DataFrame, holdout_season: int = ho.DEFAULT_HOLDOUT_SEASON) -> dict[str, DataFrame]:
    """The violation count of every data-quality check, as one-row DataFrames."""
    return {
        "unknown_team_ids": unknown.agg(F.count(F.lit(1)).alias("Violations")),
        "duplicate_keys": qa.duplicate_keys(data.tourney_seeds, data.teams).agg(F.count(F.lit(1)).alias("Violations")),
        "incomplete_matchups": mu.incomplete_matchups(oriented).agg(F.count(F.lit(1)).alias("Violations")),
        "training_audit": qa.training_audit(oriented).select(F.when(F.col("Passed"), 0).otherwise(1).alias("Violations")),
        "holdout_audit": qa.holdout_audit(results, holdout_season).agg(F.coalesce(F.sum("Violations"), F.lit(0)).alias("Violations")),
    }


def validation_summary(spark: SparkSession, data_dir: str, *, strict: bool = False) -> DataFrame:
    """One violation count per check; strict mode raises with a bounded sample."""
    data = load_dataset(spark, data_dir)
    results = read_holdout(read_table(spark, data_dir, "holdout_results"))
    unknown = materialize(qa.unknown_team_ids(data.regular_games, data.tourney_games, data.tourney_seeds, data.teams))
    team_seasons = materialize(feat.team_season_features(data.regular_games, data.tourney_seeds))
    oriented = materialize(mu.oriented_matchups(data.tourney_games, team_seasons, materialize(mu.dedupe_teams(data.teams))))
    summary = qa.validation_summary(validation_checks(data, results, unknown, oriented))
    if strict:
        qa.require_valid(summary, qa.violation_preview(unknown, mu.incomplete_matchups(oriented)))
    return summary

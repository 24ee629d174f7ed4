"""Named queries: each takes a session and a folder of tables and returns a DataFrame.

Tables are read from ``<folder>/<name>.parquet`` by column name with declared
types. Queries that write (sinks, stored models, whole jobs) put their output
in a fresh folder under the cluster's shared checkpoint folder and return what
they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketry.operators import backtest as bt
from bracketry.operators import comparison as cmp
from bracketry.operators import features as feat
from bracketry.operators import matchups as mu
from bracketry.operators import model as mdl
from bracketry.operators import profile as pf
from bracketry.operators import quality as qa
from bracketry.operators import rankings as rk
from bracketry.operators import resolve as rs
from bracketry.operators import scoring as sc
from bracketry.operators import trust as tr
from bracketry.plans import jobs
from bracketry.schemas import DIFF_PREFIX, TEAM_SEASON_KEYS
from bracketry.session import scratch_path
from bracketry.streaming import daily, records
from bracketry.streaming import scoring as stream_scoring
from bracketry.streaming.sources import stream_table
from bracketry.sources import load_dataset, read_delimited, read_holdout, read_record, read_table, report_unknown_team_ids, table_path
from bracketry.sources.tables import CORE_TABLES
# Default test season of the temporal split.
SPLIT_TEST_SEASON = 2025
# Test seasons named for the requested-season backtest (2022 twice: used once).
REQUESTED_TEST_SEASONS = [2019, 2022, 2022, 2025]
# Regularisation strengths compared by the tuning job.
STRENGTHS = [0.01, 0.1, 1.0, 10.0, 100.0]
# Seasons refreshed by the feature upsert.
CHANGED_SEASONS = [2026]


def _games(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "regular_games")


def _seeds(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tourney_seeds")


def _teams(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "teams", with_row_order=True)


def _team_seasons(spark: SparkSession, folder: str, model: mdl.WinModel | None = None) -> DataFrame:
    """The feature table, or just a model's features, computed once (checkpointed) for plans that join it more than once."""
    features = feat.team_season_features(_games(spark, folder), _seeds(spark, folder))
    if model is not None:
        features = features.select(*TEAM_SEASON_KEYS, *[c.removeprefix(DIFF_PREFIX) for c in model.feature_columns])
    return jobs.materialize(features)


def _season_features(spark: SparkSession, folder: str, season: int) -> DataFrame:
    """One season's feature table. A season's features depend only on its own
    games and seeds, so the season filter goes into the scans first."""
    games = _games(spark, folder).where(F.col("Season") == season)
    seeds = _seeds(spark, folder).where(F.col("Season") == season)
    return jobs.materialize(feat.team_season_features(games, seeds))


def _oriented(spark: SparkSession, folder: str) -> DataFrame:
    names = jobs.materialize(dedupe_teams(spark, folder))
    return mu.oriented_matchups(read_table(spark, folder, "tourney_games"), _team_seasons(spark, folder), names)


def _training(spark: SparkSession, folder: str) -> DataFrame:
    """The training table written once to shared storage and read back."""
    return jobs.training_read_or_build(spark, folder, scratch_path(spark, "training"))


# ---------------------------------------------------------------------------
# Features


def team_game_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Both sides of every regular-season game as team-game rows (two per game, repeats kept)."""
    return feat.team_game_rows(_games(spark, folder))


def seed_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Every seeding row with the number in its code; codes without digits give null."""
    return feat.seed_numbers(_seeds(spark, folder))


def team_season_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Games, wins, win rate, per-game means and shooting sums per team and season."""
    return feat.team_season_totals(feat.team_game_rows(_games(spark, folder), with_location=False))


def shooting_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Field-goal, three-point and free-throw rates as ratios of season sums."""
    return feat.shooting_rates(feat.shooting_totals(_games(spark, folder)))


def opponent_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every team-game row with its opponent's win rate in the same season."""
    games = _games(spark, folder)
    return feat.game_opponents(games, jobs.materialize(feat.season_win_rates(games)))


def schedule_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Mean season win rate of the opponents each team played, repeat meetings counted."""
    return feat.schedule_strength(_games(spark, folder))


def feature_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Schedule strength and seed for every team-season with games; unseeded teams stay."""
    return feat.feature_enrichment(feat.schedule_strength(_games(spark, folder)), _seeds(spark, folder))


def team_season_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 28-column team-season feature table from regular-season games and seeds."""
    return feat.team_season_features(_games(spark, folder), _seeds(spark, folder))


def consensus_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, best and worst rank of every team-season over all ranking systems before the tournament."""
    return rk.consensus_rankings(read_table(spark, folder, "rankings"))


def evaluate_ranking_systems(spark: SparkSession, folder: str) -> DataFrame:
    """How often the team that each ranking system put first before a game won it, season by season."""
    columns = ["Season", "DayNum", "WTeamID", "LTeamID"]
    games = _games(spark, folder).select(*columns).unionByName(read_table(spark, folder, "tourney_games").select(*columns))
    return tr.ranking_accuracy(games, read_table(spark, folder, "rankings"), jobs.materialize)


def dedupe_teams(spark: SparkSession, folder: str) -> DataFrame:
    """One display name per team ID: its first listing in stored order."""
    return mu.dedupe_teams(_teams(spark, folder))


def referenced_team_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct team IDs named by either game table or the seeds."""
    return qa.referenced_team_ids(_games(spark, folder), read_table(spark, folder, "tourney_games"), _seeds(spark, folder))


# ---------------------------------------------------------------------------
# Matchups


def canonical_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every tournament game oriented lower ID against higher, labelled by whether the lower ID won."""
    return mu.canonical_pairs(read_table(spark, folder, "tourney_games"))


def two_sided_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every oriented tournament game with both teams' 25 features (A_ and B_ columns)."""
    return mu.two_sided_features(canonical_pairs(spark, folder), _team_seasons(spark, folder))


def feature_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Every oriented tournament game with lower-minus-higher differences of the 25 features."""
    return mu.feature_differences(canonical_pairs(spark, folder), _team_seasons(spark, folder))


def team_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every oriented tournament game with both teams' display names."""
    return mu.team_names(canonical_pairs(spark, folder), jobs.materialize(dedupe_teams(spark, folder)))


def training_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled training table: complete oriented games with names and 25 differences."""
    return mu.training_matchups(_oriented(spark, folder))


def incomplete_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Oriented tournament games lacking a feature on either side, with the missing names."""
    return mu.incomplete_matchups(_oriented(spark, folder))


def ordered_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """The training table in export order (Season, DayNum, TeamAID, TeamBID)."""
    return mu.ordered_outputs(training_matchups(spark, folder))


def latest_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """The five latest seasons of the training table, the default backtest seasons."""
    return bt.latest_seasons(training_matchups(spark, folder))


def temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows before the test season ('train') and of it ('test')."""
    return bt.temporal_split(training_matchups(spark, folder), SPLIT_TEST_SEASON)


# ---------------------------------------------------------------------------
# Data quality and profiles


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Seed and team-listing keys on more than one row, which would multiply join rows."""
    return qa.duplicate_keys(_seeds(spark, folder), _teams(spark, folder))


def unknown_team_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Team IDs used by games or seeds that no team listing names."""
    return qa.unknown_team_ids(_games(spark, folder), read_table(spark, folder, "tourney_games"), _seeds(spark, folder), _teams(spark, folder))


def training_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, rows missing a feature and label problems of all oriented games before fitting."""
    return qa.training_audit(_oriented(spark, folder))


def fold_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows and earlier training rows with both labels for each default backtest season."""
    training = _training(spark, folder)
    return qa.fold_audit(training, bt.resolve_test_seasons(training, None))


def violation_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The ten smallest unknown team IDs and the first five incomplete games."""
    return qa.violation_preview(unknown_team_ids(spark, folder), incomplete_matchups(spark, folder))


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One violation count per data-quality check (non-strict)."""
    return jobs.validation_summary(spark, folder)


def _profiled_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in ["teams", "regular_games", "tourney_games", "tourney_seeds", "rankings"]}


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts and season spans of the loaded tables."""
    return pf.dataset_profile(_profiled_tables(spark, folder))


def approx_distinct_teams_per_season(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimates of distinct teams per season in each game table."""
    return pf.approx_distinct_teams_per_season({name: read_table(spark, folder, name) for name in ["regular_games", "tourney_games"]})


def dataset_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and stored column counts of every table loaded by name, rankings included."""
    data = load_dataset(spark, folder, include_rankings=True)
    report_unknown_team_ids(qa.unknown_team_ids(data.regular_games, data.tourney_games, data.tourney_seeds, data.teams))
    stored = {name: spark.read.parquet(table_path(folder, name)) for name in [*CORE_TABLES, "rankings"]}
    return pf.table_shapes({name: df for name, df in stored.items() if name in data.tables()})


def load_and_profile_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The loading job's profile: counts, season spans and the number of unknown team IDs."""
    data = load_dataset(spark, folder, include_rankings=True)
    unknown = qa.unknown_team_ids(data.regular_games, data.tourney_games, data.tourney_seeds, data.teams)
    tables = {name: data.tables()[name] for name in ["teams", "regular_games", "tourney_games", "tourney_seeds", "rankings"]}
    count = report_unknown_team_ids(unknown)
    return pf.dataset_profile(tables).withColumn("UnknownTeamIDs", F.lit(count).cast("bigint"))


# ---------------------------------------------------------------------------
# Model and backtest


def fit_win_model(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients (standardised scale, plus intercept) of the win model fitted on all training rows."""
    return mdl.fit_win_model(_training(spark, folder)).coefficient_table(spark)


def walk_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per-season metrics of the walk-forward backtest on the five latest seasons."""
    return bt.walk_forward_backtest(_training(spark, folder)).season_metrics


def fold_union(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-sample predictions of every backtest fold."""
    return bt.walk_forward_backtest(_training(spark, folder)).predictions


def backtest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled backtest metrics over all out-of-sample predictions."""
    return bt.walk_forward_backtest(_training(spark, folder)).summary


def backtest_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted probabilities of all backtest folds against actual win rates, by tenths."""
    return bt.calibration(fold_union(spark, folder))


def backtest_final_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients and scaling of the final model that the whole training job stored, as read back."""
    model_path = scratch_path(spark, "model")
    jobs.train_and_backtest(spark, folder, scratch_path(spark, "training"), scratch_path(spark, "backtest_report"), model_path)
    return mdl.load_model(spark, model_path).scaling_table(spark)


def backtest_requested_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Walk-forward backtest metrics for named test seasons (a season named twice is used once)."""
    return bt.walk_forward_backtest(_training(spark, folder), REQUESTED_TEST_SEASONS).season_metrics


def tune_win_model(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest metrics of each regularisation strength; the final model is stored with the best."""
    return jobs.tune_win_model(spark, _training(spark, folder), scratch_path(spark, "model"), STRENGTHS)


def rank_model_features(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest log loss of the win model with each feature alone and with each feature left out."""
    return bt.rank_features(_training(spark, folder))


def backtest_with_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest metrics with and without the teams' consensus rank, on the same games."""
    training = _training(spark, folder)
    rows = jobs.materialize(rk.with_rank_difference(training, jobs.materialize(consensus_rankings(spark, folder))))
    return bt.compare_feature_sets(rows, {"base": mdl.model_feature_columns(training), "ranked": mdl.model_feature_columns(rows)})


def backtest_regular_season(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest metrics of a model that predicts regular-season games from both teams' earlier games."""
    return jobs.backtest_regular_season(_games(spark, folder), scratch_path(spark, "form_matchups")).season_metrics


def model_save(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata of the stored final model, as read back."""
    path = scratch_path(spark, "model")
    mdl.save_model(spark, mdl.fit_win_model(_training(spark, folder)), path)
    return mdl.read_model_metadata(spark, path).drop("strength")


def model_load(spark: SparkSession, folder: str) -> DataFrame:
    """The final model stored and loaded back (metadata checked): its coefficients as loaded."""
    path = scratch_path(spark, "model")
    mdl.save_model(spark, mdl.fit_win_model(_training(spark, folder)), path)
    return mdl.load_model(spark, path).coefficient_table(spark)


def quarantine_and_build_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every input row that strict loading refuses, with its reason; the feature tables are built from the rest."""
    return jobs.quarantine_and_build_features(
        spark, folder, scratch_path(spark, "set_aside"), scratch_path(spark, "team_seasons"), scratch_path(spark, "matchups")
    )


def merge_resent_games(spark: SparkSession, folder: str) -> DataFrame:
    """One row per regular-season game from its last report, with the number of reports merged into it."""
    return jobs.merge_resent_games(spark, folder, scratch_path(spark, "games"), scratch_path(spark, "superseded"), scratch_path(spark, "team_seasons"))


def training_read_or_build(spark: SparkSession, folder: str) -> DataFrame:
    """The training table, stored once and reused when a complete copy exists."""
    return _training(spark, folder)


def feature_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The stored team-season feature table (partitioned by season), as read back."""
    tables = jobs.build_feature_tables(spark, folder, scratch_path(spark, "team_seasons"), scratch_path(spark, "matchups"))
    return tables.team_seasons


def backtest_report_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The backtest's pooled summary written as one JSON record, as read back."""
    report_dir = scratch_path(spark, "backtest_report")
    result = bt.walk_forward_backtest(_training(spark, folder))
    jobs.write_backtest_report(result, report_dir)
    return read_record(spark, f"{report_dir}/summary", result.summary.schema)


def build_feature_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The whole feature job: validated load, both feature tables stored; returns the training table."""
    return jobs.build_feature_tables(spark, folder, scratch_path(spark, "team_seasons"), scratch_path(spark, "matchups")).matchups


def train_and_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The whole training job: backtest, final fit, model and reports stored; returns season metrics."""
    result, _ = jobs.train_and_backtest(
        spark, folder, scratch_path(spark, "training"), scratch_path(spark, "backtest_report"), scratch_path(spark, "model")
    )
    return result.season_metrics


def predict_requested_games(spark: SparkSession, folder: str) -> DataFrame:
    """The whole prediction job: every request scored with the stored final model."""
    tables = jobs.build_feature_tables(spark, folder, scratch_path(spark, "team_seasons"), scratch_path(spark, "matchups"))
    model_path = scratch_path(spark, "model")
    mdl.save_model(spark, mdl.fit_win_model(tables.matchups), model_path)
    return jobs.predict_requested_games(
        spark, read_table(spark, folder, "pair_requests"), _teams(spark, folder), tables.features_path, model_path, scratch_path(spark, "predictions")
    )


# ---------------------------------------------------------------------------
# Resolution and scoring


def resolve_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Every request side resolved to a team ID with a status."""
    lookup = jobs.materialize(rs.reference_lookup(_teams(spark, folder)))
    return rs.resolve_teams(read_table(spark, folder, "pair_requests"), None, lookup=lookup)


def suggest_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Up to three close team names for each unresolved name reference."""
    teams = _teams(spark, folder)
    return rs.suggest_teams(rs.resolve_teams(read_table(spark, folder, "pair_requests"), teams), teams)


def compare_requested_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Both teams of every request compared by their meetings and by the opponents they share that season."""
    lookup = jobs.materialize(rs.reference_lookup(_teams(spark, folder)))
    return cmp.compare_requested_teams(read_table(spark, folder, "pair_requests"), _games(spark, folder), lookup, jobs.materialize)


def _lookups(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Reference lookup and display names, each computed once for both request sides."""
    teams = _teams(spark, folder)
    return {"lookup": jobs.materialize(rs.reference_lookup(teams)), "names": jobs.materialize(mu.dedupe_teams(teams))}


def pair_features(spark: SparkSession, folder: str) -> DataFrame:
    """Model inputs for every request naming two different known teams."""
    lookups = _lookups(spark, folder)
    return sc.pair_features(read_table(spark, folder, "pair_requests"), None, _team_seasons(spark, folder), lookup=lookups["lookup"])


def predict_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every request scored by the fixed margin-and-seed baseline model, with a status."""
    lookups = _lookups(spark, folder)
    return sc.predict_pairs(
        read_table(spark, folder, "pair_requests"), None, _team_seasons(spark, folder, mdl.MARGIN_SEED_BASELINE), mdl.MARGIN_SEED_BASELINE, **lookups
    )


def _baseline_scored(spark: SparkSession, folder: str) -> DataFrame:
    return sc.score_matchups(training_matchups(spark, folder), mdl.MARGIN_SEED_BASELINE)


def winner_decision(spark: SparkSession, folder: str) -> DataFrame:
    """Training matchups scored by the baseline model with winner flag, winner ID and correctness."""
    return sc.winner_decision(_baseline_scored(spark, folder))


def probability_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, log loss and Brier score of the baseline model per season and pooled."""
    return bt.probability_metrics(_baseline_scored(spark, folder))


# ---------------------------------------------------------------------------
# Streams


def stream_team_season_records(spark: SparkSession, folder: str) -> DataFrame:
    """Running team-season records maintained from the games read as a stream."""
    base = scratch_path(spark, "season_records")
    query = records.start_season_records(stream_table(spark, folder, "regular_games"), f"{base}/records", f"{base}/checkpoint")
    query.awaitTermination()
    return records.read_season_records(spark, f"{base}/records")


def stream_season_records_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Every team's running record after each day it played, maintained from the games read as a stream."""
    base = scratch_path(spark, "daily_records")
    daily.start_daily_records(stream_table(spark, folder, "regular_games"), f"{base}/records", f"{base}/checkpoint").awaitTermination()
    return daily.read_daily_records(spark, f"{base}/records")


def stream_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests scored as they arrive on a stream, once each."""
    base = scratch_path(spark, "request_scores")
    lookups = stream_scoring.store_lookups(spark, _teams(spark, folder), team_season_features(spark, folder), f"{base}/static")
    query = stream_scoring.start_request_scoring(
        stream_table(spark, folder, "pair_requests"), lookups, mdl.MARGIN_SEED_BASELINE, f"{base}/scores", f"{base}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{base}/scores")

"""Scoring requested matchups and deciding winners.

A request names two teams in any order. The model always sees the lower ID
minus the higher ID, so each request is scored once in that orientation and
the probability is turned around when the first-named team is the higher ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bracketry.operators.matchups import attach_sides, dedupe_teams, difference_columns, missing_feature_names
from bracketry.operators.model import WinModel
from bracketry.operators.resolve import reference_lookup, resolve_column
from bracketry.schemas import DIFF_PREFIX, TEAM_SEASON_FEATURES


def resolve_requests(requests: DataFrame, teams: DataFrame | None, lookup: DataFrame | None = None) -> DataFrame:
    """Requests with ``_IdA``/``_IdB`` and their resolution statuses added."""
    lookup = reference_lookup(teams) if lookup is None else lookup
    first = resolve_column(requests, "TeamA", lookup, "_IdA", "_StatusA")
    return resolve_column(first, "TeamB", lookup, "_IdB", "_StatusB")


def _oriented(resolved: DataFrame) -> DataFrame:
    return resolved.withColumn("_Lower", F.least("_IdA", "_IdB")).withColumn("_Higher", F.greatest("_IdA", "_IdB"))


def pair_features(
    requests: DataFrame,
    teams: DataFrame | None,
    team_seasons: DataFrame,
    features: list[str] | None = None,
    *,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Model inputs for every request naming two different known teams.

    TeamAID is the lower ID. Diff_ columns are sorted by name; MissingTeams
    lists the IDs without a feature row for the season and MissingFeatures the
    features null or absent on either side.
    """
    names = sorted(features or TEAM_SEASON_FEATURES)
    resolved = _oriented(resolve_requests(requests, teams, lookup)).where(
        F.col("_IdA").isNotNull() & F.col("_IdB").isNotNull() & (F.col("_IdA") != F.col("_IdB"))
    )
    sided = attach_sides(resolved, team_seasons, names, a_id="_Lower", b_id="_Higher")
    missing_teams = F.array_sort(
        F.array_compact(F.array(F.when(F.col("_A_present").isNull(), F.col("_Lower")), F.when(F.col("_B_present").isNull(), F.col("_Higher"))))
    )
    return sided.select(
        "RequestID",
        "Season",
        F.col("_Lower").alias("TeamAID"),
        F.col("_Higher").alias("TeamBID"),
        *difference_columns(names),
        missing_teams.alias("MissingTeams"),
        missing_feature_names(names).alias("MissingFeatures"),
    )


def predict_pairs(
    requests: DataFrame,
    teams: DataFrame | None,
    team_seasons: DataFrame,
    model: WinModel,
    *,
    lookup: DataFrame | None = None,
    names: DataFrame | None = None,
) -> DataFrame:
    """Win probability of the first-named team for every request, with a status.

    Status is the first of 'unknown_team', 'same_team', 'no_features' (a side
    has no feature row for the season), 'missing_features' (a model input is
    null) that applies, else 'ok'. Probability and winner are null unless 'ok'.
    ``lookup`` and ``names`` may be given precomputed (from ``reference_lookup``
    and ``dedupe_teams``) instead of ``teams``.
    """
    bases = [name[len(DIFF_PREFIX) :] for name in model.feature_columns]
    resolved = _oriented(resolve_requests(requests, teams, lookup))
    sided = attach_sides(resolved, team_seasons, bases, a_id="_Lower", b_id="_Higher")
    diffs = sided.select(*resolved.columns, "_A_present", "_B_present", *difference_columns(bases))
    p_lower = model.probability()
    status = (
        F.when(F.col("_IdA").isNull() | F.col("_IdB").isNull(), F.lit("unknown_team"))
        .when(F.col("_IdA") == F.col("_IdB"), F.lit("same_team"))
        .when(F.col("_A_present").isNull() | F.col("_B_present").isNull(), F.lit("no_features"))
        .when(~model.complete(), F.lit("missing_features"))
        .otherwise(F.lit("ok"))
    )
    scored = diffs.select(
        "RequestID",
        "Season",
        F.col("_IdA").alias("TeamAID"),
        F.col("_IdB").alias("TeamBID"),
        status.alias("Status"),
        F.when(F.col("_IdA") == F.col("_Lower"), p_lower).otherwise(F.lit(1.0) - p_lower).alias("_p"),
    )
    decided = scored.select(
        "RequestID",
        "Season",
        "TeamAID",
        "TeamBID",
        F.when(F.col("Status") == "ok", F.col("_p")).alias("TeamAWinProbability"),
        "Status",
    ).withColumn(
        "PredictedWinnerID",
        F.when(F.col("TeamAWinProbability") >= 0.5, F.col("TeamAID")).when(F.col("TeamAWinProbability").isNotNull(), F.col("TeamBID")),
    )
    names = dedupe_teams(teams) if names is None else names
    named = decided.join(names.select(F.col("TeamID").alias("TeamAID"), F.col("TeamName").alias("TeamAName")), "TeamAID", "left").join(
        names.select(F.col("TeamID").alias("TeamBID"), F.col("TeamName").alias("TeamBName")), "TeamBID", "left"
    )
    return named.select(
        "RequestID", "Season", "TeamAID", "TeamAName", "TeamBID", "TeamBName", "TeamAWinProbability", "PredictedWinnerID", "Status"
    )


def score_matchups(matchups: DataFrame, model: WinModel) -> DataFrame:
    """Add PredictedProbability (for TeamAID, the lower ID) from the model."""
    return matchups.withColumn("PredictedProbability", model.probability())


def winner_decision(scored: DataFrame) -> DataFrame:
    """Predicted winner flag and ID and correctness; p = 0.5 picks team A."""
    pick_a = F.col("PredictedProbability") >= 0.5
    known = F.col("PredictedProbability").isNotNull()
    return scored.select(
        "Season",
        "DayNum",
        "TeamAID",
        "TeamBID",
        "TeamAWin",
        "PredictedProbability",
        F.when(known, pick_a.cast(T.IntegerType())).alias("PredictedWinner"),
        F.when(pick_a, F.col("TeamAID")).when(known, F.col("TeamBID")).alias("PredictedWinnerID"),
        F.when(known, (pick_a.cast(T.IntegerType()) == F.col("TeamAWin")).cast(T.IntegerType())).alias("Correct"),
    )

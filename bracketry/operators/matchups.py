"""Oriented tournament games and the labelled training table.

Every game is oriented lower team ID (A) against higher (B), which is the only
order the model ever sees. Both sides' team-season features are attached with
two left joins on (Season, team) - each feature key is unique, so no game row
is multiplied - and subtracted A minus B. Team names come from the first
listing of each ID in stored order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bracketry.operators.features import feature_columns
from bracketry.schemas import DIFF_PREFIX, MATCHUP_IDENTITY, MATCHUP_SORT_KEYS, ROW_ORDER, require_columns


def canonical_pairs(games: DataFrame) -> DataFrame:
    """Season, DayNum, TeamAID (lower ID), TeamBID (higher ID) and TeamAWin.

    Scores are not consulted; a team listed against itself gets TeamAWin 1.
    """
    require_columns(games.columns, ["Season", "DayNum", "WTeamID", "LTeamID"], "tourney_games")
    lower = F.least("WTeamID", "LTeamID")
    return games.select(
        "Season",
        "DayNum",
        lower.alias("TeamAID"),
        F.greatest("WTeamID", "LTeamID").alias("TeamBID"),
        (F.col("WTeamID") == lower).cast(T.IntegerType()).alias("TeamAWin"),
    )


def _side_features(team_seasons: DataFrame, names: list[str], side: str, id_column: str, season_column: str) -> DataFrame:
    return team_seasons.select(
        F.col("Season").alias(season_column),
        F.col("TeamID").alias(id_column),
        F.lit(True).alias(f"_{side}_present"),
        *[F.col(name).alias(f"{side}_{name}") for name in names],
    )


def attach_sides(
    pairs: DataFrame,
    team_seasons: DataFrame,
    names: list[str] | None = None,
    *,
    a_id: str = "TeamAID",
    b_id: str = "TeamBID",
    season: str = "Season",
) -> DataFrame:
    """Add ``A_<f>`` and ``B_<f>`` for each feature, plus ``_A_present``/``_B_present`` flags.

    Both are left joins on (season, team) against a table with one row per
    key, so no pair row is added or lost.
    """
    names = feature_columns(team_seasons) if names is None else names
    return pairs.join(_side_features(team_seasons, names, "A", a_id, season), [season, a_id], "left").join(
        _side_features(team_seasons, names, "B", b_id, season), [season, b_id], "left"
    )


def two_sided_features(pairs: DataFrame, team_seasons: DataFrame) -> DataFrame:
    """Each oriented game with both teams' features; absent sides get nulls."""
    names = feature_columns(team_seasons)
    sided = attach_sides(pairs, team_seasons, names)
    return sided.select(*pairs.columns, *[f"A_{n}" for n in names], *[f"B_{n}" for n in names])


def difference_columns(names: list[str]) -> list[Column]:
    return [(F.col(f"A_{n}").cast(T.DoubleType()) - F.col(f"B_{n}").cast(T.DoubleType())).alias(f"{DIFF_PREFIX}{n}") for n in names]


def missing_feature_names(names: list[str]) -> Column:
    """Sorted names of features that are null or absent on either side."""
    flagged = [F.when(F.col(f"A_{n}").isNull() | F.col(f"B_{n}").isNull(), F.lit(n)) for n in names]
    return F.array_sort(F.array_compact(F.array(*flagged)))


def feature_differences(pairs: DataFrame, team_seasons: DataFrame) -> DataFrame:
    """Each oriented game with ``Diff_<f>`` = A's feature minus B's, nulls kept."""
    names = feature_columns(team_seasons)
    sided = attach_sides(pairs, team_seasons, names)
    return sided.select(*pairs.columns, *difference_columns(names))


def dedupe_teams(teams: DataFrame) -> DataFrame:
    """One name per TeamID: the one on its first listing in stored order.

    Uses the ``RowOrder`` column when the table was read with it, otherwise
    the DataFrame's own row order.
    """
    order = F.col(ROW_ORDER) if ROW_ORDER in teams.columns else F.monotonically_increasing_id()
    return (
        teams.select("TeamID", "TeamName", order.alias("_order"))
        .where(F.col("TeamID").isNotNull())
        .groupBy("TeamID")
        .agg(F.min_by("TeamName", "_order").alias("TeamName"))
    )


def attach_names(pairs: DataFrame, names: DataFrame) -> DataFrame:
    """Add TeamAName and TeamBName from a one-name-per-ID table."""
    return pairs.join(names.select(F.col("TeamID").alias("TeamAID"), F.col("TeamName").alias("TeamAName")), "TeamAID", "left").join(
        names.select(F.col("TeamID").alias("TeamBID"), F.col("TeamName").alias("TeamBName")), "TeamBID", "left"
    )


def team_names(pairs: DataFrame, names: DataFrame) -> DataFrame:
    """Each oriented game with both display names; ``names`` (from ``dedupe_teams``) should be stored, so that a hot team's join can be split."""
    named = attach_names(pairs, names)
    return named.select("Season", "DayNum", "TeamAID", "TeamAName", "TeamBID", "TeamBName", "TeamAWin")


def oriented_matchups(games: DataFrame, team_seasons: DataFrame, names: DataFrame) -> DataFrame:
    """All oriented games with names, differences and a list of missing features.

    This is the shared plan behind the training table and its audit: one pass
    over the games, two feature joins and two name joins. ``team_seasons`` and
    ``names`` (from ``dedupe_teams``) should be stored.
    """
    features = feature_columns(team_seasons)
    sided = attach_sides(canonical_pairs(games), team_seasons, features)
    with_diffs = sided.select(
        "Season",
        "DayNum",
        "TeamAID",
        "TeamBID",
        "TeamAWin",
        *difference_columns(features),
        missing_feature_names(features).alias("MissingFeatures"),
    )
    return attach_names(with_diffs, names).select(*MATCHUP_IDENTITY, *[f"{DIFF_PREFIX}{n}" for n in features], "MissingFeatures")


def training_matchups(oriented: DataFrame) -> DataFrame:
    """Complete oriented games: identity columns, then the Diff_ columns."""
    diffs = [c for c in oriented.columns if c.startswith(DIFF_PREFIX)]
    return oriented.where(F.size("MissingFeatures") == 0).select(*MATCHUP_IDENTITY, *diffs)


def incomplete_matchups(oriented: DataFrame) -> DataFrame:
    """Oriented games lacking a feature on either side, naming what is missing."""
    return oriented.where(F.size("MissingFeatures") > 0).select("Season", "DayNum", "TeamAID", "TeamBID", "MissingFeatures")


def ordered_outputs(matchups: DataFrame) -> DataFrame:
    """Training matchups in export order (Season, DayNum, TeamAID, TeamBID)."""
    return matchups.orderBy(*MATCHUP_SORT_KEYS)

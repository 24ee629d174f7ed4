"""Setting aside input rows that strict loading refuses, with the reason.

Every row is either accepted or set aside, repeats included. Rows are checked
against small lookup tables (unknown team IDs, seeds with conflicting codes)
that should be stored first, so that Spark knows their size and can split the
join of a team that plays a large share of all games.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketry.operators.matchups import attach_sides, missing_feature_names
from bracketry.schemas import TEAM_SEASON_FEATURES

UNKNOWN_TEAM = "unknown_team"
CONFLICTING_SEED = "conflicting_seed"
INCOMPLETE_FEATURES = "incomplete_features"
REASON = "Reason"


def _named_unknown(df: DataFrame, unknown: DataFrame, columns: list[str]) -> tuple[DataFrame, Column]:
    """``df`` with a flag column per ID column, and the condition that any of them is unknown or null."""
    condition = F.lit(False)
    for name in columns:
        flags = unknown.select(F.col("TeamID").alias(name), F.lit(True).alias(f"_unknown_{name}"))
        df = df.join(flags, name, "left")
        condition = condition | F.col(f"_unknown_{name}").isNotNull() | F.col(name).isNull()
    return df, condition


def checked_games(games: DataFrame, unknown: DataFrame) -> DataFrame:
    """Every game with a Reason: 'unknown_team' where a side is not listed in teams, else null."""
    flagged, is_unknown = _named_unknown(games, unknown, ["WTeamID", "LTeamID"])
    return flagged.select(*games.columns, F.when(is_unknown, F.lit(UNKNOWN_TEAM)).alias(REASON))


def conflicting_seeds(seeds: DataFrame) -> DataFrame:
    """(Season, TeamID) seeded with two or more different codes; exact repeats are no conflict."""
    codes = seeds.groupBy("Season", "TeamID").agg(F.min("Seed").alias("least"), F.max("Seed").alias("greatest"))
    return codes.where(F.col("least") != F.col("greatest")).select("Season", "TeamID")


def checked_seeds(seeds: DataFrame, unknown: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Every seed row with a Reason: 'unknown_team', 'conflicting_seed' or null."""
    flagged, is_unknown = _named_unknown(seeds, unknown, ["TeamID"])
    flagged = flagged.join(conflicts.withColumn("_conflict", F.lit(True)), ["Season", "TeamID"], "left")
    reason = F.when(is_unknown, F.lit(UNKNOWN_TEAM)).when(F.col("_conflict"), F.lit(CONFLICTING_SEED))
    return flagged.select(*seeds.columns, reason.alias(REASON))


def checked_matchups(checked: DataFrame, team_seasons: DataFrame) -> DataFrame:
    """Games from ``checked_games`` with 'incomplete_features' where a side lacks one of the 25 features."""
    sided = attach_sides(checked, team_seasons, TEAM_SEASON_FEATURES, a_id="WTeamID", b_id="LTeamID")
    incomplete = F.when(F.size(missing_feature_names(TEAM_SEASON_FEATURES)) > 0, F.lit(INCOMPLETE_FEATURES))
    return sided.select(*[c for c in checked.columns if c != REASON], F.coalesce(REASON, incomplete).alias(REASON))


def accepted(checked: DataFrame) -> DataFrame:
    return checked.where(F.col(REASON).isNull()).drop(REASON)


def set_aside(checked: dict[str, DataFrame]) -> DataFrame:
    """The refused rows of all tables: TableName, Reason, Season, DayNum, TeamID, OtherTeamID, Seed."""
    parts = []
    for table, df in checked.items():
        game = "WTeamID" in df.columns
        parts.append(
            df.where(F.col(REASON).isNotNull()).select(
                F.lit(table).alias("TableName"),
                REASON,
                "Season",
                (F.col("DayNum") if game else F.lit(None).cast("int")).alias("DayNum"),
                F.col("WTeamID" if game else "TeamID").alias("TeamID"),
                (F.col("LTeamID") if game else F.lit(None).cast("bigint")).alias("OtherTeamID"),
                (F.lit(None).cast("string") if game else F.col("Seed")).alias("Seed"),
            )
        )
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found

"""Declared schemas and column names of the input and derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Box-score stat codes as they appear after the W/L prefix in the game tables,
# with the names used for them in team-game rows, in source column order.
BOX_SCORE_STATS: list[tuple[str, str]] = [
    ("FGM", "FieldGoalsMade"),
    ("FGA", "FieldGoalsAttempted"),
    ("FGM3", "ThreePointersMade"),
    ("FGA3", "ThreePointersAttempted"),
    ("FTM", "FreeThrowsMade"),
    ("FTA", "FreeThrowsAttempted"),
    ("OR", "OffensiveRebounds"),
    ("DR", "DefensiveRebounds"),
    ("Ast", "Assists"),
    ("TO", "Turnovers"),
    ("Stl", "Steals"),
    ("Blk", "Blocks"),
    ("PF", "Fouls"),
]

# Team-game columns averaged per team-season (feature names get an "Avg" prefix).
AVERAGED_COLUMNS: list[str] = [
    "Points",
    "PointsAllowed",
    "PointMargin",
    "OffensiveRebounds",
    "DefensiveRebounds",
    "TotalRebounds",
    "Assists",
    "Turnovers",
    "Steals",
    "Blocks",
    "Fouls",
]

# Team-game columns summed per team-season (feature names get a "Total" prefix).
SUMMED_COLUMNS: list[str] = [
    "FieldGoalsMade",
    "FieldGoalsAttempted",
    "ThreePointersMade",
    "ThreePointersAttempted",
    "FreeThrowsMade",
    "FreeThrowsAttempted",
]

# Shooting rates as (rate name, made column, attempted column); ratios of season sums.
RATE_FEATURES: list[tuple[str, str, str]] = [
    ("FieldGoalPct", "FieldGoalsMade", "FieldGoalsAttempted"),
    ("ThreePointPct", "ThreePointersMade", "ThreePointersAttempted"),
    ("FreeThrowPct", "FreeThrowsMade", "FreeThrowsAttempted"),
]

TEAM_SEASON_KEYS = ["Season", "TeamID"]
# Team-season columns that are keys or labels rather than model inputs.
NON_FEATURE_COLUMNS = {"Season", "TeamID", "Seed"}
DIFF_PREFIX = "Diff_"
TARGET_COLUMN = "TeamAWin"
MATCHUP_IDENTITY = ["Season", "DayNum", "TeamAID", "TeamAName", "TeamBID", "TeamBName", TARGET_COLUMN]
MATCHUP_SORT_KEYS = ["Season", "DayNum", "TeamAID", "TeamBID"]

INT = T.IntegerType()
LONG = T.LongType()
STRING = T.StringType()
DOUBLE = T.DoubleType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


GAME_FIELDS: list[tuple[str, T.DataType]] = [
    ("Season", INT),
    ("DayNum", INT),
    ("WTeamID", LONG),
    ("WScore", INT),
    ("LTeamID", LONG),
    ("LScore", INT),
    ("WLoc", STRING),
    ("NumOT", INT),
    *[(f"W{code}", INT) for code, _ in BOX_SCORE_STATS],
    *[(f"L{code}", INT) for code, _ in BOX_SCORE_STATS],
]

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "teams": _struct([("TeamID", LONG), ("TeamName", STRING), ("FirstD1Season", INT), ("LastD1Season", INT)]),
    "regular_games": _struct(GAME_FIELDS),
    "tourney_games": _struct(GAME_FIELDS),
    "tourney_seeds": _struct([("Season", INT), ("Seed", STRING), ("TeamID", LONG)]),
    "seasons": _struct(
        [("Season", INT), ("DayZero", STRING), ("RegionW", STRING), ("RegionX", STRING), ("RegionY", STRING), ("RegionZ", STRING)]
    ),
    "rankings": _struct(
        [("Season", INT), ("RankingDayNum", INT), ("SystemName", STRING), ("TeamID", LONG), ("OrdinalRank", INT)]
    ),
    "holdout_results": _struct(
        [
            ("Season", INT),
            ("Round", STRING),
            ("Region", STRING),
            ("WTeamID", LONG),
            ("WTeamName", STRING),
            ("WScore", INT),
            ("LTeamID", LONG),
            ("LTeamName", STRING),
            ("LScore", INT),
        ]
    ),
    "pair_requests": _struct([("RequestID", LONG), ("Season", INT), ("TeamA", STRING), ("TeamB", STRING)]),
}

# Minimum columns each table must carry; extra columns pass through.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "teams": ["TeamID", "TeamName", "FirstD1Season", "LastD1Season"],
    "regular_games": ["Season", "DayNum", "WTeamID", "WScore", "LTeamID", "LScore", "WLoc", "NumOT"],
    "tourney_games": ["Season", "DayNum", "WTeamID", "WScore", "LTeamID", "LScore"],
    "tourney_seeds": ["Season", "Seed", "TeamID"],
    "seasons": ["Season", "DayZero", "RegionW", "RegionX", "RegionY", "RegionZ"],
    "rankings": ["Season", "RankingDayNum", "SystemName", "TeamID", "OrdinalRank"],
    "holdout_results": [field.name for field in TABLE_SCHEMAS["holdout_results"].fields],
    "pair_requests": ["RequestID", "Season", "TeamA", "TeamB"],
}

# Columns the feature build needs from regular-season games beyond the loader's minimum.
FEATURE_GAME_COLUMNS: list[str] = REQUIRED_COLUMNS["regular_games"] + [
    f"{side}{code}" for side in ("W", "L") for code, _ in BOX_SCORE_STATS
]

# The 25 team-season feature columns in feature-table order.
TEAM_SEASON_FEATURES: list[str] = (
    ["Games", "Wins", "WinPct"]
    + [f"Avg{name}" for name in AVERAGED_COLUMNS]
    + [f"Total{name}" for name in SUMMED_COLUMNS]
    + [rate for rate, _, _ in RATE_FEATURES]
    + ["StrengthOfSchedule", "SeedNumber"]
)

# Name of the column that records a row's position in storage (file, row index).
ROW_ORDER = "RowOrder"


def missing_columns(columns: list[str], required: list[str]) -> list[str]:
    present = set(columns)
    return sorted(name for name in required if name not in present)


def require_columns(columns: list[str], required: list[str], table_name: str) -> None:
    """Raise ValueError naming, in sorted order, the required columns that are absent."""
    missing = missing_columns(columns, required)
    if missing:
        raise ValueError(f"Table {table_name} cannot be used without these columns: {', '.join(missing)}")


# The stored team-season feature table, in column order.
FEATURE_TABLE_SCHEMA = _struct(
    [("Season", INT), ("TeamID", LONG), ("Games", LONG), ("Wins", LONG), ("WinPct", DOUBLE)]
    + [(f"Avg{name}", DOUBLE) for name in AVERAGED_COLUMNS]
    + [(f"Total{name}", LONG) for name in SUMMED_COLUMNS]
    + [(rate, DOUBLE) for rate, _, _ in RATE_FEATURES]
    + [("StrengthOfSchedule", DOUBLE), ("Seed", STRING), ("SeedNumber", INT)]
)

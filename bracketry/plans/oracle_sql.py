"""Plain SQL statements of what the relational queries return.

Each constant is a standalone statement over the input tables registered as
views under their names (``regular_games``, ``tourney_seeds`` and so on). They
are written for DuckDB and serve as independent checks of the Spark plans:
the tests run both and compare the results.
"""

from __future__ import annotations

_STATS = [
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
_AVERAGED = ["Points", "PointsAllowed", "PointMargin", "OffensiveRebounds", "DefensiveRebounds", "TotalRebounds", "Assists", "Turnovers", "Steals", "Blocks", "Fouls"]
_SUMMED = ["FieldGoalsMade", "FieldGoalsAttempted", "ThreePointersMade", "ThreePointersAttempted", "FreeThrowsMade", "FreeThrowsAttempted"]
_FEATURES = (
    ["Games", "Wins", "WinPct"]
    + [f"Avg{c}" for c in _AVERAGED]
    + [f"Total{c}" for c in _SUMMED]
    + ["FieldGoalPct", "ThreePointPct", "FreeThrowPct", "StrengthOfSchedule", "SeedNumber"]
)


def _side(team: str, opponent: str, won: int, location: str) -> str:
    stats = ", ".join(f'"{team}{code}" AS {name}' for code, name in _STATS)
    return (
        f"SELECT Season, DayNum, NumOT, {team}TeamID AS TeamID, {opponent}TeamID AS OpponentID, {won} AS Won, "
        f"{team}Score AS Points, {opponent}Score AS PointsAllowed, {location} AS Location, {stats}, "
        f'{team}Score - {opponent}Score AS PointMargin, "{team}OR" + "{team}DR" AS TotalRebounds FROM regular_games'
    )


_TEAM_GAMES = (
    "team_games AS ("
    + _side("W", "L", 1, "WLoc")
    + " UNION ALL "
    + _side("L", "W", 0, "CASE WLoc WHEN 'H' THEN 'A' WHEN 'A' THEN 'H' WHEN 'N' THEN 'N' END")
    + ")"
)

_TOTALS = (
    "totals AS (SELECT Season, TeamID, count(*) AS Games, CAST(sum(Won) AS BIGINT) AS Wins, sum(Won) / count(*) AS WinPct, "
    + ", ".join(f"avg({c}) AS Avg{c}" for c in _AVERAGED)
    + ", "
    + ", ".join(f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS Total{c}" for c in _SUMMED)
    + " FROM team_games WHERE Season IS NOT NULL AND TeamID IS NOT NULL GROUP BY Season, TeamID)"
)

_RATES = (
    "CASE WHEN TotalFieldGoalsAttempted = 0 THEN NULL ELSE TotalFieldGoalsMade / TotalFieldGoalsAttempted END AS FieldGoalPct, "
    "CASE WHEN TotalThreePointersAttempted = 0 THEN NULL ELSE TotalThreePointersMade / TotalThreePointersAttempted END AS ThreePointPct, "
    "CASE WHEN TotalFreeThrowsAttempted = 0 THEN NULL ELSE TotalFreeThrowsMade / TotalFreeThrowsAttempted END AS FreeThrowPct"
)

_STRENGTH = (
    "strength AS (SELECT g.Season, g.TeamID, avg(o.WinPct) AS StrengthOfSchedule FROM team_games g "
    "LEFT JOIN totals o ON o.Season = g.Season AND o.TeamID = g.OpponentID "
    "WHERE g.Season IS NOT NULL AND g.TeamID IS NOT NULL GROUP BY g.Season, g.TeamID)"
)

_SEEDS = "seeds AS (SELECT Season, TeamID, min(Seed) AS Seed FROM tourney_seeds GROUP BY Season, TeamID)"

_SEED_NUMBER = "TRY_CAST(NULLIF(regexp_extract(Seed, '([0-9]+)', 1), '') AS INTEGER)"

_FEATURE_TABLE = (
    "features AS (SELECT t.*, "
    + _RATES
    + ", s.StrengthOfSchedule, d.Seed, "
    + _SEED_NUMBER
    + " AS SeedNumber FROM totals t LEFT JOIN strength s USING (Season, TeamID) LEFT JOIN seeds d USING (Season, TeamID))"
)

_FEATURE_CTES = "WITH " + ", ".join([_TEAM_GAMES, _TOTALS, _STRENGTH, _SEEDS, _FEATURE_TABLE])

TEAM_GAME_ROWS_SQL = "WITH " + _TEAM_GAMES + " SELECT * FROM team_games"

SEED_NUMBERS_SQL = f"SELECT Season, Seed, TeamID, {_SEED_NUMBER} AS SeedNumber FROM tourney_seeds"

TEAM_SEASON_TOTALS_SQL = "WITH " + _TEAM_GAMES + ", " + _TOTALS + " SELECT * FROM totals"

SHOOTING_RATES_SQL = "WITH " + _TEAM_GAMES + ", " + _TOTALS + " SELECT Season, TeamID, " + _RATES + " FROM totals"

OPPONENT_JOIN_SQL = (
    "WITH "
    + _TEAM_GAMES
    + ", "
    + _TOTALS
    + " SELECT g.Season, g.DayNum, g.TeamID, g.OpponentID, g.Won, g.Points, g.PointsAllowed, o.WinPct AS OpponentWinPct "
    "FROM team_games g LEFT JOIN totals o ON o.Season = g.Season AND o.TeamID = g.OpponentID"
)

SCHEDULE_STRENGTH_SQL = "WITH " + _TEAM_GAMES + ", " + _TOTALS + ", " + _STRENGTH + " SELECT * FROM strength"

FEATURE_ENRICHMENT_SQL = (
    _FEATURE_CTES + " SELECT Season, TeamID, StrengthOfSchedule, Seed, SeedNumber FROM features"
)

TEAM_SEASON_FEATURES_SQL = _FEATURE_CTES + " SELECT * FROM features"

REFERENCED_TEAM_IDS_SQL = (
    "SELECT DISTINCT TeamID FROM (SELECT WTeamID AS TeamID FROM regular_games UNION ALL SELECT LTeamID FROM regular_games "
    "UNION ALL SELECT WTeamID FROM tourney_games UNION ALL SELECT LTeamID FROM tourney_games UNION ALL SELECT TeamID FROM tourney_seeds) "
    "WHERE TeamID IS NOT NULL"
)

UNKNOWN_TEAM_IDS_SQL = (
    "SELECT TeamID FROM (" + REFERENCED_TEAM_IDS_SQL + ") r WHERE NOT EXISTS (SELECT 1 FROM teams t WHERE t.TeamID = r.TeamID)"
)

_PAIRS = (
    "pairs AS (SELECT Season, DayNum, least(WTeamID, LTeamID) AS TeamAID, greatest(WTeamID, LTeamID) AS TeamBID, "
    "CAST(WTeamID = least(WTeamID, LTeamID) AS INTEGER) AS TeamAWin FROM tourney_games)"
)

CANONICAL_PAIRS_SQL = "WITH " + _PAIRS + " SELECT * FROM pairs"

_DIFFS = ", ".join(f"CAST(a.{f} AS DOUBLE) - CAST(b.{f} AS DOUBLE) AS Diff_{f}" for f in _FEATURES)
_MISSING = (
    "list_sort(list_filter(["
    + ", ".join(f"CASE WHEN a.{f} IS NULL OR b.{f} IS NULL THEN '{f}' END" for f in _FEATURES)
    + "], lambda x: x IS NOT NULL)) AS MissingFeatures"
)
_SIDED = (
    " FROM pairs p LEFT JOIN features a ON a.Season = p.Season AND a.TeamID = p.TeamAID "
    "LEFT JOIN features b ON b.Season = p.Season AND b.TeamID = p.TeamBID"
)

FEATURE_DIFFERENCES_SQL = _FEATURE_CTES + ", " + _PAIRS + " SELECT p.Season, p.DayNum, p.TeamAID, p.TeamBID, p.TeamAWin, " + _DIFFS + _SIDED

INCOMPLETE_MATCHUPS_SQL = (
    _FEATURE_CTES
    + ", "
    + _PAIRS
    + ", oriented AS (SELECT p.Season, p.DayNum, p.TeamAID, p.TeamBID, "
    + _MISSING
    + _SIDED
    + ") SELECT * FROM oriented WHERE len(MissingFeatures) > 0"
)

TRAINING_AUDIT_SQL = (
    _FEATURE_CTES
    + ", "
    + _PAIRS
    + ", oriented AS (SELECT p.TeamAWin, "
    + _MISSING
    + _SIDED
    + ") SELECT count(*) AS Rows, count(*) FILTER (WHERE len(MissingFeatures) > 0) AS RowsMissingFeature, "
    "count(*) FILTER (WHERE TeamAWin IS NULL OR TeamAWin NOT IN (0, 1)) AS RowsBadLabel, "
    "list_sort(list_distinct(list(TeamAWin))) AS Labels, "
    "(count(*) >= 1 AND count(*) FILTER (WHERE len(MissingFeatures) > 0) = 0 "
    "AND count(*) FILTER (WHERE TeamAWin IS NULL OR TeamAWin NOT IN (0, 1)) = 0 "
    "AND list_sort(list_distinct(list(TeamAWin))) = [0, 1]) AS Passed FROM oriented"
)

_COMPLETE = (
    _FEATURE_CTES
    + ", "
    + _PAIRS
    + ", complete AS (SELECT p.Season, p.DayNum, p.TeamAID, p.TeamBID, p.TeamAWin, "
    + _DIFFS
    + ", "
    + _MISSING
    + _SIDED
    + ")"
)

LATEST_SEASONS_SQL = (
    _COMPLETE
    + " SELECT Season, CAST(row_number() OVER (ORDER BY Season DESC) AS INTEGER) AS Position FROM "
    "(SELECT DISTINCT Season FROM complete WHERE len(MissingFeatures) = 0 ORDER BY Season DESC LIMIT 5)"
)

TEMPORAL_SPLIT_SQL = (
    _COMPLETE
    + " SELECT Season, DayNum, TeamAID, TeamBID, TeamAWin, CASE WHEN Season < 2025 THEN 'train' ELSE 'test' END AS Split "
    "FROM complete WHERE len(MissingFeatures) = 0 AND Season <= 2025"
)

FOLD_AUDIT_SQL = (
    _COMPLETE
    + ", rows AS (SELECT Season, TeamAWin FROM complete WHERE len(MissingFeatures) = 0), "
    "folds AS (SELECT DISTINCT Season AS TestSeason FROM rows ORDER BY TestSeason DESC LIMIT 5) "
    "SELECT f.TestSeason, count(*) FILTER (WHERE r.Season = f.TestSeason) AS TestRows, "
    "count(*) FILTER (WHERE r.Season < f.TestSeason) AS TrainingRows, "
    "count(*) FILTER (WHERE r.Season < f.TestSeason AND r.TeamAWin = 1) AS TrainingWins, "
    "count(*) FILTER (WHERE r.Season < f.TestSeason AND r.TeamAWin = 0) AS TrainingLosses, "
    "(count(*) FILTER (WHERE r.Season = f.TestSeason) > 0 AND count(*) FILTER (WHERE r.Season < f.TestSeason AND r.TeamAWin = 1) > 0 "
    "AND count(*) FILTER (WHERE r.Season < f.TestSeason AND r.TeamAWin = 0) > 0) AS Valid "
    "FROM folds f LEFT JOIN rows r ON r.Season <= f.TestSeason GROUP BY f.TestSeason"
)

_BASELINE_P = "1 / (1 + exp(-(0.05 + 0.08 * Diff_AvgPointMargin - 0.12 * Diff_SeedNumber)))"
_CLIPPED = "least(greatest(p, pow(2, -52)), 1 - pow(2, -52))"
_METRICS = (
    "avg(CAST(CAST(p >= 0.5 AS INTEGER) = y AS DOUBLE)) AS Accuracy, "
    f"avg(-(y * ln({_CLIPPED}) + (1 - y) * ln(1 - {_CLIPPED}))) AS LogLoss, "
    "avg((p - y) * (p - y)) AS BrierScore"
)

WINNER_DECISION_SQL = (
    _COMPLETE
    + f", scored AS (SELECT Season, DayNum, TeamAID, TeamBID, TeamAWin, {_BASELINE_P} AS p FROM complete WHERE len(MissingFeatures) = 0) "
    "SELECT Season, DayNum, TeamAID, TeamBID, TeamAWin, p AS PredictedProbability, CAST(p >= 0.5 AS INTEGER) AS PredictedWinner, "
    "CASE WHEN p >= 0.5 THEN TeamAID ELSE TeamBID END AS PredictedWinnerID, "
    "CAST(CAST(p >= 0.5 AS INTEGER) = TeamAWin AS INTEGER) AS Correct FROM scored"
)

PROBABILITY_METRICS_SQL = (
    _COMPLETE
    + f", scored AS (SELECT Season, CAST(TeamAWin AS DOUBLE) AS y, {_BASELINE_P} AS p FROM complete WHERE len(MissingFeatures) = 0) "
    f"SELECT Season, count(*) AS Rows, {_METRICS} FROM scored GROUP BY Season "
    f"UNION ALL SELECT NULL, count(*), {_METRICS} FROM scored"
)

DUPLICATE_KEYS_SQL = (
    "SELECT 'tourney_seeds' AS TableName, Season, TeamID, count(*) AS Rows, count(DISTINCT Seed) AS DistinctValues "
    "FROM tourney_seeds GROUP BY Season, TeamID HAVING count(*) > 1 "
    "UNION ALL SELECT 'teams', CAST(NULL AS INTEGER), TeamID, count(*), count(DISTINCT TeamName) FROM teams GROUP BY TeamID HAVING count(*) > 1"
)

HOLDOUT_AUDIT_SQL = (
    "SELECT 'row_count' AS Rule, CAST(0 AS BIGINT) AS Violations "
    "UNION ALL SELECT 'season', count(*) FILTER (WHERE Season IS NULL OR Season <> 2026) FROM holdout_results "
    "UNION ALL SELECT 'same_team', count(*) FILTER (WHERE WTeamID = LTeamID) FROM holdout_results "
    "UNION ALL SELECT 'score_order', count(*) FILTER (WHERE WScore <= LScore) FROM holdout_results "
    "UNION ALL SELECT 'duplicate_game', coalesce(sum(n), 0) FROM "
    "(SELECT count(*) AS n FROM holdout_results GROUP BY Round, WTeamID, LTeamID HAVING count(*) > 1)"
)

DATASET_PROFILE_SQL = (
    "SELECT 'teams' AS TableName, count(*) AS Rows, CAST(NULL AS INTEGER) AS FirstSeason, CAST(NULL AS INTEGER) AS LastSeason, "
    "CAST(NULL AS VARCHAR) AS SeasonRange FROM teams "
    + " ".join(
        f"UNION ALL SELECT '{t}', count(*), min(Season), max(Season), min(Season) || '-' || max(Season) FROM {t}"
        for t in ["regular_games", "tourney_games", "tourney_seeds", "rankings"]
    )
)

_HOLDOUT_BASE = (
    _FEATURE_CTES
    + ", games AS (SELECT Round, coalesce(Region, '') AS Region, least(WTeamID, LTeamID) AS TeamAID, greatest(WTeamID, LTeamID) AS TeamBID, "
    "WTeamID FROM holdout_results), "
    "scored AS (SELECT g.*, CASE WHEN a.AvgPointMargin IS NOT NULL AND b.AvgPointMargin IS NOT NULL AND a.SeedNumber IS NOT NULL "
    "AND b.SeedNumber IS NOT NULL THEN 1 / (1 + exp(-(0.05 + 0.08 * (a.AvgPointMargin - b.AvgPointMargin) "
    "- 0.12 * (CAST(a.SeedNumber AS DOUBLE) - CAST(b.SeedNumber AS DOUBLE))))) END AS p FROM games g "
    "LEFT JOIN features a ON a.Season = 2026 AND a.TeamID = g.TeamAID LEFT JOIN features b ON b.Season = 2026 AND b.TeamID = g.TeamBID), "
    "decided AS (SELECT *, CAST(TeamAID = WTeamID AS INTEGER) AS TeamAWin, "
    "CASE WHEN p IS NULL THEN NULL WHEN (CASE WHEN p >= 0.5 THEN TeamAID ELSE TeamBID END) = WTeamID THEN 1 ELSE 0 END AS Correct FROM scored)"
)

ROUND_ACCURACY_SQL = (
    _HOLDOUT_BASE + " SELECT Round, count(*) AS Games, CAST(sum(Correct) AS BIGINT) AS Correct, sum(Correct) / count(*) AS Accuracy "
    "FROM decided WHERE Correct IS NOT NULL GROUP BY Round"
)

HOLDOUT_SUMMARY_SQL = (
    _HOLDOUT_BASE
    + " , m AS (SELECT p, CAST(TeamAWin AS DOUBLE) AS y, Correct FROM decided WHERE p IS NOT NULL) "
    f"SELECT 2026 AS Season, count(*) AS Games, CAST(coalesce(sum(Correct), 0) AS BIGINT) AS Correct, {_METRICS}, 2025 AS ModelTrainedThrough FROM m"
)

# Query name -> SQL stating its result.
CONSENSUS_RANKINGS_SQL = """
WITH usable AS (
  SELECT Season, TeamID, RankingDayNum, OrdinalRank,
         lower(regexp_replace(SystemName, '^\\s+|\\s+$', '', 'g')) AS System
  FROM rankings WHERE OrdinalRank IS NOT NULL AND RankingDayNum <= 133
), latest AS (
  SELECT Season, TeamID, System, max(RankingDayNum) AS Day FROM usable GROUP BY ALL
), ranks AS (
  SELECT u.Season, u.TeamID, u.System, min(u.OrdinalRank) AS Rank
  FROM usable u JOIN latest l
    ON u.Season = l.Season AND u.TeamID = l.TeamID AND u.System IS NOT DISTINCT FROM l.System AND u.RankingDayNum = l.Day
  GROUP BY ALL
)
SELECT Season, TeamID, count(*) AS Systems, avg(Rank) AS MeanRank, min(Rank) AS BestRank, max(Rank) AS WorstRank
FROM ranks GROUP BY Season, TeamID
"""

EVALUATE_RANKING_SYSTEMS_SQL = """
WITH ranks AS (
  SELECT Season, TeamID, lower(regexp_replace(SystemName, '^\\s+|\\s+$', '', 'g')) AS System, RankingDayNum, min(OrdinalRank) AS Rank
  FROM rankings WHERE OrdinalRank IS NOT NULL GROUP BY ALL
), games AS (
  SELECT Season, DayNum, WTeamID, LTeamID FROM regular_games UNION ALL SELECT Season, DayNum, WTeamID, LTeamID FROM tourney_games
), playing AS (
  SELECT Season, DayNum, WTeamID AS TeamID FROM games UNION SELECT Season, DayNum, LTeamID FROM games
), latest AS (
  SELECT p.Season, p.DayNum, p.TeamID, r.System, arg_max(r.Rank, r.RankingDayNum) AS Rank
  FROM playing p JOIN ranks r ON p.Season = r.Season AND p.TeamID = r.TeamID AND r.RankingDayNum <= p.DayNum GROUP BY ALL
)
SELECT w.System AS SystemName, g.Season, count(*) AS Games, count(*) FILTER (w.Rank < l.Rank) AS Correct, avg(CAST(w.Rank < l.Rank AS INTEGER)) AS Accuracy
FROM games g
JOIN latest w ON g.Season = w.Season AND g.DayNum = w.DayNum AND g.WTeamID = w.TeamID
JOIN latest l ON g.Season = l.Season AND g.DayNum = l.DayNum AND g.LTeamID = l.TeamID AND w.System = l.System
WHERE w.Rank <> l.Rank GROUP BY ALL
"""

QUERY_SQL: dict[str, str] = {
    "evaluate_ranking_systems": EVALUATE_RANKING_SYSTEMS_SQL,
    "consensus_rankings": CONSENSUS_RANKINGS_SQL,
    "team_game_rows": TEAM_GAME_ROWS_SQL,
    "seed_numbers": SEED_NUMBERS_SQL,
    "team_season_totals": TEAM_SEASON_TOTALS_SQL,
    "shooting_rates": SHOOTING_RATES_SQL,
    "opponent_join": OPPONENT_JOIN_SQL,
    "schedule_strength": SCHEDULE_STRENGTH_SQL,
    "feature_enrichment": FEATURE_ENRICHMENT_SQL,
    "team_season_features": TEAM_SEASON_FEATURES_SQL,
    "referenced_team_ids": REFERENCED_TEAM_IDS_SQL,
    "unknown_team_ids": UNKNOWN_TEAM_IDS_SQL,
    "canonical_pairs": CANONICAL_PAIRS_SQL,
    "feature_differences": FEATURE_DIFFERENCES_SQL,
    "incomplete_matchups": INCOMPLETE_MATCHUPS_SQL,
    "training_audit": TRAINING_AUDIT_SQL,
    "latest_seasons": LATEST_SEASONS_SQL,
    "temporal_split": TEMPORAL_SPLIT_SQL,
    "fold_audit": FOLD_AUDIT_SQL,
    "winner_decision": WINNER_DECISION_SQL,
    "probability_metrics": PROBABILITY_METRICS_SQL,
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "dataset_profile": DATASET_PROFILE_SQL,
}

"""Data-quality checks that return their violations as DataFrames.

Each check is lazy and returns the offending keys or one count per rule; the
strict wrappers run one job and raise with a bounded sample. Counting rules
are combined into single aggregates so a check costs one pass over its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bracketry.schemas import DIFF_PREFIX, TARGET_COLUMN


def referenced_team_ids(regular_games: DataFrame, tourney_games: DataFrame, seeds: DataFrame) -> DataFrame:
    """Distinct non-null team IDs named by either game table or the seeds."""

    def game_ids(games: DataFrame) -> DataFrame:
        return games.select(F.explode(F.array("WTeamID", "LTeamID")).alias("TeamID"))

    ids = game_ids(regular_games).unionByName(game_ids(tourney_games)).unionByName(seeds.select("TeamID"))
    return ids.where(F.col("TeamID").isNotNull()).distinct()


def unknown_team_ids(regular_games: DataFrame, tourney_games: DataFrame, seeds: DataFrame, teams: DataFrame) -> DataFrame:
    """Referenced team IDs that no teams row lists."""
    return referenced_team_ids(regular_games, tourney_games, seeds).join(teams.select("TeamID"), "TeamID", "left_anti")


def duplicate_keys(seeds: DataFrame, teams: DataFrame) -> DataFrame:
    """Lookup keys on more than one row: seeds per (Season, TeamID) and teams per TeamID."""
    seed_keys = (
        seeds.groupBy("Season", "TeamID")
        .agg(F.count(F.lit(1)).alias("Rows"), F.count_distinct("Seed").alias("DistinctValues"))
        .select(F.lit("tourney_seeds").alias("TableName"), "Season", "TeamID", "Rows", "DistinctValues")
    )
    team_keys = (
        teams.groupBy("TeamID")
        .agg(F.count(F.lit(1)).alias("Rows"), F.count_distinct("TeamName").alias("DistinctValues"))
        .select(F.lit("teams").alias("TableName"), F.lit(None).cast(T.IntegerType()).alias("Season"), "TeamID", "Rows", "DistinctValues")
    )
    return seed_keys.unionByName(team_keys).where(F.col("Rows") > 1)


def training_audit(pairs: DataFrame, target: str = TARGET_COLUMN) -> DataFrame:
    """One row: Rows, RowsMissingFeature, RowsBadLabel, Labels and Passed.

    ``pairs`` carries Diff_ columns and, optionally, a ``MissingFeatures``
    array (a side without features makes every Diff_ value null anyway).
    """
    diffs = [c for c in pairs.columns if c.startswith(DIFF_PREFIX)]
    if not diffs:
        raise ValueError(f"There is nothing to audit: no column starts with {DIFF_PREFIX}; pass a table made by oriented_matchups")
    any_missing = F.lit(False)
    for name in diffs:
        any_missing = any_missing | F.col(name).isNull() | F.isnan(F.col(name))
    if "MissingFeatures" in pairs.columns:
        any_missing = any_missing | (F.size("MissingFeatures") > 0)
    label = F.col(target)
    audit = pairs.agg(
        F.count(F.lit(1)).alias("Rows"),
        F.count_if(any_missing).alias("RowsMissingFeature"),
        F.count_if(label.isNull() | ~label.isin(0, 1)).alias("RowsBadLabel"),
        F.array_sort(F.collect_set(label.cast(T.IntegerType()))).alias("Labels"),
    )
    passed = (
        (F.col("Rows") >= 1)
        & (F.col("RowsMissingFeature") == 0)
        & (F.col("RowsBadLabel") == 0)
        & (F.col("Labels") == F.array(F.lit(0), F.lit(1)))
    )
    return audit.select("Rows", "RowsMissingFeature", "RowsBadLabel", "Labels", passed.alias("Passed"))


def require_training_audit(pairs: DataFrame, target: str = TARGET_COLUMN) -> dict:
    """Run the training audit and raise ValueError unless it passes."""
    row = training_audit(pairs, target).first().asDict()
    if not row["Passed"]:
        raise ValueError(f"Training data failed its audit: {row}")
    return row


def holdout_audit(results: DataFrame, holdout_season: int, expected_rows: int | None = None) -> DataFrame:
    """One row per rule with its violation count; zero everywhere means it passes.

    Repeated games are found with a grouped count (combined map-side), so a
    game repeated on a large share of rows does not land in one task.
    """
    totals = results.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("Season").isNull() | (F.col("Season") != holdout_season)).alias("season"),
        F.count_if(F.col("WTeamID") == F.col("LTeamID")).alias("same_team"),
        F.count_if(F.col("WScore") <= F.col("LScore")).alias("score_order"),
    )
    row_count = (
        F.when(F.col("rows") != F.lit(expected_rows), F.lit(1)).otherwise(F.lit(0)) if expected_rows is not None else F.lit(0)
    ).cast("bigint")
    rules = F.array(
        F.struct(F.lit("row_count").alias("Rule"), row_count.alias("Violations")),
        *[F.struct(F.lit(rule).alias("Rule"), F.col(rule).cast("bigint").alias("Violations")) for rule in ("season", "same_team", "score_order")],
    )
    repeated = (
        results.groupBy("Round", "WTeamID", "LTeamID")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("Violations"))
        .select(F.lit("duplicate_game").alias("Rule"), "Violations")
    )
    return totals.select(F.inline(rules)).unionByName(repeated)


def require_holdout_audit(results: DataFrame, holdout_season: int, expected_rows: int | None = None) -> None:
    """Raise ValueError naming every holdout rule that has violations."""
    broken = [f"{row.Rule} ({row.Violations})" for row in holdout_audit(results, holdout_season, expected_rows).collect() if row.Violations]
    if broken:
        raise ValueError(f"Held-out results break: {', '.join(broken)}")


def fold_audit(matchups: DataFrame, test_seasons: list[int], target: str = TARGET_COLUMN) -> DataFrame:
    """Per test season: test rows, earlier training rows and their label counts.

    One grouped count per season (the test seasons added with zero counts),
    then running sums over the season order on that small per-season table.
    """
    spark = matchups.sparkSession
    folds = spark.createDataFrame([(int(s),) for s in sorted(set(test_seasons))], "Season int")
    counted = matchups.select(
        "Season", F.lit(1).alias("n"), (F.col(target) == 1).cast("int").alias("wins"), (F.col(target) == 0).cast("int").alias("losses")
    ).where(F.col("Season").isNotNull())
    zeros = folds.select("Season", F.lit(0).alias("n"), F.lit(0).alias("wins"), F.lit(0).alias("losses"))
    per_season = counted.unionByName(zeros).groupBy("Season").agg(
        F.sum("n").cast("bigint").alias("n"), F.sum("wins").cast("bigint").alias("wins"), F.sum("losses").cast("bigint").alias("losses")
    )
    earlier = Window.orderBy("Season").rowsBetween(Window.unboundedPreceding, -1)
    running = per_season.select(
        F.col("Season").alias("TestSeason"),
        F.col("n").alias("TestRows"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).cast("bigint").alias("TrainingRows"),
        F.coalesce(F.sum("wins").over(earlier), F.lit(0)).cast("bigint").alias("TrainingWins"),
        F.coalesce(F.sum("losses").over(earlier), F.lit(0)).cast("bigint").alias("TrainingLosses"),
    )
    valid = (F.col("TestRows") > 0) & (F.col("TrainingWins") > 0) & (F.col("TrainingLosses") > 0)
    return running.join(folds.withColumnRenamed("Season", "TestSeason"), "TestSeason").select(
        "TestSeason", "TestRows", "TrainingRows", "TrainingWins", "TrainingLosses", valid.alias("Valid")
    )


def violation_preview(unknown_ids: DataFrame, incomplete: DataFrame, unknown_limit: int = 10, incomplete_limit: int = 5) -> DataFrame:
    """The smallest unknown team IDs and the first incomplete games, numbered.

    Each part is a top-k (sort with limit), so only k rows reach the final
    numbering.
    """
    ids = (
        unknown_ids.orderBy("TeamID")
        .limit(unknown_limit)
        .select(
            F.lit("unknown_team_ids").alias("Check"),
            F.row_number().over(Window.orderBy("TeamID")).cast(T.IntegerType()).alias("Position"),
            F.lit(None).cast(T.IntegerType()).alias("Season"),
            F.lit(None).cast(T.IntegerType()).alias("DayNum"),
            F.col("TeamID"),
            F.lit(None).cast(T.LongType()).alias("OtherTeamID"),
        )
    )
    order = ["Season", "DayNum", "TeamAID", "TeamBID"]
    games = (
        incomplete.orderBy(*order)
        .limit(incomplete_limit)
        .select(
            F.lit("incomplete_matchups").alias("Check"),
            F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType()).alias("Position"),
            "Season",
            "DayNum",
            F.col("TeamAID").alias("TeamID"),
            F.col("TeamBID").alias("OtherTeamID"),
        )
    )
    return ids.unionByName(games)


def validation_summary(counts: dict[str, DataFrame]) -> DataFrame:
    """One row per check with its violation count and whether it passed.

    ``counts`` maps check names to one-row DataFrames with a ``Violations``
    column; they are combined into one plan.
    """
    parts = [df.select(F.lit(name).alias("Check"), F.col("Violations").cast("bigint").alias("Violations")) for name, df in counts.items()]
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    return combined.select("Check", "Violations", (F.col("Violations") == 0).alias("Passed"))


def require_valid(summary: DataFrame, preview: DataFrame) -> None:
    """Raise ValueError when any check failed, showing the bounded preview."""
    failed = [row.Check for row in summary.where(~F.col("Passed")).collect()]
    if failed:
        sample = [row.asDict() for row in preview.collect()]
        raise ValueError(f"Data-quality checks failed: {', '.join(failed)}; sample: {sample}")

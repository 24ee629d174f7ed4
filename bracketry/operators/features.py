"""Team-game rows and the per-team, per-season feature table.

Plan shape, for regular-season games G and seeds S:

* ``team_game_rows`` unpivots G with ``inline`` - one scan, no shuffle.
* Totals are one grouped aggregate on (Season, TeamID); Spark combines map-side
  first, so a team that plays a large share of all games costs one partial row
  per partition and season, not a hot shuffle partition.
* Schedule strength first counts games and wins per season and pair of teams
  from a three-column scan, which bounds every join key by the
  number of distinct opponents, derives win rates from those counts in a
  window over each opponent's meetings and takes a weighted mean, without a
  join.
* The final joins are on (Season, TeamID) between aggregates already hash
  partitioned on those keys, so they need no further exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from bracketry.functions import first_digit_run, loser_location
from bracketry.schemas import (
    AVERAGED_COLUMNS,
    BOX_SCORE_STATS,
    FEATURE_GAME_COLUMNS,
    NON_FEATURE_COLUMNS,
    RATE_FEATURES,
    SUMMED_COLUMNS,
    TEAM_SEASON_KEYS,
    require_columns,
)
from bracketry.session import spread


def _side(team: str, opponent: str, won: int, location: Column | None) -> Column:
    return F.struct(
        F.col(f"{team}TeamID").alias("TeamID"),
        F.col(f"{opponent}TeamID").alias("OpponentID"),
        F.lit(won).alias("Won"),
        F.col(f"{team}Score").alias("Points"),
        F.col(f"{opponent}Score").alias("PointsAllowed"),
        *([location.alias("Location")] if location is not None else []),
        *[F.col(f"{team}{code}").alias(name) for code, name in BOX_SCORE_STATS],
    )


def team_game_rows(games: DataFrame, *, with_location: bool = True) -> DataFrame:
    """Two rows per game: the winner's view and the loser's view.

    Stats are renamed from their W/L codes; the loser's venue is the winner's
    with H and A swapped (unknown codes become null). Repeated games are kept.
    Column pruning does not reach inside the unpivot, so consumers that do not
    need the venue pass ``with_location=False`` to keep it out of the scan.
    """
    require_columns(games.columns, FEATURE_GAME_COLUMNS, "regular_games")
    winner = _side("W", "L", 1, F.col("WLoc") if with_location else None)
    loser = _side("L", "W", 0, loser_location(F.col("WLoc")) if with_location else None)
    rows = games.select("Season", "DayNum", "NumOT", F.inline(F.array(winner, loser)))
    return rows.withColumn("PointMargin", F.col("Points") - F.col("PointsAllowed")).withColumn(
        "TotalRebounds", F.col("OffensiveRebounds") + F.col("DefensiveRebounds")
    )


def _keyed(rows: DataFrame) -> DataFrame:
    # Rows without a season or team cannot form a team-season and are skipped.
    return rows.where(F.col("Season").isNotNull() & F.col("TeamID").isNotNull())


def team_season_totals(rows: DataFrame) -> DataFrame:
    """Games, wins, win rate, per-game means and shooting sums per (Season, TeamID).

    Means skip nulls (null when all are null); sums skip nulls and are 0 when
    all are null.
    """
    aggregates = (
        _keyed(rows)
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(
            F.count(F.lit(1)).alias("Games"),
            F.sum("Won").cast("bigint").alias("Wins"),
            *[F.avg(name).alias(f"Avg{name}") for name in AVERAGED_COLUMNS],
            *[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(f"Total{name}") for name in SUMMED_COLUMNS],
        )
    )
    return aggregates.select(
        *TEAM_SEASON_KEYS,
        "Games",
        "Wins",
        (F.col("Wins") / F.col("Games")).alias("WinPct"),
        *[f"Avg{name}" for name in AVERAGED_COLUMNS],
        *[f"Total{name}" for name in SUMMED_COLUMNS],
    )


def shooting_totals(games: DataFrame) -> DataFrame:
    """The six shooting sums per (Season, TeamID), from the 15 game columns that hold them."""
    codes = [(code, name) for code, name in BOX_SCORE_STATS if name in SUMMED_COLUMNS]
    sides = [F.struct(F.col(f"{side}TeamID").alias("TeamID"), *[F.col(f"{side}{code}").alias(name) for code, name in codes]) for side in ("W", "L")]
    rows = _keyed(games.select("Season", F.inline(F.array(*sides))))
    return rows.groupBy(*TEAM_SEASON_KEYS).agg(*[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(f"Total{name}") for name in SUMMED_COLUMNS])


def shooting_rates(totals: DataFrame) -> DataFrame:
    """Made over attempted season sums; null when nothing was attempted."""
    return totals.select(*TEAM_SEASON_KEYS, *_rate_columns())


def _rate_columns() -> list[Column]:
    return [F.try_divide(F.col(f"Total{made}"), F.col(f"Total{attempted}")).alias(rate) for rate, made, attempted in RATE_FEATURES]


def opponent_win_rates(totals: DataFrame) -> DataFrame:
    return totals.select("Season", F.col("TeamID").alias("OpponentID"), F.col("WinPct").alias("OpponentWinPct"))


def opponent_join(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Every team-game row with its opponent's win rate in the same season."""
    return rows.join(opponent_win_rates(totals), ["Season", "OpponentID"], "left").select(
        "Season", "DayNum", "TeamID", "OpponentID", "Won", "Points", "PointsAllowed", "OpponentWinPct"
    )


def _pair() -> tuple[Column, Column, Column]:
    """The two teams of a game, the lower ID first, and whether the loser is the first."""
    swapped = F.coalesce(F.col("LTeamID") < F.col("WTeamID"), F.lit(False))
    first = F.when(swapped, F.col("LTeamID")).otherwise(F.col("WTeamID"))
    return first, F.when(swapped, F.col("WTeamID")).otherwise(F.col("LTeamID")), swapped


def by_pair(games: DataFrame) -> DataFrame:
    """Season and teams of every game, each pair of teams in one task.

    Few pairs meet often in a season, so counting before the shuffle would hold
    nearly every game of a large input split in memory and save little.
    """
    first, second, _ = _pair()
    return spread(games.select("Season", "WTeamID", "LTeamID"), "Season", first, second)


def meetings(games: DataFrame) -> DataFrame:
    """Games and wins of each team against each opponent in a season, from three game columns.

    Games are counted once per pair of teams and only then seen from both
    sides, which halves what a task holds and shuffles while it counts. A
    team's key count is bounded by its distinct opponents however many games
    it plays. Games without one of their teams can add a second row per team.
    Games from ``by_pair`` are counted where they are.
    """
    first, second, swapped = _pair()
    pairs = games.groupBy("Season", first.alias("First"), second.alias("Second")).agg(F.count(F.lit(1)).alias("n"), F.count_if(~swapped).alias("won"))
    sides = [
        F.struct(F.col(team).alias("TeamID"), F.col(opponent).alias("OpponentID"), F.col("n").alias("Meetings"), wins.alias("MeetingWins"))
        for team, opponent, wins in (("First", "Second", F.col("won")), ("Second", "First", F.col("n") - F.col("won")))
    ]
    return _keyed(pairs.select("Season", F.inline(F.array(*sides))))


def season_win_rates(games: DataFrame) -> DataFrame:
    """WinPct per (Season, TeamID) from the counts of meetings, so that no box-score column is read."""
    return meetings(by_pair(games)).groupBy(*TEAM_SEASON_KEYS).agg((F.sum("MeetingWins") / F.sum("Meetings")).alias("WinPct"))


def game_opponents(games: DataFrame, win_rates: DataFrame) -> DataFrame:
    """Every team-game row with its opponent's win rate, from the six game columns it needs.

    Give ``win_rates`` (from ``season_win_rates``) stored: the join of a team
    that plays a large share of all games can then be split.
    """
    sides = [
        F.struct(
            F.col(f"{team}TeamID").alias("TeamID"),
            F.col(f"{other}TeamID").alias("OpponentID"),
            F.lit(won).alias("Won"),
            F.col(f"{team}Score").alias("Points"),
            F.col(f"{other}Score").alias("PointsAllowed"),
        )
        for team, other, won in (("W", "L", 1), ("L", "W", 0))
    ]
    rows = games.select("Season", "DayNum", F.inline(F.array(*sides)))
    return opponent_join(rows, win_rates)


def schedule_strength(games: DataFrame) -> DataFrame:
    """Mean opponent win rate over the games a team played in a season.

    An opponent met twice counts twice, and its win rate includes its games
    against this team. What a team lost its opponents won, so win rates come
    from a window over the same meeting counts: one scan of three columns, no
    join, and a window never holds more rows than a team has opponents.
    """
    met = spread(meetings(by_pair(games)), "Season", "OpponentID")
    opponent = Window.partitionBy("Season", "OpponentID")
    won_by_opponent = F.sum(F.col("Meetings") - F.col("MeetingWins")).over(opponent) / F.sum("Meetings").over(opponent)
    weighted = met.withColumn("OpponentWinPct", F.when(F.col("OpponentID").isNotNull(), won_by_opponent))
    return weighted.groupBy(*TEAM_SEASON_KEYS).agg(
        (F.sum(F.col("Meetings") * F.col("OpponentWinPct")) / F.sum("Meetings")).alias("StrengthOfSchedule")
    )


def season_seeds(seeds: DataFrame) -> DataFrame:
    """One seed code per (Season, TeamID): the smallest by code-point order.

    Exact repeats collapse; a team listed with several different codes keeps
    the smallest (``duplicate_keys`` reports such keys).
    """
    require_columns(seeds.columns, ["Season", "Seed", "TeamID"], "tourney_seeds")
    return _keyed(seeds).groupBy(*TEAM_SEASON_KEYS).agg(F.min("Seed").alias("Seed"))


def seed_numbers(seeds: DataFrame) -> DataFrame:
    """Every seed row with the number in its code (``W16a`` gives 16)."""
    return seeds.select("Season", "Seed", "TeamID", first_digit_run(F.col("Seed")).alias("SeedNumber"))


def feature_enrichment(strength: DataFrame, seeds: DataFrame) -> DataFrame:
    """Schedule strength and seed for each team-season with games; unseeded teams stay.

    ``strength`` has a row for every team-season with games.
    """
    return (
        strength.join(season_seeds(seeds), TEAM_SEASON_KEYS, "left")
        .select(*TEAM_SEASON_KEYS, "StrengthOfSchedule", "Seed", first_digit_run(F.col("Seed")).alias("SeedNumber"))
    )


def team_season_features(games: DataFrame, seeds: DataFrame) -> DataFrame:
    """The 28-column team-season table: totals, rates, schedule strength and seed."""
    totals = team_season_totals(team_game_rows(games, with_location=False))
    strength = schedule_strength(games)
    return (
        totals.join(strength, TEAM_SEASON_KEYS, "left")
        .join(season_seeds(seeds), TEAM_SEASON_KEYS, "left")
        .select(
            *totals.columns,
            *_rate_columns(),
            "StrengthOfSchedule",
            "Seed",
            first_digit_run(F.col("Seed")).alias("SeedNumber"),
        )
    )


def feature_columns(team_seasons: DataFrame) -> list[str]:
    """Numeric team-season columns other than keys, in table order."""
    names = [f.name for f in team_seasons.schema.fields if f.name not in NON_FEATURE_COLUMNS and isinstance(f.dataType, NumericType)]
    if not names:
        raise ValueError("The team-season table has no numeric column besides its keys; build it with team_season_features")
    return names

"""Regular-season games as training rows: each side's form before the day of the game."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bracketry.schemas import DIFF_PREFIX
from bracketry.session import spread

FORM = ["WinPct", "AvgPoints", "AvgPointsAllowed"]


def form_before_day(games: DataFrame) -> DataFrame:
    """WinPct, AvgPoints and AvgPointsAllowed of every team before each day it plays.

    Games are summed per team and day first, so a window holds at most one row
    for each day of a season, however many games a team has. They are dealt by
    day before summing, as few teams play twice a day: sums held before the
    shuffle would take a place for nearly every game. First days have no form
    and no row.
    """
    sides = [
        F.struct(F.col(f"{team}TeamID").alias("TeamID"), F.lit(won).alias("Won"), F.col(f"{team}Score").alias("Points"), F.col(f"{other}Score").alias("PointsAllowed"))
        for team, other, won in (("W", "L", 1), ("L", "W", 0))
    ]
    rows = games.select("Season", "DayNum", F.inline(F.array(*sides)))
    days = spread(rows, "Season", "TeamID", "DayNum").groupBy("Season", "TeamID", "DayNum").agg(F.count(F.lit(1)).alias("Games"), *[F.sum(c).alias(c) for c in ("Won", "Points", "PointsAllowed")])
    earlier = Window.partitionBy("Season", "TeamID").orderBy("DayNum").rowsBetween(Window.unboundedPreceding, -1)
    played = F.sum("Games").over(earlier)
    means = [(F.sum(c).over(earlier) / played).alias(name) for c, name in zip(("Won", "Points", "PointsAllowed"), FORM)]
    return spread(days, "Season", "TeamID").select("Season", "TeamID", "DayNum", *means).where(F.col("WinPct").isNotNull())


def form_matchups(games: DataFrame, form: DataFrame) -> DataFrame:
    """Every game between two teams with earlier games: label, form differences and venue.

    The lower team ID is team A. Diff_Venue is 1 for a home game of team A, -1
    for an away game and 0 on neutral or unknown ground.
    """
    a_won = F.col("WTeamID") < F.col("LTeamID")
    winner_venue = F.when(F.col("WLoc") == "H", 1.0).when(F.col("WLoc") == "A", -1.0).otherwise(0.0)
    pairs = games.where(F.col("WTeamID") != F.col("LTeamID")).select(
        "Season",
        "DayNum",
        F.least("WTeamID", "LTeamID").alias("TeamAID"),
        F.greatest("WTeamID", "LTeamID").alias("TeamBID"),
        a_won.cast("int").alias("TeamAWin"),
        F.when(a_won, winner_venue).otherwise(-winner_venue).alias(f"{DIFF_PREFIX}Venue"),
    )
    for side in "AB":
        known = form.select("Season", "DayNum", F.col("TeamID").alias(f"Team{side}ID"), *[F.col(c).alias(f"{side}_{c}") for c in FORM])
        keys = ["Season", "DayNum", f"Team{side}ID"]
        pairs = spread(pairs, *keys).join(spread(known, *keys), keys)
    differences = [(F.col(f"A_{c}") - F.col(f"B_{c}")).alias(f"{DIFF_PREFIX}{c}") for c in FORM]
    return pairs.select("Season", "DayNum", "TeamAID", "TeamBID", "TeamAWin", *differences, f"{DIFF_PREFIX}Venue")

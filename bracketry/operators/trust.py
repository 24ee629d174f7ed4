"""How far a ranking system can be trusted: how often the better-ranked team won."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bracketry.functions import casefold, strip_unicode_space


def named_ranks(rankings: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rankings that hold a rank, with System: the name without outer white space and case.

    Each spelling is folded once, not once per ranking.
    """
    spellings = store(rankings.select("SystemName").distinct().withColumn("System", casefold(strip_unicode_space(F.col("SystemName")))))
    return rankings.where(F.col("OrdinalRank").isNotNull()).join(F.broadcast(spellings), "SystemName")


def rank_periods(named: DataFrame) -> DataFrame:
    """Each system's rank of a team with the days it holds for: from FromDay until before UntilDay (null: open).

    If a day holds several ranks of one team by one system, the smallest counts.
    """
    daily = named.groupBy("Season", "TeamID", "System", F.col("RankingDayNum").alias("FromDay")).agg(F.min("OrdinalRank").alias("Rank"))
    following = F.lead("FromDay").over(Window.partitionBy("Season", "TeamID", "System").orderBy("FromDay"))
    return daily.withColumn("UntilDay", following)


def ranks_by_day(periods: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every team's Ranks on each ranking day of its season, in the order of the season's Systems."""
    holds = lambda day: (day >= F.col("FromDay")) & (F.col("UntilDay").isNull() | (day < F.col("UntilDay")))
    days = periods.join(F.broadcast(calendar), "Season").select("Season", "TeamID", "System", "Rank", F.explode(F.filter("Days", holds)).alias("Day"))
    known = days.groupBy("Season", "Day", "TeamID").agg(F.map_from_entries(F.collect_list(F.struct("System", "Rank"))).alias("known"))
    ranks = F.transform("Systems", lambda system: F.col("known")[system])
    return known.join(F.broadcast(calendar), "Season").select("Season", "Day", "TeamID", ranks.alias("Ranks"))


def ranking_accuracy(games: DataFrame, rankings: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Games, Correct and Accuracy per SystemName and Season.

    A game counts for a system that ranks both teams, differently, by the day
    of the game. Ranks only change on ranking days, so games of the same teams
    since the same ranking day are counted first, and a team's ranks by all
    systems travel in one row: the joins hold no row per game and system.
    """
    named = named_ranks(rankings, store)
    calendar = store(named.groupBy("Season").agg(F.array_sort(F.collect_set("System")).alias("Systems"), F.collect_set("RankingDayNum").alias("Days")))
    latest = F.array_max(F.filter("Days", lambda day: day <= F.col("DayNum")))
    dated = games.join(F.broadcast(calendar), "Season").withColumn("Day", latest).where(F.col("Day").isNotNull())
    met = store(dated.groupBy("Season", "Day", "WTeamID", "LTeamID").agg(F.count(F.lit(1)).alias("n")))
    ranked = store(ranks_by_day(rank_periods(named), calendar))
    winners, losers = (ranked.withColumnsRenamed({"TeamID": f"{side}TeamID", "Ranks": f"{side}Ranks"}) for side in "WL")
    rated = met.join(winners, ["Season", "Day", "WTeamID"]).join(losers, ["Season", "Day", "LTeamID"])
    # True where the winner had the better rank; null without two different ranks.
    right = F.zip_with("WRanks", "LRanks", lambda winner, loser: F.when(winner != loser, winner < loser))
    judged = rated.select("Season", "n", F.posexplode(right).alias("Position", "Right")).where(F.col("Right").isNotNull())
    counts = judged.groupBy("Season", "Position").agg(F.sum("n").alias("Games"), F.sum(F.when(F.col("Right"), F.col("n")).otherwise(0)).alias("Correct"))
    return counts.join(F.broadcast(calendar), "Season").select(
        F.col("Systems")[F.col("Position")].alias("SystemName"), "Season", "Games", "Correct", (F.col("Correct") / F.col("Games")).alias("Accuracy")
    )

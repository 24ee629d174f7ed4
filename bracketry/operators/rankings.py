"""Consensus of the ranking systems just before the tournament."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketry.functions import casefold, strip_unicode_space
from bracketry.schemas import DIFF_PREFIX, TEAM_SEASON_KEYS

# The last ranking day before the tournaments begin.
LAST_RANKING_DAY = 133


def consensus_rankings(rankings: DataFrame, last_day: int = LAST_RANKING_DAY) -> DataFrame:
    """Systems, MeanRank, BestRank and WorstRank per (Season, TeamID).

    Each system counts once for a team, with its latest rank up to
    ``last_day`` (the smallest if that day holds several). Systems are told
    apart by name without outer white space and case. Rows without a rank are
    skipped; both aggregates combine map-side.
    """
    usable = rankings.where(F.col("OrdinalRank").isNotNull() & (F.col("RankingDayNum") <= last_day))
    # Raw spellings are merged first, so names are folded once per team and spelling, not once per ranking day.
    latest = F.max(F.struct("RankingDayNum", (-F.col("OrdinalRank")).alias("Negated")))
    spelled = usable.groupBy(*TEAM_SEASON_KEYS, "SystemName").agg(latest.alias("Latest"))
    folded = spelled.withColumn("System", casefold(strip_unicode_space(F.col("SystemName"))))
    systems = folded.groupBy(*TEAM_SEASON_KEYS, "System").agg((-F.max("Latest")["Negated"]).alias("Rank"))
    return systems.groupBy(*TEAM_SEASON_KEYS).agg(
        F.count(F.lit(1)).alias("Systems"), F.avg("Rank").alias("MeanRank"), F.min("Rank").alias("BestRank"), F.max("Rank").alias("WorstRank")
    )


def with_rank_difference(matchups: DataFrame, consensus: DataFrame) -> DataFrame:
    """The matchups in which both teams are ranked, with the difference of their mean ranks."""
    sides = [consensus.select("Season", F.col("TeamID").alias(f"Team{side}ID"), F.col("MeanRank").alias(f"_{side}")) for side in "AB"]
    ranked = matchups.join(sides[0], ["Season", "TeamAID"]).join(sides[1], ["Season", "TeamBID"])
    return ranked.select(*matchups.columns, (F.col("_A") - F.col("_B")).alias(f"{DIFF_PREFIX}MeanRank"))

"""Two teams compared by their own meetings and by the opponents they share in a season."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketry.operators.scoring import resolve_requests

COMMON = ["Games", "Wins", "Margin"]


def opponent_records(games: DataFrame) -> DataFrame:
    """Games, Wins and summed Margin per Season, TeamID and OpponentID."""
    margin = F.col("WScore").cast("long") - F.col("LScore")
    won = F.struct(F.col("WTeamID").alias("TeamID"), F.col("LTeamID").alias("OpponentID"), F.lit(1).alias("Won"), margin.alias("Margin"))
    lost = F.struct(F.col("LTeamID").alias("TeamID"), F.col("WTeamID").alias("OpponentID"), F.lit(0).alias("Won"), (-margin).alias("Margin"))
    rows = games.select("Season", F.inline(F.array(won, lost)))
    return rows.groupBy("Season", "TeamID", "OpponentID").agg(F.count(F.lit(1)).alias("Games"), F.sum("Won").alias("Wins"), F.sum("Margin").alias("Margin"))


def compared_pairs(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """For each distinct (Season, Lower, Higher): meetings won, shared opponents and both records against them.

    Shared opponents are looked for among those of the team that has fewer
    (``Near``): a team that meets nearly all others costs no more than the
    teams it is compared with. Pairs that share no opponent and never met are
    left out.
    """
    opponents = records.groupBy("Season", "TeamID").agg(F.count(F.lit(1)).alias("Opponents"))
    for side in ("Lower", "Higher"):
        pairs = pairs.join(opponents.withColumnsRenamed({"TeamID": side, "Opponents": f"{side}Opponents"}), ["Season", side])
    lower_is_near = F.col("LowerOpponents") <= F.col("HigherOpponents")
    ordered = pairs.select(
        "Season", F.when(lower_is_near, F.col("Lower")).otherwise(F.col("Higher")).alias("Near"), F.when(lower_is_near, F.col("Higher")).otherwise(F.col("Lower")).alias("Far")
    )
    sides = {
        side: records.select("Season", F.col("TeamID").alias(side), "OpponentID", *[F.col(c).alias(f"{side}{c}") for c in COMMON])
        for side in ("Near", "Far")
    }
    met = F.col("OpponentID") == F.col("Far")
    shared = F.col("FarGames").isNotNull() & ~met & (F.col("OpponentID") != F.col("Near"))
    both = ordered.join(sides["Near"], ["Season", "Near"]).join(sides["Far"], ["Season", "Far", "OpponentID"], "left")
    found = both.where(met | shared).groupBy("Season", "Near", "Far").agg(
        F.sum(F.when(met, F.col("NearWins"))).alias("NearMeetingWins"),
        F.sum(F.when(met, F.col("NearGames") - F.col("NearWins"))).alias("FarMeetingWins"),
        F.count_if(shared).alias("CommonOpponents"),
        *[F.sum(F.when(shared, F.col(f"{side}{c}"))).alias(f"{side}Common{c}") for side in sides for c in COMMON],
    )
    near_is_lower = F.col("Near") < F.col("Far")
    values = ["MeetingWins", *[f"Common{c}" for c in COMMON]]
    return found.select(
        "Season",
        F.least("Near", "Far").alias("Lower"),
        F.greatest("Near", "Far").alias("Higher"),
        "CommonOpponents",
        *[F.when(near_is_lower, F.col(f"Near{v}")).otherwise(F.col(f"Far{v}")).alias(f"Lower{v}") for v in values],
        *[F.when(near_is_lower, F.col(f"Far{v}")).otherwise(F.col(f"Near{v}")).alias(f"Higher{v}") for v in values],
    )


def compare_requested_teams(requests: DataFrame, games: DataFrame, lookup: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row per request with both teams' meetings and records against shared opponents.

    Every pair is compared once, however often and in whichever order it is
    requested. Counts are 0 where there are no such games, and null where the
    request does not name two different known teams.
    """
    a, b = F.col("_IdA"), F.col("_IdB")
    resolved = store(resolve_requests(requests, None, lookup).select("RequestID", "Season", "_IdA", "_IdB", F.least(a, b).alias("Lower"), F.greatest(a, b).alias("Higher")))
    pairs = resolved.where(a != b).select("Season", "Lower", "Higher").distinct()
    # Only requested teams are compared: the records of all others are not kept.
    requested = pairs.select("Season", F.explode(F.array("Lower", "Higher")).alias("TeamID")).distinct()
    records = store(opponent_records(games).join(requested, ["Season", "TeamID"], "left_semi"))
    found = store(compared_pairs(pairs, records))
    rows = resolved.join(found, ["Season", "Lower", "Higher"], "left")

    def of(team: str, name: str):
        return F.when(F.col(f"_Id{team}") == F.col("Lower"), F.col(f"Lower{name}")).otherwise(F.col(f"Higher{name}"))

    def count(value):
        return F.when(a != b, F.coalesce(value, F.lit(0)).cast("long"))

    common = {
        team: [
            count(of(team, "CommonGames")).alias(f"Team{team}CommonGames"),
            count(of(team, "CommonWins")).alias(f"Team{team}CommonWins"),
            F.when(a != b, F.try_divide(of(team, "CommonMargin"), of(team, "CommonGames"))).alias(f"Team{team}CommonMargin"),
        ]
        for team in "AB"
    }
    return rows.select(
        "RequestID",
        "Season",
        a.alias("TeamAID"),
        b.alias("TeamBID"),
        *[count(of(team, "MeetingWins")).alias(f"Team{team}MeetingWins") for team in "AB"],
        count(F.col("CommonOpponents")).alias("CommonOpponents"),
        *common["A"],
        *common["B"],
    )

"""Merging repeated and corrected reports of one game.

Most games have one report. It takes a count of hashed keys to tell them, and
they are passed on as they are. Of the others, exact repeats are counted first,
so that however often a report was sent, one row of it is left. Reports of one game differ in few columns. With the columns
dealt into one group more than may differ, two such reports agree on all of at
least one group: an equi-join on the groups finds every pair, without pairing
reports that have little in common. Reports linked through others belong to
one game too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketry.schemas import ROW_ORDER, TABLE_SCHEMAS

GAME_COLUMNS = [field.name for field in TABLE_SCHEMAS["regular_games"].fields]
GAME_KEYS = ["Season", "DayNum", "WTeamID", "LTeamID"]
COMPARED = [name for name in GAME_COLUMNS if name not in GAME_KEYS]


#: Keys of repeated games up to this number are sent to every task.
FEW_KEYS = 5_000_000


def split_reports(reports: DataFrame, store: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The reports that are alone with their game's keys, and all others.

    Keys are compared by hash; games whose hashes happen to be equal are among the others.
    """
    hashed = reports.withColumn("KeyHash", F.xxhash64(*GAME_KEYS))
    repeated = store(hashed.groupBy("KeyHash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("KeyHash"))
    if repeated.count() <= FEW_KEYS:
        repeated = F.broadcast(repeated)
    return tuple(hashed.join(repeated, "KeyHash", how).drop("KeyHash") for how in ("left_anti", "left_semi"))


def report_versions(reports: DataFrame) -> DataFrame:
    """Every distinct report with its number of repeats and the place of the last one in stored order."""
    return reports.groupBy(*GAME_COLUMNS).agg(F.count(F.lit(1)).alias("Reports"), F.max(ROW_ORDER).alias("Latest"))


def _links(versions: DataFrame, max_differences: int) -> DataFrame:
    """(Latest, Other) for each two versions of one game that differ in at most ``max_differences`` columns, both ways."""
    groups = [F.struct(F.lit(k).alias("part"), F.xxhash64(*[F.struct(F.col(c).isNull(), c) for c in COMPARED[k :: max_differences + 1]]).alias("hash")) for k in range(max_differences + 1)]
    # Only games with several versions need a second look.
    several = versions.groupBy(*GAME_KEYS).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    parts = versions.join(several, GAME_KEYS).select(*GAME_KEYS, "Latest", F.struct(*COMPARED).alias("row"), F.inline(F.array(*groups)))
    other = parts.select(*GAME_KEYS, F.col("Latest").alias("Other"), F.col("row").alias("other_row"), "part", "hash")
    differences = sum(((~F.col(f"row.{c}").eqNullSafe(F.col(f"other_row.{c}"))).cast("int") for c in COMPARED), F.lit(0))
    pairs = parts.join(other, [*GAME_KEYS, "part", "hash"]).where((F.col("Latest") != F.col("Other")) & (differences <= max_differences))
    return pairs.select("Latest", "Other").distinct()


def same_games(versions: DataFrame, max_differences: int, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``versions`` with ``Game``: the place of the last report among all that belong to the same game."""
    links = store(_links(versions, max_differences))
    found = store(links.groupBy("Latest").agg(F.max("Other").alias("Game")).select("Latest", F.greatest("Latest", "Game").alias("Game")))
    while True:
        further = links.join(found.select(F.col("Latest").alias("Other"), F.col("Game").alias("OtherGame")), "Other").groupBy("Latest").agg(F.max("OtherGame").alias("OtherGame"))
        moved = store(found.join(further, "Latest").select("Latest", F.greatest("Game", "OtherGame").alias("Game"), (F.col("OtherGame") > F.col("Game")).alias("moved")))
        found = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    return versions.join(found, "Latest", "left").withColumn("Game", F.coalesce("Game", "Latest"))


def merged_games(grouped: DataFrame) -> DataFrame:
    """One row per game: its last report unchanged, and how many reports it had."""
    last = F.max_by(F.struct(*GAME_COLUMNS), "Latest").alias("row")
    return grouped.groupBy("Game").agg(last, F.sum("Reports").alias("Reports")).select("row.*", "Reports")


def superseded_reports(grouped: DataFrame) -> DataFrame:
    """The other reports, each version once with its number."""
    others = F.col("Reports") - (F.col("Latest") == F.col("Game")).cast("int")
    return grouped.select(*GAME_COLUMNS, others.alias("Reports")).where("Reports > 0")

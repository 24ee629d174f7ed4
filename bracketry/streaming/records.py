"""Running per-team season records from a stream of regular-season games.

Records are a streaming aggregation keyed by (Season, TeamID) with no
watermark: a late game for any season updates that season's record, and no
row is dropped for lateness. The state holds one small row per team-season.

Each micro-batch emits the records it changed (update mode). The sink writes
batch ``N`` to its own ``epoch=N`` folder, replacing that folder if the batch
is replayed after a failure, so together with the checkpointed source
offsets and state every game counts exactly once across stops and restarts.
The current table is the latest version of each key across epochs;
``compact_season_records`` folds the epochs so far into a snapshot so that
readers need only the snapshot and the epochs after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

RECORD_COLUMNS = ["Season", "TeamID", "Games", "Wins", "PointsFor", "PointsAgainst"]


def season_record_updates(games: DataFrame, keys: tuple[str, ...] = ("Season", "TeamID")) -> DataFrame:
    """Games, wins and points for and against per (Season, TeamID), or by day as well.

    A team listed on both sides of a game counts two games.
    """
    sides = games.select(
        *[key for key in keys if key != "TeamID"],
        F.inline(
            F.array(
                F.struct(F.col("WTeamID").alias("TeamID"), F.lit(1).alias("Won"), F.col("WScore").alias("For"), F.col("LScore").alias("Against")),
                F.struct(F.col("LTeamID").alias("TeamID"), F.lit(0).alias("Won"), F.col("LScore").alias("For"), F.col("WScore").alias("Against")),
            )
        ),
    )
    return sides.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("Games"),
        F.sum("Won").cast("bigint").alias("Wins"),
        F.sum("For").cast("bigint").alias("PointsFor"),
        F.sum("Against").cast("bigint").alias("PointsAgainst"),
    )


def start_season_records(games: DataFrame, output_path: str, checkpoint_path: str, *, available_now: bool = True) -> StreamingQuery:
    """Start maintaining records from a streaming DataFrame of games."""

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        batch.select(*RECORD_COLUMNS).write.mode("overwrite").parquet(f"{output_path}/epoch={epoch_id}")

    writer = season_record_updates(games).writeStream.outputMode("update").foreachBatch(write_epoch).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _latest_records(spark: SparkSession, output_path: str, snapshot_path: str | None, through: int | None) -> DataFrame:
    """Latest version of each key across the epochs (and an optional snapshot)."""
    epochs = spark.read.parquet(output_path)
    if through is not None:
        epochs = epochs.where(F.col("epoch") <= F.lit(through))
    if snapshot_path is not None:
        snapshot = spark.read.parquet(snapshot_path)
        covered = int(snapshot.agg(F.max("epoch")).first()[0])
        epochs = epochs.where(F.col("epoch") > F.lit(covered)).unionByName(snapshot.select(*RECORD_COLUMNS, "epoch"))
    latest = epochs.groupBy("Season", "TeamID").agg(F.max_by(F.struct(*RECORD_COLUMNS[2:]), "epoch").alias("r"))
    return latest.select("Season", "TeamID", *[F.col(f"r.{name}").alias(name) for name in RECORD_COLUMNS[2:]])


def read_season_records(spark: SparkSession, output_path: str, snapshot_path: str | None = None) -> DataFrame:
    """The current record of every team-season: its version from the latest epoch.

    With a snapshot from ``compact_season_records``, only the epochs after
    the snapshot's last epoch are read next to it.
    """
    return _latest_records(spark, output_path, snapshot_path, None)


def compact_season_records(spark: SparkSession, output_path: str, snapshot_path: str, previous_snapshot: str | None = None) -> int:
    """Fold the epochs written so far (and an earlier snapshot) into a new snapshot.

    The snapshot holds one row per team-season stamped with the last epoch it
    includes, so readers combine it with newer epochs only, and the epochs it
    covers can be retired by the deployment's retention policy. Epochs that
    arrive while compacting are newer and stay outside. Returns the last
    epoch included.
    """
    last = int(spark.read.parquet(output_path).agg(F.max("epoch")).first()[0])
    current = _latest_records(spark, output_path, previous_snapshot, last)
    current.select(*RECORD_COLUMNS, F.lit(last).alias("epoch")).write.mode("overwrite").parquet(snapshot_path)
    return last

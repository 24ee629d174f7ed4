"""Running season records after each day a team played, from a stream of games.

Each micro-batch writes what its games add to the totals of every (Season,
TeamID, DayNum) to its own epoch folder; the epochs together are the state, so
no game is too late and nothing has to fit a state store. The batch then adds
up the seasons of the teams concerned anew and writes their records from the
first changed day on, which corrects later days that were reported before. A
replayed batch replaces its folders, so games count exactly once across stops
and restarts. The current records are the latest version of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bracketry.streaming.records import season_record_updates

KEYS = ("Season", "TeamID", "DayNum")
COUNTS = ["Games", "Wins", "PointsFor", "PointsAgainst"]


def running_records(days: DataFrame, *others: str) -> DataFrame:
    """Day totals added up over each team's season so far, with ``others`` unchanged."""
    so_far = Window.partitionBy("Season", "TeamID").orderBy("DayNum")
    return days.select(*KEYS, *others, *[F.sum(name).over(so_far).alias(name) for name in COUNTS])


def start_daily_records(games: DataFrame, output_path: str, checkpoint_path: str, *, available_now: bool = True) -> StreamingQuery:
    """Start maintaining daily records from a streaming DataFrame of games."""

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        totals = f"{output_path}/totals"
        season_record_updates(batch, KEYS).select(*KEYS, *COUNTS).write.mode("overwrite").parquet(f"{totals}/epoch={epoch_id}")
        changed = spark.read.parquet(f"{totals}/epoch={epoch_id}").groupBy("Season", "TeamID").agg(F.min("DayNum").alias("Since"))
        added = spark.read.parquet(totals).where(F.col("epoch") <= epoch_id).join(changed, ["Season", "TeamID"])
        days = added.groupBy(*KEYS).agg(F.max("Since").alias("Since"), *[F.sum(name).alias(name) for name in COUNTS])
        corrected = running_records(days, "Since").where(F.col("DayNum") >= F.col("Since"))
        corrected.select(*KEYS, *COUNTS).write.mode("overwrite").parquet(f"{output_path}/records/epoch={epoch_id}")

    writer = games.writeStream.foreachBatch(write_epoch).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_daily_records(spark: SparkSession, output_path: str) -> DataFrame:
    """Season, TeamID, DayNum and the team's record up to and including that day."""
    epochs = spark.read.parquet(f"{output_path}/records")
    return epochs.groupBy(*KEYS).agg(*[F.max_by(name, "epoch").alias(name) for name in COUNTS])

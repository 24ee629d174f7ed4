"""Scoring requests and held-out results as they arrive on a stream.

Both are stateless stream-static joins: each micro-batch of arriving rows is
joined with stored lookup tables (team references, names and team-season
features) that were written before the stream started, so no batch rebuilds
them. Output goes to Spark's file sink, whose commit log makes every batch
land exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bracketry.operators import holdout as ho
from bracketry.operators import matchups as mu
from bracketry.operators import resolve as rs
from bracketry.operators import scoring as sc
from bracketry.operators.model import WinModel
from bracketry.sources import read_holdout, write_table


def store_lookups(spark: SparkSession, teams: DataFrame, team_seasons: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the static sides once and return them as read back from storage."""
    tables = {"lookup": rs.reference_lookup(teams), "names": mu.dedupe_teams(teams), "team_seasons": team_seasons}
    stored = {}
    for name, df in tables.items():
        write_table(df, f"{folder}/{name}")
        stored[name] = spark.read.parquet(f"{folder}/{name}")
    return stored


def _start(scored: DataFrame, output_path: str, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    writer = scored.writeStream.format("parquet").option("path", output_path).option("checkpointLocation", checkpoint_path).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_request_scoring(
    requests: DataFrame, lookups: dict[str, DataFrame], model: WinModel, output_path: str, checkpoint_path: str, *, available_now: bool = True
) -> StreamingQuery:
    """Score each arriving request once, exactly as the batch pair scorer does."""
    scored = sc.predict_pairs(requests, None, lookups["team_seasons"], model, lookup=lookups["lookup"], names=lookups["names"])
    return _start(scored, output_path, checkpoint_path, available_now)


def start_holdout_scoring(
    results: DataFrame,
    lookups: dict[str, DataFrame],
    model: WinModel,
    output_path: str,
    checkpoint_path: str,
    holdout_season: int = ho.DEFAULT_HOLDOUT_SEASON,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Score each arriving held-out result; the model is checked before the stream starts."""
    ho.require_holdout_model(model, holdout_season)
    scored = ho.holdout_evaluation(read_holdout(results), lookups["team_seasons"], None, model, holdout_season, names=lookups["names"])
    return _start(scored, output_path, checkpoint_path, available_now)

"""Session settings and the shared storage location for intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins from
# runtime sizes (broadcasting a side only when it is measured small) and
# splits skewed shuffle partitions, e.g. those of a team that plays a large
# share of all games. Scan splits and shuffle targets are sized so a task's
# input stays well inside executor memory at any scale; the shuffle starts
# wide and adaptive execution coalesces it to the target size.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "bracketry", conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings and the web UI off."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that need scratch tables or default output locations write under it,
    so every executor sees the same files and a lost executor cannot take the
    only copy with it.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/")
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/bracketry/{name}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """``df`` dealt by ``keys`` into ``spark.sql.shuffle.partitions`` partitions, which stay as they are.

    Adaptive execution merges the partitions of an ordinary shuffle up to a
    compressed size. Sorting or counting then holds many times that size in one
    task; after this shuffle it holds only the task's fixed share of the rows.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)

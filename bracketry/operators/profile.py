"""Profiles of loaded tables: row counts, season spans and distinct teams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: TableName, Rows and Columns (as stored)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("Rows")).select(
            F.lit(name).alias("TableName"), "Rows", F.lit(len([c for c in df.columns if not c.startswith("RowOrder")])).cast(T.IntegerType()).alias("Columns")
        )
        for name, df in tables.items()
    ]
    return _union(parts)


def dataset_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table, and the season span of tables that have seasons."""
    parts = []
    for name, df in tables.items():
        if "Season" in df.columns:
            stats = df.agg(F.count(F.lit(1)).alias("Rows"), F.min("Season").alias("FirstSeason"), F.max("Season").alias("LastSeason"))
        else:
            stats = df.agg(
                F.count(F.lit(1)).alias("Rows"),
                F.lit(None).cast(T.IntegerType()).alias("FirstSeason"),
                F.lit(None).cast(T.IntegerType()).alias("LastSeason"),
            )
        parts.append(
            stats.select(
                F.lit(name).alias("TableName"),
                "Rows",
                "FirstSeason",
                "LastSeason",
                F.concat_ws("-", F.col("FirstSeason").cast("string"), F.col("LastSeason").cast("string")).alias("SeasonRange"),
            ).withColumn("SeasonRange", F.when(F.col("FirstSeason").isNotNull(), F.col("SeasonRange")))
        )
    return _union(parts)


def approx_distinct_teams_per_season(games: dict[str, DataFrame], relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct team IDs per (TableName, Season) from HyperLogLog++ sketches.

    Each task builds a fixed-size sketch per season and only the sketches are
    shuffled, so the cost does not depend on how many teams there are.
    """
    parts = [
        df.select("Season", F.explode(F.array("WTeamID", "LTeamID")).alias("TeamID"))
        .groupBy("Season")
        .agg(F.approx_count_distinct("TeamID", relative_error).alias("ApproxTeams"))
        .select(F.lit(name).alias("TableName"), "Season", F.col("ApproxTeams").cast("bigint").alias("ApproxTeams"))
        for name, df in games.items()
    ]
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    return combined


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: Rows, Filled, MinValue, MaxValue, Total; one aggregate per table.

    Numbers are compared as numbers, text by code point. Total sums a numeric
    column, and the lengths of a text column.
    """
    parts = []
    for table, df in tables.items():
        measures = []
        for field in df.schema.fields:
            value = F.col(f"`{field.name}`")
            size = F.char_length(value) if isinstance(field.dataType, T.StringType) else value
            measures.append(
                F.struct(
                    F.lit(field.name).alias("ColumnName"),
                    F.count(F.lit(1)).alias("Rows"),
                    F.count(value).alias("Filled"),
                    F.min(value).cast("string").alias("MinValue"),
                    F.max(value).cast("string").alias("MaxValue"),
                    F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("Total"),
                )
            )
        parts.append(df.agg(F.array(*measures).alias("columns")).select(F.lit(table).alias("TableName"), F.inline("columns")))
    return _union(parts)

"""Loading the competition tables by column name with declared types."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketry.schemas import REQUIRED_COLUMNS, ROW_ORDER, TABLE_SCHEMAS, require_columns
from bracketry.sources.sinks import READ_NULL_MARKER

log = logging.getLogger(__name__)

# Tables loaded by ``load_dataset``, in load order; rankings only on request.
CORE_TABLES = ["teams", "regular_games", "tourney_games", "tourney_seeds", "seasons"]
# String columns of held-out results whose blanks are kept as empty strings.
HOLDOUT_TEXT_COLUMNS = ["Round", "Region", "WTeamName", "LTeamName"]


def conform(df: DataFrame, table: str, required: list[str] | None = None) -> DataFrame:
    """Bind columns by name and cast them to the table's declared types.

    Declared columns come first, in declared order, followed by any extra
    columns unchanged. A missing required column raises ``ValueError`` naming
    all missing ones in sorted order.
    """
    require_columns(df.columns, REQUIRED_COLUMNS[table] if required is None else required, table)
    declared = TABLE_SCHEMAS[table]
    declared_names = {field.name for field in declared.fields}
    present = set(df.columns)
    selected = [F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in declared.fields if f.name in present]
    extras = [F.col(f"`{name}`") for name in df.columns if name not in declared_names]
    return df.select(*selected, *extras)


def table_path(directory: str, table: str) -> str:
    return f"{directory.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, directory: str, table: str, *, with_row_order: bool = False) -> DataFrame:
    """Read ``<directory>/<table>.parquet`` with declared types.

    ``with_row_order`` adds a ``RowOrder`` struct of (file path, row index) so
    that "first listing in stored order" rules can be applied exactly, however
    Spark splits the files into partitions.
    """
    raw = spark.read.parquet(table_path(directory, table))
    if with_row_order:
        raw = raw.withColumn(ROW_ORDER, F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")))
    return conform(raw, table)


def read_games_csv(spark: SparkSession, path: str, table: str = "regular_games") -> DataFrame:
    """Read headed comma-separated game files by header name.

    Every field is read as text and then cast to the declared type, so the
    column order in the file does not matter; empty fields become null, a
    quoted empty string stays empty, blanks are kept, and extra columns are
    kept after the declared ones. A missing path raises
    ``FileNotFoundError``; missing required columns raise ``ValueError``.
    """
    try:
        raw = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", READ_NULL_MARKER)
            .csv(path)
        )
        columns = raw.columns
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            raise FileNotFoundError(f"No such file or folder: {path}") from error
        raise
    require_columns(columns, REQUIRED_COLUMNS[table], table)
    return conform(raw, table)


# A field in quotes that holds no quote itself, between separators or the ends of a line.
QUOTED_FIELD = r'(?<![^,])"[^"]*+"(?![^,])'


def each_line_is_a_row(spark: SparkSession, path: str) -> bool:
    """True when no row of these comma-separated files can go on over a line break.

    False also when that is not certain from each line alone: for quotes inside
    values, carriage returns and lines of blanks.
    """
    line = F.col("value")
    unsure = F.regexp_replace(line, QUOTED_FIELD, "").contains('"') | line.contains("\r") | ((line != "") & ~line.rlike(r"[^\x00-\x20]"))
    return spark.read.text(path, lineSep="\n").agg(F.count_if(unsure)).first()[0] == 0


def read_table_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read any input table from headed comma-separated files, by header name and with declared types.

    Values may hold separators, doubled quotes and line breaks inside quotes;
    outer blanks stay. Empty text, quoted or not, becomes null. A first pass
    looks for values that may hold a line break: without any, several tasks can
    share a large file; otherwise a task reads whole files, so store such a
    table in many.
    A missing path raises ``FileNotFoundError``; missing required columns
    raise ``ValueError``; text that is no number in a numeric column fails.
    """
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    try:
        raw = spark.read.options(multiLine=not each_line_is_a_row(spark, path), **options).csv(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            raise FileNotFoundError(f"No such file or folder: {path}") from error
        raise
    require_columns(raw.columns, REQUIRED_COLUMNS[table], table)
    return conform(raw.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in raw.columns]), table)


def read_holdout(df: DataFrame) -> DataFrame:
    """Held-out results bound by name, with null text turned into empty strings.

    Final Four and Championship rows carry an empty Region; text is neither
    trimmed nor case-folded. Only the nine declared columns are kept.
    """
    conformed = conform(df, "holdout_results")
    names = [field.name for field in TABLE_SCHEMAS["holdout_results"].fields]
    return conformed.select(
        *[F.coalesce(F.col(name), F.lit("")).alias(name) if name in HOLDOUT_TEXT_COLUMNS else F.col(name) for name in names]
    )


@dataclass(frozen=True)
class Dataset:
    """The competition tables as lazy DataFrames."""

    teams: DataFrame
    regular_games: DataFrame
    tourney_games: DataFrame
    tourney_seeds: DataFrame
    seasons: DataFrame
    rankings: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        loaded = {
            "teams": self.teams,
            "regular_games": self.regular_games,
            "tourney_games": self.tourney_games,
            "tourney_seeds": self.tourney_seeds,
            "seasons": self.seasons,
        }
        if self.rankings is not None:
            loaded["rankings"] = self.rankings
        return loaded


def load_dataset(spark: SparkSession, directory: str, *, include_rankings: bool = False) -> Dataset:
    """Load the core tables (and rankings on request) by name with declared types.

    Team listings keep their stored row order so that the first name per team
    can be chosen exactly. Loading is lazy: only column checks run here.
    """
    return Dataset(
        teams=read_table(spark, directory, "teams", with_row_order=True),
        regular_games=read_table(spark, directory, "regular_games"),
        tourney_games=read_table(spark, directory, "tourney_games"),
        tourney_seeds=read_table(spark, directory, "tourney_seeds"),
        seasons=read_table(spark, directory, "seasons"),
        rankings=read_table(spark, directory, "rankings") if include_rankings else None,
    )


def report_unknown_team_ids(unknown: DataFrame, sample: int = 10) -> int:
    """Log how many referenced team IDs are missing from teams, with the smallest few.

    The IDs are found once and kept while they are counted and sampled.
    """
    unknown = unknown.persist()
    try:
        count = unknown.count()
        if count:
            smallest = [row.TeamID for row in unknown.orderBy("TeamID").limit(sample).collect()]
            log.warning("%d team IDs are referenced but not listed in teams; smallest: %s", count, smallest)
        return count
    finally:
        unknown.unpersist()

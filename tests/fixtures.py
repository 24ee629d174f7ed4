"""Small tables built in the tests, in the input tables' schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bracketry.schemas import BOX_SCORE_STATS, TABLE_SCHEMAS

# Box-score lines used for every winner and loser in the two-game fixture.
WINNER_LINE = dict(FGM=25, FGA=50, FGM3=8, FGA3=20, FTM=12, FTA=16, OR=10, DR=20, Ast=15, TO=9, Stl=5, Blk=3, PF=14)
LOSER_LINE = dict(FGM=20, FGA=50, FGM3=5, FGA3=20, FTM=10, FTA=14, OR=8, DR=18, Ast=10, TO=12, Stl=4, Blk=2, PF=16)


def game(season, day, w, ws, l, ls, wloc="N", num_ot=0, wline=None, lline=None) -> tuple:
    wline = wline or WINNER_LINE
    lline = lline or LOSER_LINE
    return (
        season,
        day,
        w,
        ws,
        l,
        ls,
        wloc,
        num_ot,
        *[wline[code] for code, _ in BOX_SCORE_STATS],
        *[lline[code] for code, _ in BOX_SCORE_STATS],
    )


def games(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, TABLE_SCHEMAS["regular_games"])


def seeds(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, TABLE_SCHEMAS["tourney_seeds"])


def teams(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame([(tid, name, 1985, 2026) for tid, name in rows], TABLE_SCHEMAS["teams"])


def two_game_season(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Team 1 beats team 2 70-60, then team 2 beats team 1 80-65; seeds W01 and W02."""
    g = games(spark, [game(2025, 10, 1, 70, 2, 60), game(2025, 10, 2, 80, 1, 65)])
    s = seeds(spark, [(2025, "W01", 1), (2025, "W02", 2)])
    return g, s

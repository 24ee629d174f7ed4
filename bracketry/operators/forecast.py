"""Forecasting a knock-out bracket: every team's chance to reach and to win each round.

The games played only say who could meet: a listed team stands for every team
that could have won its previous game. Probabilities are passed on from round
to round. The win model is linear in feature differences, so each team's side
of it is computed once, as one number, and a pair needs no features.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bracketry.operators.model import WinModel
from bracketry.schemas import DIFF_PREFIX

ROUNDS = ["First Four", "Round of 64", "Round of 32", "Sweet 16", "Elite 8", "Final Four", "Championship"]


def bracket_sides(results: DataFrame) -> DataFrame:
    """Two rows per distinct game: Round (by number), Game, TeamID, Won, and the team's previous game and whether it won that."""
    number = F.array_position(F.array(*map(F.lit, ROUNDS)), F.col("Round")).cast("int")
    games = results.select(number.alias("Round"), "WTeamID", "LTeamID").distinct()
    game = F.struct("Round", "WTeamID", "LTeamID")
    sides = games.select("Round", game.alias("Game"), F.inline(F.array(*[F.struct(F.col(c).alias("TeamID"), F.lit(w).alias("Won")) for c, w in (("WTeamID", True), ("LTeamID", False))])))
    order = Window.partitionBy("TeamID").orderBy("Round", "Won")
    return sides.select("*", F.lag("Game").over(order).alias("Previous"), F.lag("Won").over(order).alias("WonPrevious"))


def require_knock_out(sides: DataFrame, sample: int = 5) -> None:
    """Raise ValueError unless no team plays twice in a round or after a loss, and all rounds are known."""
    broken = (F.col("Round") == 0) | (F.col("Previous.Round") == F.col("Round")) | ~F.col("WonPrevious") | F.col("TeamID").isNull()
    found = sides.where(broken).select("TeamID", "Round").orderBy("Round", "TeamID").limit(sample).collect()
    if found:
        raise ValueError(f"The results are no knock-out bracket; teams that play twice in a round, after a loss or in an unknown round: {[tuple(r) for r in found]}")


def team_strengths(team_seasons: DataFrame, model: WinModel) -> tuple[DataFrame, float]:
    """(TeamID, Strength) and a constant: the log odds of a lower ID against a higher one are constant + difference of strengths.

    Teams that lack a model input are left out.
    """
    names = [c[len(DIFF_PREFIX) :] for c in model.feature_columns]
    weights = [beta / scale if scale else 0.0 for beta, scale in zip(model.coefficients, model._scales())]
    constant = model.intercept - sum(w * mean for w, mean in zip(weights, model._means()))
    values = [F.col(n).cast("double") for n in names]
    strength = sum((v * w for v, w in zip(values, weights)), F.lit(0.0))
    known = team_seasons.select("TeamID", strength.alias("Strength"))
    return known.where(F.col("Strength").isNotNull() & ~F.isnan("Strength")), constant


def forecast_bracket(sides: DataFrame, strengths: DataFrame, constant: float, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Round, TeamID, ReachProbability, WinProbability for every game and team that could play in it.

    ``sides`` comes from ``bracket_sides``. A pair with a team without a
    strength counts 0.5. ``store`` keeps the small table of each round.
    """
    forecast = None
    for number in range(1, len(ROUNDS) + 1):
        listed = sides.where(F.col("Round") == number)
        fresh = listed.where(F.col("Previous").isNull()).select("Game", "Won", "TeamID", F.lit(1.0).alias("ReachProbability"))
        if forecast is not None:
            before = forecast.select(F.col("Game").alias("Previous"), F.col("TeamID"), F.col("WinProbability").alias("ReachProbability"))
            fresh = fresh.unionByName(listed.drop("TeamID").join(before, "Previous").select(*fresh.columns))
        entrants = fresh.join(strengths, "TeamID", "left")
        others = entrants.select("Game", (~F.col("Won")).alias("Won"), *[F.col(c).alias(f"Other{c}") for c in ("TeamID", "ReachProbability", "Strength")])
        lower = F.col("TeamID") < F.col("OtherTeamID")
        edge = F.when(lower, 1.0).otherwise(-1.0) * constant + F.col("Strength") - F.col("OtherStrength")
        beats = F.coalesce(1.0 / (1.0 + F.exp(-edge)), F.lit(0.5))
        met = entrants.join(others, ["Game", "Won"]).groupBy("Game", "TeamID", "ReachProbability")
        won = met.agg((F.col("ReachProbability") * F.sum(F.col("OtherReachProbability") * beats)).alias("WinProbability"))
        forecast = won if forecast is None else forecast.unionByName(won)
        forecast = store(forecast)
    name = F.element_at(F.array(*map(F.lit, ROUNDS)), F.col("Game.Round"))
    return forecast.select(name.alias("Round"), "TeamID", "ReachProbability", "WinProbability")

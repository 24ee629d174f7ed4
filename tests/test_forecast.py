"""The bracket forecast against plain recursion, and its laws."""

from __future__ import annotations

import math

import pytest

from bracketry.operators import forecast as fc
from bracketry.operators.model import WinModel
from bracketry.plans import jobs
from bracketry.schemas import TABLE_SCHEMAS
from fixtures import teams

MODEL = WinModel(["Diff_X", "Diff_Y"], [0.7, -0.4], 0.2, [0.1, 0.3], [2.0, 0.5], trained_through_season=2025)
FEATURES = {1: (3.0, 1.0), 2: (1.0, 0.5), 3: (2.0, None), 4: (5.0, 2.0), 5: (0.0, 0.0), 6: (1.5, 1.0)}
# Teams 5 and 6 play in; 4 has a bye into the final.
GAMES = [("First Four", 6, 5), ("Elite 8", 1, 6), ("Elite 8", 3, 2), ("Final Four", 1, 3), ("Championship", 4, 1)]


def results(spark, games):
    rows = [(2026, r, "", w, str(w), 70, l, str(l), 60) for r, w, l in games] * 2
    return spark.createDataFrame(rows, TABLE_SCHEMAS["holdout_results"])


def beats(a, b):
    low, high = sorted((a, b))
    if None in FEATURES[a] + FEATURES[b]:
        return 0.5
    x, y = (FEATURES[low][k] - FEATURES[high][k] for k in (0, 1))
    p = 1 / (1 + math.exp(-(0.2 + 0.7 * (x - 0.1) / 2.0 - 0.4 * (y - 0.3) / 0.5)))
    return p if a == low else 1 - p


def expected():
    won, rows = {}, {}
    for r, w, l in GAMES:
        sides = [won.get(t, {t: 1.0}) for t in (w, l)]
        result = {}
        for own, other in (sides, sides[::-1]):
            for t, reach in own.items():
                result[t] = reach * sum(p * beats(t, o) for o, p in other.items())
                rows[r, t] = (reach, result[t])
        won[w] = result
    return rows


def forecast(spark, games, path):
    features = spark.createDataFrame([(2026, t, *v) for t, v in FEATURES.items()], "Season int, TeamID bigint, X double, Y double")
    return jobs.forecast_tournament(results(spark, games), teams(spark, [(t, f"T{t}") for t in range(1, 6)]), features, MODEL, path).collect()


def test_forecast_matches_recursion(spark, scratch):
    rows = {(r.Round, r.TeamID): (r.ReachProbability, r.WinProbability) for r in forecast(spark, GAMES, f"{scratch}/a")}
    want = expected()
    assert rows.keys() == want.keys()
    assert all(rows[k] == pytest.approx(want[k], rel=1e-12) for k in want)
    for name in {r for r, _, _ in GAMES} - {"Elite 8"}:
        assert sum(w for (r, _), (_, w) in rows.items() if r == name) == pytest.approx(1)
    swapped = forecast(spark, [*GAMES[:-1], ("Championship", 1, 4)], f"{scratch}/b")
    assert {(r.Round, r.TeamID): r.WinProbability for r in swapped} == pytest.approx({k: v[1] for k, v in rows.items()})


@pytest.mark.parametrize("extra", [("Final Four", 1, 4), ("Championship", 3, 5), ("Semi", 8, 9), ("Sweet 16", 7, 7)])
def test_broken_brackets_fail(spark, extra):
    with pytest.raises(ValueError, match="knock-out"):
        fc.require_knock_out(fc.bracket_sides(results(spark, [*GAMES, extra])))

"""Calibration, stored coefficients, round metrics and consensus ranks on small or whole tables."""

from __future__ import annotations

import pytest

from bracketry.operators import backtest as bt
from bracketry.operators.rankings import consensus_rankings
from bracketry.plans import queries
from bracketry.schemas import TABLE_SCHEMAS


def test_calibration_puts_edges_in_the_upper_bin(spark):
    rows = [(0.0, 0), (0.1, 1), (0.3, 0), (0.35, 1), (0.7, 1), (1.0, 1), (None, 1)]
    found = bt.calibration(spark.createDataFrame(rows, "PredictedProbability double, TeamAWin int")).collect()
    assert {r.Bin: (r.Games, r.WinRate) for r in found} == {0: (1, 0), 1: (1, 1), 3: (2, 0.5), 7: (1, 1), 9: (1, 1)}


def test_each_system_counts_once_with_its_latest_rank(spark):
    rows = [
        (2025, 100, "ABC", 1, 9),
        (2025, 133, " abc\t", 1, 4),
        (2025, 133, "ABC", 1, 2),
        (2025, 134, "ABC", 1, 1),  # after the tournament began
        (2025, 120, "XYZ", 1, 6),
        (2025, 130, "XYZ", 1, None),
    ]
    found = consensus_rankings(spark.createDataFrame(rows, TABLE_SCHEMAS["rankings"])).collect()
    assert [tuple(r) for r in found] == [(2025, 1, 2, 4.0, 2, 6)]


def test_stored_final_model_keeps_coefficients_and_scaling(spark, sf001):
    stored = {r.Feature: r for r in queries.backtest_final_coefficients(spark, sf001).collect()}
    fitted = {r.Feature: r.Coefficient for r in queries.fit_win_model(spark, sf001).collect()}
    assert {k: r.Coefficient for k, r in stored.items()} == pytest.approx(fitted, rel=1e-6, abs=1e-9)
    names = sorted(stored, key=lambda k: stored[k].Position)
    assert names[1:] == sorted(names[1:]) and stored[names[0]].Mean is None

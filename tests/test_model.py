"""The win model: exact optimum, backtest folds, metrics and storage."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bracketry.operators import backtest as bt
from bracketry.operators import model as mdl
from bracketry.operators.quality import fold_audit, training_audit
from bracketry.plans import queries


def separable_matchups(spark):
    """36 rows, one per season 2018-2023 and g in 0-5; the labels are separable."""
    rows = []
    for season in range(2018, 2024):
        for g in range(6):
            rows.append((season, 136 + g, 1000 + g, 1100 + g, int(g > 2), (g - 2) + 0.01 * (season - 2020), float(2 - g)))
    return spark.createDataFrame(
        rows, "Season int, DayNum int, TeamAID bigint, TeamBID bigint, TeamAWin int, Diff_WinPct double, Diff_SeedNumber double"
    )


def objective_gradient(model: mdl.WinModel, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Gradient of summed log loss + 1/2 |beta|^2 in standardised space, computed directly."""
    mean, sd = x.mean(axis=0), x.std(axis=0)
    z = np.where(sd > 0, (x - mean) / np.where(sd > 0, sd, 1.0), 0.0)
    beta = np.array(model.coefficients)
    p = 1 / (1 + np.exp(-(model.intercept + z @ beta)))
    return np.concatenate([[np.sum(p - y)], z.T @ (p - y) + beta])


def test_feature_order_is_sorted_diff_columns(spark):
    assert mdl.model_feature_columns(separable_matchups(spark)) == ["Diff_SeedNumber", "Diff_WinPct"]


def test_backtest_trains_only_on_earlier_seasons(spark):
    result = bt.walk_forward_backtest(separable_matchups(spark), [2022, 2023])
    metrics = {row.TestSeason: row for row in result.season_metrics.collect()}
    assert metrics[2022].TrainingRows == 24 and metrics[2023].TrainingRows == 30
    assert metrics[2022].TrainThroughSeason == 2021 and metrics[2023].TrainThroughSeason == 2022
    predictions = result.predictions.collect()
    assert len(predictions) == 12
    assert all(row.TrainThroughSeason < row.Season for row in predictions)


EXPECTED_PROBABILITIES = {
    2022: [0.015616, 0.077421, 0.307445, 0.701350, 0.925502, 0.985012],
    2023: [0.011012, 0.063701, 0.293631, 0.717502, 0.939462, 0.989563],
}


def test_backtest_probabilities_and_metrics_reach_the_optimum(spark):
    result = bt.walk_forward_backtest(separable_matchups(spark), [2022, 2023])
    for row in result.predictions.collect():
        assert row.PredictedProbability == pytest.approx(EXPECTED_PROBABILITIES[row.Season][row.DayNum - 136], abs=2e-6)
    metrics = {row.TestSeason: row for row in result.season_metrics.collect()}
    assert metrics[2022].Accuracy == 1 and metrics[2022].LogLoss == pytest.approx(0.151826, abs=2e-6)
    assert metrics[2022].BrierScore == pytest.approx(0.032621, abs=2e-6)
    assert metrics[2023].LogLoss == pytest.approx(0.138238, abs=2e-6)
    pooled = result.summary.first()
    assert (pooled.TestSeasons, pooled.TestRows, pooled.Accuracy) == (2, 12, 1.0)
    assert pooled.LogLoss == pytest.approx(0.145032, abs=2e-6) and pooled.BrierScore == pytest.approx(0.030809, abs=2e-6)


def test_final_model_on_raw_scale(spark):
    model = mdl.fit_win_model(separable_matchups(spark))
    raw = {name: beta / sd for name, beta, sd in zip(model.feature_columns, model.coefficients, model.scales)}
    intercept = model.intercept - sum(beta * mean / sd for beta, mean, sd in zip(model.coefficients, model.means, model.scales))
    assert raw["Diff_SeedNumber"] == pytest.approx(-0.968014, abs=2e-6)
    assert raw["Diff_WinPct"] == pytest.approx(0.967619, abs=2e-6)
    assert intercept == pytest.approx(-0.972655, abs=2e-6)
    assert (model.training_rows, model.trained_through_season) == (36, 2023)


def test_fit_on_real_tables_satisfies_optimality(spark, sf001):
    training = queries.training_matchups(spark, sf001).toPandas()
    model = mdl.fit_win_model(spark.createDataFrame(training))
    x = training[model.feature_columns].to_numpy(dtype=float)
    y = training["TeamAWin"].to_numpy(dtype=float)
    gradient = objective_gradient(model, x, y)
    assert np.max(np.abs(gradient)) < 1e-6


def test_constant_feature_gets_zero_coefficient(spark):
    df = separable_matchups(spark).withColumn("Diff_Constant", F.lit(3.0))
    model = mdl.fit_win_model(df)
    coefficients = dict(zip(model.feature_columns, model.coefficients))
    assert coefficients["Diff_Constant"] == 0.0
    assert model.scales[model.feature_columns.index("Diff_Constant")] == 0.0


def test_fit_requires_both_labels(spark):
    df = separable_matchups(spark).where("TeamAWin = 1")
    assert training_audit(df).first().Passed is False
    with pytest.raises(ValueError):
        mdl.fit_win_model(df)


def test_earliest_season_cannot_be_a_test_season(spark):
    df = separable_matchups(spark).where("Season >= 2019")
    audit = {row.TestSeason: row for row in fold_audit(df, [2019, 2020, 2021, 2022, 2023]).collect()}
    assert audit[2019].TrainingRows == 0 and audit[2019].Valid is False
    with pytest.raises(ValueError):
        bt.walk_forward_backtest(df)


def test_requested_seasons_are_deduplicated(spark):
    result = bt.walk_forward_backtest(separable_matchups(spark), [2023, 2022, 2023])
    assert sorted(row.TestSeason for row in result.season_metrics.collect()) == [2022, 2023]
    assert result.summary.first().TestSeasons == 2


def test_later_seasons_do_not_change_earlier_folds(spark):
    base = separable_matchups(spark)
    changed = base.withColumn("TeamAWin", F.when(F.col("Season") == 2023, 1 - F.col("TeamAWin")).otherwise(F.col("TeamAWin")))
    one = {r.DayNum: r.PredictedProbability for r in bt.walk_forward_backtest(base, [2022]).predictions.collect()}
    two = {r.DayNum: r.PredictedProbability for r in bt.walk_forward_backtest(changed, [2022]).predictions.collect()}
    assert one == pytest.approx(two, abs=1e-12)


def test_log_loss_clips_certain_mistakes(spark):
    scored = spark.createDataFrame([(2020, 0.0, 1)], "Season int, PredictedProbability double, TeamAWin int")
    row = bt.probability_metrics(scored).where("Season IS NULL").first()
    assert row.LogLoss == pytest.approx(52 * math.log(2), rel=1e-12)
    assert row.Accuracy == 0.0 and row.BrierScore == 1.0


def test_probability_metrics_pool_rows_not_seasons(spark):
    scored = spark.createDataFrame(
        [(2020, 0.9, 1), (2020, 0.8, 1), (2020, 0.3, 1), (2021, 0.5, 0)], "Season int, PredictedProbability double, TeamAWin int"
    )
    rows = {row.Season: row for row in bt.probability_metrics(scored).collect()}
    assert rows[None].Rows == 4 and rows[None].Accuracy == pytest.approx(0.5)
    assert rows[2020].Accuracy == pytest.approx(2 / 3) and rows[2021].Accuracy == 0.0


def test_model_bundle_round_trip_and_overwrite(spark, scratch):
    model = mdl.fit_win_model(separable_matchups(spark))
    path = f"{scratch}/bundle"
    mdl.save_model(spark, model, path)
    mdl.save_model(spark, model, path)
    loaded = mdl.load_model(spark, path)
    assert loaded.feature_columns == ["Diff_SeedNumber", "Diff_WinPct"]
    assert loaded.trained_through_season == 2023 and loaded.training_rows == 36 and loaded.target_column == "TeamAWin"
    assert loaded.coefficients == pytest.approx(model.coefficients, rel=1e-15)
    meta = mdl.read_model_metadata(spark, path).collect()
    assert len(meta) == 1


def test_variants_equal_models_fitted_alone(spark, sf001):
    """Models fitted in shared passes give the metrics of a backtest of their own."""
    training = queries.training_read_or_build(spark, sf001)
    names = mdl.model_feature_columns(training)
    variants = {"all": (1.0, None), "weak": (0.01, None), "two": (1.0, names[:2])}
    scores, finals = bt.compare_variants(training, variants, include_final=True)
    for name, (strength, seen) in variants.items():
        rows = training if seen is None else training.drop(*[n for n in names if n not in seen])
        alone = bt.walk_forward_backtest(rows, strength=strength, include_final=True)
        assert scores[name] == pytest.approx(tuple(alone.summary.select("TestRows", "Accuracy", "LogLoss", "BrierScore").first()), rel=1e-9)
        assert finals[name].coefficients == pytest.approx(alone.final_model.coefficients, rel=1e-6, abs=1e-9)
    ranked = {r.Feature: r for r in bt.rank_features(training).collect()}
    assert sorted(ranked) == names and all(r.AllLogLoss == pytest.approx(scores["all"][2]) for r in ranked.values())

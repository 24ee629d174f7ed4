"""Walk-forward backtest: for each test season, fit on earlier seasons only.

All folds are fitted together: the training rows are persisted once and each
Newton pass updates every fold's model, each task masking its rows by season
for each fold, so no row is copied per fold. Test rows are scored in one
projection that picks each row's fold model by its season.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bracketry.functions import clipped_log_loss
from bracketry.operators.model import ALL_ROWS, TrainingSet, WinModel, model_feature_columns
from bracketry.schemas import MATCHUP_IDENTITY, TARGET_COLUMN

DEFAULT_FOLDS = 5
# Key of the final model, trained on all rows.
FINAL_FOLD = ALL_ROWS


def latest_seasons(matchups: DataFrame, count: int = DEFAULT_FOLDS) -> DataFrame:
    """The ``count`` latest distinct seasons present, Position 1 being the latest."""
    seasons = matchups.select("Season").where(F.col("Season").isNotNull()).distinct().orderBy(F.desc("Season")).limit(count)
    return seasons.select("Season", F.row_number().over(Window.orderBy(F.desc("Season"))).cast(T.IntegerType()).alias("Position"))


def temporal_split(matchups: DataFrame, test_season: int) -> DataFrame:
    """Rows before ``test_season`` labelled 'train' and rows of it labelled 'test'."""
    split = F.when(F.col("Season") < test_season, F.lit("train")).when(F.col("Season") == test_season, F.lit("test"))
    return matchups.where(F.col("Season") <= test_season).select(
        "Season", "DayNum", "TeamAID", "TeamBID", TARGET_COLUMN, split.alias("Split")
    )


def metric_columns(probability: str, label: str) -> list[Column]:
    """Accuracy, LogLoss and BrierScore as aggregate expressions.

    Accuracy counts p >= 0.5 as a pick of team A; log loss clips p to
    [2^-52, 1 - 2^-52].
    """
    p = F.col(probability)
    y = F.col(label).cast(T.DoubleType())
    return [
        F.avg(((p >= 0.5).cast(T.DoubleType()) == y).cast(T.DoubleType())).alias("Accuracy"),
        F.avg(clipped_log_loss(p, F.col(label))).alias("LogLoss"),
        F.avg((p - y) * (p - y)).alias("BrierScore"),
    ]


def probability_metrics(scored: DataFrame, probability: str = "PredictedProbability", label: str = TARGET_COLUMN) -> DataFrame:
    """Metrics per Season plus one pooled row (Season null) from a single rollup.

    The pooled row averages over all rows, not over seasons.
    """
    return (
        scored.rollup("Season")
        .agg(F.count(F.lit(1)).alias("Rows"), *metric_columns(probability, label), F.grouping("Season").alias("_pooled"))
        .select(F.when(F.col("_pooled") == 0, F.col("Season")).cast(T.IntegerType()).alias("Season"), "Rows", "Accuracy", "LogLoss", "BrierScore")
    )


def calibration(predictions: DataFrame, probability: str = "PredictedProbability", label: str = TARGET_COLUMN) -> DataFrame:
    """Predicted probabilities against actual win rates, by tenths (Bin 0 to 9; 1.0 belongs to 9)."""
    # Compared with the decimal edges: multiplying by ten would round some values across an edge.
    tenth = sum(((F.col(probability) >= edge / 10).cast(T.IntegerType()) for edge in range(1, 10)), F.lit(0))
    return (
        predictions.where(F.col(probability).isNotNull())
        .groupBy(tenth.alias("Bin"))
        .agg(F.count(F.lit(1)).alias("Games"), F.avg(probability).alias("MeanProbability"), F.avg(label).alias("WinRate"))
    )


@dataclass(frozen=True)
class BacktestResult:
    predictions: DataFrame
    season_metrics: DataFrame
    summary: DataFrame
    models: dict

    @property
    def final_model(self):
        """The model fitted on all rows, when the backtest was asked for it."""
        return self.models.get(FINAL_FOLD)


def resolve_test_seasons(matchups: DataFrame, test_seasons: list[int] | None) -> list[int]:
    if test_seasons is None:
        return [row.Season for row in latest_seasons(matchups).collect()]
    return sorted({int(s) for s in test_seasons})


def require_folds(training: TrainingSet, seasons: list[int]) -> None:
    """Raise ValueError for test seasons that cannot be scored or predicted."""
    bad = [fold for fold in training.fold_report(seasons) if not fold["Valid"]]
    if bad:
        raise ValueError(f"Test seasons without test rows or earlier rows of both labels: {bad}")


def walk_forward_backtest(
    matchups: DataFrame, test_seasons: list[int] | None = None, target: str = TARGET_COLUMN, *, include_final: bool = False, strength: float = 1.0
) -> BacktestResult:
    """Refit on earlier seasons for each test season and score that season.

    ``matchups`` should be stored. One per-season summary gives the audit,
    the default seasons, the fold checks (all before any fit) and every
    model's standardisation; the fit then reads the persisted rows once per
    Newton pass. Seasons named twice are used once. With ``include_final``
    the model on all rows is fitted in the same passes and returned as
    ``final_model``. ``strength`` is the regularisation strength of all models.
    """
    features = model_feature_columns(matchups)
    training = TrainingSet(matchups, features, target)
    try:
        training.require_audit()
        seasons = training.latest_seasons(DEFAULT_FOLDS) if test_seasons is None else sorted({int(s) for s in test_seasons})
        require_folds(training, seasons)
        models = training.fit(seasons + ([FINAL_FOLD] if include_final else []), strength=strength)
    finally:
        training.close()

    spark = matchups.sparkSession

    probability = None
    for season in seasons:
        term = models[season].probability()
        probability = F.when(F.col("Season") == season, term) if probability is None else probability.when(F.col("Season") == season, term)
    through = F.create_map(*[x for s in seasons for x in (F.lit(s), F.lit(models[s].trained_through_season))])
    identity = [c for c in MATCHUP_IDENTITY if c in matchups.columns]
    scored = matchups.where(F.col("Season").isin(seasons)).select(
        *identity,
        probability.alias("PredictedProbability"),
    )
    predictions = scored.select(
        *identity,
        "PredictedProbability",
        (F.col("PredictedProbability") >= 0.5).cast(T.IntegerType()).alias("PredictedWinner"),
        F.element_at(through, F.col("Season")).cast(T.IntegerType()).alias("TrainThroughSeason"),
    )
    per_season = predictions.groupBy(F.col("Season").alias("TestSeason")).agg(
        F.count(F.lit(1)).alias("TestRows"), *metric_columns("PredictedProbability", target)
    )
    fold_info = spark.createDataFrame(
        [(s, models[s].training_rows, models[s].trained_through_season) for s in seasons],
        "TestSeason int, TrainingRows bigint, TrainThroughSeason int",
    )
    season_metrics = F.broadcast(fold_info).join(per_season, "TestSeason").select(
        "TestSeason", "TrainingRows", "TestRows", "TrainThroughSeason", "Accuracy", "LogLoss", "BrierScore"
    )
    summary = predictions.agg(
        F.lit(len(seasons)).cast(T.IntegerType()).alias("TestSeasons"),
        F.count(F.lit(1)).alias("TestRows"),
        *metric_columns("PredictedProbability", target),
    )
    return BacktestResult(predictions=predictions, season_metrics=season_metrics, summary=summary, models=models)


def compare_variants(
    matchups: DataFrame, variants: dict[object, tuple[float, list[str] | None]], test_seasons: list[int] | None = None, *, include_final: bool = False
) -> tuple[dict, dict]:
    """Backtest variants of the win model, each a strength and the features it sees (None: all), in shared passes.

    Returns each variant's pooled (rows, accuracy, log loss, Brier score), and
    with ``include_final`` its model fitted on all rows.
    """
    training = TrainingSet(matchups, model_feature_columns(matchups))
    try:
        training.require_audit()
        seasons = training.latest_seasons(DEFAULT_FOLDS) if test_seasons is None else sorted({int(s) for s in test_seasons})
        require_folds(training, seasons)
        bounds = seasons + ([FINAL_FOLD] if include_final else [])
        fitted = iter(training.fit_many([(bound, *variant) for variant in variants.values() for bound in bounds]))
        models = {name: {bound: next(fitted) for bound in bounds} for name in variants}
        finals = {name: found.pop(FINAL_FOLD) for name, found in models.items()} if include_final else {}
        return dict(zip(variants, training.pooled_metrics(list(models.values())))), finals
    finally:
        training.close()


def compare_strengths(matchups: DataFrame, strengths: list[float], test_seasons: list[int] | None = None) -> tuple[DataFrame, WinModel]:
    """Pooled backtest metrics for each regularisation strength, and the final model with the best.

    Returns C, TestRows, Accuracy, LogLoss, BrierScore and Selected, which
    marks the least log loss (the smaller C on a tie).
    """
    scores, finals = compare_variants(matchups, {float(c): (float(c), None) for c in sorted(set(strengths))}, test_seasons, include_final=True)
    best = min(scores, key=lambda c: (scores[c][2], c))
    rows = [(c, *score, c == best) for c, score in scores.items()]
    return matchups.sparkSession.createDataFrame(rows, "C double, TestRows bigint, Accuracy double, LogLoss double, BrierScore double, Selected boolean"), finals[best]


def rank_features(matchups: DataFrame, test_seasons: list[int] | None = None) -> DataFrame:
    """Backtest log loss of the model with each feature alone, with each left out, and with all of them."""
    names = model_feature_columns(matchups)
    variants = {("alone", n): (1.0, [n]) for n in names} | {("without", n): (1.0, [o for o in names if o != n]) for n in names} | {"all": (1.0, None)}
    loss = {name: score[2] for name, score in compare_variants(matchups, variants, test_seasons)[0].items()}
    rows = [(n, loss["alone", n], loss["without", n], loss["all"]) for n in names]
    return matchups.sparkSession.createDataFrame(rows, "Feature string, AloneLogLoss double, WithoutLogLoss double, AllLogLoss double")


def compare_feature_sets(matchups: DataFrame, feature_sets: dict[str, list[str]]) -> DataFrame:
    """Per-season backtest metrics of models that see different Diff_ columns of the same rows."""
    found = None
    for name, columns in feature_sets.items():
        unused = [c for c in model_feature_columns(matchups) if c not in columns]
        metrics = walk_forward_backtest(matchups.drop(*unused)).season_metrics
        metrics = metrics.select("TestSeason", F.lit(name).alias("FeatureSet"), "TrainingRows", "TestRows", "Accuracy", "LogLoss", "BrierScore")
        found = metrics if found is None else found.unionByName(metrics)
    return found

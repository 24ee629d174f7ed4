"""The win-probability model: standardised L2 logistic regression.

The fit minimises, for standardised features z (training mean and population
standard deviation; constant columns become 0),

    sum_i [log(1 + exp(eta_i)) - y_i eta_i] + 1/2 * sum_j beta_j^2,
    eta_i = beta_0 + sum_j beta_j z_ij,

with the intercept unpenalised. A regularisation strength C other than 1
multiplies the summed loss. The solver is Newton's method on Spark
aggregates: each iteration is one pass in which every task sums, per model,
the objective, the gradient and the (k+1) x (k+1) Hessian of its rows with
NumPy on Arrow batches; a grouped aggregate adds the partial sums across
tasks, and the driver solves the small system for the next coefficients.
Models that differ only in which seasons they train on (backtest folds and
the final model) share the persisted rows and every pass. The penalty makes the
problem strictly convex, so Newton converges quadratically to the exact
optimum in a handful of passes, and several models (one per backtest fold)
share each pass.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bracketry.functions import LOG_LOSS_EPSILON
from bracketry.schemas import DIFF_PREFIX, TARGET_COLUMN
from bracketry.sources import read_record, write_record, write_table

INTERCEPT_NAME = "(intercept)"


@dataclass(frozen=True)
class WinModel:
    """A fitted (or fixed) logistic model over named Diff_ columns.

    ``coefficients`` apply to standardised inputs ``(x - mean) / scale``; a
    scale of 0 marks a constant training column whose term is always 0.
    """

    feature_columns: list[str]
    coefficients: list[float]
    intercept: float
    means: list[float] = field(default_factory=list)
    scales: list[float] = field(default_factory=list)
    trained_through_season: int | None = None
    training_rows: int | None = None
    target_column: str = TARGET_COLUMN
    strength: float = 1.0

    def _means(self) -> list[float]:
        return self.means or [0.0] * len(self.feature_columns)

    def _scales(self) -> list[float]:
        return self.scales or [1.0] * len(self.feature_columns)

    def linear_predictor_sql(self) -> str:
        terms = [_sql_double(self.intercept)]
        for name, beta, mean, scale in zip(self.feature_columns, self.coefficients, self._means(), self._scales()):
            if scale == 0.0 or beta == 0.0:
                continue
            terms.append(f"{_sql_double(beta)} * ((CAST(`{name}` AS DOUBLE) - {_sql_double(mean)}) * {_sql_double(1.0 / scale)})")
        return " + ".join(terms)

    def complete_sql(self) -> str:
        return " AND ".join(f"(`{name}` IS NOT NULL AND NOT isnan(CAST(`{name}` AS DOUBLE)))" for name in self.feature_columns)

    def linear_predictor(self) -> Column:
        return F.expr(self.linear_predictor_sql())

    def complete(self) -> Column:
        """True when every model input is present (not null, not NaN)."""
        return F.expr(self.complete_sql())

    def probability(self) -> Column:
        """P(team A wins) for rows holding the model's columns; null if any is missing.

        Built as one SQL expression, so a model of any width costs one call
        into the JVM and compiles into the surrounding generated code.
        """
        return F.expr(f"CASE WHEN {self.complete_sql()} THEN 1.0D / (1.0D + exp(-({self.linear_predictor_sql()}))) END")

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        rows = [(name, float(beta)) for name, beta in zip(self.feature_columns, self.coefficients)]
        rows.append((INTERCEPT_NAME, float(self.intercept)))
        return spark.createDataFrame(rows, "Feature string, Coefficient double")


    def scaling_table(self, spark: SparkSession) -> DataFrame:
        """The coefficients with each feature's position, mean and standard deviation; the intercept has position 0."""
        inputs = zip(self.feature_columns, self.coefficients, self._means(), self._scales())
        rows = [(name, k, float(beta), float(mean), float(scale)) for k, (name, beta, mean, scale) in enumerate(inputs, 1)]
        rows.append((INTERCEPT_NAME, 0, float(self.intercept), None, None))
        return spark.createDataFrame(rows, "Feature string, Position int, Coefficient double, Mean double, StandardDeviation double")


# A fixed two-feature baseline: a transparent benchmark for the fitted model
# and a model for checking scoring plans. Coefficients apply to raw differences.
MARGIN_SEED_BASELINE = WinModel(
    feature_columns=["Diff_AvgPointMargin", "Diff_SeedNumber"],
    coefficients=[0.08, -0.12],
    intercept=0.05,
    trained_through_season=2025,
)


def model_feature_columns(matchups: DataFrame) -> list[str]:
    """The Diff_ columns a model consumes, sorted by name."""
    names = sorted(c for c in matchups.columns if c.startswith(DIFF_PREFIX))
    if not names:
        raise ValueError(f"There is nothing to fit: no column starts with {DIFF_PREFIX}; pass a table made by training_matchups")
    return names


def _sql_double(value: float) -> str:
    """An exact SQL literal for a double (repr round-trips)."""
    return f"CAST({float(value)!r} AS DOUBLE)"


# Key of the model trained on every row (no season bound).
ALL_ROWS = 2**31 - 1


def _merge_moments(parts: list[tuple[int, np.ndarray, np.ndarray]]) -> tuple[int, np.ndarray, np.ndarray]:
    """Combine (count, mean, sum of squared deviations) of disjoint parts exactly."""
    n, mean, m2 = 0, None, None
    for count, part_mean, part_m2 in parts:
        if count == 0:
            continue
        if n == 0:
            n, mean, m2 = count, part_mean.copy(), part_m2.copy()
            continue
        total = n + count
        delta = part_mean - mean
        mean = mean + delta * (count / total)
        m2 = m2 + part_m2 + delta * delta * (n * count / total)
        n = total
    return n, mean, m2


class TrainingSet:
    """Labelled rows prepared for fitting: persisted once, summarised per season.

    One aggregate per season gives row and label counts, rows with a missing
    input, bad labels, and each input's mean and squared deviations. The
    training audit, the choice and validation of backtest seasons and the
    standardisation of every model are all derived from that small table (one
    row per season) on the driver, so they cost one pass together.
    """

    def __init__(self, rows: DataFrame, features: list[str], target: str = TARGET_COLUMN):
        self.features = list(features)
        self.target = target
        k = len(features)
        season = F.col("Season") if "Season" in rows.columns else F.lit(None).cast(T.IntegerType())
        self.data = rows.select(
            season.cast(T.IntegerType()).alias("_s"),
            F.col(target).cast(T.DoubleType()).alias("_y"),
            *[F.col(name).cast(T.DoubleType()).alias(f"_x{i}") for i, name in enumerate(features)],
        ).persist(StorageLevel.MEMORY_AND_DISK)
        missing = " OR ".join(f"(_x{i} IS NULL OR isnan(_x{i}))" for i in range(k)) or "false"
        label = F.col("_y")
        per_season = self.data.groupBy("_s").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(label == 1).alias("wins"),
            F.count_if(label == 0).alias("losses"),
            F.count_if(F.expr(missing)).alias("missing"),
            F.count_if(label.isNull() | ~label.isin(0, 1)).alias("bad"),
            *[F.avg(f"_x{i}").alias(f"m{i}") for i in range(k)],
            *[F.var_pop(f"_x{i}").alias(f"v{i}") for i in range(k)],
        ).collect()
        self.seasons = {}
        for row in per_season:
            n = int(row["n"])
            means = np.array([float(row[f"m{i}"]) if row[f"m{i}"] is not None else np.nan for i in range(k)])
            m2 = np.array([float(row[f"v{i}"]) * n if row[f"v{i}"] is not None else np.nan for i in range(k)])
            self.seasons[row["_s"]] = dict(n=n, wins=int(row["wins"]), losses=int(row["losses"]), missing=int(row["missing"]), bad=int(row["bad"]), mean=means, m2=m2)

    def close(self) -> None:
        self.data.unpersist()

    def audit(self) -> dict:
        """The training audit (Rows, RowsMissingFeature, RowsBadLabel, Labels, Passed)."""
        rows = sum(v["n"] for v in self.seasons.values())
        missing = sum(v["missing"] for v in self.seasons.values())
        bad = sum(v["bad"] for v in self.seasons.values())
        labels = [label for label, count in ((0, sum(v["losses"] for v in self.seasons.values())), (1, sum(v["wins"] for v in self.seasons.values()))) if count]
        return dict(Rows=rows, RowsMissingFeature=missing, RowsBadLabel=bad, Labels=labels, Passed=rows >= 1 and missing == 0 and bad == 0 and labels == [0, 1])

    def require_audit(self) -> None:
        audit = self.audit()
        if not audit["Passed"]:
            raise ValueError(f"Training data failed its audit: {audit}")

    def latest_seasons(self, count: int) -> list[int]:
        return sorted((s for s, v in self.seasons.items() if s is not None and v["n"] > 0), reverse=True)[:count]

    def fold_report(self, test_seasons: list[int]) -> list[dict]:
        """Test rows and earlier training rows with both labels per test season."""
        report = []
        for season in sorted(set(test_seasons)):
            earlier = [v for s, v in self.seasons.items() if s is not None and s < season]
            test = self.seasons.get(season, {"n": 0})["n"]
            wins, losses = sum(v["wins"] for v in earlier), sum(v["losses"] for v in earlier)
            report.append(
                dict(TestSeason=season, TestRows=test, TrainingRows=sum(v["n"] for v in earlier), TrainingWins=wins, TrainingLosses=losses, Valid=test > 0 and wins > 0 and losses > 0)
            )
        return report

    def fit(self, bounds: list[int] | None = None, *, strength: float = 1.0, max_iter: int = 100, tol: float = 1e-11) -> dict:
        """One model per season bound (``Season < bound``; ``ALL_ROWS`` for all rows)."""
        bounds = sorted(set(bounds or [ALL_ROWS]))
        return dict(zip(bounds, self.fit_many([(bound, strength, None) for bound in bounds], max_iter=max_iter, tol=tol)))

    def _scaling(self, bound: int) -> tuple[int, np.ndarray, np.ndarray, int | None]:
        """Rows, means, standard deviations and last season of the rows before a season bound."""
        seasons = [s for s in self.seasons if bound == ALL_ROWS or (s is not None and s < bound)]
        ordered = sorted(seasons, key=lambda v: (v is None, v or 0))
        n, mean, m2 = _merge_moments([(self.seasons[s]["n"], self.seasons[s]["mean"], self.seasons[s]["m2"]) for s in ordered])
        if n == 0:
            raise ValueError(f"No training rows before season {bound}")
        sd = np.sqrt(np.maximum(m2 / n, 0.0))
        sd = np.where(sd > 1e-12 * np.maximum(1.0, np.abs(mean)), sd, 0.0)
        return n, mean, sd, max((s for s in seasons if s is not None), default=None)

    def fit_many(self, specs: list[tuple[int, float, list[str] | None]], *, max_iter: int = 100, tol: float = 1e-11) -> list[WinModel]:
        """One model per (season bound, strength, features or None for all), fitted in one shared set of passes.

        A feature that a model must not see counts as constant for it, so its
        coefficient is 0 and the model equals one fitted without the column.
        """
        if not all(strength > 0 for _, strength, _ in specs):
            raise ValueError("Regularisation strengths must be positive")
        bounds = {bound: self._scaling(bound) for bound in sorted({bound for bound, _, _ in specs})}
        scaling = {}
        for number, (bound, _, seen) in enumerate(specs):
            _, mean, sd, _ = bounds[bound]
            scaling[number] = (bound, mean, sd if seen is None else np.where(np.isin(self.features, seen), sd, 0.0))
        theta = {number: np.zeros(len(self.features) + 1) for number in scaling}
        solved = _newton(self.data, theta, scaling, len(self.features), max_iter, tol, {n: 1.0 / s[1] for n, s in enumerate(specs)})
        models = []
        for number, (bound, strength, seen) in enumerate(specs):
            kept = [k for k, name in enumerate(self.features) if seen is None or name in seen]
            _, mean, sd = scaling[number]
            models.append(
                WinModel(
                    feature_columns=[self.features[k] for k in kept],
                    coefficients=[float(solved[number][k + 1]) for k in kept],
                    intercept=float(solved[number][0]),
                    means=[float(mean[k]) for k in kept],
                    scales=[float(sd[k]) for k in kept],
                    trained_through_season=bounds[bound][3],
                    training_rows=bounds[bound][0],
                    target_column=self.target,
                    strength=float(strength),
                )
            )
        return models

    def pooled_metrics(self, variants: list[dict[int, WinModel]]) -> list[tuple[int, float, float, float]]:
        """Rows, accuracy, log loss and Brier score of each variant, pooled over its test seasons; one pass for all.

        A variant maps every test season to the model that predicts it.
        """
        weights = {season: np.zeros((len(self.features) + 1, len(variants))) for season in variants[0]}
        for v, models in enumerate(variants):
            for season, model in models.items():
                for name, beta, mean, scale in zip(model.feature_columns, model.coefficients, model._means(), model._scales()):
                    if scale:
                        weights[season][self.features.index(name) + 1, v] = beta / scale
                        weights[season][0, v] -= beta * mean / scale
                weights[season][0, v] += model.intercept
        scored = self.data.where(F.col("_s").isin(list(weights))).mapInPandas(_metric_sums(weights), "variant int, n double, correct double, loss double, brier double")
        rows = scored.groupBy("variant").agg(*[F.sum(c).alias(c) for c in ("n", "correct", "loss", "brier")]).orderBy("variant").collect()
        return [(int(r.n), r.correct / r.n, r.loss / r.n, r.brier / r.n) for r in rows]


def _metric_sums(weights: dict[int, np.ndarray]):
    """Per-task sums of the pooled metrics: ``weights`` holds a column for each variant by test season."""
    columns = [f"_x{i}" for i in range(len(next(iter(weights.values()))) - 1)]
    epsilon = LOG_LOSS_EPSILON

    def run(batches):
        for batch in batches:
            x, y, season = batch[columns].to_numpy("float64"), batch["_y"].to_numpy("float64")[:, None], batch["_s"].to_numpy()
            for test, w in weights.items():
                at = season == test
                with np.errstate(over="ignore"):
                    p = 1.0 / (1.0 + np.exp(-(x[at] @ w[1:] + w[0])))
                q, label = np.clip(p, epsilon, 1.0 - epsilon), y[at]
                loss = -np.where(label == 1, np.log(q), np.log(1.0 - q))
                sums = dict(correct=((p >= 0.5) == label).sum(0), loss=loss.sum(0), brier=((p - label) ** 2).sum(0))
                yield pd.DataFrame({"variant": np.arange(w.shape[1], dtype="int32"), "n": float(at.sum()), **{c: v.astype("float64") for c, v in sums.items()}})

    return run


def fit_season_models(
    rows: DataFrame,
    features: list[str],
    target: str = TARGET_COLUMN,
    bounds: list[int] | None = None,
    *,
    max_iter: int = 100,
    tol: float = 1e-11,
) -> dict:
    """Fit one penalised logistic model per season bound in one set of passes.

    The model for bound ``b`` trains on rows with ``Season < b``; the bound
    ``ALL_ROWS`` (the default) trains on every row. Returns ``{bound: WinModel}``.
    Standardisation comes from per-season counts, means and squared deviations
    merged exactly on the driver; each Newton pass lets every task apply every
    model's season mask to its own rows, so no row is copied per model.
    """
    training = TrainingSet(rows, features, target)
    try:
        return training.fit(bounds, max_iter=max_iter, tol=tol)
    finally:
        training.close()


def _partial_sums(models: dict, k: int):
    """Per-task objective, gradient and Hessian sums for each model.

    ``models`` maps a number to (season bound, mean, inverse scale, coefficients). Runs
    inside tasks on Arrow batches of raw rows, applies each model's season
    mask and standardisation there, and yields one long-format row per
    statistic and model, so the cross-task reduction is an ordinary grouped
    Spark aggregate. The closure travels to executors by value.
    """
    upper = np.triu_indices(k + 1)
    columns = [f"_x{i}" for i in range(k)]

    def run(batches):
        totals: dict = {}
        for batch in batches:
            x_all = batch[columns].to_numpy(dtype="float64")
            y_all = batch["_y"].to_numpy(dtype="float64")
            season = batch["_s"].to_numpy(dtype="float64")
            for number, (bound, mean, inverse, beta) in models.items():
                mask = np.ones(len(batch), dtype=bool) if bound == ALL_ROWS else season < bound
                if not mask.any():
                    continue
                z = (x_all[mask] - mean) * inverse
                x = np.column_stack([np.ones(int(mask.sum())), z])
                y = y_all[mask]
                eta = x @ beta
                with np.errstate(over="ignore"):
                    p = 1.0 / (1.0 + np.exp(-eta))
                loss = np.sum(np.maximum(eta, 0.0) + np.log1p(np.exp(-np.abs(eta))) - y * eta)
                gradient = x.T @ (p - y)
                hessian = (x * (p * (1.0 - p))[:, None]).T @ x
                values = np.concatenate([[loss], gradient, hessian[upper]])
                totals[number] = totals[number] + values if number in totals else values
        for number, values in totals.items():
            yield pd.DataFrame({"_g": np.full(len(values), number, dtype="int64"), "idx": np.arange(len(values), dtype="int32"), "value": values})

    return run


def _newton(data: DataFrame, theta: dict, scaling: dict, k: int, max_iter: int, tol: float, penalties: dict) -> dict:
    """The minimisers by model number; ``scaling`` maps it to (season bound, means, standard deviations)."""
    upper = np.triu_indices(k + 1)
    inverse = {b: np.where(sd > 0, 1.0 / np.where(sd > 0, sd, 1.0), 0.0) for b, (_, _, sd) in scaling.items()}
    previous: dict = {}
    active = set(theta)
    for _ in range(max_iter):
        if not active:
            break
        models = {b: (*scaling[b][:2], inverse[b], theta[b].copy()) for b in active}
        partials = data.mapInPandas(_partial_sums(models, k), "_g long, idx int, value double")
        sums: dict = {}
        for row in partials.groupBy("_g", "idx").agg(F.sum("value").alias("value")).collect():
            sums.setdefault(row["_g"], np.zeros(1 + (k + 1) + len(upper[0])))[row["idx"]] = row["value"]

        for b in list(active):
            values, penalty = sums[b], penalties[b]
            beta = theta[b]
            objective = float(values[0]) + 0.5 * penalty * float(np.dot(beta[1:], beta[1:]))
            if b in previous and objective > previous[b][1] + 1e-12 * abs(previous[b][1]):
                # The full step overshot: retreat halfway towards the last accepted point.
                theta[b] = 0.5 * (beta + previous[b][0])
                if np.max(np.abs(theta[b] - previous[b][0])) < tol:
                    theta[b] = previous[b][0]
                    active.discard(b)
                continue
            gradient = values[1 : k + 2].copy()
            gradient[1:] += penalty * beta[1:]
            hessian = np.zeros((k + 1, k + 1))
            hessian[upper] = values[k + 2 :]
            hessian = hessian + np.triu(hessian, 1).T
            hessian[np.arange(1, k + 1), np.arange(1, k + 1)] += penalty
            step = np.linalg.solve(hessian, gradient)
            previous[b] = (beta.copy(), objective)
            theta[b] = beta - step
            if np.max(np.abs(step)) <= tol * (1.0 + np.max(np.abs(theta[b]))):
                active.discard(b)
    if active:
        raise RuntimeError(f"Newton iterations did not converge for {sorted(active)} in {max_iter} passes")
    return theta


def fit_win_model(matchups: DataFrame, target: str = TARGET_COLUMN, *, strength: float = 1.0) -> WinModel:
    """Fit the win model on every row; the training audit must pass first."""
    training = TrainingSet(matchups, model_feature_columns(matchups), target)
    try:
        training.require_audit()
        return training.fit([ALL_ROWS], strength=strength)[ALL_ROWS]
    finally:
        training.close()


def model_metadata(spark: SparkSession, model: WinModel) -> DataFrame:
    return spark.createDataFrame(
        [(list(model.feature_columns), model.trained_through_season, model.training_rows, model.target_column, float(model.strength))],
        METADATA_SCHEMA,
    )


METADATA_SCHEMA = T.StructType(
    [
        T.StructField("feature_columns", T.ArrayType(T.StringType()), True),
        T.StructField("trained_through_season", T.IntegerType(), True),
        T.StructField("training_rows", T.LongType(), True),
        T.StructField("target_column", T.StringType(), True),
        T.StructField("strength", T.DoubleType(), True),
    ]
)

PARAMETER_SCHEMA = "Position int, Feature string, Mean double, Scale double, Coefficient double"


def save_model(spark: SparkSession, model: WinModel, path: str) -> None:
    """Store parameters and metadata under one folder, replacing any earlier bundle."""
    rows = [
        (i, name, float(mean), float(scale), float(beta))
        for i, (name, beta, mean, scale) in enumerate(zip(model.feature_columns, model.coefficients, model._means(), model._scales()))
    ]
    rows.append((len(rows), INTERCEPT_NAME, 0.0, 1.0, float(model.intercept)))
    write_table(spark.createDataFrame(rows, PARAMETER_SCHEMA).coalesce(1), f"{path}/parameters")
    write_record(model_metadata(spark, model), f"{path}/metadata")


def read_model_metadata(spark: SparkSession, path: str) -> DataFrame:
    return read_record(spark, f"{path}/metadata", METADATA_SCHEMA)


def load_model(spark: SparkSession, path: str) -> WinModel:
    """Load a stored bundle; its feature order and last training season are required."""
    meta_rows = read_model_metadata(spark, path).collect()
    if len(meta_rows) != 1:
        raise ValueError(f"Model bundle at {path} has {len(meta_rows)} metadata records")
    meta = meta_rows[0]
    missing = sorted(name for name in ("feature_columns", "trained_through_season") if meta[name] is None)
    if missing:
        raise ValueError(f"The model stored at {path} does not record {' and '.join(missing)}; store it again with save_model")
    params = spark.read.parquet(f"{path}/parameters").orderBy("Position").collect()
    by_name = {row.Feature: row for row in params}
    features = list(meta.feature_columns)
    missing_params = [name for name in features + [INTERCEPT_NAME] if name not in by_name]
    if missing_params:
        raise ValueError(f"Model bundle lacks parameters for: {', '.join(sorted(missing_params))}")
    return WinModel(
        feature_columns=features,
        coefficients=[by_name[n].Coefficient for n in features],
        intercept=by_name[INTERCEPT_NAME].Coefficient,
        means=[by_name[n].Mean for n in features],
        scales=[by_name[n].Scale for n in features],
        trained_through_season=meta.trained_through_season,
        training_rows=meta.training_rows,
        target_column=meta.target_column or TARGET_COLUMN,
        strength=1.0 if meta.strength is None else meta.strength,
    )


"""Linear and logistic regression with few predictors, fitted for all splits at once.

Spark aggregates the rows to a few sums per split, and the driver solves the small linear systems.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, greatest, lit, log1p, zeroifnull

from foldsafe.functions.numbers import sigmoid, total
from foldsafe.operators.splits import IS_FIT, SPLIT, lookup_by_split

logger = logging.getLogger(__name__)

# Shape and rate of the Gamma priors on the weight precision and the noise precision.
GAMMA_PRIOR = 1e-6
MAX_EVIDENCE_UPDATES = 10_000
MAX_NEWTON_PASSES = 100
# Newton's method converges quadratically, so a step this small leaves an error near its square.
NEWTON_TOLERANCE = 1e-5


@dataclass(frozen=True)
class LinearModel:
    """A fitted model's intercept, coefficients (one per predictor) and training row count."""

    intercept: float
    coefficients: list[float]
    n_rows: int


def _linear_combination(params: Column, predictors: Sequence[str]) -> Column:
    return params[0] + total(
        params[i] * col(name) for i, name in enumerate(predictors, 1)
    )


def predict_linear(
    models: Mapping[int, LinearModel], predictors: Sequence[str]
) -> Column:
    """Predict with the model of each row's split; null if there is none or a predictor is null."""
    params = {
        split: [model.intercept, *model.coefficients] for split, model in models.items()
    }
    return _linear_combination(lookup_by_split(params, "array<double>"), predictors)


def predict_logistic(
    models: Mapping[int, LinearModel], predictors: Sequence[str]
) -> Column:
    """Return the probability predicted by the logistic model of each row's split."""
    return sigmoid(predict_linear(models, predictors))


def upper_triangle(columns: Sequence[Column]) -> list[tuple[Column, Column]]:
    """Return the upper-triangle column pairs in the order `symmetric_from_upper` expects."""
    return list(combinations_with_replacement(columns, 2))


def symmetric_from_upper(upper: Sequence[float], size: int) -> np.ndarray:
    """Rebuild a symmetric matrix from its upper triangle."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper
    return matrix + np.triu(matrix, 1).T


def _maximise_evidence(n: int, means: np.ndarray, scatter: np.ndarray) -> LinearModel:
    """Run MacKay's (1992) updates on a centred scatter matrix whose last column is the target."""
    eigvals, eigvecs = np.linalg.eigh(scatter[:-1, :-1])
    is_nonzero = eigvals > 1e-12 * eigvals.max()
    eigvals = eigvals[is_nonzero]
    eigvecs = eigvecs[:, is_nonzero]
    projected_xty = eigvecs.T @ scatter[:-1, -1]
    target_scatter = scatter[-1, -1]

    penalty = target_scatter / n
    for _ in range(MAX_EVIDENCE_UPDATES):
        weights = projected_xty / (eigvals + penalty)
        rss = max(
            target_scatter - 2 * weights @ projected_xty + weights**2 @ eigvals, 0.0
        )
        effective_dof = np.sum(eigvals / (eigvals + penalty))
        weight_precision = (effective_dof + 2 * GAMMA_PRIOR) / (
            weights @ weights + 2 * GAMMA_PRIOR
        )
        noise_precision = (n - effective_dof + 2 * GAMMA_PRIOR) / (
            rss + 2 * GAMMA_PRIOR
        )
        prev_penalty = penalty
        penalty = weight_precision / noise_precision
        if abs(penalty - prev_penalty) <= 1e-12 * penalty:
            break

    coefficients = eigvecs @ (projected_xty / (eigvals + penalty))
    return LinearModel(
        float(means[-1] - means[:-1] @ coefficients), coefficients.tolist(), n
    )


def fit_bayesian_ridge(
    df: DataFrame, predictors: Sequence[str], target: str
) -> dict[int, LinearModel]:
    """Fit a ridge regression per split in one pass, choosing the penalty by evidence maximisation.

    Training rows with a null predictor or target are dropped; a split with none left gets no model.
    """
    names = [*predictors, target]
    complete_df = df.filter(IS_FIT).dropna(subset=names)
    if (origin := complete_df.select(*names).first()) is None:
        return {}
    # Shift by one of the rows to avoid catastrophic cancellation when the means are large.
    shifted_df = complete_df.withColumns(
        {name: col(name) - float(origin[name]) for name in names}
    )
    columns = [col(name) for name in names]
    stats_df = shifted_df.groupBy(SPLIT).agg(
        F.count("*"),
        array(*map(F.sum, columns)),
        array(*[F.sum(left * right) for left, right in upper_triangle(columns)]),
    )
    models = {}
    for split, n, sums, cross_products in stats_df.collect():
        scatter = (
            symmetric_from_upper(cross_products, len(names)) - np.outer(sums, sums) / n
        )
        models[split] = _maximise_evidence(
            n, np.array(sums) / n + tuple(origin), scatter
        )
    return models


class _NewtonSolver:
    """Damped Newton solver for one split that halves any step that increases the objective."""

    def __init__(self, n_predictors: int, loss_weight: float, n_rows: int):
        self.n_rows = n_rows
        self.penalty = np.array([0.0] + [1 / loss_weight] * n_predictors)
        self.accepted = self.trial = np.zeros(n_predictors + 1)
        self.objective = np.inf
        self.converged = False

    def advance(self, stats: Row) -> None:
        """Compute the next iterate from the loss, gradient and Hessian evaluated at `trial`."""
        objective = stats.loss + self.penalty @ self.trial**2 / 2
        if objective > self.objective * (1 + 1e-9):
            self.trial = (self.accepted + self.trial) / 2
            return
        hessian = symmetric_from_upper(stats.hessian, len(self.trial)) + np.diag(
            self.penalty
        )
        step = np.linalg.solve(hessian, stats.gradient + self.penalty * self.trial)
        self.objective, self.accepted, self.trial = (
            objective,
            self.trial,
            self.trial - step,
        )
        self.converged = np.abs(step).max() < NEWTON_TOLERANCE

    @property
    def model(self) -> LinearModel:
        """The model at the current iterate."""
        return LinearModel(float(self.trial[0]), self.trial[1:].tolist(), self.n_rows)


def _logistic_aggregates(
    predictors: Sequence[str], label: Column, weight: Column
) -> list[Column]:
    """Build the aggregates for a Newton step from the log-odds `_z` and a frequency `weight`."""
    z, prob = col("_z"), sigmoid(col("_z"))
    design = [lit(1.0), *map(col, predictors)]
    softplus = greatest(z, lit(0.0)) + log1p(exp(-F.abs(z)))
    residual = weight * (prob - label)
    variance = weight * prob * (1 - prob)
    return [
        F.sum(weight).alias("n_rows"),
        (F.min(label) < F.max(label)).alias("has_both_labels"),
        F.sum(weight * (softplus - label * z)).alias("loss"),
        array(*[F.sum(residual * column) for column in design]).alias("gradient"),
        array(*[F.sum(variance * a * b) for a, b in upper_triangle(design)]).alias(
            "hessian"
        ),
    ]


def fit_logistic(
    df: DataFrame,
    predictors: Sequence[str],
    label: str,
    loss_weight: float = 1.0,
    count: str | None = None,
) -> dict[int, LinearModel]:
    """Fit a logistic regression per split, minimising `loss_weight` * total log loss + ||w||^2 / 2.

    The intercept is not penalised, and a split with only one class gets no model. `count` names an
    optional column of frequency weights.

    Each Newton step is one aggregation over all splits, so the fit converges in about seven passes,
    whereas Spark ML's quasi-Newton solver takes dozens per split. `df` should be cheap to scan.
    """
    agg_exprs = _logistic_aggregates(
        predictors, col(label), col(count) if count else lit(1)
    )
    log_odds = zeroifnull(_linear_combination(col("_terms"), predictors))

    def compute_stats(params: Mapping[int, list[float]]) -> dict[int, Row]:
        train_df = df.filter(IS_FIT).withColumn(
            "_terms", lookup_by_split(params, "array<double>")
        )
        stats_df = train_df.withColumn("_z", log_odds).groupBy(SPLIT).agg(*agg_exprs)
        return {row[SPLIT]: row for row in stats_df.collect()}

    stats = compute_stats({})
    solvers = active_solvers = {
        split: _NewtonSolver(len(predictors), loss_weight, row.n_rows)
        for split, row in stats.items()
        if row.has_both_labels
    }
    for _ in range(MAX_NEWTON_PASSES):
        for split, solver in active_solvers.items():
            solver.advance(stats[split])
        active_solvers = {
            split: solver
            for split, solver in active_solvers.items()
            if not solver.converged
        }
        if not active_solvers:
            break
        stats = compute_stats(
            {split: solver.trial.tolist() for split, solver in active_solvers.items()}
        )
    else:
        logger.warning("The logistic fit of %s did not converge", label)
    return {split: solver.model for split, solver in solvers.items()}

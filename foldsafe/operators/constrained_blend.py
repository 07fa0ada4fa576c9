"""Fit non-negative blend weights that sum to one, with a penalty on correlated errors."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, covar_samp, ln, when

from foldsafe.errors import InputError
from foldsafe.functions.numbers import clip, total
from foldsafe.functions.scores import PROBABILITY_FLOOR, apply_threshold
from foldsafe.operators.linear import symmetric_from_upper, upper_triangle
from foldsafe.settings import LABEL

logger = logging.getLogger(__name__)

LOSSES = ("logloss", "mse")

# Penalties on the squared weights and on the variance of the blend's residual.
WEIGHT_PENALTY = 0.01
COVARIANCE_PENALTY = 0.05

_TOLERANCE = 1e-9
# Maximum fraction by which a weight may shrink per step. On the simplex boundary the clipped log
# loss is flat for rows that only the dropped model got right, so the gradient would ignore them.
_MAX_SHRINK = 0.999

# Returns the objective's value, gradient and Hessian at the given weights.
ObjectiveFn = Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class BlendResult:
    """Fitted weights by score column, with the objective there and at equal weights."""

    weights: dict[str, float]
    objective: float
    uniform_objective: float
    n_rows: int

    def transform(self, scores_df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add the blended `probability` and the thresholded `prediction` to new scores."""
        blended = clip(
            total(weight * col(name) for name, weight in self.weights.items()), 0.0, 1.0
        )
        return scores_df.withColumns(
            {"probability": blended, "prediction": apply_threshold(blended, threshold)}
        )


def _solve_simplex_qp(
    point: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Return the step that minimises a convex quadratic over the simplex (active-set method)."""
    step = np.zeros(len(point))
    free = np.ones(len(point), dtype=bool)
    for _ in range(10 * len(point)):
        current_gradient = gradient + hessian @ step
        rhs = np.column_stack([current_gradient[free], np.ones(free.sum())])
        h_inv_grad, h_inv_ones = np.linalg.solve(hessian[np.ix_(free, free)], rhs).T
        multiplier = h_inv_grad.sum() / h_inv_ones.sum()
        direction = np.zeros(len(point))
        direction[free] = multiplier * h_inv_ones - h_inv_grad
        step_limits = np.divide(
            point + step,
            -direction,
            out=np.full(len(point), np.inf),
            where=direction < 0,
        )
        step += min(step_limits.min(), 1.0) * direction
        if step_limits.min() < 1:
            free[step_limits.argmin()] = False
            continue
        kkt_violation = np.where(free, 0.0, multiplier - (gradient + hessian @ step))
        if kkt_violation.max() <= 1e-14:
            break
        free[kkt_violation.argmax()] = True
    return step


def _minimise(
    objective_fn: ObjectiveFn, n_weights: int, max_passes: int
) -> tuple[np.ndarray, float, float]:
    """Run Newton's method from equal weights; return the weights, their value and the first."""
    point = uniform = np.full(n_weights, 1 / n_weights)
    value, gradient, hessian = objective_fn(point)
    uniform_value, damping = value, 1.0
    for _ in range(max_passes):
        step = _solve_simplex_qp(point, gradient, hessian)
        if np.abs(step).max() < _TOLERANCE and -gradient @ step < _TOLERANCE:
            return (
                np.maximum(point + step, 0.0).round(12),
                min(value, uniform_value),
                uniform_value,
            )
        shrink = np.max(-step / point)
        candidate = point + damping * step * _MAX_SHRINK / max(shrink, _MAX_SHRINK)
        evaluation = objective_fn(candidate)
        if evaluation[0] <= value + 1e-12:
            point, (value, gradient, hessian), damping = candidate, evaluation, 1.0
        else:
            damping /= 2
    logger.warning("The blend reached no optimum; falling back to equal weights")
    return uniform, uniform_value, uniform_value


def _build_log_loss_objective(
    scores_df: DataFrame, models: Sequence[str], label_col: str
) -> ObjectiveFn:
    """Return the mean log loss as a function of the weights; each call runs one aggregation."""
    columns = [col(model) for model in models]
    blended = col("_mixed")
    log_lik_grad = col("_pull")
    clipped = clip(blended, PROBABILITY_FLOOR, 1 - PROBABILITY_FLOOR)
    signed_likelihood = when(col(label_col) == 1, clipped).otherwise(clipped - 1)
    log_lik_grad_expr = when(blended == clipped, 1 / signed_likelihood).otherwise(0.0)
    agg_exprs = [
        -avg(ln(F.abs(signed_likelihood))),
        array(*[-avg(log_lik_grad * column) for column in columns]),
        array(
            *[
                avg(log_lik_grad * log_lik_grad * a * b)
                for a, b in upper_triangle(columns)
            ]
        ),
    ]

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        weighted_sum = total(
            w * column for w, column in zip(weights.tolist(), columns, strict=True)
        )
        blended_df = scores_df.withColumn("_mixed", weighted_sum).withColumn(
            "_pull", log_lik_grad_expr
        )
        value, gradient, hessian = blended_df.agg(*agg_exprs).collect()[0]
        return value, np.array(gradient), symmetric_from_upper(hessian, len(models))

    return evaluate


def fit_blend(
    scores_df: DataFrame,
    models: Sequence[str],
    loss: str,
    label_col: str = LABEL,
    max_passes: int = 100,
    weight_penalty: float = WEIGHT_PENALTY,
    covariance_penalty: float = COVARIANCE_PENALTY,
) -> BlendResult | None:
    """Fit blend weights for the `models` probability columns by minimising the penalised loss.

    MSE is derived from the residual moments in one pass. Log loss takes one pass per Newton step,
    so `scores_df` should be cheap to read. Returns None if there are fewer than two rows.
    """
    if loss not in LOSSES:
        raise InputError(f"Unknown loss {loss!r}; choose one of {', '.join(LOSSES)}")
    residuals = [col(model) - col(label_col) for model in models]
    n_rows, means, covariances = scores_df.agg(
        count("*"),
        array(*map(avg, residuals)),
        array(*[covar_samp(left, right) for left, right in upper_triangle(residuals)]),
    ).collect()[0]
    if n_rows < 2:
        return None

    covariance = symmetric_from_upper(covariances, len(models))
    quadratic = weight_penalty * np.eye(len(models)) + covariance_penalty * covariance
    if loss == "mse":
        quadratic += covariance * (n_rows - 1) / n_rows + np.outer(means, means)
    data_term = (
        _build_log_loss_objective(scores_df, models, label_col)
        if loss == "logloss"
        else lambda _: (0.0, 0.0, 0.0)
    )

    def evaluate(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        value, gradient, hessian = data_term(w)
        return (
            value + w @ quadratic @ w,
            gradient + 2 * quadratic @ w,
            hessian + 2 * quadratic,
        )

    weights, objective, uniform_objective = _minimise(evaluate, len(models), max_passes)
    weights_by_model = dict(zip(models, weights.tolist(), strict=True))
    return BlendResult(
        weights_by_model, float(objective), float(uniform_objective), n_rows
    )

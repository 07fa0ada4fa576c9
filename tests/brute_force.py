"""Brute-force reference implementations for validating the distributed numerical methods."""

import numpy as np
import pandas as pd


def auc(labels, scores) -> float:
    """Compute ROC AUC by comparing all positive-negative pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float(np.mean(score_diffs > 0) + np.mean(score_diffs == 0) / 2)


def fit_logistic(x, y, loss_weight: float):
    """Fit L2 logistic regression on the full design matrix and return a prediction function."""

    def add_intercept(rows):
        return np.column_stack([np.ones(len(rows)), np.asarray(rows, dtype=float)])

    matrix, y = add_intercept(x), np.asarray(y)
    penalty = np.diag([0.0] + [1.0] * (matrix.shape[1] - 1))
    weights = np.zeros(matrix.shape[1])
    for _ in range(200):
        probs = 1 / (1 + np.exp(-matrix @ weights))
        gradient = loss_weight * matrix.T @ (probs - y) + penalty @ weights
        hessian = loss_weight * (matrix.T * probs * (1 - probs)) @ matrix + penalty
        weights -= np.linalg.solve(hessian, gradient) / 2
    assert np.abs(gradient).max() < 1e-8
    return lambda rows: 1 / (1 + np.exp(-add_intercept(rows) @ weights))


def bayesian_ridge(x, y):
    """Grid-search the noise and prior precisions by log evidence; return a prediction function."""
    x, y = np.asarray(x, dtype=float), np.asarray(y, dtype=float)
    x_centered = x - x.mean(0)
    y_centered = y - y.mean()
    (n_samples, n_features), gram = x.shape, x_centered.T @ x_centered

    def compute_posterior(log_precisions):
        noise_precision, prior_precision = np.exp(log_precisions)
        precision = noise_precision * gram + prior_precision * np.eye(n_features)
        weights = np.linalg.solve(
            precision, noise_precision * x_centered.T @ y_centered
        )
        loss = (
            noise_precision * np.sum((y_centered - x_centered @ weights) ** 2)
            + prior_precision * weights @ weights
        )
        log_evidence = (
            n_samples * log_precisions[0]
            + n_features * log_precisions[1]
            - loss
            - np.linalg.slogdet(precision)[1]
        ) / 2
        return (
            log_evidence
            + 1e-6 * (log_precisions.sum() - noise_precision - prior_precision),
            weights,
        )

    best_params = np.zeros(2)
    for step in 0.5 ** np.arange(25):
        grid = [
            best_params + step * np.array([a, b])
            for a in range(-8, 9)
            for b in range(-8, 9)
        ]
        best_params = max(grid, key=lambda params: compute_posterior(params)[0])
    return (
        lambda rows: y.mean()
        + (np.asarray(rows, dtype=float) - x.mean(0))
        @ compute_posterior(best_params)[1]
    )


def table(data_dir: str, name: str) -> pd.DataFrame:
    """Read an input table into pandas."""
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def read_manifests(data_dir: str) -> pd.DataFrame:
    """Concatenate the train and test manifests, with a `dataset` column identifying the split."""
    manifests = [
        table(data_dir, f"{split}_passengers").assign(dataset=split)
        for split in ("train", "test")
    ]
    return pd.concat(manifests)


def read_test_scores(data_dir: str) -> pd.DataFrame:
    """Read the deduplicated test scores, joined to the test passengers."""
    scores_df = table(data_dir, "test_scores").drop_duplicates()
    return scores_df.merge(table(data_dir, "test_passengers"))


def read_train_scores(data_dir: str, models) -> pd.DataFrame:
    """Read the training passengers with a valid out-of-fold probability from every given model."""
    df = table(data_dir, "train_passengers").merge(table(data_dir, "oof_scores"))
    return df[((df[list(models)] >= 0) & (df[list(models)] <= 1)).all(axis=1)]


def add_derived_features(train_df: pd.DataFrame) -> pd.DataFrame:
    """Add family size and fare per person."""
    passengers_per_ticket = train_df.groupby("ticket")["ticket"].transform("size")
    family_size = train_df.sibsp + train_df.parch + 1
    return train_df.assign(
        family_size=family_size, unit_fare=train_df.fare / passengers_per_ticket
    )

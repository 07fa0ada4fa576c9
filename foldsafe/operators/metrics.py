"""Model evaluation metrics. The input has one row per prediction, with `score` and the label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    row_number,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from foldsafe.functions.reshape import melt
from foldsafe.functions.scores import is_probability, apply_threshold, log_loss
from foldsafe.operators.ordering import (
    BUCKET,
    with_running_totals,
    score_band,
    with_buckets,
)
from foldsafe.operators.score_lists import bands_of_lists, has_array_scores
from foldsafe.settings import LABEL, MODELS
from foldsafe.sources.scratch import materialize

METRICS = ("accuracy", "roc_auc", "f1_macro")
CONFUSION_COLUMNS = ("true_pos", "false_pos", "true_neg", "false_neg")


def unpivot_valid_scores(
    wide_df: DataFrame, id_cols: Sequence[str], models: Sequence[str] = MODELS
) -> DataFrame:
    """Unpivot score columns to `model_name` and `score` rows, keeping only valid probabilities."""
    long_df = wide_df.select(*id_cols, melt(models, "model_name", "score"))
    return long_df.filter(is_probability(col("score")))


def _label_counts(label: str, times: str | None = None) -> list[Column]:
    def count_label(value: int) -> Column:
        has_label = col(label) == value
        return (
            F.sum(when(has_label, col(times)).otherwise(0))
            if times
            else count_if(has_label)
        )

    return [count_label(1).alias("pos"), count_label(0).alias("neg")]


def _counts_by_score(
    scores: DataFrame, keys: Sequence[str], label: str, times: str | None = None
) -> DataFrame:
    return scores.groupBy(*keys, "score").agg(*_label_counts(label, times))


def _count_concordant_pairs(
    partition_cols: Sequence[str], order_col: str, tie_value: float
) -> Column:
    """Count pairs of a row's positives with lower-ranked negatives; a tie counts as `tie_value`."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return col("pos") * (F.sum("neg").over(window) - (1.0 - tie_value) * col("neg"))


def _concordant_pair_ratio(pairs: Column) -> Column:
    return try_divide(F.sum(pairs), F.sum("pos").cast("double") * F.sum("neg"))


def _aggregate_score_buckets(
    scores: DataFrame, keys: Sequence[str], label: str, times: str | None
) -> DataFrame:
    counts = _counts_by_score(scores, keys, label, times)
    counts = with_buckets(counts, keys, ["score"], score_band(col("score")))
    predicted = apply_threshold(col("score"))
    return (
        counts.withColumn(
            "within", _count_concordant_pairs([*keys, BUCKET], "score", tie_value=0.5)
        )
        .groupBy(*keys, BUCKET)
        .agg(
            *[F.sum(name).alias(name) for name in ("pos", "neg", "within")],
            F.sum(predicted * col("pos")).alias("true_pos"),
            F.sum(predicted * col("neg")).alias("false_pos"),
        )
    )


def classification_metrics(
    scores: DataFrame,
    keys: Sequence[str],
    label: str = LABEL,
    times: str | None = None,
    with_loss: bool = False,
) -> DataFrame:
    """Return confusion counts at threshold 0.5, accuracy, macro F1 and exact ROC AUC per group.

    The AUC sums the concordant pairs within and between score buckets, so no task sorts more than
    one bucket's distinct scores. `times` names an optional column of frequency weights. Very large
    inputs may hold their scores as arrays (see `score_lists`); for those, `with_loss` also computes
    the mean `log_loss` in the same pass.
    """
    if with_loss and not has_array_scores(scores):
        raise ValueError("For scores in rows, `accuracy_and_log_loss` gives the loss")
    aggregate_buckets = (
        bands_of_lists if has_array_scores(scores) else _aggregate_score_buckets
    )
    buckets = aggregate_buckets(scores, keys, label, times)
    buckets = buckets.withColumn(
        "between", _count_concordant_pairs(keys, BUCKET, tie_value=0.0)
    )
    tp, fp = F.sum("true_pos"), F.sum("false_pos")
    tn, fn = F.sum("neg") - fp, F.sum("pos") - tp

    def f1(n_correct: Column) -> Column:
        return zeroifnull(try_divide(2 * n_correct, 2 * n_correct + fp + fn))

    return buckets.groupBy(*keys).agg(
        zeroifnull(tp + fp + tn + fn).alias("n_rows"),
        *[
            zeroifnull(n).alias(name)
            for name, n in zip(CONFUSION_COLUMNS, (tp, fp, tn, fn), strict=True)
        ],
        ((tp + tn) / (tp + fp + tn + fn)).alias("accuracy"),
        ((f1(tp) + f1(tn)) / 2).alias("f1_macro"),
        _concordant_pair_ratio(col("within") + col("between")).alias("roc_auc"),
        *([(F.sum("loss") / F.sum("n")).alias("log_loss")] if with_loss else []),
    )


def estimate_auc(
    scores: DataFrame, keys: Sequence[str], tolerance: float, label: str = LABEL
) -> DataFrame:
    """Return `n_positive`, `n_negative` and an approximate `roc_auc` accurate to `tolerance`.

    Only a histogram is shuffled. Pairs in the same bucket count as ties, so the error is at most
    half their share of all pairs. Falls back to the exact AUC if that bound exceeds the tolerance.
    """
    has_multiple_scores = F.min("score") < F.max("score")
    buckets = scores.groupBy(*keys, score_band(col("score")).alias(BUCKET)).agg(
        *_label_counts(label), has_multiple_scores.cast("double").alias("mixed")
    )
    estimates = materialize(
        buckets.withColumn("won", _count_concordant_pairs(keys, BUCKET, tie_value=0.5))
        .groupBy(*keys)
        .agg(
            F.sum("pos").alias("n_positive"),
            F.sum("neg").alias("n_negative"),
            _concordant_pair_ratio(col("won")).alias("roc_auc"),
            _concordant_pair_ratio(col("mixed") * col("pos") * col("neg") / 2).alias(
                "error"
            ),
        )
    )
    if estimates.filter(col("error") > tolerance).isEmpty():
        return estimates.drop("error")
    return classification_metrics(scores, keys, label).select(
        *keys,
        (col("true_pos") + col("false_neg")).alias("n_positive"),
        (col("true_neg") + col("false_pos")).alias("n_negative"),
        "roc_auc",
    )


def roc_curve(scores: DataFrame, keys: Sequence[str], label: str = LABEL) -> DataFrame:
    """Return one ROC point per distinct score, using that score as an inclusive threshold."""
    counts = _counts_by_score(scores, keys, label)
    counts = with_buckets(counts, keys, [desc("score")], -score_band(col("score")))
    return with_running_totals(counts, keys, [desc("score")], ["pos", "neg"]).select(
        *keys,
        col("score").alias("threshold"),
        col("pos_through").alias("true_pos"),
        col("neg_through").alias("false_pos"),
        try_divide("pos_through", "pos_total").alias("tpr"),
        try_divide("neg_through", "neg_total").alias("fpr"),
    )


def squared_error_metrics(predicted: Column, actual: Column) -> list[Column]:
    """Return `mse`, `rmse` and `r2` aggregates over the rows with a non-null prediction."""
    mse = avg((predicted - actual) * (predicted - actual))
    variance = var_pop(when(predicted.isNotNull(), actual))
    r2 = 1 - try_divide(mse, variance)
    return [mse.alias("mse"), sqrt(mse).alias("rmse"), r2.alias("r2")]


def accuracy_and_log_loss(
    scores: DataFrame, keys: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Return accuracy and mean log loss per group, neither of which requires a sort."""
    score, actual = col("score"), col(label)
    return scores.groupBy(*keys).agg(
        avg((apply_threshold(score) == actual).cast("int")).alias("accuracy"),
        avg(log_loss(score, actual)).alias("log_loss"),
    )


def build_leaderboard(fold_metrics: DataFrame) -> DataFrame:
    """Rank models by mean AUC, then accuracy, then F1, with standard deviations across folds."""
    prefixes = {"accuracy": "accuracy", "roc_auc": "auc", "f1_macro": "f1"}
    summary = fold_metrics.groupBy("model_name").agg(
        count("*").cast("int").alias("n_folds"),
        *[
            agg_fn(metric).alias(f"{prefix}_{stat}")
            for metric, prefix in prefixes.items()
            for stat, agg_fn in (("mean", avg), ("std", stddev_pop))
        ],
    )
    # The unpartitioned window only sees one row per model. Round the means so that floating-point
    # summation order cannot break ties.
    sort_keys = [
        F.round(f"{prefix}_mean", 14).desc() for prefix in ("auc", "accuracy", "f1")
    ]
    return summary.withColumn(
        "rank_no", row_number().over(Window.orderBy(*sort_keys, "model_name"))
    )

"""Decision threshold selection and backtesting on each model's out-of-fold probabilities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, lit

from foldsafe.functions.reshape import melt
from foldsafe.functions.scores import apply_threshold
from foldsafe.operators.metrics import unpivot_valid_scores
from foldsafe.operators.splits import IS_FIT, SPLIT, make_cv_splits
from foldsafe.operators.thresholds import guarded_threshold, quota_threshold
from foldsafe.settings import DEFAULT_THRESHOLD, LABEL, MODELS
from foldsafe.sources.scratch import materialize
from foldsafe.sources.tables import read_scored_train


def guarded_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's most accurate threshold that gives a plausible predicted survival rate."""
    scores_df = unpivot_valid_scores(read_scored_train(spark, data_dir), [LABEL])
    return guarded_threshold(scores_df, ["model_name"])


def threshold_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fixed, guarded and survivor-quota thresholds per model and fold.

    As in a release, the guarded threshold is fitted on the other folds' labels and the quota
    threshold on the fold's own scores. A rule with no data to fit on produces no row.
    """
    keys = ["model_name", "fold"]
    threshold = col("threshold")
    train_df = materialize(
        read_scored_train(spark, data_dir).select("fold", LABEL, *MODELS)
    )
    fit_df = make_cv_splits(train_df).filter(IS_FIT).withColumn("fold", col(SPLIT))
    scores_df, fit_scores_df = (
        unpivot_valid_scores(df, ["fold", LABEL]) for df in (train_df, fit_df)
    )
    quota_df = quota_threshold(scores_df, keys).select(*keys, threshold.alias("quota"))
    guarded_df = guarded_threshold(fit_scores_df, keys).select(
        *keys, threshold.alias("guarded")
    )
    # Safe to broadcast: three rows per model and fold, and the fold count has already been checked.
    rules_df = (
        quota_df.join(guarded_df, keys, "left")
        .withColumn("fixed", lit(DEFAULT_THRESHOLD))
        .select(*keys, melt(["fixed", "guarded", "quota"], "rule_name", "threshold"))
        .dropna()
    )
    prediction = apply_threshold(col("score"), threshold)
    return (
        scores_df.join(broadcast(rules_df), keys)
        .groupBy(*rules_df.columns)
        .agg(
            count("*").alias("n_rows"),
            F.sum(prediction).alias("n_predicted_ones"),
            avg((prediction == col(LABEL)).cast("int")).alias("accuracy"),
        )
    )

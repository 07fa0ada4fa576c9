"""Quality gates that validate inputs, scores and predictions before they are used."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    concat_ws,
    conv,
    count_if,
    inline,
    isnan,
    isnotnull,
    isnull,
    lit,
    md5,
    struct,
    substring,
    try_divide,
    when,
    zeroifnull,
)

from foldsafe.errors import QualityGateError, InputError
from foldsafe.functions.numbers import to_indicator, null_to_false, total
from foldsafe.functions.passengers import is_female
from foldsafe.functions.reshape import explode_records
from foldsafe.functions.scores import is_probability
from foldsafe.functions.text import first_match
from foldsafe.settings import DRIFT_RATE_BOUNDS, ID, LABEL, MODELS, RELEASE_RATE_BOUNDS
from foldsafe.sources.scratch import materialize

CHECKSUM_MODULUS = 2**48

# Minimum fraction of the training set's gender gap in survival that a prediction file must show.
MIN_GENDER_GAP_RATIO = 0.5

_MAX_FAILURES_SHOWN = 20
_POSITIVE_RATE_BOUNDS = {
    "positive_band": RELEASE_RATE_BOUNDS,
    "drift": DRIFT_RATE_BOUNDS,
}


def enforce_checks(checks: DataFrame, subject: str) -> DataFrame:
    """Return `checks` if all `passed`; otherwise raise `QualityGateError` with sample failures."""
    checks = materialize(checks)
    failed = (
        checks.filter(~null_to_false(col("passed")))
        .drop("passed")
        .limit(_MAX_FAILURES_SHOWN)
        .collect()
    )
    if failed:
        raise QualityGateError(
            f"{subject} did not pass: " + "; ".join(str(row.asDict()) for row in failed)
        )
    return checks


def require_unique(df: DataFrame, column: str = ID) -> None:
    """Raise `InputError` if the column contains duplicate values."""
    duplicate = df.groupBy(column).count().filter(col("count") > 1).first()
    if duplicate:
        raise InputError(
            f"{column} must be unique, but {duplicate[column]} is repeated"
        )


def require_same_features(expected: Sequence[str], actual: Sequence[str]) -> None:
    """Raise `InputError` unless column names and order match, ignoring the ID and label."""
    expected, actual = (
        [name for name in names if name.lower() not in (ID, LABEL)]
        for names in (expected, actual)
    )
    if expected != actual:
        raise InputError(f"Feature columns differ: expected {expected}, found {actual}")


def check_score_completeness(
    passengers: DataFrame, scores: DataFrame, models: Sequence[str] = MODELS
) -> DataFrame:
    """Count unscored passengers, unknown IDs and invalid probabilities for each model."""

    def violation_conditions(score: Column) -> dict[str, Column]:
        non_finite = isnan(score) | (F.abs(score) == float("inf"))
        return {
            "n_null": score.isNull(),
            "n_non_finite": non_finite,
            "n_out_of_range": ~non_finite & ~is_probability(score),
        }

    violations = {model: violation_conditions(col(model)) for model in models}
    by_id = scores.groupBy(ID).agg(
        *[bool_or(is_probability(col(model))).alias(model) for model in models],
        *[
            count_if(condition).alias(f"{model}_{metric}")
            for model in models
            for metric, condition in violations[model].items()
        ],
    )
    joined = passengers.select(ID, lit(True).alias("expected")).join(by_id, ID, "full")

    def summarize(model: str) -> Column:
        counts = {
            "n_unscored": count_if(col("expected") & ~null_to_false(col(model))),
            "n_unknown_ids": count_if(isnull("expected")),
            **{
                metric: zeroifnull(F.sum(f"{model}_{metric}"))
                for metric in violations[model]
            },
        }
        return struct(
            lit(model).alias("model_name"),
            F.count("expected").alias("n_expected"),
            *[count.alias(name) for name, count in counts.items()],
            (total(counts.values()) == 0).alias("passed"),
        )

    return joined.agg(array(*map(summarize, models)).alias("rows")).select(
        inline("rows")
    )


def _row_count_and_id_range() -> Column:
    return struct(
        F.count("*").alias("n_rows"),
        F.min(ID).alias("min_id"),
        F.max(ID).alias("max_id"),
    )


def _count_nulls() -> Column:
    return count_if(isnull(ID)) + count_if(isnull(LABEL))


def run_release_checks(predictions: DataFrame, passengers: DataFrame) -> DataFrame:
    """Run nine checks per `file_name`, covering its IDs, labels and positive rate.

    Predictions are aggregated to one row per file and ID before joining the manifest, so
    duplicate or null IDs cannot skew the join.
    """
    by_id = predictions.groupBy("file_name", ID).agg(
        F.count("*").alias("n"),
        count_if(col(LABEL) == 1).alias("ones"),
        count_if(~col(LABEL).isin(0, 1)).alias("bad_labels"),
        _count_nulls().alias("null_cells"),
    )
    joined = by_id.join(passengers.select(ID, lit(True).alias("known")), ID, "left")
    by_file = joined.groupBy("file_name").agg(
        *[
            F.sum(name).alias(name)
            for name in ("n", "ones", "bad_labels", "null_cells")
        ],
        F.min(ID).alias("min_id"),
        F.max(ID).alias("max_id"),
        F.count("known").alias("known_ids"),
        count_if(isnotnull(ID) & isnull("known")).alias("unknown_ids"),
        count_if(isnotnull(ID) & (col("n") > 1)).alias("repeated_ids"),
    )
    expected = col("expected")
    violations = {
        "row_count": col("n") - expected["n_rows"],
        "id_range": 2
        - total(
            to_indicator(col(bound) == expected[bound])
            for bound in ("min_id", "max_id")
        ),
        "missing_ids": expected["n_rows"] - col("known_ids"),
        **{
            c: col(c)
            for c in ("unknown_ids", "repeated_ids", "null_cells", "bad_labels")
        },
    }
    positive_rate = col("ones") / col("n")
    checks = [
        (name, count.cast("double"), count == 0) for name, count in violations.items()
    ]
    checks += [
        (name, positive_rate, positive_rate.between(*bounds))
        for name, bounds in _POSITIVE_RATE_BOUNDS.items()
    ]
    return by_file.withColumn(
        "expected", passengers.agg(_row_count_and_id_range()).scalar()
    ).select(
        "file_name",
        explode_records(
            {"check_name": name, "observed": value, "passed": ok}
            for name, value, ok in checks
        ),
    )


def _gender_gap(positives_col: str, count_col: str) -> Column:
    """Aggregate counts to the positive rate of women minus that of all other passengers."""

    def positive_rate(condition: Column) -> Column:
        return F.sum(when(condition, col(positives_col))) / F.sum(
            when(condition, col(count_col))
        )

    return positive_rate(is_female()) - positive_rate(~is_female())


def check_label_alignment(
    predictions: DataFrame, passengers: DataFrame, train_df: DataFrame
) -> DataFrame:
    """Check per `file_name` that the predicted labels are aligned with their passenger IDs.

    Misaligned labels pass every count-based check, but lose the gender gap in survival seen in
    `train_df`. Only 0/1 labels for known passengers are counted.
    """
    by_id = (
        predictions.filter(col(LABEL).isin(0, 1))
        .groupBy("file_name", ID)
        .agg(F.count("*").alias("n"), F.sum(LABEL).alias("ones"))
    )
    by_file = (
        by_id.join(passengers, ID)
        .groupBy("file_name")
        .agg(F.sum("n").alias("n_rows"), _gender_gap("ones", "n").alias("womens_lead"))
    )
    train_gap = train_df.withColumn("n", lit(1)).agg(_gender_gap(LABEL, "n")).scalar()
    return (
        predictions.select("file_name")
        .distinct()
        .join(by_file, "file_name", "left")
        .withColumns({"n_rows": zeroifnull("n_rows"), "known_lead": train_gap})
        .withColumn(
            "passed",
            null_to_false(
                try_divide("womens_lead", "known_lead") >= MIN_GENDER_GAP_RATIO
            ),
        )
    )


def checksum() -> Column:
    """Aggregate predictions to a checksum that is independent of row order and partitioning."""
    fields = [coalesce(col(name).cast("string"), lit("")) for name in (ID, LABEL)]
    row_hash = conv(substring(md5(concat_ws(",", *fields)), 1, 12), 16, 10)
    return (zeroifnull(F.sum(row_hash.cast("decimal(28,0)"))) % CHECKSUM_MODULUS).cast(
        "long"
    )


def audit_predictions(predictions: DataFrame, passengers: DataFrame) -> DataFrame:
    """Summarize one file; it passes if it has no nulls and the manifest's row count and ID range."""
    stats = predictions.agg(
        _row_count_and_id_range().alias("extent"),
        _count_nulls().alias("null_cells"),
        count_if(col(LABEL) == 0).alias("n_zeros"),
        count_if(col(LABEL) == 1).alias("n_ones"),
        avg(LABEL).alias("survival_rate"),
        checksum().alias("checksum"),
    )
    matches_manifest = (
        col("extent") == passengers.agg(_row_count_and_id_range()).scalar()
    )
    passed = null_to_false(matches_manifest & (col("null_cells") == 0))
    return stats.select(
        "extent.*",
        "null_cells",
        "n_zeros",
        "n_ones",
        "survival_rate",
        passed.alias("passed"),
        "checksum",
    )


def has_drifted(survival_rate: Column) -> Column:
    """Return whether a predicted survival rate is null or outside `DRIFT_RATE_BOUNDS`."""
    return ~null_to_false(survival_rate.between(*DRIFT_RATE_BOUNDS))


def with_regression_check(runs: DataFrame) -> DataFrame:
    """Check runs for regressions using `accuracy`, `survival_rate` and `baseline_before`.

    Adds `verdict` and `baseline_after`; only a passing run updates the baseline. A null accuracy
    marks a run whose results could not be read.
    """
    accuracy = col("accuracy")
    baseline = col("baseline_before")
    failure_rules = [
        (accuracy.isNull(), "unreadable"),
        (has_drifted(col("survival_rate")), "drift"),
        (accuracy < baseline, "degraded"),
    ]
    return runs.withColumn("verdict", first_match(failure_rules, "passed")).withColumn(
        "baseline_after", when(col("verdict") == "passed", accuracy).otherwise(baseline)
    )

"""Inverse-propensity weights that balance first- and second-class passengers against third class."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from foldsafe.functions import passengers as P
from foldsafe.functions.numbers import clip, to_indicator
from foldsafe.operators.linear import LinearModel, fit_logistic, predict_logistic
from foldsafe.operators.quantiles import MEDIAN, quantiles_from_counts
from foldsafe.operators.splits import IS_FIT, SPLIT, lookup_by_split
from foldsafe.sources.scratch import materialize

# Clipping the propensity to this range keeps every weight at or below 20.
PROPENSITY_RANGE = (0.05, 0.95)

_CONFOUNDERS = ("_female", "_age", "_port", "_family")


def _with_confounders(df: DataFrame) -> DataFrame:
    confounder_exprs = (
        to_indicator(P.is_female()),
        col("age"),
        P.encode_port(),
        P.family_size(),
    )
    treated = to_indicator(col("pclass").isin(1, 2))
    return df.withColumns(
        dict(zip(_CONFOUNDERS, confounder_exprs, strict=True), treated=treated)
    )


def _impute_age(df: DataFrame, medians: dict[int, float]) -> DataFrame:
    return df.withColumn(
        "_age", coalesce("_age", lookup_by_split(medians, "double"), lit(0.0))
    )


@dataclass(frozen=True)
class Propensity:
    """Per-split propensity models for travelling in class 1 or 2, with median ages for imputation."""

    median_ages: dict[int, float]
    models: dict[int, LinearModel]

    @classmethod
    def fit(cls, df: DataFrame) -> "Propensity":
        """Fit on the training rows, scanned once and aggregated by treatment and confounders."""
        counts = materialize(
            _with_confounders(df.filter(IS_FIT))
            .groupBy(SPLIT, IS_FIT, "treated", *_CONFOUNDERS)
            .agg(count("*").alias("n"))
        )
        median_rows = quantiles_from_counts(
            counts.dropna(), [SPLIT], "_age", MEDIAN
        ).collect()
        medians = {row[SPLIT]: row["median"] for row in median_rows}
        models = fit_logistic(
            _impute_age(counts, medians), _CONFOUNDERS, "treated", count="n"
        )
        return cls(medians, models)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the `treated` indicator, the `propensity` score and the inverse-propensity `weight`.

        If a split's training rows were all treated or all untreated, the propensity is null and the
        weight is 1.
        """
        clipped_prob = clip(
            predict_logistic(self.models, _CONFOUNDERS), *PROPENSITY_RANGE
        )
        propensity = col("propensity")
        assignment_prob = when(col("treated") == 1, propensity).otherwise(
            1 - propensity
        )
        return (
            _impute_age(_with_confounders(df), self.median_ages)
            .withColumn("propensity", clipped_prob)
            .withColumn("weight", coalesce(1 / assignment_prob, lit(1.0)))
            .drop(*_CONFOUNDERS)
        )

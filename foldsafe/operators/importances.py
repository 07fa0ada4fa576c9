"""Rank and validate saved models' `importances`: arrays of (`feature`, `importance`) structs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    exists,
    get,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    trim,
    when,
    zeroifnull,
)

from foldsafe.functions.text import first_match, title_case

# Substrings that are expected, and one that is forbidden, in the names of a model's top features.
EXPECTED_FEATURES = ("sex", "title", "pclass")
FORBIDDEN_FEATURE = "passengerid"
N_TOP_FEATURES = 5


def _sort_importances() -> Column:
    """Stable-sort importances in descending order, dropping unnamed and non-finite entries."""

    def with_sort_key(entry: Column, index: Column) -> Column:
        fields = [entry[name].alias(name) for name in ("feature", "importance")]
        return struct(
            (-entry["importance"]).alias("key"), index.alias("place"), *fields
        )

    def is_valid(entry: Column) -> Column:
        return entry["feature"].isNotNull() & (
            F.abs(entry["importance"]) < float("inf")
        )

    return sort_array(F.filter(transform("importances", with_sort_key), is_valid))


def _normalise_feature_name(feature: Column) -> Column:
    unprefixed = replace(replace(feature, lit("num__")), lit("cat__"))
    return trim(regexp_replace(unprefixed, r"(?U)[\s_]+", " "))


def top_importances(models: DataFrame, keys: Sequence[str], n_top: int) -> DataFrame:
    """Return each model's `n_top` most important features, with a `rank_no` and display label."""
    ranked = F.filter(
        _sort_importances(),
        lambda entry: lower(_normalise_feature_name(entry["feature"])) != "nan",
    )
    top_df = models.select(
        *keys, posexplode(F.slice(ranked, 1, n_top)).alias("place", "entry")
    )
    return top_df.select(
        *keys,
        (col("place") + 1).alias("rank_no"),
        title_case(_normalise_feature_name(col("entry.feature"))).alias(
            "feature_label"
        ),
        "entry.importance",
    )


def check_importances(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Check that each model's top features include an expected feature and exclude the ID."""
    names = col("names")
    n_features = zeroifnull(array_size(names))
    top_names = F.slice(names, 1, N_TOP_FEATURES)

    def has_top_feature(*patterns: str) -> Column:
        has_match = exists(
            top_names, lambda name: lower(name).rlike("|".join(patterns))
        )
        return when(n_features > 0, has_match)

    checks = models.withColumn("names", _sort_importances()["feature"]).select(
        *keys,
        n_features.alias("n_features"),
        get(names, 0).alias("top_feature"),
        has_top_feature(*EXPECTED_FEATURES).alias("expected_rank_high"),
        (~has_top_feature(FORBIDDEN_FEATURE)).alias("id_not_high"),
    )
    passed = col("expected_rank_high") & col("id_not_high")
    verdict = first_match([(passed, "passed"), (~passed, "failed")], "skipped")
    return checks.withColumn("verdict", verdict)

"""Imputation and scaling of numeric features, and encoding of categorical features."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    var_pop,
    when,
)

from foldsafe.errors import InputError
from foldsafe.functions.literals import typed_literal
from foldsafe.functions.passengers import UNKNOWN
from foldsafe.operators.joins import lookup_join
from foldsafe.operators.ordering import with_running_totals, with_range_buckets
from foldsafe.operators.quantiles import exact_medians
from foldsafe.operators.splits import IS_FIT, SPLIT, lookup_by_split
from foldsafe.session import run_concurrently
from foldsafe.sources.scratch import materialize

MAX_CATEGORIES = 4096


@dataclass(frozen=True)
class ScalerParams:
    """A column's fill value, and its mean and population standard deviation after imputation."""

    fill: float
    mean: float
    deviation: float


def _compute_imputed_scale(stats: Row, fill_value: float) -> ScalerParams:
    if stats.low == stats.high:
        return ScalerParams(stats.low, stats.low, 1.0)
    non_null_rate = stats.n / stats.n_rows
    delta = stats.mean - fill_value
    variance = (
        non_null_rate * stats.variance + non_null_rate * (1 - non_null_rate) * delta**2
    )
    return ScalerParams(
        fill_value, fill_value + non_null_rate * delta, math.sqrt(variance) or 1.0
    )


def _to_double_array(columns: Sequence[str]) -> Column:
    return array(*columns).cast("array<double>")


def fit_scales(
    df: DataFrame, columns: Sequence[str], nullable_columns: Sequence[str] | None = None
) -> dict[int, dict[str, ScalerParams]]:
    """Fit scaler parameters per split, omitting columns that are all null in the training rows.

    The fill value is the exact median. Passing `nullable_columns` avoids sorting the other
    columns, which then use their mean as the fill value.
    """
    keys = [SPLIT, "place"]
    median_columns = nullable_columns or columns

    def unpivot(names: Sequence[str]) -> DataFrame:
        return (
            df.filter(IS_FIT)
            .select(SPLIT, posexplode(_to_double_array(names)))
            .toDF(*keys, "value")
        )

    agg_funcs = {
        "n": count,
        "mean": avg,
        "variance": var_pop,
        "low": F.min,
        "high": F.max,
    }
    aggregates = [agg_func("value").alias(name) for name, agg_func in agg_funcs.items()]
    moments = (
        unpivot(columns).groupBy(*keys).agg(count("*").alias("n_rows"), *aggregates)
    )
    medians = exact_medians(unpivot(median_columns), keys, "value")
    moment_rows, median_rows = run_concurrently(
        df.sparkSession, moments.collect, medians.collect
    )
    fill_values = {
        (row[SPLIT], median_columns[row.place]): row["median"] for row in median_rows
    }

    scales: dict[int, dict[str, ScalerParams]] = {row[SPLIT]: {} for row in moment_rows}
    for row in sorted(row for row in moment_rows if row.n):
        split, name = row[SPLIT], columns[row.place]
        scales[split][name] = _compute_imputed_scale(
            row, fill_values.get((split, name), row.mean)
        )
    return scales


def _apply_scale(value: Column, params: Column) -> Column:
    return (coalesce(value, params[0]) - params[1]) / params[2]


def standardize_column(
    scales: Mapping[int, Mapping[str, ScalerParams]], column: str
) -> Column:
    """Impute and standardize a column with its split's parameters; null if none were fitted."""
    params_by_split = {
        split: astuple(params[column])
        for split, params in scales.items()
        if column in params
    }
    return _apply_scale(
        col(column).cast("double"), lookup_by_split(params_by_split, "array<double>")
    )


def standardize_to_array(
    scales: Mapping[int, Mapping[str, ScalerParams]], columns: Sequence[str]
) -> Column:
    """Impute and standardize columns into an array, using 0 where no parameters were fitted."""
    # Spark generates code for explicit array elements, but interprets higher-order functions.
    scaled = [coalesce(standardize_column(scales, name), lit(0.0)) for name in columns]
    return array(*scaled).cast("array<double>")


def as_category(column: str) -> Column:
    """Cast a column to string, mapping nulls to the `UNKNOWN` category."""
    return coalesce(col(column).cast("string"), lit(UNKNOWN))


def _to_category_array(columns: Sequence[str]) -> Column:
    return array(*map(as_category, columns)).cast("array<string>")


def fit_categories(
    df: DataFrame, columns: Sequence[str]
) -> dict[int, dict[str, list[str]]]:
    """Collect the distinct training values per split and column, most frequent first.

    Intended for low-cardinality columns: more than `MAX_CATEGORIES` values raises `InputError`.
    For those, use `OutcomeRates` or `fit_vocabulary`, which keep their vocabularies distributed.
    """
    values = df.filter(IS_FIT).select(SPLIT, posexplode(_to_category_array(columns)))
    counts = materialize(values.groupBy(*values.columns).count())
    categories: dict[int, dict[str, list[str]]] = {}
    for split, col_index, n_values in counts.groupBy(SPLIT, "pos").count().collect():
        if n_values > MAX_CATEGORIES:
            raise InputError(
                f"{columns[col_index]} has {n_values} values, too many for a category"
            )
        categories[split] = {name: [] for name in columns}
    for split, col_index, value, _ in sorted(
        counts.collect(), key=lambda row: (-row[3], row[2])
    ):
        categories[split][columns[col_index]].append(value)
    return categories


def encode_categories(
    categories: Mapping[int, Mapping[str, Sequence[str]]], columns: Sequence[str]
) -> Column:
    """Return an array of each column's 1-based category index in its split; 0 if unseen."""

    def category_index(column: str) -> Column:
        values_by_split = {
            split: by_column[column] for split, by_column in categories.items()
        }
        return array_position(
            lookup_by_split(values_by_split, "array<string>"), as_category(column)
        )

    return when(
        col(SPLIT).isin(*categories),
        array(*map(category_index, columns)).cast("array<long>"),
    )


def fit_vocabulary(
    train_df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = (),
    subsets: Sequence[Column] = (),
) -> DataFrame:
    """Assign a one-hot `position` to every value of every feature, with no frequency cutoff.

    Within each group of `keys`, positions start at 0 and are ordered by feature, then by value in
    code point order. The vocabulary is a DataFrame, so it may be as large as the data.

    `subsets` are filter conditions that each get their own vocabulary, all from a single sort.
    `position` and `n_rows` are then arrays indexed by subset, with a null position where the
    value does not occur in that subset.
    """
    sort_cols = ["feature_no", "value"]
    conditions = subsets or [lit(True)]
    count_cols = {f"_n{i}": condition for i, condition in enumerate(conditions)}
    values = train_df.select(
        "*", posexplode(_to_category_array(features)).alias("_no", "_value")
    )
    counts = values.groupBy(*keys, "_no", "_value").agg(*map(count_if, conditions))
    bucketed = with_range_buckets(
        counts.toDF(*keys, *sort_cols, *count_cols), [*keys, *sort_cols]
    )
    presence_flags = {f"{name}_any": (col(name) > 0).cast("int") for name in count_cols}
    positions = [
        when(col(name) > 0, col(f"{name}_any_through") - 1) for name in count_cols
    ]
    combine = array if subsets else coalesce
    return with_running_totals(
        bucketed.withColumns(presence_flags), keys, sort_cols, list(presence_flags)
    ).select(
        *keys,
        lit(list(features))[col("feature_no")].alias("feature"),
        "value",
        combine(*positions).alias("position"),
        combine(*count_cols).alias("n_rows"),
    )


def with_active_indices(
    df: DataFrame,
    features: Sequence[str],
    vocabulary: DataFrame,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add `active`, the ascending one-hot positions of each row's in-vocabulary values.

    If the vocabulary was fitted with subsets, each element is an array of positions by subset.
    Rows are shuffled only for features whose vocabulary is too large to broadcast.
    """
    vocab_sizes = dict(vocabulary.groupBy("feature").count().collect())
    position_type = vocabulary.schema["position"].dataType.simpleString()
    encoded = df.withColumn("active", typed_literal([], f"array<{position_type}>"))
    for feature in features:
        lookup_df = vocabulary.filter(col("feature") == feature).select(
            *keys, "value", "position"
        )
        keyed, keyed_input = (
            frame.withColumn("value", as_category(feature)) for frame in (encoded, df)
        )
        n_values = vocab_sizes.get(feature, 0)
        joined = lookup_join(
            keyed,
            lookup_df,
            [*keys, "value"],
            n_entries=n_values,
            same_keys=keyed_input,
        )
        active_indices = array_append("active", col("position"))
        encoded = joined.withColumn("active", active_indices).select(*encoded.columns)
    return encoded.withColumn("active", array_compact("active"))


def with_one_hot_encoding(
    df: DataFrame, features: Sequence[str], vocabulary: DataFrame
) -> DataFrame:
    """Add the `active` indices for a single vocabulary, and the vocabulary size as `width`."""
    width = lit(vocabulary.count()).cast("long")
    return with_active_indices(df, features, vocabulary).withColumn("width", width)

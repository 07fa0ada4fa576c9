"""Conversion of engineered columns to feature arrays, fitted on each split's training rows."""

from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, zeroifnull

from foldsafe.functions.formulas import Formula, as_column, as_text
from foldsafe.functions.text import first_match
from foldsafe.models.layout import Layout
from foldsafe.models.matrix import Matrix
from foldsafe.operators.encoding import (
    ScalerParams,
    encode_categories,
    fit_categories,
    fit_scales,
    standardize_column,
    standardize_to_array,
)
from foldsafe.operators.gates import require_same_features
from foldsafe.operators.group_features import GroupFeatures
from foldsafe.operators.imputation import AGE_RIDGE_PREDICTORS
from foldsafe.operators.linear import LinearModel, fit_bayesian_ridge, predict_linear
from foldsafe.operators.outcome_rates import OutcomeRates, rate_features
from foldsafe.operators.propensity import Propensity
from foldsafe.operators.splits import HELD_OUT_AT, IS_FIT, PACK, SPLIT, Packed
from foldsafe.operators.symbolic import search_formulas
from foldsafe.session import (
    limit_codegen_method_size,
    ensure_parallelism,
    run_concurrently,
)
from foldsafe.settings import ID
from foldsafe.sources.scratch import materialize_as_parquet
from foldsafe.sources.workspace import Workspace

FORMULA_INPUTS = ("age", "family_size", "unit_fare")

# Surnames and groups have nearly one value per passenger, too many to encode as categories.
KEY_COLUMNS = ("surname", "group_id")

_NULLABLE_COLUMNS = ("age", "unit_fare")
_SPLIT_COLUMNS = ("dataset", "fold", SPLIT, IS_FIT, PACK, HELD_OUT_AT)


@dataclass(frozen=True)
class FeatureSet:
    """A model's feature columns, and the optional preprocessing steps that produce them."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    grouped: bool = False
    searched: bool = False

    def among(self, columns: Collection[str]) -> "FeatureSet":
        """Keep only the features that are present in `columns`."""
        numeric, categorical = (
            tuple(name for name in names if name in columns)
            for names in (self.numeric, self.categorical)
        )
        return replace(self, numeric=numeric, categorical=categorical)


ENGINEERED_FEATURE_SET = FeatureSet(
    numeric=(
        *("age", "sibsp", "parch", "family_size", "title_code", "survival_prior"),
        *rate_features(KEY_COLUMNS),
    ),
    categorical=(
        *("sex", "embarked", "family_category", "ticket_prefix", "age_band"),
        *(
            "sex_pclass",
            "title_sex",
            "has_cabin",
            "is_alone",
            "is_mother",
            "is_protected",
        ),
    ),
)
GROUP_FEATURE_SET = FeatureSet(
    numeric=(
        *ENGINEERED_FEATURE_SET.numeric,
        *("ticket_frequency", "unit_fare", "deck_code"),
        *("log_fare_per_class", "family_vulnerability", "fare_class_synergy"),
    ),
    categorical=(
        *ENGINEERED_FEATURE_SET.categorical,
        "deck",
        "deck_group",
        "fare_bin",
        "is_group",
    ),
    grouped=True,
)
SYMBOLIC_FEATURE_SET = replace(GROUP_FEATURE_SET, searched=True)

CABIN_FEATURES = ("has_cabin", "deck", "deck_code", "deck_group")


@dataclass(frozen=True)
class Preprocessor:
    """Fitted state per split: rates, group features, age models, scalers, categories, formulas."""

    features: FeatureSet
    input_columns: list[str]
    rates: OutcomeRates
    groups: GroupFeatures | None = None
    age_models: dict[int, LinearModel] = field(default_factory=dict)
    scales: dict[int, dict[str, ScalerParams]] = field(default_factory=dict)
    categories: dict[int, dict[str, list[str]]] = field(default_factory=dict)
    formulas: dict[int, list[Formula]] = field(default_factory=dict)

    @classmethod
    def fit_transform(
        cls,
        packed: Packed,
        features: FeatureSet,
        seeds: Mapping[int, int],
        weighted: bool = False,
        carried: Collection[str] = (),
    ) -> tuple["Preprocessor", Matrix]:
        """Fit every step for all splits together and materialize their feature matrix.

        `weighted` adds inverse-propensity weights, which tree models then train with. `carried`
        columns are not model inputs; they are only passed through to the matrix.
        """
        limit_codegen_method_size(packed.rows.sparkSession)
        input_columns = packed.rows.drop(*_SPLIT_COLUMNS, *carried).columns
        packed = packed.with_rows(
            materialize_as_parquet(ensure_parallelism(packed.rows, ID))
        )
        rates, with_counts = OutcomeRates.fit_join(packed, KEY_COLUMNS)
        if features.grouped:
            groups, df = GroupFeatures.fit_transform(packed, with_counts.rows)
        else:
            groups, df = (
                None,
                packed.with_rows(materialize_as_parquet(with_counts.rows)).unpack(),
            )
        df = rates.with_features(df)
        preprocessor = cls(features.among(df.columns), input_columns, rates, groups)
        categorical = preprocessor.features.categorical
        numeric_fitted, categories, weighted_df = run_concurrently(
            df.sparkSession,
            lambda: preprocessor._fit_numbers(df, seeds),
            lambda: fit_categories(df, categorical),
            lambda: Propensity.fit(df).transform(df) if weighted else df,
        )
        fitted = replace(numeric_fitted, categories=categories)
        return fitted, Matrix.store(
            fitted._encoded(weighted_df), fitted.layouts, carried=carried
        )

    def _fit_numbers(self, df: DataFrame, seeds: Mapping[int, int]) -> "Preprocessor":
        """Fit the age imputer, scalers and formulas in turn, each on the previous step's output."""
        fitted = replace(
            self, age_models=fit_bayesian_ridge(df, AGE_RIDGE_PREDICTORS, "age")
        )
        imputed_df = fitted._with_age(df)
        numeric = self.features.numeric
        nullable = [name for name in numeric if name in _NULLABLE_COLUMNS]
        fitted = replace(fitted, scales=fit_scales(imputed_df, numeric, nullable))
        if not self.features.searched:
            return fitted
        results = search_formulas(
            fitted._formula_inputs(imputed_df), FORMULA_INPUTS, seeds
        )
        formulas = {
            split: [result.formula for result in best]
            for split, best in results.items()
        }
        return replace(fitted, formulas=formulas)

    def with_features(self, df: DataFrame, carried: Collection[str] = ()) -> DataFrame:
        """Add the fitted feature columns and the `features` array to new data.

        Apart from the `carried` passthrough columns, its columns must match those seen at fit time.
        """
        limit_codegen_method_size(df.sparkSession)
        input_columns = [
            name for name in df.columns if name not in (*_SPLIT_COLUMNS, *carried)
        ]
        require_same_features(self.input_columns, input_columns)
        with_groups_df = self.groups.transform(df) if self.groups else df
        return self._encoded(self.rates.transform(with_groups_df, same_keys=df))

    def transform(self, df: DataFrame) -> Matrix:
        """Materialize the feature matrix of new data, which must have the columns seen at fit time."""
        return Matrix.store(self.with_features(df), self.layouts)

    @property
    def layouts(self) -> dict[int, Layout]:
        """The feature array layout of each split."""
        return {
            split: Layout(
                [*self.features.numeric, *map(as_text, self.formulas.get(split, []))],
                {name: split_categories[name] for name in self.features.categorical},
            )
            for split, split_categories in self.categories.items()
        }

    def _with_age(self, df: DataFrame) -> DataFrame:
        predicted_age = predict_linear(self.age_models, AGE_RIDGE_PREDICTORS)
        return df.withColumn("age", coalesce("age", predicted_age))

    def _formula_inputs(self, imputed_df: DataFrame) -> DataFrame:
        return imputed_df.withColumns(
            {
                name: zeroifnull(standardize_column(self.scales, name))
                for name in FORMULA_INPUTS
            }
        )

    def _searched(self) -> list[Column]:
        cases = [
            (col(SPLIT) == split, array(*map(as_column, formulas)))
            for split, formulas in self.formulas.items()
        ]
        return [first_match(cases)] if cases else []

    def _encoded(self, df: DataFrame) -> DataFrame:
        numeric_array = standardize_to_array(self.scales, self.features.numeric)
        scaled_df = self._with_age(df).withColumn("_numbers", numeric_array)
        if self.formulas:
            scaled_df = self._formula_inputs(scaled_df)
        categories_by_split = {
            split: layout.categories for split, layout in self.layouts.items()
        }
        codes = encode_categories(categories_by_split, self.features.categorical)
        # Single precision halves the matrix size and hides the rounding noise of distributed sums.
        features = concat("_numbers", *self._searched(), codes).cast("array<float>")
        return scaled_df.withColumn("features", features)

    def save(self, split: int, workspace: Workspace) -> None:
        """Save one split's fitted state to a dedicated workspace."""
        self.rates.save(split, workspace, "rates")
        if self.groups:
            self.groups.of_split(split).save(workspace, "groups")
        age_model = self.age_models.get(split)
        state = {
            "split": split,
            "features": asdict(self.features),
            "input_columns": self.input_columns,
            "age_model": age_model and asdict(age_model),
            "scales": {
                name: asdict(scale) for name, scale in self.scales[split].items()
            },
            "categories": self.categories[split],
            "formulas": self.formulas.get(split),
        }
        workspace.write_json("state", state)

    @classmethod
    def load(cls, workspace: Workspace) -> tuple["Preprocessor", int]:
        """Load a preprocessor written by `save`, and return it with the split id for new rows."""
        state = workspace.require_json("state")
        split = state["split"]
        features = FeatureSet(**state["features"])
        preprocessor = cls(
            features,
            state["input_columns"],
            OutcomeRates.load(split, workspace, "rates", KEY_COLUMNS),
            GroupFeatures.load(workspace, "groups") if features.grouped else None,
            {split: LinearModel(**state["age_model"])} if state["age_model"] else {},
            {
                split: {
                    name: ScalerParams(**scale)
                    for name, scale in state["scales"].items()
                }
            },
            {split: state["categories"]},
            {split: state["formulas"]} if state["formulas"] else {},
        )
        return preprocessor, split

"""Cross-validation folds and splits, which define the rows a statistic may be fitted on.

A split is one copy of the data in which `is_fit` marks the training rows. Every fitting operator
groups by `split`, so one Spark job fits all folds, repeats and seeds together without leaking
held-out rows. Rows that must be joined or stored stay `Packed` until aggregation, so the per-split
copies exist only inside the task that aggregates them.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    floor,
    lit,
    posexplode,
    try_element_at,
    when,
)

from foldsafe.errors import InputError
from foldsafe.functions.literals import typed_literal, map_literal
from foldsafe.operators.ordering import with_random_row_number
from foldsafe.settings import ID, LABEL, N_FOLDS
from foldsafe.sources.tables import filter_dataset, union_datasets

SPLIT = "split"
IS_FIT = "is_fit"
SINGLE_SPLIT = 0

# Column names for packed rows, and the sentinel index for rows that are never held out.
PACK = "pack"
HELD_OUT_AT = "held_out_at"
NOT_HELD_OUT = -1

# Each fold requires one copy of the data, so reject fold columns with a higher cardinality.
MAX_FOLDS = 1000
# Enough rows to saturate a cluster. Processing more splits at once would only use more disk.
ROWS_PER_TURN = 4_000_000


def lookup_by_split(values: Mapping[int, Any], kind: str) -> Column:
    """Look up each row's split in `values`, returning SQL type `kind`, or null if it is missing."""
    return try_element_at(map_literal(values, "int", kind), col(SPLIT))


def assign_folds(
    rows: DataFrame,
    seeds: Sequence[int],
    n_folds: int = N_FOLDS,
    ids: Sequence[str] = (ID,),
    label: str = LABEL,
) -> DataFrame:
    """Replicate the rows once per seed (`repeat_no`) and assign each a stratified `fold`.

    Rows are randomly ordered within each label and assigned round-robin, continuing across labels,
    so both per-label counts and fold sizes differ by at most 1. Duplicate seeds still give
    independent repeats.
    """
    repeated_df = rows.select(
        "*", posexplode(lit(list(seeds))).alias("repeat_no", "_seed")
    )
    numbered_df = with_random_row_number(
        repeated_df, ["repeat_no"], ids, col("_seed"), "_turn", strata=[label]
    )
    fold = ((col("_turn") - 1) % n_folds).cast("int")
    return numbered_df.select(*rows.columns, "repeat_no", fold.alias("fold"))


def distinct_folds(rows: DataFrame) -> list[int]:
    """Return the distinct values of `fold` in ascending order."""
    folds = rows.select("fold").distinct().limit(MAX_FOLDS + 1).collect()
    if len(folds) > MAX_FOLDS:
        raise InputError(f"The fold column has more than {MAX_FOLDS} different values")
    return sorted(row.fold for row in folds)


def replicate_to_splits(
    rows: DataFrame, splits: Iterable[int], is_fit: Column | bool
) -> DataFrame:
    """Replicate the rows once per split, adding the `split` and `is_fit` columns."""
    replicated_df = rows.withColumn(
        SPLIT, explode(typed_literal(list(splits), "array<int>"))
    )
    return replicated_df.withColumn(IS_FIT, lit(is_fit))


def make_train_test_split(pooled: DataFrame) -> DataFrame:
    """Create a single split of the combined train and test data that fits on the train rows."""
    return replicate_to_splits(pooled, [SINGLE_SPLIT], col("dataset") == "train")


@dataclass(frozen=True)
class Packed:
    """Rows stored once per pack: a group of splits, such as those of one 5-fold cross-validation.

    `splits` maps each `pack` to its list of splits. A row is a training row in every split of its
    pack except the one at index `held_out_at` in that list.
    """

    rows: DataFrame
    splits: Mapping[int, Sequence[int]]

    @classmethod
    def by_fold(cls, rows: DataFrame, folds: Iterable[int] | None = None) -> "Packed":
        """Pack one split per `fold` value, numbered by that value and fitted on the other folds."""
        folds = distinct_folds(rows) if folds is None else list(folds)
        held_out_index = (
            array_position(typed_literal(folds, "array<int>"), col("fold")).cast("int")
            - 1
        )
        return cls(
            rows.withColumns({PACK: lit(0), HELD_OUT_AT: held_out_index}), {0: folds}
        )

    @classmethod
    def singly(
        cls, rows: DataFrame, splits: Iterable[int] = (SINGLE_SPLIT,)
    ) -> "Packed":
        """Pack rows that already have `split` and `is_fit` columns, using one pack per split."""
        held_out_index = when(col(IS_FIT), NOT_HELD_OUT).otherwise(0)
        packed_df = rows.withColumns(
            {PACK: col(SPLIT), HELD_OUT_AT: held_out_index}
        ).drop(SPLIT, IS_FIT)
        return cls(packed_df, {split: [split] for split in splits})

    @property
    def places(self) -> range:
        """The index range of the pack with the most splits."""
        return range(max([1, *map(len, self.splits.values())]))

    def with_rows(self, rows: DataFrame) -> "Packed":
        """Return a copy with new rows, which must include `pack` and `held_out_at`."""
        return replace(self, rows=rows)

    def union(self, other: "Packed") -> "Packed":
        """Combine these rows and packs with those of `other`."""
        return Packed(
            self.rows.unionByName(other.rows), {**self.splits, **other.splits}
        )

    def in_turns(self, rows_per_split: int) -> list["Packed"]:
        """Batch the packs, up to `ROWS_PER_TURN` unpacked rows per batch but at least one pack."""
        batches: list[dict[int, Sequence[int]]] = [{}]
        for pack, splits in self.splits.items():
            n_splits = len(splits) + sum(map(len, batches[-1].values()))
            if batches[-1] and n_splits * rows_per_split > ROWS_PER_TURN:
                batches.append({})
            batches[-1][pack] = splits
        return [
            Packed(self.rows.filter(col(PACK).isin(*batch)), batch) for batch in batches
        ]

    def among(self, seeds: Mapping[int, int]) -> dict[int, int]:
        """Filter `seeds` to the splits in these packs."""
        packed_splits = {split for splits in self.splits.values() for split in splits}
        return {split: seed for split, seed in seeds.items() if split in packed_splits}

    def per_split(self, agg_fn: Callable[[Column], Column]) -> Column:
        """Build an array of per-split aggregates; `agg_fn` receives the training-row predicate."""
        return array(*[agg_fn(col(HELD_OUT_AT) != index) for index in self.places])

    def spread(self, df: DataFrame, *array_cols: str) -> DataFrame:
        """Explode each row per `split` of its pack, indexing `array_cols` by the split's `place`."""
        splits = map_literal(self.splits, "int", "array<int>")[col(PACK)]
        exploded_df = df.drop(SPLIT).select(
            "*", posexplode(splits).alias("place", SPLIT)
        )
        return exploded_df.withColumns(
            {name: col(name)[col("place")] for name in array_cols}
        )

    def unpack(self, *array_cols: str) -> DataFrame:
        """Expand to one copy of the rows per split; `array_cols` are built by `per_split`."""
        is_fit = col(HELD_OUT_AT) != col("place")
        exploded_df = self.spread(self.rows, *array_cols).withColumn(IS_FIT, is_fit)
        return exploded_df.drop(PACK, HELD_OUT_AT, "place")


def make_cv_splits(rows: DataFrame, folds: Iterable[int] | None = None) -> DataFrame:
    """Create one split per `fold` value, numbered by that value and fitted on the other folds."""
    return Packed.by_fold(rows, folds).unpack()


def out_of_fold_sums(
    fold_sums: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Convert sums per key and `fold` into sums over that key's other folds.

    Subtracting each fold's sum from the total avoids replicating the rows per fold.
    """
    all_folds = Window.partitionBy(*keys)
    return fold_sums.withColumns(
        {m: F.sum(m).over(all_folds) - col(m) for m in measures}
    )


@dataclass(frozen=True)
class SplitPlan:
    """Repeated stratified k-fold splits, one repeat per `fold_seeds` entry, plus full-train splits.

    Fold splits are numbered `repeat_no * n_folds + fold`, followed by one full split per entry of
    `full_seeds`.
    """

    fold_seeds: Sequence[int] = ()
    full_seeds: Sequence[int] = ()
    n_folds: int = N_FOLDS

    @property
    def fold_splits(self) -> dict[int, int]:
        """The seed of every split that holds out a fold."""
        return dict(
            enumerate(seed for seed in self.fold_seeds for _ in range(self.n_folds))
        )

    @property
    def full_splits(self) -> dict[int, int]:
        """The seed of every split that is fitted on the full training set."""
        return dict(enumerate(self.full_seeds, start=len(self.fold_splits)))

    @property
    def seeds(self) -> dict[int, int]:
        """The seed of every split."""
        return self.fold_splits | self.full_splits

    def hold_out(self, folds_df: DataFrame) -> Packed:
        """Pack rows that have `repeat_no` and `fold` columns into their repeat's fold splits."""
        pack_starts = range(0, len(self.fold_splits), self.n_folds)
        pack_cols = {PACK: col("repeat_no") * self.n_folds, HELD_OUT_AT: col("fold")}
        return Packed(
            folds_df.withColumns(pack_cols).drop("repeat_no", "fold"),
            {start: list(range(start, start + self.n_folds)) for start in pack_starts},
        )

    def pack(self, train: DataFrame, test: DataFrame | None = None) -> Packed:
        """Pack all splits. Test rows, identified by `dataset`, appear only in the full splits."""
        pooled = (
            train.withColumn("dataset", lit("train"))
            if test is None
            else union_datasets(train, test)
        )
        full_df = replicate_to_splits(
            pooled, self.full_splits, col("dataset") == "train"
        )
        full_packs = Packed.singly(full_df, self.full_splits)
        if not self.fold_seeds:
            return full_packs
        fold_packs = self.hold_out(
            assign_folds(filter_dataset(pooled, "train"), self.fold_seeds, self.n_folds)
        )
        return fold_packs.union(full_packs) if self.full_seeds else fold_packs

    def out_of_fold(self, rows: DataFrame) -> DataFrame:
        """Filter to the fold splits and add each split's `repeat_no` and held-out `fold`."""
        split = col(SPLIT)
        return rows.filter(split < len(self.fold_splits)).withColumns(
            {
                "repeat_no": floor(split / self.n_folds).cast("int"),
                "fold": split % self.n_folds,
            }
        )

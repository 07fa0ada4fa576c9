"""Missing value imputation from donor rows, by group median, nearest neighbor or mode."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    struct,
    try_element_at,
    when,
)

from foldsafe.functions.literals import map_literal
from foldsafe.functions.numbers import all_of
from foldsafe.functions.passengers import DEFAULT_PORT
from foldsafe.functions.reshape import melt, explode_with_total
from foldsafe.functions.text import composite_key, first_match
from foldsafe.operators.joins import lookup_join
from foldsafe.operators.ordering import BUCKET, value_band, with_buckets
from foldsafe.operators.quantiles import MEDIAN, quantiles_from_counts, value_counts
from foldsafe.settings import ID
from foldsafe.sources.scratch import materialize
from foldsafe.sources.tables import union_datasets

AGE_RIDGE_PREDICTORS = ("title_code", "pclass", "family_size")


def impute_median(
    df: DataFrame,
    donor_counts: DataFrame,
    value_col: str,
    levels: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Impute nulls in `value_col` with the exact donor median of the first level that has one.

    `donor_counts` holds each value and its count `n`, as returned by `value_counts`. `levels` maps
    level names to grouping columns, most specific first; null grouping keys never match.
    Adds `filled_by` (the level name, "known" or "none") and `n_donors`.
    """

    def group_key(columns: Sequence[str]) -> Column:
        all_non_null = all_of([lit(True), *map(isnotnull, columns)])
        return when(
            all_non_null, composite_key(*[col(name).cast("string") for name in columns])
        )

    def fill_struct(value: Column, source: Column, n_donors: Column) -> Column:
        fields = {
            value_col: value,
            "filled_by": source,
            "n_donors": n_donors.cast("long"),
        }
        return struct(*[column.alias(name) for name, column in fields.items()])

    group_keys = {level: group_key(columns) for level, columns in levels.items()}
    level_counts = donor_counts.select(
        value_col, "n", melt(group_keys, "level", "_group")
    ).dropna()
    medians = materialize(
        quantiles_from_counts(level_counts, ["level", "_group"], value_col, MEDIAN)
    )
    candidates = medians.withColumn(
        "_offer", fill_struct(*map(col, ["median", "level", "n_known"]))
    )
    n_groups = medians.count()

    original = fill_struct(
        col(value_col), when(isnull(value_col), "none").otherwise("known"), lit(0)
    )
    imputed = df.withColumn("_fill", when(isnotnull(value_col), original))
    for level, columns in levels.items():
        lookup_df = candidates.filter(col("level") == level)
        if columns:
            keyed = imputed.withColumn("_group", group_keys[level])
            joined = lookup_join(keyed, lookup_df, ["_group"], n_entries=n_groups)
        else:
            joined = imputed.withColumn("_offer", lookup_df.select("_offer").scalar())
        imputed = joined.select(*df.columns, coalesce("_fill", "_offer").alias("_fill"))
    resolved = coalesce("_fill", original)
    output_cols = {
        name: resolved[name] for name in (value_col, "filled_by", "n_donors")
    }
    return imputed.withColumns(output_cols).drop("_fill")


def impute_fares(df: DataFrame, donors: DataFrame) -> DataFrame:
    """Impute fares with the donor median by class and port, falling back to class, then overall."""
    levels = {"class_port": ["pclass", "embarked"], "class": ["pclass"], "overall": []}
    return impute_median(
        df, value_counts(donors, levels["class_port"], "fare"), "fare", levels
    )


def with_nearest_donor(points: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Add `nearest`: the non-null `donor` in the same group that is closest in `value_col`.

    `points` must be unique on group and value. Ties go to the smaller donor, and null values never
    match. To avoid a pairwise self-join, points are sorted within range buckets to find the
    preceding and following donor, and each bucket's boundary donors are carried to other buckets.
    """
    donor_point = when(
        isnotnull("donor") & isnotnull(value_col), struct(value_col, "donor")
    )
    bucketed = with_buckets(
        points, [group_col], [value_col], value_band(col(value_col))
    )
    bucketed = bucketed.withColumn("_placed", donor_point)
    group_window = Window.partitionBy(group_col)
    bucket_window = Window.partitionBy(group_col, BUCKET)
    lower_buckets = group_window.orderBy(BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    higher_buckets = group_window.orderBy(desc(BUCKET)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    boundary_donors = bucketed.groupBy(group_col, BUCKET).agg(
        F.max(F.max("_placed")).over(lower_buckets).alias("_below"),
        F.min(F.min("_placed")).over(higher_buckets).alias("_above"),
    )
    neighbors = bucketed.join(boundary_donors, [group_col, BUCKET]).withColumns(
        {
            "_below": coalesce(
                F.max("_placed").over(bucket_window.orderBy(value_col)), "_below"
            ),
            "_above": coalesce(
                F.min("_placed").over(bucket_window.orderBy(desc(value_col))), "_above"
            ),
        }
    )

    def to_candidate(neighbor: Column) -> Column:
        distance = F.abs(neighbor[value_col] - col(value_col))
        return when(
            distance.isNotNull(),
            struct(distance.alias("gap"), neighbor["donor"].alias("donor")),
        )

    nearest = least(to_candidate(col("_below")), to_candidate(col("_above")))["donor"]
    return neighbors.select(*points.columns, nearest.alias("nearest"))


def _port_donor_struct(donor_id: Column, port: Column) -> Column:
    donor = struct(donor_id.alias("id"), port.alias("port"))
    return when(donor_id.isNotNull() & port.isNotNull(), donor)


def _choose_port(donor_counts: DataFrame) -> Column:
    """Use the `nearest` donor's port, falling back to class mode, overall mode, then the default."""
    modes = dict(
        donor_counts.select(
            explode_with_total(col("pclass"), "all").alias("scope"), "embarked", "n"
        )
        .groupBy("scope", "embarked")
        .agg(F.sum("n").alias("n"))
        .groupBy("scope")
        .agg(min_by("embarked", struct(-col("n"), "embarked")))
        .collect()
    )
    mode_by_scope = map_literal(modes, "string", "string")
    sources = {
        "nearest": col("nearest.port"),
        "class_mode": try_element_at(mode_by_scope, col("pclass").cast("string")),
        "overall_mode": lit(modes.get("all")),
        "default": lit(DEFAULT_PORT),
    }
    source = first_match([(port.isNotNull(), name) for name, port in sources.items()])
    return struct(
        coalesce(*sources.values()).alias("embarked"),
        source.alias("filled_by"),
        col("nearest.id").alias("donor_id"),
    )


def impute_ports(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return an imputed port for each passenger missing one, by nearest fare within their class.

    Train passengers use train rows with a known port as donors. Test passengers use all train
    rows, including imputed ones. Both searches run on the distinct (class, fare) pairs.
    """
    keys = ["pclass", "fare"]
    is_missing = isnull("embarked")
    is_train = col("dataset") == "train"
    passengers = union_datasets(train_df, test_df.filter(is_missing))
    port_counts = materialize(
        passengers.groupBy("dataset", *keys, "embarked").agg(
            F.min(ID).alias(ID), count("*").alias("n")
        )
    )
    points = port_counts.groupBy(*keys).agg(
        F.min(_port_donor_struct(col(ID), col("embarked"))).alias("donor"),
        F.min(when(is_missing & is_train, col(ID))).alias("first_train_gap"),
        F.sum(when(is_missing & is_train, col("n"))).alias("train_gaps"),
        F.sum(when(is_missing, col("n"))).alias("gaps"),
    )
    known_counts = port_counts.filter(~is_missing).select("pclass", "embarked", "n")

    train_ports = with_nearest_donor(points, *keys).withColumn(
        "train", _choose_port(known_counts)
    )
    train_ports = materialize(train_ports.drop("nearest"))
    imputed_train = train_ports.filter(col("train_gaps") > 0)
    donor_counts = known_counts.union(
        imputed_train.select("pclass", "train.embarked", "train_gaps")
    )
    imputed_donor = _port_donor_struct(col("first_train_gap"), col("train.embarked"))
    updated_points = train_ports.withColumn("donor", least("donor", imputed_donor))
    all_ports = with_nearest_donor(updated_points, *keys).withColumn(
        "test", _choose_port(donor_counts)
    )

    port_lookup = all_ports.filter(col("gaps") > 0).select(
        *keys, "gaps", "train", "test"
    )
    return (
        lookup_join(
            passengers.filter(is_missing), materialize(port_lookup), keys, "gaps"
        )
        .withColumn("choice", when(is_train, col("train")).otherwise(col("test")))
        .select("dataset", ID, "choice.*")
    )

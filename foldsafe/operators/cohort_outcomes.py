"""Leave-one-out target encoding of survival within a passenger's family or ticket cohort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from foldsafe.functions import passengers as P
from foldsafe.operators.joins import lookup_join
from foldsafe.operators.splits import HELD_OUT_AT, NOT_HELD_OUT, PACK, Packed
from foldsafe.settings import ID, LABEL
from foldsafe.sources.scratch import materialize

DEFAULT_COHORT_OUTCOME = 0.5


def _outcome_struct(cohort_type: str, n_peers: Column, outcome: Column) -> Column:
    return struct(
        lit(cohort_type).alias("matched_by"),
        n_peers.cast("long").alias("n_peers"),
        outcome.cast("double").alias("cohort_outcome"),
    )


def _get_split_element(array_col: str) -> Column:
    return col(array_col)[greatest(HELD_OUT_AT, lit(0))]


def _leave_one_out_outcome(cohort_type: str) -> Column:
    """Compute the cohort outcome from `_members` and `_survivors`, excluding the row itself."""
    self_count = (col(HELD_OUT_AT) == NOT_HELD_OUT).cast("long")
    n_peers = _get_split_element("_members") - self_count
    any_survived = _get_split_element("_survivors") > self_count * zeroifnull(LABEL)
    return when(n_peers > 0, _outcome_struct(cohort_type, n_peers, any_survived))


def _aggregate_cohorts(
    df: DataFrame, keys: Sequence[str], conditions: Sequence[Column]
) -> DataFrame:
    """Count each cohort's members and survivors, with one array element per condition."""
    return df.groupBy(*keys).agg(
        count("*").alias("_rows"),
        array(*map(count_if, conditions)).alias("_members"),
        array(*[count_if(cond & (col(LABEL) == 1)) for cond in conditions]).alias(
            "_survivors"
        ),
    )


def compute_peer_outcomes(packed: Packed, passthrough_cols: Sequence[str]) -> DataFrame:
    """Return `passthrough_cols` and the outcome of the other training rows in each row's cohort.

    The cohort is the family (same surname and fare per person), falling back to the ticket. A row
    is encoded in the split that holds it out, or else in the first split of its pack.
    `cohort_outcome` is 1 if any of the `n_peers` survived, 0 if none did and 0.5 without peers;
    `matched_by` names the cohort used. A training row's own label is subtracted from its cohort's
    totals, which avoids a pairwise self-join.
    """
    ticket_keys = [PACK, "ticket"]
    family_keys = [PACK, "_surname", "_unit_fare"]
    tickets_df = _aggregate_cohorts(
        packed.rows, ticket_keys, [col(HELD_OUT_AT) != p for p in packed.places]
    )
    passengers_df = materialize(
        lookup_join(packed.rows, tickets_df, ticket_keys, "_rows").select(
            *dict.fromkeys([*passthrough_cols, ID, PACK, HELD_OUT_AT, LABEL, "fare"]),
            P.extract_surname(col("full_name")).alias("_surname"),
            col("_members").alias("_sharers"),
            _leave_one_out_outcome("ticket").alias("_ticket"),
        )
    )

    def with_unit_fare(df: DataFrame, group_size: Column) -> DataFrame:
        return df.withColumn("_unit_fare", col("fare") / greatest(group_size, lit(1)))

    # The fare per person varies by split, so a row may belong to a different family in each.
    exploded_df = packed.spread(passengers_df, "_sharers").filter(
        col("place") != col(HELD_OUT_AT)
    )
    split_filters = [col("place") == position for position in packed.places]
    families_df = _aggregate_cohorts(
        with_unit_fare(exploded_df, col("_sharers")), family_keys, split_filters
    )
    default_outcome = _outcome_struct("none", lit(0), lit(DEFAULT_COHORT_OUTCOME))
    return (
        lookup_join(
            with_unit_fare(passengers_df, _get_split_element("_sharers")),
            families_df,
            family_keys,
        )
        .withColumn(
            "_verdict",
            coalesce(_leave_one_out_outcome("family"), "_ticket", default_outcome),
        )
        .select(*passthrough_cols, "_verdict.*")
    )

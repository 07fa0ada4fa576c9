"""Features derived from passengers who share a ticket, fitted on training rows only."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    log1p,
    min_by,
    sqrt,
    when,
)

from foldsafe.functions import passengers as P
from foldsafe.functions.literals import recode
from foldsafe.functions.numbers import bin_by_edges, to_indicator
from foldsafe.operators.joins import lookup_join
from foldsafe.operators.quantiles import exact_quantiles
from foldsafe.operators.splits import IS_FIT, PACK, SPLIT, Packed, lookup_by_split
from foldsafe.settings import ID
from foldsafe.sources.scratch import materialize, materialize_as_parquet
from foldsafe.sources.workspace import Workspace

# Quantile levels and bin labels for the per-person fare quintiles.
FARE_QUANTILES = {"e0": 0.0, "e1": 0.2, "e2": 0.4, "e3": 0.6, "e4": 0.8, "e5": 1.0}
FARE_BINS = ("Very Low", "Low", "Medium", "High", "Very High")

# Fallback for null ages in the interaction features, which are computed before age imputation.
DEFAULT_AGE = 28.0

# Input columns required to compute the features.
GROUP_INPUT_COLUMNS = (ID, "ticket", "fare", "cabin", "age", "pclass", "sibsp", "parch")

_FITTED_COLUMNS = ("ticket_frequency", "donor_deck")
_TICKETS_SCHEMA = f"{SPLIT} int, ticket string, ticket_frequency bigint, donor_deck int"


def _split_fare_by_ticket(df: DataFrame) -> DataFrame:
    frequency = greatest("ticket_frequency", lit(1))
    return df.withColumns(
        {"ticket_frequency": frequency, "unit_fare": col("fare") / frequency}
    )


def count_shared_tickets(df: DataFrame) -> DataFrame:
    """Return the `ticket_frequency` of each ticket that appears in more than one row."""
    counts = df.groupBy("ticket").agg(count("*").alias("ticket_frequency"))
    return counts.filter(col("ticket_frequency") > 1)


def with_unit_fare_from_counts(df: DataFrame, ticket_counts: DataFrame) -> DataFrame:
    """Add `ticket_frequency` from `count_shared_tickets` output (default 1) and `unit_fare`."""
    return _split_fare_by_ticket(lookup_join(df, ticket_counts, ["ticket"]))


def with_unit_fare(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Add `ticket_frequency`, counted in `reference_df` (default 1), and `unit_fare`."""
    return with_unit_fare_from_counts(df, count_shared_tickets(reference_df))


def _cabin_deck_code() -> Column:
    return recode(P.extract_cabin_deck(col("cabin")), P.DECK_CODES)


@dataclass(frozen=True)
class GroupFeatures:
    """Per-split fitted state: a table of ticket counts and donor decks, and fare quintile edges."""

    tickets: DataFrame
    fare_edges: dict[int, list[float]]

    @classmethod
    def fit_transform(
        cls, packed: Packed, wide_df: DataFrame | None = None
    ) -> tuple["GroupFeatures", DataFrame]:
        """Fit on each split's training rows; return the fitted state and all rows with features.

        Rows are joined to their ticket once per pack rather than once per split. The join result
        is materialized, so prune unneeded columns first. If given, `wide_df` holds the same rows
        with additional columns and is transformed in their place.
        """
        donor_id = when(isnotnull("_deck"), col(ID))
        donor_decks = packed.per_split(
            lambda is_fit: min_by("_deck", when(is_fit, donor_id))
        )
        tickets = materialize(
            packed.rows.withColumn("_deck", _cabin_deck_code())
            .groupBy(PACK, "ticket")
            .agg(count("*").alias("_rows"), packed.per_split(count_if), donor_decks)
            .toDF(PACK, "ticket", "_rows", *_FITTED_COLUMNS)
        )
        df = packed.rows if wide_df is None else wide_df
        joined = lookup_join(df, tickets, [PACK, "ticket"], "_rows").drop("_rows")
        unit_fare_df = _split_fare_by_ticket(
            packed.with_rows(materialize_as_parquet(joined)).unpack(*_FITTED_COLUMNS)
        )
        edges = exact_quantiles(
            unit_fare_df.filter(IS_FIT), [SPLIT], "unit_fare", FARE_QUANTILES
        ).collect()
        by_ticket = packed.spread(tickets, *_FITTED_COLUMNS).filter(
            col("ticket_frequency") > 0
        )
        fitted = cls(
            by_ticket.select(SPLIT, "ticket", *_FITTED_COLUMNS),
            {
                row[SPLIT]: sorted({row[edge] for edge in FARE_QUANTILES})
                for row in edges
            },
        )
        return fitted, fitted._derive(unit_fare_df)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ticket, fare and deck features to any rows of the fitted splits."""
        joined = lookup_join(df, self.tickets, [SPLIT, "ticket"])
        return self._derive(_split_fare_by_ticket(joined))

    def _derive(self, unit_fare_df: DataFrame) -> DataFrame:
        deck_code = coalesce(_cabin_deck_code(), "donor_deck", lit(P.DECK_CODES["U"]))
        deck = recode(
            col("deck_code"), {code: deck for deck, code in P.DECK_CODES.items()}
        )
        fare = greatest("unit_fare", lit(0.0))
        age = greatest(coalesce("age", lit(DEFAULT_AGE)), lit(0.0))
        pclass = col("pclass")
        enriched = unit_fare_df.withColumns(
            {
                "deck_code": deck_code,
                "_edges": lookup_by_split(self.fare_edges, "array<double>"),
            }
        )
        return enriched.withColumns(
            {
                "is_group": to_indicator(col("ticket_frequency") > 1),
                "fare_bin": bin_by_edges(col("unit_fare"), col("_edges"), FARE_BINS),
                "deck": deck,
                "deck_group": P.deck_group(deck),
                "log_fare_per_class": log1p(fare) / pclass,
                "family_vulnerability": P.family_size() / (pclass * (age + 1)),
                "fare_class_synergy": sqrt(fare) * (4 - pclass),
            }
        ).drop("donor_deck", "_edges")

    def of_split(self, split: int) -> "GroupFeatures":
        """Return the fitted state of a single split."""
        edges = {split: self.fare_edges.get(split, [])}
        return GroupFeatures(self.tickets.filter(col(SPLIT) == split), edges)

    def save(self, workspace: Workspace, name: str) -> None:
        """Write the ticket table and fare edges as a single versioned output."""
        with workspace.new_version(name) as version_dir:
            artifacts = Workspace(workspace.spark, version_dir)
            artifacts.write_table("tickets", self.tickets)
            artifacts.write_json("fare_edges", self.fare_edges)

    @classmethod
    def load(cls, workspace: Workspace, name: str) -> "GroupFeatures":
        """Load the fitted state written by `save`."""
        artifacts = Workspace(workspace.spark, workspace.require(name))
        edges = {
            int(split): edges
            for split, edges in artifacts.require_json("fare_edges").items()
        }
        tickets = workspace.spark.read.schema(_TICKETS_SCHEMA).parquet(
            artifacts.require("tickets")
        )
        return cls(tickets, edges)

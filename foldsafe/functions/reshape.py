"""Generator expressions that explode or unpivot one row into multiple rows."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, inline, lit, struct


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Generate one row per record. A record maps column names to expressions or constants."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))


def melt(
    values: Mapping[str, Column] | Iterable[str], var_name: str, value_name: str
) -> Column:
    """Unpivot named expressions or columns into one (name, value) row each."""
    if not isinstance(values, Mapping):
        values = {column: col(column) for column in values}
    return explode_records(
        {var_name: key, value_name: expr} for key, expr in values.items()
    )


def explode_with_total(group: Column, total_label: str) -> Column:
    """Generate two rows: one with the group key as a string and one with the grand total label."""
    return explode(array(group.cast("string"), lit(total_label)))

"""Helpers for converting Python lists and dictionaries to literal columns."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    from_json,
    lit,
    map_from_arrays,
    try_element_at,
)

_SQL_TYPES = {str: "string", int: "int", float: "double"}


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert nested lists and dicts to a single literal of the SQL type `data_type`.

    Spark parses the JSON once during query planning, which is much faster than building the value
    element by element.
    """
    return from_json(lit(json.dumps([value])), f"array<{data_type}>")[0]


def map_literal(mapping: Mapping, key_type: str, value_type: str) -> Column:
    """Convert a dictionary to a map literal."""
    return map_from_arrays(
        typed_literal(list(mapping), f"array<{key_type}>"),
        typed_literal(list(mapping.values()), f"array<{value_type}>"),
    )


def recode(value: Column, mapping: Mapping, default: Any = None) -> Column:
    """Look up a value in a small dictionary, returning `default` for null or unmapped values."""
    sql_types = [_SQL_TYPES[type(x)] for x in next(iter(mapping.items()))]
    return coalesce(
        try_element_at(map_literal(mapping, *sql_types), value), lit(default)
    )

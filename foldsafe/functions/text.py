"""Column expressions for string cleaning and labelling."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    substr,
    substring,
    transform,
    upper,
    when,
)

MISSING = "(missing)"

# All Unicode whitespace characters; the highest code point is the ideographic space, U+3000.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column) -> Column:
    """Trim Unicode whitespace from both ends; Spark's `trim` only removes ASCII spaces."""
    # Trimming by character set is slow, and most strings start and end with visible ASCII.
    head_ok, tail_ok = (
        F.ascii(s).between(0x21, 0x7E) for s in (text, substring(text, -1, 1))
    )
    return when(head_ok & tail_ok, text).otherwise(btrim(text, lit(WHITESPACE)))


def to_category(value: Column) -> Column:
    """Cast a value to string, mapping null to the `MISSING` category."""
    return coalesce(value.cast("string"), lit(MISSING))


def first_match(cases: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from (condition, result) pairs, falling back to `default`."""
    (condition, result), *remaining_cases = cases
    case_expr = when(condition, result)
    for condition, result in remaining_cases:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(default)


def composite_key(*parts: Column) -> Column:
    """Concatenate strings into a key, length-prefixing each part to prevent collisions."""
    return concat_ws("|", *[concat_ws(":", length(part), part) for part in parts])


def title_case(text: Column) -> Column:
    """Uppercase the first letter of each run of letters and lowercase the rest."""

    def capitalize(token: Column) -> Column:
        word = concat(upper(left(token, lit(1))), lower(substr(token, lit(2))))
        return when(token.rlike(r"^\p{L}"), word).otherwise(token)

    tokens = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(tokens, capitalize), "")

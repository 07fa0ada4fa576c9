"""Strict JSON parsing: a field of the wrong type is read as null rather than coerced."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    get,
    lit,
    md5,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Accept duplicate JSON keys session-wide, as most parsers do; Spark has no per-call option."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", True)


def parse_json_variant(text: Column) -> Column:
    """Parse JSON text to a variant; null unless the text is exactly one valid JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with its own MD5 digest, and accepted only if the digest is the second element.
    """
    digest = md5(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), digest, lit('"]')))
    valid = F.filter(
        array(wrapped), lambda x: try_variant_get(x, "$[1]", "string") == digest
    )
    return get_variant(get(valid, 0), "$[0]")


def get_variant(document: Column, path: str) -> Column:
    """Return the variant at a JSON path, or null if the path does not exist."""
    return try_variant_get(document, path, "variant")


def members(document: Column) -> Column:
    """Return an object's members as a map of variants; null for any other value."""
    return try_variant_get(document, "$", "map<string, variant>")


def get_array_elements(document: Column) -> Column:
    """Return an array's elements as variants; null for any other value."""
    return try_variant_get(document, "$", "array<variant>")


def _get_typed_value(
    document: Column, path: str, type_pattern: str, target_type: str
) -> Column:
    type_matches = schema_of_variant(get_variant(document, path)).rlike(
        f"^({type_pattern})"
    )
    return when(type_matches, try_variant_get(document, path, target_type))


def get_number(document: Column, path: str) -> Column:
    """Return the JSON number at a path."""
    return _get_typed_value(document, path, "BIGINT|DECIMAL|DOUBLE", "double")


def get_integer(document: Column, path: str) -> Column:
    """Return the JSON integer at a path."""
    return _get_typed_value(document, path, "BIGINT", "bigint")


def get_string(document: Column, path: str) -> Column:
    """Return the JSON string at a path."""
    return _get_typed_value(document, path, "STRING", "string")

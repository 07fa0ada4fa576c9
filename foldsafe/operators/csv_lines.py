"""Parse raw CSV lines into typed passenger records, with a reason for each rejected line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_csv,
    isnotnull,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    when,
)

from foldsafe.functions.literals import recode
from foldsafe.functions.numbers import null_to_false
from foldsafe.functions.text import first_match, strip
from foldsafe.operators.joins import lookup_join
from foldsafe.settings import LABEL
from foldsafe.sources.schemas import (
    CSV_HEADERS,
    MANIFEST_COLUMNS,
    MANIFEST_TYPES,
    to_ddl,
)

FILE_KEY = ["delivery_id", "file_name"]
LINE_KEY = [*FILE_KEY, "line_no"]

_VALID_RANGES = {"survived": (0, 1), "pclass": (1, 3)}
_NULLABLE_FIELDS = ("age", "fare", "cabin", "embarked")
_NUMBER_PATTERNS = {"bigint": r"^[0-9]+$", "double": r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"}

# Possessive quantifiers prevent a regex stack overflow on very long names.
_QUOTED_FIELD_PATTERN = r'(?<![^,])\s*+"[^"]*+(?:""[^"]*+)*+"\s*+(?![^,])'
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
}


def summarise_files(lines_df: DataFrame) -> DataFrame:
    """Return each file's stored line count and its `header`, which is null if line 1 is missing."""
    header = when(col("line_no") == 1, col("raw_line")).alias("header")
    # Pre-aggregate the counts, as taking the max of a string would make Spark sort every line.
    counts_df = lines_df.groupBy(*FILE_KEY, header).count()
    return counts_df.groupBy(*FILE_KEY).agg(
        F.sum("count").alias("n_lines"), F.max("header").alias("header")
    )


def _with_header_check(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Deduplicate the data lines and flag whether each one's file has the expected header."""
    headers = {
        f"{dataset}.csv": ",".join(names) for dataset, names in CSV_HEADERS.items()
    }
    header_matches = null_to_false(col("header") == recode(col("file_name"), headers))
    header_checks_df = files_df.select(
        *FILE_KEY, "n_lines", header_matches.alias("_header_ok")
    )
    records_df = lines_df.filter(col("line_no") > 1).distinct()
    return lookup_join(
        records_df,
        header_checks_df,
        FILE_KEY,
        "n_lines",
        "line_no",
        n_entries=files_df.count(),
    )


def _count_occurrences(text: Column, character: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(character)))


def _extract_raw_fields() -> dict[str, Column]:
    """Extract each field's trimmed text from its dataset's parsed struct; empty becomes null."""

    def extract_field(name: str) -> Column:
        parsed = [
            col(d)[name] for d, fields in MANIFEST_TYPES.items() if name in fields
        ]
        return nullif(strip(coalesce(*parsed)), lit(""))

    return {f"_{name}": extract_field(name) for name in MANIFEST_COLUMNS}


def _try_cast_number(text: Column, dtype: str) -> Column:
    if dtype == "string":
        return text
    return when(text.rlike(_NUMBER_PATTERNS[dtype]), text.try_cast(dtype))


def _is_valid_field(name: str, text: Column) -> Column:
    value = col(name)
    is_valid = (
        null_to_false(value.between(*_VALID_RANGES[name]))
        if name in _VALID_RANGES
        else value.isNotNull()
    )
    if name in _NULLABLE_FIELDS:
        return is_valid | text.isNull()
    return is_valid | (col("file_name") == "test.csv") if name == LABEL else is_valid


def parse_lines(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return each distinct data line with its typed fields and a rejection `reason`.

    `files_df` is the output of `summarise_files` for `lines_df`. `reason` and `raw_line` are null
    unless the line is rejected. Spark's CSV parser tolerates unclosed quotes and wrong field
    counts, so these are checked on the line with its quoted fields removed.
    """
    parsed_structs = {
        dataset: when(
            col("file_name") == f"{dataset}.csv",
            from_csv("raw_line", to_ddl(dict.fromkeys(fields, "string")), _CSV_OPTIONS),
        )
        for dataset, fields in MANIFEST_TYPES.items()
    }
    raw_cols = {name: col(f"_{name}") for name in MANIFEST_COLUMNS}
    typed_cols = {
        name: _try_cast_number(raw_cols[name], dtype)
        for name, dtype in MANIFEST_TYPES["train"].items()
    }
    typed_df = (
        _with_header_check(lines_df, files_df)
        .withColumns(
            parsed_structs
            | {"_bare": regexp_replace("raw_line", _QUOTED_FIELD_PATTERN, "")}
        )
        .withColumns(_extract_raw_fields())
        .withColumns(typed_cols | {"sex": lower(raw_cols["sex"])})
    )

    field_counts = {
        f"{dataset}.csv": len(names) for dataset, names in CSV_HEADERS.items()
    }
    n_expected = recode(col("file_name"), field_counts)
    unquoted_text = col("_bare")
    has_open_quote = unquoted_text.rlike(r'(^|,)\s*"') | (
        _count_occurrences(unquoted_text, '"') % 2 == 1
    )
    rejection_rules = [
        (~col("_header_ok"), "bad_header"),
        (unquoted_text.contains('"') & has_open_quote, "open_quote"),
        (_count_occurrences(unquoted_text, ",") + 1 != n_expected, "field_count"),
        *[
            (~_is_valid_field(name, text), f"bad_{name}")
            for name, text in raw_cols.items()
        ],
    ]
    rejected_line = when(isnotnull("reason"), col("raw_line")).alias("raw_line")
    validated_df = typed_df.withColumn("reason", first_match(rejection_rules))
    return validated_df.select(*LINE_KEY, *MANIFEST_COLUMNS, rejected_line, "reason")

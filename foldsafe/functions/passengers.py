"""Row-level features derived from a passenger's name, ticket, cabin, age and class.

Titles, ticket prefixes and decks each have several extractors. Models need clean, low-cardinality
categories, while data profiles must show the raw values, including anomalies.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    instr,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split_part,
    substr,
    substring,
    substring_index,
    upper,
    when,
    zeroifnull,
)

from foldsafe.functions.literals import recode
from foldsafe.functions.numbers import bin_by_bounds, null_to_false
from foldsafe.functions.text import strip

# Integer encodings of categorical model features.
TITLE_CODES = {"Mr": 0, "Miss": 1, "Mrs": 2, "Master": 3, "Rare": 4}
DECK_CODES = {"U": 0, "A": 1, "B": 2, "C": 3, "D": 4, "E": 5, "F": 6, "G": 7, "T": 8}
PORT_CODES = {"S": 0, "C": 1, "Q": 2}

# Title variants mapped to their canonical form.
TITLE_SYNONYMS = {"Mlle": "Miss", "Ms": "Miss", "Mme": "Mrs"}

# Bin labels mapped to their inclusive upper bounds.
AGE_BAND_BOUNDS = {
    "Missing": -0.5,
    "Child": 12,
    "Teen": 18,
    "Adult": 49.999999,
    "Senior": math.inf,
}
FAMILY_SIZE_BOUNDS = {"Alone": 1, "Small": 4, "Large": math.inf}

# Historical survival rates by passenger class.
WOMEN_AND_CHILDREN_PRIORS = {1: 0.91, 2: 0.91, 3: 0.49}
MEN_PRIORS = {1: 0.37, 2: 0.15, 3: 0.13}

DEFAULT_PORT = "S"
UNKNOWN = "Unknown"


def extract_surname(name: Column) -> Column:
    """Return the trimmed text before the first comma, or the whole name if it has no comma."""
    return strip(substring_index(name, ",", 1))


def extract_dotted_title(name: Column) -> Column:
    """Return the first run of ASCII letters between a space and a dot, or an empty string."""
    return regexp_extract(name, r" ([A-Za-z]+)\.", 1)


def extract_common_title(name: Column) -> Column:
    """Return Mr, Miss, Mrs or Master, or Rare for any other or missing title."""
    return recode(
        extract_dotted_title(name), {title: title for title in TITLE_CODES}, "Rare"
    )


def title_code(title: Column, with_synonyms: bool = False) -> Column:
    """Encode a title as an integer; synonyms are treated as Rare unless `with_synonyms` is set."""
    synonyms = TITLE_SYNONYMS if with_synonyms else {}
    codes = TITLE_CODES | {
        alias: TITLE_CODES[canonical] for alias, canonical in synonyms.items()
    }
    return recode(title, codes, TITLE_CODES["Rare"])


def extract_raw_title(name: Column) -> Column:
    """Return the trimmed text between the first comma and the next dot, else Unknown."""
    comma_pos = instr(name, ",")
    after_comma = substr(name, comma_pos + 1)
    has_title = (comma_pos > 0) & after_comma.contains(".")
    return when(has_title, strip(substring_index(after_comma, ".", 1))).otherwise(
        UNKNOWN
    )


def extract_title_or_default(name: Column) -> Column:
    """Return the second comma-separated field up to any dot; Mr if the comma or dot is missing."""
    second_field = split_part(name, lit(","), lit(2))
    has_title = name.contains(",") & name.contains(".")
    return when(has_title, strip(substring_index(second_field, ".", 1))).otherwise("Mr")


def extract_ticket_prefix(ticket: Column) -> Column:
    """Return the leading letters and slashes, uppercased with dots removed; NUMERIC if none."""
    prefix = regexp_extract(strip(ticket), r"^([A-Za-z/.]+)", 1)
    return when(prefix == "", "NUMERIC").otherwise(upper(replace(prefix, lit("."))))


def extract_ticket_letters(ticket: Column) -> Column:
    """Remove digits, dots, slashes and whitespace and uppercase the rest; NUMERIC if empty."""
    letters = regexp_replace(ticket, r"(?U)[\d./\s]+", "")
    return coalesce(upper(nullif(letters, lit(""))), lit("NUMERIC"))


def extract_cabin_letter(cabin: Column) -> Column:
    """Return the uppercased first character if it is an ASCII letter, else null."""
    return when(cabin.rlike("^[A-Za-z]"), upper(substring(cabin, 1, 1)))


def extract_cabin_deck(cabin: Column) -> Column:
    """Return the cabin letter if it is a known deck, else null."""
    letter = upper(substring(cabin, 1, 1))
    return when(letter.isin(*DECK_CODES), letter)


def extract_raw_deck(cabin: Column) -> Column:
    """Return the trimmed cabin's first character unchanged; Unknown if null or blank."""
    return coalesce(nullif(substring(strip(cabin), 1, 1), lit("")), lit(UNKNOWN))


def deck_group(deck: Column) -> Column:
    """Group decks into High (A-C), Low (D-G) or U (anything else)."""
    return (
        when(deck.isin(*"ABC"), "High").when(deck.isin(*"DEFG"), "Low").otherwise("U")
    )


def age_band(age: Column) -> Column:
    """Return the age band label; null and negative sentinel ages map to Missing."""
    return coalesce(bin_by_bounds(age, AGE_BAND_BOUNDS), lit("Missing"))


def family_size() -> Column:
    """Count the passenger and their relatives aboard."""
    return zeroifnull("sibsp") + zeroifnull("parch") + 1


def port_or_default() -> Column:
    """Return the port of embarkation, filling nulls with the most frequent port."""
    return coalesce("embarked", lit(DEFAULT_PORT))


def encode_port() -> Column:
    """Encode the port as an integer; unknown ports default to the most frequent port."""
    return recode(col("embarked"), PORT_CODES, PORT_CODES[DEFAULT_PORT])


def is_female() -> Column:
    """Return whether `sex` is exactly "female"."""
    return col("sex") == "female"


def is_woman_or_child(is_master: Column, is_child: Column) -> Column:
    """Flag women and children, whose survival tends to match that of their group.

    Jobs differ in how they detect the Master title and in their child age cutoff, so the caller
    supplies both conditions.
    """
    return null_to_false(is_female() | is_child | is_master)


def survival_prior(woman_or_child: Column) -> Column:
    """Return the historical survival rate by passenger class and woman-or-child status."""
    pclass = col("pclass").cast("int")
    return when(woman_or_child, recode(pclass, WOMEN_AND_CHILDREN_PRIORS)).otherwise(
        recode(pclass, MEN_PRIORS)
    )

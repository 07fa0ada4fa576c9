"""Detect personal data (PII) with built-in Spark string functions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_union,
    coalesce,
    concat,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    translate,
    upper,
    when,
)

from foldsafe.functions.literals import recode

FEMALE = "female"
MALE = "male"
SURNAME = "surname"

# Common given names by script and gender, used both for name detection and as surrogate values.
GIVEN_NAMES = {
    (
        "Latin",
        FEMALE,
    ): """Alice Amélie Ana Anna Barbara Camille Carmen Charlotte Chloé Claire Elena
        Elizabeth Emily Emma Hannah Isabel Jane Jennifer Jessica Julia Karen Katrin Laura Linda Lisa
        Lucía Maria María Marie Mary Monika Olivia Patricia Petra Sabine Sarah Sofia Sophie Susan
        Ursula""".split(),
    (
        "Latin",
        MALE,
    ): """Andreas Andrew Antoine Antonio Bob Carlos Charles Daniel David Diego
        François George Hans Jacques James Javier Jean John José Joseph Juan Jürgen Klaus Louis Luis
        Lukas Manuel Matthew Michael Miguel Nicolas Pablo Paul Peter Pierre Richard Robert Stefan
        Thomas William""".split(),
    (
        "Cyrillic",
        FEMALE,
    ): """Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга
        Светлана Татьяна Юлия""".split(),
    (
        "Cyrillic",
        MALE,
    ): """Александр Алексей Андрей Владимир Дмитрий Иван Игорь Максим Михаил
        Николай Павел Сергей""".split(),
    (
        "Greek",
        FEMALE,
    ): "Αγγελική Βασιλική Γεωργία Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    (
        "Greek",
        MALE,
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}
# Honorifics by the gender they imply. A trailing full stop is optional when matching.
TITLES = {
    FEMALE: "Mrs. Ms. Miss Frau Madame Mme. Señora Sra. Госпожа Κυρία".split(),
    MALE: "Mr. Herr Monsieur Señor Sr. Господин Κύριος".split(),
    None: "Dr. Prof.".split(),
}

_START = r"(?<![\p{L}\p{N}_])"
_END = r"(?![\p{L}\p{M}\p{N}_])"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_NANP_PHONE_PATTERN = (
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
)
_CARD_PATTERN = r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
_HEXTET_PATTERN = r"\p{XDigit}{1,4}"
# Global unicast addresses, in full or zero-compressed (`::`) form.
_IPV6_PATTERN = (
    rf"[23]\p{{XDigit}}{{3}}(?:(?::{_HEXTET_PATTERN}){{7}}"
    rf"|(?::{_HEXTET_PATTERN}){{1,5}}:(?::{_HEXTET_PATTERN}){{1,5}})"
)

EMAIL_PATTERN = r"[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,63}"
# IBAN: country code, two check digits, bank code and account number, with optional spaces.
IBAN_PATTERN = (
    r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?(?![A-Z]{3})[A-Z\d]{4}){2,6}(?: ?[A-Z\d]{0,2}\d)?"
)
# Numeric identifiers, in order of precedence. Card check digits are not validated, since a mistyped
# number is still personal data, but a card number must not be the prefix of a hex string.
NUMBER_PATTERNS = {
    "ip_address": rf"(?<!\d\.){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?!\.?\d)",
    "ipv6_address": rf"{_IPV6_PATTERN}(?!:?\p{{Alnum}})",
    "card": rf"(?<!\d\.)(?:{_CARD_PATTERN})(?!\p{{XDigit}})",
    "national_id": r"(?<!\d-)\d{3}-\d{2}-\d{4}(?!-?\d)",
    "phone": rf"(?:{_NANP_PHONE_PATTERN}|\+\d(?:[ .()-]{{0,2}}\d){{8,14}})(?!\d)",
}
COUNTRY_CODE_PATTERN = r"^\+(?:\d{1,3}(?=\D)|[17]|\d\d)"


def _build_title_pattern(titles: list[str]) -> str:
    return "(?:" + "|".join(title.replace(".", r"\.?") for title in titles) + ") "


_TITLE_PATTERN = _build_title_pattern(
    [title for titles in TITLES.values() for title in titles]
)
_GIVEN_NAME_PATTERN = (
    "(?:" + "|".join(name for names in GIVEN_NAMES.values() for name in names) + ")"
)
_NAME_WORD_PATTERN = r"(?:O['’]|Ma?c)?\p{Lu}[\p{Ll}\p{M}]++(?:-\p{Lu}[\p{Ll}\p{M}]++)?"
_TITLED_NAME_PATTERN = (
    rf"(?:{_TITLE_PATTERN}){{1,3}}+{_NAME_WORD_PATTERN}(?: {_NAME_WORD_PATTERN})?"
)
_FULL_NAME_PATTERN = rf"({_GIVEN_NAME_PATTERN})(?:[ -]{_GIVEN_NAME_PATTERN})? (?:\p{{Lu}}\. )?(?!\1{_END}){_NAME_WORD_PATTERN}"
# The lookaheads avoid evaluating the long alternations at most positions.
_PERSON_PATTERN = rf"(?=\p{{Lu}}){_START}(?=\p{{L}}++\.?[ -]\p{{Lu}})(?:{_TITLED_NAME_PATTERN}|{_FULL_NAME_PATTERN}){_END}"
_EMAIL_MENTION_PATTERN = rf"(?<![\p{{L}}\p{{N}}._%+-]){EMAIL_PATTERN}"
_NUMBER_MENTION_PATTERN = (
    rf"(?=[A-Z]{{2}}\d){_START}{IBAN_PATTERN}{_END}"
    rf"|(?=[\d(+]){_START}(?:{'|'.join(NUMBER_PATTERNS.values())})"
)


def has_personal_data(text: Column) -> Column:
    """Return whether a text contains an email address, IBAN, name or `NUMBER_PATTERNS` match."""
    has_email = text.contains("@") & text.rlike(_EMAIL_MENTION_PATTERN)
    return coalesce(
        has_email | text.rlike(_NUMBER_MENTION_PATTERN) | text.rlike(_PERSON_PATTERN),
        lit(False),
    )


def extract_name_words(text: Column) -> Column:
    """Return the distinct (`word`, `role`) structs for the person names in a text.

    A name is a known given name followed by a capitalised word, or the words after a title. The
    role is `FEMALE` or `MALE` for a given name whose gender is known or implied by the title, and
    `SURNAME` otherwise.
    """
    gender_by_name = {
        name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
    }

    def parse_name(full_name: Column) -> Column:
        without_titles = regexp_replace(full_name, f"^(?:{_TITLE_PATTERN})+", "")
        words = regexp_extract_all(without_titles, lit(_NAME_WORD_PATTERN), 0)
        title_gender = when(
            full_name.rlike("^" + _build_title_pattern(TITLES[FEMALE])), FEMALE
        )
        title_gender = title_gender.when(
            full_name.rlike("^" + _build_title_pattern(TITLES[MALE])), MALE
        )

        def with_role(word: Column, index: Column) -> Column:
            known_gender = recode(substring_index(word, "-", 1), gender_by_name)
            role = coalesce(
                known_gender, when(index < size(words) - 1, title_gender), lit(SURNAME)
            )
            return struct(word.alias("word"), role.alias("role"))

        return transform(words, with_role)

    full_names = regexp_extract_all(text, lit(_PERSON_PATTERN), 0)
    return array_distinct(flatten(transform(array_distinct(full_names), parse_name)))


def build_mention_pattern(words: Column) -> Column:
    """Build a regex matching all personal data mentions in a text, given its name `words`.

    A word identified as part of a name is matched anywhere in the text, including in uppercase.
    """
    variants = array_union(words, transform(words, lambda word: upper(word)))
    # Sort descending so that a hyphenated name is tried before its prefix.
    alternation = array_join(sort_array(variants, asc=False), "|")
    name_pattern = concat(lit(f"|{_START}(?:"), alternation, lit(f"){_END}"))
    return concat(
        lit(f"{_EMAIL_MENTION_PATTERN}|{_NUMBER_MENTION_PATTERN}"),
        when(size(words) > 0, name_pattern).otherwise(""),
    )


def classify_mention(mention: Column) -> Column:
    """Classify a mention as `email`, `bank_account`, `name` or a `NUMBER_PATTERNS` key."""
    entity_type = when(mention.contains("@"), "email")
    for name, pattern in {"bank_account": IBAN_PATTERN, **NUMBER_PATTERNS}.items():
        entity_type = entity_type.when(mention.rlike(f"^{pattern}$"), name)
    return entity_type.otherwise("name")


def normalise_mention(mention: Column, entity_type: Column) -> Column:
    """Return a mention's canonical form: lowercase, without separators or a phone country code."""
    digits = regexp_replace(mention, rf"{COUNTRY_CODE_PATTERN}|\D", "")
    without_spaces = lower(translate(mention, " ", ""))
    return when(entity_type.isin("card", "national_id", "phone"), digits).otherwise(
        without_spaces
    )

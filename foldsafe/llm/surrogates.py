"""Replace personal data with keyed, format-preserving surrogates using only DataFrame functions.

Unlike placeholders, surrogates keep the text realistic: names preserve their gender and script, and
numbers preserve their format. The mapping between entities and surrogates is one-to-one across the
whole corpus.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    format_string,
    get,
    inline,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from foldsafe.errors import InputError
from foldsafe.functions.literals import map_literal
from foldsafe.llm import personal_data
from foldsafe.llm.batches import unique_column_name
from foldsafe.llm.personal_data import (
    COUNTRY_CODE_PATTERN,
    FEMALE,
    GIVEN_NAMES,
    MALE,
    SURNAME,
)
from foldsafe.operators.joins import lookup_join
from foldsafe.sources.scratch import materialize, materialize_as_parquet

# A generated surname consists of a stem, one middle syllable per collision, and an ending.
SURNAME_STEMS = {
    "Latin": """Alder Ash Bar Bel Brad Cal Carl Dun Fair Gar Hal Hart Kings Lang Lind Mar Mont Nor
        Oak Pem Ros Stan Thorn Val West Whit Win""".split(),
    "Cyrillic": "Бел Ветр Волк Гром Дуб Зим Клен Лебед Мороз Озер Сокол Тих".split(),
    "Greek": "Αλεξ Ανδρ Βλαχ Θεοδωρ Καλλ Λαμπρ Μαρκ Παυλ Σταυρ Φωτ".split(),
}
SURNAME_MIDDLES = {
    "Latin": "al an ar el en er es il in ing is ol on or".split(),
    "Cyrillic": "ан ар ат ен ер ик ил ин ол он ун уш".split(),
    "Greek": "αλ αν αρ ατ ελ ερ ικ ιν ολ ον".split(),
}
_LATIN_ENDINGS = (
    "berg bury by dale ez field ford ham ier ley mann more ston ton well wood".split()
)
SURNAME_ENDINGS = {
    ("Latin", FEMALE): _LATIN_ENDINGS,
    ("Latin", MALE): _LATIN_ENDINGS,
    ("Cyrillic", FEMALE): ["ина", "ова", "ская"],
    ("Cyrillic", MALE): ["ин", "ов", "ский"],
    ("Greek", FEMALE): ["άκη", "ίδου", "οπούλου"],
    ("Greek", MALE): ["άκης", "ίδης", "όπουλος"],
}
# Each character of an identifier is replaced using the alphabet of the first matching pattern.
ALPHABETS = {
    r"\p{N}": "0123456789",
    r"[aeiouà-æè-ïò-öù-ü]": "aeiou",
    r"[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    r"[αάεέηήιίοόυύωώ]": "αεηιο",
    r"\p{IsGreek}": "βγδκλμνπρστ",
    r"\p{IsArabic}": "ابتجحدرسعفكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוחילמנסרשת",
    r"\p{IsDevanagari}": "कगचजतदनपबमरलवसह",
    r"\p{IsHangul}": "가나도민서수영우은준지하현",
    r"[\p{IsHiragana}\p{IsKatakana}]": "あかきこさしたとなのはまみやゆり",
    r"\p{IsHan}": "安春东芳光海华建金丽林明平山文小玉",
    r"\p{L}": "bcdfghklmnprstvz",
}
HEX_ALPHABETS = {r"\p{XDigit}": "0123456789abcdef"}
# After this many collisions a format is considered exhausted, and each retry adds a character.
ATTEMPTS_IN_FORMAT = 8
ATTEMPTS_PER_GIVEN_NAME = 3


def _keyed_hash(key: str, *parts: Column) -> Column:
    """Apply a nested, HMAC-style keyed hash so that known surrogates do not reveal others."""
    inner = sha2(concat_ws("\x1f", lit(key), *parts), 256)
    return sha2(concat(lit(key), inner), 256)


def _draw(digest: Column, salt: Column | int, n_choices: Column | int) -> Column:
    return pmod(xxhash64(digest, lit(salt)), lit(n_choices)).cast("int")


def _pick_choice(choices: Column, digest: Column, salt: Column | int) -> Column:
    return get(choices, _draw(digest, salt, size(choices)))


def _lookup_pool(pools: dict, *key: Column) -> Column:
    by_name = {
        k if isinstance(k, str) else " ".join(k): pool for k, pool in pools.items()
    }
    return try_element_at(
        map_literal(by_name, "string", "array<string>"), concat_ws(" ", *key)
    )


def _split_chars(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _substitute_chars(
    value: Column, digest: Column, alphabets: dict[str, str] = ALPHABETS
) -> Column:
    def substitute(char: Column, index: Column) -> Column:
        branches = [
            when(
                char.rlike(pattern),
                _pick_choice(_split_chars(lit(alphabet)), digest, index),
            )
            for pattern, alphabet in alphabets.items()
        ]
        return coalesce(*branches, char)

    return array_join(transform(_split_chars(value), substitute), "")


def _append_luhn_digit(digits: Column) -> Column:
    """Append the Luhn check digit so that a surrogate card number passes checksum validation."""

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    terms = transform(_split_chars(reverse(digits)), weight_digit)
    total = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return concat(digits, pmod(-total, lit(10)).cast("string"))


def _build_iban(country: Column, account: Column) -> Column:
    """Build an IBAN with ISO 7064 check digits, computed with letters mapped to 10 through 35."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    remainder = aggregate(
        _split_chars(concat(account, country, lit("00"))), lit(0), update_remainder
    )
    return upper(concat(country, format_string("%02d", 98 - remainder), account))


def _generate_name(value: Column, role: Column, digest: Column, attempt: int) -> Column:
    script = when(value.rlike(r"\p{IsCyrillic}"), "Cyrillic")
    script = script.when(value.rlike(r"\p{IsGreek}"), "Greek").otherwise("Latin")
    n_given = 1 + attempt // ATTEMPTS_PER_GIVEN_NAME
    given_names = [
        _pick_choice(_lookup_pool(GIVEN_NAMES, script, role), digest, salt)
        for salt in range(n_given)
    ]
    gender = when(value.rlike("[аяαάηήυύ]$"), FEMALE).otherwise(MALE)
    surname = concat(
        _pick_choice(_lookup_pool(SURNAME_STEMS, script), digest, -1),
        *[
            _pick_choice(_lookup_pool(SURNAME_MIDDLES, script), digest, salt)
            for salt in range(attempt)
        ],
        _pick_choice(_lookup_pool(SURNAME_ENDINGS, script, gender), digest, -2),
    )
    return when(role == SURNAME, surname).otherwise(concat_ws("-", *given_names))


def _with_candidates(entities: DataFrame, key: str, attempt: int) -> DataFrame:
    """Add each entity's candidate `surrogate` for the given attempt."""
    kind = col("kind")
    value = col("value")
    digest = col("digest")
    padding = lit("0" * max(0, attempt + 1 - ATTEMPTS_IN_FORMAT))
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    email = concat(
        _substitute_chars(concat(local_part, padding), digest),
        lit("@"),
        _substitute_chars(regexp_extract(domain, r"^.*\.", 0), col("domain_digest")),
        substring_index(domain, ".", -1),
    )
    octets = [
        1 + _draw(digest, -1, 223),
        *(_draw(digest, salt, 256) for salt in (-2, -3, -4)),
    ]
    ip_address = concat(concat_ws(".", *octets), _substitute_chars(padding, digest))
    digits = _substitute_chars(concat(value, padding), digest)
    # Preserve the first digit, which identifies the card network.
    card = concat(F.left(value, lit(1)), substr(digits, lit(3)))
    # Neither area codes nor national IDs start with 0 or 1.
    number = concat((2 + _draw(digest, -1, 7)).cast("string"), substr(digits, lit(2)))
    hextets = _substitute_chars(
        concat(substr(value, lit(2)), padding), digest, HEX_ALPHABETS
    )
    iban = _build_iban(F.left(value, lit(2)), substr(digits, lit(5)))
    surrogate = (
        when(kind == "name", _generate_name(value, col("role"), digest, attempt))
        .when(kind == "email", email)
        .when(kind == "ip_address", ip_address)
        .when(kind == "ipv6_address", concat(F.left(value, lit(1)), hextets))
        .when(kind == "bank_account", iban)
        .when(kind == "card", _append_luhn_digit(card))
        .otherwise(number)
    )
    digests = {
        "digest": _keyed_hash(key, kind, value, lit(attempt)),
        "domain_digest": _keyed_hash(key, domain),
    }
    return (
        entities.withColumns(digests).withColumn("surrogate", surrogate).drop(*digests)
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a unique `surrogate` to distinct entities with a `kind`, `value` and name `role`.

    Each round derives a candidate from the key for every pending entity. A candidate is rejected if
    an entity with a smaller value has the same one, it was assigned in an earlier round, or it is a
    real identifier or surname in the corpus. The pool of given names is small, so real given names
    are not reserved, but a given name is never mapped to itself.
    """
    pending = materialize(entities)
    reserved = pending.filter((col("kind") != "name") | (col("role") == SURNAME))
    unavailable = reserved.select("kind", col("value").alias("wish"))
    assigned = None
    for attempt in count():
        candidates = _with_candidates(pending, key, attempt).withColumn(
            "wish", lower("surrogate")
        )
        candidates = materialize(candidates)
        # Unavailable surrogates get an empty value, which sorts first and so wins every collision.
        claims = candidates.select("kind", "wish", "value").union(
            unavailable.withColumn("value", lit(""))
        )
        winners = claims.groupBy("kind", "wish").agg(F.min("value").alias("winner"))
        is_accepted = (col("value") == col("winner")) & (col("value") != col("wish"))
        resolved = materialize(
            candidates.join(winners, ["kind", "wish"]).withColumn("won", is_accepted)
        )

        accepted = resolved.filter("won").select(*entities.columns, "surrogate")
        assigned = accepted if assigned is None else assigned.union(accepted)
        unavailable = unavailable.union(resolved.filter("won").select("kind", "wish"))
        pending = resolved.filter("NOT won").select(*entities.columns)
        if pending.isEmpty():
            return assigned


def _match_mention_format(surrogate: Column, mention: Column, kind: Column) -> Column:
    """Format a surrogate to match the case, separators and country code of the mention."""

    def match_case(new_char: Column, old_char: Column) -> Column:
        return when(old_char != lower(old_char), upper(new_char)).otherwise(new_char)

    recased = array_join(
        zip_with(_split_chars(surrogate), _split_chars(mention), match_case), ""
    )
    separators = split(regexp_replace(mention, COUNTRY_CODE_PATTERN, ""), r"\p{Alnum}")
    formatted = _interleave(separators, _split_chars(surrogate))
    return (
        when(kind == "ip_address", surrogate)
        .when(kind.isin("email", "ipv6_address"), recased)
        .when(
            kind != "name",
            concat(regexp_extract(mention, COUNTRY_CODE_PATTERN, 0), formatted),
        )
        .when(mention == upper(mention), upper(surrogate))
        .otherwise(surrogate)
    )


def _interleave(left: Column, right: Column) -> Column:
    parts = zip_with(left, right, lambda x, y: concat_ws("", x, y))
    return array_join(parts, "")


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return `row`, `start`, `end`, the raw `mention`, `kind` and `value` for each mention."""
    matches = arrays_zip(
        regexp_extract_all("text", col("pattern"), 0).alias("mention"),
        transform(split("text", col("pattern")), lambda gap: length(gap)).alias("gap"),
    )
    exploded = texts.select("row", posexplode_outer(matches)).select(
        "row", "pos", "col.*"
    )
    mention = col("mention")
    end = F.sum(col("gap") + length(mention)).over(
        Window.partitionBy("row").orderBy("pos")
    )
    annotated = exploded.withColumns(
        {"end": end, "kind": personal_data.classify_mention(mention)}
    )
    start = (col("end") - length(mention)).alias("start")
    value = personal_data.normalise_mention(mention, col("kind")).alias("value")
    return annotated.filter(mention.isNotNull()).select(
        "row", start, "end", mention, "kind", value
    )


def _build_replacements(texts: DataFrame, key: str) -> DataFrame:
    """Return the `replacements` for each `row`, sorted by start offset."""
    mentions = materialize(_extract_mentions(texts))
    names = texts.select(inline("names")).select(lit("name"), lower("word"), "role")
    occurrences = mentions.select("kind", "value", lit(SURNAME).alias("role")).union(
        names
    )
    # Both genders sort before `SURNAME`, so a word seen as a given name is always treated as one.
    role = F.min("role").alias("role")
    entities = occurrences.groupBy("kind", "value").agg(role, F.count("*").alias("n"))
    surrogates = assign_surrogates(entities, key)

    matched = lookup_join(
        mentions, surrogates, ["kind", "value"], "n", "row", surrogates.count()
    )
    formatted = _match_mention_format(
        col("surrogate"), col("mention"), col("kind")
    ).alias("surrogate")
    replacements = sort_array(collect_list(struct("start", "end", "kind", formatted)))
    return matched.groupBy("row").agg(replacements.alias("replacements"))


def _rewrite_documents(
    docs: DataFrame, key: str, text: str, replacements_col: str
) -> DataFrame:
    if not key:
        raise InputError("Surrogates need a key")
    row_col = unique_column_name(docs, "row")
    names_col = unique_column_name(docs, "names")
    has_pii = personal_data.has_personal_data(col(text))
    pii_docs = materialize_as_parquet(
        docs.filter(has_pii).withColumns(
            {
                row_col: monotonically_increasing_id(),
                names_col: personal_data.extract_name_words(col(text)),
            }
        )
    )
    pattern = personal_data.build_mention_pattern(col(names_col).word)
    texts = pii_docs.select(row_col, text, names_col, pattern).toDF(
        "row", "text", "names", "pattern"
    )
    joined = pii_docs.join(
        _build_replacements(texts, key).toDF(row_col, replacements_col), row_col, "left"
    )
    joined = joined.withColumn(replacements_col, coalesce(replacements_col, array()))
    rewritten = _interleave(split(text, pattern), col(replacements_col).surrogate)
    clean_docs = docs.filter(~has_pii).withColumn(replacements_col, array())
    return joined.withColumn(text, rewritten).drop(row_col, names_col).union(clean_docs)


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal data in `text` with surrogates and add a `replacements` column.

    Covers names, email and IP addresses, IBANs, and phone, card and national ID numbers. Each
    replacement records its `start` and `end` in the input text (in code points), its `kind` and the
    `surrogate`, but not the original value. The output is deterministic for a given `key` and
    corpus. Keep the key secret: anyone who has it can test guesses of the original values.

    Only texts containing personal data are shuffled, and a copy of them is stored in the checkpoint
    directory while the job runs. Other texts, including null and empty ones, pass through unchanged
    with an empty list. No ID column is required. Duplicate rows get identical results, and empty
    input yields empty output. An existing `replacements` column is overwritten; all other columns
    are preserved.
    """
    return _rewrite_documents(docs.drop("replacements"), key, text, "replacements")


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Rewrite `text` like `replace_personal_data`, without adding or changing any other column."""
    replacements_col = unique_column_name(docs, "replacements")
    return _rewrite_documents(docs, key, text, replacements_col).drop(replacements_col)

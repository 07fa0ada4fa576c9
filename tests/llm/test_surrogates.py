"""Test PII replacement with surrogates. All names, addresses and numbers are synthetic."""

import ipaddress
import re

import pytest
from pyspark.sql.functions import lit

from foldsafe.llm import jobs, surrogates
from foldsafe.llm.personal_data import FEMALE, GIVEN_NAMES, MALE, SURNAME
from foldsafe.llm.surrogates import (
    assign_surrogates,
    pseudonymise,
    replace_personal_data,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    read_sample_texts,
)

TEXTS = {
    "people": "Maria Quell met John Quell. Later Ms. Quell called; MARIA and John's dog left.",
    "elsewhere": "Signed, Dr. Maria Ostrander-Pike and Herr Tassilo Vogt.",
    "scripts": "Ольга Кузнецова, Иван Кузнецов και Νίκος Καραλής.",
    "phones": "😀 +1 (212) 555-0100, or 212.555.0100, not 212-555-0101 or +44 20 7946 0958.",
    "mail": "Write to Jo.Doe7@Mail.example.org, jo.doe7@mail.example.org or ян@mail.example.org.",
    "numbers": "Card 4111 1111 1111 1111 is 4111111111111111; id 078-05-1120 from 192.0.2.17.",
    "accounts": "DE00 1234 5678 0000 1111 22 EUR, DE00123456780000111122, GB00TEST12345678901234.",
    "hosts": "2001:db8::8a2e:7334, 2001:DB8::8A2E:7334 and [2001:db8:0:1:2:3:4:ffff]:443.",
}
NON_PII_TEXTS = [
    "Version 1.2.3.4.5 of 2024-01-15 costs 1,299.00 in New York; see 999.1.1.1 or @home.",
    "Pi is 3.1415926535897932, the hash 1234567890123456abcdef, and Maria Maria sings.",
    "At 2024:10:15 flight LH40 LEFT FROM GATE 12, see std::cafe and 2024::1.",
]


@pytest.fixture(scope="module")
def rewritten(spark):
    docs_df = make_documents_df(
        spark, [*TEXTS.values(), TEXTS["people"], *NON_PII_TEXTS, *EDGE_CASE_TEXTS]
    )
    conflicting_columns = {
        name: lit(None).cast("int") for name in ("row", "names", "replacements", "kind")
    }
    return collect_sorted(
        replace_personal_data(docs_df.withColumns(conflicting_columns), "a key")
    )


@pytest.fixture(scope="module")
def new(rewritten):
    return {
        name: [r.surrogate for r in row.replacements]
        for name, row in zip(TEXTS, rewritten)
    }


def shape(text):
    return re.sub(r"\d", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


def test_only_reported_spans_are_replaced(rewritten):
    for text, row in zip(TEXTS.values(), rewritten):
        for replacement in reversed(row.replacements):
            assert (
                text[replacement.start : replacement.end].lower()
                != replacement.surrogate.lower()
            )
            text = (
                text[: replacement.start]
                + replacement.surrogate
                + text[replacement.end :]
            )
        assert row.text == text
    duplicate_row, *non_pii_rows = rewritten[len(TEXTS) :]
    assert duplicate_row.text == rewritten[0].text and duplicate_row.names is None
    assert [row.text for row in non_pii_rows] == NON_PII_TEXTS + EDGE_CASE_TEXTS
    assert all(row.replacements == [] for row in non_pii_rows)


def test_names_preserve_gender_and_coreference(new):
    maria, quell, john = new["people"][:3]

    assert new["people"] == [maria, quell, john, quell, quell, maria.upper(), john]
    assert maria in GIVEN_NAMES["Latin", FEMALE] and john in GIVEN_NAMES["Latin", MALE]
    assert (
        new["elsewhere"][0] == maria
        and new["elsewhere"][2] in GIVEN_NAMES["Latin", MALE]
    )
    assert len({quell, john, *new["elsewhere"]}) == 6


def test_names_preserve_script(new):
    olga, female_surname, ivan, male_surname, nikos, greek_surname = new["scripts"]

    assert olga in GIVEN_NAMES["Cyrillic", FEMALE] and female_surname.endswith(
        ("ина", "ова", "ская")
    )
    assert ivan in GIVEN_NAMES["Cyrillic", MALE] and male_surname.endswith(
        ("ин", "ов", "ский")
    )
    assert nikos in GIVEN_NAMES["Greek", MALE] and greek_surname.endswith("ς")


def test_numbers_preserve_format_and_map_consistently(rewritten, new):
    full_phone, dotted_phone, other_phone, uk_phone = (
        re.sub(r"\D", "", phone) for phone in new["phones"]
    )
    spaced_card, card, national_id, ip_address = new["numbers"]

    assert shape(rewritten[3].text) == shape(TEXTS["phones"])
    assert (
        full_phone == "1" + dotted_phone
        and dotted_phone != other_phone
        and uk_phone.startswith("44")
    )
    assert spaced_card.replace(" ", "") == card and shape(national_id) == "999-99-9999"
    luhn_digits = [
        sum(divmod(int(digit) * (2 - i % 2), 10)) for i, digit in enumerate(card)
    ]
    assert card[0] == "4" and sum(luhn_digits) % 10 == 0
    assert [0 <= int(octet) <= 255 for octet in ip_address.split(".")] == [True] * 4


def test_emails_preserve_case_script_and_shared_domain(new):
    mixed_case, lowercase, cyrillic = new["mail"]

    assert (
        shape(mixed_case) == shape("Jo.Doe7@Mail.example.org")
        and mixed_case.lower() == lowercase
    )
    assert re.fullmatch(
        "[а-я]{2}@" + lowercase.split("@")[1], cyrillic
    ) and lowercase.endswith(".org")


def test_ibans_preserve_country_and_format_with_valid_checksums(rewritten, new):
    spaced_iban, compact_iban, uk_iban = new["accounts"]

    assert (
        shape(rewritten[6].text) == shape(TEXTS["accounts"])
        and " EUR, " in rewritten[6].text
    )
    assert spaced_iban.replace(" ", "") == compact_iban and (
        compact_iban[:2],
        uk_iban[:2],
    ) == ("DE", "GB")
    for iban in (compact_iban, uk_iban):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )


def test_ipv6_addresses_stay_valid_and_map_consistently(new):
    lowercase, uppercase, uncompressed = map(ipaddress.IPv6Address, new["hosts"])

    assert lowercase == uppercase != uncompressed


def test_surrogates_do_not_collide_with_corpus_surnames(spark):
    def get_surrogates(*surnames):
        rows = [("name", surname, SURNAME) for surname in surnames]
        entities_df = spark.createDataFrame(rows, ["kind", "value", "role"])
        return dict(
            assign_surrogates(entities_df, "a key")["value", "surrogate"].collect()
        )

    first_candidate = get_surrogates("quell")["quell"]

    assert (
        first_candidate not in get_surrogates("quell", first_candidate.lower()).values()
    )


def test_surrogates_avoid_collisions_in_small_value_space(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "ATTEMPTS_IN_FORMAT", 2)
    values = [str(number) for number in range(20, 70)]
    entities_df = spark.createDataFrame(
        [("phone", v, "") for v in values], ["kind", "value", "role"]
    )

    mapping = dict(
        assign_surrogates(entities_df, "a key")["value", "surrogate"].collect()
    )

    assert sorted(mapping) == values and len(
        set(mapping.values()) - set(values)
    ) == len(values)
    assert min(map(len, mapping.values())) == 2


def test_surrogates_are_deterministic_per_secret_key(spark, rewritten):
    docs_df = make_documents_df(spark, [TEXTS["numbers"]]).withColumn(
        "replacements", lit("mine")
    )

    same_key_row, other_key_row = (
        pseudonymise(docs_df, key).first() for key in ("a key", "another key")
    )

    assert (
        same_key_row == (0, rewritten[5].text, "mine")
        and other_key_row.text != same_key_row.text
    )


def test_job_replaces_all_sample_pii_without_python_udfs(spark, medium_dir):
    with pytest.warns(UserWarning, match=jobs.SURROGATE_KEY_SETTING):
        result_df = jobs.pseudonymised_documents(spark, medium_dir)

    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) 555-\d{4}|\b\d{16}\b|\b(?:\d+\.){3}\d+"
    )
    for original_text, row in zip(
        read_sample_texts(medium_dir), collect_sorted(result_df), strict=True
    ):
        identifiers = pii_pattern.findall(original_text)
        assert row.n_replaced == len(identifiers) and (
            identifiers or row.text == original_text
        )
        assert not any(identifier in row.text for identifier in identifiers)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas", plan)

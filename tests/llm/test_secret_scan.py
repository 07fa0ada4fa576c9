"""Test secret detection against reference regexes. All keys and passwords are synthetic."""

import hashlib
import random
import re

from foldsafe.llm import jobs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    read_sample_texts,
    write_texts,
)

HEX = "0123456789abcdef" * 2
SECRET_PATTERN_TEXTS = [
    f'😀é Token = "{HEX}" and API_KEY\': abcd.efgh',
    "password=short secret=token=abcdefgh toKen:token x passwd = 1234567",
    "AKIA12345678901 xAKIAAKIA12345678 " + HEX[:31],
    f"secret:AKIA123456789012 {HEX}{HEX}g paſſword=abcdefghij toKen=abcdefghij",
]


def find_expected_secret_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return ",".join(span for *_, span in sorted(spans))


def test_known_secret_formats_match_reference_regexes(spark, medium_dir, tmp_path):
    texts = SECRET_PATTERN_TEXTS + EDGE_CASE_TEXTS + read_sample_texts(medium_dir)

    actual = collect_sorted(jobs.secret_spans(spark, write_texts(tmp_path, texts)))

    assert actual[0].spans == "assign:3:44,hex:12:44,assign:50:69"
    for row, text in zip(actual, texts, strict=True):
        expected = find_expected_secret_spans(text)
        assert row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
        assert row[1:4] == tuple(map(expected.count, ("assign", "access", "hex")))
    assert not any(row.n_random for row in actual[len(SECRET_PATTERN_TEXTS) :])


def test_assignment_span_includes_key_but_min_length_applies_to_value(spark, tmp_path):
    texts = ["password = 1234567", "x password = 12345678", f"{HEX}api_key={HEX}"]

    actual = collect_sorted(jobs.secret_spans(spark, write_texts(tmp_path, texts)))

    assert [row.spans for row in actual] == [
        "",
        "assign:2:21",
        "hex:0:33,assign:32:72,hex:40:72",
    ]

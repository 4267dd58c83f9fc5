"""Test PII replacement with surrogates. All names, numbers and credentials here are fictitious."""

import re

import pytest
import regex

from ebbroute.llm.entities import (
    FEMALE,
    GIVEN_NAMES,
    MALE,
    SURNAME,
    find_identifiers,
    find_names,
    iban_remainder,
    luhn_remainder,
)
from ebbroute.llm.pii import assign_surrogates, replace_personal_data
from ebbroute.llm.queries import surrogate_texts
from ebbroute.llm.surrogates import generate_surrogate, match_formatting
from tests.comparing import as_tuples
from tests.llm.corpus import documents, generate_text, table_rows

KEY = b"made up for this test"

IDENTIFIERS = [
    ("email", "Write to <", "jo.doé+1@mail.example.com", ">."),
    ("phone", "+1 ", "(212) 555-0100", ","),
    ("phone", "call ", "212.555.0100", ""),
    ("phone", "+49 ", "30 5550100", "."),
    ("card", "", "4111 1111 1111 1111", "###"),
    ("card", "no. ", "378282246310005", ""),
    ("iban", "", "DE89 3704 0044 0532 0130 00", " is mine"),
    ("national_id", "", "078-05-1120", ""),
    ("ipv4", "at ", "192.0.2.17", "."),
    ("ipv6", "", "2001:db8::8a2e:7334", ""),
    ("secret", 'TOKEN = "', "0F3A" * 10, '"'),
    ("secret", "password: ", "Hunter2-made-up", ""),
    ("secret", "ghp_", "madeUp0123456789abcXYZ", ""),
]


@pytest.mark.parametrize(("kind", "before", "written", "after"), IDENTIFIERS)
def test_identifier_is_detected_and_replaced_preserving_format(
    kind, before, written, after
):
    (mention,) = find_identifiers(before + written + after)
    assert mention[:3] == (len(before), len(before + written), kind)
    surrogate = generate_surrogate(KEY, kind, mention.value)
    assert (
        surrogate
        == generate_surrogate(KEY, kind, mention.value)
        != generate_surrogate(b"other", kind, mention.value)
    )
    formatted = match_formatting(written, kind, surrogate)
    assert formatted != written and re.sub(r"[^\W_]", "x", formatted) == re.sub(
        r"[^\W_]", "x", written
    )
    assert kind != "card" or luhn_remainder(surrogate) == 0
    assert kind != "iban" or iban_remainder(surrogate) == 1


def test_ignores_non_pii_numbers_and_capitalised_words():
    text = (
        "On 2024-01-15 at 12:30:45, version 1.2.3.4.5 cost 1,299.00 or 3.1415926535897932 per "
        "token: something. The Apache License and Mary had 999.1.1.1 @home, order 1234567890123."
    )
    assert [*find_identifiers(text), *find_names(text)] == []


@pytest.mark.parametrize(("script", "kind"), GIVEN_NAMES)
def test_surrogate_name_preserves_gender_and_script(script, kind):
    names = GIVEN_NAMES[script, kind].lower().split()
    assert generate_surrogate(KEY, kind, names[0]) in names
    assert regex.fullmatch(
        rf"\p{{{script}}}+", generate_surrogate(KEY, kind, names[0], attempt=3)
    )
    assert generate_surrogate(KEY, SURNAME, "петрова").endswith("ова")


def test_surrogates_are_consistent_across_documents(spark, either_strategy):
    long_text = generate_text(1, 50_000)
    rows = [
        *[(1, "Maria Keller met John Keller, (212) 555-0100.")] * 2,
        (None, "😀 Mrs. Keller. KELLER has +1 212-555-0100 or 212-555-0101."),
        *[(2, None), (3, ""), (4, long_text), (5, f"{long_text} Иван Петров")],
    ]
    result_df = replace_personal_data(documents(spark, rows), KEY)
    actual = as_tuples(
        result_df.filter("text_key_0 = 'extra'")["doc_id", "text", "surrogates"]
    )
    texts, spans = ({row[0]: row[column] for row in actual} for column in (1, 2))
    assert len(actual) == 7 and (texts[2], texts[3], texts[4], spans[4]) == (
        None,
        "",
        long_text,
        [],
    )
    female_name, surname, male_name, area_code, number = re.fullmatch(
        r"(\w+) (\w+) met (\w+) \2, \((\d{3})\) (\d{3}-\d{4})\.", texts[1]
    ).groups()
    assert len({female_name, surname, male_name, "Maria", "Keller", "John"}) == 6
    assert texts[None].startswith(
        f"😀 Mrs. {surname}. {surname.upper()} has +1 {area_code}-{number} or "
    )
    assert texts[None].count(number) == 1
    assert (
        texts[None][spans[None][1]["start"] : spans[None][1]["stop"]] == surname.upper()
    )
    assert [span["kind"] for span in spans[1]] == [
        FEMALE,
        SURNAME,
        MALE,
        SURNAME,
        "phone",
    ]
    assert regex.fullmatch(
        r" (?!Иван)\p{Cyrillic}+ \p{Cyrillic}+нов", texts[5].removeprefix(long_text)
    )


def test_surrogates_are_unique_when_most_candidates_collide(spark):
    entities = [(FEMALE, name) for name in GIVEN_NAMES["LATIN", FEMALE].lower().split()]
    entities += [("ipv4", ".".join(f"{number:04}")) for number in range(1111, 1711)]
    mentions_df = spark.createDataFrame(entities * 2, "kind string, value string")
    assignments = as_tuples(
        assign_surrogates(mentions_df, KEY)["kind", "value", "surrogate"]
    )
    assert sorted(row[:2] for row in assignments) == sorted(entities)
    assert len({text for row in assignments for text in row[1:]}) == 2 * len(entities)


def test_replaces_pii_and_preserves_other_text(spark, medium_tables):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) [\d-]{8}|\d+(?:\.\d+){3}|(?=\w*\d)[\da-f]{16,}",
        re.I,
    )
    texts = dict(as_tuples(surrogate_texts(spark, medium_tables)["doc_id", "text"]))
    rows = table_rows(medium_tables, "documents", "doc_id", "text")
    assert len(texts) == len(rows) and any(
        texts[doc_id] != text for doc_id, text in rows
    )
    for doc_id, text in rows:
        assert pii_pattern.sub("", texts[doc_id]) == pii_pattern.sub("", text)
        assert not any(value in texts[doc_id] for value in pii_pattern.findall(text))


def test_empty_input_returns_no_rows(spark):
    assert replace_personal_data(documents(spark, []), KEY).isEmpty()

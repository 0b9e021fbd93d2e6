import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

import pytest
from pyspark.sql.functions import col, expr, lit

from tallygrid.llm.pii import feistel_permute, pseudonymise, pseudonymise_text
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)

# The key and all numbers and addresses in this file are synthetic test data.
SECRET_KEY = "test key"
PII_SAMPLES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89370400440532013000": "iban",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "BE68 5390 0754 7034": "iban",
    "(212) 555 0142": "phone",
    "+1 (212) 555-0142": "phone",
    "212-555-0142": "phone",
    "+1 (112) 555-0142": "phone",
    "+44 20 7946 0958": "phone",
    "+4930901820": "phone",
    "123-45-6789": "ssn",
    "899-99-9999": "ssn",
    "203.0.113.47": "ipv4",
    "2020-02-29": "date",
    "29.02.2020": "date",
    "02/29/2020": "date",
    "February 29, 2020": "date",
    "1 May 1900": "date",
    "Jo.Doé+42@mail.example.com": "email",
}
NON_PII_SAMPLES = (
    "4111111111111112 0.4111111111111111 x4111111111111111 666-12-3456 123-00-4567 256.1.1.1 1.2.3.4.5 01.2.3.4 "
    "2021-02-29 1899-12-31 31/31/2020 version 2.0. 1234567 @handle a@b 3.14159 DE88370400440532013000 "
    "XX89370400440532013000 in 2019 2020 2021 2022 2023"
)


def changed(spark, texts, key=SECRET_KEY, **options):
    return [
        row["text"]
        for row in collect_sorted(pseudonymise(documents(spark, texts), key, **options))
    ]


def extract_digits(text):
    return re.sub(r"\D", "", text)


def get_format_mask(text):
    return re.sub("[A-Z]", "A", re.sub(r"\d", "0", text))


def passes_mod_97(iban):
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def passes_luhn(number):
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


@pytest.fixture(scope="module")
def pseudonyms(spark):
    return dict(zip(PII_SAMPLES, changed(spark, list(PII_SAMPLES))))


def test_pseudonyms_are_valid_format_preserving_and_reversible(spark, pseudonyms):
    assert all(value != pseudonym for value, pseudonym in pseudonyms.items())
    restored = collect_sorted(
        pseudonymise(
            documents(spark, list(pseudonyms.values())), SECRET_KEY, restore=True
        )
    )
    assert [(row["text"], row["kinds"]) for row in restored] == [
        (value, [kind]) for value, kind in PII_SAMPLES.items()
    ]
    for value, pseudonym in pseudonyms.items():
        if not re.search("[a-z]", value):
            assert get_format_mask(value) == get_format_mask(pseudonym)
        if PII_SAMPLES[value] == "iban":
            assert pseudonym[:2] == value[:2] and passes_mod_97(
                pseudonym.replace(" ", "")
            )
        if PII_SAMPLES[value] == "card":
            assert pseudonym[0] == value[0] and passes_luhn(extract_digits(pseudonym))
    assert IPv4Address(pseudonyms["203.0.113.47"])
    assert re.fullmatch(
        r"[A-Z][a-z]\.[A-Z][a-z]é\+\d\d@mail\.example\.com",
        pseudonyms["Jo.Doé+42@mail.example.com"],
    )


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert pseudonyms["4111111111111111"] == extract_digits(
        pseudonyms["4111 1111 1111 1111"]
    )
    assert extract_digits(pseudonyms["+1 (212) 555-0142"]) == "1" + extract_digits(
        pseudonyms["212-555-0142"]
    )
    assert pseudonyms["DE89370400440532013000"] == pseudonyms[
        "DE89 3704 0044 0532 0130 00"
    ].replace(" ", "")
    date_formats = {
        "2020-02-29": "%Y-%m-%d",
        "29.02.2020": "%d.%m.%Y",
        "February 29, 2020": "%B %d, %Y",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonyms[value], fmt)
                for value, fmt in date_formats.items()
            }
        )
        == 1
    )


def test_adjacent_values_are_replaced_in_place(spark, pseudonyms):
    pairs = [
        (left, right)
        for left in PII_SAMPLES
        for right in PII_SAMPLES
        if not left.startswith("+4")
    ]
    texts = changed(spark, [f"See {left} {right}." for left, right in pairs])
    assert texts == [
        f"See {pseudonyms[left]} {pseudonyms[right]}." for left, right in pairs
    ]


def test_detects_card_number_adjacent_to_year(spark, pseudonyms):
    def make_sentences(card):
        return [
            f"until 2031 {card}.",
            f"{card} 2031",
            f"2031 {card} 123",
            f"2031 {card.replace(' ', '-')}",
        ]

    assert changed(spark, make_sentences("4111 1111 1111 1111")) == make_sentences(
        pseudonyms["4111 1111 1111 1111"]
    )


def test_pseudonyms_depend_on_key_and_empty_key_is_rejected(spark, pseudonyms):
    assert not set(changed(spark, list(PII_SAMPLES), key="other key")) & set(
        pseudonyms.values()
    )
    with pytest.raises(ValueError, match="key"):
        changed(spark, [], key="")


def test_feistel_network_is_a_permutation(spark):
    digits = expr("array((id % 7, 7), (id div 7 % 10, 10), (id div 70, 3))")
    symbols = digits.cast("array<struct<value:int,radix:int>>")
    permuted = [
        tuple(row[0])
        for row in spark.range(210)
        .select(feistel_permute(symbols, SECRET_KEY, lit("tweak")))
        .collect()
    ]
    assert sorted(permuted) == [
        (a, b, c) for a in range(7) for b in range(10) for c in range(3)
    ]


def test_dates_map_to_distinct_valid_dates(spark):
    dates = [
        str(date(1900, 1, 1) + timedelta(offset))
        for offset in (*range(0, 73_049, 97), 73_048)
    ]
    mapped_dates = {date.fromisoformat(text) for text in changed(spark, dates)}
    assert len(mapped_dates) == len(dates) and all(
        1900 <= day.year <= 2099 for day in mapped_dates
    )


def test_handles_non_pii_edge_case_and_long_texts(spark, pseudonyms):
    non_pii_texts = [
        *EDGE_CASE_TEXTS,
        NON_PII_SAMPLES,
        "7" * 200_000,
        "a." * 100_000 + "@",
        "1 " * 100_000,
    ]
    long_text = generate_text(1, 100_000)
    texts = changed(spark, [*non_pii_texts, f"{long_text} 203.0.113.47"])
    assert texts == [*non_pii_texts, f"{long_text} {pseudonyms['203.0.113.47']}"]


def test_handles_duplicate_and_null_ids_extra_columns_and_empty_input(
    spark, pseudonyms
):
    docs = with_conflicting_columns(
        documents(spark, ["123-45-6789"] * 3, ids=[1, 1, None])
    )
    result = pseudonymise(docs, SECRET_KEY)
    assert [(row["text"], row["n_replaced"]) for row in collect_sorted(result)] == [
        (pseudonyms["123-45-6789"], 1)
    ] * 3
    assert (
        docs.select(pseudonymise_text(col("text"), SECRET_KEY)).first()[0]
        == pseudonyms["123-45-6789"]
    )
    assert not uses_python_udf(result)
    assert changed(spark, []) == []

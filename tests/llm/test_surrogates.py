import ipaddress
import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from fleetgauge.llm.personal_data import (
    GIVEN_NAMES,
    PREFILTER_PATTERN,
    find_mentions,
    iban_remainder,
    luhn_remainder,
)
from fleetgauge.llm.surrogates import replace_personal_data
from tests.comparison import collect_sorted_tuples
from tests.llm.corpus import documents, generate_text

# The key and all names, addresses and numbers in this file are synthetic test data.
KEY = b"key for the test"


def scrub(spark, *texts: str, key: bytes = KEY) -> list[str]:
    scrubbed_df = replace_personal_data(documents(spark, enumerate(texts)), key)
    return [text for _, text in collect_sorted_tuples(scrubbed_df, "doc_id", "text")]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 an.né+x@mail.example.org.", [("email", "an.né+x@mail.example")]),
        (
            "+1 (017) 555-7713 4111111111111112",
            [("phone", "(017) 555-7713"), ("card", "4111111111111112")],
        ),
        (
            "call +49 30 1234567, or 10.0.255.7.",
            [("phone", "30 1234567"), ("ip", "10.0.255.7")],
        ),
        (
            "078-05-1120 GB82 WEST 1234 5698 7654 32",
            [("ssn", "078-05-1120"), ("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("Dr. O'Neil left. O'Neil is back.", [("family_name", "O'Neil")] * 2),
        (
            "version 1.2.3.4.5, 10.0.256.7, 1700000000001, 2025-04-03, Apache License, cafe4111111111111111",
            [],
        ),
    ],
)
def test_detects_pii_mentions(text, expected):
    assert [
        (mention.kind, text[mention.start : mention.end])
        for mention in find_mentions(text)
    ] == expected


def test_prefilter_matches_every_text_containing_pii(spark):
    rng = random.Random(0)
    fragments = [
        *"1 .-+()@a",
        "12",
        "345",
        "6789",
        "Dr",
        "Anna ",
        "Ольга ",
        "Lee",
        ".org",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(3, 12))) for _ in range(60_000)
    ] + ["GB82WEST12345698765432"]
    pii_df = documents(spark, enumerate(filter(find_mentions, texts)))
    assert (
        pii_df.count() > 1_000
        and pii_df.filter(~F.col("text").rlike(PREFILTER_PATTERN)).isEmpty()
    )


def test_surrogates_preserve_format_and_pass_validation(spark):
    originals = ["Ivy.7@mail.example.org", "+1 (017) 555-7713", "192.168.7.21"]
    originals += ["4111-1111-1111-1111", "DE89370400440532013000"]
    surrogates = email, phone, ip, card, iban = scrub(spark, *originals)
    assert not set(surrogates) & set(originals)
    assert re.fullmatch(r"[A-Z][a-z]{2}\.\d@[a-z]{4}\.[a-z]{7}\.org", email)
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", phone)
    assert re.fullmatch(r"\d{3}\.\d{3}\.\d\.\d\d", str(ipaddress.ip_address(ip)))
    assert (
        re.fullmatch(r"4\d{3}(-\d{4}){3}", card)
        and luhn_remainder(card.replace("-", "")) == 0
    )
    assert re.fullmatch(r"DE\d{20}", iban) and iban_remainder(iban) == 1
    assert scrub(spark, *originals) == surrogates
    assert not set(scrub(spark, *originals, key=b"another key")) & set(surrogates)


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Maria Lindqvist met Mr Zoltan Lindqvist . Maria left",
        "Ms Lindqvist",
        "Ольга Петрова",
    ]
    main_text, other_text, russian_text = scrub(spark, *texts)
    (
        female_name,
        surname,
        _,
        _,
        male_name,
        repeated_surname,
        _,
        repeated_female_name,
        _,
    ) = main_text.split()
    assert (
        female_name == repeated_female_name != "Maria"
        and surname == repeated_surname == other_text.split()[1] != "Lindqvist"
    )
    assert (
        female_name in GIVEN_NAMES["latin", "female"]
        and male_name in GIVEN_NAMES["latin", "male"]
    )
    assert russian_text.split()[0] in GIVEN_NAMES["cyrillic", "female"]
    assert re.fullmatch("[А-Я][а-я]+ова", russian_text.split()[1])


def test_phone_number_formats_map_to_same_surrogate_across_long_documents(
    spark, as_if_large
):
    padding = generate_text(1, 30_000)
    first, second = scrub(spark, f"{padding} (017) 555-7713", "017.555.7713")
    assert (
        first == f"{padding} ({second[:3]}) {second[4:7]}-{second[8:]}"
        and second != "017.555.7713"
    )


def test_surrogates_do_not_collide_in_dense_value_space(spark):
    # The inputs cover a third of all IP addresses in this format and every listed name for this gender and script.
    addresses = [".".join(octets) for octets in product("123", *["123456789"] * 3)]
    names = GIVEN_NAMES["greek", "male"]
    surrogate_addresses, surrogate_name_parts = (
        text.split()
        for text in scrub(spark, " ".join(addresses), " Παππάς ".join([*names, ""]))
    )
    assert len(set(surrogate_addresses) - set(addresses)) == len(addresses)
    assert len(set(surrogate_name_parts[::2]) - set(names)) == len(names)


def test_rows_without_pii_are_unchanged(spark, odd_docs, no_docs):
    scrubbed_df = replace_personal_data(odd_docs, KEY)
    assert scrubbed_df.columns == [*odd_docs.columns, "replaced"]
    assert Counter(
        collect_sorted_tuples(scrubbed_df.filter("size(replaced) = 0").drop("replaced"))
    ) == Counter(collect_sorted_tuples(odd_docs))
    assert replace_personal_data(no_docs, KEY).count() == 0


def test_scrubs_duplicate_rows_and_rows_with_null_ids(spark):
    docs = documents(
        spark,
        [(None, "a 10.1.1.1"), (None, "bb 10.1.1.1"), (1, "10.1.1.1"), (1, "10.1.1.1")],
    )
    texts = [
        text
        for _, text in collect_sorted_tuples(
            replace_personal_data(docs, KEY), "doc_id", "text"
        )
    ]
    assert (
        texts == [f"a {texts[2]}", f"bb {texts[2]}", texts[2], texts[2]]
        and texts[2] != "10.1.1.1"
    )

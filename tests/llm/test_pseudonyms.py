"""Round-trip tests for pseudonymization. All keys, addresses and numbers are synthetic."""

import hashlib
import hmac
import random
import re
from datetime import date, datetime, timedelta
from ipaddress import ip_address
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    assert_no_python_or_cross_join,
    add_extra_columns,
)
from tests.support import sort_rows, collect_sorted
from wildclime.llm.feistel import ROUNDS, FeistelCipher
from wildclime.llm.pseudonyms import pseudonymize
from wildclime.scratch import materialize

KEY = "a made-up key"
VALID_PII = {
    "email": [
        "jo.doe+1@mail.example.com",
        "JO.DOE+1@mail.example.com",
        "zoé_ß@example.org",
    ],
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": [
        "DE89370400440532013000",
        "DE89 3704 0044 0532 0130 00",
        "GB82WEST12345698765432",
    ],
    "phone": ["+1 (017) 555-0123", "017.555.0123", "+10175550123", "+44 20 7946 0958"],
    "social_security": ["078-05-1120", "899-99-9999", "667-01-0001"],
    "ip_address": ["192.0.2.44", "255.100.99.9"],
    "date": [
        "2024-02-29",
        "29.02.2024",
        "02/29/2024",
        "29 February 2024",
        "February 29, 2024",
    ],
}
INVALID_PII = [
    *(
        "4111111111111112",
        "0000000000000000",
        "41111111111111111111111",
        "x4111111111111111",
    ),
    *("DE88370400440532013000", "666-05-1120", "078-00-1120", "1.4111111111111111"),
    *(
        "256.1.2.3",
        "1.2.3.4.5",
        "01.2.3.4",
        "Version 2.0.",
        "2023-02-29",
        "13/13/2020",
        "a@b",
    ),
    *("1900-02-29", "0/1/2000", "package@1.20"),
]
SAMPLES = [value for values in VALID_PII.values() for value in values]


@pytest.fixture(scope="module")
def results(frame):
    texts = SAMPLES + INVALID_PII
    rows = pseudonymize(frame(DOCS_SCHEMA, enumerate(texts)), KEY).collect()
    return {texts[row.doc_id]: row for row in rows}


@pytest.fixture(scope="module")
def new(results):
    return {
        kind: [results[value].text for value in values]
        for kind, values in VALID_PII.items()
    }


def digits(text):
    return re.sub(r"\D", "", text)


def test_valid_pii_is_replaced_preserving_format(results):
    def char_classes(text):
        return [(c.isdigit(), c.isupper()) if c.isalnum() else c for c in text]

    for kind, values in VALID_PII.items():
        for value in values:
            row = results[value]
            assert row.text != value and list(map(tuple, row.replacements)) == [
                (kind, row.text)
            ]
            assert "February" in value or char_classes(row.text) == char_classes(value)


def test_invalid_pii_is_unchanged(results):
    assert [tuple(results[text])[1:] for text in INVALID_PII] == [
        (text, []) for text in INVALID_PII
    ]


def test_pseudonyms_are_valid_for_their_pii_type(new):
    for card in map(digits, new["card"]):
        assert (
            sum(sum(divmod(int(d) << i % 2, 10)) for i, d in enumerate(card[::-1])) % 10
            == 0
        )
    for iban in (text.replace(" ", "") for text in new["iban"]):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert all(map(ip_address, new["ip_address"]))
    assert new["phone"][3].startswith("+44 ") and new["email"][0].endswith(
        "@mail.example.com"
    )


def test_pseudonyms_are_consistent_across_formats(new):
    assert new["email"][0] == new["email"][1].lower()
    assert new["card"][0] == digits(new["card"][1])
    assert new["iban"][0] == new["iban"][1].replace(" ", "")
    assert len({digits(phone)[-10:] for phone in new["phone"][:3]}) == 1
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d %B %Y", "%B %d, %Y"]
    assert len(set(map(datetime.strptime, new["date"], date_formats))) == 1


def test_different_key_produces_different_pseudonyms(docs, new):
    assert (
        pseudonymize(docs([(1, VALID_PII["card"][0])]), "another").first().text
        != new["card"][0]
    )


def test_edge_case_rows_and_adjacent_values_round_trip(docs):
    adjacent_pii = "+1 (269) 555-0196 4111111111111111 4111111111111111 192.0.2.1 2024-02-29T10:00Z."
    dates = (date(1900, 1, 1) + timedelta(offset) for offset in range(0, 73049, 397))
    rows = EDGE_CASE_ROWS + [
        (7, adjacent_pii),
        (8, LONG_TEXT + " " + "; ".join(SAMPLES + INVALID_PII)),
    ]
    rows += [(9, " ".join(map(str, dates))), (10, "a." * 50_000 + "@" + "1-" * 50_000)]
    masked_df = pseudonymize(add_extra_columns(docs(rows), "replacements"), KEY)
    assert_no_python_or_cross_join(masked_df)
    masked_df = materialize(masked_df)
    counts = collect_sorted(
        masked_df.where("size(replacements) > 0"), "doc_id", F.size("replacements")
    )
    assert counts == [(7, 5), (8, len(SAMPLES)), (9, 185)]
    assert collect_sorted(
        pseudonymize(masked_df, KEY, restore=True), "doc_id", "text"
    ) == sort_rows(rows)
    assert_extra_columns_preserved(masked_df)


def test_replacement_and_restore_are_independent_of_surrounding_text(docs):
    values = [
        *SAMPLES,
        "ES9121000418450200051332",
        "BE68 5390 0754 7034",
        "+49 30 12345678",
    ]
    values += [
        "+44 (0)20 7946 0958",
        "3/4/1985",
        "4 Mar 1985",
        "May 4, 1985",
        "4.03.1985",
    ]
    values += ["иван.петров@example.com", "张伟@example.cn", "łucja.ω@example.pl"]
    values += ["5555 5555 5555 4444"]
    prefixes = [
        "",
        "in 2024 ",
        "7 ",
        "(",
        "x: 1234 1234 ",
        "born ",
        "31 February 2023\n",
        "DE00, ",
    ]
    suffixes = [
        "",
        " was used",
        " EUR 50",
        " BIC GKCCBEBB",
        " 24 hours",
        " 2024",
        ").",
        " 0000 0000",
    ]
    cases = [
        (prefix, value, suffix)
        for value in values
        for prefix, suffix in product(prefixes, suffixes)
    ]
    texts = list(enumerate(map("".join, cases)))
    masked_df = materialize(pseudonymize(docs(texts), KEY))
    pseudonyms = {}
    for (prefix, value, suffix), row in zip(
        cases, masked_df.orderBy("doc_id").collect()
    ):
        pseudonym = pseudonyms.setdefault(value, row.text)
        assert pseudonym != value and row.text == prefix + pseudonym + suffix
        assert [replacement.value for replacement in row.replacements] == [pseudonym]
    assert re.fullmatch(
        r"[а-я]{4}\.[а-я]{6}@example.com", pseudonyms["иван.петров@example.com"]
    )
    assert (
        pseudonyms["+44 (0)20 7946 0958"].replace("(0)", "")
        == pseudonyms["+44 20 7946 0958"]
    )
    assert (
        collect_sorted(pseudonymize(masked_df, KEY, restore=True), "doc_id", "text")
        == texts
    )


def test_card_detection_in_digit_groups_matches_linear_scan(docs):
    rng = random.Random(2)
    groups = [str(rng.randrange(2000, 7000)) for _ in range(3000)]
    starts, pos = [], 0
    while pos + 4 <= len(groups):
        card = "".join(groups[pos : pos + 4])
        luhn_sum = sum(
            sum(divmod(int(d) << n % 2, 10)) for n, d in enumerate(card[::-1])
        )
        is_card = luhn_sum % 10 == 0 and re.match("2[2-7]|[3-6]", card)
        starts += [pos] if is_card else []
        pos += 4 if is_card else 1
    row = pseudonymize(docs([(1, " ".join(groups))]), KEY).first()
    masked_groups = row.text.split()
    assert [r.value for r in row.replacements] == [
        " ".join(masked_groups[i : i + 4]) for i in starts
    ]
    changed = {i for i, group in enumerate(groups) if group != masked_groups[i]}
    assert len(starts) > 100 and changed <= {i + n for i in starts for n in (1, 2, 3)}
    assert (
        pseudonymize(docs([(1, row.text)]), KEY, restore=True).first().text.split()
        == groups
    )


def test_long_email_local_parts_are_fully_permuted_and_unchanged_ones_not_reported(
    docs,
):
    texts = [(n, f"john.smith.{'x' * n}@example.com") for n in (54, 60, 3000)]
    texts.append((0, "+@example.com"))
    masked_df = materialize(pseudonymize(docs(texts), KEY))
    for row in masked_df.collect():
        assert len(row.replacements) == bool(row.doc_id)
        assert not re.search("john|smith|xxxxx", row.text)
    assert collect_sorted(
        pseudonymize(masked_df, KEY, restore=True), "doc_id", "text"
    ) == sorted(texts)


def test_dates_are_permuted_within_their_format_class(docs):
    all_dates = (date(1900, 1, 1) + timedelta(offset) for offset in range(73049))
    dates = [str(day) for day in all_dates if day.month == 5 and day.day < 10]
    assert (
        sorted(pseudonymize(docs([(1, " ".join(dates))]), KEY).first().text.split())
        == dates
    )


def test_empty_input_returns_no_rows_and_empty_key_raises(docs):
    assert pseudonymize(docs([]), KEY).collect() == []
    with pytest.raises(ValueError, match="key"):
        pseudonymize(docs([]), "")


def test_feistel_cipher_is_a_permutation_and_matches_reference(frame):
    radices = [3, 10, 7]

    def reference_permute(symbols):
        for round_index in range(ROUNDS):
            fixed_half = symbols[1 - round_index % 2 :: 2]
            message = ",".join(
                map(str, ["tweak", round_index, *radices, *fixed_half])
            ).encode()
            digest = hmac.digest(
                hashlib.sha512(KEY.encode()).digest(), message, "sha512"
            )
            for i in range(round_index % 2, len(symbols), 2):
                shift = int.from_bytes(digest[i - i % 2 :][:2])
                symbols[i] = (symbols[i] + shift) % radices[i]
        return symbols

    domain = list(product(*map(range, radices)))
    permuted = FeistelCipher(KEY.encode(), "tweak").permute(
        F.array("a", "b", "c"), F.lit(radices)
    )
    actual = collect_sorted(
        frame("a int, b int, c int", domain), "a", "b", "c", permuted
    )
    assert [row[3] for row in actual] == [
        reference_permute(list(symbols)) for symbols in domain
    ]
    assert sorted(tuple(row[3]) for row in actual) == domain

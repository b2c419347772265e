"""Pseudonymization is format-preserving, deterministic and reversible. All personal data here is synthetic."""

import ipaddress
import re
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, col, expr, lit

from tests.llm.support import create_documents_df
from tests.support import get_physical_plan, rows
from tillstream.llm.feistel import Feistel
from tillstream.llm.pii_formats import Ipv4
from tillstream.llm.pseudonyms import pseudonymize, depseudonymize

PII_KIND_BY_VALUE = {
    "jo.Smith-81@mail.example.com": "email",
    "renée@example.org": "email",
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "078-05-1120": "ssn",
    "192.0.2.17": "ip",
    "+1 (706) 555-0138": "phone",
    "706-555-0138": "phone",
    "+44 20 7946 0958": "phone",
    "2024-02-29": "date",
    "02/29/2024": "date",
    "29.02.2024": "date",
}
NON_PII_TEXT = "4111111111111112 DE88370400440532013000 666-05-1120 192.0.2.256 1.2.3.4.5 2023-02-29 v4.0 a@b 12345"
EDGE_CASE_TEXTS = [
    None,
    "",
    NON_PII_TEXT,
    "😀电话706-555-0138，at 2024-02-29T10:00.",
    "filler " * 100_000 + "192.0.2.17",
]
TEXTS = [*(f"see {value}, ok" for value in PII_KIND_BY_VALUE), *EDGE_CASE_TEXTS]


@pytest.fixture(scope="module")
def outcome(spark):
    docs_df = create_documents_df(
        spark, [*enumerate(TEXTS), (None, TEXTS[0]), (None, TEXTS[0])]
    )
    result_df = pseudonymize(docs_df, "first key")
    assert result_df.columns == [*docs_df.columns, "pii_kinds"]
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result_df))
    return rows(result_df, "doc_id", "text", "pii_kinds")


@pytest.fixture(scope="module")
def pseudonym(outcome):
    return {
        value: text.removeprefix("see ").removesuffix(", ok")
        for value, (_, text, _) in zip(PII_KIND_BY_VALUE, outcome[2:])
    }


def test_replaces_every_value_and_preserves_format(outcome, pseudonym):
    def get_char_classes(value):
        return [
            (c.isdigit(), c.islower(), c.isascii()) if c.isalnum() else c for c in value
        ]

    assert [kinds for _, _, kinds in outcome[2 : 2 + len(PII_KIND_BY_VALUE)]] == [
        [kind] for kind in PII_KIND_BY_VALUE.values()
    ]
    assert all(
        replacement != value
        and get_char_classes(replacement) == get_char_classes(value)
        for value, replacement in pseudonym.items()
    )


def test_pseudonyms_pass_checksum_and_format_validation(pseudonym):
    for card in ("4111111111111111", "3782 822463 10005"):
        digits = [int(digit) for digit in reversed(pseudonym[card].replace(" ", ""))]
        assert (
            sum(digits[0::2])
            + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
        ) % 10 == 0
    iban = pseudonym["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    assert ipaddress.ip_address(pseudonym["192.0.2.17"]).version == 4
    assert pseudonym["renée@example.org"].endswith("@example.org")


def test_pseudonyms_are_consistent_across_documents_and_formats(outcome, pseudonym):
    assert outcome[0][1] == outcome[1][1] == outcome[2][1]
    assert (
        pseudonym["4111-1111-1111-1111"].replace("-", "")
        == pseudonym["4111111111111111"]
    )
    assert re.sub(r"\D", "", pseudonym["+1 (706) 555-0138"]) == "1" + pseudonym[
        "706-555-0138"
    ].replace("-", "")
    expected_date = date.fromisoformat(pseudonym["2024-02-29"])
    assert (
        datetime.strptime(pseudonym["02/29/2024"], "%m/%d/%Y").date() == expected_date
    )
    assert (
        datetime.strptime(pseudonym["29.02.2024"], "%d.%m.%Y").date() == expected_date
    )


def test_handles_edge_case_texts(outcome, pseudonym):
    assert [text for _, text, _ in outcome[-len(EDGE_CASE_TEXTS) :]] == [
        *EDGE_CASE_TEXTS[:3],
        f"😀电话{pseudonym['706-555-0138']}，at {pseudonym['2024-02-29']}T10:00.",
        "filler " * 100_000 + pseudonym["192.0.2.17"],
    ]


def test_depseudonymize_restores_original_text(spark, outcome):
    pseudonymized_df = create_documents_df(
        spark, [(doc_id, text) for doc_id, text, _ in outcome[2:]]
    )
    assert rows(
        depseudonymize(pseudonymized_df, "first key"), "doc_id", "text"
    ) == list(enumerate(TEXTS))


def test_feistel_network_is_key_dependent_permutation(spark):
    digits = array(col("id") % 7, expr("id div 7") % 5, expr("id div 35"))
    permuted = (Feistel(lit(key)).digits(digits, lit([7, 5, 6])) for key in "ab")
    plaintexts, ciphertexts_a, ciphertexts_b = zip(
        *spark.range(210).select(digits, *permuted).collect()
    )
    assert sorted(ciphertexts_a) == sorted(ciphertexts_b) == sorted(plaintexts)
    assert sum(a == b for a, b in zip(ciphertexts_a, ciphertexts_b)) < 10


def test_key_read_from_file_is_not_exposed_in_physical_plan(spark, tmp_path, pseudonym):
    (tmp_path / "key").write_text("first key")
    key = spark.read.text(str(tmp_path / "key")).scalar()
    result_df = pseudonymize(
        create_documents_df(spark, [(1, "192.0.2.17")]), key, [Ipv4()]
    )
    assert result_df.first().text == pseudonym[
        "192.0.2.17"
    ] and "first key" not in get_physical_plan(result_df)


def test_accepts_empty_input_and_rejects_empty_key(spark):
    assert pseudonymize(create_documents_df(spark, []), "key", [Ipv4()]).isEmpty()
    with pytest.raises(PySparkException, match="key is empty"):
        pseudonymize(
            create_documents_df(spark, [(1, "192.0.2.17")]), "", [Ipv4()]
        ).collect()

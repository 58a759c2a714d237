"""All names, addresses, numbers and keys in this module are synthetic test data."""

import ipaddress
import re

import pytest

from tallystar.llm import pii, pii_patterns, queries
from tests.llm.support import documents, generate_text
from tests.support import assert_same_rows, get_executed_plan, read_table

KEY = "a key for tests"

# Each case pairs a text containing PII with a regex that the pseudonymized text must match.
CASES = {
    "email": (
        "to Ada.Byron7@mail.example.org.",
        r"to [AEIOU][a-z]{2}\.[A-Z][a-z]{4}\d@\w{4}\.\w{7}\.org\.",
    ),
    "same email": ("ADA.BYRON7@MAIL.EXAMPLE.ORG!!", r"[A-Z.]+\d@[A-Z.]+\.ORG!!"),
    "cyrillic email": ("почта@пример.рф", r"[а-я]{5}@[а-я]{6}\.рф"),
    "phone": ("+1 (202) 555-0143", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
    "same phone": ("+1-202-555-0143", r"\+1-\d{3}-\d{3}-\d{4}"),
    "other phone": ("+49 30 1234567", r"\+49 \d\d \d{7}"),
    "card": ("4111 1111 1111 1112", r"4\d{3}( \d{4}){3}"),
    "same card": ("4111111111111112", r"4\d{15}"),
    "ssn": ("078-05-1120", r"\d{3}-\d\d-\d{4}"),
    "iban": ("DE89 3704 0044 0532 0130 00", r"DE\d\d( \d{4}){4} \d\d"),
    "ipv4": ("192.0.2.44", r"\d{3}\.\d\.\d\.\d\d"),
    "ipv6": ("2001:db8::8a2e:370", r"\w{4}:\w{3}::\w{4}:\w{3}"),
    "secret": ('TOKEN = "0123456789ABCDEF0123"', r'TOKEN = "[0-9A-F]{20}"'),
    "prefixed key": (
        "ghp_abcdEFGH1234abcdEFGH",
        r"ghp_[a-z]{4}[A-Z]{4}\d{4}[a-z]{4}[A-Z]{4}",
    ),
    "woman": (
        "Emma Quill met us. Ms. Quill, or Emma, left.",
        r"(\w+) (\w{5}) met us\. Ms\. \2, or \1, left\.",
    ),
    "man": ("Dr. Peter Quill", r"Dr\. [A-Z]\w+ [A-Z][a-z]{4}"),
    "russian": ("Ольга Петрова", r"[А-Я][а-я]+ [А-Я][а-я]{3}ова"),
}
TEXTS_WITHOUT_PII = [
    "Version 1.2.3.4.5 of 2024-05-17 cost 1,234.50 at 10:30:15; see std::abs and 999.1.1.1.",
    "The General Public License. Emma alone, Quill alone, 3.1415926535897932, user@localhost.",
    "commit 0123456789abcdef0123456789abcdef01234567",
]


def replaced(spark, texts, key=KEY):
    rows = pii.pseudonymize(documents(spark, enumerate(texts)), key).collect()
    return [row.text for row in sorted(rows)]


def extract_digits(text):
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def results(spark):
    texts = [text for text, _ in CASES.values()]
    return dict(
        zip([*CASES, *TEXTS_WITHOUT_PII], replaced(spark, texts + TEXTS_WITHOUT_PII))
    )


@pytest.mark.parametrize("case", CASES)
def test_surrogate_differs_but_preserves_format_and_script(results, case):
    text, pattern = CASES[case]
    assert results[case] != text and re.fullmatch(pattern, results[case])


def test_texts_without_pii_are_unchanged(results):
    assert [results[text] for text in TEXTS_WITHOUT_PII] == TEXTS_WITHOUT_PII


def test_surrogate_is_consistent_across_formats_and_documents(results):
    assert results["email"][3:-1].upper() == results["same email"][:-2]
    assert extract_digits(results["phone"]) == extract_digits(results["same phone"])
    assert extract_digits(results["card"]) == results["same card"]
    assert results["woman"].split()[1] == results["man"].split()[2] != "Quill"


def test_replaces_all_given_names_and_surnames(spark):
    patterns = {
        "Mrs. Zelda Quill came. Then Quill left.": r"Mrs\. \w+ (\w+) came\. Then \1 left\.",
        "Emma Zelda Quill": r"\w+ \w+ \w+",
        "Dr. Zelda A. B. Quill": r"Dr\. \w+ A\. B\. \w+",
        "Juan de la Quill y otros": r"\w+ de la \w+ y otros",
        "Frau Zelda von Quill kam": r"Frau \w+ von \w+ kam",
        "Herr von Quill kam": r"Herr von \w+ kam",
        "My name is Zelda Quill.": r"My name is \w+ \w+\.",
        "Mr Quill Mrs Zelda": r"Mr \w+ Mrs \w+",
    }
    for actual, pattern in zip(replaced(spark, patterns), patterns.values()):
        assert re.fullmatch(pattern, actual) and not re.search(
            "Zelda|Quill|Emma|Juan", actual
        ), actual


def test_given_name_surrogates_preserve_gender(results):
    names = pii_patterns.GIVEN_NAMES
    assert results["woman"].split()[0] in set(names["Latin", "female"]) - {"Emma"}
    assert results["man"].split()[1] in set(names["Latin", "male"]) - {"Peter"}
    assert results["russian"].split()[0] in set(names["Cyrillic", "female"]) - {"Ольга"}


def test_surrogates_pass_luhn_iban_and_ip_validation(results):
    reversed_digits = [int(digit) for digit in reversed(results["same card"])]
    assert (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * n, 10)) for n in reversed_digits[1::2])
    ) % 10 == 0
    iban = results["iban"].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert [
        ipaddress.ip_address(results[kind]).version for kind in ("ipv4", "ipv6")
    ] == [4, 6]


def test_surrogate_is_deterministic_per_key(spark, results):
    texts = [CASES["email"][0]]
    assert (
        replaced(spark, texts)
        == [results["email"]]
        != replaced(spark, texts, "another key")
    )


def test_surrogates_do_not_collide_when_format_space_is_exhausted(spark):
    all_addresses = [
        f"{a}{n}@{b}.org" for a in "aeiou" for b in "aeiou" for n in range(10)
    ]
    surrogates = replaced(spark, [" ".join(all_addresses)])[0].split()
    assert len(set(surrogates)) == len(all_addresses) and not set(surrogates) & set(
        all_addresses
    )


def test_preserves_columns_of_edge_case_rows_and_uses_no_python_udfs(spark):
    long_text = generate_text(1, 100_000) + " " + "x" * 100_000 + " 192.0.2.1" * 3000
    rows = [(1, None), (2, ""), (None, "192.0.2.1"), (3, "192.0.2.1"), (3, "192.0.2.1")]
    rows += [(3, "a 192.0.2.1 b"), (4, long_text)]
    docs_df = documents(
        spark, rows, clashing=["edit", "place", "names", "mentions", "found"]
    )
    result_df = pii.pseudonymize(docs_df, KEY, count_as="found")
    assert result_df.columns == docs_df.columns and not re.search(
        "Python|Arrow", get_executed_plan(result_df)
    )
    actual = result_df.collect()
    surrogate = next(row.text for row in actual if row.doc_id is None)
    expected = [
        (
            doc_id,
            text and text.replace("192.0.2.1", surrogate),
            (text or "").count("192."),
            "mine",
        )
        for doc_id, text in rows
    ]
    assert surrogate != "192.0.2.1"
    assert_same_rows(
        [(row.doc_id, row.text, row.found, row.edit) for row in actual], expected
    )


def test_empty_input_returns_no_rows(spark):
    assert replaced(spark, []) == []


def test_query_replaces_only_pii(spark, sample_dir):
    pii_regex = re.compile(
        r"\w[\w.]*@[\w.]*\w|\(\d+\) \d+-\d+|\d+(?:\.\d+){3}|\b(?:\d{16}|[\da-fA-F]{40})\b"
    )
    rows = queries.pseudonymized_documents(spark, sample_dir).collect()
    rows_by_id = {row.doc_id: row for row in rows}
    for doc in read_table(sample_dir, "documents"):
        row, originals = rows_by_id.pop(doc["doc_id"]), pii_regex.findall(doc["text"])
        assert row.n_replaced == len(originals)
        assert pii_regex.split(row.text) == pii_regex.split(doc["text"])
        assert not set(pii_regex.findall(row.text)) & set(originals)
    assert not rows_by_id

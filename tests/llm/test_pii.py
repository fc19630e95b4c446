"""Tests that PII surrogates preserve format, coreference and uniqueness. All personal data is synthetic."""

import re
from datetime import date, timedelta

import pytest

from tests.comparing import collect_rows, collect_sorted_tuples
from tests.llm.corpus import (
    make_documents,
    preserves_conflicting_columns,
    read_table_by_id,
    with_conflicting_columns,
)
from tillhouse.llm import queries, rows
from tillhouse.llm.pii import replace_personal_data
from tillhouse.llm.pii_entities import NAME_GROUPS, find_mentions, luhn_remainder
from tillhouse.llm.surrogates import generate_surrogate, match_formatting

KEY = b"made up for the test"


def extract_surrogates(row: dict) -> list[str]:
    return [row["text"][span["start"] : span["end"]] for span in row["surrogates"]]


def is_valid_card_number(number: str) -> bool:
    return number[0] in "23456" and luhn_remainder(number) == 0


def mask_word_characters(text: str) -> str:
    return re.sub(r"\w", "x", text)


@pytest.mark.parametrize(
    ("kind", "written"),
    [
        ("phone", "+1 (212) 555-0134"),
        ("phone", "212.555.0134"),
        ("phone", "+49 30 1234567"),
        ("card", "4111 1111 1111 1111"),
        ("card", "378282246310005"),
        ("iban", "DE89 3704 0044 0532 0130 00"),
        ("iban", "GB82WEST12345698765432"),
        ("ssn", "078-05-1120"),
        ("ipv4", "192.0.2.44"),
        ("ipv6", "2001:db8::8a2e:370"),
        ("mac", "00:00:5e:00:53:af"),
        ("mac", "AA-BB-CC-DD-EE-FF"),
        ("street", "7 North Quill Street"),
        ("street", "Bäckerstraße 12"),
        ("street", "48, rue de la Plume"),
        ("street", "Calle del Álamo, 301"),
    ],
)
def test_surrogate_preserves_entity_kind_and_format(kind, written):
    [mention] = find_mentions(f"See {written}. Thanks")
    assert (mention.kind, mention.start, mention.end) == (kind, 4, 4 + len(written))
    surrogate = match_formatting(
        written, kind, generate_surrogate(KEY, kind, mention.value)
    )
    assert surrogate != written and mask_word_characters(
        surrogate
    ) == mask_word_characters(written)
    assert [detected.kind for detected in find_mentions(surrogate)] == [kind]
    assert generate_surrogate(
        b"another key", kind, mention.value
    ) != generate_surrogate(KEY, kind, mention.value)
    assert kind != "card" or is_valid_card_number(surrogate.replace(" ", ""))


@pytest.mark.parametrize(
    "text",
    [
        *("version 1.2.3.4.5", "300.1.2.3", "2024-01-31 12:30:45", "Maria went home"),
        *("3.4111111111111111", "a4111111111111111b", "order 4111111111111112"),
        *(
            "paid on 1984-03-02",
            "born 1984-02-30",
            "stubborn 1984-03-02",
            "12 long Street",
            "00:11:22:33:44:55:66",
        ),
        *("Dr. No1 of", "Juan de la casa", "Paul I'm here"),
    ],
)
def test_no_false_positives_on_text_resembling_pii(text):
    assert find_mentions(text) == []


@pytest.mark.parametrize(
    ("text", "parts"),
    [
        ("Mr. Xavier Dupont came. Then Dupont left.", "Xavier Dupont Dupont"),
        ("Mary Ann O'Neill-Smith came", "Mary Ann O'Neill-Smith"),
        ("Prof. Dr. J. R. Hartley wrote", "Hartley"),
        ("Ask John F. van der Berg today", "John Berg"),
        ("Mrs Mary Alice Emma Quill Tarn came", "Mary Alice Emma Quill Tarn"),
        ("Пришла Анна Сергеевна Иванова", "Анна Сергеевна Иванова"),
    ],
)
def test_detects_all_name_parts(text, parts):
    assert [
        text[mention.start : mention.end] for mention in find_mentions(text)
    ] == parts.split()


@pytest.mark.parametrize(
    ("name", "ending"), [("сергеевна", "евна"), ("петрович", "ович"), ("roberta", "a")]
)
def test_unlisted_names_preserve_gendered_suffix(name, ending):
    surrogate = generate_surrogate(KEY, "name", name)
    assert (
        surrogate != name
        and surrogate.endswith(ending)
        and surrogate.isascii() == name.isascii()
    )


def test_birth_dates_are_permuted_within_year_and_preserve_format(spark):
    dates = [
        (date(1984, 1, 1) + timedelta(offset)).isoformat() for offset in range(366)
    ]
    surrogates = {
        birth_date: generate_surrogate(KEY, "birth_date", birth_date)
        for birth_date in dates
    }
    assert sorted(surrogates.values()) == dates and all(
        surrogate != original for original, surrogate in surrogates.items()
    )

    date_formats = [
        "Born %Y-%m-%d.",
        "geboren am %d.%m.%Y",
        "DOB: %m/%d/%Y",
        "née le %d/%m/%Y",
    ]
    original = date(1984, 3, 22)
    surrogate = date.fromisoformat(surrogates["1984-03-22"])
    pseudonymized_df = replace_personal_data(
        make_documents(spark, [original.strftime(fmt) for fmt in date_formats]), KEY
    )
    assert collect_sorted_tuples(pseudonymized_df, "doc_id", "text") == list(
        enumerate(map(surrogate.strftime, date_formats))
    )


def test_given_names_are_permuted_within_gender_and_script():
    surrogates = {
        name: generate_surrogate(KEY, "given_name", name) for name in NAME_GROUPS
    }
    assert sorted(surrogates.values()) == sorted(NAME_GROUPS)
    assert all(
        surrogate != original and NAME_GROUPS[surrogate] == NAME_GROUPS[original]
        for original, surrogate in surrogates.items()
    )


def test_preserves_coreference_across_formats_and_edge_case_rows(spark):
    texts = [
        "Dr. Maria Okafor (m.okafor@firm.test) called. Okafor's number is +1 (212) 555-0134, says MARIA.",
        "word " * 200_000 + "Ms Okafor: 212-555-0134, M.Okafor@firm.test",
        "Ольга Петрова и Иван Петров",
        *(None, "", "Nothing 4 personal.", "Nothing 4 personal."),
    ]
    documents_df = with_conflicting_columns(
        make_documents(spark, texts, [0, 1, 2, None, None, 3, 3]), "surrogates", "kind"
    )
    result_rows = collect_rows(replace_personal_data(documents_df, KEY))
    first, second, russian = (
        extract_surrogates(row)
        for doc_id in range(3)
        for row in result_rows
        if row["doc_id"] == doc_id
    )

    given_name, surname, email, repeated_surname, phone, uppercase_name = first
    assert (
        (repeated_surname, uppercase_name) == (surname, given_name.upper())
        and surname.istitle()
        and surname != "Okafor"
    )
    assert second == [surname, f"{phone[4:7]}-{phone[9:]}", email]
    assert re.fullmatch(r"[a-z]\.[a-z]{6}@\w+\.example\.org", email)
    assert re.fullmatch(
        "[А-Я][а-я]+ [А-Я][а-я]{3}ова [А-Я][а-я]+ [А-Я][а-я]{3}ов", " ".join(russian)
    )
    assert sorted(
        str(row["text"]) for row in result_rows if not row["surrogates"]
    ) == sorted(map(str, texts[3:]))
    assert preserves_conflicting_columns(result_rows)
    assert replace_personal_data(make_documents(spark, []), KEY).isEmpty()


def test_surrogates_stay_unique_when_value_space_is_exhausted(spark, monkeypatch):
    monkeypatch.setattr(rows, "MAX_BROADCAST_ROWS", 0)
    names = [consonant + vowel for consonant in "BCDFGHJKLMNP" for vowel in "aeiou"]
    pseudonymized_df = replace_personal_data(
        make_documents(spark, [f"Mr {name}" for name in names * 2]), KEY
    )
    surrogates = [
        text.removeprefix("Mr ")
        for _, text in collect_sorted_tuples(pseudonymized_df, "doc_id", "text")
    ]
    assert (
        surrogates[:60] == surrogates[60:] and len(set(surrogates) - set(names)) == 60
    )
    assert 35 <= sum(len(surrogate) == 2 for surrogate in surrogates[:60]) <= 45


def test_replaces_all_sample_pii_and_preserves_other_text(spark, sample):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b"
    )
    documents = read_table_by_id(sample, "documents")
    for row in collect_rows(queries.pseudonymized_texts(spark, sample)):
        original = documents.pop(row["doc_id"])["text"]
        pii_values = [
            value
            for value in pii_pattern.findall(original)
            if not value.isdigit() or is_valid_card_number(value)
        ]
        assert row["n_replaced"] == len(pii_values) and not any(
            value in row["text"] for value in pii_values
        )
        assert pii_pattern.sub("", row["text"]) == pii_pattern.sub("", original)
    assert not documents

"""Tests for pattern-based secret detection and statistical randomness checks. All credentials are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pytest

from tests.comparing import collect_rows
from tests.llm.corpus import make_documents, read_table_by_id, with_conflicting_columns
from tillhouse.llm import queries, randomness
from tillhouse.llm.randomness import ALPHABETS, fdr_threshold_level, randomness_p_value
from tillhouse.llm.secret_scan import SECRET_PATTERNS, scan_secrets


def find_expected_spans(text: str) -> list[tuple]:
    spans = [
        (*match.span(), "assign")
        for match in re.finditer(SECRET_PATTERNS["assign"], text, re.ASCII)
        if len(match[2]) >= 6
    ]
    spans += [
        (*match.span(), "access")
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        (*match.span(), "hex")
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans)


def test_pattern_spans_match_regex_reference_on_edge_case_rows(spark):
    rng = random.Random(8)
    fragments = [
        "ToKen",
        "api_key",
        "ſecret",
        "passwd",
        "=",
        ": ",
        '"',
        " ",
        "🙂",
        "\n",
    ]
    fragments += ["AKIA", "AB12CD34", "0a1b2c3d4e5f", "x"]
    texts = [
        None,
        "",
        "token=abcdef",
        "token=abcdef",
        "word " * 300_000 + "secret: 'hunter22'",
    ]
    texts += [
        "token=token: abcdefgh",
        *("".join(rng.choices(fragments, k=40)) for _ in range(400)),
    ]
    doc_ids = [None, *range(1, len(texts))]
    rows = collect_rows(
        scan_secrets(
            with_conflicting_columns(
                make_documents(spark, texts, doc_ids), "secrets", "token"
            )
        )
    )
    assert len(rows) == len(texts)
    assert {
        secret["kind"] for row in rows for secret in row["secrets"]
    } >= SECRET_PATTERNS.keys()
    for row in rows:
        actual_spans = [
            (secret["start"], secret["end"], secret["kind"])
            for secret in row["secrets"]
        ]
        assert [
            span for span in actual_spans if span[2] != "random"
        ] == find_expected_spans(texts[row["doc_id"] or 0] or "")
    assert scan_secrets(make_documents(spark, [])).isEmpty()


def test_detects_random_keys_among_identifiers(spark):
    rng = random.Random(9)
    keys = [
        "".join(rng.choices(ALPHABETS[name], k=40))
        for name in ("base32", "base62", "base64", "upper_hex") * 50
    ]
    words = "get User Name By Id Request Handler Factory v2 _ 2024 Test Config Value index Buffer".split()
    identifiers = [
        "".join(rng.choices(words, k=rng.randrange(4, 10))) for _ in range(3000)
    ]
    rows = collect_rows(
        scan_secrets(
            make_documents(spark, [f"é {token}." for token in keys + identifiers])
        )
    )
    detections = {row["doc_id"]: row["secrets"][0] for row in rows if row["secrets"]}
    counts_by_label = Counter(doc_id < len(keys) for doc_id in detections)
    assert counts_by_label[True] >= 0.85 * len(keys) and counts_by_label[
        False
    ] <= 0.1 * len(detections)
    assert all(
        (secret["start"], secret["end"]) == (2, 42)
        for doc_id, secret in detections.items()
        if doc_id < len(keys)
    )


@pytest.mark.parametrize("alphabet", ALPHABETS.values(), ids=ALPHABETS)
def test_p_values_of_random_strings_are_approximately_uniform(alphabet):
    rng = random.Random(10)
    p_values = [
        randomness_p_value("".join(rng.choices(alphabet, k=32)), alphabet)
        for _ in range(1000)
    ]
    rejection_rates = [
        sum(p < alpha for p in p_values) / 1000 for alpha in (0.01, 0.2, 0.5)
    ]
    assert rejection_rates == pytest.approx([0.01, 0.2, 0.5], abs=0.06)


def test_each_randomness_check_rejects_its_target_pattern():
    alphabet = ALPHABETS["hex"]
    assert randomness.uniformity_test("a1aa11a1a11aa1a1a1aa11a1", alphabet) < 0.001
    assert randomness.runs_test("a1b7c3d9e5f0a2c8b4e6d1f9") < 0.001
    assert (
        randomness.serial_correlation_test(alphabet + alphabet[::-1], alphabet) < 0.001
    )
    assert randomness_p_value("0" * 20, alphabet) < 0.001


def test_fdr_threshold_increases_only_with_excess_low_p_values():
    uniform_histogram = dict.fromkeys(range(1, 100), 10)
    assert (
        fdr_threshold_level(uniform_histogram, 0.05)
        == fdr_threshold_level({5: 1}, 0.05)
        == 1
    )
    assert fdr_threshold_level(uniform_histogram | {1: 900, 2: 300, 3: 40}, 0.05) == 3


def test_report_spans_hashes_and_counts_match_reference(spark, sample):
    documents = read_table_by_id(sample, "documents")
    for row in collect_rows(queries.secret_report(spark, sample)):
        spans = find_expected_spans(documents.pop(row["doc_id"])["text"])
        assert row["spans"] == ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        assert row["base_sha256"] == hashlib.sha256(row["spans"].encode()).hexdigest()
        assert Counter({kind: row[f"n_{kind}"] for kind in SECRET_PATTERNS}) == Counter(
            kind for *_, kind in spans
        )
    assert not documents

"""Test quality counts and scores against a Python reference, and predictions against held-out labels."""

import math
import random
import re
import zlib
from collections import Counter

import pytest

from tests.comparing import assert_same_rows, collect_rows, collect_sorted_tuples
from tests.llm.corpus import (
    generate_edge_case_texts,
    make_documents,
    preserves_conflicting_columns,
    generate_text,
    read_table_by_id,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.quality import (
    PSEUDO_COUNT,
    QualityRules,
    fit_log_ratios,
    score_quality,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_expected_counts(text: str) -> dict:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    }


def test_counts_match_reference_on_edge_case_rows(spark):
    rng = random.Random(5)
    text_at_threshold = " ".join(map(str, [*range(9), *range(100, 142), *range(9)]))
    texts = [
        None,
        "",
        "a " * 8,
        "a " * 9,
        "a " * 9,
        "<b>#1</b>\n \n \nx\nx\r\nx",
        text_at_threshold,
    ]
    texts += [
        generate_text(rng, 100_000, 5),
        *generate_edge_case_texts(100),
        *(generate_text(rng, rng.randrange(90), 3) for _ in range(100)),
    ]
    documents_df = with_conflicting_columns(
        make_documents(spark, texts, [None] * len(texts)), "n_words", "kept"
    )
    rows = collect_rows(score_quality(documents_df, [0.0]))
    expected = [compute_expected_counts(text or "") for text in texts]
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in rows], expected
    )
    assert preserves_conflicting_columns(rows) and all(
        row["kept"] != row["base_failed"] for row in rows
    )


def test_scores_are_mean_log_ratios_and_threshold_is_inclusive(spark):
    def extract_ngrams(text: str) -> list:
        words = text.split()
        return [*words, *zip(words, words[1:]), *re.findall("!+", text)]

    trusted_texts = ["good plain words"] * 20 + ["plain words"] * 10
    spam_texts = ["buy!! buy!! words"] * 30
    trusted_counts = Counter(
        ngram for text in trusted_texts for ngram in extract_ngrams(text)
    )
    raw_counts = trusted_counts + Counter(
        ngram for text in spam_texts for ngram in extract_ngrams(text)
    )

    def compute_expected_score(text: str) -> float:
        trusted_fraction = trusted_counts.total() / raw_counts.total()
        ratios = [
            (trusted_counts[ngram] + PSEUDO_COUNT)
            / (raw_counts[ngram] * trusted_fraction + PSEUDO_COUNT)
            for ngram in extract_ngrams(text)
        ]
        return pytest.approx(sum(map(math.log, ratios)) / len(ratios), abs=1e-4)

    log_ratios = fit_log_ratios(
        make_documents(spark, trusted_texts),
        make_documents(spark, [*trusted_texts, *spam_texts, None]),
    )
    texts = [trusted_texts[0], spam_texts[0], "never seen"]
    scored_df = score_quality(
        make_documents(spark, texts), log_ratios, QualityRules(min_words=0, min_score=0)
    )
    assert collect_sorted_tuples(scored_df, "doc_id", "quality_score", "kept") == list(
        zip(range(3), map(compute_expected_score, texts), [1, 0, 1])
    )


def test_log_ratios_are_zero_when_either_corpus_is_empty(spark):
    empty_df = make_documents(spark, [])
    non_empty_df = make_documents(spark, ["a b"])
    assert (
        fit_log_ratios(empty_df, non_empty_df, 4)
        == fit_log_ratios(non_empty_df, empty_df, 4)
        == [0.0] * 4
    )
    assert score_quality(empty_df, [0.0]).isEmpty()


def test_predictions_match_held_out_labels_without_python_udfs_or_shuffles(
    spark, sample, capsys
):
    predictions_df = queries.quality_verdicts(spark, sample)
    labels = read_table_by_id(sample, "labels")
    held_out_rows = [
        row
        for row in collect_rows(predictions_df)
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    ]
    eval_rows = [
        row
        for row in held_out_rows
        if row["doc_id"] in labels and not row["base_failed"]
    ]
    confusion_matrix = Counter(
        (labels[row["doc_id"]]["quality"], row["kept"]) for row in eval_rows
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, True] <= 1 < confusion_matrix[0, False]
    )
    predictions_df.explain()
    assert not re.search("Python|Exchange", capsys.readouterr().out)

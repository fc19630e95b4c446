"""Score text quality with a hashed n-gram likelihood ratio and count heuristics, using only Spark SQL functions.

Unigrams, bigrams and punctuation runs are hashed into a fixed number of buckets. One multinomial over the
buckets is fitted to trusted texts and another to the raw corpus. A text's score is the mean log-likelihood
ratio of its n-grams under the two. See Xie et al., "Data Selection for Language Models via Importance
Resampling" (2023); this implementation uses a threshold instead of sampling.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.rows import unique_column_name, sanitized_text, with_struct_fields

PUNCTUATION_PATTERN = r"\p{Punct}+"
SYMBOL_PATTERN = r"[#*$%&|<>]+"
NUM_BUCKETS = 1 << 16
# Additive smoothing for both multinomials, so that rare buckets have a log ratio near zero.
PSEUDO_COUNT = 5.0


@dataclass(frozen=True)
class QualityRules:
    """Word count, repetition and score thresholds that a text must meet to be kept.

    The default `min_score` allows a text's n-grams to be about 25% less likely under the trusted model. A
    threshold of zero would reject about half of a corpus that is almost entirely high quality.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_score: float = -0.3


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, num_buckets: int = NUM_BUCKETS
) -> list[float]:
    """Return the log ratio of each bucket's probability in `trusted` texts to its probability in `raw` texts.

    All n-grams in all rows are counted. Each task shuffles at most one row per bucket, and the driver collects
    at most one row per bucket. If either input has no words, all ratios are 0.
    """
    labeled_dfs = [
        df.select("text", F.lit(is_trusted).alias("trusted"))
        for df, is_trusted in ((trusted, True), (raw, False))
    ]
    # Build the same n-grams as `score_quality`, but as rows so that Spark can use whole-stage code generation.
    word = F.col("word")
    next_word = F.col("following")
    unigrams = F.concat("words", _extract_punctuation(F.col("text"))).alias("word")
    pairs = F.arrays_zip(
        unigrams, F.slice("words", 2, F.size("words")).alias("following")
    )
    bigram = F.when(
        next_word.isNotNull(), F.xxhash64(F.xxhash64(word), F.xxhash64(next_word))
    )
    bucket_counts = (
        labeled_dfs[0]
        .union(labeled_dfs[1])
        .withColumn("text", sanitized_text())
        .withColumn("words", _split_words(F.col("text")))
        .select("trusted", F.inline(pairs).alias("word", "following"))
        .select("trusted", F.explode(F.array(F.xxhash64(word), bigram)).alias("ngram"))
        .filter("ngram IS NOT NULL")
        .groupBy(F.pmod("ngram", num_buckets))
        .agg(F.count_if("trusted"), F.count_if(~F.col("trusted")))
        .collect()
    )
    trusted_total = sum(row[1] for row in bucket_counts)
    raw_total = sum(row[2] for row in bucket_counts)
    log_ratios = [0.0] * num_buckets
    for bucket, trusted_count, raw_count in bucket_counts if raw_total else []:
        expected = raw_count * trusted_total / raw_total
        log_ratios[bucket] = math.log(
            (trusted_count + PSEUDO_COUNT) / (expected + PSEUDO_COUNT)
        )
    return log_ratios


def score_quality(
    documents: DataFrame, log_ratios: list[float], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add count metrics, `quality_score`, `base_failed` (the word count or repetition rule failed) and `kept`.

    The counts are `n_words`, `word_chars` (total word length in code points), `n_symbols` (characters in
    #*$%&|<>), `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words
    covered by a repeated 8-gram).

    Each row is scored independently and in full, so there is no shuffle and identical texts get identical
    results. The score threshold is inclusive. For null or empty text, all counts and the score are 0.
    """
    # Spark constant-folds this string literal into an array; building it element by element would take seconds.
    ratio_lookup = F.split(
        F.lit(",".join(f"{ratio:.5f}" for ratio in log_ratios)), ","
    ).cast("array<double>")

    def score_ngrams(ngrams: Column) -> Column:
        total = F.aggregate(
            ngrams,
            F.lit(0.0),
            lambda acc, ngram: acc + ratio_lookup[F.pmod(ngram, len(log_ratios))],
        )
        return total / F.greatest(F.size(ngrams), F.lit(1))

    def build_metrics_struct(
        text: Column, words: Column, unigrams: Column, bigrams: Column
    ) -> Column:
        ngrams = F.concat(unigrams, bigrams, _hash_words(_extract_punctuation(text)))
        return F.struct(
            *_build_count_columns(text, words, bigrams),
            _let(ngrams, score_ngrams).alias("quality_score"),
        )

    def compute_metrics(text: Column, words: Column) -> Column:
        return _let(
            _hash_words(words),
            lambda unigrams: _let(
                _combine_ngram_hashes(unigrams, 1),
                lambda bigrams: build_metrics_struct(text, words, unigrams, bigrams),
            ),
        )

    metrics = _let(
        sanitized_text(),
        lambda text: _let(
            _split_words(text), lambda words: compute_metrics(text, words)
        ),
    )
    # The generator blocks predicate pushdown, which would inline the whole expression into a later filter on `kept`.
    metrics_col = unique_column_name(documents, "_figures")
    scored = with_struct_fields(
        documents.withColumn(metrics_col, F.explode(F.array(metrics))),
        F.col(metrics_col),
    ).drop(metrics_col)
    n_words = F.col("n_words")
    failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    return scored.withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (F.col("quality_score") >= rules.min_score),
        }
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so that it is evaluated once, however many times `body` references it."""
    return F.transform(F.array(value), body)[0]


def _split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Splitting on a single literal character is much faster than regex extraction."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\t-\r]", " "), " "), "")


def _extract_punctuation(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(PUNCTUATION_PATTERN), 0)


def _build_count_columns(text: Column, words: Column, bigrams: Column) -> list[Column]:
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.octet_length(text)
        - F.octet_length(F.regexp_replace(text, SYMBOL_PATTERN, "")),
        "n_dup_lines": _let(
            F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")),
            _count_duplicates,
        ),
        "n_repeat_words": _let(
            _combine_ngram_hashes(_combine_ngram_hashes(bigrams, 2), 4),
            _count_words_in_repeats,
        ),
    }
    return [count.cast("long").alias(name) for name, count in counts.items()]


def _hash_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _combine_ngram_hashes(ngrams: Column, n: int) -> Column:
    """Combine a text's ordered n-gram hashes into 2n-gram hashes."""
    return _let(
        ngrams,
        lambda hashes: _zip_with_offset(
            hashes, n, lambda left, right: F.xxhash64(left, right)
        ),
    )


def _zip_with_offset(
    items: Column, offset: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each element with the element `offset` positions after it."""
    length = F.greatest(F.size(items) - offset, F.lit(0))
    return F.zip_with(
        F.slice(items, 1, length), F.slice(items, 1 + offset, length), combine
    )


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by repeated 8-grams, given all 8-gram hashes. Sorting keeps this fast on long texts."""

    def get_duplicate_starts(left: Column, right: Column) -> Column:
        return F.when(
            left["hash"] == right["hash"], F.array(left["start"], right["start"])
        ).otherwise(F.array())

    def count_covered_words(starts: Column) -> Column:
        increments = _zip_with_offset(
            starts, 1, lambda start, next_start: F.least(next_start - start, F.lit(8))
        )
        return F.aggregate(increments, F.lit(8), lambda acc, increment: acc + increment)

    sorted_by_hash = F.sort_array(
        F.transform(
            windows,
            lambda window, pos: F.struct(window.alias("hash"), pos.alias("start")),
        )
    )
    starts = _let(
        sorted_by_hash,
        lambda ordered: F.sort_array(
            F.flatten(_zip_with_offset(ordered, 1, get_duplicate_starts))
        ),
    )
    return F.when(
        _count_duplicates(windows) > 0, _let(starts, count_covered_words)
    ).otherwise(0)

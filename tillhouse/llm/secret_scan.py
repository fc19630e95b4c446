"""Detect credentials in text using three known patterns, plus randomness tests for other tokens."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import randomness
from tillhouse.llm.rows import sanitized_text
from tillhouse.llm.runtime import batch_udf, iter_matching_texts
from tillhouse.operators.joins import lookup
from tillhouse.sources.folders import materialize

# Known secret patterns. Findings with the same start offset are listed in this order.
SECRET_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED_CHARACTERS = 6
TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{16,}"
WORDS_OR_NUMBERS = re.compile(r"[A-Z]?[a-z+/_-]+|[A-Z+/_-]+|[0-9+/_-]+")

FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value_start": pa.int64(),
        "encoding": pa.string(),
        "p_value": pa.float64(),
        "covered": pa.bool_(),
    }
)


def scan_secrets(documents: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return one row per input row, with its `doc_id` and its `secrets` sorted by start offset.

    Each secret has a `kind`, a `start` and an exclusive `end` in code points, and a `value_start` that skips the
    name in an assignment. Matches of the known patterns are always reported. Any other token is reported as
    "random", with its `encoding` and `p_value`, if it meets the p-value threshold for its encoding and length.
    Thresholds are calibrated on the whole corpus so that about `false_discovery_rate` of the reported tokens are
    not random. The tests have little power on short tokens, so their threshold is higher when they are common.

    Each text is scanned once, in full, and only spans are materialized. Null or empty text has no secrets. IDs
    may be null or duplicated, other columns are not read, and empty input produces empty output.
    """
    scan_udf = batch_udf(
        documents.sparkSession, _find_candidate_secrets, pa.list_(FINDING_TYPE)
    )
    scanned_df = materialize(
        documents.select("doc_id", scan_udf(sanitized_text()).alias("secrets"))
    )
    thresholds = _compute_stratum_thresholds(scanned_df, false_discovery_rate)

    def is_reported(finding: Column) -> Column:
        is_random = (
            _p_value_level(finding) >= lookup(thresholds, _stratum(finding))
            if thresholds
            else F.lit(False)
        )
        return (finding["kind"] != "random") | (is_random & ~finding["covered"])

    reported = F.transform(
        F.filter("secrets", is_reported), lambda finding: finding.dropFields("covered")
    )
    return scanned_df.withColumn("secrets", reported)


def _compute_stratum_thresholds(
    scanned_df: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Compute each stratum's threshold level. Collects a histogram of at most encodings x 31 lengths x levels rows."""
    token = F.col("token")
    tokens_df = scanned_df.select(F.explode("secrets").alias("token")).filter(
        token["kind"] == "random"
    )
    histograms = defaultdict(dict)
    for stratum, level, count in (
        tokens_df.groupBy(_stratum(token), _p_value_level(token)).count().collect()
    ):
        histograms[stratum][level] = count
    return {
        name: randomness.fdr_threshold_level(counts, false_discovery_rate)
        for name, counts in histograms.items()
    }


def _stratum(token: Column) -> Column:
    """Return the token's stratum key: its encoding and its power-of-two length bucket."""
    return F.concat_ws(
        " ", token["encoding"], F.length(F.bin(token["end"] - token["start"]))
    )


def _p_value_level(token: Column) -> Column:
    return F.floor(token["p_value"] * randomness.LEVELS)


def _find_candidate_secrets(texts: pa.Array) -> pa.Array:
    results = [[] for _ in range(len(texts))]
    for kind, pattern in SECRET_PATTERNS.items():
        for index, text in iter_matching_texts(texts, pattern):
            results[index] += _find_pattern_matches(text, kind)
    for index, text in iter_matching_texts(texts, TOKEN_PATTERN):
        results[index] += list(_find_random_tokens(text, results[index]))
    return pa.array(
        [
            sorted(findings, key=lambda finding: finding["start"])
            for findings in results
        ],
        pa.list_(FINDING_TYPE),
    )


def _find_pattern_matches(text: str, kind: str) -> Iterator[dict]:
    for match in re.finditer(SECRET_PATTERNS[kind], text, re.ASCII):
        value_start = match.start(match.lastindex or 0)
        if match.end() - value_start >= MIN_ASSIGNED_CHARACTERS:
            yield {
                "kind": kind,
                "start": match.start(),
                "end": match.end(),
                "value_start": value_start,
            }


def _find_random_tokens(text: str, pattern_matches: list[dict]) -> Iterator[dict]:
    """Yield tokens that meet the lowest threshold. Those `covered` by a pattern match are used only for calibration."""
    spans = sorted((finding["start"], finding["end"]) for finding in pattern_matches)
    running_max_end = [0, *accumulate((end for _, end in spans), max)]
    for match in re.finditer(TOKEN_PATTERN, text):
        token, (start, end) = match[0], match.span()
        if WORDS_OR_NUMBERS.fullmatch(token) or not (
            encoding := randomness.infer_encoding(token)
        ):
            continue
        p_value = randomness.randomness_p_value(token, randomness.ALPHABETS[encoding])
        if p_value * randomness.LEVELS >= 1:
            covered = (
                running_max_end[bisect_right(spans, start, key=lambda span: span[0])]
                >= end
            )
            span = {"kind": "random", "start": start, "end": end, "value_start": start}
            yield {**span, "encoding": encoding, "p_value": p_value, "covered": covered}

"""Sentence-based license detection.

Sentences containing legal keywords are normalized and mapped to known sentence identifiers, and the identifier
sequence is matched against ordered rules. See German et al., "A sentence-matching method for automatic
license identification of source code files" (2010).
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.license_rules import (
    LICENSE_CLASSES,
    GRANT_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)
from tillhouse.llm.rows import sanitized_text, with_struct_fields
from tillhouse.llm.runtime import batch_udf, iter_matching_texts

# Prefilter: sentences without any of these keywords are treated as unrelated to licensing.
LEGAL_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|©|rights\W+reserved|rechte\W+vorbehalten|droits\W+réservés|derechos\W+reservados"
    r"|permission|redistribution|warrant|liable|advertising|endorse|misrepresented|public\W+domain"
    r"|creative\W+commons|\bcc\W?(?:by|0)\b|\b[al]?gpl|\bgfdl"
)
# Matches a blank line, or terminal punctuation that does not follow an abbreviation or an initial.
SENTENCE_END_PATTERN = re.compile(
    r"""(?i)(?:(?<!\b[a-z])(?<!\binc)(?<!\bver)\.|[!?]|:(?=\r?\n))["')]?(?=\s)|\n[ \t\r*#/;-]*\n"""
)
UNKNOWN = "UNKNOWN"
UNKNOWN_GRANT = "UNKNOWN_GRANT"
KNOWN_SENTENCES = {
    name: re.compile(rf"\b(?:{pattern})\b")
    for name, pattern in SENTENCE_PATTERNS.items()
}

RESULT_TYPE = pa.struct(
    {
        "licenses": pa.list_(
            pa.struct({"license": pa.string(), "start": pa.int64(), "end": pa.int64()})
        ),
        "license_class": pa.string(),
        "license_sentences": pa.list_(pa.string()),
    }
)


class Sentence(NamedTuple):
    identifier: str
    start: int
    end: int


def scan_licenses(
    documents: DataFrame, rules: Sequence[LicenseRule] = RULES
) -> DataFrame:
    """Add the `licenses` (with code point spans), `license_class` and `license_sentences` columns.

    `license_class` is the most restrictive class in the text. A grant that matches no rule is classed as
    "unknown". Text with no grant, including null or empty text, is classed as "none". Each row is scanned
    independently and in full, so there is no shuffle and duplicate rows get identical results.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        results = [detect_licenses("", rules)] * len(texts)
        for row_idx, text in iter_matching_texts(texts, LEGAL_KEYWORD_PATTERN):
            results[row_idx] = detect_licenses(text, rules)
        return pa.array(results, RESULT_TYPE)

    return with_struct_fields(
        documents,
        batch_udf(documents.sparkSession, scan_batch, RESULT_TYPE)(sanitized_text()),
    )


def detect_licenses(text: str, rules: Sequence[LicenseRule] = RULES) -> dict:
    """Detect licenses in a single text and return a dict matching `RESULT_TYPE`."""
    sentences = list(_extract_legal_sentences(text))
    identifiers = [sentence.identifier for sentence in sentences]
    licenses, classes, pos = [], {"none"}, 0
    while pos < len(sentences):
        rule, end = next(
            ((rule, end) for rule in rules if (end := _match(rule, identifiers, pos))),
            (None, pos + 1),
        )
        if rule:
            licenses.append(
                {
                    "license": rule.license,
                    "start": sentences[pos].start,
                    "end": sentences[end - 1].end,
                }
            )
            classes.add(rule.license_class)
        elif identifiers[pos].endswith("_GRANT"):
            classes.add("unknown")
        pos = end
    return {
        "licenses": licenses,
        "license_class": max(classes, key=LICENSE_CLASSES.index),
        "license_sentences": identifiers,
    }


def normalize(sentence: str) -> str:
    """Normalize case, spelling, punctuation, line wrapping and comment markers."""
    text = (
        unicodedata.normalize("NFKC", sentence)
        .lower()
        .replace("licenc", "licens")
        .replace("©", " copyright ")
    )
    text = re.sub(r"(?<=\d)\+", " or later", re.sub(r"https?://\S+", " ", text))
    return " ".join(re.findall(r"[^\W_]+(?:(?<=\d)\.\d+)*", text))


def _extract_legal_sentences(text: str) -> Iterator[Sentence]:
    start = 0
    for end in [
        *(boundary.end() for boundary in SENTENCE_END_PATTERN.finditer(text)),
        len(text),
    ]:
        sentence = text[start:end]
        if re.search(LEGAL_KEYWORD_PATTERN, sentence):
            span = end - len(sentence.lstrip()), start + len(sentence.rstrip())
            yield from (
                Sentence(identifier, *span)
                for identifier in _match_known_sentences(normalize(sentence))
            )
        start = end


def _match_known_sentences(sentence: str) -> list[str]:
    """Return the matching sentence identifiers in text order. Several can match when periods are missing."""
    matches = []
    for identifier, pattern in KNOWN_SENTENCES.items():
        match = pattern.search(sentence)
        if match and all(
            match.end() <= start or end <= match.start() for start, end, _ in matches
        ):
            matches.append((*match.span(), identifier))
    if not matches:
        return [
            (
                UNKNOWN_GRANT
                if "licens" in sentence and re.search(GRANT_PATTERN, sentence)
                else UNKNOWN
            )
        ]
    return [identifier for *_, identifier in sorted(matches)]


def _match(rule: LicenseRule, identifiers: list[str], pos: int) -> int | None:
    """Return the exclusive end index if the rule matches at `pos`, otherwise None."""
    for step in rule.sentences.split():
        if pos < len(identifiers) and identifiers[pos] == step.rstrip("?"):
            pos += 1
        elif not step.endswith("?"):
            return None
    return pos

"""Vectorized extraction of dense toxicity features from batches of texts."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.runtime import from_byte_buffers, to_byte_buffers
from tillhouse.llm.words import Words

# Common abusive English terms, available without training. The primary lexicon is learned from the labels.
BUILTIN_LEXICONS = {
    "insult": "idiot idiots moron morons stupid dumb loser losers imbecile jerk pathetic worthless scum ugly",
    "profanity": "fuck fucking fucker shit bullshit bitch asshole bastard crap damn",
    "threat": "kill murder stab shoot strangle lynch die",
}
# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself you're u ur du dich dir dein deine tu toi vous votre tú usted ustedes vosotros"
# Map leetspeak digits and symbols back to letters, and remove punctuation used as padding in obfuscated words.
DEOBFUSCATION_TABLE = str.maketrans("013457@$!", "oieastasi", ".-_*")

EDGE_PUNCTUATION = string.punctuation + "“”‘’«»¿¡…"
SEPARATOR_TO_SPACE = np.frombuffer(
    bytes.maketrans(b',;:/"()[]{}<>', b" " * 13), np.uint8
)
REPEATED_LETTER_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)

# A term is either a whole word (length 0) or a fixed-length prefix, which also matches inflected forms.
TERM_LENGTHS = (0, 3, 4, 5, 6, 7, 8)
TIERS = {"strong": 0.6, "medium": 0.3, "weak": 0.1}
FULL_VOTE_WORDS = 150
NEARBY_WORDS = 4
PASSAGE_WORDS = 200

# Trees break ties between splits by feature order, so the most reliable features come first.
FEATURES = [
    *(
        f"{tier}_{metric}"
        for tier in TIERS
        for metric in ("density", "variety", "peak")
    ),
    *(f"{name}_density" for name in BUILTIN_LEXICONS),
    "weighted_density",
    "weighted_variety",
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "obfuscated_hit_rate",
    "log_words",
]


@dataclass(frozen=True)
class Lexicon:
    """Learned terms: a table of `length`, `term` and a `weight` between 0 and 1."""

    terms: pa.Table

    def weights(self, normalized_words: pa.Array) -> np.ndarray:
        """Return the maximum weight of the terms matching each word, or 0 if none match."""
        max_weights = np.zeros(len(normalized_words))
        for length in TERM_LENGTHS:
            terms = self.terms.filter(pc.field("length") == length)
            matched_weights = terms["weight"].take(
                pc.index_in(_prefixes(normalized_words, length), terms["term"])
            )
            max_weights = np.maximum(
                max_weights, matched_weights.fill_null(0).to_numpy()
            )
        return max_weights


def term_votes(examples: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per example and term, with the example's `label`, `fold` and weighted `vote` for the term.

    The vote is below 1 when the term is rare in the text, since long texts contain many terms by chance.
    """
    for batch in examples:
        words = _split_words(batch["text"])
        text_ids, word_ids = _distinct_pairs(words.owners(), words.index)
        normalized_words = _normalize_words(words.distinct)[0]
        vocab_sizes = np.bincount(text_ids)
        for length in TERM_LENGTHS:
            terms = _prefixes(normalized_words, length).dictionary_encode()
            pairs, counts = np.unique(
                text_ids << 32 | terms.indices.to_numpy()[word_ids], return_counts=True
            )
            pair_text_ids, pair_term_ids = np.divmod(pairs, 1 << 32)
            yield pa.record_batch(
                {
                    "length": np.full(len(pairs), length, np.int32),
                    "term": terms.dictionary.take(pair_term_ids),
                    "label": batch["label"].take(pair_text_ids),
                    "fold": batch["fold"].take(pair_text_ids),
                    "vote": np.minimum(
                        counts * FULL_VOTE_WORDS / vocab_sizes[pair_text_ids], 1
                    ),
                }
            )


def dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Compute one row of `FEATURES` per text, without truncation. A text with no words gets all zeros."""
    words = _split_words(texts)
    text_ids = words.owners()
    n_words = np.maximum(words.counts, 1)
    normalized_words, is_obfuscated = _normalize_words(words.distinct)
    weights = lexicon.weights(normalized_words)
    builtin_masks = {
        name: _is_in_terms(normalized_words, terms)
        for name, terms in BUILTIN_LEXICONS.items()
    }
    is_hit = np.logical_or.reduce([weights >= TIERS["medium"], *builtin_masks.values()])
    is_second_person = _is_in_terms(normalized_words, SECOND_PERSON)

    def find_positions(vocab_values: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.asarray(vocab_values, bool)[words.index])

    def sum_per_text(
        positions: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids[positions], values, len(texts))

    def compute_rate(vocab_values: np.ndarray) -> np.ndarray:
        positions = find_positions(vocab_values)
        return (
            sum_per_text(
                positions, np.asarray(vocab_values, float)[words.index[positions]]
            )
            / n_words
        )

    def compute_variety(vocab_values: np.ndarray) -> np.ndarray:
        positions = find_positions(vocab_values)
        matched_text_ids, word_ids = _distinct_pairs(
            text_ids[positions], words.index[positions]
        )
        return np.bincount(matched_text_ids, vocab_values[word_ids], len(texts))

    def count_in_window(
        anchors: np.ndarray, targets: np.ndarray, preceding: int, following: int
    ) -> np.ndarray:
        """Count `targets` in the same text, from `preceding` words before each anchor to `following` words after."""
        shifted_anchors, shifted_targets = (
            positions + text_ids[positions] * (preceding + following)
            for positions in (anchors, targets)
        )
        return np.searchsorted(
            shifted_targets, shifted_anchors + following, "right"
        ) - np.searchsorted(shifted_targets, shifted_anchors - preceding)

    def compute_peak(vocab_values: np.ndarray) -> np.ndarray:
        positions = find_positions(vocab_values)
        max_counts = np.zeros(len(texts))
        np.maximum.at(
            max_counts,
            text_ids[positions],
            count_in_window(positions, positions, 0, PASSAGE_WORDS),
        )
        return max_counts

    hits = find_positions(is_hit)
    columns = [
        *(
            metric(weights >= min_weight)
            for min_weight in TIERS.values()
            for metric in (compute_rate, compute_variety, compute_peak)
        ),
        *map(compute_rate, builtin_masks.values()),
        compute_rate(weights),
        compute_variety(weights) / np.sqrt(n_words),
        compute_rate(is_second_person),
        sum_per_text(
            hits,
            count_in_window(
                hits, find_positions(is_second_person), NEARBY_WORDS, NEARBY_WORDS
            )
            > 0,
        )
        / np.maximum(sum_per_text(hits), 1),
        compute_rate(
            pc.and_(
                pc.utf8_is_upper(words.distinct),
                pc.greater(pc.utf8_length(words.distinct), 2),
            )
        ),
        compute_rate(pc.match_substring_regex(words.distinct, "[!?]")),
        compute_rate(pc.invert(pc.utf8_is_alnum(words.distinct))),
        compute_rate(is_obfuscated),
        compute_rate(is_obfuscated & is_hit),
        np.log1p(words.counts),
    ]
    return np.column_stack(columns)


def _split_words(texts: pa.Array) -> Words:
    data, offsets = to_byte_buffers(texts)
    return Words.of(
        from_byte_buffers(SEPARATOR_TO_SPACE[data], offsets).view(pa.string())
    )


def _prefixes(normalized_words: pa.Array, length: int) -> pa.Array:
    return (
        pc.utf8_slice_codeunits(normalized_words, 0, length)
        if length
        else normalized_words
    )


def _normalize_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase, trim punctuation and deobfuscate each word. Also return a mask of the obfuscated words."""
    trimmed = pc.utf8_ltrim(
        pc.utf8_rtrim(pc.utf8_lower(words), EDGE_PUNCTUATION),
        EDGE_PUNCTUATION.replace("$", ""),
    )
    maybe_obfuscated = pc.or_(
        pc.invert(pc.utf8_is_alpha(trimmed)),
        pc.match_substring_regex(trimmed, REPEATED_LETTER_PATTERN),
    )
    normalized = pc.replace_with_mask(
        trimmed,
        maybe_obfuscated,
        pa.array(
            map(_deobfuscate, trimmed.filter(maybe_obfuscated).to_pylist()), pa.string()
        ),
    )
    return normalized, np.asarray(pc.not_equal(normalized, trimmed), bool)


def _deobfuscate(word: str) -> str:
    return (
        re.sub(r"(.)\1\1+", r"\1", word.translate(DEOBFUSCATION_TABLE))
        if any(map(str.isalpha, word))
        else word
    )


def _is_in_terms(normalized_words: pa.Array, terms: str) -> np.ndarray:
    return np.asarray(pc.is_in(normalized_words, pa.array(terms.split())), bool)


def _distinct_pairs(
    text_ids: np.ndarray, word_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_ids << 32 | word_ids)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], 1 << 32)

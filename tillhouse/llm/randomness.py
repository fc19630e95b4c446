"""Statistical tests of whether a string is a uniform random sample from its encoding's alphabet."""

from __future__ import annotations

import math
import statistics
from collections import Counter
from collections.abc import Callable, Mapping
from functools import cache
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

BASE62 = digits + ascii_uppercase + ascii_lowercase
# Alphabets of common key encodings, smallest first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": BASE62,
    "base64": BASE62 + "+/",
    "base64url": BASE62 + "-_",
}
# Number of equal-width p-value bins (levels). Strings in the lowest bin are never classified as random.
LEVELS = 100
# When estimating the number of random strings, all strings at or above this level are assumed to be random.
BASELINE_LEVEL = 20


def infer_encoding(token: str) -> str | None:
    """Return the name of the smallest alphabet containing every character of `token`, or None."""
    return next(
        (name for name, alphabet in ALPHABETS.items() if not token.strip(alphabet)),
        None,
    )


def randomness_p_value(token: str, alphabet: str) -> float:
    """Combine all tests with Fisher's method. The p-value is uniform for random strings and near 0 otherwise."""
    p_values = (
        uniformity_test(token, alphabet),
        uniformity_test(token, alphabet, _vowel_case_class),
        runs_test(token),
        serial_correlation_test(token, alphabet),
    )
    return chi_squared_p_value(
        -2 * sum(math.log(max(p, 1e-300)) for p in p_values), 2 * len(p_values)
    )


def uniformity_test(
    token: str, alphabet: str, cell: Callable[[str], str] = str
) -> float:
    """Run a chi-squared test on character counts. Grouping characters by `cell` adds power on short strings."""
    observed = Counter(map(cell, token))
    expected = _expected_proportions(alphabet, cell)
    statistic = sum(
        count**2 / (len(token) * expected[name]) for name, count in observed.items()
    ) - len(token)
    return chi_squared_p_value(max(statistic, 0), len(expected) - 1)


def runs_test(token: str) -> float:
    """Test whether digits, uppercase and lowercase letters alternate as often as in a random permutation of `token`."""
    classes = [_case_class(character) for character in token]
    length = len(token)
    squares, cubes = (
        sum(count**power for count in Counter(classes).values()) for power in (2, 3)
    )
    runs = 1 + sum(previous != current for previous, current in pairwise(classes))
    variance = (
        squares * (squares + length * (length + 1)) - 2 * length * cubes - length**3
    ) / (length**3 - length**2)
    return (
        _two_sided_p_value((runs - length - 1 + squares / length) / math.sqrt(variance))
        if variance
        else 1.0
    )


def serial_correlation_test(token: str, alphabet: str) -> float:
    """Test for lag-1 autocorrelation in the alphabet indices of the token's characters."""
    if len(set(token)) == 1:
        return 0.0
    values = [alphabet.index(character) for character in token]
    correlation = statistics.correlation(values, values[1:] + values[:1])
    return _two_sided_p_value(
        (correlation + 1 / (len(token) - 1)) * math.sqrt(len(token))
    )


def chi_squared_p_value(statistic: float, degrees_of_freedom: int) -> float:
    """Return the upper-tail probability, using the Wilson-Hilferty cube-root approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    return (
        math.erfc(
            ((statistic / degrees_of_freedom) ** (1 / 3) - 1 + variance)
            / math.sqrt(2 * variance)
        )
        / 2
    )


def fdr_threshold_level(counts: Mapping[int, int], false_discovery_rate: float) -> int:
    """Return the minimum p-value level at which strings are reported as random, given the count per level.

    Random strings are uniformly distributed across levels, so their count per level is estimated from the high
    levels, as in Storey's "A direct approach to false discovery rates" (2002). Any excess counts as false discoveries.
    """

    def count_at_or_above(min_level: int) -> int:
        return sum(count for level, count in counts.items() if level >= min_level)

    random_per_level = (count_at_or_above(BASELINE_LEVEL) + 1) / (
        LEVELS - BASELINE_LEVEL
    )
    return next(
        level
        for level in range(1, BASELINE_LEVEL + 1)
        if random_per_level * (LEVELS - level)
        >= (1 - false_discovery_rate) * count_at_or_above(level)
    )


def _two_sided_p_value(z_score: float) -> float:
    return math.erfc(abs(z_score) / math.sqrt(2))


@cache
def _expected_proportions(
    alphabet: str, cell: Callable[[str], str]
) -> dict[str, float]:
    return {
        name: count / len(alphabet)
        for name, count in Counter(map(cell, alphabet)).items()
    }


def _case_class(character: str) -> str:
    return (
        "small"
        if character.islower()
        else "capital" if character.isupper() else "other"
    )


def _vowel_case_class(character: str) -> str:
    return "small vowel" if character in "aeiou" else _case_class(character)

"""Generate type- and format-preserving surrogates for PII entities from a secret key."""

from __future__ import annotations

import hmac
import random
import re
import unicodedata
from collections.abc import Sequence
from datetime import date
from functools import cache, lru_cache
from string import ascii_uppercase, digits

from tillhouse.llm.pii_entities import (
    GIVEN_NAMES,
    NAME_GROUPS,
    NAME_PARTICLES,
    STREET_WORDS,
    infer_date_format,
    iban_remainder,
    luhn_remainder,
)

# Fall back to a placeholder tag after this many rejected attempts. Only happens when a format is nearly out of values.
MAX_ATTEMPTS = 12
# A large corpus contains every value of these kinds, so they are permuted among themselves to avoid collisions.
PERMUTED_KINDS = ("given_name", "birth_date")

# Vowels and consonants of the Latin, Cyrillic and Greek scripts; a letter is replaced by one from the same set.
LETTER_SETS = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчш",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
)
# Gender-marking suffixes of given names, patronymics and surnames.
GENDER_ENDING = re.compile(
    r"(?<=..)(?:[ое]в(?:а|на|ич)?|ина?|ская|ский|[ая]|[oe]va?|sk[ai]|son|dóttir|ette|ine|[ao]|ου|[οηα]ς|[ηα])$"
)
# Tokenizes an address into common address words, the house number's first digit, and single characters.
STREET_PARTS = re.compile(
    rf"(?P<common>(?:{STREET_WORDS['german']})\b|\b(?:{'|'.join(STREET_WORDS.values()).lower()}|{NAME_PARTICLES})\b)"
    r"|(?P<leading>\b\d)|."
)
# International calling codes: match known one- and two-digit codes, otherwise three digits.
CALLING_CODE = re.compile(
    r"\+(?:7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})0?"
)
OCTETS_BY_LENGTH = {1: range(1, 10), 2: range(10, 100), 3: range(100, 224)}


class KeyedRandom:
    """A deterministic random generator seeded from a key and a context, unpredictable without the key."""

    def __init__(self, key: bytes, *context: object):
        self.seed = hmac.digest(key, "\0".join(map(str, context)).encode(), "sha256")
        self._source = random.Random(self.seed)

    def pick(self, options: Sequence) -> str:
        return str(options[int(self._source.random() * len(options))])

    def like(self, text: str) -> str:
        """Randomize digits and letters, preserving script, vowel/consonant class and all other characters."""
        return "".join(self.pick(_similar_characters(character)) for character in text)


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Generate an entity's surrogate in the canonical form of its kind. Each `attempt` draws a new candidate."""
    rng = KeyedRandom(key, kind, value, attempt)
    if attempt >= MAX_ATTEMPTS:
        return f"[{kind}-{rng.seed[:10].hex()}]"
    match kind:
        case "given_name":
            return _cyclic_permutation(key, tuple(GIVEN_NAMES[NAME_GROUPS[value]]))[
                value
            ]
        case "birth_date":
            # Preserve the year so that ages mentioned in the text remain correct.
            return _cyclic_permutation(key, _dates_in_year(int(value[:4])))[value]
        case "name":
            stem = GENDER_ENDING.sub("", value)
            return rng.like(stem) + value[len(stem) :]
        case "street":
            return STREET_PARTS.sub(
                lambda part: part["common"]
                or (rng.pick(digits[1:]) if part["leading"] else rng.like(part[0])),
                value,
            )
        case "email":
            # Addresses that share a domain get the same surrogate domain. It is reserved, so mail is undeliverable.
            local_part, domain = value.rsplit("@", 1)
            return f"{rng.like(local_part)}@{KeyedRandom(key, 'domain', domain).like('nominate')}.example.org"
        case "phone" if code := CALLING_CODE.match(value):
            return code[0] + rng.pick(digits[1:]) + rng.like(value[code.end() + 1 :])
        case "phone":
            return (
                rng.pick(range(200, 1000))
                + rng.pick(range(200, 1000))
                + rng.like(value[6:])
            )
        case "card":
            payload = value[0] + rng.like(value[1:-1])
            return payload + str(-luhn_remainder(f"{payload}0") % 10)
        case "iban":
            account = rng.like(value[4:])
            return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02d}{account}"
        case "ssn":
            return (
                rng.pick(range(100, 666))
                + rng.pick(range(10, 100))
                + rng.pick(range(1000, 10000))
            )
        case "ipv4":
            return ".".join(
                rng.pick(OCTETS_BY_LENGTH[len(octet)]) for octet in value.split(".")
            )
        case "ipv6":
            return value[0] + re.sub(
                "[^:]", lambda _: rng.pick(digits + "abcdef"), value[1:]
            )
        case "mac":
            # The 02 prefix marks a locally administered address, which is not assigned to any manufacturer.
            return "02" + "".join(rng.pick(digits + "ABCDEF") for _ in value[2:])
    raise ValueError(f"no surrogate for {kind}")


def match_formatting(original: str, kind: str, surrogate: str) -> str:
    """Format a surrogate to match the case, spacing and punctuation of the original mention."""
    if surrogate.startswith("["):
        return surrogate
    if kind == "birth_date":
        return date.fromisoformat(surrogate).strftime(infer_date_format(original))
    if kind == "street":
        word_pairs = zip(original.split(" "), surrogate.split(" "))
        return " ".join(
            new.title() if old[0].isupper() else new for old, new in word_pairs
        )
    if kind in ("phone", "card", "iban", "ssn", "mac"):
        # Fill from the right to preserve a leading "+1", which is not part of the canonical value.
        remaining = list(
            filter(str.isalnum, surrogate.lower() if original.islower() else surrogate)
        )
        return "".join(
            remaining.pop() if remaining and character.isalnum() else character
            for character in original[::-1]
        )[::-1]
    if original.isupper():
        return surrogate.upper()
    return surrogate.title() if kind in ("given_name", "name") else surrogate


@lru_cache(maxsize=256)
def _cyclic_permutation(key: bytes, members: tuple[str, ...]) -> dict[str, str]:
    """Map each member to its cyclic predecessor in HMAC order, giving a one-to-one mapping with no fixed points."""
    ordered = sorted(
        members, key=lambda member: hmac.digest(key, member.encode(), "sha256")
    )
    return {member: ordered[index - 1] for index, member in enumerate(ordered)}


@lru_cache(maxsize=256)
def _dates_in_year(year: int) -> tuple[str, ...]:
    days = range(date(year, 1, 1).toordinal(), date(year + 1, 1, 1).toordinal())
    return tuple(date.fromordinal(day).isoformat() for day in days)


@cache
def _similar_characters(character: str) -> str:
    base = unicodedata.normalize("NFD", character)[0]
    for charset in (digits, ascii_uppercase, *LETTER_SETS):
        if base in charset:
            return charset
    if not character.isalnum():
        return character
    candidates = map(chr, range(ord(character) & ~0x7F, (ord(character) | 0x7F) + 1))
    return "".join(
        other
        for other in candidates
        if _script_and_category(other) == _script_and_category(character)
    )


def _script_and_category(character: str) -> tuple[str, str]:
    return unicodedata.name(character, "").partition(" ")[0], unicodedata.category(
        character
    )

"""Detect PII in text. Mentions of the same entity are normalized to the same `value` regardless of formatting."""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple

# Common given names by script and gender. Names that are also common words are excluded.
GIVEN_NAMES = {
    ("latin", "female"): (
        "alice barbara camille carmen charlotte claudia elizabeth emily emma fatima hannah isabel jennifer jessica "
        "julia karen laura linda lucia margaret maria marie mary monika nathalie olivia patricia priya sabine sarah "
        "sophie susan ursula"
    ).split(),
    ("latin", "male"): (
        "ahmed andrew antonio carlos charles daniel david george jacques james javier john joseph juan klaus lukas "
        "manuel matthew michael miguel nicolas paul peter philippe pierre rahul richard robert stefan steven thomas "
        "william wolfgang"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "анна екатерина елена ирина мария наталья ольга светлана татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "александр алексей андрей владимир дмитрий иван михаил николай сергей".split(),
    ("greek", "female"): "αγγελική βασιλική ελένη κατερίνα μαρία σοφία".split(),
    (
        "greek",
        "male",
    ): "γεώργιος δημήτριος ιωάννης κωνσταντίνος νικόλαος παναγιώτης".split(),
}
NAME_GROUPS = {name: group for group, names in GIVEN_NAMES.items() for name in names}
TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr|Sra"
# Particles that appear in person and street names.
NAME_PARTICLES = "van|von|der|den|de|del|des|du|da|di|la|le|bin|al"
# Street types by address format: "12 Baker Street", "Bäckerstraße 12", "12 rue Baker", "Calle Baker 12".
STREET_WORDS = {
    "english": "Street|St|Avenue|Ave|Road|Rd|Lane|Boulevard|Blvd",
    "german": "straße|strasse|gasse|allee|platz",
    "french": "rue|avenue|boulevard|impasse|quai",
    "spanish": "Calle|Avenida|Paseo|Plaza",
}
# A date is treated as PII only after one of these cues. Its separator determines the field order.
BIRTH_CUES = (
    "born",
    "born on",
    "dob",
    "dob:",
    "birth:",
    "birthday:",
    "geboren am",
    "né le",
    "née le",
    "nació el",
)
DATE_FORMATS = {"-": "%Y-%m-%d", ".": "%d.%m.%Y", "/": "%m/%d/%Y"}

# Uppercase letters of the Latin, Greek and Cyrillic scripts.
UPPERCASE_LETTER = f"[{''.join(filter(str.isupper, map(chr, range(0x530))))}]"
LETTER = r"[^\W\d_]"
NAME_WORD = rf"\b(?!(?:{TITLES})\b)(?={UPPERCASE_LETTER}(?:'{LETTER})?{LETTER}){LETTER}+(?:-{LETTER}+|'{LETTER}{{2,}})*\b"
# One to three name words, each preceded by a space and optional initials or particles.
NAME_WORDS = (
    rf"(?: (?:{UPPERCASE_LETTER}\. ?|(?:{NAME_PARTICLES}) ){{0,3}}{NAME_WORD}){{1,3}}"
)
AFTER_BIRTH_CUE = "|".join(rf"(?<=\b{cue} )" for cue in BIRTH_CUES)
OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
HEX_GROUP = "[0-9A-Fa-f]{1,4}"
# If several kinds match at the same position, the first one listed takes precedence.
PATTERNS_BY_KIND = {
    "email": r"(?<![\w.%+-])[\w.%+-]+@(?:[\w-]+\.)+[^\W\d_]{2,}",
    "iban": r"\b[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4})(?: \d[A-Z0-9]{3}){1,6}(?: \d{1,3})?)\b",
    "ipv4": rf"(?<!\d\.)\b{OCTET}(?:\.{OCTET}){{3}}\b(?!\.\d)",
    "mac": r"(?<![0-9A-Fa-f]{2}[:-])\b[0-9A-Fa-f]{2}(?:(?::[0-9A-Fa-f]{2}){5}|(?:-[0-9A-Fa-f]{2}){5})\b(?![:-]\w)",
    "ipv6": rf"(?<!:)\b[23fF][0-9A-Fa-f]{{3}}(?:(?::{HEX_GROUP}){{7}}|(?::{HEX_GROUP})*:(?::{HEX_GROUP})+)\b",
    "card": r"(?<!\d\.)(?<!\+)\b(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{5})\b(?!\.\d)",
    "ssn": r"(?<!-)\b\d{3}-\d\d-\d{4}\b(?!-\d)",
    "phone": (
        r"(?<![\w+])(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+1(?:[ .-]?\d){10}"
        r"|\+[2-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){7,12})\b"
    ),
    "birth_date": rf"(?=\d)(?i:{AFTER_BIRTH_CUE})(?a:[12]\d{{3}}-\d\d-\d\d|\d\d?[./]\d\d?[./][12]\d{{3}})\b",
    "street": (
        rf"\b(?:[0-9]{{1,5}}(?:{NAME_WORDS} (?:{STREET_WORDS['english']})|,? (?:{STREET_WORDS['french']}){NAME_WORDS})"
        rf"|(?:{UPPERCASE_LETTER}{LETTER}+(?:{STREET_WORDS['german']})|(?:{STREET_WORDS['spanish']}){NAME_WORDS},?)"
        r" [0-9]{1,4})\b"
    ),
}
UNICODE_KINDS = ("email", "birth_date", "street")
IDENTIFIER_PATTERN = re.compile(
    "|".join(
        f"(?P<{kind}>(?{'u' if kind in UNICODE_KINDS else 'a'}:{pattern}))"
        for kind, pattern in PATTERNS_BY_KIND.items()
    )
)
CAPITALIZED_GIVEN_NAMES = "|".join(map(str.title, NAME_GROUPS))
PERSON_PATTERN = re.compile(
    rf"\b(?={UPPERCASE_LETTER})(?:(?:{TITLES})\.?|{CAPITALIZED_GIVEN_NAMES})(?=({NAME_WORDS}))"
)
# Much cheaper prefilters that match every text containing an identifier or a person name, respectively.
IDENTIFIER_PREFILTER = r"[@0-9]|::|[:-][A-Fa-f]{1,4}[:-]"
PERSON_PREFILTER = rf"(?:{TITLES})\.? |(?:{CAPITALIZED_GIVEN_NAMES}) "
CANDIDATE_LINE_PATTERN = re.compile(rf"^.*?(?:{IDENTIFIER_PREFILTER}).*", re.MULTILINE)


class Mention(NamedTuple):
    start: int
    end: int
    kind: str
    value: str


def find_mentions(text: str) -> list[Mention]:
    """Return PII mentions in text order, resolving overlaps by keeping the leftmost-longest match."""
    mentions = []
    for mention in sorted(
        [*_find_identifiers(text), *_find_names(text)], key=lambda m: (m.start, -m.end)
    ):
        if not mentions or mentions[-1].end <= mention.start:
            mentions.append(mention)
    return mentions


def luhn_remainder(number: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + pos % 2), 10))
            for pos, digit in enumerate(reversed(number))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def infer_date_format(date_str: str) -> str:
    """Infer the `strftime` format of a date. Slash-separated dates are month-first unless the first field exceeds 12."""
    first_field, separator = re.match(r"(\d+)(.)", date_str).groups()
    return (
        "%d/%m/%Y"
        if separator == "/" and int(first_field) > 12
        else DATE_FORMATS[separator]
    )


def _find_identifiers(text: str) -> Iterator[Mention]:
    for line in CANDIDATE_LINE_PATTERN.finditer(text):
        for match in IDENTIFIER_PATTERN.finditer(text, *line.span()):
            if value := _normalize_identifier(match.lastgroup, match[0]):
                yield Mention(*match.span(), match.lastgroup, value)


def _normalize_identifier(kind: str, raw_value: str) -> str | None:
    """Return the canonical form of an identifier, or None if it fails validation."""
    if kind in ("email", "ipv4", "ipv6", "street"):
        return raw_value.lower()
    if kind == "birth_date":
        try:
            return (
                datetime.strptime(raw_value, infer_date_format(raw_value))
                .date()
                .isoformat()
            )
        except ValueError:
            return None
    value = "".join(filter(str.isalnum, raw_value)).upper()
    if kind == "phone":
        return (
            f"+{value}"
            if raw_value.startswith("+") and value[0] != "1"
            else value[-10:]
        )
    if kind == "card":
        return value if value[0] in "23456" and not luhn_remainder(value) else None
    return None if kind == "iban" and iban_remainder(value) != 1 else value


def _find_names(text: str) -> Iterator[Mention]:
    """Detect people by title or full name, then yield every occurrence of each name part in the text.

    The kind depends only on the word, so a word maps to the same entity in every text and position.
    """
    name_parts = {
        word.lower()
        for person in PERSON_PATTERN.finditer(text)
        for word in re.findall(NAME_WORD, person[0] + person[1])
    }
    for match in re.finditer(NAME_WORD, text) if name_parts else ():
        if (value := match[0].lower()) in name_parts:
            yield Mention(
                *match.span(), "given_name" if value in NAME_GROUPS else "name", value
            )

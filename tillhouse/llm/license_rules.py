"""Sentence patterns for well-known licence notices, and rules that map sentence sequences to licences.

Sentence patterns apply to normalised text: lower case, American spelling, and single spaces in place of all
punctuation except the dots in version numbers. Licences are named by their SPDX identifiers.
"""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive.
LICENSE_CLASSES = (
    "none",
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)


class LicenseRule(NamedTuple):
    """A sequence of sentences that identifies a licence. Sentence names ending in "?" are optional."""

    license: str
    license_class: str
    sentences: str


def _version_pattern(version: str) -> str:
    """Build a regex that matches a version number with an optional trailing ".0"."""
    digits = version.removesuffix(".0").replace(".", r"\.")
    return rf"(?:version |ver |v ?)?{digits}(?:\.0)?(?![.\d])"


GRANT_PATTERN = r"(?:licensed|released|distributed|available|provided|published|governed|covered) (?:under|by)"
LICENSE_PREFIX_PATTERN = rf"(?:{GRANT_PATTERN} (?:the terms of )?(?:the |an? )?|license identifier |license )"

GNU_FAMILIES = {
    "AGPL": (r"(?:gnu )?affero general public license|agpl", "copyleft", ["3.0"]),
    "LGPL": (
        r"(?:gnu )?(?:lesser|library) general public license|lgpl",
        "weak_copyleft",
        ["2.0", "2.1", "3.0"],
    ),
    "GPL": (r"gnu general public license|gpl", "copyleft", ["1.0", "2.0", "3.0"]),
    "GFDL": (r"gnu free documentation license|gfdl", "copyleft", ["1.1", "1.2", "1.3"]),
}
CC_ELEMENTS = {
    "BY": "by|attribution",
    "NC": "nc|non ?commercial",
    "SA": "sa|share ?alike",
    "ND": r"nd|no ?deriv\w+",
}
CC_CLASSES = {
    "BY-NC-ND": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC": "restricted",
    "BY-ND": "restricted",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
CC_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]


def _build_gnu_notices() -> dict[str, tuple[str, str]]:
    separator = r"(?: [al]?gpl)?(?: as published by the free software foundation)?(?: either)? ?"
    notices = {}
    for family, (name, license_class, versions) in GNU_FAMILIES.items():
        notices |= {
            f"{family}-{v}": (
                f"(?:{name}){separator}{_version_pattern(v)}",
                license_class,
            )
            for v in versions
        }
        notices[family] = (
            f"{LICENSE_PREFIX_PATTERN}(?:gnu )?(?:{name})",
            license_class,
        )
    return notices


def _build_creative_commons_notices() -> dict[str, tuple[str, str]]:
    notices = {}
    for terms, license_class in CC_CLASSES.items():
        name = "(?:cc|creative commons) " + " ".join(
            f"(?:{CC_ELEMENTS[element]})" for element in terms.split("-")
        )
        notices |= {
            f"CC-{terms}-{v}": (
                f"{name}(?: license)? {_version_pattern(v)}",
                license_class,
            )
            for v in CC_VERSIONS
        }
        notices[f"CC-{terms}"] = (LICENSE_PREFIX_PATTERN + name, license_class)
    return notices


# Sentences that identify a licence on their own, as {licence: (pattern, licence class)}.
NOTICES = {
    "Apache-2.0": (
        rf"apache(?: software)?(?: license)? {_version_pattern('2.0')}",
        "permissive",
    ),
    "MIT": (
        rf"{LICENSE_PREFIX_PATTERN}mit(?: license)?|^(?:the )?mit license",
        "permissive",
    ),
    "ISC": (rf"{LICENSE_PREFIX_PATTERN}isc(?: license)?|^isc license", "permissive"),
    "BSD-3-Clause": (
        r"bsd 3 clause|(?:3 clause|new|modified) bsd license",
        "permissive",
    ),
    "BSD-2-Clause": (r"bsd 2 clause|(?:2 clause|simplified) bsd license", "permissive"),
    "BSL-1.0": (
        rf"(?:boost software license|bsl) {_version_pattern('1.0')}",
        "permissive",
    ),
    "MPL-2.0": (
        rf"(?:mozilla public license|mpl) {_version_pattern('2.0')}",
        "weak_copyleft",
    ),
    "EPL-1.0": (
        rf"(?:eclipse public license|epl) {_version_pattern('1.0')}",
        "weak_copyleft",
    ),
    "EPL-2.0": (
        rf"(?:eclipse public license|epl) {_version_pattern('2.0')}",
        "weak_copyleft",
    ),
    "CC0-1.0": (
        rf"{LICENSE_PREFIX_PATTERN}cc0|cc0 1\.0|creative commons zero",
        "public_domain",
    ),
    "Unlicense": (
        rf"unencumbered software released into the public domain|{LICENSE_PREFIX_PATTERN}unlicense",
        "public_domain",
    ),
    "LicenseRef-Public-Domain": (
        r"(?:released|placed|dedicated) (?:into|in|to) the public domain",
        "public_domain",
    ),
    **_build_gnu_notices(),
    **_build_creative_commons_notices(),
}

# If two patterns match the same text, the one listed first takes precedence.
SENTENCE_PATTERNS = {
    "DENIAL": rf"(?:not|never|no longer) {GRANT_PATTERN}.*",
    **{name: pattern for name, (pattern, _) in NOTICES.items()},
    "OR_LATER": r"or (?:at your option )?(?:any )?later",
    "RIGHTS_RESERVED": "all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados",
    "MIT_GRANT": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "MIT_CONDITION": r"the above copyright notice and this permission notice (?:\w+ ){0,6}shall be included",
    "ISC_GRANT": r"permission to use copy modify and (?:or )?distribute this software for any purpose",
    "ISC_CONDITION": r"provided that the above copyright notice and this permission notice appear in all copies",
    "BSD_GRANT": r"redistribution and use in source and binary forms with or without modification are permitted",
    "BSD_SOURCE": r"redistributions? of source code must retain the (?:above )?copyright notice",
    "BSD_BINARY": r"redistributions? in binary form must reproduce the (?:above )?copyright notice",
    "BSD_ADVERTISING": r"all advertising materials mentioning features or use of this software must display",
    "BSD_ENDORSEMENT": r"be used to endorse or promote products derived from this software",
    "ZLIB_GRANT": r"permission is granted to anyone to use this software for any purpose including commercial",
    "ZLIB_ORIGIN": r"the origin of this software must not be misrepresented",
    "NO_WARRANTY": r"is provided (?:\w+ ){0,10}as is|on an as is basis|without any warranty",
    "NO_LIABILITY": r"in no event (?:shall|will) (?:\w+ ){1,12}liable",
    "COPYRIGHT": r"copyright (?:c )?(?:19|20)\d\d",
}

BSD_CLAUSES = "BSD_GRANT BSD_SOURCE BSD_BINARY"
DISCLAIMER = "NO_WARRANTY? NO_LIABILITY?"

# At each sentence the first matching rule wins, so list a rule before any rule that matches a prefix of it.
RULES = [
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        f"{BSD_CLAUSES} BSD_ADVERTISING BSD_ENDORSEMENT {DISCLAIMER}",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", f"{BSD_CLAUSES} BSD_ENDORSEMENT {DISCLAIMER}"
    ),
    LicenseRule("BSD-2-Clause", "permissive", f"{BSD_CLAUSES} {DISCLAIMER}"),
    LicenseRule(
        "MIT", "permissive", f"MIT? COPYRIGHT? MIT_GRANT MIT_CONDITION {DISCLAIMER}"
    ),
    LicenseRule("MIT-0", "permissive", "MIT_GRANT NO_WARRANTY NO_LIABILITY?"),
    LicenseRule(
        "ISC", "permissive", f"ISC? COPYRIGHT? ISC_GRANT ISC_CONDITION {DISCLAIMER}"
    ),
    LicenseRule("0BSD", "permissive", "ISC_GRANT NO_WARRANTY NO_LIABILITY?"),
    LicenseRule("Zlib", "permissive", f"{DISCLAIMER} ZLIB_GRANT ZLIB_ORIGIN"),
    *(
        LicenseRule(
            f"{family}-{version}-{scope}", license_class, f"{family}-{version} {suffix}"
        )
        for family, (_, license_class, versions) in GNU_FAMILIES.items()
        for version in versions
        for scope, suffix in (("or-later", "OR_LATER"), ("only", ""))
    ),
    *(
        LicenseRule(name, license_class, name)
        for name, (_, license_class) in NOTICES.items()
    ),
]
# "All rights reserved" directly before a licence is part of its notice. On its own, it marks the text as proprietary.
RULES = [
    *(rule._replace(sentences=f"RIGHTS_RESERVED? {rule.sentences}") for rule in RULES),
    LicenseRule("LicenseRef-All-Rights-Reserved", "proprietary", "RIGHTS_RESERVED"),
]

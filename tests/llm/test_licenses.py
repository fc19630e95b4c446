"""Tests for license detection across notice formats. All copyright holders are fictional."""

import pytest

from tests.comparing import collect_rows
from tests.llm.corpus import (
    make_documents,
    preserves_conflicting_columns,
    read_table_by_id,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.license_rules import RULES, SENTENCE_PATTERNS
from tillhouse.llm.licenses import detect_licenses, scan_licenses

BSD_GRANT = """ * Copyright (c) 2011 Example Inc. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY = " * 2. Redistributions in binary form must reproduce the above\n *    copyright notice.\n"
BSD_ENDORSEMENT = " * 3. No name may be used to endorse or promote products derived from this software.\n"
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to use it. "
MIT_CONDITION = "The above copyright notice and this permission notice shall be included in all copies. "
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GNU_NOTICE_TEMPLATE = """# You can redistribute it under the terms of the GNU {} Public License as
# published by the Free Software Foundation; either version {} of the License{}."""


@pytest.mark.parametrize(
    ("text", "licenses", "license_class"),
    [
        (BSD_GRANT + BSD_SOURCE + BSD_BINARY, ["BSD-2-Clause"], "permissive"),
        (
            BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_ENDORSEMENT + WARRANTY_DISCLAIMER,
            ["BSD-3-Clause"],
            "permissive",
        ),
        (MIT_GRANT + MIT_CONDITION + WARRANTY_DISCLAIMER, ["MIT"], "permissive"),
        (
            f"MIT License\n\n© 2020 A. Author\n\n{MIT_GRANT}{MIT_CONDITION}",
            ["MIT"],
            "permissive",
        ),
        (MIT_GRANT + WARRANTY_DISCLAIMER, ["MIT-0"], "permissive"),
        (MIT_CONDITION + MIT_GRANT, [], "unknown"),
        (
            GNU_NOTICE_TEMPLATE.format(
                "General", 2, ", or (at your option) any later version"
            ),
            ["GPL-2.0-or-later"],
            "copyleft",
        ),
        (
            GNU_NOTICE_TEMPLATE.format("Lesser General", 2.1, ""),
            ["LGPL-2.1-only"],
            "weak_copyleft",
        ),
        ("// SPDX-License-Identifier: AGPL-3.0+", ["AGPL-3.0-or-later"], "copyleft"),
        (
            "Subject to the terms of the Mozilla Public Licence, v. 2.0.",
            ["MPL-2.0"],
            "weak_copyleft",
        ),
        (
            "Creative Commons Attribution-NonCommercial-ShareAlike 3.0",
            ["CC-BY-NC-SA-3.0"],
            "restricted",
        ),
        (
            "Released under the MIT License. Images: CC BY-SA 4.0.",
            ["MIT", "CC-BY-SA-4.0"],
            "copyleft",
        ),
        ("Tous droits réservés.", ["LicenseRef-All-Rights-Reserved"], "proprietary"),
        ("Licensed under the Example Friendly License.", [], "unknown"),
        ("This is not licensed under the MIT License.", [], "none"),
        ("She studied at MIT and has a driving licence.", [], "none"),
    ],
)
def test_detects_licenses_from_ordered_sentences(text, licenses, license_class):
    result = detect_licenses(text)
    assert (
        [match["license"] for match in result["licenses"]],
        result["license_class"],
    ) == (licenses, license_class)


def test_rules_reference_only_defined_sentence_patterns():
    assert {
        name.rstrip("?") for rule in RULES for name in rule.sentences.split()
    } <= SENTENCE_PATTERNS.keys()


def test_scans_full_text_of_edge_case_rows(spark):
    notice = "Released under the MIT License."
    texts = [None, "", notice, notice, "Plain 🙂 prose. " * 50_000 + notice + "\nMore."]
    rows = collect_rows(
        scan_licenses(
            with_conflicting_columns(
                make_documents(spark, texts, [None, 1, 2, 2, 3]), "licenses"
            )
        )
    )
    assert len(rows) == 5 and preserves_conflicting_columns(rows)
    for row in rows:
        assert [
            row["text"][span["start"] : span["end"]] for span in row["licenses"]
        ] == [notice] * bool(row["text"])
        assert row["license_class"] == ("permissive" if row["text"] else "none")
    assert scan_licenses(make_documents(spark, [])).isEmpty()


def test_detects_all_sample_notices_without_false_positives(spark, sample):
    license_by_phrase = {
        "Apache License": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "GNU General": "GPL-3.0-only",
        "All rights": "LicenseRef-All-Rights-Reserved",
        "MIT License": "MIT",
    }
    assert {
        row["doc_id"]: row["license_ids"]
        for row in collect_rows(queries.license_report(spark, sample))
    } == {
        doc_id: ",".join(
            license_id
            for phrase, license_id in license_by_phrase.items()
            if phrase in row["text"]
        )
        for doc_id, row in read_table_by_id(sample, "documents").items()
    }

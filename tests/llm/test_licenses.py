"""Test detection of common licence notices. All copyright holders are fictional."""

from __future__ import annotations

from collections import Counter

import pytest

from fleetledger.llm.license_rules import (
    FAMILIES,
    RULES,
    SENTENCE_PATTERNS,
    TERMS,
    terms_of,
)
from fleetledger.llm.licenses import find_notices, scan_licenses
from fleetledger.llm.queries import document_licenses
from fleetledger.llm.tables import read_corpus_table
from tests.llm.corpus import (
    to_multiset,
    create_df,
    generate_text,
    with_conflicting_columns,
)

BSD = [
    "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that"
    " the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must\n *    reproduce the above copyright notice.",
    "3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products"
    " derived from this software without specific prior written permission.",
]
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal in the Software without restriction:

The above copyright notice and this permission notice shall be included in all copies."""
GPL = """# This library is free software; you can redistribute it and/or modify it under
# the terms of the GNU Lesser General Public License as published by the Free Software
# Foundation; either version 2.1 of the License, or (at your option) any later version.
#
# It is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY."""
APACHE = """// Copyright 2020 Example Ltd. All Rights Reserved.
// Licensed under the Apache License, Version 2.0 (the "License");
// you may not use this file except in compliance with the License."""


def to_block_comment(*sentences: str) -> str:
    return "\n * ".join(["/*", *sentences])


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            to_block_comment("Copyright 2020 Example Inc. All rights reserved.", *BSD),
            ["BSD-3-Clause"],
        ),
        (to_block_comment(*BSD[:3]), ["BSD-2-Clause"]),
        (to_block_comment(BSD[0], BSD[2], BSD[1]), []),
        (to_block_comment(*BSD[:2], "One. Two. Three. Four.", BSD[2]), []),
        (MIT, ["MIT"]),
        (GPL, ["LGPL-2.1-or-later"]),
        (APACHE, ["Apache-2.0"]),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a",
            ["MPL-2.0"],
        ),
        (
            "x = 1\n// SPDX-License-Identifier: (MIT OR GPL-2.0+)\nint main",
            ["MIT", "GPL-2.0-or-later"],
        ),
        ("Name: tool\nLicence: BSD-3-Clause\nVersion: 2", ["BSD-3-Clause"]),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            ["GPL-3.0-only"],
        ),
        (
            "Available under a Creative Commons Attribution-ShareAlike 4.0 International License",
            ["CC-BY-SA-4.0"],
        ),
        (
            "LICENSED UNDER CC BY-NC 4.0.!! RELEASED UNDER GPLv2",
            ["CC-BY-NC-4.0", "GPL-2.0-only"],
        ),
        ("Distributed under the Example Community License.", ["LicenseRef-Unknown"]),
        ("© Example. All rights reserved.", ["LicenseRef-All-Rights-Reserved"]),
        (
            "This code is not licensed under the MIT License. It isn't released under the GPL.",
            [],
        ),
        (
            "The MIT License is short. It was published under pressure, and is available under mitigation.",
            [],
        ),
    ],
)
def test_detects_license_notices(text, expected):
    assert [notice["license"] for notice in find_notices(text)] == expected
    assert all(terms_of(license_id) in TERMS for license_id in expected)


def test_notice_includes_matched_rule_sentences_and_span():
    text = f"😀 Some words.\n{GPL}\nMore words."
    (notice,) = find_notices(text)
    assert (notice["rule"], notice["sentences"]) == (
        "gnu_header",
        ["gnu_grant", "gnu_no_warranty"],
    )
    assert text[notice["start"] : notice["end"]] == GPL.removeprefix("# ")


def test_rules_patterns_and_terms_are_consistent():
    assert {
        name.rstrip("?") for rule in RULES for name in rule.sentences.split()
    } == set(SENTENCE_PATTERNS)
    assert all(
        sentence.cue in sentence.pattern for sentence in SENTENCE_PATTERNS.values()
    )
    assert {terms for terms, _ in FAMILIES.values()} <= set(TERMS)


def test_handles_edge_case_rows(spark):
    multi_license_text = f"{generate_text(1, 400_000)}\nReleased under the MIT License. Licensed under CC BY-ND 3.0. {MIT}"
    rows = [
        (1, None),
        (2, ""),
        (None, APACHE),
        (3, GPL),
        (3, GPL),
        (4, multi_license_text),
    ]
    result = scan_licenses(
        with_conflicting_columns(create_df(spark, rows), "terms", "licenses")
    )
    assert to_multiset(
        result.selectExpr("doc_id", "array_join(licenses, ' ')", "terms")
    ) == Counter(
        [
            (1, "", "none"),
            (2, "", "none"),
            (None, "Apache-2.0", "permissive"),
            (4, "CC-BY-ND-3.0 MIT", "restricted"),
        ]
        + [(3, "LGPL-2.1-or-later", "copyleft")] * 2
    )
    assert scan_licenses(create_df(spark, [])).collect() == []


def test_query_flags_exactly_the_sample_documents_with_notices(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    expected = docs.selectExpr(
        "doc_id", "text RLIKE '(?i)(licensed|released) under|rights reserved'"
    )
    assert to_multiset(
        document_licenses(spark, sample_dir).selectExpr("doc_id", "n_licenses > 0")
    ) == to_multiset(expected)

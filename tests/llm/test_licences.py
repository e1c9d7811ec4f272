"""Tests for licence detection in statements, file headers and passing mentions. Copyright holders are fictional."""

from marketmill.llm.filters.licence_rules import RULES, SENTENCE_PATTERNS
from marketmill.llm.filters.licences import UNKNOWN, scan_licences
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_text
from tests.support.compare import collect_by_key, rows_of

BSD_HEADER = """/* Copyright (c) 2001 A. Holder. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ENDORSEMENT_CLAUSE = """ * 3. Neither the name of the holder nor the names of its contributors may be used to endorse or
 *    promote products derived from this software without specific prior written permission.
"""
ADVERTISING_CLAUSE = " * All advertising materials mentioning features or use of this software must display this line.\n"
MIT_GRANT = "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
GNU_HEADER_TEMPLATE = """# This program is free software; you can redistribute it and/or modify it
# under the terms of the GNU {}General Public License as published by the Free
# Software Foundation; either version {} of the License, or (at your option) any later version.
"""

EXPECTED_LICENCES_BY_TEXT = {
    "Released under the MIT License.": (["MIT"], "permissive"),
    "Licensed under the Apache License, Version 2.0.": (["Apache-2.0"], "permissive"),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "restricted"),
    "LICENCED UNDER A CREATIVE COMMONS ATTRIBUTION-SHAREALIKE LICENCE": (
        ["CC-BY-SA"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: GPL-2.0+": (["GPL-2.0-or-later"], "copyleft"),
    "Distributed under the LGPLv2.1.": (["LGPL-2.1-only"], "weak_copyleft"),
    "Dual-licensed under MIT or Apache 2.0": (["Apache-2.0", "MIT"], "permissive"),
    "This Form is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "Released under the ISC license. The manual is available under the GFDL.": (
        ["GFDL", "ISC"],
        "copyleft",
    ),
    "This file is placed in the public domain.": (["Public-Domain"], "public_domain"),
    "All rights reserved.": (["All-Rights-Reserved"], "proprietary"),
    BSD_HEADER: (["BSD-2-Clause"], "permissive"),
    BSD_HEADER + ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    BSD_HEADER
    + ADVERTISING_CLAUSE
    + ENDORSEMENT_CLAUSE: (["BSD-4-Clause"], "permissive"),
    BSD_HEADER
    + ENDORSEMENT_CLAUSE
    + BSD_HEADER: (["BSD-2-Clause", "BSD-3-Clause"], "permissive"),
    MIT_GRANT + MIT_NOTICE: (["MIT"], "permissive"),
    GNU_HEADER_TEMPLATE.format("", 2): (["GPL-2.0-or-later"], "copyleft"),
    GNU_HEADER_TEMPLATE.format("Lesser ", 2.1): (
        ["LGPL-2.1-or-later"],
        "weak_copyleft",
    ),
    GNU_HEADER_TEMPLATE.format("Affero ", 3): (["AGPL-3.0-or-later"], "copyleft"),
    MIT_NOTICE + MIT_GRANT: ([], "unknown"),
    MIT_GRANT
    + "You need a separate license to sell it. "
    + MIT_NOTICE: ([], "unknown"),
    "This code is not licensed under the MIT License.": ([], "unknown"),
    "Many people prefer the MIT License.": ([], "unknown"),
    "The students at MIT wrote their software under pressure.": ([], "none"),
}


def test_detects_licence_statements_standalone_and_in_long_text(spark):
    filler = random_text(0, 20_000)
    texts = [
        *EXPECTED_LICENCES_BY_TEXT,
        *(
            f"{filler}\n{text}\n{random_text(1, 20)}"
            for text in EXPECTED_LICENCES_BY_TEXT
        ),
    ]
    actual = collect_by_key(
        scan_licences(make_documents_df(spark, enumerate(texts))),
        "doc_id",
        "licences",
        "family",
    )
    for start in (0, len(EXPECTED_LICENCES_BY_TEXT)):
        assert {
            text: actual[doc_id]
            for doc_id, text in enumerate(EXPECTED_LICENCES_BY_TEXT, start)
        } == EXPECTED_LICENCES_BY_TEXT


def test_reports_unknown_sentences_in_document_order(spark):
    df = make_documents_df(
        spark, [(1, "© 2020 A. Holder. Ask us for a licence! All rights reserved")]
    )
    result = scan_licences(df).first()
    assert result.sentence_ids == ["COPYRIGHT", UNKNOWN, "ALL_RIGHTS_RESERVED"]
    assert result.unknown_sentences == ["ask us for a license"]


def test_edge_case_and_duplicate_rows_have_no_licence(spark):
    df = make_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    assert rows_of(scan_licences(df)) == [(None, [], "none", [], [])] * 2 * len(
        EDGE_CASE_TEXTS
    )


def test_rules_reference_only_defined_sentence_ids():
    referenced_ids = {
        sentence_id
        for rule in RULES
        for sentence_id in rule.sentences.replace("?", "").replace("|", " ").split()
    }
    assert referenced_ids <= {*SENTENCE_PATTERNS, UNKNOWN}

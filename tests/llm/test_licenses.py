"""Licences are recognised by their sentences, in order. The holders are made up for the test."""

import textwrap

from skerry.llm import queries
from skerry.llm.license_rules import CATEGORIES, CLAUSES, NOTICES, RULES
from skerry.llm.licenses import scan_licenses
from tests.helpers import final_plan, table_rows
from tests.llm.corpora import doc_table, generate_text

COPYRIGHT_NOTICE = "Copyright (c) 2020 Example Holder. All rights reserved."
BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met:"
)
BSD_SOURCE_CLAUSE = (
    "* Redistributions of source code must retain the above copyright notice."
)
BSD_BINARY_CLAUSE = (
    "* Redistributions in binary form must reproduce the above copyright notice."
)
BSD_ENDORSEMENT_CLAUSE = (
    "* The holder's name may not be used to endorse or promote products derived from this software "
    "without specific prior written permission."
)
MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software. The above copyright notice and this permission notice shall be included in all. "
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
)
GNU_NOTICE_TEMPLATE = (
    "This program is free software; you can redistribute it and/or modify it under the terms of "
    "the GNU {} Public License as published by the Free Software Foundation; either version {} of "
    "the License, or (at your option) any later version."
)

CASES = {
    textwrap.indent(textwrap.fill(f"{COPYRIGHT_NOTICE} {MIT}", 40), "// "): ["MIT"],
    " ".join([COPYRIGHT_NOTICE, BSD_GRANT, BSD_SOURCE_CLAUSE, BSD_BINARY_CLAUSE]): [
        "BSD-2-Clause"
    ],
    "\n".join(
        [
            COPYRIGHT_NOTICE,
            BSD_GRANT,
            BSD_SOURCE_CLAUSE,
            BSD_BINARY_CLAUSE,
            BSD_ENDORSEMENT_CLAUSE,
        ]
    ): ["BSD-3-Clause"],
    " ".join([BSD_BINARY_CLAUSE, BSD_SOURCE_CLAUSE, BSD_GRANT]): [],
    GNU_NOTICE_TEMPLATE.format("General", "2"): ["GPL-2.0-or-later"],
    GNU_NOTICE_TEMPLATE.format("Lesser General", "2.1"): ["LGPL-2.1-or-later"],
    "Distributed under GPLv3+": ["GPL-3.0-or-later"],
    "This Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "# SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
    "Available under a Creative Commons Attribution-ShareAlike 3.0 licence.": [
        "CC-BY-SA-3.0"
    ],
    "LICENSED!! UNDER!! CC!! BY-NC-ND!! 4.0.!!": ["CC-BY-NC-ND-4.0"],
    f"{generate_text(100_000, 0)}\nReleased under the MIT Licence.": ["MIT"],
    COPYRIGHT_NOTICE: ["All-Rights-Reserved"],
    "This file is not licensed under the MIT License.": [],
    "They studied at MIT and wrote about the GPL.": [],
    "": [],
    None: [],
}


def test_detects_expected_licenses(spark):
    actual = scan_licenses(doc_table(spark, enumerate(CASES))).collect()
    assert [row.licenses for row in actual] == list(CASES.values())
    assert actual[3].sentence_ids == ["bsd_binary", "bsd_source", "bsd_grant"]
    assert [row.doc_id for row in actual if row.needs_review] == [3, 13]


def test_most_restrictive_license_determines_category(spark):
    multi_license_text = "Released under the MIT License. Licensed under CC BY-NC 4.0. Released under MIT."
    actual = scan_licenses(
        doc_table(
            spark, [(1, multi_license_text), (1, multi_license_text), (None, None)]
        )
    ).collect()
    expected_row = (1, ["CC-BY-NC-4.0", "MIT"], "restricted")
    assert [row[:3] for row in actual] == [
        expected_row,
        expected_row,
        (None, [], "none"),
    ]
    assert scan_licenses(doc_table(spark, [])).count() == 0


def test_rules_reference_only_known_sentences_and_categories():
    for rule in RULES:
        assert rule.category in CATEGORIES
        assert set(rule.sentences.replace("?", "").split()) <= {*CLAUSES, *NOTICES}


def test_query_detects_notices_without_python_udf_or_shuffle(
    spark, medium_crawl, capsys
):
    licenses_df = queries.document_licenses(spark, medium_crawl)
    assert {
        row.doc_id for row in licenses_df.filter("category <> 'none'").collect()
    } == {
        doc_id
        for doc_id, text in table_rows(medium_crawl, "documents", "doc_id", "text")
        if "license" in text.lower() or "rights reserved" in text.lower()
    }
    plan = final_plan(licenses_df, capsys)
    assert "Python" not in plan and "Exchange" not in plan

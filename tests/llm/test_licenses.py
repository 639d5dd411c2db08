import pytest

from duebook.llm import queries
from duebook.llm.corpus import read_corpus_table
from duebook.llm.licenses import scan_licenses
from tests.llm.support import make_documents_df, add_conflicting_columns
from tests.support import get_executed_plan

BSD_HEADER = """/* Copyright (c) 2001 Nobody. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above
 *    copyright notice.
"""
BSD_ADVERTISING_CLAUSE = (
    " * All advertising materials mentioning features or use of this must say so.\n"
)
BSD_ENDORSEMENT_CLAUSE = " * No name may be used to endorse or promote products without written permission.\n"
BSD_DISCLAIMER = (
    ' * THIS SOFTWARE IS PROVIDED "AS IS" AND ANY WARRANTIES ARE DISCLAIMED. */'
)
MIT = """# Permission is hereby granted, free of charge, to any person obtaining a copy of this
# software and associated documentation files (the "Software"), to deal in the Software.

# The above copyright notice and this permission notice shall be included in all copies."""
GPL = """You can redistribute it and/or modify it under the terms of the GNU General Public License
as published by the Free Software Foundation; either version 2 of the License, or (at your option)
any later version."""
# Long license texts, abridged to the title, a few body sentences and the closing line.
GPL_TERMS = """GNU GENERAL PUBLIC LICENSE
Version 3, 29 June 2007

"The Program" refers to any copyrightable work licensed under this License. You may combine it with
a work licensed under version 3 of the GNU Affero General Public License.

END OF TERMS AND CONDITIONS

"""
GPL_APPENDIX = (
    f'{GPL} Get your employer to sign a "copyright disclaimer" for the program. '
)
APACHE_TERMS = """Apache License
Version 2.0, January 2004

You may sublicense the Work. You are liable by reason of your accepting any such warranty or
additional liability.

END OF TERMS AND CONDITIONS

"""
CONTRIBUTOR_HEADER = """Licensed to Nobody Inc under one or more contributor license agreements. Nobody
licenses this file to You under the Apache License, Version 2.0."""
COPYRIGHT_NOTICES = "Copyright 1999 One. All rights reserved. Copyright 2000 Two.\n\n"

CASES = [
    (None, [], "none"),
    ("", [], "none"),
    ("A dog ran under the table. Its domain was reserved.", [], "none"),
    ("Copyright 2020 Nobody.", [], "none"),
    ("<MIT_GRANT:> [MIT|permissive] license", [], "none"),
    ("This is not licensed under the MIT License.", [], "none"),
    ("no stop before\nReleased under the MIT Licence.", ["MIT"], "permissive"),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"], "permissive"),
    (
        "Licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (GPL, ["GPL-2.0-or-later"], "copyleft"),
    ("Released under LGPLv2.1+", ["LGPL-2.1-or-later"], "weak-copyleft"),
    (
        "// SPDX-License-Identifier: AGPL-3.0-or-later",
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    (
        "Under the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak-copyleft",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "non-commercial"),
    ("Creative Commons Attribution-ShareAlike", ["CC-BY-SA"], "copyleft"),
    (
        "See https://creativecommons.org/licenses/by-nd/3.0/",
        ["CC-BY-ND-3.0"],
        "no-derivatives",
    ),
    ("Licensed under the Frobnicate Terms.", ["NOASSERTION"], "unknown"),
    (MIT, ["MIT"], "permissive"),
    (BSD_HEADER + BSD_DISCLAIMER, ["BSD-2-Clause"], "permissive"),
    (
        BSD_HEADER + BSD_ENDORSEMENT_CLAUSE + BSD_DISCLAIMER,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        BSD_HEADER + BSD_ADVERTISING_CLAUSE + BSD_ENDORSEMENT_CLAUSE + BSD_DISCLAIMER,
        ["BSD-4-Clause"],
        "permissive",
    ),
    ("\n\n".join(reversed(MIT.split("\n\n"))), ["NOASSERTION"], "unknown"),
    (
        "Under the MIT License. All rights reserved. Under the MIT License.",
        ["MIT", "LicenseRef-All-Rights-Reserved"],
        "proprietary",
    ),
    (
        COPYRIGHT_NOTICES * 3_000 + BSD_HEADER + BSD_DISCLAIMER,
        ["BSD-2-Clause"],
        "permissive",
    ),
    (CONTRIBUTOR_HEADER, ["Apache-2.0"], "permissive"),
    (APACHE_TERMS, ["Apache-2.0"], "permissive"),
    (GPL_TERMS, ["GPL-3.0-only"], "copyleft"),
    (
        "Under the GNU General Public License, Version 2, June 1991.",
        ["GPL-2.0-only"],
        "copyleft",
    ),
    (
        "Licensed under the Apache License, Version 2.0, January 2004.",
        ["Apache-2.0"],
        "permissive",
    ),
    (GPL_TERMS + GPL_APPENDIX, ["GPL-3.0-only"], "copyleft"),
    (
        APACHE_TERMS + GPL_TERMS + APACHE_TERMS,
        ["Apache-2.0", "GPL-3.0-only"],
        "copyleft",
    ),
    (
        "SPDX-License-Identifier: MIT AND GPL-3.0-only",
        ["MIT", "GPL-3.0-only"],
        "copyleft",
    ),
    (
        "License: (GPL-2.0-only OR BSD-3-Clause)",
        ["GPL-2.0-only", "BSD-3-Clause"],
        "copyleft",
    ),
    ("License: GPL-2.0-or-later OR MIT", ["GPL-2.0-or-later", "MIT"], "copyleft"),
    ("Use it under the ISC, MIT and GPL licenses.", ["ISC", "MIT", "GPL"], "copyleft"),
    ("This is not licensed under the MIT or GPL license.", [], "none"),
    ("MIT and GPL are names of licences.", [], "none"),
    ("This project is MIT licensed.", ["MIT"], "permissive"),
    ("They studied under MIT professors.", [], "none"),
    (
        "under word " * 50_000 + "the end is placed in the public domain",
        None,
        "public-domain",
    ),
]


@pytest.fixture(scope="module")
def scanned(spark):
    docs_df = make_documents_df(spark, [text for text, _, _ in CASES])
    return scan_licenses(
        add_conflicting_columns(
            docs_df.union(docs_df.limit(1)).repartition(2), "licenses"
        )
    )


def test_detects_license_notices_and_full_texts(scanned):
    rows = scanned.collect()
    assert len(rows) == len(CASES) + 1
    for row in rows:
        _, expected_licenses, expected_category = CASES[row.doc_id]
        assert expected_licenses in (None, row.licenses), row.license_sentences
        assert (row.license_category, row["dotted.name"]) == (
            expected_category,
            "mine",
        ), row.doc_id
    sentences_by_text = {row.text: row.license_sentences for row in rows}
    assert sentences_by_text[GPL] == ["GPL-2.0_GRANT", "LATER_VERSIONS"]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_query_detects_licenses_without_python_udfs_or_shuffle(spark, sample_dir):
    result_df = queries.license_scan(spark, sample_dir)
    assert not any(
        node in get_executed_plan(result_df) for node in ("Python", "Arrow", "Exchange")
    )
    texts_by_id = dict(
        read_corpus_table(spark, sample_dir, "documents")["doc_id", "text"].collect()
    )
    notices = {
        "MIT": "the MIT License",
        "Apache-2.0": "the Apache License",
        "CC-BY-NC": "CC BY-NC",
    }
    for row in result_df.collect():
        for license_id, notice in notices.items():
            assert (license_id in row.licenses) == (
                notice.lower() in texts_by_id[row.doc_id].lower()
            )

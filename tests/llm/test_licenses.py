import random
import re

import pytest

from marketpanel.llm.licenses import drop_by_license, scan_licenses
from tests.llm.corpus import (
    make_random_text,
    table,
    collect_sorted_tuples,
    with_clashing_columns,
)

# Synthetic notices adapted from the wording of the actual licenses.
BSD = """/* Copyright (c) 2001 Example, Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.{}
 *
 * THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS" AND ANY WARRANTIES ARE DISCLAIMED. */"""
BSD_ADVERTISING_CLAUSE = (
    "\n * 3. All advertising materials mentioning features or use must say so."
)
BSD_ENDORSEMENT_CLAUSE = (
    "\n * 4. No name may be used to endorse or\n * promote products without permission."
)
GPL = """# You can redistribute it and/or modify it under the terms of the GNU {}General Public
# License as published by the Free Software Foundation; either version {} of the License, or
# (at your option) any later version."""
MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this:\n\n{}"
MIT_NOTICE_CLAUSE = "The above copyright notice and this permission notice shall be included in all copies."
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{}."""
ZLIB = """Permission is granted to anyone to use this software for any purpose, on these terms:

1. The origin of this software must not be misrepresented. Thanks would be appreciated.{}"""
ZLIB_ALTERED_SOURCE_CLAUSE = "\n2. Altered source versions must be plainly marked, and must not be misrepresented."
BOOST = """Permission is hereby granted, free of charge, to any person or organization that asks.

The copyright notices in the Software and this entire statement, with the license grant, stay."""
GFDL = """Permission is granted to copy, distribute and/or modify this document under the terms of
the GNU Free Documentation License, Version 1.3 or any later version."""

LICENSE_CASES = [
    (BSD.format(""), ["BSD-2-Clause"], "permissive"),
    (BSD.format(BSD_ENDORSEMENT_CLAUSE), ["BSD-3-Clause"], "permissive"),
    (
        BSD.format(BSD_ADVERTISING_CLAUSE + BSD_ENDORSEMENT_CLAUSE),
        ["BSD-4-Clause"],
        "permissive",
    ),
    (MIT.format(MIT_NOTICE_CLAUSE), ["MIT"], "permissive"),
    (
        MIT.format("No permission is given for evil. " + MIT_NOTICE_CLAUSE),
        ["LicenseRef-Modified"],
        "other",
    ),
    (f"{MIT_NOTICE_CLAUSE} {MIT.format('')}", ["LicenseRef-Modified"], "other"),
    (
        ISC.format(", provided that this notice appears in all copies"),
        ["ISC"],
        "permissive",
    ),
    (ISC.format(""), ["0BSD"], "permissive"),
    (ZLIB.format(ZLIB_ALTERED_SOURCE_CLAUSE), ["Zlib"], "permissive"),
    (ZLIB.format(""), ["LicenseRef-Modified"], "other"),
    (BOOST, ["BSL-1.0"], "permissive"),
    (
        "Distributed under the Boost Software License, Version 1.0.",
        ["BSL-1.0"],
        "permissive",
    ),
    ("# SPDX-License-Identifier: Unlicense", ["Unlicense"], "public_domain"),
    ("# SPDX-License-Identifier: CDDL-1.1", ["CDDL-1.1"], "copyleft"),
    ("Licensed under the EUPL, Version 1.2.", ["EUPL-1.2"], "copyleft"),
    ("The map is available under the Open Database Licence.", ["ODbL-1.0"], "copyleft"),
    ("Released under MPL 2.0", ["MPL-2.0"], "copyleft"),
    (GFDL, ["GFDL-1.3-or-later"], "copyleft"),
    (GPL.format("", "2"), ["GPL-2.0-or-later"], "copyleft"),
    (GPL.format("Lesser ", "2.1"), ["LGPL-2.1-or-later"], "copyleft"),
    (
        "Licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    ("Released under AGPLv3", ["AGPL-3.0"], "copyleft"),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"], "permissive"),
    (
        "// SPDX-License-Identifier: MIT OR Apache-2.0",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    (
        "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "Available under a Creative Commons Attribution-ShareAlike licence",
        ["CC-BY-SA"],
        "copyleft",
    ),
    (
        "This is dedicated to the public\ndomain.",
        ["LicenseRef-Public-Domain"],
        "public_domain",
    ),
    (
        "RELEASED UNDER THE MIT LICENCE. Photos: all rights\n reserved.",
        ["MIT", "LicenseRef-All-Rights-Reserved"],
        "proprietary",
    ),
    ("This is not licensed under the GPL. Sie kam mit ihrer Lizenz.", [], "none"),
    ("She studied at MIT and has a driving license.", [], "none"),
    (
        make_random_text(random.Random(0), 200_000)
        + ". Released under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    ("", [], "none"),
    (None, [], "none"),
]


def test_detects_license_notices(spark):
    result_df = scan_licenses(
        table(spark, enumerate(text for text, _, _ in LICENSE_CASES))
    )
    assert [row[1:3] for row in sorted(result_df.collect())] == [
        case[1:] for case in LICENSE_CASES
    ]
    assert not re.search(
        "Python|Arrow|Exchange", result_df._jdf.queryExecution().simpleString()
    )


def test_scan_handles_edge_case_rows_and_reports_evidence(spark):
    text = "No warranty here. Released under the MIT License."
    docs_df = with_clashing_columns(table(spark, [(None, text), (None, text)]))
    assert (
        collect_sorted_tuples(scan_licenses(docs_df))
        == [(None, ["MIT"], "permissive", ["UNKNOWN", "MIT"])] * 2
    )
    assert scan_licenses(table(spark, [])).isEmpty()


def test_filter_drops_excluded_categories_and_preserves_other_rows(spark):
    rows = [
        (1, "All rights reserved."),
        (None, "Licensed under the GPL."),
        (3, None),
        (3, None),
    ]
    docs_df = with_clashing_columns(table(spark, rows))
    assert collect_sorted_tuples(drop_by_license(docs_df)) == collect_sorted_tuples(
        docs_df.filter("NOT doc_id <=> 1")
    )
    assert collect_sorted_tuples(
        drop_by_license(docs_df, ["none", "copyleft"]).select("doc_id")
    ) == [(1,)]
    with pytest.raises(ValueError, match="unknown categories"):
        drop_by_license(docs_df, ["viral"])


def test_filter_lowercases_text_once_without_udfs_or_shuffle(spark):
    filtered_df = drop_by_license(
        spark.range(3).selectExpr("string(id) AS text"), refused=[]
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("lower(") == 1 and not re.search("Python|Arrow|Exchange", plan)
    assert filtered_df.count() == 3

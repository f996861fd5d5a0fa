"""Licences as real files name them: with holders, in SPDX expressions, by title."""

from __future__ import annotations

import re


from statusflow.llm.licences import RULES, SENTENCES, scan_licences

BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution.
3. Neither the name of Example Inc. nor the names of its contributors may be
used to endorse or promote products derived from this software without
specific prior written permission."""


def test_names_in_common_use(spark):
    cases = {
        BSD: {"BSD-3-Clause"},
        "# " + BSD.replace("\n", "\n# "): {"BSD-3-Clause"},
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;": {"GPL-2.0-or-later"},
        "/* SPDX-License-Identifier: AGPL-3.0-only */": {"AGPL-3.0-only"},
        "# SPDX-License-Identifier: Apache-2.0 OR MIT\nimport os": {"Apache-2.0", "MIT"},
        "# SPDX-License-Identifier: (MIT AND CC0-1.0) OR GPL-2.0-or-later WITH Classpath-exception-2.0": {"MIT", "CC0-1.0", "GPL-2.0-or-later"},
        "SPDX-License-Identifier: CC-BY-4.0": {"CC-BY-4.0"},
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright": {"GPL-3.0"},
        "Licensed under the MIT license, see LICENSE.": {"MIT"},
        "Text. Released under the BSD 3-Clause License.": {"BSD-3-Clause"},
        "You need a license to drive. The name of the rose.": set(),
    }
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(cases)], "doc_id int, text string")
    got = {r.doc_id: set(r.licences) for r in scan_licences(docs).collect()}
    assert got == dict(enumerate(cases.values()))


def test_odd_rows(spark):
    long = "word " * 200_000 + "\nReleased under the MIT License.\n" + "word " * 200_000
    docs = spark.createDataFrame([(1, None, "x"), (2, long, "x"), (2, long, "x"), (None, "", "x")], "doc_id int, text string, licences string")
    got = sorted((r.doc_id or 0, r.licences) for r in scan_licences(docs).collect())
    assert got == [(0, []), (1, []), (2, ["MIT"]), (2, ["MIT"])]
    assert scan_licences(docs.limit(0)).isEmpty()


def test_sentences_equal_a_lookup_of_each_sentence(spark):
    """Every known sentence, alone and in plain text, gives its identifier."""
    rows = [(i, f"Some words first. {s.capitalize()}. More follows.") for i, s in enumerate(SENTENCES)]
    got = {r.doc_id: r.sentences for r in scan_licences(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {i: [SENTENCES[s]] for i, s in enumerate(SENTENCES)}
    used = {x for _, seq in RULES for x in seq}
    assert set(SENTENCES.values()) - used <= {"mit-warranty", "version2-later"} | {x for x in SENTENCES.values() if re.match("apache2|gpl-|lgpl-|bsd|mit|version", x)}

"""Licences named or granted in texts, found sentence by sentence.

Each sentence is normalised and looked up among known licence sentences; the
identifiers of those found, in text order, are matched against an ordered
list of rules, the more specific first. A rule takes the sentences it
matches, so that a later, weaker rule does not report them again.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Normalised sentence -> its identifier. Normalised: letters A-Z lowered,
#: every run of other characters than a-z, 0-9 and + made one space, trimmed.
SENTENCES = {
    # grants, conditions and disclaimers of full licence texts
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement": "mit-warranty",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-names",
    "licensed under the apache license version 2 0 the license": "apache2-notice",
    "you may not use this file except in compliance with the license": "apache2-compliance",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version": "gpl2-later",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version": "gpl3-later",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version": "lgpl21-later",
    # the same notices where ; or : sets their parts off as sentences
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation": "gpl-terms",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation": "lgpl-terms",
    "either version 2 of the license or at your option any later version": "version2-later",
    "either version 3 of the license or at your option any later version": "version3-later",
    "either version 2 1 of the license or at your option any later version": "version21-later",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version": "gpl2-later",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version": "gpl3-later",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version": "lgpl21-later",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl2-notice",
    "this is free and unencumbered software released into the public domain": "unlicense-notice",
    # statements that name a licence
    "this work is licensed under the gnu general public license version 3": "name-gpl3",
    "this work is licensed under the gnu general public license version 2": "name-gpl2",
    "licensed under the gnu general public license version 3": "name-gpl3",
    "licensed under the gnu general public license version 2": "name-gpl2",
    "licensed under the apache license version 2 0": "name-apache2",
    "licensed under the mit license": "name-mit",
    "this work is licensed under the mit license": "name-mit",
    "released under the mit license": "name-mit",
    "this project is licensed under the mit license": "name-mit",
    "licensed under cc by 4 0": "name-cc-by",
    "licensed under cc by sa 4 0": "name-cc-by-sa",
    "licensed under cc by nc 4 0": "name-cc-by-nc",
    "licensed under cc by nc sa 4 0": "name-cc-by-nc-sa",
    "licensed under cc by nc nd 4 0": "name-cc-by-nc-nd",
    "this work is licensed under a creative commons attribution 4 0 international license": "name-cc-by",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "name-cc-by-sa",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "name-cc-by-nc",
    "spdx license identifier mit": "name-mit",
    "spdx license identifier isc": "name-isc",
    "spdx license identifier apache 2 0": "name-apache2",
    "spdx license identifier bsd 2 clause": "name-bsd2",
    "spdx license identifier bsd 3 clause": "name-bsd3",
    "spdx license identifier gpl 2 0 only": "name-gpl2",
    "spdx license identifier gpl 3 0 only": "name-gpl3",
    "spdx license identifier mpl 2 0": "name-mpl2",
    "all rights reserved": "reserved",
}

#: Licence and the sentence identifiers, one after another, that show it.
RULES = [
    ("MIT", ["mit-grant", "mit-notice", "mit-warranty"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache2-notice", "apache2-compliance"]),
    ("GPL-2.0-or-later", ["gpl2-later"]),
    ("GPL-2.0-or-later", ["gpl-terms", "version2-later"]),
    ("GPL-3.0-or-later", ["gpl3-later"]),
    ("GPL-3.0-or-later", ["gpl-terms", "version3-later"]),
    ("LGPL-2.1-or-later", ["lgpl21-later"]),
    ("LGPL-2.1-or-later", ["lgpl-terms", "version21-later"]),
    ("MPL-2.0", ["mpl2-notice"]),
    ("Unlicense", ["unlicense-notice"]),
    ("GPL-3.0", ["name-gpl3"]),
    ("GPL-2.0", ["name-gpl2"]),
    ("Apache-2.0", ["apache2-notice"]),
    ("Apache-2.0", ["name-apache2"]),
    ("MIT", ["name-mit"]),
    ("ISC", ["name-isc"]),
    ("BSD-2-Clause", ["name-bsd2"]),
    ("BSD-3-Clause", ["name-bsd3"]),
    ("MPL-2.0", ["name-mpl2"]),
    ("CC-BY-4.0", ["name-cc-by"]),
    ("CC-BY-SA-4.0", ["name-cc-by-sa"]),
    ("CC-BY-NC-4.0", ["name-cc-by-nc"]),
    ("CC-BY-NC-SA-4.0", ["name-cc-by-nc-sa"]),
    ("CC-BY-NC-ND-4.0", ["name-cc-by-nc-nd"]),
    ("UNKNOWN", ["mit-grant"]),
    ("UNKNOWN", ["bsd-grant"]),
    ("ALL-RIGHTS-RESERVED", ["reserved"]),
]

#: Licences that an SPDX line may name, besides those above.
SPDX_NAMES = """
0BSD AGPL-3.0-only AGPL-3.0-or-later Apache-1.1 Artistic-2.0 BSL-1.0 BSD-4-Clause CC0-1.0 CC-BY-3.0 CC-BY-4.0
CC-BY-SA-3.0 CC-BY-SA-4.0 CC-BY-NC-4.0 CC-BY-NC-SA-4.0 CC-BY-NC-ND-4.0 CC-BY-ND-4.0 CDDL-1.0 EPL-1.0 EPL-2.0
EUPL-1.2 GPL-2.0-or-later GPL-3.0-or-later LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0-only LGPL-3.0-or-later MIT-0
MPL-1.1 MS-PL OFL-1.1 PSF-2.0 Unlicense WTFPL Zlib
""".split()

#: How statements and titles name a licence, normalised.
WRITTEN_NAMES = {
    "MIT": ["mit", "mit license", "mit licence"],
    "Apache-2.0": ["apache license 2 0", "apache license version 2 0", "apache 2 0 license"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license"],
    "ISC": ["isc license"],
    "MPL-2.0": ["mozilla public license 2 0", "mozilla public license version 2 0"],
    "GPL-2.0": ["gpl v2", "gplv2", "gnu gpl v2", "gnu general public license v2 0"],
    "GPL-3.0": ["gpl v3", "gplv3", "gnu gpl v3", "gnu general public license v3 0"],
    "AGPL-3.0": ["gnu affero general public license version 3", "gnu agpl v3"],
    "LGPL-3.0": ["gnu lesser general public license version 3", "gnu lgpl v3"],
}
STATEMENTS = ["licensed under the", "licensed under", "released under the", "distributed under the", "this project is licensed under the", "this software is licensed under the"]
TITLES = {
    "GPL-3.0": "gnu general public license version 3 29 june 2007",
    "GPL-2.0": "gnu general public license version 2 june 1991",
    "LGPL-3.0": "gnu lesser general public license version 3 29 june 2007",
    "LGPL-2.1": "gnu lesser general public license version 2 1 february 1999",
    "AGPL-3.0": "gnu affero general public license version 3 19 november 2007",
    "Apache-2.0": "apache license version 2 0 january 2004",
}


def _plain(name: str) -> str:
    return re.sub("[^a-z0-9+]+", " ", name.lower()).strip()


def _add_names() -> None:
    """Add the sentences that name a licence, and a rule for each licence."""
    named = {f"spdx license identifier {_plain(name)}": name for name in SPDX_NAMES}
    named |= {f"{start} {words}": name for name, ways in WRITTEN_NAMES.items() for words in ways for start in STATEMENTS}
    named |= {title: name for name, title in TITLES.items()}
    for sentence, name in named.items():
        SENTENCES.setdefault(sentence, f"named-{name}")
    last = len(RULES) - 3  # before the rules for what is left over
    RULES[last:last] = [(name, [f"named-{name}"]) for name in sorted(set(named.values()))]


_add_names()

#: Rewordings that bring a sentence into its known form: holders' names in the
#: third BSD condition, each licence of an SPDX expression on a line of its own,
#: and pointers to a licence file after a statement.
REWORDED = [
    (r"(?is)neither the names? of (?:(?!neither the).){1,300}? nor the names of (?:its|the|their|any)?[\s#*/]*contributors[\s#*/]+may",
     "neither the name of the copyright holder nor the names of its contributors may"),
    (r"(?<=SPDX-License-Identifier:[^\n]{1,200}) WITH [\w.-]+", ""),
    (r"(?<=SPDX-License-Identifier:[^\n]{1,200}) (?:OR|AND) ", "\nSPDX-License-Identifier: "),
    (r"(?i)(licensed under [^\n,;:.]{1,60} licen[sc]e)[,;]? \(?(?:see|found in|as found in) [^\n]*", "$1."),
]

#: Every known sentence holds one of these; texts without any are not split.
CUES = r"(?i)licen[sc]e|permission|redistribution|software|all rights reserved|released under|distributed under"

#: A sentence ends at . ! ? ; or : before white space; "4.0", "v." and
#: "Identifier:" do not end one.
SENTENCE_END = r"(?<=[.!?;:])(?<!Identifier:)(?<!\bv\.)\s+"


def _normal(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9+]+", " "))


def _in_lines(text: Column) -> Column:
    """Known sentences that make up whole lines of a text, one or several.
    Headings have no full stop, so what follows them is part of ``text``."""
    sentences = F.array(*[F.lit(s) for s in SENTENCES])
    none = F.array().cast("array<string>")

    def with_ended(state: Column) -> Column:
        ended = F.filter(state["begun"], lambda s: s.isin(list(SENTENCES)))
        last = F.get(state["found"], F.size(state["found"]) - 1)
        # One that goes on from the last one found takes its place.
        longer = F.coalesce(F.startswith(F.get(ended, F.lit(0)), F.concat(last, F.lit(" "))), F.lit(False))
        before = F.when(longer, F.slice(state["found"], F.lit(1), F.size(state["found"]) - 1)).otherwise(state["found"])
        return F.when(F.size(ended) > 0, F.concat(before, F.slice(ended, 1, 1))).otherwise(state["found"])

    def read(state: Column, line: Column) -> Column:
        runs = F.transform(F.concat(state["begun"], F.array(F.lit(""))), lambda s: F.trim(F.concat(s, F.lit(" "), line)))
        begun = F.filter(runs, lambda run: F.exists(sentences, lambda s: F.startswith(s, run)))
        return F.struct(begun.alias("begun"), with_ended(state).alias("found"))

    lines = F.filter(F.transform(F.split(text, r"[\r\n]+"), _normal), lambda s: s != "")
    return F.aggregate(lines, F.struct(none.alias("begun"), none.alias("found")), read, with_ended)


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known licence sentences of a text, in text order."""
    cued = text.rlike(CUES)
    for pattern, plain in REWORDED:
        text = F.regexp_replace(text, pattern, plain)
    known = F.create_map(*[F.lit(x) for pair in SENTENCES.items() for x in pair])
    likely = F.filter(F.split(text, SENTENCE_END), lambda s: s.rlike(CUES))
    found = F.flatten(
        F.transform(likely, lambda s: F.when(_normal(s).isin(list(SENTENCES)), F.array(_normal(s))).otherwise(_in_lines(s)))
    )
    ids = F.transform(found, lambda s: F.element_at(known, s))
    return F.when(cued, ids).otherwise(F.array().cast("array<string>"))


def licences_of(ids: Column) -> Column:
    """Licences that the rules find in a sequence of sentence identifiers."""
    rules = F.array(
        *[F.struct(F.lit(name).alias("name"), F.lit("|" + "||".join(seq) + "|").alias("seq")) for name, seq in RULES]
    )
    start = F.struct(
        F.array_join(F.transform(ids, lambda i: F.concat(F.lit("|"), i, F.lit("|"))), "").alias("left"),
        F.array().cast("array<string>").alias("found"),
    )

    def apply(state: Column, rule: Column) -> Column:
        hit = F.contains(state["left"], rule["seq"])
        return F.struct(
            F.when(hit, F.replace(state["left"], rule["seq"], F.lit("/"))).otherwise(state["left"]).alias("left"),
            F.when(hit, F.concat(state["found"], F.array(rule["name"]))).otherwise(state["found"]).alias("found"),
        )

    return F.array_distinct(F.aggregate(rules, start, apply, lambda s: s["found"]))


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``sentences`` (identifiers of the known
    licence sentences, in text order) and ``licences`` (distinct, in rule
    order). NULL and empty texts, and texts without a known sentence, have
    empty arrays. Rows are scanned one by one, so repeated ids or rows stay
    repeated; other columns are ignored."""
    text = F.coalesce(docs[text_col], F.lit(""))
    found = docs.select(docs[id_col], sentence_ids(text).alias("sentences"))
    return found.withColumn("licences", licences_of(F.col("sentences")))

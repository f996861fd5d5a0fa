"""Each operator on small rows, with odd ones among them, against a plain
restatement of what it computes. All texts here are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from statusflow.llm import jaccard
from statusflow.llm.contamination import find_leaks
from statusflow.llm.jaccard import signatures, similar_groups
from statusflow.llm.licences import scan_licences
from statusflow.llm.line_dedup import drop_repeated_lines, near_pairs, within_edits, without_shared_ends
from statusflow.llm.main_text import extract_main_text, leaf_blocks
from statusflow.llm.packing import optimal_bounds, pack, word_count
from statusflow.llm.quality import judge_quality, keep_good, learn_rules, text_counts
from statusflow.llm.quotes import link_conversations
from statusflow.llm.secrets import joined, scan_secrets
from statusflow.llm.tables import hashed_sample

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice("one two three four five six seven eight nine ten Eleven zwölf".split()) + str(rng.randrange(90)) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Copies, near copies, repeated lines, and NULL, empty, blank, short and very long texts."""
    rng = random.Random(11)
    rows: list[tuple] = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "One\n"), (6, "a b c d"), (7, "x" * 70_000)]
    for base in range(12):
        words = sentence(rng, rng.choice([8, 30, 60, 200])).split()
        for _ in range(rng.randrange(1, 7)):
            copy = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(1000)}"
            rows.append((100 + len(rows), " ".join(copy)))
    rows.append((900, "\n".join(sentence(rng, 12) for _ in range(3000))))
    return [(i, t, f"s{i % 3}") for i, t in rows]


def shingle_set(text: str | None) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_similar_groups_match_all_pairs(spark, texts):
    sets = {i: shingle_set(t) for i, t, _ in texts}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        x, y = sets[a], sets[b]
        if x and y and 100 * len(x & y) >= 80 * len(x | y) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = similar_groups(spark.createDataFrame([*texts, texts[9]], DOCS)).collect()
    assert len(got) == len(texts) + 1
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(sets[i]), group[i]) for i in sets}


def test_similar_sets_share_a_signature():
    rng = random.Random(3)
    for size in [5, 6, 9, 17, 60, 130, 400, 1200] * 5:
        left = {rng.getrandbits(64) for _ in range(size)}
        right = set(left)
        while True:
            changed = set(right)
            changed.remove(rng.choice(sorted(changed))) if rng.random() < 0.5 else changed.add(rng.getrandbits(64))
            if 100 * len(left & changed) < 80 * len(left | changed):
                break
            right = changed
        found = [set(signatures(np.array(sorted(s), dtype=np.uint64), 80).tolist()) for s in (left, right)]
        assert left == right or found[0] & found[1]


def test_near_copies_link_when_a_block_stays_empty(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 150)  # each pair is dealt into two blocks
    rng = random.Random(10)
    rows = []
    for i in range(0, 24, 2):
        text = sentence(rng, 120)
        rows += [(i, text, "a"), (i + 1, text + " more", "a")]
    got = {r.doc_id: r.component_id for r in similar_groups(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {i: i - i % 2 for i in range(24)}


def test_quality_counts_and_rules(spark, texts):
    for _, text, _ in texts:
        text = (text or "") + "\nsame line\nsame line\n \n"
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)} if len(windows) < 800 else None
        counts = text_counts(text.encode())
        assert counts[:4] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), 1 + (counts[3] - 1))
        assert repeated is None or counts[4] == len(repeated)
    rng = np.random.default_rng(1)
    values = {"symbols_per_char": rng.random(600), "digits_per_char": rng.random(600)}
    bad = (values["symbols_per_char"] > 0.7) & (values["digits_per_char"] > 0.4)
    rules = learn_rules(values, bad)
    hit = np.logical_or.reduce([np.logical_and.reduce([t.of(values) for t in rule]) for rule in rules])
    assert (hit == bad).mean() > 0.95


def test_quality_keeps_clean_rows_whole(spark):
    rng = random.Random(4)
    rows = [(i, (sentence(rng, 40) if i % 4 else "### ".join(sentence(rng, 40).split())), "s") for i in range(200)]
    docs = spark.createDataFrame([*rows, (None, sentence(rng, 30), "s"), (999, None, "s")], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 200)], "doc_id long, quality int")
    kept = {r.doc_id for r in keep_good(docs, labels).collect()}
    assert kept == {i for i in range(200) if i % 4} | {None}
    nothing = judge_quality(docs, labels.limit(0)).filter("rule > 0")
    assert nothing.isEmpty()


def test_lines_within_edits(spark):
    rng = random.Random(5)
    pairs = []
    for _ in range(600):
        left = "".join(rng.choice("abé ") for _ in range(rng.randrange(12)))
        right = list(left)
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(right) + 1)
            right[at : at + rng.randrange(2)] = rng.choice(["", "a", "é"])
        pairs.append((left, "".join(right)))
    rows = spark.createDataFrame(pairs, "left string, right string")
    rest = without_shared_ends(F.col("left"), F.col("right"))
    for edits in (1, 2):
        true = F.levenshtein("left", "right") <= edits
        wrong = rows.filter(
            (within_edits(F.col("left"), F.col("right"), edits) != true) | (within_edits(rest["left"], rest["right"], edits) != true)
        )
        assert wrong.isEmpty()


def test_near_lines_are_all_found(spark):
    rng = random.Random(6)
    lines = set()
    for _ in range(40):
        base = sentence(rng, 5)
        for _ in range(4):
            at = rng.randrange(len(base))
            lines.add(base[:at] + rng.choice(["", "q", "é"]) + base[at + rng.randrange(2) :])
    rows = spark.createDataFrame(list(enumerate(sorted(lines))), "line_id long, line string")
    for edits in (1, 2):
        x, y = rows.alias("x"), rows.alias("y")
        every = x.join(y, (F.col("x.line_id") < F.col("y.line_id")) & (F.levenshtein("x.line", "y.line") <= edits))
        want = {tuple(r) for r in every.select("x.line_id", "y.line_id").collect()}
        assert want and {tuple(r) for r in near_pairs(rows, edits).collect()} == want


def test_edits_grow_with_the_length_of_lines(spark):
    rng = random.Random(11)
    lines = set()
    for words in [5, 7, 10, 11, 20, 21, 40, 90, 150, 260] * 3:
        base = sentence(rng, words)
        for _ in range(4):
            line = base
            for _ in range(rng.randrange(len(base) // 24 + 2)):
                at = rng.randrange(len(line))
                line = line[:at] + rng.choice(["", "q", "é"]) + line[at + rng.randrange(2) :]
            lines.add(line)
    rows = spark.createDataFrame(list(enumerate(sorted(lines))), "line_id long, line string").withColumn("length", F.length("line"))
    x, y = rows.alias("x"), rows.alias("y")
    most = F.greatest(F.floor(F.least("x.length", "y.length") / 20), F.lit(1))
    every = x.join(y, (F.col("x.line_id") < F.col("y.line_id")) & (F.levenshtein("x.line", "y.line") <= most))
    want = {tuple(r) for r in every.select("x.line_id", "y.line_id").collect()}
    assert len(want) > 60 and {tuple(r) for r in near_pairs(rows, 1, 20).collect()} == want


def test_repeated_lines_go_after_the_first(spark):
    line = "this line stands in several documents of the corpus"
    rows = [(1, f"{line}\nshort\n{line}", "a"), (2, f"short\n{line}.\nown line of document two, kept as it is", "a"), (3, None, "b"), (4, "", "b"), (None, line, "b")]
    got = drop_repeated_lines(spark.createDataFrame([*rows, rows[0]], DOCS)).collect()
    result = {(r.doc_id, r.text, r.source, r.n_lines, r.n_removed) for r in got}
    assert result == {
        (1, f"{line}\nshort", "a", 3, 1),
        (2, "short\nown line of document two, kept as it is", "a", 3, 1),
        (3, None, "b", 0, 0),
        (4, "", "b", 1, 0),
        (None, line, "b", 1, 0),
    }
    assert len(got) == 6


def test_copied_passages_go_with_their_short_lines(spark):
    passage = "Title\n\na line that is long enough to be compared by itself\nyes\nno"
    rows = [(1, passage, "a"), (2, passage, "a"), (3, "yes\nown words of text three, which no other has\nno", "a")]
    got = {r.doc_id: (r.text, r.n_removed) for r in drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: (passage, 0), 2: ("", 4), 3: (rows[2][1], 0)}


def test_leaks_found_whole_and_edited(spark):
    rng = random.Random(7)
    items = [(i, sentence(rng, 25)) for i in range(5)]
    edited = items[1][1][:50] + "#" + items[1][1][52:]
    docs = [(1, "Before " + items[0][1].upper().replace(" ", "\n ") + " after", "a"), (2, edited, "a"), (3, items[2][1][:60], "a"), (4, None, "a"), (5, "", "a")]
    benchmark = spark.createDataFrame([*items, (8, None), (9, " ")], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(docs, DOCS), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(1, 0, 0), (2, 1, 2)}


def test_best_bounds_and_full_batches(spark, texts):
    lengths, counts = np.array([1, 2, 5, 9, 10, 30]), np.array([5, 1, 7, 2, 9, 1])

    def padding(bounds):
        return sum(n * (min(b for b in bounds if b >= size) - size) for size, n in zip(lengths, counts))

    best = min(padding([*c, 30]) for c in itertools.combinations(lengths[:-1].tolist(), 2))
    assert padding(optimal_bounds(lengths, counts, 3)) == best
    docs = spark.createDataFrame(texts, DOCS).withColumn("slot", F.lit("clash"))
    rows = pack(docs, word_count(), buckets=4, token_budget=400).toPandas()
    assert sorted(rows.doc_id) == sorted(i for i, *_ in texts)
    assert (rows.n_tokens <= rows.bucket_bound).all() and not rows.duplicated(["batch_id", "slot"]).any()
    for bound, group in rows.groupby("bucket_bound"):
        sizes = sorted(group.groupby("batch_id").size())
        assert all(n == max(1, 400 // bound) for n in sizes[1:])
    assert pack(docs.limit(0), word_count()).isEmpty()


def test_secrets_have_their_places_and_owners(spark):
    # made-up credentials
    key, common = "AKIA" + "Q7" * 9, "0123456789abcdef" * 2
    rows = [(i, f"é token = '{common}' and {common}", f"s{i}") for i in range(3)]
    rows += [(7, f'{{"Api_Key": "abc12"}} {key} secret: longer/value=', "s1"), (8, None, "s1"), (9, "token=token: abcdefgh", "s1")]
    found = scan_secrets(spark.createDataFrame(rows, DOCS), F.col("source"), F.col("doc_id"))
    got = {r.doc_id: (r.spans, r.n_live, r.n_examples) for r in found.select("doc_id", joined(F.col("spans")).alias("spans"), F.size("live").alias("n_live"), F.size("examples").alias("n_examples")).collect()}
    first = rows[0][1]
    at = first.rindex(common)
    assert got[0] == (f"assign:2:{first.index(common) + 32},hex:{first.index(common)}:{first.index(common) + 32},hex:{at}:{at + 32}", 0, 3)
    start = rows[3][1].index(key)
    assert got[7] == (f"access:{start}:{start + 22},assign:{start + 23}:{len(rows[3][1])}", 2, 0)
    assert got[8] == got[9] == ("", 0, 0)


def test_licences_by_sentences_and_rules(spark):
    grant = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:"
    rows = [(1, "Text. Licensed under CC BY-NC 4.0.\nMore.", "a"), (2, grant, "a"), (3, "a licence, but which", "a"), (4, None, "a"), (5, "// SPDX-License-Identifier: MIT", "a")]
    got = {r.doc_id: r.licences for r in scan_licences(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: ["CC-BY-NC-4.0"], 2: ["UNKNOWN"], 3: [], 4: [], 5: ["MIT"]}


def test_every_licence_is_found_by_its_notice(spark):
    gnu = "{} is free software{} you can redistribute it and/or modify\nit under the terms of the GNU {}General Public License as published by\nthe Free Software Foundation{} either version {} of the License, or\n(at your option) any later version."
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
    bsd2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
    bsd3 = """

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
    notices = [
        ("GPL-2.0-or-later", gnu.format("This program", ";", "", ";", "2")),
        ("GPL-3.0-or-later", gnu.format("This program", ":", "", ",", "3")),
        ("GPL-3.0-or-later", gnu.format("Example", ";", "", ";", "3")),
        ("LGPL-2.1-or-later", gnu.format("This library", ";", "Lesser ", ";", "2.1")),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/."),
        ("MIT", mit),
        ("BSD-2-Clause", bsd2),
        ("BSD-3-Clause", bsd2 + bsd3),
        ("ISC", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies."),
        ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.'),
        ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ]
    notices += [(name, "# " + text.replace("\n", "\n# ")) for name, text in notices]
    docs = spark.createDataFrame([(i, text, "a") for i, (_, text) in enumerate(notices)], DOCS)
    got = {r.doc_id: r.licences for r in scan_licences(docs).collect()}
    assert got == {i: [name] for i, (name, _) in enumerate(notices)}


def test_headings_and_wrapped_notices_are_both_found(spark):
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution."""
    apache = 'Licensed under the Apache License, Version 2.0\n(the "License"); you may not use this file\nexcept in compliance with the License.'
    rows = [
        (1, "SPDX-License-Identifier: MIT\n" + bsd, "a"),
        (2, "Released under the MIT License\n\n" + bsd, "a"),
        (3, "Example\n" + apache + "\nAll rights reserved", "a"),
    ]
    got = {r.doc_id: (r.sentences, r.licences) for r in scan_licences(spark.createDataFrame(rows, DOCS)).collect()}
    both = (["name-mit", "bsd-grant", "bsd-source", "bsd-binary"], ["BSD-2-Clause", "MIT"])
    assert got == {1: both, 2: both, 3: (["apache2-notice", "apache2-compliance", "reserved"], ["Apache-2.0", "ALL-RIGHTS-RESERVED"])}


def test_replies_follow_what_they_quote(spark):
    rows = [
        ("a", 0, "Shall we meet on Monday?\nOr later?"),
        ("b", 10, "Ann wrote:\n> Shall we meet on  Monday?\n> Or later?\nMonday is fine."),
        ("c", 20, "> > Shall we meet on Monday?\n> > Or later?\n> Monday is fine.\nGood."),
        ("d", 90_000_000, "> Or later?\nNo."),
        ("e", 30, "> never said\nAlone."),
        ("f", 40, None),
        (None, 50, "no id"),
    ]
    messages = spark.createDataFrame(rows, "message_id string, at long, text string").withColumn("sent_at", F.timestamp_seconds("at"))
    got = {r.message_id: (r.conversation_id, r.turn, r.parent_id, r.depth, r.text) for r in link_conversations(messages).collect()}
    assert got == {
        "a": ("a", 0, None, 0, "Shall we meet on Monday?\nOr later?"),
        "b": ("a", 1, "a", 1, "Monday is fine."),
        "c": ("a", 2, "b", 2, "Good."),
        "d": ("a", 3, "a", 1, "No."),
        "e": ("e", 0, None, 0, "Alone."),
        "f": ("f", 0, None, 0, ""),
    }


def test_deeper_quotes_link_where_the_answered_message_is_missing(spark):
    # made up for the test
    rows = [
        ("a", 0, "Shall we meet on Monday?"),
        ("b", 10, "> > Shall we meet on Monday?\n> Monday is fine.\nGood."),
        ("c", 20, "> Ann wrote:\n> > Shall we meet on Monday?\nI am late."),
        ("d", 30, "> > > Shall we meet on Monday?\n> > Never kept.\n> Good.\nSee you."),
    ]
    messages = spark.createDataFrame(rows, "message_id string, at long, text string").withColumn("sent_at", F.timestamp_seconds("at"))
    got = {r.message_id: (r.conversation_id, r.parent_id) for r in link_conversations(messages).collect()}
    assert got == {"a": ("a", None), "b": ("a", "a"), "c": ("a", "a"), "d": ("a", "b")}


def test_main_text_of_unseen_pages(spark):
    rng = random.Random(8)

    def page(menu: str, body: str) -> tuple[str, list[bool], str]:
        parts = [sentence(rng, 20) + "." for _ in range(rng.randrange(1, 5))]
        links = [sentence(rng, 2) for _ in range(3)]
        html = f"<title>t</title><body><{menu}>" + "".join(f"<li><a href='/'>{x}</a>" for x in links) + f"</{menu}><script>'</p>'</script>"
        html += f"<{body}>" + "".join(f"<p>{x} &amp;\n <b>more</b>" for x in parts) + f"</{body}><footer>&copy; {sentence(rng, 4)}"
        return html, [False] * 3 + [True] * len(parts) + [False], "\n".join(f"{x} & more" for x in parts)

    known = [page(rng.choice(["nav", "ul"]), rng.choice(["article", "main"])) for _ in range(60)]
    unseen = [page("nav", "article") for _ in range(20)]
    assert all(len(leaf_blocks(html)) == len(labels) for html, labels, _ in known)
    labelled = spark.createDataFrame([(h, x) for h, x, _ in known], "html string, labels array<boolean>")
    pages = spark.createDataFrame([(i, h, "x") for i, (h, *_) in enumerate(unseen)] + [(98, None, "x"), (99, "", "x")], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in extract_main_text(pages, labelled).collect()}
    assert got == {i: text for i, (*_, text) in enumerate(unseen)} | {98: "", 99: ""}


def test_a_hashed_sample_is_the_same_however_rows_are_spread(spark):
    rows = spark.range(50_000).withColumnRenamed("id", "doc_id")
    lowest = {r[0] for r in rows.orderBy(F.xxhash64("doc_id")).limit(700).collect()}
    for parts in (1, 40):
        assert {r[0] for r in hashed_sample(rows.repartition(parts), "doc_id", 700).collect()} == lowest
    assert hashed_sample(rows.limit(5), "doc_id", 700).count() == 5
    assert hashed_sample(rows.limit(0), "doc_id", 700).count() == 0

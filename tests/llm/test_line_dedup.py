"""The lines removed equal those of a comparison of every line with all before it."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from statusflow.llm import line_dedup
from statusflow.llm.line_dedup import CHARS_PER_EDIT, MIN_CHARS, drop_repeated_lines, without_lone_keys


def _distance(a, b, most):
    if abs(len(a) - len(b)) > most:
        return most + 1
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(left[j] + 1, row[-1] + 1, left[j - 1] + (x != y)))
    return row[-1]


def _plain(texts):
    """Texts without long lines that have an equal or near one before them."""
    before, out = [], {}
    for key, text in sorted(texts.items()):
        kept = []
        for line in text.split("\n"):
            near = lambda o: _distance(line, o, max(1, min(len(line), len(o)) // CHARS_PER_EDIT)) <= max(1, min(len(line), len(o)) // CHARS_PER_EDIT)
            if len(line) < MIN_CHARS or not any(near(o) for o in before):
                kept.append(line)
            if len(line) >= MIN_CHARS:
                before.append(line)
        out[key] = "\n".join(kept)
    return out


@pytest.mark.parametrize("busy", [2, 64])
def test_removed_lines_equal_a_comparison_of_all(spark, monkeypatch, busy):
    monkeypatch.setattr(line_dedup, "BUSY", busy)
    rng = random.Random(busy)
    bases = ["".join(rng.choices("abcdefgh ijk", k=rng.randint(32, 90))).strip() + "." for _ in range(6)]
    texts = {}
    for key in range(60):
        lines = []
        for _ in range(rng.randint(1, 3)):
            line = f"{rng.choice(bases)} number {rng.randrange(300)}"
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(line))
                line = line[:at] + rng.choice(["", "q", "é"]) + line[at + rng.randrange(2) :]
            lines.append(line)
        texts[key] = "\n".join(lines)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == _plain(texts)


def test_every_line_by_itself(spark):
    docs = spark.createDataFrame([(1, "yes\n\nno thanks"), (2, "well\nyes\n\nso")], "doc_id long, text string")
    assert [r.text for r in drop_repeated_lines(docs, min_chars=1).orderBy("doc_id").collect()] == ["yes\n\nno thanks", "well\n\nso"]
    assert drop_repeated_lines(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("most_words, share", [(9, 0.2), (24, 0.12)])
def test_keys_that_no_block_has_are_not_compared(spark, monkeypatch, most_words, share):
    monkeypatch.setattr(line_dedup, "MOST_WORDS", most_words)
    rows = spark.range(100_000).select("id", F.xxhash64("id").alias("key"))
    kept = {r.id for r in without_lone_keys(rows, rows.filter("id < 5000").select("key")).collect()}
    assert set(range(5000)) <= kept and len(kept) < 5000 + 95_000 * share


def test_line_of_one_character_over_and_over(spark):
    texts = {1: "x" * 20_000, 2: "x" * 19_500, 3: "x" * 15_000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in drop_repeated_lines(docs).collect()} == {1: 0, 2: 1, 3: 0}

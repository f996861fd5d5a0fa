from __future__ import annotations

import random

from pyspark.sql import functions as F

from statusflow.llm.fingerprints import DIGITS, HASHES, LENGTH, fingerprint, likeness, numbered_kmers, order_minhash


def _text(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 9))) for _ in range(n))


def _share(one, other):
    cut = range(0, HASHES * DIGITS, DIGITS)
    return sum(one[i : i + DIGITS] == other[i : i + DIGITS] for i in cut) / HASHES


def test_kmers_carry_their_occurrence_number():
    text = "abcabcabcabcabcabc" * 50 + _text(50, 1) + "z" * 40
    seen, names = {}, {}
    for at, kmer in enumerate(numbered_kmers(text).tolist()):
        part = text[at : at + LENGTH]
        seen[part] = seen.get(part, 0) + 1
        assert names.setdefault((part, seen[part]), kmer) == kmer
    assert len(set(names.values())) == len(names)
    later = numbered_kmers("q" * 30 + text).tolist()  # numbers depend on the k-mer's own repeats alone
    assert set(names.values()) <= set(later)


def test_likeness_falls_with_edits_and_with_moved_passages():
    text = _text(600, 2)
    words = text.split()
    few, many = words.copy(), words.copy()
    for i in range(0, 600, 60):
        few[i] = "changed"
    for i in range(0, 600, 8):
        many[i] = "changed"
    moved = " ".join(words[300:] + words[:300])
    base = order_minhash(text)
    near, far, swapped, other = (_share(base, order_minhash(t)) for t in (" ".join(few), " ".join(many), moved, _text(600, 3)))
    assert 1 > near > far > other
    assert swapped < 0.8  # the same k-mers, but half of the pairs stand in the other order


def test_odd_rows(spark):
    texts = [None, "", "x", "x", "short", "é" * 9, _text(40_000, 4), "\U0001f600 smile"]
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id int, text string, print string")
    got = fingerprint(rows, {"text": "print"})
    assert got.columns == ["id", "text", "print"]
    prints = {r.id: r.print for r in got.collect()}
    assert prints == {i: order_minhash(t) for i, t in enumerate(texts)}
    assert prints[0] == prints[1] == "" and prints[2] == prints[3]
    assert {len(p) for i, p in prints.items() if i > 1} == {HASHES * DIGITS}
    assert fingerprint(rows.limit(0), {"text": "print"}).count() == 0
    pairs = got.alias("a").join(got.alias("b"), F.lit(True)).select("a.id", F.col("b.id").alias("other"), likeness(F.col("a.print"), F.col("b.print")).alias("near"))
    near = {(r.id, r.other): r.near for r in pairs.collect()}
    assert near[0, 1] == 1 and near[0, 2] == 0 and near[2, 3] == 1
    assert all(near[i, j] == _share(prints[i], prints[j]) for i in range(2, 8) for j in range(2, 8))

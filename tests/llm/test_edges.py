"""Short benchmark items, id types, token budgets, missing training pages, and
tables with odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from statusflow.llm.contamination import find_leaks
from statusflow.llm.main_text import extract_main_text
from statusflow.llm.packing import pack

# made up for the test
ITEM = "which river is longest"


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, left = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(left[j] + 1, row[-1] + 1, left[j - 1] + (x != y)))
    return row[-1]


def test_edited_items_of_any_length_are_found(spark):
    rng, rows, items = random.Random(5), [], []
    for n in range(20, 75):
        item = "".join(rng.choices("abcdefghijklmnop ", k=n - 2)).strip().replace("  ", "qx")
        item = "k" + " ".join(item.split()) + "v"
        edited = list(item)
        for at in rng.sample(range(1, len(item) - 1), len(item) // 20):
            edited[at] = "Ω"
        items.append((n, item))
        rows.append((n, "some words before " + "".join(edited) + " and after", item))
    found = find_leaks(spark.createDataFrame(rows, "doc_id int, text string, item_id string"), spark.createDataFrame(items, "item_id int, text string"))
    assert found.schema["item_id"].dataType.simpleString() == "int"
    got = {(r.doc_id, r.item_id): r.edits for r in found.collect()}
    assert got == {(n, n): len(item) // 20 for n, item in items}
    assert _distance("abc", "axc") == 1


def test_leaks_equal_a_search_of_all_windows(spark):
    rng = random.Random(8)
    texts = []
    for i in range(60):
        words = rng.choices(["which", "river", "is", "longest", "the", "longer"], k=rng.randint(0, 12))
        if i % 3 == 0:
            at = rng.randrange(len(ITEM))
            words.insert(rng.randint(0, len(words)), ITEM[:at] + rng.choice(["", "z", "zz"]) + ITEM[at + rng.randrange(2) :])
        texts.append(" ".join(words))
    want = {i for i, t in enumerate(texts) if any(_distance(ITEM, t[a:b]) <= 1 for a in range(len(t)) for b in range(a + 21, min(a + 24, len(t) + 1)))}
    docs = spark.createDataFrame([*enumerate(texts), (None, None), (99, "")], "doc_id long, text string")
    items = spark.createDataFrame([("a", ITEM), ("b", None), ("c", " ")], "item_id string, text string")
    assert {r.doc_id for r in find_leaks(docs, items).collect()} == want
    assert find_leaks(docs, items.limit(0)).isEmpty() and find_leaks(docs.limit(0), items).isEmpty()


def test_no_padded_batch_exceeds_its_budget(spark):
    lengths = [90, 120, 99, 100, 101, 3, 3, 50, 700, None]
    docs = spark.createDataFrame([(i, n, "x") for i, n in enumerate(lengths)], "doc_id int, n int, slot string")
    for buckets in (1, 2, 3, 8):
        rows = pack(docs, F.col("n"), buckets=buckets, token_budget=100).collect()
        assert len(rows) == len(lengths)
        for batch in {r.batch_id for r in rows}:
            inside = [r for r in rows if r.batch_id == batch]
            padded = sum(r.bucket_bound for r in inside)
            assert padded <= 100 or (len(inside) == 1 and inside[0].over_budget)
        assert {r.doc_id for r in rows if r.over_budget} == {1, 4, 8}


def test_main_text_needs_labelled_pages(spark):
    pages = spark.createDataFrame([(1, "<p>x</p>")], "page_id int, html string")
    with pytest.raises(ValueError, match="labelled"):
        extract_main_text(pages, spark.createDataFrame([], "html string, labels array<boolean>"))

"""Token counts against the library, where its vocabulary file is at hand."""

from __future__ import annotations

import os
import random

import pytest

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.mark.skipif(not os.path.isfile(MODEL), reason="TOKENIZER_DIR names no vocabulary files")
def test_counts_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    from statusflow.llm.tokens import token_counts

    rng = random.Random(9)
    pieces = ["the", "a", " ", "  ", "▁", "\n", "é", "𝄞", "</s>", "1", "ing", "　", "\t "]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(12))) for _ in range(1500)] + [None, "word " * 5000]
    with open(MODEL, "rb") as file:
        model = file.read()
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = SentencePieceProcessor(model_proto=model)
    want = {(i, len((t or "").encode()), n := len(library.encode(t or "")), n > 4096) for i, t in enumerate(texts)}
    assert {tuple(r) for r in token_counts(rows, model).collect()} == want

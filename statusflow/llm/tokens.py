"""Exact token counts of whole texts under a SentencePiece BPE model.

No entry of such a vocabulary holds a space after another character, so no
merge ever joins what a space separates: a text's tokens are those of its
pre-tokens, each a run of spaces and the characters up to the next space. A
vocabulary string that encodes alone as one token is counted by looking it
up; only other pre-tokens are merged by the model, once each per task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"  # how the model writes a space
REMEMBERED = 200_000  # pre-token counts a task keeps besides the vocabulary
PRE_TOKENS = re.compile(" *[^ ]+| +")


def whole_tokens(model: bytes) -> dict[str, int]:
    """The vocabulary strings that encode alone as exactly one token, written
    without their leading space, after checking that the shortcut holds.

    Raises ValueError if the model changes texts before splitting them, or has
    an entry that spans a word boundary.
    """
    processor = _processor(model)
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    if any(SPACE in p.lstrip(SPACE) for p in pieces):
        raise ValueError("the vocabulary has an entry that spans a word boundary")
    sample = " a  ａ ﬁ\n "
    if processor.normalize(sample) != SPACE + sample.replace(" ", SPACE):
        raise ValueError("the model changes texts before splitting them")
    words = [p[1:] for p in pieces if p.startswith(SPACE) and len(p) > 1 and p[1] != SPACE]
    return {w: 1 for w, ids in zip(words, processor.encode(words, num_threads=1)) if len(ids) == 1}


def _processor(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


class _Counts(dict):
    """Tokens of a word after one space; merges and remembers unseen ones."""

    def __init__(self, known: dict[str, int], processor):
        super().__init__(known)
        self.processor, self.room = processor, len(known) + REMEMBERED

    def __missing__(self, word: str) -> int:
        n = len(self.processor.encode(word))  # the model itself puts a space before a text
        if len(self) < self.room and len(word) < 64:
            self[word] = n
        return n


def count_tokens(text: str, counts: _Counts) -> int:
    """Tokens of a whole text; the model puts one space before a text."""
    if not text:
        return 0
    text = text.replace(SPACE, " ")
    if text[0] != " " and text[-1] != " " and "  " not in text:
        return sum(map(counts.__getitem__, text.split(" ")))
    total = 0
    for pre in PRE_TOKENS.findall(" " + text):
        word = pre.lstrip(" ")
        if word and len(pre) == len(word) + 1:
            total += counts[word]
        else:  # a longer run of spaces; encode() puts back the first, and a lone one is a token
            total += len(counts.processor.encode(pre[1:])) if len(pre) > 1 else 1
    return total


def token_counts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", limit: int = 4096) -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more tokens than ``limit``). Begin, end and padding tokens
    are not counted. NULL and empty texts have 0 of each; a repeated row is
    counted each time; other columns are ignored."""
    known = whole_tokens(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _Counts(known, _processor(model))
        for batch in batches:
            n = [count_tokens(t.as_py(), counts) for t in batch.column(1)]
            size = pa.compute.fill_null(pa.compute.binary_length(batch.column(1)), 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), size.cast(pa.int64()), pa.array(n, pa.int64()), pa.array([x > limit for x in n], pa.bool_())],
                ["id", "n_bytes", "n_tokens", "over_limit"],
            )

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean")
    return out.withColumnRenamed("id", id_col)

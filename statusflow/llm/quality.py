"""Quality filtering by an interpretable decision list learned from labels.

Statistics of every text are computed once. Sequential covering learns a list
of rejecting rules from labelled statistics: each rule is grown one threshold
at a time, pruned on held-out rows, and kept only if it is nearly always
right; the rows it covers are set aside before the next rule. The list becomes
a Spark conditional expression over the statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statusflow.llm.tables import hashed_sample, small_side
from statusflow.llm.wordhash import SPACE, shingles, word_hashes
from statusflow.session import snapshot

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_capitals", "n_marks", "n_digits", "n_lines",
]

#: Name -> numerator and denominator of each statistic that rules may use.
#: None of them shifts with the length or the language of a clean text.
RATIOS = {
    "symbols_per_char": ("n_symbols", "word_chars"),
    "capitals_per_char": ("n_capitals", "word_chars"),
    "marks_per_char": ("n_marks", "word_chars"),
    "digits_per_char": ("n_digits", "word_chars"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}


def text_counts(text: bytes) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` for a whole text in UTF-8."""
    data = np.frombuffer(text, dtype=np.uint8)
    seen = np.bincount(data, minlength=256)
    chars = len(data) - int(seen[128:192].sum()) - int(seen[SPACE].sum())
    words = word_hashes(text)
    repeated = 0
    if len(words) >= WINDOW:
        _, group, n = np.unique(shingles(words, WINDOW), return_inverse=True, return_counts=True)
        starts = np.flatnonzero(n[group] > 1)
        edge = np.zeros(len(words) + 1, dtype=np.int64)
        edge[starts] += 1
        np.subtract.at(edge, starts + WINDOW, 1)
        repeated = int(np.count_nonzero(np.cumsum(edge)[:-1]))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words), chars, int(seen[list(SYMBOLS)].sum()), len(lines) - len(set(lines)), repeated,
        int(seen[65:91].sum()), int(seen[33] + seen[63]), int(seen[48:58].sum()), len(lines),
    )


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``COUNTS`` of every row; a NULL text counts as empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            rows = np.array([text_counts(t.as_py() or b"") for t in texts], dtype=np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T.copy())], [id_col, *COUNTS])

    rows = docs.select(docs[id_col], docs[text_col])
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(count, f"`{id_col}` {kind}, " + ", ".join(f"{c} long" for c in COUNTS))


@dataclass(frozen=True)
class Test:
    """One threshold on one statistic."""

    name: str
    above: bool
    bound: float

    def of(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.name] >= self.bound if self.above else values[self.name] <= self.bound

    def column(self) -> Column:
        value = ratio(self.name)
        return value >= self.bound if self.above else value <= self.bound


def ratio(name: str) -> Column:
    top, below = RATIOS[name]
    return F.col(top) / F.greatest(F.col(below), F.lit(1))


def _covered(rule: list[Test], values: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([test.of(values) for test in rule])


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, steps: int) -> list[Test]:
    """Add the threshold of greatest information gain until no good row is
    covered or nothing gains."""
    rule: list[Test] = []
    inside = np.ones(len(bad), dtype=bool)
    while (inside & ~bad).any():
        p, n = (inside & bad).sum(), inside.sum()
        best, gain = None, 1e-9
        for name, column in values.items():
            for bound in np.unique(np.quantile(column[inside], np.linspace(0, 1, steps))):
                for above in (True, False):
                    test = Test(name, above, float(bound))
                    hit = inside & test.of(values)
                    hits, good = hit.sum(), (hit & bad).sum()
                    if good and (got := good * (np.log2(good / hits) - np.log2(p / n))) > gain:
                        best, gain = test, got
        if best is None:
            break
        rule.append(best)
        inside &= best.of(values)
    return rule


def learn_rules(
    stats: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95, most: int = 12, steps: int = 33
) -> list[list[Test]]:
    """Rules that reject ``bad`` rows, in order; each a list of thresholds.

    ``stats`` has a value per row for each name in ``RATIOS``. Every third row
    is held out for pruning. A rule that is right on less than ``precision``
    of the held-out rows it covers, or covers none, is dropped, and the rows
    it covers are left to no other rule. ``most`` rules are tried.
    """
    rules: list[list[Test]] = []
    left = np.ones(len(bad), dtype=bool)
    held_out = np.arange(len(bad)) % 3 == 2

    def part(rows: np.ndarray) -> dict[str, np.ndarray]:
        return {name: column[rows] for name, column in stats.items()}

    for _ in range(most):
        if not (left & bad & ~held_out).any():
            break
        rule = _grow(part(left & ~held_out), bad[left & ~held_out], steps)
        check, truth = part(left & held_out), bad[left & held_out]

        def worth(tests: list[Test]) -> tuple[float, int]:
            hit = _covered(tests, check)
            right = int((hit & truth).sum())
            return (2 * right - hit.sum()) / max(1, hit.sum()), right

        if not rule:
            break
        rule = max((rule[:n] for n in range(len(rule), 0, -1)), key=worth)
        hit = _covered(rule, check)
        if hit.any() and truth[hit].mean() >= precision:
            rules.append(rule)
        left &= ~_covered(rule, stats)
    return rules


def rejected_by(rules: list[list[Test]]) -> Column:
    """Number of the first rule that rejects a row, from 1; 0 if none does."""
    number = F.lit(0)
    for i, rule in reversed(list(enumerate(rules, 1))):
        every = rule[0].column()
        for test in rule[1:]:
            every &= test.column()
        number = F.when(every, F.lit(i)).otherwise(number)
    return number


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_rows: int = 20_000,
) -> DataFrame:
    """Per row of ``docs``: its id, ``COUNTS``, ``base_failed``, ``rule`` (the
    learned rule that rejects it, 0 for none) and ``kept``.

    A text fails the base check with fewer than ten words, or if over a fifth
    of its words lie in five-word windows that the text repeats. ``labels``
    gives ``label_col`` 0 (bad) or 1 for some ids. Rules are learned from
    at most ``sample_rows`` labelled rows, chosen by a hash of their id, and
    applied to every row; without labels of both kinds no rule is learned.
    NULL and empty texts fail the base check. Repeated rows are judged alike.
    """
    stats = snapshot(text_statistics(docs, id_col, text_col), "text-statistics")
    known = labels.filter(F.col(label_col).isin(0, 1)).select(id_col, (F.col(label_col) == 0).alias("bad"))
    sample = (
        hashed_sample(stats.join(known, id_col), id_col, sample_rows)
        .select("bad", *[ratio(name).alias(name) for name in RATIOS])
        .toPandas()
    )
    rules = learn_rules({name: sample[name].to_numpy(float) for name in RATIOS}, sample["bad"].to_numpy(bool))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        stats.withColumn("base_failed", failed)
        .withColumn("rule", rejected_by(rules))
        .withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))
    )


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, whole. Rows that
    share an id go if one of them is rejected; rows without an id stay."""
    judged = judge_quality(docs, labels, id_col, text_col)
    gone = small_side(snapshot(judged.filter(~F.col("kept")).select(id_col), "rejected"))
    return docs.join(gone, id_col, "left_anti").select(docs.columns)

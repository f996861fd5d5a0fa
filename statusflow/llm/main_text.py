"""The main text of web pages, by a linear-chain conditional random field.

A page is read as its leaf blocks: runs of text that no block element breaks.
Each block is main text or not, judged by its ancestors, classes, links and
wording and by the decision on its neighbours. The field is trained on
labelled pages and decoded by Viterbi.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statusflow.llm.tables import hashed_sample

BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol option p pre search section "
    "select summary table tbody td tfoot th thead tr ul".split()
)
HIDDEN = frozenset("head iframe noscript object script style svg template textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSES_ITSELF = frozenset("dd dt li option p td th tr".split())
NAMES = re.compile(r"[A-Za-z]+")
SPACES = re.compile(r"\s+")


@dataclass
class Block:
    """Text of a leaf block and what stands around it."""

    text: str
    features: list[str] = field(default_factory=list)


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, list[str]]] = []
        self.hidden: list[str] = []
        self.pieces: list[str] = []
        self.linked = 0
        self.links = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in HIDDEN:
            self.hidden.append(tag)
        elif tag == "body":
            self.hidden.clear()
        if tag in BLOCKS:
            self.end_block()
            if self.open and tag in CLOSES_ITSELF | {"p"} and self.open[-1][0] == tag:
                self.open.pop()
            elif self.open and self.open[-1][0] == "p":
                self.open.pop()
            names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            marks = [f"in:{tag}"] + [f"name:{n.lower()}" for n in NAMES.findall(names)]
            if tag not in VOID:
                self.open.append((tag, marks))
        elif tag == "a":
            self.links += 1
        elif tag == "br":
            self.pieces.append(" ")

    def handle_endtag(self, tag: str) -> None:
        if tag in self.hidden:
            del self.hidden[self.hidden.index(tag) :]
        if tag in BLOCKS:
            self.end_block()
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    del self.open[i:]
                    break
        elif tag == "a":
            self.links = max(0, self.links - 1)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.pieces.append(data)
            if self.links:
                self.linked += len(data.strip())

    def end_block(self) -> None:
        text = SPACES.sub(" ", "".join(self.pieces)).strip()
        if text:
            self.blocks.append(Block(text, self.describe(text)))
        self.pieces, self.linked, self.links = [], 0, 0

    def describe(self, text: str) -> list[str]:
        words = text.split(" ")
        own = self.open[-1][0] if self.open else "none"
        marks = {m for _, marks in self.open for m in marks}
        marks |= {
            "always",
            f"own:{own}",
            f"words:{min(len(words), 64).bit_length()}",
            f"linked:{min(4, 4 * self.linked // len(text))}",
            f"ends:{'stop' if text[-1] in '.!?…' else 'other'}",
        }
        if "©" in text:
            marks.add("copyright")
        return sorted(marks)


def leaf_blocks(html: str | None) -> list[Block]:
    """The blocks with text of a page, in order, however badly it is closed."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks


class MainTextField:
    """Weights of a chain over two labels, 0 other and 1 main text."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.steps = np.zeros((2, 2))

    def scores(self, blocks: list[Block]) -> np.ndarray:
        out = np.zeros((len(blocks), 2))
        out[:, 1] = [sum(self.weights.get(f, 0.0) for f in b.features) for b in blocks]
        return out

    def marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each label, and of each pair of neighbouring labels
        summed over the page (forward-backward)."""
        n = len(scores)
        ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
        ahead[0] = scores[0]
        for i in range(1, n):
            ahead[i] = scores[i] + np.logaddexp(*(ahead[i - 1][:, None] + self.steps))
            behind[-i - 1] = np.logaddexp(*(self.steps + scores[-i] + behind[-i]).T)
        total = np.logaddexp(*ahead[-1])
        pairs = ahead[:-1, :, None] + self.steps + (scores + behind)[1:, None, :] - total
        return np.exp(ahead + behind - total), np.exp(pairs).sum(axis=0)

    def fit(self, pages: list[tuple[list[Block], list[bool]]], passes: int = 12, rate: float = 0.3, shrink: float = 1e-4) -> MainTextField:
        """Raise the likelihood of the labels, page by page, with steps that
        shrink for weights already moved a lot."""
        moved: dict[str, float] = {}
        moved_steps = np.full((2, 2), 1e-8)
        order = np.random.default_rng(7)
        for _ in range(passes):
            for i in order.permutation(len(pages)):
                blocks, labels = pages[i]
                if not blocks:
                    continue
                truth = np.array(labels, dtype=int)
                chance, pairs = self.marginals(self.scores(blocks))
                for block, miss in zip(blocks, truth - chance[:, 1]):
                    for f in block.features:
                        slope = miss - shrink * self.weights.get(f, 0.0)
                        moved[f] = moved.get(f, 1e-8) + slope * slope
                        self.weights[f] = self.weights.get(f, 0.0) + rate * slope / moved[f] ** 0.5
                seen = np.zeros((2, 2))
                np.add.at(seen, (truth[:-1], truth[1:]), 1)
                moved_steps += (seen - pairs) ** 2
                self.steps += rate * (seen - pairs) / np.sqrt(moved_steps)
        return self

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The most likely labels of a page as a whole (Viterbi)."""
        if not blocks:
            return []
        scores = self.scores(blocks)
        best, back = scores[0], []
        for score in scores[1:]:
            ways = best[:, None] + self.steps
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + score
        label = int(best.argmax())
        out = [label]
        for way in reversed(back):
            label = int(way[label])
            out.append(label)
        return [bool(x) for x in reversed(out)]


def train(labelled: Iterable[tuple[str, list[bool]]]) -> MainTextField:
    """A field trained on pages given as html and a label for each leaf block.
    Raises ValueError if a page has another number of blocks than labels."""
    pages = []
    for html, labels in labelled:
        blocks = leaf_blocks(html)
        if len(blocks) != len(labels):
            raise ValueError(f"a labelled page has {len(blocks)} blocks but {len(labels)} labels")
        pages.append((blocks, labels))
    return MainTextField().fit(pages)


def extract_main_text(pages: DataFrame, labelled: DataFrame, html_col: str = "html", sample_pages: int = 1000) -> DataFrame:
    """``pages`` with ``text``, the main text, and ``n_chars``, its characters,
    in place of the html (and of columns of these names).

    ``labelled`` has columns ``html`` and ``labels`` (a boolean for each leaf
    block); at most ``sample_pages`` of it, chosen by a hash, train the field.
    White space in a block becomes one space, blocks are joined by a line
    feed. NULL, empty and wholly unrelated pages give an empty text; repeated
    rows are read one by one. Without labelled pages there is nothing to learn
    from: that raises ValueError.
    """
    sample = hashed_sample(labelled.select("html", "labels"), "html", sample_pages).collect()
    if not sample:
        raise ValueError("main text needs labelled pages to learn from")
    model = train((r["html"], r["labels"]) for r in sample)
    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    rows = pages.select(*kept, F.col(html_col).alias("text"))
    schema = rows.withColumn("n_chars", F.lit(0).cast("long")).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html in batch.column(len(kept)):
                blocks = leaf_blocks(html.as_py())
                texts.append("\n".join(b.text for b, main in zip(blocks, model.decode(blocks)) if main))
            columns = [*batch.columns[: len(kept)], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "text", "n_chars"])

    return rows.mapInArrow(extract, schema)

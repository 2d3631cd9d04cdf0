"""Main text of web pages by a linear-chain conditional random field.

A page is read as a sequence of text blocks. The field labels each block as main text or
other, from the elements around it, the words in their class, id and role attributes and
the form of its text, and from the label of the block before. Its weights maximise the
likelihood of labelled pages; the best sequence of labels is found by Viterbi decoding.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brainframe.llm.html_blocks import Block, labelled_pages, read_blocks
from brainframe.sources.tables import table_path

TRAINING_PAGES = 600
EPOCHS = 12
RATE = 0.3
SHRINK = 1e-4
SEED = 3
WORD_STEPS = (2, 5, 10, 20, 50)  # block lengths in words that features tell apart


def features(block: Block) -> list[str]:
    """What the field sees of a block."""
    count = block.text.count(" ") + 1
    linked = min(3, 4 * block.linked // (len(block.text) + 1))
    return ["all", f"words {sum(count > s for s in WORD_STEPS)}", f"linked {linked}", f"in {block.tags[-1:]}",
            f"ends {block.text[-1] in '.!?:;'}", f"rights {'©' in block.text}",
            *(f"tag {t}" for t in set(block.tags)), *(f"name {n}" for n in block.names)]


class Field:
    """Weights of block features and of neighbouring labels (0 other, 1 main text)."""

    def __init__(self) -> None:
        self.weights: dict[str, np.ndarray] = {}
        self.moves = np.zeros((2, 2))

    def scores(self, blocks: list[Block]) -> list[tuple[float, float]]:
        none = (0.0, 0.0)
        out = []
        for block in blocks:
            known = [self.weights.get(f, none) for f in features(block)]
            out.append((sum(w[0] for w in known), sum(w[1] for w in known)))
        return out

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels of a page's blocks."""
        if not blocks:
            return []
        (aa, ab), (ba, bb) = self.moves.tolist()
        scores = self.scores(blocks)
        a, b = scores[0]
        back = []
        for other, main in scores[1:]:
            back.append((b + ba > a + aa, b + bb >= a + ab))
            a, b = max(a + aa, b + ba) + other, max(a + ab, b + bb) + main
        labels = [b >= a]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def fit(pages: list[tuple[list[Block], list[bool]]], epochs: int = EPOCHS, seed: int = SEED) -> Field:
    """A field with the weights that make the labels of the given pages likely."""
    names: dict[str, int] = {}
    rows = [[[names.setdefault(f, len(names)) for f in features(b)] for b in blocks] for blocks, _ in pages]
    design = []
    for page in rows:
        x = np.zeros((len(page), len(names)))
        for i, found in enumerate(page):
            x[i, found] = 1
        design.append(x)
    weights, moves = np.zeros((len(names), 2)), np.zeros((2, 2))
    squares, move_squares = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for page in rng.permutation(len(pages)):
            x, labels = design[page], np.array(pages[page][1], int)
            if not len(labels):
                continue
            single, pair = _marginals(x @ weights, moves)
            single[np.arange(len(labels)), labels] -= 1
            np.subtract.at(pair, (labels[:-1], labels[1:]), 1)
            slope = x.T @ single + SHRINK * weights
            squares += slope * slope
            move_squares += pair * pair
            weights -= RATE * slope / np.sqrt(squares)
            moves -= RATE * pair / np.sqrt(move_squares)
    field = Field()
    field.weights = {name: tuple(weights[i].tolist()) for name, i in names.items()}
    field.moves = moves
    return field


def _marginals(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each block's label, and summed over the page of each pair of neighbours."""
    local, step = np.exp(scores - scores.max(axis=1, keepdims=True)), np.exp(moves)
    ahead, behind = np.empty_like(local), np.ones_like(local)
    ahead[0] = local[0] / local[0].sum()
    for i in range(1, len(local)):
        ahead[i] = ahead[i - 1] @ step * local[i]
        ahead[i] /= ahead[i].sum()
    for i in range(len(local) - 2, -1, -1):
        behind[i] = step @ (local[i + 1] * behind[i + 1])
        behind[i] /= behind[i].sum()
    single = ahead * behind
    pairs = ahead[:-1, :, None] * step * (local[1:] * behind[1:])[:, None, :]
    return single / single.sum(axis=1, keepdims=True), (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


@cache
def trained_field() -> Field:
    return fit(labelled_pages(TRAINING_PAGES, SEED))


def page_text(html: str | None, field: Field) -> str:
    """The main text of a whole page: its blocks in page order, one per line."""
    blocks = read_blocks(html)
    return "\n".join(b.text for b, main in zip(blocks, field.decode(blocks), strict=True) if main)


def main_text(html: Column, field: Field | None = None) -> Column:
    """Main text of an HTML column; empty for null, empty and text-free pages."""
    field = field or trained_field()

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(lambda html: page_text(html, field))

    return extracted(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length in characters for every page."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    return pages.select("page_id", "url", main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))

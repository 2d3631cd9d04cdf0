"""Benchmark passages in documents, found by one Aho-Corasick automaton.

Benchmark items and documents are reduced to the same plain words: ASCII letters in lower
case, digits and everything beyond ASCII count, the rest separates. The automaton holds
every window of consecutive item words and reads each document once, word by word, so the
cost does not depend on how many windows there are. What it finds is given as places in
the original text.

A benchmark whose automaton would not fit into a task's memory is cut into parts, and the
documents are read once for each part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brainframe.session import written_copy
from brainframe.sources.tables import table_path

WINDOW_WORDS = 10
PART_CHARS = 3_000_000  # benchmark text of one automaton, which then takes about 300 MB
SPANS = "array<struct<word:int,words:int,start:int,end:int>>"

# Each byte of a UTF-8 text as it counts: A-Z in lower case, and a blank for all ASCII
# characters that are neither letters nor digits.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


class WindowFinder:
    """The automaton over all windows of some benchmark items."""

    def __init__(self, items: Sequence[tuple[str, str]], window: int = WINDOW_WORDS):
        self.codes: dict[bytes, int] = {}
        self.owners: list[set[str]] = []
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for item, text in items:
            words = tuple(self.codes.setdefault(w, len(self.codes) + 1) for w in text.encode().translate(PLAIN).split())
            for start in range(max(1, len(words) - window + 1) if words else 0):
                key = words[start:start + window]
                number, _ = self.automaton.get(key, (len(self.owners), 0))
                if number == len(self.owners):
                    self.owners.append(set())
                    self.automaton.add_word(key, (number, len(key)))
                self.owners[number].add(item)
        if self.owners:
            self.automaton.make_automaton()

    def read(self, text: bytes) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Count of words, runs of hit words as ``(first, end)``, and the items found."""
        words = text.translate(PLAIN).split()
        runs: list[tuple[int, int]] = []
        found = set()
        if self.owners:
            code = self.codes.get
            # Matches come by their last word; one of a short item may lie inside an earlier one.
            for last, (number, length) in self.automaton.iter(tuple([code(w, 0) for w in words])):
                first = last + 1 - length
                while runs and runs[-1][1] >= first:
                    first = min(first, runs.pop()[0])
                runs.append((first, last + 1))
                found.add(number)
        return len(words), runs, set().union(*(self.owners[n] for n in found))


def places(text: bytes, runs: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Runs of words with their places in the text, in code points, end exclusive."""
    if not runs:
        return []
    ends = np.array([m.span() for m in re.finditer(rb"[^ ]+", text.translate(PLAIN))])
    # Code points that begin before each byte.
    before = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    return [{"word": a, "words": b - a, "start": int(before[ends[a, 0]]), "end": int(before[ends[b - 1, 1]])}
            for a, b in runs]


def united(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    """Spans in order, with those that overlap or touch made one."""
    out: list[dict[str, int]] = []
    for span in sorted(spans, key=lambda s: s["word"]):
        if out and span["word"] <= out[-1]["word"] + out[-1]["words"]:
            last = out[-1]
            last["words"] = max(last["words"], span["word"] + span["words"] - last["word"])
            last["end"] = max(last["end"], span["end"])
        else:
            out.append(dict(span))
    return out


def find_passages(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text", window: int = WINDOW_WORDS,
                  part_chars: int = PART_CHARS) -> DataFrame:
    """``(id, n_words, spans, items)``, one row per row of ``documents``.

    A passage is any ``window`` consecutive words of a benchmark item, or all words of a
    shorter item. ``spans`` are the stretches of a text that passages cover: the first word
    and the count of words, and start and end in code points. ``items`` are the ids, as
    sorted text, of the items with a passage in the text. Null and blank texts have no words
    and no passages, on both sides; equal item ids are one item, and items without an id
    share the empty one.
    """
    items = benchmark.select(F.coalesce(F.col(item_column).cast("string"), F.lit("")).alias("item"),
                             F.col(item_text_column).alias("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    parts = -(-size // part_chars) or 1
    rows = documents.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        F.lit(0).cast("long").alias("n_words"), F.array().cast(SPANS).alias("spans"),
        F.array().cast("array<string>").alias("items"))
    for part in range(parts):
        if part:
            rows = written_copy(rows)
        chosen = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        rows = _read_documents(rows, [tuple(r) for r in chosen.collect()], window)
    return rows.drop("text")


def _read_documents(rows: DataFrame, items: list[tuple[str, str]], window: int) -> DataFrame:
    """``rows`` with what the windows of ``items`` add to spans and items."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = WindowFinder(items, window)
        for batch in batches:
            counts, spans, owners = [], [], []
            texts = batch["text"].cast(pa.binary())
            for text, old_spans, old_items in zip(texts, batch["spans"], batch["items"], strict=True):
                text = text.as_py()
                count, runs, found = finder.read(text)
                counts.append(count)
                spans.append(united(old_spans.as_py() + places(text, runs)) if runs else old_spans.as_py())
                owners.append(sorted(found.union(old_items.as_py())))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["text"], pa.array(counts, pa.int64()),
                 pa.array(spans, batch["spans"].type), pa.array(owners, batch["items"].type)], schema=batch.schema)

    return rows.mapInArrow(read, rows.schema)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and how many items it touches."""
    found = find_passages(spark.read.parquet(table_path(tables_dir, "documents")),
                          spark.read.parquet(table_path(tables_dir, "benchmark")))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.words)
    return found.select(
        F.col("id").alias("doc_id"), "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"), "spans")

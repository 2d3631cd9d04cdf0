"""Benchmark passages against a plain search for every window in every text."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from brainframe.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_search(text, items):
    """Spans of hit words, and the items found, window by window."""
    matches = list(WORD.finditer(lowered(text)))
    words = [m[0] for m in matches]
    hit, found = [False] * len(words), set()
    for item, item_text in items:
        own = WORD.findall(lowered(item_text))
        size = min(10, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words)):
            if tuple(words[i:i + size]) in windows:
                hit[i:i + size] = [True] * size
                found.add("" if item is None else str(item))
    spans = []
    for i, match in enumerate(matches):
        if hit[i] and spans and spans[-1][0] + spans[-1][1] == i:
            spans[-1] = (spans[-1][0], spans[-1][1] + 1, spans[-1][2], match.end())
        elif hit[i]:
            spans.append((i, 1, match.start(), match.end()))
    return len(words), spans, sorted(found)


def sample():
    """Made-up words; few different ones, so that windows overlap and repeat."""
    rng = random.Random(5)
    vocabulary = ["Ab", "b", "ç", "É", "7", "日本", "xy", "Z"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-", "\x00", "\t_"]) for _ in range(n))

    items = [(i, text(rng.choice([1, 4, 9, 10, 11, 30]))) for i in range(4, 16)]
    items += [(1, ""), (2, None), (3, "?!"), (None, "xy " * 12), (4, text(14)), (5, items[0][1])]
    documents = [text(rng.randrange(60)) + (items[rng.randrange(len(items))][1] or "") + text(20) for _ in range(60)]
    documents += ["", None, " ", "...", documents[0], "b " * 5000, "x" * 100_000, "É" + "7 " * 40]
    return items, documents


@pytest.mark.parametrize("part_chars", [10**6, 150])
def test_passages_equal_plain_search(spark, part_chars):
    items, texts = sample()
    rows = [(i // 2, t, 1) for i, t in enumerate(texts)]  # every id occurs twice
    found = decontamination.find_passages(
        spark.createDataFrame(rows, "doc_id long, text string, items int"),
        spark.createDataFrame(items, "item_id long, text string"), part_chars=part_chars).collect()
    want = [(i // 2, *plain_search(t, items)) for i, t in enumerate(texts)]
    got = [(r["id"], r["n_words"], [tuple(s) for s in r["spans"]], r["items"]) for r in found]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert sum(bool(w[2]) for w in want) > 20


def test_job_columns(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(1, f"So: {passage.upper()}!"), (2, "nothing"), (3, None)], "doc_id long, text string") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(10, passage), (9, passage)], "item_id long, text string") \
        .write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = {r["doc_id"]: r for r in decontamination.contaminated_documents(spark, str(tmp_path)).collect()}
    assert (rows[1]["n_words"], rows[1]["n_hit"], rows[1]["n_items"], rows[1]["contaminated"]) == (12, 11, 2, True)
    assert rows[1]["items_sha256"] == digest("10,9")
    assert (rows[3]["n_words"], rows[3]["contaminated"], rows[3]["items_sha256"]) == (0, False, digest(""))


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [(r["n_words"], r["spans"]) for r in decontamination.find_passages(documents, items).collect()] == [(2, [])]
    assert decontamination.find_passages(documents.limit(0), items).count() == 0

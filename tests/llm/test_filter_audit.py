"""The audit of filter orders against filtering document by document."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

from brainframe.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sample():
    """Made-up documents ``(doc_id, text, lang)`` that fail the filters in many combinations."""
    rng = random.Random(3)
    texts = ["", None, " \n", "É" * 50, "# " * 200, "a" * 50_000, "w\x1cw   \x0b" * 60]
    for _ in range(60):
        words = [rng.choice("ABCdefgh") + str(rng.randrange(rng.choice([60, 3000]))) for _ in range(rng.choice([5, 99, 100, 150]))]
        texts.append(rng.choice([" ", "  ", "\t"]).join(words) + rng.choice(["", "", " $", "|"]))
    texts += rng.choices(texts, k=40)
    ids = rng.sample(range(1000), len(texts))
    return [(i, t, rng.choice(["en", "de", "", None])) for i, t in zip(ids, texts, strict=True)]


def failures(rows):
    first = {}
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(text or "", i)
    for i, text, part in rows:
        text = text or ""
        words = WORD.findall(text)
        tests = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] != i}
        yield i, part or "", {name for name, fails in tests.items() if fails}


def play(rows, labels):
    """Each order applied to the documents themselves."""
    out, failed = {}, list(failures(rows))
    for part in {p for _, p, _ in failed}:
        own = [(i, f) for i, p, f in failed if p == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, itertools.permutations("ABCDE")):
            left = list(own)
            for step, name in enumerate(order, 1):
                removed = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                fails = sum(name in f for _, f in own)
                shapley[name] += len(removed)
                out[part, order, step] = [len(left), len(removed), fails - len(removed), sum(f == {name} for _, f in own),
                                          sum(labels.get(i, (0, 0))[0] == 1 for i in removed),
                                          sum(labels.get(i, (0, 0))[1] == 1 for i in removed)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def test_every_order_equals_plain_filtering(spark, tmp_path):
    rows = sample()
    rng = random.Random(4)
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i, _, _ in rows[::2]}
    spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5).write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    found = filter_audit.filter_interactions(spark, str(tmp_path)).collect()
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in columns) for r in found}
    assert len(found) == len(got) == 3 * 600
    assert got == play(rows, labels)


def test_matrix_holds_every_word(spark, monkeypatch):
    """Codes name terms alike in all shards, and columns of any name are kept."""
    monkeypatch.setattr(filter_audit, "SHARD_BYTES", 100)
    texts = {i: t for i, (_, t, _) in enumerate(sample())}
    table = spark.createDataFrame([(i, t, -i) for i, t in texts.items()], "shard long, text string, codes_ int")
    matrix, _ = filter_audit.term_matrix(table.withColumnRenamed("codes_", "place").repartition(3))
    rows = matrix.collect()
    assert len(rows) == len(texts) and all(r["place"] == -r["shard"] for r in rows)
    term_of = {}
    for row in rows:
        words = Counter(WORD.findall(texts[row["shard"]] or ""))
        assert sorted(row["counts"]) == sorted(words.values())
        for code in row["codes"]:
            term_of[code] = term_of.get(code, set(words)) & set(words)
    every = {w for t in texts.values() for w in WORD.findall(t or "")}
    assert all(term_of.values()) and len(term_of) == len(every)


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_audit.text_facts(documents).count() == 0

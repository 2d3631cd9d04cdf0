"""Fingerprints and components against a plain bit-by-bit version over all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from brainframe.llm import simhash


def plain_fingerprint(text):
    small = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words, word = [], ""
    for c in small + " ":
        if c == " " or "\t" <= c <= "\r":
            words += [word] * bool(word)
            word = ""
        else:
            word += c
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(ids, prints, bits=2):
    reach = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits:
                a, b = reach[i], reach[j]
                reach = [min(a, b) if r in (a, b) else r for r in reach]
    smallest = {}
    for i, r in zip(ids, reach, strict=True):
        if i is not None:
            smallest[r] = min(i, smallest.get(r, i))
    return [smallest.get(r) for r in reach]


def sample_texts():
    rng = random.Random(4)
    words = ["Alpha", "beta", "gamma", "δelta", "Éta", "theta", "iota\xa0x", "kappa"]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "ß", *[" ".join(rng.choices(words, k=40)) for _ in range(30)]]
    long = " ".join(rng.choices(words, k=3000))
    copies = [long, long, *[long.replace("Alpha", "omega", n) for n in range(1, 30)]]
    return texts + copies


def test_near_duplicates_equal_all_pairs(spark):
    texts = sample_texts()
    ids = [*range(500, 500 + len(texts) - 4), 7, 7, None, None]
    rows = [(i, t, "x") for i, t in zip(ids, texts, strict=True)]
    table = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = simhash.near_duplicates(table, task_size=8)
    got = sorted((r["id"] is None, r["id"] or 0, r["print"] % (1 << 64), r["component_id"] or -1) for r in found.collect())
    prints = [plain_fingerprint(t) for t in texts]
    want = sorted((i is None, i or 0, p, c or -1) for i, p, c in zip(ids, prints, plain_components(ids, prints), strict=True))
    assert got == want


def test_one_document_of_each_group_stays(spark):
    texts = sample_texts()
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id here at all"), (None, "another one without any id")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("print", F.lit("kept"))
    kept = simhash.drop_near_duplicates(table)
    assert kept.columns == table.columns
    ids, values = [i for i, _ in rows], [plain_fingerprint(t) for _, t in rows]
    groups = plain_components([*range(len(ids))], values)
    assert kept.count() == len(set(groups))
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == sorted(
        set(plain_components(ids, values)) - {None})


def test_trie_walk_finds_every_link_between_two_arrays():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = (np.uint64(1) << rng.integers(0, 50, (40, 6), dtype=np.uint64))
    left = np.unique(np.concatenate([base, base ^ flips[:, 0]]))
    right = np.unique(np.concatenate([base ^ flips[:, 1] ^ flips[:, 2], base ^ flips[:, 3] ^ flips[:, 4] ^ flips[:, 5]]))
    right = np.setdiff1d(right, left)
    a, b = simhash.spanning_links(left, right)
    linked = set(a.tolist()) | set(b.tolist())
    near = np.bitwise_count(left[:, None] ^ right[None, :]) <= 2
    assert linked == set(left[near.any(1)].tolist()) | set(right[near.any(0)].tolist())


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(table).count() == 0
    assert simhash.drop_near_duplicates(table).count() == 0

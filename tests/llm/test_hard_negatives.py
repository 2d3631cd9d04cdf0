"""Positives and hard negatives against scores of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from brainframe.llm import hard_negatives


def all_pairs(rows, positives=5, negatives=5):
    usable = [(i, lab, [math.floor(256 * float(x)) for x in v]) for i, v, lab in rows
              if v and lab is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, vector in usable:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i, lab) for i, lab, v in usable
                        if len(v) == len(vector))
        best = [(-s, i) for s, i, lab in scored if lab == label and i != anchor][:positives]
        for score, positive in best:
            near = [(-s, i) for s, i, lab in scored if lab != label and 80 * score <= -100 * s <= 100 * score]
            out += [(anchor, positive, r, i, score, s) for r, (s, i) in enumerate(near[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_rows", [40, 10_000])
def test_equal_to_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 8)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 12))
    vectors = [(centres[i % 6] + rng.normal(size=12) * 0.4).astype(np.float32).tolist() for i in range(300)]
    rows = [(i, v, int(rng.integers(3))) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[i % 4], i % 3) for i in range(60)]  # many equal scores
    rows += [(2000, None, 1), (2010, [], 1), (2020, [1.0] * 11 + [None], 1), (2030, [1.0] * 11 + [math.nan], 2),
             (2040, [math.inf] * 12, 1), (2050, [1.0] * 12, None), (2060, [0.0] * 12, 1), (2070, [1.0, 2.0], 0),
             (2071, [2.0, 2.0], 0), (2072, [1.5, 2.0], 1), (2080, [3.0] * 5, 7)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("rank", F.lit(1))
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, block_rows=block_rows)
    want = all_pairs(rows)
    assert sorted(tuple(r) for r in found.collect()) == want
    assert len(want) > 200


def test_search_skips_boxes():
    """Boxes far from the wanted scores stay closed."""
    rng = np.random.default_rng(2)
    vectors = np.sort(rng.integers(0, 1000, size=(4000, 2)), axis=0)
    tree = hard_negatives.RTree(vectors, 16)
    vectors, ids = vectors[tree.order], tree.order
    anchor = np.array([3, 5])
    least, greatest = (b[0] for b in tree.bounds(anchor[None]))
    opened = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            opened.append(key)
            return np.asarray(self)[key]

    wanted = np.ones(len(ids), bool)
    scores = vectors @ anchor
    for low, high in [(-10**9, 10**9), (3000, 4000)]:
        opened.clear()
        got = hard_negatives.search(tree, vectors.view(Watched), ids, wanted, anchor, least, greatest, [(low, high)], 5)
        inside = [(-int(s), int(i)) for s, i in zip(scores, ids, strict=True) if low <= s <= high]
        assert got == [sorted(inside)[:5]]
        assert len(opened) < 40 < len(vectors) / 16


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).count() == 0

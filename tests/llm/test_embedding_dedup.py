"""Links and components of embeddings against cosines of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from brainframe.llm import embedding_dedup
from brainframe.session import written_copy


def cosine(a, b):
    return float(np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b)))


def sample_vectors():
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 16))
    near = [b + rng.normal(size=16) * s for b in base[:10] for s in (0.01, 0.1, 0.2, 0.25, 0.3)]
    vectors = [v.astype(np.float32).tolist() for v in [*base, *near]]
    odd = [None, [], [0.0] * 16, [1.0] * 15 + [math.nan], [1.0] * 15 + [math.inf], [1.0, None] * 8]
    other_lengths = [[1.0, 2.0], [2.0, 4.0], [1.0, -2.0]]
    return [*vectors, vectors[0], vectors[0], *other_lengths], odd


@pytest.mark.parametrize("block_values", [embedding_dedup.BLOCK_VALUES, 400])
def test_links_equal_all_pairs(spark, block_values):
    good, odd = sample_vectors()
    ids = [*range(10, 10 + len(good) - 1), 10]  # one id occurs twice
    rows = [(i, v, i % 3) for i, v in zip(ids, good, strict=True)] + [(900 + i, v, 0) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, kept int")
    found = embedding_dedup.near_embeddings(table, tile_rows=16, block_values=block_values).collect()
    n = len(good)
    linked = [[i != j and len(good[i]) == len(good[j]) and cosine(good[i], good[j]) >= 0.95 for j in range(n)]
              for i in range(n)]
    reach = list(range(n))
    for i in range(n):
        for j in range(n):
            if linked[i][j] and reach[i] != reach[j]:
                a, b = sorted((reach[i], reach[j]))
                reach = [a if r == b else r for r in reach]
    smallest = [min(ids[j] for j in range(n) if reach[j] == reach[i]) for i in range(n)]
    want = [(ids[i], sum(linked[i]), smallest[i], ids[i] == smallest[i]) for i in range(n)]
    want += [(900 + i, 0, 900 + i, True) for i in range(len(odd))]
    assert sorted((r["id"], r["n_links"], r["component_id"], r["kept"]) for r in found) == sorted(want)
    assert any(w[1] for w in want)


def test_rounding_bound_misses_no_pair():
    rng = np.random.default_rng(3)
    first = rng.normal(size=(200, 8))
    first[:, 0] *= 50  # one large component makes the rounding of the others coarse
    values = np.concatenate([first, first + rng.normal(size=first.shape) * 3])
    counts, _ = embedding_dedup.tile_links(values, np.ones(len(values), np.int64), None, 0.95)
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    assert counts.tolist() == ((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist()


def test_empty_table(spark):
    assert embedding_dedup.near_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_vectors_are_not_repeated_in_shuffles(spark, monkeypatch):
    stored = []

    def written(df):
        stored.append(df._jdf.queryExecution().optimizedPlan().toString())
        return written_copy(df)

    monkeypatch.setattr(embedding_dedup, "written_copy", written)
    vectors, _ = sample_vectors()
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    embedding_dedup.near_embeddings(table, tile_rows=16, block_values=400).count()
    assert not any("Generate" in plan for plan in stored)

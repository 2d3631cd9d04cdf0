from __future__ import annotations

import math

import pytest

from brainframe.llm import mixing


def corpus(spark):
    sizes = {"large": 4000, "middle": 800, "small": 500, None: 600}
    rows = [(i, "one two  three\tfour ", source, "x") for source, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, tokens string"), sizes


def test_budgets_are_met_and_no_row_is_lost(spark):
    table, sizes = corpus(spark)
    mixed = mixing.mix(table, max_repeats=3.0)
    assert mixed.columns == [*table.columns, "pass", "mix_order"]
    rows = mixed.toPandas()
    rows["source"] = rows["source"].fillna("none")
    exponent = 1 - math.log(3) / math.log(8)  # the smallest source is repeated three times
    for source, size in sizes.items():
        own = rows[rows["source"] == (source or "none")]
        assert own["doc_id"].nunique() == size
        assert len(own) == pytest.approx(size * (4000 / size) ** (1 - exponent), rel=0.02)
        assert own.groupby("doc_id")["pass"].apply(lambda p: sorted(p) == [*range(len(p))]).all()
        # Each source advances evenly through the whole mix.
        assert own["mix_order"].mean() == pytest.approx(0.5, abs=0.03)
    assert rows["mix_order"].between(0, 1.01).all()


def test_entropy_target(spark):
    totals = spark.createDataFrame([("a", 8000), ("b", 1000), ("c", 1000), ("d", 0)], "source string, tokens long")
    weighed, _ = mixing.mixing_weights(totals, entropy=0.9)
    weights = {r["source"]: r["weight"] for r in weighed.collect()}
    assert -sum(w * math.log(w) for w in weights.values() if w) == pytest.approx(0.9, abs=1e-6)
    assert sum(weights.values()) == pytest.approx(1)
    assert weights["d"] == 0
    # More than equal shares can give: equal shares.
    weighed, exponent = mixing.mixing_weights(totals, entropy=2.0)
    assert exponent == 0


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, " \n ", None), (4, "word " * 100_000, "b"), (5, "w", "c"), (5, "w", "c")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(table).toPandas()
    assert set(found["doc_id"]) == {1, 2, 3, 4, 5}
    assert (found["pass"] == 0).sum() == len(rows)
    assert mixing.mix(table.limit(0)).count() == 0
    assert mixing.mix(table.where("doc_id < 4")).count() == 3

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from brainframe.llm import quality


def corpus(spark):
    """Made-up documents: plain sentences, and sentences broken up by marks."""
    rng = random.Random(5)
    words = ["river", "stone", "the", "of", "and", "light", "morning", "walked", "a", "quiet", "road"]
    rows = []
    for i in range(400):
        text = rng.choices(words, k=rng.randint(10, 60))
        bad = i % 5 == 0
        rows.append((i, " ".join(w + rng.choice(["%%%", "$$$"]) if bad else w for w in text), "x", int(not bad)))
    return spark.createDataFrame(rows, "doc_id long, text string, target string, truth int")


def test_held_out_documents(spark):
    table = corpus(spark)
    labels = table.where("doc_id % 2 = 0").select("doc_id", F.col("truth").alias("quality"))
    kept = quality.resample(table, labels)
    assert kept.columns == [*table.columns, "log_weight", "sampling_key"]
    chosen = {r["doc_id"] for r in kept.collect()}
    unseen = table.where("doc_id % 2 = 1").collect()
    right = sum((r["doc_id"] in chosen) == bool(r["truth"]) for r in unseen)
    assert right >= 0.97 * len(unseen)


def test_good_documents_without_a_label_stay_in_a_small_table(spark):
    # Made-up texts in which most words are rare, so that a model of the labelled ones alone
    # would know no other text.
    rng = random.Random(8)
    rows = []
    for i in range(300):
        words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 4))) for _ in range(80)]
        bad = i % 6 == 0
        rows.append((i, (" %%% " if bad else " ").join(words), int(not bad)))
    table = spark.createDataFrame(rows, "doc_id long, text string, truth int")
    labels = table.where("doc_id % 3 < 1").select("doc_id", F.col("truth").alias("quality"))
    chosen = {r["doc_id"] for r in quality.resample(table, labels).collect()}
    unseen = [r for r in table.collect() if r["doc_id"] % 3]
    assert sum(r["doc_id"] in chosen for r in unseen) >= 0.97 * len(unseen)


def test_odd_rows(spark):
    table = corpus(spark)
    more = spark.createDataFrame([(None, "the river", "x", 1), (3, None, "x", 1), (4, "", "x", 1), (7, "the road", "x", 1),
                                  (7, "the road", "x", 1)], table.schema)
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 1), (None, 1), (5, None), (0, 0), (9999, 1)], "doc_id long, quality int")
    kept = quality.resample(table.unionByName(more), labels, k=50)
    assert 50 <= kept.count() <= 51  # two equal rows share their fate
    assert quality.resample(table, labels.limit(0)).count() == table.count()
    assert quality.resample(table.limit(0), labels).count() == 0
    assert quality.resample(table, labels, k=0).count() == 0


@pytest.mark.parametrize("values", [[1.0] * 5, [float(i) for i in range(3000)], [1e-300, 1e300, -1e300, 0.0, 0.0],
                                    list(np.random.default_rng(1).normal(size=2000) ** 9)])
def test_kth_largest(spark, values):
    table = spark.createDataFrame([(float(v),) for v in values], "v double")
    for k in {1, len(values) // 2, len(values)}:
        assert quality.kth_largest(table, "v", k) == sorted(values, reverse=True)[k - 1]


def test_sampling_follows_the_weights(spark):
    # With equal weights each document is as likely as any other to be drawn.
    table = spark.createDataFrame([(i, "same words") for i in range(2000)], "doc_id long, text string")
    drawn = quality.resample(table, spark.createDataFrame([], "doc_id long, quality int"), k=500).toPandas()
    assert len(drawn) == 500
    assert 800 < drawn["doc_id"].mean() < 1200

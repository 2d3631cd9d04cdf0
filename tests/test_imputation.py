"""Chained random-forest donor imputation: laws and held-out accuracy.

The tables are built here: three columns driven by one hidden score, a noise
column, a column that is empty throughout, a null id, a repeated row and a row
without any value.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from brainframe.operators import imputation
from brainframe.operators.imputation import impute_chained

COLS = ["a", "b", "c", "noise", "empty"]


def _table(n=240, seed=7):
    rng = np.random.default_rng(seed)
    u = rng.uniform(0, 10, n)
    a = u + rng.normal(0, 0.3, n)
    b = 3 * u + rng.normal(0, 0.3, n)
    c = 2 * u + rng.normal(0, 0.3, n)
    noise = rng.normal(0, 1, n)
    pdf = pd.DataFrame({"id": np.arange(n, dtype="int64"), "a": a, "b": b, "c": c, "noise": noise,
                        "empty": np.nan})
    hidden = rng.random(n) < 0.2
    truth = pdf.b.copy()
    pdf.loc[hidden, "b"] = np.nan
    pdf.loc[rng.random(n) < 0.05, "a"] = np.nan
    return pdf, hidden, truth


def _frame(spark, pdf):
    rows = [tuple(None if (isinstance(v, float) and np.isnan(v)) else v for v in r)
            for r in pdf.itertuples(index=False, name=None)]
    rows.append((None, 1.0, 2.0, 1.5, 0.5, None))      # null id
    rows.append(rows[0])                                # repeated row
    rows.append((9999, None, None, None, None, None))  # no value at all
    return spark.createDataFrame(rows, "id bigint, a double, b double, c double, noise double, empty double")


def test_imputation_laws_and_accuracy(spark):
    pdf, hidden, truth = _table()
    df = _frame(spark, pdf)
    out = impute_chained(df, COLS, iterations=2, trees=10).toPandas()
    again = impute_chained(df, COLS, iterations=2, trees=10).toPandas()
    src = df.toPandas()
    assert len(out) == len(src)
    key = ["id", "noise", "c"]
    out = out.sort_values(key, na_position="first").reset_index(drop=True)
    again = again.sort_values(key, na_position="first").reset_index(drop=True)
    pd.testing.assert_frame_equal(out, again)
    # Gaps are filled (the empty column has nothing to draw from and stays empty).
    assert out[["a", "b", "c", "noise"]].notna().all().all()
    assert out["empty"].isna().all()
    # Observed values are unchanged and every fill is an observed value of its column.
    merged = src.merge(out, on=["id", "c"], suffixes=("_in", "_out")).drop_duplicates()
    for c in ["a", "b"]:
        seen = merged[f"{c}_in"].notna()
        assert (merged.loc[seen, f"{c}_in"] == merged.loc[seen, f"{c}_out"]).all()
        assert set(merged.loc[~seen, f"{c}_out"]) <= set(src[c].dropna())
    # Held-out accuracy: donors from shared leaves beat filling with the mean.
    got = out[out.id.isin(pdf.id[hidden])].set_index("id").b.sort_index()
    want = truth[hidden].set_axis(pdf.id[hidden]).sort_index()
    rmse = float(np.sqrt(((got - want) ** 2).mean()))
    mean_rmse = float(np.sqrt(((pdf.b.mean() - want) ** 2).mean()))
    assert rmse < 0.5 * mean_rmse, (rmse, mean_rmse)


def test_equal_rows_are_filled_alike(spark):
    pdf, _, _ = _table(n=150)
    rows = _frame(spark, pdf).collect()
    gap = [r for r in rows if r["b"] is None or r["a"] is None]
    # Copies far apart, in different partitions, and one that differs in the id only.
    df = spark.createDataFrame([*gap, *rows, *gap, (-1, *gap[0][1:])], "id bigint, a double, b double, c double, noise double, empty double").repartition(7)
    out = impute_chained(df, COLS, iterations=2).collect()
    fills = {}
    for r in out:
        fills.setdefault((r["id"], r["c"], r["noise"]), set()).add((r["a"], r["b"]))
    assert all(len(v) == 1 for v in fills.values())
    assert len(out) == len(rows) + 2 * len(gap) + 1


def test_large_leaves_hand_out_all_donors(spark, monkeypatch):
    """A leaf of many groups still gives every value, about equally often."""
    monkeypatch.setattr(imputation, "GROUP_DONORS", 16)
    table = spark.range(6000).select(F.hex("id").alias(imputation.ROW), F.array(F.lit(0), F.lit(2)).alias("_leaves"),
                                     F.when(F.col("id") < 200, F.col("id").cast("double")).alias("v"))
    fills = imputation.leaf_donors(table, "v", 5)
    counts = [r["count"] for r in fills.groupBy("fill").count().collect()]
    assert len(counts) == 200 and sum(counts) == 5800
    assert max(counts) < 90


def test_forest_routes_each_row_once(spark, monkeypatch):
    kept = []
    donors = imputation.leaf_donors

    def watched(routed, value, tag):
        kept.append(routed.storageLevel.useMemory)
        return donors(routed, value, tag)

    monkeypatch.setattr(imputation, "leaf_donors", watched)
    impute_chained(_frame(spark, _table(40)[0]), COLS, iterations=1, trees=2)
    assert kept and all(kept)

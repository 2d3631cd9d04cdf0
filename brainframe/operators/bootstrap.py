"""Bootstrap refits of grouped least-squares models from weighted cross-products.

A refit needs only the weighted sums X'WX, X'Wy and y'Wy. Each model's rows are cut
into chunks of bounded size; a task sees one chunk, draws the replicate weights of
its rows for all replicates at once and returns the weighted sums as one matrix
product (replicates x rows times rows x cross-products). Chunks of the same model
are then added up by a grouped sum, so no task ever holds a whole model's rows and
Python never loops over rows.

Two resampling schemes:

* ``multinomial`` draws exactly n rows with replacement per replicate. It is split
  in two exact stages: the replicate's draw counts per chunk (a multinomial over
  chunk sizes, computed per model over one small row per chunk), then the counts
  within each chunk (its rows drawn one by one and counted).
* ``poisson`` gives every row an independent Poisson(1) weight, the usual
  approximation for very large samples; it needs no first stage.

Draws come from NumPy generators seeded by (seed, model key, chunk), so results do
not depend on how Spark partitions the work.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brainframe.operators import linalg

# Rows per chunk, the part of a model that one task works through. Each chunk gives one row
# of sums per replicate, so larger chunks shuffle less.
CHUNK_ROWS = 200_000
# Rows of a chunk that are weighted at once.
ROW_BLOCK = 2000
# Replicates drawn per block inside a task; their weights stay in the processor's cache.
REPLICATE_BLOCK = 100


def key_seed(values: Sequence) -> int:
    return zlib.crc32("\x1f".join(str(v) for v in values).encode())


def upper_pairs(p: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(p) for j in range(i, p)]


def moment_names(p: int) -> list[str]:
    """Column names of the upper triangle of the (terms + y) cross-product matrix."""
    return [f"m{i}_{j}" for i, j in upper_pairs(p + 1)]


def draw_weights(rng: np.random.Generator, draws: np.ndarray, rows: int) -> np.ndarray:
    """How often each of ``rows`` equally likely rows is drawn in each replicate.

    Replicate ``i`` draws ``draws[i]`` times. Drawing rows one by one and counting them is
    several times faster than a multinomial draw, which needs a binomial for every row.
    """
    places = rng.integers(0, rows, int(draws.sum()), dtype=np.int32)
    starts = np.repeat(np.arange(len(draws)) * rows, draws)
    return np.bincount(starts + places, minlength=len(draws) * rows).reshape(len(draws), rows).astype(float)


def _with_chunks(rows: DataFrame, value_cols: Sequence[str], chunks: int) -> DataFrame:
    return rows.withColumn("_chunk", F.pmod(F.xxhash64(*value_cols), F.lit(chunks)).cast("int"))


def _chunk_totals(rows: DataFrame, keys: Sequence[str], replicates: int, seed: int) -> DataFrame:
    """Per model and chunk, each replicate's number of draws from that chunk."""
    sizes = rows.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_size"))
    key_fields = [f for f in rows.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [T.StructField("_chunk", T.IntegerType()),
                                        T.StructField("_totals", T.ArrayType(T.LongType()))])

    def draw(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_chunk").reset_index(drop=True)
        sizes_ = pdf["_size"].to_numpy(dtype=np.int64)
        n = int(sizes_.sum())
        rng = np.random.default_rng([seed, key_seed(pdf.loc[0, list(keys)].tolist()), 0])
        totals = rng.multinomial(n, sizes_ / n, size=replicates)
        out = pdf[list(keys) + ["_chunk"]].copy()
        out["_totals"] = [totals[:, k].astype(np.int64) for k in range(len(pdf))]
        return out

    return sizes.groupBy(*keys).applyInPandas(draw, schema)


def replicate_moments(rows: DataFrame, keys: Sequence[str], terms: Sequence[str], y: str,
                      replicates: int, seed: int, method: str = "multinomial",
                      chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """(keys, replicate, m*) weighted cross-products of ``terms`` and ``y`` per replicate.

    ``rows`` holds one row per observation with the design columns already built.
    """
    p = len(terms)
    names = moment_names(p)
    value_cols = [*terms, y]
    largest = rows.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    chunks = max(1, math.ceil(largest / chunk_rows))
    data = _with_chunks(rows.select(*keys, *value_cols), value_cols, chunks)
    key_fields = [f for f in data.schema.fields if f.name in keys]
    out_schema = T.StructType(key_fields + [T.StructField("replicate", T.IntegerType())]
                              + [T.StructField(c, T.DoubleType()) for c in names])
    pairs = upper_pairs(p + 1)
    ii = np.array([i for i, _ in pairs])
    jj = np.array([j for _, j in pairs])

    def products(pdf: pd.DataFrame) -> np.ndarray:
        v = pdf[value_cols].to_numpy(dtype=float)
        return v[:, ii] * v[:, jj]

    def emit(key_vals, sums: np.ndarray, start: int) -> pd.DataFrame:
        frame = pd.DataFrame(sums, columns=names)
        frame.insert(0, "replicate", np.arange(start + 1, start + 1 + len(sums), dtype=np.int32))
        for k, v in reversed(list(zip(keys, key_vals))):
            frame.insert(0, k, v)
        return frame

    def ordered(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.sort_values(value_cols, kind="mergesort").reset_index(drop=True)

    if method == "poisson":
        def weigh(pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = ordered(pdf)
            key_vals = pdf.loc[0, list(keys)].tolist()
            chunk = int(pdf.loc[0, "_chunk"])
            rng = np.random.default_rng([seed, key_seed(key_vals), chunk + 1])
            prods = products(pdf)
            sums = np.zeros((replicates, len(names)))
            for row in range(0, len(prods), ROW_BLOCK):
                block = prods[row:row + ROW_BLOCK]
                for start in range(0, replicates, REPLICATE_BLOCK):
                    b = min(REPLICATE_BLOCK, replicates - start)
                    sums[start:start + b] += rng.poisson(1.0, size=(b, len(block))).astype(float) @ block
            return emit(key_vals, sums, 0)

        partial = data.groupBy(*keys, "_chunk").applyInPandas(weigh, out_schema)
    elif method == "multinomial":
        totals = _chunk_totals(data, keys, replicates, seed)

        def draw(pdf: pd.DataFrame, tot: pd.DataFrame) -> pd.DataFrame:
            if pdf.empty:
                return pd.DataFrame(columns=[f.name for f in out_schema.fields])
            pdf = ordered(pdf)
            key_vals = pdf.loc[0, list(keys)].tolist()
            chunk = int(pdf.loc[0, "_chunk"])
            counts = np.asarray(tot["_totals"].iloc[0], dtype=np.int64)
            rng = np.random.default_rng([seed, key_seed(key_vals), chunk + 1])
            prods = products(pdf)
            blocks = [prods[row:row + ROW_BLOCK] for row in range(0, len(prods), ROW_BLOCK)]
            # As between chunks: first how many draws fall into each block, then which rows.
            drawn = rng.multinomial(counts, [len(block) / len(prods) for block in blocks])
            sums = np.zeros((replicates, len(names)))
            for k, block in enumerate(blocks):
                for start in range(0, replicates, REPLICATE_BLOCK):
                    part = slice(start, min(start + REPLICATE_BLOCK, replicates))
                    sums[part] += draw_weights(rng, drawn[part, k], len(block)) @ block
            return emit(key_vals, sums, 0)

        partial = (data.groupBy(*keys, "_chunk")
                   .cogroup(totals.groupBy(*keys, "_chunk")).applyInPandas(draw, out_schema))
    else:
        raise ValueError(f"unknown resampling method {method!r}")

    if chunks == 1:
        return partial
    return partial.groupBy(*keys, "replicate").agg(*[F.sum(c).alias(c) for c in names])


def solve_moments(m: np.ndarray, p: int) -> tuple[np.ndarray, np.ndarray]:
    """Batched least squares from stacked moment rows.

    Returns (coefficients N x p, weight totals per term N x p). Terms are taken in order by
    elimination, in all replicates at once. A term with no weight (a dummy whose level drew
    no rows), or one that the terms before it determine, exactly or nearly, gets NaN.
    """
    n = m.shape[0]
    full = np.zeros((n, p + 1, p + 1))
    for k, (i, j) in enumerate(upper_pairs(p + 1)):
        full[:, i, j] = m[:, k]
        full[:, j, i] = m[:, k]
    weights = full[:, 0, :p].copy()
    diag = np.einsum("nii->ni", full)[:, :p]
    empty = diag <= 1e-12 * np.maximum(diag.max(axis=1, keepdims=True), 1e-300)
    scale = np.sqrt(np.where(empty, 1.0, diag))
    left = full[:, :p, :] / scale[:, :, None]
    left[:, :, :p] /= scale[:, None, :]
    taken = np.zeros((n, p), dtype=bool)
    for k in range(p):
        # What is left of the term's unit length after the terms before it.
        pivot = left[:, k, k]
        use = (pivot > linalg.ALIAS_TOL) & ~empty[:, k]
        taken[:, k] = use
        row = left[:, k, :] / np.where(use, pivot, 1.0)[:, None]
        factor = np.where(use[:, None], left[:, :, k], 0.0)
        factor[:, k] = 0.0
        left -= factor[:, :, None] * row[:, None, :]
        left[:, k, :] = np.where(use[:, None], row, left[:, k, :])
    return np.where(taken, left[:, :, p] / scale, np.nan), weights

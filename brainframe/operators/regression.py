"""Grouped ordinary and weighted least squares.

The heavy part, summing cross-products of the design over every row, is one
``groupBy().agg`` of built-in expressions: it runs in generated code with partial
(map-side) aggregation, so a group of any size shuffles only one row of sums per
partition. Python only sees one row per group, in ``mapInPandas``, to solve a p x p
system.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brainframe.operators.linalg import coefficient_rows

INTERCEPT = "(intercept)"


def cross_products(df: DataFrame, by: Sequence[str], y: Column, terms: Sequence[tuple[str, Column]],
                   weight: Column | None = None) -> DataFrame:
    """Per group: n (weight total), y'Wy, X'Wy and the upper triangle of X'WX.

    ``terms`` are (name, expression) pairs in design order; include the intercept as
    ``(INTERCEPT, F.lit(1.0))``. Rows with a NULL in y, any term or the weight are
    left out, as ``lm`` does with its default NA handling.
    """
    names = [n for n, _ in terms]
    exprs = [e.cast("double") for _, e in terms]
    w = F.lit(1.0) if weight is None else weight.cast("double")
    cols = [F.col(b) for b in by] + [y.cast("double").alias("__y"), w.alias("__w")]
    cols += [e.alias(f"__x{i}") for i, e in enumerate(exprs)]
    base = df.select(*cols).dropna(subset=["__y", "__w"] + [f"__x{i}" for i in range(len(names))])
    x = [F.col(f"__x{i}") for i in range(len(names))]
    wy = F.col("__w") * F.col("__y")
    aggs = [F.sum("__w").alias("n"), F.sum(wy * F.col("__y")).alias("yty")]
    aggs.append(F.array(*[F.sum(wy * xi) for xi in x]).alias("xty"))
    upper = [F.sum(F.col("__w") * x[i] * x[j]) for i in range(len(x)) for j in range(i, len(x))]
    aggs.append(F.array(*upper).alias("xtx"))
    return base.groupBy(*by).agg(*aggs)


COEF_FIELDS = [
    T.StructField("term", T.StringType()),
    T.StructField("estimate", T.DoubleType()),
    T.StructField("se", T.DoubleType()),
    T.StructField("t", T.DoubleType()),
    T.StructField("p", T.DoubleType()),
    T.StructField("n", T.DoubleType()),
    T.StructField("df", T.IntegerType()),
    T.StructField("rank", T.IntegerType()),
]


def solve_cross_products(cp: DataFrame, by: Sequence[str], terms: Sequence[str]) -> DataFrame:
    """Long coefficient table (by..., term, estimate, se, t, p, n, df, rank)."""
    by = list(by)
    key_fields = [f for f in cp.schema.fields if f.name in by]
    schema = T.StructType(key_fields + COEF_FIELDS)
    term_list = list(terms)

    def fit(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                r = row._asdict()
                keys = [r[b] for b in by]
                for term, est, se, t, p, df, rank in coefficient_rows(
                        r["xtx"], r["xty"], r["yty"], r["n"], term_list):
                    out.append([*keys, term, est, se, t, p, float(r["n"]), int(df), int(rank)])
            yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return cp.select(*by, "n", "yty", "xty", "xtx").mapInPandas(fit, schema)


def grouped_ols(df: DataFrame, by: Sequence[str], y: Column, terms: Sequence[tuple[str, Column]],
                weight: Column | None = None) -> DataFrame:
    """Fit ``y ~ terms`` within each group; returns the long coefficient table."""
    cp = cross_products(df, by, y, terms, weight)
    return solve_cross_products(cp, by, [n for n, _ in terms])

"""Standardisation, outlier trimming, quantile groups and FDR adjustment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def moments(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Mean and sample SD of each column (NULLs ignored), per group."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"__mean_{c}"), F.stddev_samp(c).alias(f"__sd_{c}")]
    return df.groupBy(*by).agg(*aggs)


def zscore(value: Column, mean: Column, sd: Column) -> Column:
    """(value - mean) / sd; NULL when sd is NULL or 0."""
    return F.try_divide(value - mean, F.nullif(sd, F.lit(0.0)))


def _attach(df: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    if by:
        return df.join(stats, on=list(by), how="left")
    # A global aggregate is one row: a broadcast cross join cannot grow with the data.
    return df.crossJoin(F.broadcast(stats))


def standardize(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """z-score ``cols`` with the sample SD, globally or within ``by`` groups."""
    out = _attach(df, moments(df, cols, by), by)
    out = out.withColumns({c: zscore(F.col(c), F.col(f"__mean_{c}"), F.col(f"__sd_{c}")) for c in cols})
    return out.drop(*[f"__mean_{c}" for c in cols], *[f"__sd_{c}" for c in cols])


def within_sd_flag(value: Column, mean: Column, sd: Column, k: float) -> Column:
    """|value - mean| <= k * sd (exactly k SDs is inside)."""
    return F.abs(value - mean) <= F.lit(k) * sd


def fdr_adjust(df: DataFrame, p_cols: Sequence[str], by: Sequence[str], suffix: str = "_fdr") -> DataFrame:
    """Benjamini-Hochberg adjusted copies of p columns within ``by`` groups.

    NULL p-values are not counted in m and get NULL. Groups are families of tests
    (one per region), so the window holds at most the number of tests in a family.
    """
    out = df
    for c in p_cols:
        w_all = Window.partitionBy(*by)
        rank_w = Window.partitionBy(*by).orderBy(F.col(c).asc_nulls_last())
        # A range frame takes tied p-values together, so ties share one adjusted value.
        rev_w = (Window.partitionBy(*by).orderBy(F.col(c).desc_nulls_first())
                 .rangeBetween(Window.unboundedPreceding, Window.currentRow))
        m = F.count(F.col(c)).over(w_all)
        rank = F.row_number().over(rank_w)
        out = out.withColumn(f"__bh_{c}", F.col(c) * m / rank)
        out = out.withColumn(
            f"{c}{suffix}",
            F.when(F.col(c).isNull(), F.lit(None).cast("double"))
            .otherwise(F.least(F.lit(1.0), F.min(F.col(f"__bh_{c}")).over(rev_w))),
        ).drop(f"__bh_{c}")
    return out

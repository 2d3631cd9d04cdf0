"""Level-wise Pearson correlations and Fisher z comparisons.

All marker pairs are handled by one aggregation per level (co-moments via the
numerically stable ``covar_samp``/``var_samp``), rather than one pass per test.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brainframe.functions.distributions import nan_to_null_col, normal_two_sided_p, t_two_sided_p

# Two-sided 95% normal quantile used for the correlation interval.
Z_975 = 1.959964


def pair_list(markers: Sequence[str]) -> list[tuple[str, str]]:
    return list(itertools.combinations(markers, 2))


def correlation_table(df: DataFrame, markers: Sequence[str], by: str, levels: Sequence[str],
                      level_name: str = "burden_level") -> DataFrame:
    """Per unordered pair (list order) and level: n, r, z, t, p, df, r_low, r_high.

    Each row is expanded to one row per marker pair (a narrow inline, no shuffle),
    and a single grouped aggregation over (level, pair) takes the co-moments with the
    numerically stable ``covar_samp``/``var_samp``; partial aggregation means only one
    small row per task and group is shuffled. Every (pair, level) row exists, with
    n = 0 for an empty level; undefined values are NULL, never infinite.
    """
    pairs = pair_list(markers)
    structs = [F.struct(F.lit(i).alias("pair_pos"), F.col(a).cast("double").alias("a"),
                        F.col(b).cast("double").alias("b"))
               for i, (a, b) in enumerate(pairs)]
    long = df.select(F.col(by).alias(level_name), F.inline(F.array(*structs)))
    stats = long.groupBy(level_name, "pair_pos").agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp("a", "b").alias("cov"),
        F.var_samp("a").alias("va"), F.var_samp("b").alias("vb"))
    spark = df.sparkSession
    # Every (pair, level) row appears even when the level has no rows; the grid is a
    # fixed table of pairs x levels, so broadcasting it is safe.
    grid = spark.createDataFrame(
        [(a, b, i, lvl, k) for i, (a, b) in enumerate(pairs) for k, lvl in enumerate(levels)],
        f"marker1 string, marker2 string, pair_pos int, {level_name} string, level_pos int")
    full = F.broadcast(grid).join(stats, ["pair_pos", level_name], "left")
    return finish_correlations(full.withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long")),
                               level_name)


def finish_correlations(df: DataFrame, level_name: str = "burden_level") -> DataFrame:
    """From n, cov, va, vb to the reported correlation columns."""
    n = F.col("n")
    denom = F.sqrt(F.col("va") * F.col("vb"))
    r = F.when((n >= 3) & (F.col("va") > 0) & (F.col("vb") > 0), F.try_divide(F.col("cov"), denom))
    # Rounding can push |r| a hair past 1.
    r = F.when(r > 1.0, 1.0).when(r < -1.0, -1.0).otherwise(r)
    out = df.withColumn("r", r)
    defined = F.col("r").isNotNull() & (F.abs(F.col("r")) < 1.0)
    out = out.withColumns({
        "z": F.when(defined, F.atanh(F.col("r"))),
        "df": (n - 2).cast("int"),
    })
    out = out.withColumn(
        "t", F.when(defined, F.col("r") * F.sqrt(F.try_divide((n - 2).cast("double"), 1.0 - F.col("r") ** 2))))
    out = out.withColumn("p", F.when(F.col("t").isNotNull(),
                                     nan_to_null_col(t_two_sided_p(F.col("t"), F.col("df").cast("double")))))
    half = F.lit(Z_975) / F.sqrt((n - 3).cast("double"))
    out = out.withColumns({
        "r_low": F.when(defined & (n > 3), F.tanh(F.col("z") - half)),
        "r_high": F.when(defined & (n > 3), F.tanh(F.col("z") + half)),
    })
    return out.select("marker1", "marker2", level_name, "n", "r", "z", "t", "p", "df", "r_low", "r_high",
                      *[c for c in ("pair_pos", "level_pos") if c in df.columns])


def fisher_z_test(z1, z2, n1, n2):
    """(se_diff, z_diff, p_value) column expressions for two independent correlations."""
    ok = z1.isNotNull() & z2.isNotNull() & (n1 > 3) & (n2 > 3)
    se = F.sqrt(1.0 / (n1 - 3).cast("double") + 1.0 / (n2 - 3).cast("double"))
    se = F.when(ok, se)
    zd = F.when(ok, (z1 - z2) / se)
    p = F.when(ok, nan_to_null_col(normal_two_sided_p(zd)))
    return se, zd, p


# Level contrasts: output prefix, first level, second level.
CONTRASTS = [("a_mo_", "Advanced", "Moderate"), ("a_mi_", "Advanced", "Mild"), ("mo_mi_", "Moderate", "Mild")]


def compare_correlations(cors: DataFrame, level_name: str = "burden_level",
                         contrasts=CONTRASTS) -> DataFrame:
    """One row per marker pair with Fisher z tests for each level contrast."""
    levels = sorted({lv for _, a, b in contrasts for lv in (a, b)})
    wide = (cors.groupBy("marker1", "marker2", "pair_pos").pivot(level_name, levels)
            .agg(F.first("z").alias("z"), F.first("n").alias("n")))
    cols = [F.col("marker1"), F.col("marker2"), F.col("pair_pos")]
    for prefix, a, b in contrasts:
        se, zd, p = fisher_z_test(F.col(f"{a}_z"), F.col(f"{b}_z"), F.col(f"{a}_n"), F.col(f"{b}_n"))
        cols += [se.alias(f"{prefix}se_diff"), zd.alias(f"{prefix}z_diff"), p.alias(f"{prefix}p_value")]
    return wide.select(*cols)

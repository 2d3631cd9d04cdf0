"""Descriptive tables by group with an overall column, and their tests.

The cohort goes long once (variable, group, value); every statistic is then a
grouped aggregate over that table, with the overall column from the same
aggregation's grouping sets. Tests see one aggregated row per variable (group
sizes, means and variances for ANOVA; a handful of cell counts for chi-square and
Fisher), so Python only ever touches tables of a few cells.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brainframe.functions import columns as C
from brainframe.functions.distributions import f_upper
from brainframe.functions.exact import anova_f, association_test

OVERALL = "Overall"
# A numeric variable with fewer distinct non-null values than this is categorical.
CATEGORICAL_MAX_DISTINCT = 10


def numeric_columns(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, numeric) and f.name not in exclude]


def long_values(df: DataFrame, by: str, cols: Sequence[str]) -> DataFrame:
    """(group, variable, value) with every value as double; NULLs kept."""
    cast = df.select(F.col(by), *[F.col(c).cast("double").alias(c) for c in cols])
    return cast.unpivot([by], list(cols), "variable", "value")


def variable_kinds(long: DataFrame, categorical: Sequence[str] = ()) -> DataFrame:
    """(variable, continuous) from the number of distinct non-null values.

    The result has one row per variable of the table, a size fixed by its schema.
    """
    nd = (long.filter(F.col("value").isNotNull()).select("variable", "value").distinct()
          .groupBy("variable").count())
    all_vars = long.select("variable").distinct()
    kinds = all_vars.join(nd, "variable", "left").fillna(0, ["count"])
    forced = F.col("variable").isin(list(categorical)) if categorical else F.lit(False)
    return kinds.select("variable", ((F.col("count") >= CATEGORICAL_MAX_DISTINCT) & ~forced).alias("continuous"))


def _group_grid(variables: DataFrame, levels: Sequence[str], level_name: str) -> DataFrame:
    groups = variables.sparkSession.createDataFrame([(lv, i) for i, lv in enumerate([*levels, OVERALL])],
                                                    f"{level_name} string, group_pos int")
    # Four groups: a fixed table, safe to broadcast.
    return variables.crossJoin(F.broadcast(groups))


def _anova_p(stats: DataFrame, level_name: str) -> DataFrame:
    """Per variable, the ANOVA p-value across the levels (not the overall group)."""
    per_var = (stats.filter(F.col(level_name) != OVERALL)
               .groupBy("variable")
               .agg(F.collect_list(F.struct("n", "mean", F.pow("sd", 2).alias("var"))).alias("cells")))

    def run(batches):
        for pdf in batches:
            out = []
            for var, cells in zip(pdf["variable"], pdf["cells"]):
                groups = [(int(c["n"]), c["mean"], c["var"]) for c in cells]
                f, d1, d2 = anova_f(groups)
                out.append((var, None if f is None else f_upper(f, float(d1), float(d2))))
            yield pd.DataFrame(out, columns=["variable", "p_value"])

    return per_var.mapInPandas(run, "variable string, p_value double")


def describe_continuous(df: DataFrame, by: str, levels: Sequence[str], variables: Sequence[str],
                        categorical: Sequence[str] = ()) -> DataFrame:
    """n, missing, mean, sample SD and 'mean (sd)' per continuous variable and group.

    A variable is continuous when it has at least ten distinct non-null values and
    is not listed in ``categorical``. Groups are ``levels`` plus the overall column.
    """
    long = long_values(df, by, variables)
    kinds = variable_kinds(long, categorical)
    cont = kinds.filter("continuous").select("variable")
    # One row per variable of the schema: bounded by the column count.
    data = long.join(F.broadcast(cont), "variable")
    agg = (data.groupingSets([["variable", by], ["variable"]], "variable", by)
           .agg(F.count("value").alias("n"),
                F.count_if(F.col("value").isNull()).alias("missing"),
                F.avg("value").alias("mean"),
                F.stddev_samp("value").alias("sd"),
                F.grouping(by).alias("_overall")))
    agg = agg.withColumn(by, F.when(F.col("_overall") == 1, F.lit(OVERALL)).otherwise(F.col(by))).drop("_overall")
    grid = _group_grid(cont, levels, by)
    full = grid.join(agg, ["variable", by], "left").fillna(0, ["n", "missing"])
    full = full.withColumn(
        "summary",
        F.when(F.col("mean").isNotNull(),
               F.format_string("%s (%s)", F.format_string("%.2f", F.round("mean", 2)),
                               F.coalesce(F.format_string("%.2f", F.round("sd", 2)), F.lit("NA")))))
    p = _anova_p(full, by)
    out = full.join(p, "variable", "left")
    return out.select("variable", by, F.col("n").cast("long"), F.col("missing").cast("long"),
                      "mean", "sd", "summary", "p_value")


def describe_categorical(df: DataFrame, by: str, levels: Sequence[str], variables: Sequence[str],
                         labels: dict[str, dict[int, str]] | None = None) -> DataFrame:
    """n and percent per categorical variable, observed value and group, with a test.

    Variables in ``labels`` are categorical with those value labels; other numeric
    variables are categorical when they have fewer than ten distinct values. Each
    (variable, value) seen anywhere gets a row for every group, n = 0 included.
    """
    labels = labels or {}
    long = long_values(df, by, variables)
    kinds = variable_kinds(long, list(labels))
    cat = kinds.filter(~F.col("continuous") | F.col("variable").isin(list(labels))).select("variable")
    data = long.join(F.broadcast(cat), "variable").filter(F.col("value").isNotNull())
    text = C.number_text(F.col("value"))
    for var, mapping in labels.items():
        expr = None
        for code, label in mapping.items():
            cond = (F.col("variable") == var) & (F.col("value") == float(code))
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        text = expr.otherwise(text)
    data = data.withColumn("value", text)
    counts = data.groupBy("variable", "value", by).agg(F.count(F.lit(1)).alias("n"))
    observed = counts.select("variable", "value").distinct()
    grid = _group_grid(observed, levels, by)
    overall = counts.groupBy("variable", "value").agg(F.sum("n").alias("n")).withColumn(by, F.lit(OVERALL))
    cells = counts.unionByName(overall.select("variable", "value", by, "n"))
    full = grid.join(cells, ["variable", "value", by], "left").fillna(0, ["n"])
    denom = full.groupBy("variable", by).agg(F.sum("n").alias("_total"))
    full = full.join(denom, ["variable", by])
    full = full.withColumn("pct", F.try_divide(F.col("n") * 100.0, F.col("_total").cast("double")))

    per_var = (counts.groupBy("variable")
               .agg(F.collect_list(F.struct(F.col(by).alias("level"), "value", "n")).alias("cells")))

    def run(batches):
        for pdf in batches:
            out = []
            for var, cl in zip(pdf["variable"], pdf["cells"]):
                lv = sorted({c["level"] for c in cl})
                vals = sorted({c["value"] for c in cl})
                table = [[0] * len(vals) for _ in lv]
                for c in cl:
                    table[lv.index(c["level"])][vals.index(c["value"])] += int(c["n"])
                p, test = association_test(table)
                out.append((var, p, test))
            yield pd.DataFrame(out, columns=["variable", "p_value", "test"])

    tests = per_var.mapInPandas(run, "variable string, p_value double, test string")
    out = full.join(tests, "variable", "left")
    return out.select("variable", "value", by, F.col("n").cast("long"), "pct", "p_value", "test")

"""Moderation models: does the slope of a response on an amyloid or tau marker change
with small-vessel burden?

96 models (2 burden codings x 4 markers x 12 responses) share one plan: the cohort
is expanded to one row per (model, subject) by an inline array (narrow, no shuffle),
outliers are flagged against one row of cohort means and SDs, kept rows are
z-scored with per-model statistics (96 rows, broadcast), and every fit is reduced to
grouped cross-products. The bootstrap refits from weighted cross-products as well
(see ``brainframe.operators.bootstrap``); only per-replicate sums reach Python.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brainframe.operators import bootstrap, regression
from brainframe.operators.ranking import equal_groups
from brainframe.plans.cohort import BUILD_COHORT_SQL, burden_code, cohort_input, write_result
from brainframe.session import cut_lineage

# Model axes, in output order.
VASCULAR_TYPES = ["csvd_level", "wmhv_level"]
AD_MARKERS = ["abeta42", "abeta40", "abeta_ratio", "ptau181"]
RESPONSES = ["gmv", "wmv", "gfap", "wmhv", "nfl", "mmse", "moca", "em", "isp", "lf", "ef", "vs"]
MODEL_KEYS = ["vascular_type", "marker_ad", "marker_response"]
# Rows are kept unless both X and Y lie beyond this many sample SDs of the mean.
TRIM_SD = 3.0
# Continuous covariates z-scored with X and Y over the kept rows.
SCALED_COVARIATES = ["age", "education", "icv"]
TERMS = ["(intercept)", "age", "sex", "education", "hypertension", "diabetes", "icv", "abeta_status",
         "x", "burden1", "burden2", "x:burden1", "x:burden2"]
# Bootstrap defaults: replicates and seed.
REPLICATES = 5000
SEED = 1234
# Relative rank error of the approximate tertile cuts.
APPROX_ACCURACY = 10000

SLOPE_NAMES = ["burden0", "burden1", "burden2"]
DIFF_NAMES = [("diff_burden1_burden0", 1, 0), ("diff_burden2_burden0", 2, 0), ("diff_burden2_burden1", 2, 1)]
SLOPE_COLUMNS = MODEL_KEYS + ["slope_mild", "slope_moderate", "slope_advanced"] + [
    f"{stat}_{name}" for name in SLOPE_NAMES + [d for d, _, _ in DIFF_NAMES]
    for stat in ("mean", "lower_ci", "upper_ci")]


# --- tertiles -------------------------------------------------------------------------


def tertiles_exact(cohort: DataFrame, col: str = "wmhv", out: str = "wmhv_level") -> DataFrame:
    """Rows cut into three consecutive groups by ``col`` (ties by id, then education),
    sizes differing by at most one with larger groups first."""
    rest = F.shiftrightunsigned(F.xxhash64(*cohort.columns), 2)  # tells other rows apart
    return equal_groups(cohort.withColumn("_rest", rest), [col, "id", "education", "_rest"], 3, out).drop("_rest")


def tertiles_approx(cohort: DataFrame, col: str = "wmhv", out: str = "wmhv_level",
                    accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Tertiles from two approximate quantile cuts (one global aggregate, no sort)."""
    cuts = cohort.agg(F.percentile_approx(col, [1.0 / 3.0, 2.0 / 3.0], accuracy).alias("_cuts"))
    # One row of two cut values.
    j = cohort.crossJoin(F.broadcast(cuts))
    level = (F.when(F.col(col) < F.col("_cuts")[0], 0).when(F.col(col) < F.col("_cuts")[1], 1).otherwise(2))
    return j.withColumn(out, level.cast("int")).drop("_cuts")


# --- model rows -----------------------------------------------------------------------


def _level(vascular_type: str) -> Column:
    if vascular_type == "csvd_level":
        return burden_code("csvd_level")
    return F.col("wmhv_level")


def model_rows(cohort: DataFrame) -> DataFrame:
    """One row per (model, cohort row): x, y, level, keep flag and the covariates."""
    with_levels = tertiles_exact(cohort)
    variables = sorted(set(AD_MARKERS) | set(RESPONSES))
    moments = with_levels.agg(*[F.avg(v).alias(f"_m_{v}") for v in variables],
                              *[F.stddev_samp(v).alias(f"_s_{v}") for v in variables])
    # A single row of cohort means and SDs.
    j = with_levels.crossJoin(F.broadcast(moments))

    def inside(v: str) -> Column:
        return F.abs(F.col(v) - F.col(f"_m_{v}")) <= F.lit(TRIM_SD) * F.col(f"_s_{v}")

    structs = []
    for vt in VASCULAR_TYPES:
        for ad in AD_MARKERS:
            for resp in RESPONSES:
                keep = F.coalesce(inside(ad) | inside(resp), F.lit(False))
                structs.append(F.struct(F.lit(vt).alias("vascular_type"), F.lit(ad).alias("marker_ad"),
                                        F.lit(resp).alias("marker_response"), F.col(ad).alias("x"),
                                        F.col(resp).alias("y"), _level(vt).cast("int").alias("level"),
                                        keep.alias("keep")))
    covs = ["age", "sex", "education", "hypertension", "diabetes", "icv", "abeta_status"]
    return j.select(*covs, F.inline(F.array(*structs)))


def trim_counts_of(rows: DataFrame) -> DataFrame:
    agg = rows.groupBy(*MODEL_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("keep").alias("n_kept"),
        *[F.count_if(F.col("keep") & (F.col("level") == k)).alias(f"n_level{k}") for k in range(3)])
    return agg.select(*MODEL_KEYS, "n_rows", "n_kept", (F.col("n_rows") - F.col("n_kept")).alias("n_dropped"),
                      "n_level0", "n_level1", "n_level2")


def design_rows(rows: DataFrame) -> DataFrame:
    """Kept rows with X, Y and the continuous covariates z-scored within each model,
    and the 13 design columns of the interaction model."""
    kept = rows.filter("keep")
    scaled = ["x", "y", *SCALED_COVARIATES]
    stats = kept.groupBy(*MODEL_KEYS).agg(*[F.avg(c).alias(f"_m_{c}") for c in scaled],
                                          *[F.stddev_samp(c).alias(f"_s_{c}") for c in scaled])
    # One row per model: 96 rows.
    j = kept.join(F.broadcast(stats), MODEL_KEYS)
    z = {c: F.try_divide(F.col(c) - F.col(f"_m_{c}"), F.nullif(F.col(f"_s_{c}"), F.lit(0.0))) for c in scaled}
    b1 = (F.col("level") == 1).cast("double")
    b2 = (F.col("level") == 2).cast("double")
    cols = {
        "(intercept)": F.lit(1.0), "age": z["age"], "sex": F.col("sex").cast("double"),
        "education": z["education"], "hypertension": F.col("hypertension").cast("double"),
        "diabetes": F.col("diabetes").cast("double"), "icv": z["icv"],
        "abeta_status": F.col("abeta_status").cast("double"), "x": z["x"], "burden1": b1, "burden2": b2,
        "x:burden1": z["x"] * b1, "x:burden2": z["x"] * b2,
    }
    return j.select(*MODEL_KEYS, *[e.alias(_safe(n)) for n, e in cols.items()], z["y"].alias("y"))


def _safe(term: str) -> str:
    return term.replace("(", "").replace(")", "").replace(":", "_")


SAFE_TERMS = [_safe(t) for t in TERMS]


def interaction_coefficients_of(design: DataFrame) -> DataFrame:
    terms = [(t, F.col(_safe(t))) for t in TERMS]
    coefs = regression.grouped_ols(design, MODEL_KEYS, F.col("y"), terms)
    return coefs.select(*MODEL_KEYS, "term", "estimate", "se", "t", "p", F.col("n").cast("long").alias("n"),
                        F.col("df").cast("int").alias("df"))


def full_sample_slopes(coefs: DataFrame) -> DataFrame:
    wide = coefs.groupBy(*MODEL_KEYS).pivot("term", ["x", "x:burden1", "x:burden2"]).agg(F.first("estimate"))
    return wide.select(*MODEL_KEYS, F.col("x").alias("slope_mild"),
                       (F.col("x") + F.col("`x:burden1`")).alias("slope_moderate"),
                       (F.col("x") + F.col("`x:burden2`")).alias("slope_advanced"))


REPLICATE_COLUMNS = MODEL_KEYS + ["replicate"] + SLOPE_NAMES + [d for d, _, _ in DIFF_NAMES]


def replicate_slopes(design: DataFrame, replicates: int = REPLICATES, seed: int = SEED,
                     method: str = "multinomial") -> DataFrame:
    """Per model and replicate: the three slopes and their three differences."""
    moments = bootstrap.replicate_moments(design, MODEL_KEYS, SAFE_TERMS, "y", replicates, seed, method)
    p = len(TERMS)
    names = bootstrap.moment_names(p)
    ix, i1, i2 = TERMS.index("x"), TERMS.index("x:burden1"), TERMS.index("x:burden2")
    b1, b2 = TERMS.index("burden1"), TERMS.index("burden2")
    schema = T.StructType([T.StructField(k, T.StringType()) for k in MODEL_KEYS]
                          + [T.StructField("replicate", T.IntegerType())]
                          + [T.StructField(c, T.DoubleType()) for c in REPLICATE_COLUMNS[4:]])

    def solve(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            coef, weights = bootstrap.solve_moments(pdf[names].to_numpy(dtype=float), p)
            total, w1, w2 = weights[:, 0], weights[:, b1], weights[:, b2]
            s0 = np.where(total - w1 - w2 > 0, coef[:, ix], np.nan)
            s1 = np.where(w1 > 0, coef[:, ix] + coef[:, i1], np.nan)
            s2 = np.where(w2 > 0, coef[:, ix] + coef[:, i2], np.nan)
            slopes = {0: s0, 1: s1, 2: s2}
            out = pdf[MODEL_KEYS + ["replicate"]].copy()
            for k, name in enumerate(SLOPE_NAMES):
                out[name] = slopes[k]
            for name, a, b in DIFF_NAMES:
                out[name] = slopes[a] - slopes[b]
            yield out

    out = moments.mapInPandas(solve, schema)
    return out.select(*MODEL_KEYS, "replicate",
                      *[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) for c in REPLICATE_COLUMNS[4:]])


def summarize_replicates(reps: DataFrame) -> DataFrame:
    """Mean and 2.5% / 97.5% linearly interpolated quantiles of each slope and difference."""
    cols = SLOPE_NAMES + [d for d, _, _ in DIFF_NAMES]
    aggs = []
    for c in cols:
        q = F.percentile(c, [0.025, 0.975])
        aggs += [F.avg(c).alias(f"mean_{c}"), q[0].alias(f"lower_ci_{c}"), q[1].alias(f"upper_ci_{c}")]
    return reps.groupBy(*MODEL_KEYS).agg(*aggs)


def moderation_design(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The z-scored design rows of the 96 models, checkpointed (they feed every fit)."""
    return cut_lineage(design_rows(model_rows(cohort_input(spark, tables_dir, reused=True))))


def slopes_table(design: DataFrame, method: str, replicates: int = REPLICATES, seed: int = SEED) -> DataFrame:
    coefs = interaction_coefficients_of(design)
    slopes = full_sample_slopes(coefs)
    summary = summarize_replicates(replicate_slopes(design, replicates, seed, method))
    return slopes.join(summary, MODEL_KEYS, "left").select(*SLOPE_COLUMNS)


# --- jobs over the study tables -------------------------------------------------------


def tertile_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact lesion-volume tertile of every cohort row."""
    return tertiles_exact(cohort_input(spark, tables_dir, reused=True)).select("id", "wmhv", "wmhv_level")


def tertile_groups_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lesion-volume tertiles from approximate quantile cuts."""
    return tertiles_approx(cohort_input(spark, tables_dir, reused=True)).select("id", "wmhv", "wmhv_level")


def moderation_trim_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows kept and dropped by the outlier rule, per model and burden level."""
    return trim_counts_of(model_rows(cohort_input(spark, tables_dir, reused=True)))


def interaction_model_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full coefficient tables of the 96 full-sample interaction models."""
    return interaction_coefficients_of(moderation_design(spark, tables_dir))


def moderation_slopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slopes per burden level with exact-resampling bootstrap intervals; written."""
    table = slopes_table(moderation_design(spark, tables_dir), "multinomial")
    return write_result(table, "moderation_slopes")


def bootstrap_slopes_poisson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slopes per burden level with Poisson-weight bootstrap intervals."""
    return slopes_table(moderation_design(spark, tables_dir), "poisson")


def bootstrap_replicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and replicate, the refitted slopes and their differences."""
    return replicate_slopes(moderation_design(spark, tables_dir))


# --- the same results as SQL statements -----------------------------------------------

_LEVELLED_COHORT = f"""
cohort AS ({BUILD_COHORT_SQL}),
numbered AS (SELECT c.*, row_number() OVER (ORDER BY wmhv, id, education) AS rn, count(*) OVER () AS n FROM cohort c),
levelled AS (
  SELECT *,
    CASE csvd_level WHEN 'Mild' THEN 0 WHEN 'Moderate' THEN 1 WHEN 'Advanced' THEN 2 END AS csvd_code,
    CASE WHEN rn <= (n % 3) * (n // 3 + 1) THEN (rn - 1) // (n // 3 + 1)
         ELSE (n % 3) + (rn - (n % 3) * (n // 3 + 1) - 1) // greatest(n // 3, 1) END::INT AS wmhv_level
  FROM numbered
)"""

TERTILE_GROUPS_SQL = f"""
WITH {_LEVELLED_COHORT}
SELECT id, wmhv, wmhv_level FROM levelled
"""

MODERATION_TRIM_COUNTS_SQL = f"""
WITH {_LEVELLED_COHORT},
models AS (
  SELECT * FROM (VALUES ('csvd_level'), ('wmhv_level')) v(vascular_type),
    (VALUES ('abeta42'), ('abeta40'), ('abeta_ratio'), ('ptau181')) a(marker_ad),
    (VALUES ('gmv'), ('wmv'), ('gfap'), ('wmhv'), ('nfl'), ('mmse'), ('moca'), ('em'), ('isp'), ('lf'), ('ef'),
            ('vs')) r(marker_response)
),
rows AS (
  SELECT m.*,
    CASE m.marker_ad WHEN 'abeta42' THEN abeta42 WHEN 'abeta40' THEN abeta40 WHEN 'abeta_ratio' THEN abeta_ratio
      ELSE ptau181 END AS x,
    CASE m.marker_response WHEN 'gmv' THEN gmv WHEN 'wmv' THEN wmv WHEN 'gfap' THEN gfap WHEN 'wmhv' THEN wmhv
      WHEN 'nfl' THEN nfl WHEN 'mmse' THEN mmse WHEN 'moca' THEN moca WHEN 'em' THEN em WHEN 'isp' THEN isp
      WHEN 'lf' THEN lf WHEN 'ef' THEN ef ELSE vs END AS y,
    CASE m.vascular_type WHEN 'csvd_level' THEN csvd_code ELSE wmhv_level END AS level
  FROM levelled, models m
),
flagged AS (
  SELECT *, coalesce(abs(x - avg(x) OVER w) <= 3 * stddev_samp(x) OVER w
                     OR abs(y - avg(y) OVER w) <= 3 * stddev_samp(y) OVER w, false) AS keep
  FROM rows WINDOW w AS (PARTITION BY vascular_type, marker_ad, marker_response)
)
SELECT vascular_type, marker_ad, marker_response, count(*) AS n_rows, count(*) FILTER (WHERE keep) AS n_kept,
  count(*) FILTER (WHERE NOT keep) AS n_dropped,
  count(*) FILTER (WHERE keep AND level = 0) AS n_level0, count(*) FILTER (WHERE keep AND level = 1) AS n_level1,
  count(*) FILTER (WHERE keep AND level = 2) AS n_level2
FROM flagged GROUP BY 1, 2, 3
"""

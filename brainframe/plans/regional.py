"""Regional marker models: per plasma marker, imaging measure and region, regress the
regional value on the marker, lesion volume and their product, with covariates.

The whole fit is one grouped aggregation of cross-products over the joined table
(the regional table is the large side; its filter on ``region`` reaches the scan).
The standardised fit needs no second pass: z-scoring is a linear change of basis of
the same design, so its cross-products follow from the raw ones and the group means
and SDs that those raw sums already contain. Python sees one row per model.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brainframe.functions.distributions import t_two_sided
from brainframe.operators import linalg, regression, stats
from brainframe.operators.reshape import natural_join
from brainframe.plans.cohort import cohort_input, write_result
from brainframe.sources import read_table

# Plasma markers stacked as the amyloid/tau predictor.
AD_MARKERS = ["abeta42", "abeta40", "abeta_ratio", "ptau181"]
# Regions 111 and up are outside the modelled set.
REGION_LIMIT = 111
# Design in order; the last three are the reported terms.
COVARIATES = ["age", "sex", "education", "hypertension", "diabetes", "icv", "abeta_status"]
TERMS = [regression.INTERCEPT, *COVARIATES, "wmhv", "ad", "interaction"]
# Terms z-scored in the standardised fit (the product is then of z-scores).
STANDARDIZED = ["age", "education", "icv", "wmhv", "ad"]
REPORTED = {"ad": "ad", "wmhv": "wmhv", "interaction": "interaction"}
KEYS = ["marker", "measure", "region"]

RESULT_COLUMNS = KEYS + [f"{fit}{stat}{term}" for fit in ("beta_", "b_") for term in REPORTED
                         for stat in ("", "se_", "t_", "p_")]
P_COLUMNS = [f"{fit}p_{term}" for fit in ("beta_", "b_") for term in REPORTED]
OUTPUT_COLUMNS = RESULT_COLUMNS + [f"{c}_fdr" for c in P_COLUMNS]


def model_rows(cohort: DataFrame, regional: DataFrame) -> DataFrame:
    """(marker, ad, covariates, wmhv, measure, region, value) with every pairing of a
    subject's cohort rows and regional rows; rows with any NULL are dropped."""
    stacked = cohort.select("id", *COVARIATES, "wmhv", *AD_MARKERS).unpivot(
        ["id", *COVARIATES, "wmhv"], AD_MARKERS, "marker", "ad")
    reg = regional.filter(F.col("region") < REGION_LIMIT).select("id", "measure", "region", "value")
    return natural_join(stacked, reg).dropna()


def design(df: DataFrame):
    cols = [(regression.INTERCEPT, F.lit(1.0))] + [(c, F.col(c)) for c in [*COVARIATES, "wmhv", "ad"]]
    cols.append(("interaction", F.col("wmhv") * F.col("ad")))
    return cols


def standardizing_basis(xtx: np.ndarray, xty: np.ndarray, yty: float, n: float):
    """Cross-products of the standardised design from the raw ones.

    Returns (zt_z, zt_y, yz_yz), or None when a z-scored variable has no spread.
    """
    if n < 2:
        return None
    idx = {t: i for i, t in enumerate(TERMS)}
    mean = xtx[0] / n
    var = (np.diag(xtx) - n * mean * mean) / (n - 1)
    my = xty[0] / n
    vy = (yty - n * my * my) / (n - 1)
    if not vy > 0:
        return None
    sd = {}
    for t in STANDARDIZED:
        j = idx[t]
        if not var[j] > 0:
            return None
        sd[t] = math.sqrt(var[j])
    p = len(TERMS)
    tm = np.eye(p)
    for t in STANDARDIZED:
        j = idx[t]
        tm[:, j] = 0.0
        tm[j, j] = 1.0 / sd[t]
        tm[0, j] = -mean[j] / sd[t]
    w, a, k = idx["wmhv"], idx["ad"], idx["interaction"]
    scale = 1.0 / (sd["wmhv"] * sd["ad"])
    tm[:, k] = 0.0
    tm[k, k] = scale
    tm[w, k] = -mean[a] * scale
    tm[a, k] = -mean[w] * scale
    tm[0, k] = mean[w] * mean[a] * scale
    sy = math.sqrt(vy)
    zt_z = tm.T @ xtx @ tm
    zt_y = tm.T @ (xty - my * xtx[:, 0]) / sy
    yz_yz = (yty - 2.0 * my * xty[0] + n * my * my) / vy
    return zt_z, zt_y, yz_yz


def _fit(xtx, xty, yty, n):
    est, se, df, rank = linalg.solve(xtx, xty, yty, n)
    out = {}
    for term in REPORTED:
        i = TERMS.index(term)
        e, s = est[i], se[i]
        if np.isnan(e) or df <= 0 or np.isnan(s) or not s > 0:
            out[term] = (None, None, None, None)
            continue
        t = float(e / s)
        out[term] = (float(e), float(s), t, t_two_sided(t, float(df)))
    return out


def fit_models(cp: DataFrame) -> DataFrame:
    """Raw and standardised estimates, SEs, t and p for the reported terms, per model."""
    schema = T.StructType([T.StructField(k, t) for k, t in
                           [("marker", T.StringType()), ("measure", T.StringType()), ("region", T.IntegerType())]]
                          + [T.StructField(c, T.DoubleType()) for c in RESULT_COLUMNS[3:]])
    p = len(TERMS)

    def run(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                xtx = linalg.unpack_upper(row.xtx, p)
                xty = np.asarray(row.xty, dtype=float)
                raw = _fit(xtx, xty, float(row.yty), float(row.n))
                basis = standardizing_basis(xtx, xty, float(row.yty), float(row.n))
                std = _fit(*basis, float(row.n)) if basis else {t: (None,) * 4 for t in REPORTED}
                rec = [row.marker, row.measure, int(row.region)]
                for fit in (std, raw):
                    for term in REPORTED:
                        rec.extend(fit[term])
                out.append(rec)
            yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return cp.select(*KEYS, "n", "yty", "xty", "xtx").mapInPandas(run, schema)


def regional_models_of(cohort: DataFrame, regional: DataFrame) -> DataFrame:
    rows = model_rows(cohort, regional)
    cp = regression.cross_products(rows, KEYS, F.col("value"), design(rows))
    fitted = fit_models(cp)
    # Families are (measure, marker) across regions: at most a few hundred tests each.
    adjusted = stats.fdr_adjust(fitted, P_COLUMNS, ["measure", "marker"])
    return adjusted.select(*OUTPUT_COLUMNS)


def regional_marker_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per marker, measure and region: value ~ covariates + wmhv * marker, raw and
    standardised, with Benjamini-Hochberg adjusted p-values; written."""
    cohort = cohort_input(spark, tables_dir, reused=True)
    regional = read_table(spark, tables_dir, "regional")
    return write_result(regional_models_of(cohort, regional), "regional_marker_models")


def standardize_regional_of(regional: DataFrame) -> DataFrame:
    """z-score of each regional value within its (measure, region), sample SD."""
    out = stats.standardize(regional.withColumn("z", F.col("value")), ["z"], ["measure", "region"])
    return out.select("id", "measure", "region", "value", "z")


def standardize_regional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional values z-scored within each measure and region."""
    return standardize_regional_of(read_table(spark, tables_dir, "regional"))


STANDARDIZE_REGIONAL_SQL = """
WITH r AS (SELECT id, measure, region, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM regional),
s AS (SELECT measure, region, avg(value) AS m, stddev_samp(value) AS sd FROM r GROUP BY 1, 2)
SELECT r.id, r.measure, r.region, r.value, (r.value - s.m) / nullif(s.sd, 0) AS z
FROM r JOIN s ON s.measure = r.measure AND s.region = r.region
"""

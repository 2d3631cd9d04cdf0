"""Cohort statistics jobs: descriptive tables, correlations, partial correlations and
their comparison between burden levels.

Each job reads the subject tables, builds the analytic cohort and returns (and,
where the study keeps it, writes) one result table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brainframe.operators import cleaning, correlation, describe, regression
from brainframe.plans.cohort import BURDEN_LEVELS, cohort_input, write_result

# Markers correlated pairwise, in pair order.
MARKERS = [
    "gmv", "wmv", "wmhv", "abeta42", "abeta40", "abeta_ratio", "gfap", "nfl", "ptau181",
    "mmse", "moca", "em", "isp", "lf", "ef", "vs",
]
# Covariates removed from each marker for partial correlations.
COVARIATES = ["age", "sex", "education", "hypertension", "diabetes", "icv", "abeta_status"]
# Volumes reported in thousands of mm3 in the descriptive tables.
REPORTED_VOLUMES = ["gmv", "wmv", "csfv", "icv", "wmhv"]
# Value labels of the sex flag.
SEX_LABELS = {"sex": {1: "Male", 0: "Female"}}

CORRELATION_COLUMNS = ["marker1", "marker2", "burden_level", "n", "r", "z", "t", "p", "df", "r_low", "r_high"]


def correlations_of(cohort: DataFrame, markers: Sequence[str] = MARKERS) -> DataFrame:
    cors = correlation.correlation_table(cohort, markers, "csvd_level", BURDEN_LEVELS)
    return cors.select(*CORRELATION_COLUMNS)


def residualize(df: DataFrame, markers: Sequence[str], covariates: Sequence[str],
                keep: Sequence[str] = ("id", "csvd_level")) -> DataFrame:
    """Replace each marker by its residual from one pooled OLS fit on the covariates.

    The data go long only for the fit: one cross-product aggregation per marker, a
    tiny solve each, and a single row of coefficients (markers x terms, fixed by the
    model) broadcast back to the wide table, where residuals are plain arithmetic.
    Rows with a NULL in a marker or covariate are left out of that marker's fit, as
    ``lm`` does; their residual is NULL.
    """
    terms = [(regression.INTERCEPT, F.lit(1.0))] + [(c, F.col(c)) for c in covariates]
    long = df.select(*covariates, *markers).unpivot(list(covariates), list(markers), "marker", "value")
    coefs = regression.grouped_ols(long, ["marker"], F.col("value"), terms)
    names = [n for n, _ in terms]
    wide = (coefs.groupBy().pivot("marker", list(markers))
            .agg(*[F.first(F.when(F.col("term") == n, F.col("estimate")), ignorenulls=True).alias(str(i))
                   for i, n in enumerate(names)]))
    joined = df.select(*keep, *covariates, *markers).crossJoin(F.broadcast(wide))
    resid = {}
    for m in markers:
        fitted = None
        for i, (_, expr) in enumerate(terms):
            piece = F.coalesce(F.col(f"`{m}_{i}`"), F.lit(0.0)) * expr
            fitted = piece if fitted is None else fitted + piece
        resid[m] = F.col(m) - fitted
    return joined.select(*keep, *[resid[m].alias(m) for m in markers])


def residuals_of(cohort: DataFrame, markers: Sequence[str] = MARKERS,
                 covariates: Sequence[str] = COVARIATES) -> DataFrame:
    return residualize(cohort, markers, covariates).select("id", "csvd_level", *markers)


def marker_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations of the 16 markers, per pair and burden level (360 rows)."""
    return correlations_of(cohort_input(spark, tables_dir, reused=True))


def partial_marker_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same 360 correlations after removing the pooled covariate fit from each marker."""
    return correlations_of(residuals_of(cohort_input(spark, tables_dir, reused=True)))


def residualized_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each marker replaced by its residual from the pooled covariate regression."""
    return residuals_of(cohort_input(spark, tables_dir, reused=True))


def correlation_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fisher z tests of each raw marker-pair correlation between burden levels; written."""
    cohort = cohort_input(spark, tables_dir, reused=True)
    cors = correlation.correlation_table(cohort, MARKERS, "csvd_level", BURDEN_LEVELS)
    diffs = correlation.compare_correlations(cors).drop("pair_pos")
    return write_result(diffs, "correlation_differences")


def described(cohort: DataFrame) -> DataFrame:
    return cleaning.convert_units(cohort, REPORTED_VOLUMES, 1000.0)


def describe_cohort_continuous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean (SD) of continuous cohort variables by burden level and overall, with ANOVA."""
    cohort = described(cohort_input(spark, tables_dir, reused=True))
    variables = describe.numeric_columns(cohort, ["id"])
    return describe.describe_continuous(cohort, "csvd_level", BURDEN_LEVELS, variables, categorical=["sex"])


def describe_cohort_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and percentages of categorical cohort variables, with chi-square or Fisher tests."""
    cohort = described(cohort_input(spark, tables_dir, reused=True))
    variables = describe.numeric_columns(cohort, ["id"])
    return describe.describe_categorical(cohort, "csvd_level", BURDEN_LEVELS, variables, labels=SEX_LABELS)

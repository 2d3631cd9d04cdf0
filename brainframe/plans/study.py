"""The whole study on imputed cognition scores, from the subject sheets to saved result tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brainframe.operators import correlation, describe
from brainframe.plans import moderation, regional, statistics
from brainframe.plans.cohort import BURDEN_LEVELS, build_cohort_imputed
from brainframe.session import cut_lineage, run_dir
from brainframe.sources import read_table, write_table

PAIR = ["marker1", "marker2"]
# Key columns of each result table, in order.
RESULT_KEYS = {
    "marker_correlations": [*PAIR, "burden_level"],
    "partial_marker_correlations": [*PAIR, "burden_level"],
    "correlation_differences": PAIR,
    "moderation_slopes": moderation.MODEL_KEYS,
    "regional_marker_models": ["marker", "measure", "region"],
}


def study_results(cohort: DataFrame, regional_values: DataFrame) -> dict[str, DataFrame]:
    """Every result table of the study for one cohort, by name."""
    correlations = correlation.correlation_table(cohort, statistics.MARKERS, "csvd_level", BURDEN_LEVELS)
    design = cut_lineage(moderation.design_rows(moderation.model_rows(cohort)))
    return {
        "marker_correlations": statistics.correlations_of(cohort),
        "partial_marker_correlations": statistics.correlations_of(statistics.residuals_of(cohort)),
        "correlation_differences": correlation.compare_correlations(correlations).drop("pair_pos"),
        "moderation_slopes": moderation.slopes_table(design, "multinomial"),
        "regional_marker_models": regional.regional_models_of(cohort, regional_values),
    }


def stacked(result: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """(result, item, statistic, value): one row per result row and numeric column."""
    numeric = [f.name for f in result.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in keys]
    wide = result.select(F.concat_ws("|", *(F.col(k).cast("string") for k in keys)).alias("item"),
                         *(F.col(c).cast("double").alias(c) for c in numeric))
    return wide.unpivot(["item"], numeric, "statistic", "value").select(
        F.lit(name).alias("result"), "item", "statistic", "value")


def study_on_imputed_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All results on the imputed cohort, stacked; the cohort, its descriptive tables and
    every result table are written as CSV with a header."""
    folder = run_dir(spark, "study")
    cohort = cut_lineage(build_cohort_imputed(spark, tables_dir))
    write_table(cohort, f"{folder}/cohort", "csv")
    described = statistics.described(cohort)
    variables = describe.numeric_columns(described, ["id"])
    write_table(describe.describe_continuous(described, "csvd_level", BURDEN_LEVELS, variables, categorical=["sex"]),
                f"{folder}/continuous", "csv")
    write_table(describe.describe_categorical(described, "csvd_level", BURDEN_LEVELS, variables,
                                              labels=statistics.SEX_LABELS), f"{folder}/categorical", "csv")
    parts = []
    for name, result in study_results(cohort, read_table(spark, tables_dir, "regional")).items():
        result = cut_lineage(result)
        write_table(result, f"{folder}/{name}", "csv")
        parts.append(stacked(result, name, RESULT_KEYS[name]))
    return reduce(DataFrame.unionByName, parts)

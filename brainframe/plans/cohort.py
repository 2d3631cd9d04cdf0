"""The analytic cohort: clean, join and derive the one-row-per-subject table.

Steps, in order: cognition zeros become NULL and empty score rows go; volumes are
scaled to template space; demographics are left-joined to volumes and cognition;
derived columns (sex flag, age, amyloid status, ratios, burden level) are added;
site and NfL eligibility filters apply; scores are capped, timed tests inverted,
the cvf..cdt block z-scored over the eligible rows and the domain composites formed;
finally whole-row duplicates and incomplete rows are dropped.

Everything is narrow column arithmetic except the two equi-joins on ``id`` and one
global mean/SD aggregate (a single row, broadcast back), so the plan scales with the
subject tables and keeps whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brainframe import schemas
from brainframe.functions import columns as C
from brainframe.operators import cleaning, stats
from brainframe.operators.imputation import impute_chained
from brainframe.session import cut_lineage, output_dir, run_dir, written_copy
from brainframe.sources import cached_table, read_table
from brainframe.sources.tables import input_key

# Site kept by the study and the NfL eligibility limit.
SITE = "GULOU"
NFL_MAX = 179.0
# Amyloid positivity threshold on abeta42.
ABETA42_CUTOFF = 5.13
# Volumes scaled by the native-to-template factor.
SCALED_VOLUMES = ["gmv", "wmv", "csfv", "icv", "wmh"]
# Upper caps at the test maxima.
SCORE_CAPS = {
    "vrdr": 14, "vrc": 14, "vst1": 60, "vst2": 90, "vst3": 120,
    "tmta": 360, "tmtb": 720, "bnt": 60, "avltdr": 24,
}
# Timed tests, turned into speeds after capping.
TIMED_TESTS = ["tmta", "tmtb", "vst1", "vst2", "vst3"]
# Cognitive domain composites.
DOMAINS = {
    "em": ["avltdr", "vrdr"],
    "isp": ["tmta", "vst1", "vst2"],
    "lf": ["bnt", "cvf"],
    "ef": ["tmtb", "vst3"],
    "vs": ["cdt", "vrc"],
}
# Imputation chain: rounds over the score columns and the seed of its draws.
IMPUTE_ITERATIONS = 3
IMPUTE_SEED = 1234
# Burden levels in their coded order (0, 1, 2).
BURDEN_LEVELS = ["Mild", "Moderate", "Advanced"]

COHORT_COLUMNS = [
    "id", "age", "sex", "education", "csvd_level", "hypertension", "diabetes",
    "gmv", "wmv", "csfv", "icv", "wmhv", "abeta42", "abeta40", "abeta_ratio",
    "ptau181", "ptau_ratio", "nfl", "gfap", "abeta_status", "mmse", "moca",
    "em", "isp", "lf", "ef", "vs",
]
# Columns whose absence excludes a subject for want of images or of cognitive tests.
IMAGING_COLUMNS = ["gmv", "wmv", "csfv", "icv", "wmhv"]
COGNITION_COLUMNS = ["mmse", "moca", *DOMAINS]


def burden_band(c) -> Column:
    """Vascular burden count to level: above 1 Advanced, 1 Moderate, 0 Mild."""
    c = C.col_(c)
    return C.band(c, [(c > 1, "Advanced"), (c == 1, "Moderate"), (c == 0, "Mild")])


def burden_code(c) -> Column:
    """Burden level to its code: Mild 0, Moderate 1, Advanced 2."""
    return F.array_position(F.array(*[F.lit(v) for v in BURDEN_LEVELS]), C.col_(c)).cast("int") - 1


def standardized_scores() -> list[str]:
    """The positional block cvf..cdt of the cognition sheet, z-scored in the cohort."""
    scores = schemas.COGNITION_SCORES
    return scores[scores.index("cvf"):scores.index("cdt") + 1]


def clean_cognition(cognition: DataFrame) -> DataFrame:
    scores = schemas.COGNITION_SCORES
    out = cleaning.sentinel_to_null(cognition, scores, 0)
    return cleaning.drop_empty_rows(out, "id", scores)


def scale_volumes(volumes: DataFrame) -> DataFrame:
    out = cleaning.scale_by(volumes, SCALED_VOLUMES, "vscale", rename={"wmh": "wmhv"})
    return out.drop("vscale")


def derive_columns(demographics: DataFrame, volumes: DataFrame, cognition: DataFrame) -> DataFrame:
    """Every joined subject row with its derived columns, before any eligibility rule."""
    # Left joins on id; repeated ids pair every way, as a relational join does.
    joined = demographics.join(scale_volumes(volumes), on="id", how="left").join(cognition, on="id", how="left")
    return joined.withColumns({
        "sex": C.flag(F.col("sex") == F.lit("M")),
        "age": C.age_at("date_birth", "date_mri"),
        "abeta_status": C.flag(F.col("abeta42") >= F.lit(ABETA42_CUTOFF)),
        "abeta_ratio": C.ratio("abeta42", "abeta40"),
        "ptau_ratio": C.ratio("ptau181", "abeta42"),
        "csvd_level": burden_band("vascular_burden"),
    })


def score_domains(rows: DataFrame) -> DataFrame:
    """Cap, invert and standardise the test scores over ``rows`` and add the domain composites."""
    capped = cleaning.reciprocal(cleaning.cap(rows, SCORE_CAPS), TIMED_TESTS)
    return cleaning.composite(stats.standardize(capped, standardized_scores()), DOMAINS)


def assemble_cohort(demographics: DataFrame, volumes: DataFrame, cognition: DataFrame,
                    cleaned_cognition: bool = False) -> DataFrame:
    """The 27-column analytic cohort (see the module docstring for the order of steps).

    ``cleaned_cognition`` says the scores already had their zeros turned into NULL
    and empty rows removed (as the imputed sheet has).
    """
    cog = cognition if cleaned_cognition else clean_cognition(cognition)
    derived = derive_columns(demographics, volumes, cog)
    eligible = derived.filter((F.col("location") == F.lit(SITE)) & (F.col("nfl") <= F.lit(NFL_MAX)))
    return cleaning.complete_cases(score_domains(eligible).select(*COHORT_COLUMNS).distinct())


def attrition_of(demographics: DataFrame, volumes: DataFrame, cognition: DataFrame) -> DataFrame:
    """(position, step, subjects, excluded): distinct subjects left after each cohort rule.

    Each row gets the number of rules it passes in order, each subject the best of its rows,
    so one pass counts every step. A missing value fails a rule.
    """
    derived = derive_columns(demographics, volumes, clean_cognition(cognition))
    at_site = F.coalesce(F.col("location") == F.lit(SITE), F.lit(False))
    eligible = at_site & F.coalesce(F.col("nfl") <= F.lit(NFL_MAX), F.lit(False))
    # Scores of other rows are blanked, so that standardising sees the eligible rows only.
    scored = score_domains(derived.withColumns(
        {c: F.when(eligible, F.col(c)) for c in standardized_scores()}))

    def present(columns) -> Column:
        return F.forall(F.array(*(F.col(c).isNotNull() for c in columns)), lambda known: known)

    rules = {
        "enrolled": F.lit(True), "site": at_site, "nfl": eligible, "imaging": present(IMAGING_COLUMNS),
        "cognition": present(COGNITION_COLUMNS), "complete": present(COHORT_COLUMNS),
    }
    passed, so_far = F.lit(0), F.lit(True)
    for rule in rules.values():
        so_far = so_far & rule
        passed = passed + so_far.cast("int")
    best = scored.groupBy("id").agg(F.max(passed).alias("passed"))
    counts = best.agg(*(F.count_if(F.col("passed") >= k).alias(step) for k, step in enumerate(rules, 1)))
    steps = list(rules)
    return counts.select(F.inline(F.array(*(F.struct(
        F.lit(k).alias("position"), F.lit(step).alias("step"), F.col(step).alias("subjects"),
        (F.col(steps[max(k - 2, 0)]) - F.col(step)).alias("excluded")) for k, step in enumerate(steps, 1)))))


def read_cohort_inputs(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "demographics"),
            read_table(spark, tables_dir, "volumes"),
            read_table(spark, tables_dir, "cognition"))


def cohort_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort as a lazy plan over the three subject tables."""
    return assemble_cohort(*read_cohort_inputs(spark, tables_dir))


def cohort_input(spark: SparkSession, tables_dir: str, reused: bool = False) -> DataFrame:
    """The cohort for the statistics jobs.

    A job whose plan refers to the cohort more than once (descriptive tables,
    residuals, models, replicates) asks for ``reused``: the reliable checkpoint
    stores the cohort once, every use of it reads the stored rows instead of
    re-running the three scans, joins and standardisation, and a lost executor
    re-reads it too. The cohort has one row per subject, so the extra write is small.
    A job that reads it once keeps the plain plan and saves the write.
    """
    cohort = cohort_frame(spark, tables_dir)
    return cut_lineage(cohort) if reused else cohort


def write_result(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a result table to a new folder of the session's output and return the stored copy."""
    path = run_dir(df.sparkSession, name)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def build_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean and join the subject sheets into the analytic cohort and write it."""
    return write_result(cohort_frame(spark, tables_dir), "cohort")


def cohort_attrition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many subjects remain after each inclusion rule and missing-data exclusion."""
    return attrition_of(*read_cohort_inputs(spark, tables_dir))


def imputed_cognition(cognition: DataFrame, iterations: int = IMPUTE_ITERATIONS, seed: int = IMPUTE_SEED,
                      **forest) -> DataFrame:
    """Cleaned cognition sheet (zeros as NULL, empty rows dropped) with every gap filled
    by chained random-forest donor imputation over the score columns."""
    return impute_chained(clean_cognition(cognition), schemas.COGNITION_SCORES, iterations=iterations,
                          seed=seed, **forest)


def impute_cognition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The imputed cognition sheet, computed once and re-read from its saved copy until the
    sheet changes (imputation is the slowest step of the cohort)."""
    # The saved copy is kept apart for each state of the sheet and each chain setting.
    path = output_dir(spark, "imputed_cognition",
                      f"{input_key(spark, tables_dir, 'cognition')}-rounds{IMPUTE_ITERATIONS}-seed{IMPUTE_SEED}")
    return cached_table(spark, path, lambda: imputed_cognition(read_table(spark, tables_dir, "cognition")))


def impute_cognition_accuracy(spark: SparkSession, tables_dir: str, share: float = 0.1,
                              seed: int = IMPUTE_SEED) -> DataFrame:
    """Error of the imputation on observed scores that were hidden from it, beside the error
    of filling with the mean of the visible scores.

    Equal rows count once, so no copy shows a hidden score. Which scores are hidden depends
    on the seed and the row's values alone.
    """
    scores = schemas.COGNITION_SCORES
    sheet = clean_cognition(read_table(spark, tables_dir, "cognition")).distinct()
    # The same rows in the same order whatever the scheduling, as the fills depend on it.
    ordered = sheet.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *sheet.columns)
    ordered = written_copy(ordered.sortWithinPartitions(*sheet.columns))
    draw = {c: F.pmod(F.xxhash64(F.lit(seed), F.lit(c), *sheet.columns), F.lit(1_000_000)) for c in scores}
    hidden = ordered.select(
        F.struct(*scores).alias("truth"),
        *(F.when(draw[c] >= int(share * 1_000_000), F.col(c)).alias(c) for c in scores))
    hidden = written_copy(hidden.select("truth", F.struct(*scores).alias("visible"), *scores))
    means = hidden.agg(*(F.avg(c).alias(c) for c in scores)).first()
    filled = impute_chained(hidden, scores, iterations=IMPUTE_ITERATIONS, seed=seed)
    parts = F.explode(F.array(*(F.struct(
        F.lit(c).alias("score"), F.col(f"truth.{c}").alias("truth"), F.col(f"visible.{c}").alias("visible"),
        F.col(c).alias("fill"), F.lit(means[c]).cast("double").alias("mean")) for c in scores)))
    cells = filled.select(parts.alias("s")).select("s.*").where("truth is not null")
    gone = F.col("visible").isNull()
    return cells.groupBy("score").agg(
        F.count(F.lit(1)).alias("n_observed"), F.count_if(gone).alias("n_hidden"),
        F.sqrt(F.avg(F.when(gone, F.pow(F.col("fill") - F.col("truth"), 2)))).alias("rmse_imputed"),
        F.sqrt(F.avg(F.when(gone, F.pow(F.col("mean") - F.col("truth"), 2)))).alias("rmse_mean"))


def build_cohort_imputed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analytic cohort with missing cognition scores imputed before the caps; written."""
    demographics, volumes, _ = read_cohort_inputs(spark, tables_dir)
    cohort = assemble_cohort(demographics, volumes, impute_cognition(spark, tables_dir), cleaned_cognition=True)
    return write_result(cohort, "cohort_imputed")


# The cohort as one SQL statement over the three subject tables.
BUILD_COHORT_SQL = """
WITH cog AS (
  SELECT id,
    nullif(mmse, 0) AS mmse, nullif(moca, 0) AS moca, nullif(cvf, 0) AS cvf, nullif(vrdr, 0) AS vrdr,
    nullif(vrc, 0) AS vrc, nullif(vst1, 0) AS vst1, nullif(vst2, 0) AS vst2, nullif(vst3, 0) AS vst3,
    nullif(tmta, 0) AS tmta, nullif(tmtb, 0) AS tmtb, nullif(bnt, 0) AS bnt, nullif(avltdr, 0) AS avltdr,
    nullif(cdt, 0) AS cdt
  FROM cognition
), cog_kept AS (
  SELECT * FROM cog
  WHERE id IS NULL OR coalesce(mmse, moca, cvf, vrdr, vrc, vst1, vst2, vst3, tmta, tmtb, bnt, avltdr, cdt) IS NOT NULL
), vol AS (
  SELECT id, gmv * vscale AS gmv, wmv * vscale AS wmv, csfv * vscale AS csfv, icv * vscale AS icv,
         wmh * vscale AS wmhv
  FROM volumes
), joined AS (
  SELECT d.*, v.gmv, v.wmv, v.csfv, v.icv, v.wmhv,
         c.mmse, c.moca, c.cvf, c.vrdr, c.vrc, c.vst1, c.vst2, c.vst3, c.tmta, c.tmtb, c.bnt, c.avltdr, c.cdt
  FROM demographics d LEFT JOIN vol v ON d.id = v.id LEFT JOIN cog_kept c ON d.id = c.id
), derived AS (
  SELECT id,
    datediff('day',
      coalesce(try_strptime(date_birth, '%Y-%m-%d'), try_strptime(date_birth, '%Y/%m/%d'))::DATE,
      coalesce(try_strptime(date_mri, '%Y-%m-%d'), try_strptime(date_mri, '%Y/%m/%d'))::DATE) / 365.0 AS age,
    CASE WHEN sex IS NULL THEN NULL WHEN sex = 'M' THEN 1 ELSE 0 END AS sex,
    education,
    CASE WHEN vascular_burden > 1 THEN 'Advanced' WHEN vascular_burden = 1 THEN 'Moderate'
         WHEN vascular_burden = 0 THEN 'Mild' END AS csvd_level,
    hypertension, diabetes, gmv, wmv, csfv, icv, wmhv, abeta42, abeta40,
    CASE WHEN abeta40 = 0 THEN NULL ELSE abeta42 / abeta40 END AS abeta_ratio,
    ptau181,
    CASE WHEN abeta42 = 0 THEN NULL ELSE ptau181 / abeta42 END AS ptau_ratio,
    nfl, gfap,
    CASE WHEN abeta42 IS NULL THEN NULL WHEN abeta42 >= 5.13 THEN 1 ELSE 0 END AS abeta_status,
    mmse, moca, cvf,
    CASE WHEN vrdr > 14 THEN 14 ELSE vrdr END AS vrdr,
    CASE WHEN vrc > 14 THEN 14 ELSE vrc END AS vrc,
    1.0 / nullif(CASE WHEN vst1 > 60 THEN 60 ELSE vst1 END, 0) AS vst1,
    1.0 / nullif(CASE WHEN vst2 > 90 THEN 90 ELSE vst2 END, 0) AS vst2,
    1.0 / nullif(CASE WHEN vst3 > 120 THEN 120 ELSE vst3 END, 0) AS vst3,
    1.0 / nullif(CASE WHEN tmta > 360 THEN 360 ELSE tmta END, 0) AS tmta,
    1.0 / nullif(CASE WHEN tmtb > 720 THEN 720 ELSE tmtb END, 0) AS tmtb,
    CASE WHEN bnt > 60 THEN 60 ELSE bnt END AS bnt,
    CASE WHEN avltdr > 24 THEN 24 ELSE avltdr END AS avltdr,
    cdt
  FROM joined
  WHERE location = 'GULOU' AND nfl <= 179
), z AS (
  SELECT d.* REPLACE (
    (cvf - s.m_cvf) / nullif(s.s_cvf, 0) AS cvf, (vrdr - s.m_vrdr) / nullif(s.s_vrdr, 0) AS vrdr,
    (vrc - s.m_vrc) / nullif(s.s_vrc, 0) AS vrc, (vst1 - s.m_vst1) / nullif(s.s_vst1, 0) AS vst1,
    (vst2 - s.m_vst2) / nullif(s.s_vst2, 0) AS vst2, (vst3 - s.m_vst3) / nullif(s.s_vst3, 0) AS vst3,
    (tmta - s.m_tmta) / nullif(s.s_tmta, 0) AS tmta, (tmtb - s.m_tmtb) / nullif(s.s_tmtb, 0) AS tmtb,
    (bnt - s.m_bnt) / nullif(s.s_bnt, 0) AS bnt, (avltdr - s.m_avltdr) / nullif(s.s_avltdr, 0) AS avltdr,
    (cdt - s.m_cdt) / nullif(s.s_cdt, 0) AS cdt)
  FROM derived d CROSS JOIN (
    SELECT avg(cvf) m_cvf, stddev_samp(cvf) s_cvf, avg(vrdr) m_vrdr, stddev_samp(vrdr) s_vrdr,
           avg(vrc) m_vrc, stddev_samp(vrc) s_vrc, avg(vst1) m_vst1, stddev_samp(vst1) s_vst1,
           avg(vst2) m_vst2, stddev_samp(vst2) s_vst2, avg(vst3) m_vst3, stddev_samp(vst3) s_vst3,
           avg(tmta) m_tmta, stddev_samp(tmta) s_tmta, avg(tmtb) m_tmtb, stddev_samp(tmtb) s_tmtb,
           avg(bnt) m_bnt, stddev_samp(bnt) s_bnt, avg(avltdr) m_avltdr, stddev_samp(avltdr) s_avltdr,
           avg(cdt) m_cdt, stddev_samp(cdt) s_cdt
    FROM derived) s
), final AS (
  SELECT DISTINCT id, age, sex, education, csvd_level, hypertension, diabetes, gmv, wmv, csfv, icv, wmhv,
    abeta42, abeta40, abeta_ratio, ptau181, ptau_ratio, nfl, gfap, abeta_status, mmse, moca,
    (avltdr + vrdr) / 2 AS em, (tmta + vst1 + vst2) / 3 AS isp, (bnt + cvf) / 2 AS lf,
    (tmtb + vst3) / 2 AS ef, (cdt + vrc) / 2 AS vs
  FROM z
)
SELECT * FROM final
WHERE COLUMNS(*) IS NOT NULL
"""

# Attrition of the cohort, for tables in which every standardised score varies.
COHORT_ATTRITION_SQL = """
WITH joined AS (
  SELECT d.*, v.gmv * vscale AS gmv, v.wmv * vscale AS wmv, v.csfv * vscale AS csfv, v.icv * vscale AS icv,
    v.wmh * vscale AS wmhv, c.* EXCLUDE (id)
  FROM demographics d LEFT JOIN volumes v ON v.id = d.id LEFT JOIN cognition c ON c.id = d.id
), flags AS (
  SELECT id, coalesce(location = 'GULOU', false) AS site, coalesce(nfl <= 179, false) AS nfl,
    (gmv + wmv + csfv + icv + wmhv) IS NOT NULL AS imaging,
    coalesce(least(mmse, moca, cvf, vrdr, vrc, vst1, vst2, vst3, tmta, tmtb, bnt, avltdr, cdt) > 0
      AND (mmse + moca + cvf + vrdr + vrc + vst1 + vst2 + vst3 + tmta + tmtb + bnt + avltdr + cdt) IS NOT NULL,
      false) AS cognition,
    sex IS NOT NULL AND education + hypertension + diabetes + vascular_burden + ptau181 + gfap IS NOT NULL
      AND abeta42 <> 0 AND abeta40 <> 0
      AND coalesce(try_strptime(date_birth, '%Y-%m-%d'), try_strptime(date_birth, '%Y/%m/%d')) IS NOT NULL
      AND coalesce(try_strptime(date_mri, '%Y-%m-%d'), try_strptime(date_mri, '%Y/%m/%d')) IS NOT NULL AS complete
  FROM joined
), steps AS (
  SELECT 1 AS position, 'enrolled' AS step, count(DISTINCT id) AS subjects FROM flags
  UNION ALL SELECT 2, 'site', count(DISTINCT id) FROM flags WHERE site
  UNION ALL SELECT 3, 'nfl', count(DISTINCT id) FROM flags WHERE site AND nfl
  UNION ALL SELECT 4, 'imaging', count(DISTINCT id) FROM flags WHERE site AND nfl AND imaging
  UNION ALL SELECT 5, 'cognition', count(DISTINCT id) FROM flags WHERE site AND nfl AND imaging AND cognition
  UNION ALL SELECT 6, 'complete', count(DISTINCT id) FROM flags
    WHERE site AND nfl AND imaging AND cognition AND complete
)
SELECT position, step, subjects, coalesce(lag(subjects) OVER (ORDER BY position) - subjects, 0) AS excluded
FROM steps
"""

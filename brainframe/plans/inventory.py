"""Dataset inventory and quality control over the recursive file listing.

The listing has one row per file (billions of slices on a large study), so every
job here is a filter on the path text followed by one grouped aggregate whose
partial (map-side) step collapses a subject's rows before the shuffle; a subject
with a third of all files costs no more than any other. Repeated listing rows are
exact copies, so de-duplication is by path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brainframe.functions import paths as P
from brainframe.operators.ranking import global_row_number
from brainframe.plans.cohort import write_result
from brainframe.session import run_dir
from brainframe.sources import read_table, scan_files
from brainframe.sources.listing import FILE_SCHEME
from brainframe.sources.versioned import latest_version, read_version, write_version

# Roots of the raw (DICOM) and converted (NIfTI) trees.
RAW_ROOT = "/mnt/study/dicom"
CONVERTED_ROOT = "/mnt/study/nifti.v2"
# Converted image checked per modality, and the modalities in output order.
CONVERTED_IMAGE = "data.nii"
MODALITIES = {"t1": "T1", "flair": "FLAIR", "dti": "DTI", "bold": "BOLD"}
# Files that must exist before tensor fitting.
DIFFUSION_INPUTS = {"dti": "DTI/dwi_corrected.nii.gz", "bvecs": "DTI/data.bvec", "bvals": "DTI/data.bval"}
# The artifact that marks finished diffusion preprocessing.
DIFFUSION_ARTIFACT = "DTI/dwi_corrected.nii.gz"
# Brain extraction input and output, relative to the subject folder.
BET_INPUT = "T1/data.nii"
BET_OUTPUT = "T1/T1_brain.nii.gz"
# Default control parameters: crop position and intensity threshold.
FOV_DEFAULT_Z = 190
BET_DEFAULT_F = 0.18


def read_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "files").select("path", "length")


def parse_paths(files: DataFrame) -> DataFrame:
    """Subject folder, series folder, file name, extension and stem of every listed path."""
    name = P.file_name("path")
    return files.select(
        "path",
        P.parent_segment("path", 2).alias("id"),
        P.parent_segment("path", 1).alias("modal"),
        name.alias("name"),
        P.file_extension(name).alias("extension"),
        P.file_stem(name).alias("stem"),
    )


def raw_series(files: DataFrame, raw_root: str = RAW_ROOT) -> DataFrame:
    """(id, modal, num_volume): files directly in each raw series folder, counted once per path."""
    parts = P.relative_parts("path", raw_root)
    raw = (files.filter(P.under("path", raw_root)).select("path", parts.alias("parts"))
           .filter(F.size("parts") == 3))
    unique = raw.dropDuplicates(["path"])
    return (unique.groupBy(F.col("parts")[0].alias("id"), F.col("parts")[1].alias("modal"))
            .agg(F.count(F.lit(1)).alias("num_volume")))


def series_manifest_of(files: DataFrame, raw_root: str = RAW_ROOT, converted_root: str = CONVERTED_ROOT,
                       image: str = CONVERTED_IMAGE) -> DataFrame:
    """Raw series with their converted image path and its size in decimal MB (0 when absent)."""
    series = raw_series(files, raw_root)
    nii_path = F.concat_ws("/", F.lit(converted_root.rstrip("/")), "id", "modal", F.lit(image))
    series = series.withColumn("path_nii", nii_path)
    sizes = (files.filter(P.file_name("path") == image).filter(P.under("path", converted_root))
             .groupBy("path").agg(F.max("length").alias("nii_length")))
    out = series.join(sizes, series.path_nii == sizes.path, "left")
    return out.select(
        "id",
        F.concat_ws("/", F.lit(raw_root.rstrip("/")), "id", "modal").alias("path_dcm"),
        "path_nii",
        "modal",
        F.col("num_volume").cast("long"),
        F.coalesce(F.col("nii_length") / F.lit(1_000_000.0), F.lit(0.0)).alias("nii_size"),
    )


def converted_subjects(files: DataFrame, converted_root: str = CONVERTED_ROOT) -> DataFrame:
    """(id, rel): listed files below a subject folder of the converted tree, ``rel`` the
    path below that folder."""
    parts = P.relative_parts("path", converted_root)
    inside = files.filter(P.under("path", converted_root)).select(parts.alias("parts"))
    inside = inside.filter(F.size("parts") >= 2)
    return inside.select(F.col("parts")[0].alias("id"),
                         F.array_join(F.slice("parts", 2, 1 << 20), "/").alias("rel"))


def presence_flags(files: DataFrame, wanted: dict[str, str], converted_root: str = CONVERTED_ROOT,
                   as_int: bool = True) -> DataFrame:
    """Per converted subject folder, whether each wanted relative path is listed."""
    subj = converted_subjects(files, converted_root)
    flags = []
    for name, rel in wanted.items():
        hit = F.max((F.col("rel") == F.lit(rel)).cast("int"))
        flags.append(hit.alias(name) if as_int else (hit == 1).alias(name))
    return subj.groupBy("id").agg(*flags)


def modality_presence_of(files: DataFrame, converted_root: str = CONVERTED_ROOT) -> DataFrame:
    wanted = {f"exist_{k}": f"{v}/{CONVERTED_IMAGE}" for k, v in MODALITIES.items()}
    flags = presence_flags(files, wanted, converted_root)
    return flags.select(F.concat_ws("/", F.lit(converted_root.rstrip("/")), "id").alias("path_id"),
                        *[F.col(c).cast("int").alias(c) for c in wanted])


def diffusion_input_presence_of(files: DataFrame, converted_root: str = CONVERTED_ROOT) -> DataFrame:
    flags = presence_flags(files, DIFFUSION_INPUTS, converted_root)
    return flags.select(F.concat_ws("/", F.lit(converted_root.rstrip("/")), "id").alias("path_id"),
                        *[F.col(c).cast("int").alias(c) for c in DIFFUSION_INPUTS])


def diffusion_completion_of(files: DataFrame, converted_root: str = CONVERTED_ROOT,
                            artifact: str = DIFFUSION_ARTIFACT) -> DataFrame:
    flags = presence_flags(files, {"done": artifact}, converted_root, as_int=False)
    return flags.select("id", F.col("done").cast("boolean"))


def pending_of(files: DataFrame, converted_root: str = CONVERTED_ROOT, input_rel: str = BET_INPUT,
               output_rel: str = BET_OUTPUT) -> DataFrame:
    """Subjects whose input is listed and whose output is not."""
    flags = presence_flags(files, {"has_input": input_rel, "has_output": output_rel}, converted_root)
    root = converted_root.rstrip("/")
    pending = flags.filter((F.col("has_input") == 1) & (F.col("has_output") == 0))
    return pending.select("id",
                          F.concat_ws("/", F.lit(root), "id", F.lit(input_rel)).alias("input_path"),
                          F.concat_ws("/", F.lit(root), "id", F.lit(output_rel)).alias("output_path"))


def review_list_of(files: DataFrame, converted_root: str = CONVERTED_ROOT, base_rel: str = BET_INPUT,
                   overlay_rel: str = BET_OUTPUT) -> DataFrame:
    """One (base, overlay) image pair per converted subject folder, in folder-name order."""
    root = converted_root.rstrip("/")
    subjects = converted_subjects(files, converted_root).select("id").distinct()
    numbered = global_row_number(subjects, ["id"], "position")
    return numbered.select(
        F.col("position").cast("int"), "id",
        F.concat_ws("/", F.lit(root), "id", F.lit(base_rel)).alias("base"),
        F.concat_ws("/", F.lit(root), "id", F.lit(overlay_rel)).alias("overlay"))


def raw_subjects(files: DataFrame, raw_root: str = RAW_ROOT) -> DataFrame:
    parts = P.relative_parts("path", raw_root)
    inside = files.filter(P.under("path", raw_root)).select(parts.alias("parts")).filter(F.size("parts") >= 2)
    return inside.select(F.col("parts")[0].alias("id")).distinct()


def processing_status_of(files: DataFrame, raw_root: str = RAW_ROOT,
                         converted_root: str = CONVERTED_ROOT) -> DataFrame:
    """One quality-control row per subject folder under either root."""
    manifest = series_manifest_of(files, raw_root, converted_root)
    conv = presence_flags(files, {
        **{f"exist_{k}": f"{v}/{CONVERTED_IMAGE}" for k, v in MODALITIES.items()},
        "dti_done": DIFFUSION_ARTIFACT, "has_input": BET_INPUT, "has_output": BET_OUTPUT,
    }, converted_root)
    series = manifest.groupBy("id").agg(
        F.count(F.lit(1)).alias("raw_series"),
        F.count_if(F.col("nii_size") > 0).alias("converted_series"))
    ids = raw_subjects(files, raw_root).unionByName(conv.select("id")).distinct()
    out = ids.join(series, "id", "left").join(conv, "id", "left")
    flags = [F.coalesce(F.col(f"exist_{k}"), F.lit(0)).cast("int").alias(f"exist_{k}") for k in MODALITIES]
    return out.select(
        "id",
        F.coalesce("raw_series", F.lit(0)).cast("long").alias("raw_series"),
        F.coalesce("converted_series", F.lit(0)).cast("long").alias("converted_series"),
        *flags,
        F.coalesce(F.col("dti_done") == 1, F.lit(False)).alias("dti_done"),
        F.coalesce((F.col("has_input") == 1) & (F.col("has_output") == 0), F.lit(False)).alias("bet_pending"),
    )


def parameter_table_of(presence: DataFrame, column: str, value) -> DataFrame:
    """First version of a control table: every subject with a converted T1 gets the
    default parameter and a review flag."""
    lit = F.lit(value).cast("int") if isinstance(value, int) else F.lit(float(value))
    return presence.filter(F.col("exist_t1") == 1).select("path_id", lit.alias(column),
                                                         F.lit(1).cast("int").alias("adjust"))


def review_round_of(control: DataFrame, store: str | None = None) -> DataFrame:
    """Rows flagged for reprocessing, with their count; the store gets a reset version in
    which ``last_round`` of the flagged rows is the number of this round.

    Nothing is written and nothing returned when no row is flagged.
    """
    state = control.agg(F.count_if(F.col("adjust") == 1), F.max("last_round")).first()
    n, rounds = state[0], state[1] or 0
    flagged = control.filter(F.col("adjust") == 1).drop("last_round")
    if n and store is not None:
        done = F.when(F.col("adjust") == 1, F.lit(rounds + 1)).otherwise(F.col("last_round"))
        write_version(control.withColumns({"last_round": done, "adjust": F.lit(0)}), store)
    return flagged.withColumn("n_flagged", F.lit(n).cast("long"))


# --- jobs over the study tables -------------------------------------------------------


def parse_file_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split every listed path into subject folder, series folder, file name, extension and stem."""
    return parse_paths(read_table(spark, tables_dir, "files").select("path"))


def series_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw series with its converted image and size; written as the manifest table."""
    return write_result(series_manifest_of(read_files(spark, tables_dir)), "series_manifest")


def modality_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """T1, FLAIR, DTI and BOLD presence flags per converted subject folder; written."""
    return write_result(modality_presence_of(read_files(spark, tables_dir)), "modality_presence")


def diffusion_input_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence of the corrected diffusion series, b-vectors and b-values per subject folder."""
    return diffusion_input_presence_of(read_files(spark, tables_dir))


def diffusion_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether diffusion preprocessing finished, per converted subject folder."""
    return diffusion_completion_of(read_files(spark, tables_dir))


def pending_brain_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects with a converted T1 and no brain-extracted output yet."""
    return pending_of(read_files(spark, tables_dir))


def control_table(defaults: DataFrame, store: str) -> DataFrame:
    """The latest version of the control table in ``store``; ``defaults`` are written as its
    first version only if there is none, so settings that a reviewer changed stay.

    The stored table also holds ``last_round``, the last review round that processed a row.
    """
    if latest_version(defaults.sparkSession, store) is None:
        write_version(defaults.withColumn("last_round", F.lit(0)), store)
    return read_version(defaults.sparkSession, store).select(*defaults.columns)


def fov_parameter_table(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The field-of-view control table in ``store``, by default a new one."""
    table = parameter_table_of(modality_presence_of(read_files(spark, tables_dir)), "z", FOV_DEFAULT_Z)
    return control_table(table, store or run_dir(spark, "control", "fov_parameters"))


def bet_parameter_table(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The brain-extraction control table in ``store``, by default a new one."""
    table = parameter_table_of(modality_presence_of(read_files(spark, tables_dir)), "f", BET_DEFAULT_F)
    return control_table(table, store or run_dir(spark, "control", "bet_parameters"))


def review_round(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """One review round on the brain-extraction control table in ``store``, by default a new one.

    The flagged rows of the latest version are returned, and a version with every flag reset
    is stored after it.
    """
    store = store or run_dir(spark, "control", "bet_parameters")
    bet_parameter_table(spark, tables_dir, store)
    return review_round_of(read_version(spark, store), store)


def review_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered image pairs to inspect after brain extraction."""
    return review_list_of(read_files(spark, tables_dir))


def subject_processing_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion, presence, brain-extraction and diffusion status per subject folder."""
    return processing_status_of(read_files(spark, tables_dir))


def study_folder_audit(spark: SparkSession, root: str, raw: str = RAW_ROOT, converted: str = CONVERTED_ROOT) -> DataFrame:
    """How far each subject below ``root`` has been processed, from the folders on disk.

    ``raw`` and ``converted`` are the two image trees below ``root``. The subject's status is
    given with its count of raw files and the bytes of its converted series. The series
    manifest and the modality presence table of the scan are written as well.
    """
    raw_root, converted_root = (f"{FILE_SCHEME.sub('/', root).rstrip('/')}/{tree.strip('/')}" for tree in (raw, converted))
    # Listed once: the jobs below read the stored list.
    files = write_result(scan_files(spark, raw_root).unionByName(scan_files(spark, converted_root)), "study_files")
    manifest = write_result(series_manifest_of(files, raw_root, converted_root), "series_manifest")
    write_result(modality_presence_of(files, converted_root), "modality_presence")
    sizes = manifest.groupBy("id").agg(F.sum("num_volume").alias("raw_files"),
                                       F.sum(F.round(F.col("nii_size") * 1_000_000)).cast("long").alias("nii_bytes"))
    status = processing_status_of(files, raw_root, converted_root).join(sizes, "id", "left")
    return status.select(
        "id", F.col("raw_series").cast("long"), F.coalesce("raw_files", F.lit(0)).cast("long").alias("raw_files"),
        F.col("converted_series").cast("long"), F.coalesce("nii_bytes", F.lit(0)).cast("long").alias("nii_bytes"),
        "exist_t1", "exist_flair", "exist_dti", "exist_bold", "dti_done", "bet_pending")


# --- the same results as SQL statements over the listing ------------------------------

PARSE_FILE_PATHS_SQL = r"""
SELECT path,
  string_split(path, '/')[-3] AS id,
  string_split(path, '/')[-2] AS modal,
  regexp_extract(path, '([^/]*)$', 1) AS name,
  regexp_extract(regexp_extract(path, '([^/]*)$', 1), '\.([^.]*)$', 1) AS extension,
  regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^([^.]*)', 1) AS stem
FROM files
"""

SERIES_MANIFEST_SQL = """
WITH raw AS (
  SELECT DISTINCT path, string_split(substr(path, 18), '/') AS parts
  FROM files WHERE starts_with(path, '/mnt/study/dicom/')
), series AS (
  SELECT parts[1] AS id, parts[2] AS modal, count(*) AS num_volume FROM raw WHERE len(parts) = 3 GROUP BY 1, 2
), nii AS (
  SELECT path, max(length) AS length FROM files GROUP BY path
)
SELECT s.id, '/mnt/study/dicom/' || s.id || '/' || s.modal AS path_dcm,
  '/mnt/study/nifti.v2/' || s.id || '/' || s.modal || '/data.nii' AS path_nii,
  s.modal, s.num_volume, coalesce(n.length / 1000000.0, 0.0) AS nii_size
FROM series s LEFT JOIN nii n ON n.path = '/mnt/study/nifti.v2/' || s.id || '/' || s.modal || '/data.nii'
"""

_CONVERTED = """
  SELECT parts[1] AS id, array_to_string(parts[2:], '/') AS rel
  FROM (SELECT string_split(substr(path, 21), '/') AS parts FROM files
        WHERE starts_with(path, '/mnt/study/nifti.v2/'))
  WHERE len(parts) >= 2
"""

MODALITY_PRESENCE_SQL = f"""
WITH conv AS ({_CONVERTED})
SELECT '/mnt/study/nifti.v2/' || id AS path_id,
  max((rel = 'T1/data.nii')::INT) AS exist_t1, max((rel = 'FLAIR/data.nii')::INT) AS exist_flair,
  max((rel = 'DTI/data.nii')::INT) AS exist_dti, max((rel = 'BOLD/data.nii')::INT) AS exist_bold
FROM conv GROUP BY id
"""

DIFFUSION_INPUT_PRESENCE_SQL = f"""
WITH conv AS ({_CONVERTED})
SELECT '/mnt/study/nifti.v2/' || id AS path_id,
  max((rel = 'DTI/dwi_corrected.nii.gz')::INT) AS dti, max((rel = 'DTI/data.bvec')::INT) AS bvecs,
  max((rel = 'DTI/data.bval')::INT) AS bvals
FROM conv GROUP BY id
"""

DIFFUSION_COMPLETION_SQL = f"""
WITH conv AS ({_CONVERTED})
SELECT id, bool_or(rel = 'DTI/dwi_corrected.nii.gz') AS done FROM conv GROUP BY id
"""

PENDING_BRAIN_EXTRACTION_SQL = f"""
WITH conv AS ({_CONVERTED})
SELECT id, '/mnt/study/nifti.v2/' || id || '/T1/data.nii' AS input_path,
  '/mnt/study/nifti.v2/' || id || '/T1/T1_brain.nii.gz' AS output_path
FROM conv GROUP BY id
HAVING bool_or(rel = 'T1/data.nii') AND NOT bool_or(rel = 'T1/T1_brain.nii.gz')
"""

FOV_PARAMETER_TABLE_SQL = f"""
SELECT path_id, 190 AS z, 1 AS adjust FROM ({MODALITY_PRESENCE_SQL}) WHERE exist_t1 = 1
"""

BET_PARAMETER_TABLE_SQL = f"""
SELECT path_id, 0.18 AS f, 1 AS adjust FROM ({MODALITY_PRESENCE_SQL}) WHERE exist_t1 = 1
"""

REVIEW_ROUND_SQL = f"""
WITH control AS ({BET_PARAMETER_TABLE_SQL})
SELECT path_id, f, adjust, count(*) OVER () AS n_flagged FROM control WHERE adjust = 1
"""

REVIEW_LIST_SQL = f"""
WITH conv AS ({_CONVERTED}), ids AS (SELECT DISTINCT id FROM conv)
SELECT row_number() OVER (ORDER BY id COLLATE "C")::INT AS position, id,
  '/mnt/study/nifti.v2/' || id || '/T1/data.nii' AS base,
  '/mnt/study/nifti.v2/' || id || '/T1/T1_brain.nii.gz' AS overlay
FROM ids
"""

SUBJECT_PROCESSING_STATUS_SQL = f"""
WITH conv AS ({_CONVERTED}),
manifest AS ({SERIES_MANIFEST_SQL}),
raw_ids AS (
  SELECT DISTINCT parts[1] AS id FROM (SELECT string_split(substr(path, 18), '/') AS parts FROM files
    WHERE starts_with(path, '/mnt/study/dicom/')) WHERE len(parts) >= 2
),
flags AS (
  SELECT id,
    max((rel = 'T1/data.nii')::INT) AS exist_t1, max((rel = 'FLAIR/data.nii')::INT) AS exist_flair,
    max((rel = 'DTI/data.nii')::INT) AS exist_dti, max((rel = 'BOLD/data.nii')::INT) AS exist_bold,
    bool_or(rel = 'DTI/dwi_corrected.nii.gz') AS dti_done,
    bool_or(rel = 'T1/data.nii') AND NOT bool_or(rel = 'T1/T1_brain.nii.gz') AS bet_pending
  FROM conv GROUP BY id
),
series AS (SELECT id, count(*) AS raw_series, count(*) FILTER (WHERE nii_size > 0) AS converted_series
           FROM manifest GROUP BY id),
ids AS (SELECT id FROM raw_ids UNION SELECT id FROM flags)
SELECT i.id, coalesce(s.raw_series, 0) AS raw_series, coalesce(s.converted_series, 0) AS converted_series,
  coalesce(f.exist_t1, 0) AS exist_t1, coalesce(f.exist_flair, 0) AS exist_flair,
  coalesce(f.exist_dti, 0) AS exist_dti, coalesce(f.exist_bold, 0) AS exist_bold,
  coalesce(f.dti_done, false) AS dti_done, coalesce(f.bet_pending, false) AS bet_pending
FROM ids i LEFT JOIN series s ON s.id = i.id LEFT JOIN flags f ON f.id = i.id
"""

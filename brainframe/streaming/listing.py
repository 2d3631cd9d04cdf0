"""File-listing reports kept current while the listing arrives as a stream.

The listing of a running study grows as scanners and pipelines write files, and a
listing crawler may emit rows late (after rows with a later ``mtime``) or twice.
Each report here is a Structured Streaming aggregation keyed by subject folder (and
series), run in update mode: a micro-batch emits only the keys it changed and the
``foreachBatch`` sink appends them to a change log. The current report is the latest
row per key. There is no event-time watermark, so no row is ever dropped for being
late; state holds one small row per key (plus, for the series manifest, the listed
paths, to count each file once).

Every aggregate is monotone (a count of distinct paths, a maximum of 0/1 flags), so
the folded log equals the batch report over everything read so far.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brainframe.functions import paths as P
from brainframe.plans import inventory as I
from brainframe.streaming import runner
from brainframe.streaming.changelog import compact, current

SERIES_KEY = ["id", "modal"]
SERIES_STATE = ["num_volume", "nii_length"]
MANIFEST_SCHEMA = ("id string, path_dcm string, path_nii string, modal string, num_volume bigint, "
                   "nii_size double")


def _log(store: str) -> str:
    return posixpath.join(store, "changes")


def _checkpoint(store: str) -> str:
    return posixpath.join(store, "checkpoint")


# --- series manifest ------------------------------------------------------------------


def series_state(files: DataFrame, raw_root: str = I.RAW_ROOT, converted_root: str = I.CONVERTED_ROOT,
                 image: str = I.CONVERTED_IMAGE) -> DataFrame:
    """(id, modal, num_volume, nii_length) per series: raw files counted once per path
    and the size of the converted image. Works on a stream or a table."""
    raw = P.relative_parts("path", raw_root)
    conv = P.relative_parts("path", converted_root)
    is_raw = P.under("path", raw_root) & (F.size(raw) == 3)
    is_nii = P.under("path", converted_root) & (F.size(conv) == 3) & (conv[2] == F.lit(image))
    keyed = files.select(
        "path", "length", is_raw.alias("is_raw"), is_nii.alias("is_nii"),
        F.when(is_raw, raw[0]).when(is_nii, conv[0]).alias("id"),
        F.when(is_raw, raw[1]).when(is_nii, conv[1]).alias("modal"),
    ).filter(F.col("is_raw") | F.col("is_nii"))
    unique = keyed.dropDuplicates(["path"])
    return unique.groupBy(*SERIES_KEY).agg(
        F.count_if(F.col("is_raw")).alias("num_volume"),
        F.max(F.when(F.col("is_nii"), F.col("length"))).alias("nii_length"))


def start_series_manifest(listing: DataFrame, store: str, **trigger) -> StreamingQuery:
    """Keep the series manifest under ``store`` current as ``listing`` (a stream of
    file-listing rows) arrives."""
    return runner.start(series_state(listing), _log(store), _checkpoint(store), "update", **trigger)


def series_manifest_current(spark: SparkSession, store: str, raw_root: str = I.RAW_ROOT,
                            converted_root: str = I.CONVERTED_ROOT, image: str = I.CONVERTED_IMAGE) -> DataFrame:
    """The series manifest as of the last committed micro-batch."""
    state = current(spark, _log(store), SERIES_KEY, SERIES_STATE, "latest")
    if state is None:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    state = state.filter(F.col("num_volume") > 0)
    return state.select(
        "id",
        F.concat_ws("/", F.lit(raw_root.rstrip("/")), "id", "modal").alias("path_dcm"),
        F.concat_ws("/", F.lit(converted_root.rstrip("/")), "id", "modal", F.lit(image)).alias("path_nii"),
        "modal",
        F.col("num_volume").cast("long"),
        F.coalesce(F.col("nii_length") / F.lit(1_000_000.0), F.lit(0.0)).alias("nii_size"))


# --- subject flags: diffusion completion and pending brain extraction --------------------


def start_diffusion_completion(listing: DataFrame, store: str, converted_root: str = I.CONVERTED_ROOT,
                               artifact: str = I.DIFFUSION_ARTIFACT, **trigger) -> StreamingQuery:
    """Track per converted subject folder whether the diffusion artifact was listed."""
    flags = I.presence_flags(listing, {"done": artifact}, converted_root)
    return runner.start(flags, _log(store), _checkpoint(store), "update", **trigger)


def diffusion_completion_current(spark: SparkSession, store: str) -> DataFrame:
    """One row per converted subject folder seen so far; ``done`` never turns back."""
    flags = current(spark, _log(store), ["id"], ["done"], "latest")
    if flags is None:
        return spark.createDataFrame([], "id string, done boolean")
    return flags.select("id", (F.col("done") == 1).alias("done"))


def start_pending_brain_extraction(listing: DataFrame, store: str, converted_root: str = I.CONVERTED_ROOT,
                                   input_rel: str = I.BET_INPUT, output_rel: str = I.BET_OUTPUT,
                                   **trigger) -> StreamingQuery:
    """Track per converted subject folder whether the extraction input and output were listed."""
    flags = I.presence_flags(listing, {"has_input": input_rel, "has_output": output_rel}, converted_root)
    return runner.start(flags, _log(store), _checkpoint(store), "update", **trigger)


def pending_brain_extraction_current(spark: SparkSession, store: str, converted_root: str = I.CONVERTED_ROOT,
                                     input_rel: str = I.BET_INPUT, output_rel: str = I.BET_OUTPUT) -> DataFrame:
    """Subjects whose input has been listed and whose output has not (yet)."""
    flags = current(spark, _log(store), ["id"], ["has_input", "has_output"], "latest")
    if flags is None:
        return spark.createDataFrame([], "id string, input_path string, output_path string")
    root = converted_root.rstrip("/")
    pending = flags.filter((F.col("has_input") == 1) & (F.col("has_output") == 0))
    return pending.select("id",
                          F.concat_ws("/", F.lit(root), "id", F.lit(input_rel)).alias("input_path"),
                          F.concat_ws("/", F.lit(root), "id", F.lit(output_rel)).alias("output_path"))


# --- compaction -------------------------------------------------------------------------

# Keys and stored values of each report's change log.
LOGGED = {
    "series_manifest": (SERIES_KEY, SERIES_STATE),
    "diffusion_completion": (["id"], ["done"]),
    "pending_brain_extraction": (["id"], ["has_input", "has_output"]),
}


def compact_report(spark: SparkSession, store: str, report: str) -> int | None:
    """Snapshot one report's change log (``report`` names it, as in ``LOGGED``), so
    later reads fold the snapshot and newer micro-batches only."""
    keys, values = LOGGED[report]
    return compact(spark, _log(store), keys, values, "latest")

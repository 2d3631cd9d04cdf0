"""File-inventory jobs against their SQL statements, on clean and dirty listings."""

from __future__ import annotations

import pytest
from compare import assert_frames_match, spark_rows
from pyspark.sql import functions as F
from study_tables import duck

from brainframe.plans import inventory as I
from brainframe.sources.versioned import latest_version, read_version, write_version

CASES = [
    ("parse_file_paths", I.PARSE_FILE_PATHS_SQL),
    ("series_manifest", I.SERIES_MANIFEST_SQL),
    ("modality_presence", I.MODALITY_PRESENCE_SQL),
    ("diffusion_input_presence", I.DIFFUSION_INPUT_PRESENCE_SQL),
    ("diffusion_completion", I.DIFFUSION_COMPLETION_SQL),
    ("pending_brain_extraction", I.PENDING_BRAIN_EXTRACTION_SQL),
    ("fov_parameter_table", I.FOV_PARAMETER_TABLE_SQL),
    ("bet_parameter_table", I.BET_PARAMETER_TABLE_SQL),
    ("review_round", I.REVIEW_ROUND_SQL),
    ("review_list", I.REVIEW_LIST_SQL),
    ("subject_processing_status", I.SUBJECT_PROCESSING_STATUS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_inventory_matches_sql(spark, request, which, name, sql):
    tables = request.getfixturevalue(which)
    got = spark_rows(getattr(I, name)(spark, tables))
    want = duck(tables).sql(sql).df()
    want = want.astype(object).where(want.notna(), None)
    assert_frames_match(got, want)


def test_path_parsing_edge_cases(spark):
    # Made-up paths: a dotted root, a name without extension and a double extension.
    df = spark.createDataFrame([("/a/b.v2/s1/T1/data.nii",), ("/x/s2/DTI/dwi.nii.gz",), ("/x/s3/T1/IM0001",),
                                ("/x/s4/T1/.hidden",)], "path string")
    got = {r.path: r for r in I.parse_paths(df).collect()}
    assert got["/a/b.v2/s1/T1/data.nii"].stem == "data" and got["/a/b.v2/s1/T1/data.nii"].id == "s1"
    assert got["/x/s2/DTI/dwi.nii.gz"].extension == "gz" and got["/x/s2/DTI/dwi.nii.gz"].stem == "dwi"
    assert got["/x/s3/T1/IM0001"].extension == "" and got["/x/s3/T1/IM0001"].stem == "IM0001"
    assert got["/x/s4/T1/.hidden"].stem == ""


def test_review_round_resets_flags_and_keeps_versions(spark, sf001, tmp_path):
    store = str(tmp_path / "bet")
    flagged = I.review_round(spark, sf001, store).toPandas()
    assert len(flagged) > 0 and (flagged.n_flagged == len(flagged)).all()
    latest = read_version(spark, store).toPandas()
    assert (latest.adjust == 0).all() and len(latest) == len(flagged)
    newest = latest_version(spark, store)
    previous = read_version(spark, store, version=newest - 1).toPandas()
    assert (previous.adjust == 1).all()
    # A round over a table without flags returns nothing and writes nothing.
    none = I.review_round_of(read_version(spark, store), store)
    assert none.count() == 0
    assert latest_version(spark, store) == newest


def test_a_later_run_keeps_reviewed_settings(spark, sf001, tmp_path):
    store = str(tmp_path / "bet")
    first = I.review_round(spark, sf001, store).select("path_id").first().path_id
    edited = read_version(spark, store).withColumn("adjust", (F.col("path_id") == first).cast("int")).withColumn(
        "f", F.when(F.col("path_id") == first, 0.1).otherwise(F.col("f")))
    write_version(edited, store)
    assert I.bet_parameter_table(spark, sf001, store).where("f = 0.1").count() == 1
    again = I.review_round(spark, sf001, store).collect()
    assert [(r.path_id, r.f, r.n_flagged) for r in again] == [(first, 0.1, 1)]
    assert I.review_round(spark, sf001, store).count() == 0
    assert I.bet_parameter_table(spark, sf001, store).where("f = 0.1").count() == 1


def test_audit_of_folders_on_disk(spark, tmp_path):
    sizes = {"raw/7/T1/a": 3, "raw/7/T1/b": 0, "raw/7/T1/sub/c": 1, "raw/8/DTI/a": 1, "raw/readme": 1, "raw/8/note": 1,
             "nii/7/T1/data.nii": 0, "nii/8/DTI/data.nii": 12, "nii/9/T1/data.nii": 5, "nii/9/T1/T1_brain.nii.gz": 0}
    for path, size in sizes.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(bytes(size))
    (tmp_path / "raw/10").mkdir()
    rows = I.study_folder_audit(spark, f"file:{tmp_path}", "raw", "/nii/").collect()
    got = {r["id"]: (r["raw_series"], r["raw_files"], r["converted_series"], r["nii_bytes"], r["exist_t1"], r["exist_dti"],
                     r["bet_pending"]) for r in rows}
    assert got == {"7": (1, 2, 0, 0, 1, 0, True), "8": (1, 1, 1, 12, 0, 1, False), "9": (0, 0, 0, 0, 1, 0, False)}

"""Review lists and review rounds that go on from an edited control table."""

from __future__ import annotations

from pyspark.sql import functions as F

from brainframe.plans import inventory, review
from brainframe.sources.versioned import latest_version, read_version, write_version


def test_review_lists_name_every_report_and_subject(spark, sf001):
    got = review.quality_review_lists(spark, sf001).toPandas()
    subjects = inventory.review_list(spark, sf001).toPandas().sort_values("position")
    assert set(got.report) == set(review.REPORTS)
    for report, rows in got.groupby("report"):
        rows = rows.sort_values("position")
        assert list(rows.id) == list(subjects.id) and list(rows.position) == list(subjects.position)
        assert rows.overlay.isna().all() == (review.REPORTS[report][1] is None)
    assert set(got[got.report == "FNIRT_T1_to_MNI_non_linear"].overlay) == {review.TEMPLATE}
    chosen = list(subjects.id[1:3])
    few = review.review_lists_of(inventory.read_files(spark, sf001), subjects=chosen)
    assert {r.id for r in few.collect()} == set(chosen)


def test_continued_review_keeps_settings_and_processes_edits_only(spark, sf001, tmp_path):
    store = str(tmp_path / "control")
    inventory.review_round(spark, sf001, store)
    table = read_version(spark, store)
    edited = table.agg(F.min("path_id")).first()[0]
    hit = F.col("path_id") == edited
    write_version(table.withColumns({"f": F.when(hit, 0.1).otherwise(F.col("f")), "adjust": hit.cast("int")}), store)
    got = {r.path_id: r for r in review.continue_review(spark, store).collect()}
    assert got[edited].f == 0.1 and got[edited].last_round == 2
    assert got[edited].base == f"{edited}/T1/T1_brain_overlay.nii.gz"
    assert all(r.f == 0.18 and r.last_round == 1 and r.base is None for k, r in got.items() if k != edited)
    versions = latest_version(spark, store)
    again = review.continue_review(spark, store).collect()
    assert latest_version(spark, store) == versions
    assert all(r.base is None and r.adjust == 0 for r in again)

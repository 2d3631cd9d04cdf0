"""Voxel measurement jobs against their SQL statements, on clean and dirty tables."""

from __future__ import annotations

import pytest
from compare import assert_frames_match, spark_rows
from study_tables import duck

from brainframe.plans import measurement as M
from brainframe.sources import parts

CASES = [
    ("tissue_volumes", M.TISSUE_VOLUMES_SQL),
    ("subcortical_label_counts", M.SUBCORTICAL_LABEL_COUNTS_SQL),
    ("atlas_volumes", M.ATLAS_VOLUMES_SQL),
    ("lesion_volume", M.LESION_VOLUME_SQL),
    ("lesion_mask", M.LESION_MASK_SQL),
    ("tract_means", M.TRACT_MEANS_SQL),
    ("skeletonised_maps", M.SKELETONISED_MAPS_SQL),
    ("bias_corrected_t1", M.BIAS_CORRECTED_T1_SQL),
    ("tissue_masks", M.TISSUE_MASKS_SQL),
    ("first_volume", M.FIRST_VOLUME_SQL),
    ("image_volumes", M.IMAGE_VOLUMES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_measurement_matches_sql(spark, request, which, name, sql):
    tables = request.getfixturevalue(which)
    got = spark_rows(getattr(M, name)(spark, tables))
    want = duck(tables).sql(sql).df()
    want = want.astype(object).where(want.notna(), None)
    assert_frames_match(got, want)


def test_tissue_volumes_measure_changed_buckets_only(spark, sf001, tmp_path, monkeypatch):
    """A stopped run keeps what it stored, and a new subject has only its own bucket measured."""
    tables = str(tmp_path)
    voxels = M.read_table(spark, sf001, "voxels").where("image like 'pve%' or image like 'mask%'")
    grid = M.read_table(spark, sf001, "grid")
    late = grid.where("image = 'pve_gm'").agg({"id": "max"}).first()[0]
    voxels.where(f"id <> {late}").write.parquet(f"{tables}/voxels.parquet")
    grid.where(f"id <> {late}").write.parquet(f"{tables}/grid.parquet")
    measured, of = [], M.tissue_volumes_of

    def watched(voxels, grid):
        found = of(voxels, grid)
        measured.append({r.id for r in grid.select("id").distinct().collect()})
        if sum(bool(m) for m in measured) == stop_at:
            raise InterruptedError
        return found

    monkeypatch.setattr(M, "tissue_volumes_of", watched)
    monkeypatch.setattr(parts, "WAVE_BUCKETS", 16)
    stop_at = 3
    with pytest.raises(InterruptedError):
        M.tissue_volumes(spark, tables)
    done = measured[1] | measured[2]
    measured.clear()
    stop_at = None
    M.tissue_volumes(spark, tables)
    assert measured[0] == set() and done and not done & set().union(*measured)
    voxels.where(f"id = {late}").write.mode("append").parquet(f"{tables}/voxels.parquet")
    grid.where(f"id = {late}").write.mode("append").parquet(f"{tables}/grid.parquet")
    measured.clear()
    now = M.tissue_volumes(spark, tables)
    everyone = {r.id for r in grid.select("id").distinct().collect()}
    again = set().union(*measured)
    assert late in again and len(again) < len(everyone) / 4
    assert_frames_match(spark_rows(now), spark_rows(of(voxels, grid).select(*now.columns)))
    measured.clear()
    M.tissue_volumes(spark, tables)
    assert measured == [set()]


def test_lesion_mask_counts_equal_lesion_volume(spark, sf001):
    mask = M.lesion_mask(spark, sf001).groupBy("id").count()
    vol = M.lesion_volume(spark, sf001).filter("voxels > 0")
    joined = vol.join(mask, "id", "full_outer")
    assert joined.filter("voxels IS NULL OR count IS NULL OR voxels <> count").count() == 0

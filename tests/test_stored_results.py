"""Stored results: runs do not disturb each other, and changed input is computed again."""

from __future__ import annotations

import math
import shutil

from pyspark.sql import functions as F

from brainframe.plans import inventory, measurement
from brainframe.sources import read_table, write_table
from brainframe.sources.parts import replace_parts, stored_parts
from brainframe.sources.versioned import replace_groups


def test_a_result_still_reads_after_another_run(spark, sf001, odd):
    first = inventory.modality_presence(spark, sf001)
    rows = first.count()
    inventory.modality_presence(spark, odd).count()
    assert first.count() == rows


def test_changed_voxels_change_tissue_volumes(spark, sf001, tmp_path):
    tables = str(tmp_path)
    shutil.copy(f"{sf001}/grid.parquet", f"{tables}/grid.parquet")
    voxels = read_table(spark, sf001, "voxels").where(F.col("image").startswith("pve"))
    voxels.write.parquet(f"{tables}/voxels.parquet")
    before = {r.id: r.gmv for r in measurement.tissue_volumes(spark, tables).collect()}
    doubled = voxels.withColumn("value", F.when(F.col("image") == "pve_gm", F.col("value") * 2).otherwise(F.col("value")))
    doubled.write.mode("overwrite").parquet(f"{tables}/voxels.parquet")
    after = {r.id: r.gmv for r in measurement.tissue_volumes(spark, tables).collect()}
    assert after.keys() == before.keys()
    assert all(math.isclose(after[i], 2 * before[i]) for i in before)


def test_tissue_sums_scan_voxels_once(spark, sf001):
    sums = measurement.tissue_sums(read_table(spark, sf001, "voxels"))
    assert sums._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_sheets_may_be_csv(spark, sf001, tmp_path):
    volumes = read_table(spark, sf001, "volumes")
    write_table(volumes, str(tmp_path / "volumes.csv"), "csv")
    again = read_table(spark, str(tmp_path), "volumes")
    assert again.schema == volumes.schema
    assert again.exceptAll(volumes).isEmpty() and volumes.exceptAll(again).isEmpty()


def test_replacing_touches_changed_parts_only(spark, tmp_path):
    """Subjects of a family that is measured again are replaced; other families keep their files."""
    path = str(tmp_path / "measures")
    schema = "family string, id long, value double"

    def put(rows):
        table = replace_parts(spark.createDataFrame(rows, schema), F.col("family"), path,
                              lambda old, new: replace_groups(old, new, ["family", "id"]))
        return sorted(tuple(r) for r in table.collect()), stored_parts(spark, path)

    rows = [("a", 1, 1.0), ("a", 1, 2.0), ("a", 2, 3.0), ("b", 1, 4.0), ("c", 1, None)]
    got, (number, first) = put(rows)
    assert got == sorted(rows, key=str) and number == 1
    files = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    assert put(rows)[1] == (1, first)  # nothing changed, nothing written
    got, (number, second) = put([("a", 1, 9.0), ("b", 1, 4.0)])
    assert got == [("a", 1, 9.0), ("a", 2, 3.0), ("b", 1, 4.0), ("c", 1, None)] and number == 2
    assert second["b"] == first["b"] and second["c"] == first["c"] and second["a"][1] != first["a"][1]
    assert all(p.stat().st_mtime_ns == t for p, t in files.items())

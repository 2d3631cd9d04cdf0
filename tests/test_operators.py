"""Small operators: null-safe attach, nest and unnest, stacking, folder scans."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import types as T

from brainframe.operators import cleaning
from brainframe.operators.reshape import attach, nest, stack_results, unnest
from brainframe.sources import read_csv_table, scan_files
from brainframe.sources.listing import FileTreeReader


def test_attach_matches_null_keys(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b"), (3, "c")], "id bigint, l string")
    right = spark.createDataFrame([(1, 10.0), (None, 20.0), (1, 11.0)], "id bigint, r double")
    got = sorted((r.id if r.id is not None else -1, r.l, r.r if r.r is not None else -1.0)
                 for r in attach(left, right, ["id"]).collect())
    assert got == [(-1, "b", 20.0), (1, "a", 10.0), (1, "a", 11.0), (3, "c", -1.0)]


def test_nest_unnest_round_trip(spark):
    df = spark.createDataFrame([("m1", "x", 1.0), ("m1", "y", 2.0), ("m2", "x", 3.0)],
                               "model string, term string, estimate double")
    back = unnest(nest(df, ["model"]))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_stack_results_by_name(spark):
    a = spark.createDataFrame([(1, 2.0)], "k int, v double")
    b = spark.createDataFrame([(3.0, 2)], "v double, k int")
    c = spark.createDataFrame([(4,)], "k int")
    got = sorted(tuple(r) for r in stack_results(a, b, c).select("k", "v").collect())
    assert got == [(1, 2.0), (2, 3.0), (4, None)]


def test_scan_files(spark):
    root = tempfile.mkdtemp(prefix="tree-")
    for rel, size in [("101/T1/IM0001", 5), ("101/T1/IM0002", 7), ("102/DTI/data.bval", 0)]:
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(b"x" * size)
    got = sorted((r.id, r.modal, r.name, r.length, r.path.endswith(f"/{r.id}/{r.modal}/{r.name}"))
                 for r in scan_files(spark, root).collect())
    assert got == [("101", "T1", "IM0001", 5, True), ("101", "T1", "IM0002", 7, True),
                   ("102", "DTI", "data.bval", 0, True)]


def test_large_tree_is_listed_by_few_tasks(tmp_path):
    for i in range(200):
        (tmp_path / f"s{i}" / "T1").mkdir(parents=True)
        (tmp_path / f"s{i}" / "T1" / "data.nii").touch()
    reader = FileTreeReader(str(tmp_path), 2)
    tasks = reader.partitions()
    assert len(tasks) == 3  # one of them for the files directly below the root
    found = [path for task in tasks for batch in reader.read(task) for path in batch["path"].to_pylist()]
    assert sorted(found) == sorted(str(tmp_path / f"s{i}" / "T1" / "data.nii") for i in range(200))


def test_natural_join_on_shared_names(spark):
    from brainframe.operators.reshape import natural_join

    a = spark.createDataFrame([(1, "x", 1.0), (1, "x", 2.0), (2, "y", 3.0)], "id int, k string, v double")
    b = spark.createDataFrame([(1, "x", "p"), (1, "x", "q"), (3, "z", "r")], "id int, k string, w string")
    got = sorted(tuple(r) for r in natural_join(a, b).collect())
    assert got == [(1, "x", 1.0, "p"), (1, "x", 1.0, "q"), (1, "x", 2.0, "p"), (1, "x", 2.0, "q")]


def test_select_range_by_position(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "id int, mmse int, moca int, cdt int")
    assert cleaning.select_range(df, "mmse", "moca", rename={"moca": "MoCA"}).columns == ["mmse", "MoCA"]
    assert cleaning.select_range(df, "mmse", "moca", drop=True).columns == ["id", "cdt"]


def test_csv_columns_are_found_by_name(spark, tmp_path):
    schema = "id long, score double, name string"
    (tmp_path / "sheet.csv").write_text("name,extra,score,id\nx,1,2.5,7\nNA,,NA,8\n,3,word,9\n")
    table = read_csv_table(spark, str(tmp_path / "sheet.csv"), T.StructType.fromDDL(schema))
    assert [tuple(r) for r in table.orderBy("id").collect()] == [(7, 2.5, "x"), (8, None, None), (9, None, None)]
    with pytest.raises(ValueError, match="age"):
        read_csv_table(spark, str(tmp_path / "sheet.csv"), T.StructType().add("age", "double"))

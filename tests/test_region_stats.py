"""Region-statistics text parsing: exact round trips on awkward layouts."""

from __future__ import annotations

import os
import tempfile

from brainframe.sources.region_stats import parse_region_stats, read_region_stats


def test_parse_layouts(spark):
    # Made-up report texts: leading blanks, double spaces, CRLF, a blank line, a
    # non-numeric field and no final newline.
    texts = spark.createDataFrame([
        ("a", "0.5 10 20.0\n  0.25  4 8.0\n"),
        ("b", "1 2 3\r\n\r\n7 missing 9"),
    ], "f string, text string")
    got = sorted(tuple(r) for r in parse_region_stats(texts).collect())
    assert got == [
        ("a", 1, 1, 0.5), ("a", 1, 2, 10.0), ("a", 1, 3, 20.0),
        ("a", 2, 1, 0.25), ("a", 2, 2, 4.0), ("a", 2, 3, 8.0),
        ("b", 1, 1, 1.0), ("b", 1, 2, 2.0), ("b", 1, 3, 3.0),
        ("b", 3, 1, 7.0), ("b", 3, 2, None), ("b", 3, 3, 9.0),
    ]


def test_read_files_with_partition_folders(spark):
    root = tempfile.mkdtemp(prefix="stats-")
    for sid, body in [("7", "1.5 3 4.5\n2.5 1 2.5\n"), ("8", "0 0 0\n")]:
        folder = os.path.join(root, f"id={sid}")
        os.makedirs(folder)
        with open(os.path.join(folder, "gm.txt"), "w") as fh:
            fh.write(body)
    got = read_region_stats(spark, root).select("id", "region", "field", "value").collect()
    assert sorted(tuple(r) for r in got) == [
        (7, 1, 1, 1.5), (7, 1, 2, 3.0), (7, 1, 3, 4.5), (7, 2, 1, 2.5), (7, 2, 2, 1.0), (7, 2, 3, 2.5),
        (8, 1, 1, 0.0), (8, 1, 2, 0.0), (8, 1, 3, 0.0),
    ]

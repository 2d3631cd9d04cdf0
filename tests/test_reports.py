from __future__ import annotations

import pytest
from compare import assert_frames_match, spark_rows
from study_tables import duck

from brainframe.plans import measurement, reports


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_reports_match_sql(spark, request, name):
    tables = request.getfixturevalue(name)
    got = spark_rows(reports.region_stats_volumes(spark, tables))
    want = duck(tables).sql(reports.REGION_STATS_VOLUMES_SQL.format(ATLAS_VOLUMES_SQL=measurement.ATLAS_VOLUMES_SQL)).df()
    assert_frames_match(got[list(want.columns)], want.astype(object).where(want.notna(), None))


def test_broken_lines_have_no_values(spark):
    # Made-up report: tabs, a blank line, an empty label, a line that was cut off, a word.
    text = "0.5\t10  20.0\n\nnan 0 0.000000\n0.25 4\n1 x 2"
    rows = reports.report_lines(spark.createDataFrame([(1, "a", text)], "id long, atlas string, text string"))
    assert sorted(tuple(r)[2:] for r in rows.collect()) == [
        (1, True, 10, 0.5, 5.0, 10.0), (2, True, 0, None, None, None),
        (3, False, None, None, None, None), (4, False, None, None, None, None)]


def test_a_blank_report_lists_the_labels_of_its_atlas(spark):
    made_up = spark.createDataFrame([(1, "a", " \n"), (2, "a", "0.5 2 3.0")], "id long, atlas string, text string")
    measured = spark.createDataFrame([(1, "a", 1, 5.0), (1, "b", 1, 6.0), (2, "a", 1, 2.0), (3, "a", 1, 1.0)],
                                     "id long, atlas string, label int, gm_mm3 double")
    rows = reports.compare_reports(made_up, measured).select("id", "atlas", "label", "gm_mm3", "measured_mm3").collect()
    assert sorted(tuple(r) for r in rows) == [(1, "a", 1, None, 5.0), (2, "a", 1, 1.5, 2.0)]

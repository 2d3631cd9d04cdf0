"""IDP tables, measure collection and upserts against SQL; rerun laws."""

from __future__ import annotations

import pytest
from compare import assert_frames_match, spark_rows
from study_tables import duck

from brainframe.plans import idps as ID
from brainframe.plans import regional as R

CASES = [
    ("whole_brain_idps", ID.WHOLE_BRAIN_IDPS_SQL),
    ("regional_idps", ID.REGIONAL_IDPS_SQL),
    ("collect_measures", ID.COLLECT_MEASURES_SQL),
    ("upsert_regional_measures", ID.UPSERT_REGIONAL_MEASURES_SQL),
    ("upsert_volumes", ID.UPSERT_VOLUMES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_idps_match_sql(spark, request, which, name, sql):
    tables = request.getfixturevalue(which)
    got = spark_rows(getattr(ID, name)(spark, tables))
    want = duck(tables).sql(sql).df()
    assert_frames_match(got, want.astype(object).where(want.notna(), None))


def test_upserts_are_idempotent(spark, sf001):
    first = spark_rows(ID.upsert_volumes(spark, sf001))
    second = spark_rows(ID.upsert_volumes(spark, sf001))
    assert_frames_match(second, first)
    assert first.id.is_unique


def test_collect_measures_rerun_keeps_one_row_per_key(spark, sf001):
    ID.collect_measures(spark, sf001)
    again = ID.collect_measures(spark, sf001)
    keys = again.groupBy("family", "subset", "id", "name").count()
    assert keys.filter("count > 1").count() == 0


def test_imaging_to_regional_models_columns(spark, sf001):
    got = ID.imaging_to_regional_models(spark, sf001)
    assert got.columns == R.OUTPUT_COLUMNS
    pdf = got.toPandas()
    assert len(pdf) > 0 and set(pdf.measure) <= {"gmv", "fa", "md"}

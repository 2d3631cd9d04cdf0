"""The analytic cohort against its SQL statement, on clean and dirty tables."""

from __future__ import annotations

import pytest
from compare import assert_frames_match, spark_rows
from study_tables import duck

from brainframe.plans import cohort


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_cohort_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    got = spark_rows(cohort.build_cohort(spark, tables))
    want = duck(tables).sql(cohort.BUILD_COHORT_SQL).df()
    assert len(got) > 0
    assert_frames_match(got, want.astype(object).where(want.notna(), None))


def test_cohort_schema(spark, sf001):
    df = cohort.cohort_frame(spark, sf001)
    assert df.columns == cohort.COHORT_COLUMNS
    types = dict(df.dtypes)
    assert types["id"] == "bigint" and types["sex"] == "int" and types["csvd_level"] == "string"
    assert types["abeta_status"] == "int" and types["age"] == "double"


def test_cognition_cleaning_keeps_null_ids(spark):
    # Made-up score rows: an all-zero row with an id goes, one without an id stays.
    cols = ["id"] + cohort.schemas.COGNITION_SCORES
    rows = [(1, *[0.0] * 13), (None, *[0.0] * 13), (2, 5.0, *[0.0] * 12)]
    df = spark.createDataFrame(rows, cohort.schemas.COGNITION)
    out = cohort.clean_cognition(df).select(*cols).collect()
    ids = sorted((r.id is None, r.id or 0) for r in out)
    assert ids == [(False, 2), (True, 0)]
    kept = [r for r in out if r.id == 2][0]
    assert kept.mmse == 5.0 and kept.moca is None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_imputed_cohort_keeps_every_complete_subject(spark, request, which):
    tables = request.getfixturevalue(which)
    plain = cohort.cohort_frame(spark, tables).select("id").distinct().toPandas()
    imputed = cohort.build_cohort_imputed(spark, tables)
    assert imputed.columns == cohort.COHORT_COLUMNS
    ids = imputed.select("id").distinct().toPandas()
    assert set(plain.id) <= set(ids.id)
    assert len(ids) >= len(plain)
    sheet = cohort.impute_cognition(spark, tables).toPandas()
    assert sheet[cohort.schemas.COGNITION_SCORES].notna().all().all()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_attrition_matches_sql_and_ends_at_the_cohort(spark, request, which):
    tables = request.getfixturevalue(which)
    got = spark_rows(cohort.cohort_attrition(spark, tables))
    want = duck(tables).sql(cohort.COHORT_ATTRITION_SQL).df()
    assert_frames_match(got, want.astype(object).where(want.notna(), None))
    assert got.subjects.iloc[-1] == cohort.cohort_frame(spark, tables).select("id").distinct().count()

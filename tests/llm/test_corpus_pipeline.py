"""The whole pipeline on the smallest tables and on tables with odd rows."""

from __future__ import annotations

import pytest
from study_tables import tables_dir

import corpus_pipeline


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stages_keep_the_columns_and_pack_what_is_left(spark, name):
    folder = tables_dir(name)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == documents.columns
    packed = corpus_pipeline.run(spark, folder).toPandas()
    assert 0 < packed["doc_id"].nunique() < documents.count()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 2048

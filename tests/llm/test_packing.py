"""Packing is checked by putting the tokens back together."""

from __future__ import annotations

import os
import zlib
from functools import cache

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from brainframe.llm import packing


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@settings(max_examples=300, deadline=None)
@example(text="a<|endoftext|><|endoftext|> b")
@given(text=st.text() | st.text("aA1 \n\t'.é漢<|endoftxt>", max_size=60))
def test_ids_equal_the_tokenizer_file(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    want = reference_tokenizer(path).encode(text, add_special_tokens=False).ids
    assert packing.byte_encoding(path).encode(text, allowed_special="all") == want


@cache
def reference_tokenizer(path):
    return Tokenizer.from_file(path)


@pytest.mark.parametrize("text", [" " * 1_000_000, "a\n" + "\t " * 500_000 + "b c" + " " * 700_000, "x" * 200_000])
def test_ids_of_extreme_texts(vocabulary, text):
    want = reference_tokenizer(vocabulary).encode(text, add_special_tokens=False).ids
    assert packing.token_ids(text, packing.byte_encoding(vocabulary), vocabulary) == want


def test_round_trip(spark, vocabulary):
    long = "many words follow one another here " * 2000
    texts = [None, "", "a", "a", "<|endoftext|>", "Straße 漢字", long, long, "word " * 2047, "word " * 2048,
             *["some text of middle length " * n for n in range(1, 200)]]
    rows = [(i // 2, t, "x") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, offset string")
    found = packing.pack_table(table, vocabulary).toPandas()
    reader = reference_tokenizer(vocabulary)
    want = []
    for i, text, _ in rows:
        ids = np.array([*reader.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        first = len(ids) % 2048 or 2048
        cuts = [0, *range(min(first, len(ids)), len(ids) + 1, 2048)]
        want += [(i, n, a, b - a, zlib.crc32(ids[a:b].tobytes())) for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
    columns = ["id", "piece", "start", "length", "ids_crc32"]
    assert sorted(found[columns].itertuples(index=False, name=None)) == sorted(want)
    placed = found.sort_values(["sequence_id", "offset"])
    fill = placed.groupby("sequence_id")["length"]
    assert (placed["offset"] == fill.cumsum() - placed["length"]).all()
    assert fill.sum().max() <= 2048
    assert fill.ngroups <= np.ceil(found["length"].sum() / 2048 * 1.02)


def test_small_groups_are_merged(spark):
    items = spark.createDataFrame([(i, 3 + i % 7) for i in range(900)], "item long, length long").repartition(6)
    found = packing.pack(items, capacity=100, group_rows=30).toPandas()
    fill = found.groupby("sequence_id")["length"].sum()
    assert sorted(found["item"]) == [*range(900)]
    assert fill.max() <= 100
    assert len(fill) <= np.ceil(found["length"].sum() / 100) + 2


def test_empty_table(spark, vocabulary):
    assert packing.pack_table(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0

"""How document filters interact, whatever order they run in.

A filter that looks useful may only remove what another one removes anyway. This audit
applies a set of filters in every order and reports for each step what it removes, what it
would have removed but for earlier filters, and which good or toxic documents it takes.

Filters on word counts read a sparse document-term matrix: the sum of a document's row is
its count of words, the cells that are not zero are its distinct words. Documents are cut
into shards, each a block of matrix rows over the shard's own terms; the terms of all shards
make one dictionary, whose codes then replace the shards' own column numbers. Only a shard's
terms are shuffled for it, once each, not the words of all documents.

Documents that fail the same filters behave alike in every order, so the orders are played
through on counts for each set of failed filters.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brainframe.session import remove_staged, staged_copy
from brainframe.sources.tables import table_path

# Conditions under which a document fails, over the columns of ``text_facts``.
FILTERS = {
    "A": "words < 100",
    "B": "100 * distinct_words < 80 * words",
    "C": "100 * capitals > 10 * characters",
    "D": "has_symbols",
    "E": "repeats_earlier",
}
SYMBOLS = "[#$%&*|]"
SHARD_BYTES = 24 << 20  # text of one shard, but for longer single texts


def shard_rows(text: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """The matrix rows of some texts: ``(terms, columns, counts)``.

    ``columns`` has for each text the places of its terms in ``terms``, ``counts`` how often
    each occurs. Terms are runs of characters other than ASCII white space.
    """
    words = pc.ascii_split_whitespace(text)
    row = np.repeat(np.arange(len(text)), np.diff(words.offsets.to_numpy()))
    # White space at either end of a text leaves an empty word there.
    filled = pc.not_equal(words.flatten(), "")
    coded = words.flatten().filter(filled).dictionary_encode()
    terms, places = coded.dictionary, coded.indices.to_numpy()
    cells, counts = np.unique(row[filled.to_numpy(zero_copy_only=False)] * len(terms) + places, return_counts=True)
    width = max(1, len(terms))
    starts = pa.array(np.searchsorted(cells // width, np.arange(len(text) + 1)), pa.int32())
    return (terms, pa.ListArray.from_arrays(starts, pa.array(cells % width, pa.int32())),
            pa.ListArray.from_arrays(starts, pa.array(counts, pa.int32())))


def pieces(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``most`` bytes of ``column``."""
    ends = np.cumsum(pc.binary_length(batch[column]).to_numpy(zero_copy_only=False))
    cuts = np.unique(np.concatenate([[0], np.nonzero(np.diff(ends // most))[0] + 1, [len(batch)]]))
    for start, end in itertools.pairwise(cuts):
        yield batch.slice(start, end - start)


def term_matrix(documents: DataFrame, text_column: str = "text") -> tuple[DataFrame, str]:
    """``documents`` as rows of a sparse matrix: ``codes`` and ``counts`` in place of the text.

    ``codes`` are the columns in which a document's row is not zero, one for each distinct
    term, and ``counts`` their values. A term has the same code in all documents. Null and
    blank texts have no terms. Also returns the staged folder that the rows are read from.
    """
    kept = [c for c in documents.columns if c != text_column]
    texts = documents.select(*(F.col(c).alias(f"k{i}") for i, c in enumerate(kept)),
                             F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    own = texts.drop("text").schema

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A shard is known by a number that leaves room for each of its terms before the next.
        shard = TaskContext.get().partitionId() << 40
        for batch in batches:
            for piece in pieces(batch, "text", SHARD_BYTES):
                terms, columns, counts = shard_rows(piece["text"])
                # The shard's terms stand in its first row.
                bounds = pa.array([0] + [len(terms)] * len(piece), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*piece.drop_columns(["text"]).columns, pa.array([shard] * len(piece), pa.int64()), columns, counts,
                     pa.ListArray.from_arrays(bounds, terms)],
                    names=[*own.names, "shard", "columns", "counts", "terms"])
                shard += len(terms) + 1

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in own)
    shards, shards_at = staged_copy(texts.mapInArrow(
        build, f"{fields}shard long, columns array<int>, counts array<int>, terms array<string>"))
    # A term's code in the common dictionary is the number of the place where it stands first.
    # Most terms stand in one shard only, so shards are told of the others alone.
    terms = shards.select("shard", F.posexplode("terms").alias("place", "term")).select(
        "shard", "term", (F.col("shard") + F.col("place")).alias("own_code"))
    codes = terms.withColumn("code", F.min("own_code").over(Window.partitionBy("term"))).where(
        "code <> own_code").select(F.col("shard").alias("of_shard"), "own_code", "code")

    def encode(rows: pa.Table, codes: pa.Table) -> pa.Table:
        columns = rows["columns"].combine_chunks()
        places = columns.flatten().to_numpy()
        shard = rows["shard"][0].as_py()
        code_at = shard + np.arange(places.max(initial=-1) + 1)
        code_at[codes["own_code"].to_numpy() - shard] = codes["code"].to_numpy()
        starts = np.concatenate([[0], np.cumsum(columns.value_lengths().to_numpy())])
        matrix = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(code_at[places]))
        return rows.select(own.names).append_column("codes", matrix).append_column("counts", rows["counts"])

    matrix = shards.drop("terms").groupBy("shard").cogroup(codes.groupBy("of_shard")).applyInArrow(
        encode, f"{fields}codes array<long>, counts array<int>")
    return matrix.select(*(F.col(f"k{i}").alias(c) for i, c in enumerate(kept)), "codes", "counts"), shards_at


def text_facts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               part_column: str = "lang") -> DataFrame:
    """What filters ask of each document: ``(id, part, words, distinct_words, capitals,
    characters, has_symbols, repeats_earlier)``.

    ``capitals`` counts A-Z. A text repeats an earlier one if a smaller id has the same text;
    null texts count as empty ones, and a null part as the empty string.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    matrix, matrix_at = term_matrix(documents.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
        text.alias("text"), F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("capitals"),
        F.length(text).cast("long").alias("characters"), text.rlike(SYMBOLS).alias("has_symbols"),
        F.unhex(F.sha2(text, 256)).alias("digest")))
    slim, _ = staged_copy(matrix.withColumns({
        "words": F.aggregate("counts", F.lit(0).cast("long"), lambda n, c: n + c),
        "distinct_words": F.size("codes").cast("long")}).drop("codes", "counts"))
    remove_staged(documents.sparkSession, matrix_at)
    first = slim.groupBy("digest").agg(F.min("id").alias("id")).withColumn("_first", F.lit(True))
    return slim.join(first, ["digest", "id"], "left").withColumn(
        "repeats_earlier", F.col("_first").isNull() & F.col("id").isNotNull()).drop("digest", "_first")


def audit(facts: DataFrame, filters: Mapping[str, str] = FILTERS) -> DataFrame:
    """Every order of the filters, step by step, for each part.

    ``facts`` has ``part``, ``good`` and ``toxic`` (0 or 1) and the columns that the filters'
    conditions use; a condition that is null does not fail a document. Returns ``part``,
    ``filter_order``, ``step`` (from 1) and counts of documents: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing its filter but removed before), ``unique_fails``
    (failing no other filter), ``good_lost``, ``toxic_lost``, and ``shapley``, what its filter
    removes over all orders. A part without documents has no rows.
    """
    bit = {name: 1 << i for i, name in enumerate(filters)}
    fails = sum((F.when(F.expr(test), bit[name]).otherwise(0) for name, test in filters.items()), F.lit(0))
    groups = facts.groupBy("part", fails.alias("fails")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    # Filters as bits: the step's own, and those that ran before it.
    steps = [{"filter_order": order, "step": i + 1, "own": bit[order[i]], "before": sum(bit[f] for f in order[:i])}
             for order in map("".join, itertools.permutations(filters)) for i in range(len(order))]
    # One constant; a list of literals would be thousands of plan nodes.
    table = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,own:int,before:int>>")
    played = groups.withColumn("s", F.explode(table)).select("part", "s.*", "fails", "n", "good", "toxic")
    failing = F.col("fails").bitwiseAND(F.col("own")) != 0
    gone = F.col("fails").bitwiseAND(F.col("before")) != 0

    def total(column: str, where):
        return F.sum(F.when(where, F.col(column)).otherwise(0))

    counts = played.groupBy("part", "filter_order", "step", "own").agg(
        total("n", ~failing & ~gone).alias("kept"), total("n", failing & ~gone).alias("removed"),
        total("n", failing & gone).alias("redundant"), total("n", F.col("fails") == F.col("own")).alias("unique_fails"),
        total("good", failing & ~gone).alias("good_lost"), total("toxic", failing & ~gone).alias("toxic_lost"))
    shares = counts.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    return counts.join(shares, ["part", "own"]).drop("own")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of the five text filters for each language of the documents."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels")).groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    facts = text_facts(documents).join(labels, "id", "left").fillna(0, ["good", "toxic"])
    return audit(facts)

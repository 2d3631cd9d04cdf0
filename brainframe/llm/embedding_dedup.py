"""Near-duplicate embeddings by quantised tile products.

Vectors are dealt into blocks of a fixed size. One block after the other is sent to all
tasks, which compare it with their own vectors tile by tile, so no vector is shuffled or
stored once per block and disk use grows with the table only. In a tile the unit vectors are rounded to 8-bit integers, with the exact length of each vector's
rounding error kept beside it. One matrix product of the rounded vectors then gives, for
every pair, an upper bound of the true cosine; only pairs whose bound reaches the
threshold are computed again from the stored values in double precision. No pair at or
above the threshold can be missed.

A task reports per vector how many others it is linked with, and its links as a spanning
forest, so large groups of near copies do not grow into all their pairs. Equal vectors
are compared once and counted as often as they occur.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brainframe.llm.components import connected_components, merge
from brainframe.session import written_copy
from brainframe.sources.tables import table_path

THRESHOLD = 0.95
TILE_ROWS = 2048
BLOCK_VALUES = 1 << 21  # vector components that are sent to every task at once
STEPS = 127  # largest 8-bit magnitude
ROUNDING = 1e-5  # above the error of a single-precision product of unit vectors
LINKS = ["key", "links", "root"]
PAIR_BLOCK = 1 << 17  # pairs that are computed again at once


def near_embeddings(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    threshold: float = THRESHOLD, tile_rows: int = TILE_ROWS,
                    block_values: int = BLOCK_VALUES) -> DataFrame:
    """``(id, n_links, component_id, kept)``, one row per row of ``vectors``.

    Rows are linked when the cosine of their vectors is at least ``threshold``; vectors of
    different lengths are never linked. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id that links lead to (the row's own included), and
    ``kept`` marks the rows whose id it is. Vectors that are null, empty or zero, or hold
    null or non-finite components, are linked with nothing. Rows with a repeated id are
    separate rows.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    largest = F.array_max(F.transform("vector", F.abs))
    # A null component makes the sum null; overflow and NaN make it non-finite.
    usable = (F.size("vector") > 0) & square.isNotNull() & (largest > 0) & (largest < float("inf"))
    usable = F.coalesce(usable, F.lit(False))
    # 128 bits of hash stand for a vector once equal ones are found, so that later joins do not move vectors.
    marks = {f"_mark{i}": F.xxhash64(F.lit(i), "vector") for i in range(2)}
    plain = rows.where(usable)
    distinct = plain.groupBy("vector").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"))
    # As many files as partitions, so that every task gets its share of the comparisons.
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = written_copy(distinct.repartition(parts, "vector").withColumns(
        {"key": F.monotonically_increasing_id()} | marks))
    held = distinct.agg(F.sum(F.size("vector"))).first()[0] or 0
    blocks = -(-held // block_values)
    dealt = distinct.select("key", "copies", "vector", F.pmod(F.xxhash64("key"), F.lit(max(blocks, 1))).alias("block"))
    links = None
    for number in range(max(blocks, 1)):
        found = written_copy(_linked_with_block(dealt, number, threshold, tile_rows))
        links = found if links is None else links.unionByName(found)
    counted = links.groupBy("key").agg(F.sum("links").alias("links"))
    roots = connected_components(links.select(F.col("key").alias("a"), F.col("root").alias("b")))
    known = written_copy(
        distinct.join(counted, "key", "left").join(roots.withColumnRenamed("node", "key"), "key", "left")
        .select(*marks, "first_id", F.coalesce("root", "key").alias("root"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    smallest = known.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = written_copy(known.join(smallest, "root").select(*marks, "n_links", "component_id"))
    marked = rows.select("id", *(F.when(usable, mark).alias(name) for name, mark in marks.items()))
    return marked.join(known, list(marks), "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")
    ).withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))


def _linked_with_block(dealt: DataFrame, number: int, threshold: float, tile_rows: int) -> DataFrame:
    """``(key, links, root)`` from comparing one block with itself and all later blocks."""
    block = dealt.where(F.col("block") == number).select("key", "copies", "vector").toArrow()
    widths = pc.list_value_length(block["vector"]).to_numpy()
    sent = {}
    for width in np.unique(widths).tolist():
        part = block.filter(pa.array(widths == width))
        sent[width] = part["key"].to_numpy(), part["copies"].to_numpy(), _matrix(part["vector"], width)
    shared = dealt.sparkSession.sparkContext.broadcast(sent)

    def compare(batches):
        # Links of the block's own vectors are added up over the whole task.
        totals = {width: (np.zeros(len(key), np.int64), np.arange(len(key))) for width, (key, _, _) in shared.value.items()}
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"]).to_numpy()
            inside = batch["block"].to_numpy() == number
            for width, own in itertools.product(np.unique(lengths).tolist(), (True, False)):
                if width not in totals:
                    continue
                rows = batch.filter(pa.array((lengths == width) & (inside == own)))
                first_key, first_copies, first = shared.value[width]
                count, root = totals[width]
                for start in range(0, len(rows), tile_rows):
                    tile = rows.slice(start, tile_rows)
                    key = np.concatenate([first_key, tile["key"].to_numpy()])
                    copies = np.concatenate([first_copies, tile["copies"].to_numpy()])
                    second = np.arange(len(key)) >= len(first)
                    links, to = tile_links(np.concatenate([first, _matrix(tile["vector"], width)]), copies, second, threshold, key)
                    # Pairs inside the block come up once from either side.
                    if not own:
                        count += links[:len(first)]
                    root = merge(root, np.arange(len(first)), to[:len(first)])
                    hit = second & (links > 0)
                    yield pa.RecordBatch.from_arrays([key[hit], links[hit], key[to[hit]]], names=LINKS)
                totals[width] = count, root
        for width, (count, root) in totals.items():
            key = shared.value[width][0]
            hit = (count > 0) | (root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([key[hit], count[hit], key[root[hit]]], names=LINKS)

    return dealt.where(F.col("block") >= number).mapInArrow(compare, "key long, links long, root long")


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    chunks = vectors.chunks if isinstance(vectors, pa.ChunkedArray) else [vectors]
    flat = [c.flatten().to_numpy(zero_copy_only=False) for c in chunks]
    return np.concatenate([np.empty(0, np.float32), *flat]).reshape(-1, width)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link count and near-duplicate component of every embedding."""
    found = near_embeddings(spark.read.parquet(table_path(tables_dir, "embeddings")))
    return found.withColumnRenamed("id", "vec_id")


def tile_links(values: np.ndarray, copies: np.ndarray, second: np.ndarray | None,
               threshold: float = THRESHOLD, keys: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Links among the rows of ``values``, or between those not in ``second`` and those in it.

    Rows with equal ``keys`` are the same vector and not linked.
    Returns for each row the summed copies of the rows linked with it, and the first row
    that its links lead to.
    """
    # Scaling by the largest component first keeps squares of extreme values finite.
    values = values.astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    unit = values / np.sqrt((values * values).sum(axis=1, keepdims=True))
    step = np.abs(unit).max(axis=1, keepdims=True) / STEPS
    whole = np.rint(unit / step).astype(np.int8)
    error = np.sqrt(((unit - whole * step) ** 2).sum(axis=1, keepdims=True))
    # x.y <= x'.y' + |ex||y'| + |ey||x'| + |ex||ey| with |x'| <= 1 + |ex|; the three extra
    # columns add these error terms inside the same product.
    rounded, one = whole * step, np.ones_like(error)
    left = np.hstack([rounded, error, one, 3 * error]).astype(np.float32)
    right = np.hstack([rounded, one, error, error]).astype(np.float32)
    first = np.arange(len(values)) if second is None else np.nonzero(~second)[0]
    others = first if second is None else np.nonzero(second)[0]
    counts = np.zeros(len(values), dtype=np.int64)
    root = np.arange(len(values))
    turned = np.ascontiguousarray(right[others].T)
    for start in range(0, len(first), 256):
        block = first[start:start + 256]
        bound = left[block] @ turned
        i, j = np.nonzero(bound >= threshold - ROUNDING)
        if second is None:
            i, j = i[others[j] > block[i]], j[others[j] > block[i]]
        for part in range(0, len(i), PAIR_BLOCK):
            a, b = block[i[part:part + PAIR_BLOCK]], others[j[part:part + PAIR_BLOCK]]
            near = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
            if keys is not None:
                near &= keys[a] != keys[b]
            a, b = a[near], b[near]
            counts += np.bincount(a, copies[b], len(counts)).astype(np.int64)
            counts += np.bincount(b, copies[a], len(counts)).astype(np.int64)
            root = merge(root, a, b)
    return counts, root

"""Near-duplicate documents by SimHash fingerprints and a binary-trie self-join.

A fingerprint has 64 bits; similar texts differ in few of them. To find all pairs of
fingerprints within a bit distance, the binary trie of the fingerprints is joined with
itself: pairs of trie nodes are followed downwards together, the bits in which their
prefixes differ are added up, and a pair is dropped once it exceeds the allowed distance.

The upper levels of the trie are walked as Spark joins over node counts. As soon as a
node pair holds few enough fingerprints for one task, those fingerprints are brought
together and the walk goes on in NumPy. Dense regions (large groups of near copies) are
therefore cut deeper, and no task gets more fingerprints than ``task_size``.

Each task reports its links as a spanning forest, so a group of n near copies costs at
most n rows per task and not n * n pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brainframe.llm.components import connected_components, merge
from brainframe.session import written_copy
from brainframe.sources.tables import table_path

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2
LEVELS = 6  # trie levels that one Spark step descends
TASK_SIZE = 16384  # fingerprints that one task compares
BLOCK = 1 << 18  # node pairs that are followed at once inside a task

BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text as an unsigned 64-bit number.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.
    Every shingle counts as often as it occurs; a text with fewer words than a shingle
    is one shingle, and a text without words (or null) has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    count = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in shingles), np.uint64, count)
    octets = hashes.astype("<u8").view(np.uint8).reshape(count, 8)
    ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ BYTE_BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column, as a 64-bit integer (the sign is the top bit)."""
    @F.pandas_udf(T.LongType())
    def prints(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return prints(text)


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    task_size: int = TASK_SIZE) -> DataFrame:
    """``(id, text_key, print, component_id)``, one row per row of ``documents``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that links lead to, the document's own included.
    ``text_key`` is the hash of the text, which tells rows with a repeated id apart. Null
    and empty texts have fingerprint 0 and are linked like others. Null ids are passed
    over when the smallest id is taken; a component of nothing but null ids has a null id.
    """
    rows = written_copy(documents.select(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_key"),
        simhash(F.col(text_column), shingle_words).alias("print")))
    prints = written_copy(rows.groupBy("print").agg(F.min("id").alias("first_id")))
    roots = connected_components(trie_links(prints.select("print"), max_bits, task_size))
    rooted = written_copy(
        prints.join(roots.withColumnRenamed("node", "print"), "print", "left")
        .select("print", "first_id", F.coalesce("root", "print").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = written_copy(rooted.join(smallest, "root").select("print", "component_id"))
    return rows.join(components, "print").select("id", "text_key", "print", "component_id")


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         **options) -> DataFrame:
    """``documents`` with one row of every group of near duplicates, the one with the smallest id."""
    found = near_duplicates(documents, id_column, text_column, **options)
    # Null ids come last; a group is known by its component and, where that is null, its print.
    order = F.struct(F.col("id").isNull().alias("n"), F.col("id").alias("i"), F.col("text_key").alias("k"))
    group = [F.col("component_id"), F.when(F.col("component_id").isNull(), F.col("print"))]
    kept = found.groupBy(*group).agg(F.min(order).alias("_keep")).select(
        F.col("_keep.i").alias("_keep_id"), F.col("_keep.k").alias("_keep_text")).distinct()
    keyed = documents.withColumn("_keep_text_own", F.xxhash64(text_column))
    same = keyed[id_column].eqNullSafe(kept["_keep_id"]) & (keyed["_keep_text_own"] == kept["_keep_text"])
    return keyed.join(kept, same, "left_semi").dropDuplicates([id_column, "_keep_text_own"]).drop("_keep_text_own")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    found = near_duplicates(documents)
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                        "component_id")


def trie_links(prints: DataFrame, max_bits: int = MAX_BITS, task_size: int = TASK_SIZE) -> DataFrame:
    """``(a, b)``: links that connect all of ``prints(print)`` within ``max_bits`` bits.

    The links span every component of the graph of near fingerprints; they need not
    hold each near pair.
    """
    spark = prints.sparkSession
    pairs = spark.createDataFrame([(0, 0, 0)], "a long, b long, differing int")
    tasks = None
    for depth in range(LEVELS, BITS + 1, LEVELS):
        under = prints.select(_prefix(depth).alias("node"))
        if depth > LEVELS:
            split = pairs.select(F.explode(F.array("a", "b")).alias("parent")).distinct()
            under = under.join(split, F.shiftright("node", LEVELS) == F.col("parent"), "left_semi")
        nodes = written_copy(under.groupBy("node").agg(F.count(F.lit(1)).alias("size")))
        left = nodes.select(F.shiftright("node", LEVELS).alias("a"), F.col("node").alias("_a"),
                            F.col("size").alias("_size_a"))
        right = nodes.select(F.shiftright("node", LEVELS).alias("b"), F.col("node").alias("_b"),
                             F.col("size").alias("_size_b"))
        deeper = F.col("differing") + F.bit_count(F.col("_a").bitwiseXOR(F.col("_b")).bitwiseAND(
            F.lit((1 << LEVELS) - 1)))
        followed = written_copy(
            pairs.join(left, "a").join(right, "b").where("_a <= _b").withColumn("differing", deeper.cast("int"))
            .where(F.col("differing") <= max_bits)
            .select(F.col("_a").alias("a"), F.col("_b").alias("b"), "differing",
                    (F.col("_size_a") + F.col("_size_b")).alias("size")))
        last = depth + LEVELS > BITS
        ready = followed if last else followed.where(F.col("size") <= task_size)
        members = _members(prints, ready.select("a", "b", "differing"), depth)
        tasks = members if tasks is None else tasks.unionByName(members)
        pairs = followed.where(F.col("size") > task_size).select("a", "b", "differing")
        if last or pairs.isEmpty():
            break

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        depth, differing = int(group["depth"].iloc[0]), int(group["differing"].iloc[0])
        values = group["print"].to_numpy().view(np.uint64)
        side = group["side"].to_numpy()
        left, right = np.sort(values[side == 0]), np.sort(values[side == 1])
        alone = bool(group["a"].iloc[0] == group["b"].iloc[0])
        a, b = spanning_links(left, None if alone else right, depth, differing, max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return tasks.groupBy("depth", "a", "b").applyInPandas(compare, "a long, b long")


def _prefix(depth: int) -> Column:
    return F.shiftrightunsigned("print", BITS - depth)


def _members(prints: DataFrame, pairs: DataFrame, depth: int) -> DataFrame:
    """The fingerprints below both nodes of each pair."""
    sides = pairs.select("a", "b", "differing", F.explode(
        F.when(F.col("a") == F.col("b"), F.array(F.struct(F.lit(0).alias("side"), F.col("a").alias("node"))))
        .otherwise(F.array(F.struct(F.lit(0).alias("side"), F.col("a").alias("node")),
                           F.struct(F.lit(1).alias("side"), F.col("b").alias("node"))))).alias("s"))
    sides = sides.select("a", "b", "differing", "s.side", "s.node")
    return prints.withColumn("node", _prefix(depth)).join(sides, "node").select(
        F.lit(depth).alias("depth"), "a", "b", "differing", "side", "print")


def spanning_links(left: np.ndarray, right: np.ndarray | None, depth: int = 0, differing: int = 0,
                   max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Walk two sorted arrays of distinct fingerprints (or one with itself) as tries.

    All values of one array share their first ``depth`` bits; the two prefixes differ in
    ``differing`` bits. Returns links between each fingerprint and the first one of its
    component, for the components that near pairs across the arrays make.
    """
    alone = right is None
    right = left if alone else right
    shift = 0 if alone else len(left)
    root = np.arange(len(left) + (0 if alone else len(right)))
    ones: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def ones_before(level: int) -> tuple[np.ndarray, np.ndarray]:
        if level not in ones:
            bit = np.uint64(BITS - 1 - level)
            sums = [np.concatenate([[0], np.cumsum((x >> bit) & np.uint64(1), dtype=np.int64)])
                    for x in ((left,) if alone else (left, right))]
            ones[level] = (sums[0], sums[-1])
        return ones[level]

    stack = [(depth, np.array([[0, len(left), 0, len(right), differing]], dtype=np.int64))]
    while stack:
        level, pairs = stack.pop()
        small = (pairs[:, 1] - pairs[:, 0]) * (pairs[:, 3] - pairs[:, 2]) <= 8
        if level == BITS:
            small[:] = True
        i, j = _expand(pairs[small])
        near = (np.bitwise_count(left[i] ^ right[j]) <= max_bits) & ~(alone & (i == j))
        root = merge(root, i[near], j[near] + shift)
        pairs = pairs[~small]
        if not len(pairs):
            continue
        if len(pairs) > BLOCK:
            stack += [(level, part) for part in np.array_split(pairs, len(pairs) // BLOCK + 1)]
            continue
        sums_a, sums_b = ones_before(level)
        a0, a1, b0, b1, used = pairs.T
        am, bm = a1 - (sums_a[a1] - sums_a[a0]), b1 - (sums_b[b1] - sums_b[b0])
        same = alone & (a0 == b0) & (a1 == b1)
        below = np.concatenate([
            np.stack([a0, am, b0, bm, used], 1), np.stack([am, a1, bm, b1, used], 1),
            np.stack([a0, am, bm, b1, used + 1], 1), np.stack([am, a1, b0, bm, used + 1], 1)[~same]])
        below = below[(below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3]) & (below[:, 4] <= max_bits)]
        stack.append((level + 1, below))
    values = left if alone else np.concatenate([left, right])
    linked = root != np.arange(len(root))
    return values[linked], values[root[linked]]


def _expand(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All index pairs of the given range pairs."""
    wide = pairs[:, 3] - pairs[:, 2]
    sizes = (pairs[:, 1] - pairs[:, 0]) * wide
    which = np.repeat(np.arange(len(pairs)), sizes)
    place = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return pairs[which, 0] + place // wide[which], pairs[which, 2] + place % wide[which]

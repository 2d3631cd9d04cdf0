"""Hard negatives for contrastive training, by search in R-trees of embeddings.

For an anchor, the best-scoring rows with its label are positives; for each positive, the
best rows with another label that score nearly as high are its hard negatives. Scores are
whole-number inner products, so ties and limits are exact.

Rows are dealt into blocks, and each task holds one block against one block of anchors.
There the rows are packed into an R-tree, sorted and tiled along the coordinates that
vary most. The smallest and largest coordinates of a box bound the score of every row in
it, so a search that opens the most promising box first can skip boxes outside the wanted
scores or below the best rows found so far.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brainframe.session import remove_staged, staged_copy

SCALE = 256
LARGEST = 1 << 26  # of a scaled component, so that scores of 2,000 of them fit into 64 bits
BLOCK_ROWS = 8192
LEAF_ROWS = 128
FANOUT = 8


class RTree:
    """Rows in tiles, below boxes that are kept from the root down."""

    def __init__(self, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        wide = np.argsort(-vectors.var(axis=0), kind="stable")
        tiles = self._tiles(vectors, np.arange(len(vectors)), wide, leaf_rows)
        self.order = np.concatenate(tiles)
        ends = np.cumsum([len(t) for t in tiles])
        low = np.stack([vectors[t].min(axis=0) for t in tiles])
        high = np.stack([vectors[t].max(axis=0) for t in tiles])
        levels = [(low, high, np.concatenate([[0], ends[:-1]]), ends)]
        while len(levels[-1][0]) > 1:
            low, high = levels[-1][:2]
            starts = np.arange(0, len(low), FANOUT)
            levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts), starts,
                           np.minimum(starts + FANOUT, len(low))))
        levels.reverse()
        first = np.cumsum([0, *(len(level[0]) for level in levels)])
        self.leaves_from = int(first[-2])
        self.low, self.high = (np.concatenate([level[i] for level in levels]) for i in (0, 1))
        # Of a leaf, the places of its rows in ``order``; of a box above, the numbers of its boxes.
        shift = [*first[1:-1], 0]
        self.start, self.end = (np.concatenate([level[i] + s for level, s in zip(levels, shift, strict=True)]).tolist()
                                for i in (2, 3))

    @classmethod
    def _tiles(cls, vectors: np.ndarray, rows: np.ndarray, coordinates: np.ndarray, leaf_rows: int) -> list[np.ndarray]:
        """Rows sorted by one coordinate after the other and cut into slabs, down to the leaves."""
        leaves = -(-len(rows) // leaf_rows)
        if leaves <= 1:
            return [rows]
        # As many coordinates take part as give at least two slabs each.
        depth = max(1, min(len(coordinates), int(np.log2(leaves))))
        ranked = rows[np.argsort(vectors[rows, coordinates[0]], kind="stable")]
        slabs = np.array_split(ranked, leaves if depth == 1 else round(leaves ** (1 / depth)))
        return [t for slab in slabs for t in cls._tiles(vectors, slab, np.roll(coordinates, -1), leaf_rows)]

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score that each anchor can have with a row in each box."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T


def search(tree: RTree, vectors: np.ndarray, ids: np.ndarray, wanted: np.ndarray, anchor: np.ndarray, least: np.ndarray,
           greatest: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[list[tuple[int, int]]]:
    """For each window of scores, the ``k`` best wanted rows as ``(-score, id)``.

    ``vectors``, ``ids`` and ``wanted`` are in the tree's order; ``least`` and ``greatest``
    are the anchor's bounds.
    """
    best: list[list[tuple[int, int]]] = [[] for _ in windows]
    queue = [(-greatest[0], 0)]
    while queue:
        bound, box = heapq.heappop(queue)
        # Rows that tie with the k-th best may still win by their id.
        open_windows = [w for w, (low, high) in enumerate(windows) if least[box] <= high and -bound >= low
                        and (len(best[w]) < k or -bound >= -best[w][-1][0])]
        if not open_windows:
            continue
        if box < tree.leaves_from:
            for child in range(tree.start[box], tree.end[box]):
                heapq.heappush(queue, (-greatest[child], child))
            continue
        inside = slice(tree.start[box], tree.end[box])
        scores, own, usable = vectors[inside] @ anchor, ids[inside], wanted[inside]
        for w in open_windows:
            low, high = windows[w]
            if len(best[w]) == k:
                low = max(low, -best[w][-1][0])
            rows = np.nonzero(usable & (scores >= low) & (scores <= high))[0]
            rows = rows[np.lexsort((own[rows], -scores[rows]))[:k]]
            best[w] = sorted([*best[w], *zip((-scores[rows]).tolist(), own[rows].tolist(), strict=True)])[:k]
    return best


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_column: str = "vec_id", label_column: str = "label",
                   vector_column: str = "embedding", positives: int = 5, negatives: int = 5, low_percent: int = 80,
                   high_percent: int = 100, scale: int = SCALE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Anchors are the rows for which ``is_anchor`` holds. A score is the inner product of two
    vectors whose components are multiplied by ``scale`` and rounded down; higher scores come
    first, then smaller ids. The ``positives`` best other rows with an anchor's label are its
    positives, and for each the best ``negatives`` rows with another label are returned whose
    score is within the two percentages of the positive's. Fewer rows give fewer results.

    Ids are whole numbers. Rows with a null id, label or vector, an empty vector, or null or
    non-finite components take no part. Vectors of different lengths are never compared.
    Scaled components are limited to 2^26 either way. A repeated id is several rows: each
    that is an anchor is answered, and none is the positive of another.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"),
                          F.col(vector_column).alias("vector"), is_anchor.alias("is_anchor"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = rows.where("id is not null and label is not null and size(vector) > 0").where(finite)
    whole = F.transform("vector", lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(
        x.cast("double") * F.lit(float(scale))))).cast("int"))
    rows, rows_at = staged_copy(rows.select("id", F.xxhash64("label").alias("label"), whole.alias("vector"),
                                            F.size("vector").alias("width"), "is_anchor"))
    anchors, anchors_at = staged_copy(rows.where("is_anchor").select(
        F.monotonically_increasing_id().alias("anchor"), "id", "label", "vector", "width"))
    blocks = -(-rows.count() // block_rows) or 1
    anchor_blocks = -(-anchors.count() // block_rows) or 1
    tasks = blocks * anchor_blocks

    def dealt(table: DataFrame, key: str, own: str, number: int, other: str, others: int) -> DataFrame:
        """Each row in a block of its own side, sent to every block of the other side."""
        placed = table.withColumn(own, F.pmod(F.xxhash64(key), F.lit(number))).withColumn(
            other, F.explode(F.expr(f"sequence(0L, {others - 1}L)")))
        # A fixed count of partitions keeps Spark from merging small but costly blocks.
        return placed.repartition(tasks, "width", "row_block", "anchor_block")

    keys = ["width", "row_block", "anchor_block"]
    row_side = dealt(rows.drop("is_anchor"), "id", "row_block", blocks, "anchor_block", anchor_blocks).groupBy(*keys)

    def best(asked: DataFrame, alike: bool, k: int) -> DataFrame:
        """``(anchor, wish, rank, id, score)``: the best rows for each of an anchor's windows."""

        def answer(table: pa.Table, questions: pa.Table) -> pa.Table:
            found: list[tuple[int, int, int, int]] = []
            if len(table) and len(questions):
                points, targets = _matrix(table), _matrix(questions)
                tree = RTree(points)
                points = points[tree.order]
                ids, labels = (table[c].to_numpy()[tree.order] for c in ("id", "label"))
                least, greatest = tree.bounds(targets)
                for i, question in enumerate(questions.drop_columns(["vector"]).to_pylist()):
                    wanted = (labels == question["label"]) & (ids != question["id"]) if alike else labels != question["label"]
                    windows = [(w["low"], w["high"]) for w in question["windows"]]
                    answers = search(tree, points, ids, wanted, targets[i], least[i], greatest[i], windows, k)
                    found += [(question["anchor"], w, row, -score) for w, rows in enumerate(answers) for score, row in rows]
            columns = zip(*found, strict=True) if found else [[]] * 4
            return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor", "wish", "id", "score"])

        questions = dealt(asked, "anchor", "anchor_block", anchor_blocks, "row_block", blocks).groupBy(*keys)
        part = row_side.cogroup(questions).applyInArrow(answer, "anchor long, wish long, id long, score long")
        order = Window.partitionBy("anchor", "wish").orderBy(F.desc("score"), "id")
        return part.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    any_score = F.array(F.struct(F.lit(-(1 << 63)).alias("low"), F.lit((1 << 63) - 1).alias("high")))
    first, first_at = staged_copy(best(anchors.withColumn("windows", any_score), True, positives))
    # At most ``positives`` rows for each anchor.
    wishes = first.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("found"))

    def percent(score: Column, of: int) -> Column:
        return score.cast("decimal(19,0)") * F.lit(of).cast("decimal(9,0)") / F.lit(100).cast("decimal(3,0)")

    bound = F.transform("found", lambda p: F.struct(
        F.ceil(percent(p.score, low_percent)).cast("long").alias("low"),
        F.floor(percent(p.score, high_percent)).cast("long").alias("high")))
    second = best(anchors.join(wishes.select("anchor", bound.alias("windows")), "anchor"), False, negatives)
    pairs = first.select("anchor", (F.col("rank") - 1).cast("long").alias("wish"), F.col("id").alias("positive_id"),
                         F.col("score").alias("positive_score"))
    named = anchors.select("anchor", F.col("id").alias("anchor_id"))
    result, _ = staged_copy(second.join(pairs, ["anchor", "wish"]).join(named, "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score")))
    for path in (rows_at, anchors_at, first_at):
        remove_staged(vectors.sparkSession, path)
    return result


def _matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(table), -1).astype(np.int64)

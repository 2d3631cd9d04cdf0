"""Choosing documents that look like a target set, by importance resampling.

Two generative models over hashed n-grams are counted: one from documents labelled as
good, one from all documents. A document's log weight is the sum of the log ratios of its
n-grams, counted without the document itself, which tells how much likelier the target is
to produce it. Gumbel noise on top of the weights and a cut at the k-th largest sum draw k
documents without replacement, each in proportion to its weight.

k defaults to the number of documents whose weight passes the cut that separates the
labelled good documents from the labelled bad ones best.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brainframe.session import written_copy
from brainframe.sources.tables import table_path

BUCKETS = 1 << 14
LABELLED_ROWS = 20_000  # most labelled documents of each class that the target model is fitted on
SMOOTHING = 1.0
SEED = 7
BINS = 1024
# Words with digits, underscores and all letters beyond ASCII; runs of ASCII marks.
TOKEN = re.compile(rb"[0-9A-Za-z_\x80-\xff]+|[!-/:-@\[-^`{-~]+")
REPEAT = 1  # bucket of a token that follows itself


def ngrams(text: str | None, buckets: int = BUCKETS) -> np.ndarray:
    """Buckets of all words and marks of a whole text, and of all pairs of neighbours.

    A pair of equal neighbours has a bucket of its own, whatever the word.
    """
    tokens = TOKEN.findall((text or "").encode())
    single = np.fromiter(map(crc32, tokens), np.uint64, len(tokens))
    pairs = (single[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ single[1:]) * np.uint64(0xC2B2AE3D27D4EB4F)
    pairs = 2 + (pairs >> np.uint64(32)) % np.uint64(buckets - 2)
    pairs[single[1:] == single[:-1]] = REPEAT
    return np.concatenate([2 + single % np.uint64(buckets - 2), pairs]).astype(np.int64)


def ngram_counts(documents: DataFrame, text_column: str = "text", target_column: str = "target",
                 buckets: int = BUCKETS) -> DataFrame:
    """``(bucket, target, raw)``: n-grams in the rows marked as target, and in all rows."""
    rows = documents.select(F.col(text_column).alias("text"), F.col(target_column).alias("target"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, buckets), np.int64)
        for batch in batches:
            for text, target in zip(batch.column("text"), batch.column("target"), strict=True):
                own = np.bincount(ngrams(text.as_py(), buckets), minlength=buckets)
                counts[1] += own
                if target.as_py():
                    counts[0] += own
        seen = np.nonzero(counts[1])[0]
        yield pa.record_batch({"bucket": seen, "target": counts[0, seen], "raw": counts[1, seen]})

    partial = rows.mapInArrow(count, "bucket long, target long, raw long")
    return partial.groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("raw").alias("raw"))


def collected_counts(counts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Target and raw counts of each bucket as two rows (one row per bucket is collected)."""
    table = counts.toPandas()
    both = np.zeros((2, buckets), np.int64)
    both[:, table["bucket"]] = table[["target", "raw"]].to_numpy().T
    return both


def log_weight(text: Column, target: Column, counts: np.ndarray) -> Column:
    """Summed log ratio of target over raw probability of a text's n-grams; 0 for null and empty texts.

    ``counts`` include the text itself. Its own n-grams are taken out of the raw counts and,
    where ``target`` is true, of the target's, so every text is judged by the others alone.
    """
    totals, buckets = counts.sum(axis=1), counts.shape[1]

    def one(text: str | None, target: bool) -> float:
        found, own = np.unique(ngrams(text, buckets), return_counts=True)
        held = np.array([target, True])
        rest = counts[:, found] - held[:, None] * own + SMOOTHING
        whole = totals - held * own.sum() + SMOOTHING * buckets
        logs = np.log(rest / whole[:, None])
        return float((logs[0] - logs[1]) @ own)

    @F.pandas_udf("double")
    def weight(texts: pd.Series, targets: pd.Series) -> pd.Series:
        return pd.Series([one(t, bool(g)) for t, g in zip(texts, targets, strict=True)], dtype="float64")

    return weight(text, target)


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight that divides good from bad rows with the highest mean of both recalls."""
    order = np.argsort(weights, kind="stable")
    weights, good = weights[order], good[order].astype(bool)
    if good.all() or not good.any():
        return -np.inf
    below = np.concatenate([[0], np.cumsum(~good)]) / (~good).sum()
    above = 1 - np.concatenate([[0], np.cumsum(good)]) / good.sum()
    usable = np.concatenate([[True], weights[1:] > weights[:-1], [True]])
    place = int(np.argmax(np.where(usable, below + above, -1)))
    edges = np.concatenate([[weights[0] - 1], weights, [weights[-1] + 1]])
    return float((edges[place] + edges[place + 1]) / 2)


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a column, by counting ever finer bins around it."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    rest = values.select(F.col(column).alias("v"))
    while low < high:
        width = (high - low) / BINS
        if low + width == low or high - width == high:
            break
        # The top bin includes the upper end.
        number = F.least(F.floor((F.col("v") - low) / width), F.lit(BINS - 1))
        bins = rest.groupBy(number.alias("bin")).agg(
            F.count(F.lit(1)).alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).collect()
        for row in sorted(bins, reverse=True):
            if k <= row["n"]:
                break
            k -= row["n"]
        low, high = row["low"], row["high"]
        rest = rest.where(F.col("v").between(low, high))
    return low


def resample(documents: DataFrame, labels: DataFrame, k: int | None = None, id_column: str = "doc_id",
             text_column: str = "text", label_column: str = "quality", labelled_rows: int = LABELLED_ROWS,
             buckets: int = BUCKETS, seed: int = SEED, columns: list[str] | None = None) -> DataFrame:
    """The chosen rows of ``documents``, with ``log_weight`` and ``sampling_key``.

    ``columns`` names the columns of ``documents`` to return, by default all. A column of
    ``documents`` that is called like one of the two new ones is replaced.

    ``labels`` holds ids with 1 for good and 0 for bad; at most ``labelled_rows`` of each are
    used, taken by the hash of the id. Null labels and ids without a document are passed
    over, and an id with several labels counts as good if one of them is. Without any good label
    all weights are 0 and, unless ``k`` is given, every row is chosen. Rows that tie with the
    k-th largest key are chosen too; equal rows share their fate.
    """
    marked = labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull()).groupBy(id_column).agg(
        (F.max(label_column) > 0).alias("_good"))
    order = F.xxhash64(F.lit(seed), F.col(id_column))
    sample = written_copy(marked.where("_good").orderBy(order).limit(labelled_rows).unionByName(
        marked.where("not _good").orderBy(order).limit(labelled_rows)))
    # The sample is bounded by its parameter, so it can be sent to every task.
    known = F.broadcast(sample.select(F.col(id_column).alias("_id"), "_good"))
    uniform = (F.pmod(F.xxhash64(F.lit(seed + 1), F.col(id_column), F.col(text_column)), F.lit(1 << 52)) + 0.5) \
        / F.lit(float(1 << 52))
    weighed = documents.withColumn("log_weight", F.lit(0.0))
    if not sample.where("_good").isEmpty():
        good = F.broadcast(sample.where("_good").select(F.col(id_column).alias("_good_id")))
        marked = documents.join(good, documents[id_column] == good["_good_id"], "left")
        target = good["_good_id"].isNotNull()
        counts = collected_counts(ngram_counts(
            marked.select(documents[text_column].alias("text"), target.alias("target")), buckets=buckets), buckets)
        weighed = marked.withColumn("log_weight", log_weight(documents[text_column], target, counts)).drop(
            good["_good_id"])
    keyed = weighed.withColumn("sampling_key", F.col("log_weight") - F.log(-F.log(uniform)))
    kept = [c for c in columns or documents.columns if c not in ("log_weight", "sampling_key")]
    # Weighing reads whole texts, so it is done once and its result is stored.
    keyed = written_copy(keyed.select(*dict.fromkeys([*kept, id_column]), "log_weight", "sampling_key"))
    chosen = keyed.select(*kept, "log_weight", "sampling_key")
    if k is None:
        labelled = keyed.select(F.col(id_column).alias("_id"), "log_weight").join(known, "_id").toPandas()
        cut = best_cut(labelled["log_weight"].to_numpy(), labelled["_good"].to_numpy()) if len(labelled) else -np.inf
        k = keyed.where(F.col("log_weight") > float(cut)).count()
    if k <= 0:
        return chosen.limit(0)
    if k >= keyed.count():
        return chosen
    return chosen.where(F.col("sampling_key") >= kth_largest(keyed, "sampling_key", k))


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that importance resampling towards the labelled good ones keeps."""
    documents, labels = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "labels"))
    return resample(documents, labels, columns=["doc_id", "source"])

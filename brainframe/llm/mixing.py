"""Mixing sources to target weights by temperature.

Every source's share of all tokens is raised to one exponent and normalised. An exponent
of 1 keeps the shares, 0 makes all sources equal. The exponent is found by bisection: the
smallest that repeats no source more often than allowed, or the one that gives the mix a
wanted entropy.

The weights are then realised as budgets. A source's documents are dealt into blocks; a
pass goes through all blocks in an order of its own, and the last pass stops where the
source's budget is used up. The budget of the mix is as large as the source with the
smallest weight for its size needs to appear once in full, so no document is left out.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brainframe.session import written_copy
from brainframe.sources.tables import table_path

MAX_REPEATS = 2.0
BLOCKS = 256  # blocks per source, so budgets are met within about 1/256 of a source
STEPS = 50  # bisection steps
SEED = 11


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    trimmed = F.trim(F.coalesce(text, F.lit("")))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"\s+"))).cast("long")


def bisect(reached: Callable[[float], bool]) -> float:
    """The smallest exponent in 0..1 for which ``reached`` holds; it holds from there up to 1."""
    if reached(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if reached(middle) else (middle, high)
    return high


def mixing_weights(totals: DataFrame, max_repeats: float | None = MAX_REPEATS, entropy: float | None = None
                   ) -> tuple[DataFrame, float]:
    """``totals(source, tokens)`` with ``weight`` and ``repeats``, and the exponent.

    Give either ``max_repeats``, how often a source may be gone through while the largest
    is gone through once, or ``entropy`` of the mix in nats. An entropy that no exponent from
    0 to 1 reaches gives the nearer end. Sources without tokens get weight 0 and one repeat.
    """
    totals = written_copy(totals)
    real = totals.where("tokens > 0")
    whole, largest, smallest = real.agg(
        F.sum("tokens").cast("double"), F.max("tokens").cast("double"), F.min("tokens").cast("double")).first()
    if not whole:
        return totals.select("*", F.lit(0.0).alias("weight"), F.lit(1.0).alias("repeats")), 1.0

    def mix_entropy(exponent: float) -> float:
        power = F.pow(F.col("tokens") / whole, F.lit(exponent))
        # -sum(w log w) with w = p / z is log z - sum(p log p) / z.
        z, plogp = real.agg(F.sum(power), F.sum(power * F.log(power))).first()
        return math.log(z) - plogp / z

    if entropy is not None:
        # Entropy falls as the exponent grows.
        exponent = bisect(lambda a: mix_entropy(a) <= entropy)
    else:
        exponent = bisect(lambda a: (largest / smallest) ** (1 - a) <= max_repeats)
    power = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / whole, F.lit(exponent))).otherwise(0.0)
    norm = totals.agg(F.sum(power)).first()[0]
    repeats = F.when(F.col("tokens") > 0, F.pow(largest / F.col("tokens"), F.lit(1 - exponent))).otherwise(1.0)
    return totals.select("*", (power / norm).alias("weight"), repeats.alias("repeats")), exponent


def mix(documents: DataFrame, max_repeats: float | None = MAX_REPEATS, entropy: float | None = None,
        source_column: str = "source", text_column: str = "text", id_column: str = "doc_id",
        blocks: int = BLOCKS, seed: int = SEED, columns: list[str] | None = None) -> DataFrame:
    """Rows of ``documents`` as often as the mix asks for, with ``pass`` and ``mix_order``.

    ``pass`` counts the times a document has been used, from 0. Sorting by ``mix_order`` (0 to
    1) gives the training order, in which all sources advance evenly. ``columns`` names the
    columns of ``documents`` to return, by default all; one called like a new column is
    replaced. A null source is a source of its own. Every row appears at least once.
    """
    new = ("pass", "mix_order")
    kept = [c for c in columns or documents.columns if c not in new]
    counted = documents.select(
        *(F.col(c).alias(f"_{i}") for i, c in enumerate(kept)), F.col(source_column).alias("_source"),
        word_count(F.col(text_column)).alias("_tokens"),
        F.pmod(F.xxhash64(F.lit(seed), id_column, text_column), F.lit(blocks)).alias("_block"))
    sizes = written_copy(counted.groupBy("_source", "_block").agg(F.sum("_tokens").alias("size")))
    totals = sizes.groupBy("_source").agg(F.sum("size").alias("tokens"))
    weights, _ = mixing_weights(totals, max_repeats, entropy)
    weights = weights.select(F.col("_source").alias("_s"), F.col("tokens").alias("_total"), "repeats")
    passes = sizes.join(weights, F.col("_source").eqNullSafe(F.col("_s"))).select(
        "_source", "_block", "size", "_total", "repeats",
        F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("repeats") - 1, F.lit(0)).cast("int"))).alias("pass"))
    # At most ``blocks`` rows for each source and pass.
    order = Window.partitionBy("_source", "pass").orderBy(
        F.xxhash64(F.lit(seed), "pass", "_block"), "_block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("size").over(order), F.lit(0)) + F.col("pass") * F.col("_total")
    budget = F.col("repeats") * F.col("_total")
    plan = written_copy(
        passes.select("_source", "_block", "pass", before.alias("before"), budget.alias("budget"), "size", "_total")
        .where((F.col("pass") == 0) | (F.col("before") + F.col("size") / 2 <= F.col("budget")))
        .groupBy(F.col("_source").alias("_s"), F.col("_block").alias("_b")).agg(F.collect_list(F.struct(
            "pass", (F.col("before") / F.greatest("budget", F.lit(1.0))).alias("start"),
            (F.col("size") / F.greatest("budget", F.lit(1.0))).alias("width"))).alias("_uses")))
    same = F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_block") == F.col("_b"))
    used = counted.join(plan, same).withColumn("_use", F.explode("_uses"))
    # Documents of a block are shuffled anew in every pass.
    place = F.pmod(F.xxhash64(F.lit(seed), "_use.pass", *(f"_{i}" for i in range(len(kept)))), F.lit(1 << 32))
    return used.select(*(F.col(f"_{i}").alias(c) for i, c in enumerate(kept)), F.col("_use.pass").alias("pass"),
                       (F.col("_use.start") + F.col("_use.width") * place / F.lit(float(1 << 32))).alias("mix_order"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents a mix of all sources uses, how often and in which order."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return mix(documents, columns=["doc_id", "source"])

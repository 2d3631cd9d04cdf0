"""Chained random-forest imputation with donors drawn from shared leaves.

Each round visits the columns that have gaps, left to right. For a column ``c`` a
random forest is trained on the rows where ``c`` was observed, with the other
columns (their current values) as features. Every row is then routed through the
forest; a row with a gap pools, over all trees, the observed rows that share its
leaf, and takes the value of one donor drawn from that pool. Gaps start at the
column mean and are redrawn each round, so later columns see earlier fills.

The forest is Spark ML's. Its leaves are few whatever the table's size, so their
counts of donors are a small constant with which each row draws a tree, a leaf and
a place in it without a shuffle. Leaves hand out donors in groups of a few thousand
values, which rows meet in an equi-join; a leaf that holds most rows is many groups.

Rows are known by a hash of their values. Equal rows are therefore one row to the
forests, draw the same donors, and are filled alike in every run. A step stores the
fills of its own column only; the table itself is stored once.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brainframe.session import remove_staged, staged_copy, work_dir

ROW = "_row"
FILLS = f"{ROW} string, column int, fill double"
GROUP_DONORS = 4096  # donors of a leaf that are kept together


def row_key(columns: Sequence[str]) -> Column:
    """128 bits of hash over values and gaps; equal for equal rows only."""
    values = [*columns, *(F.col(c).isNull() for c in columns)]
    return F.concat(F.hex(F.xxhash64(F.lit(0), *values)), F.lit("-"), F.hex(F.xxhash64(F.lit(1), *values)))


def leaf_donors(routed: DataFrame, value: str, tag: int) -> DataFrame:
    """``(ROW, fill)`` for every row whose ``value`` is null.

    ``routed`` holds ROW, the column ``value`` and ``_leaves`` (leaf index per tree).
    ``tag`` makes the draw differ per column and round.
    """
    observed = routed.where(F.col(value).isNotNull()).select(
        F.xxhash64(ROW).alias("_hash"), value, F.posexplode("_leaves").alias("tree", "leaf"))
    # At most trees x 2^depth rows, set by parameters.
    counted = observed.groupBy("tree", "leaf").count().collect()
    sizes = [[0] * (max((r["leaf"] for r in counted if r["tree"] == t), default=0) + 1)
             for t in range(max((r["tree"] for r in counted), default=-1) + 1)]
    for r in counted:
        sizes[r["tree"]][r["leaf"]] = r["count"]
    table = F.from_json(F.lit(json.dumps(sizes)), "array<array<long>>")

    def size_of(tree: Column, leaf: Column) -> Column:
        return F.coalesce(F.get(F.get(table, tree), leaf), F.lit(0).cast("long"))

    own = F.transform("_leaves", lambda leaf, tree: F.struct(
        tree.alias("tree"), leaf.alias("leaf"), size_of(tree, leaf).alias("size")))
    draw = F.pmod(F.xxhash64(F.col(ROW), F.lit(tag)), F.aggregate("_own", F.lit(0).cast("long"), lambda n, x: n + x["size"]))
    # Walk over the pooled donors of all trees to the leaf that the draw falls in.
    start = F.struct(draw.alias("place"), F.lit(-1).alias("tree"), F.lit(-1).alias("leaf"), F.lit(0).cast("long").alias("size"))

    def step(at: Column, x: Column) -> Column:
        passed = F.struct((at["place"] - x["size"]).alias("place"), at["tree"].alias("tree"), at["leaf"].alias("leaf"),
                          at["size"].alias("size"))
        found = F.struct(at["place"].alias("place"), x["tree"].alias("tree"), x["leaf"].alias("leaf"), x["size"].alias("size"))
        return F.when(at["tree"] >= 0, at).when(at["place"] < x["size"], found).otherwise(passed)

    wanted = routed.where(F.col(value).isNull()).select(ROW, own.alias("_own")).select(
        ROW, F.aggregate("_own", start, step).alias("_at")).select(ROW, "_at.*")
    groups = F.ceil(F.col("size") / GROUP_DONORS)
    wanted = wanted.select(ROW, "tree", "leaf", (F.col("place") % groups).alias("group"))
    in_leaf = F.ceil(size_of(F.col("tree"), F.col("leaf")) / GROUP_DONORS)
    # Equal values are counted before they are gathered. Sorted, so that a repeated task hands out the same values.
    values = observed.groupBy("tree", "leaf", F.pmod("_hash", in_leaf).alias("group"), value).agg(
        F.count(F.lit(1)).cast("int").alias("_n"))
    donors = values.groupBy("tree", "leaf", "group").agg(F.flatten(F.transform(
        F.sort_array(F.collect_list(F.struct(value, "_n"))), lambda x: F.array_repeat(x[value], x["_n"]))).alias("_donors"))
    return wanted.join(donors, ["tree", "leaf", "group"]).select(
        ROW, F.get("_donors", F.pmod(F.xxhash64(F.lit(tag), F.col(ROW)), F.size("_donors")).cast("int")).alias("fill"))


def impute_chained(df: DataFrame, cols: Sequence[str], iterations: int = 3, trees: int = 10,
                   max_depth: int = 5, min_leaf: int = 5, seed: int = 1234) -> DataFrame:
    """``df`` with the gaps of ``cols`` filled by chained random-forest donor draws.

    Observed values are never changed, every fill is an observed value of the same
    column, and rows that are equal in every column are filled alike. Columns other than
    ``cols`` are carried along unchanged. A column without any value stays empty.
    """
    cols = list(cols)
    spark = df.sparkSession
    rows, _ = staged_copy(df.withColumn(ROW, row_key(df.columns)))
    distinct, distinct_path = staged_copy(rows.select(ROW, *cols).dropDuplicates([ROW]).sortWithinPartitions(ROW))
    stats = distinct.agg(*[F.avg(c).alias(f"mean_{c}") for c in cols],
                         *[F.count_if(F.col(c).isNull()).alias(f"gaps_{c}") for c in cols]).first()
    # A column with no observed value has nothing to draw from and is not used as a feature.
    usable = [c for c in cols if stats[f"mean_{c}"] is not None]
    gaps = [c for c in usable if stats[f"gaps_{c}"] > 0]
    latest: dict[str, str] = {}  # folder of each column's fills

    def filled(table: DataFrame, fallback: bool) -> DataFrame:
        """``table`` with ``_<column>``: its value, else its latest fill, else the mean."""
        if latest:
            stored = spark.read.schema(FILLS).parquet(*latest.values())
            table = table.join(stored.groupBy(ROW).agg(*(
                F.max(F.when(F.col("column") == cols.index(c), F.col("fill"))).alias(f"_fill_{c}") for c in latest)), ROW, "left")
        return table.withColumns({f"_{c}": F.coalesce(
            F.col(c), F.col(f"_fill_{c}") if c in latest else F.lit(None), F.lit(stats[f"mean_{c}"] if fallback else None))
            for c in usable})

    for step in range(iterations * len(gaps)):
        c = gaps[step % len(gaps)]
        others = [f"_{o}" for o in usable if o != c]
        if others:
            # Sorted, as a forest's samples depend on the order of rows. A lost part is made again.
            table = filled(distinct, True).sortWithinPartitions(ROW).select(ROW, c, *others)
            table = VectorAssembler(inputCols=others, outputCol="_features").transform(table).select(ROW, c, "_features").persist()
            model = RandomForestRegressor(
                featuresCol="_features", labelCol=c, featureSubsetStrategy="sqrt", numTrees=trees, maxDepth=max_depth,
                minInstancesPerNode=min_leaf, seed=seed + step + 1, leafCol="_leaves_v").fit(table.where(F.col(c).isNotNull()))
            leaves = F.transform(vector_to_array("_leaves_v"), lambda v: v.cast("int"))
            # Kept, as the forest would otherwise route a row again for each use of its leaves.
            routed = model.transform(table).select(ROW, c, leaves.alias("_leaves")).persist()
        else:
            # Nothing to split on: every row shares one leaf with all observed rows.
            table = distinct
            routed = table.select(ROW, c, F.array(F.lit(0)).alias("_leaves"))
        fills = leaf_donors(routed, c, seed * 1000 + step + 1)
        path = work_dir(spark, "stages", uuid.uuid4().hex)
        fills.select(ROW, F.lit(cols.index(c)).alias("column"), F.col("fill").cast("double")).write.parquet(path)
        routed.unpersist()
        table.unpersist()
        if c in latest:
            remove_staged(spark, latest[c])
        latest[c] = path
    types = dict(df.dtypes)
    result = filled(rows, False).select(*(
        F.col(f"_{c}").cast(types[c]).alias(c) if c in usable else F.col(c) for c in df.columns))
    result, _ = staged_copy(result)
    for path in (distinct_path, *latest.values()):
        remove_staged(spark, path)
    return result

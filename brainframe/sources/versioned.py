"""Control tables kept as numbered versions in one folder.

Each write adds ``version=<n+1>`` as a new partition, so earlier versions stay
readable and a reader picks a version by partition pruning.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "version"


def latest_version(spark: SparkSession, path: str) -> int | None:
    """Highest stored version, or None when nothing was written yet."""
    try:
        value = spark.read.parquet(path).agg(F.max(VERSION)).first()[0]
    except AnalysisException:
        return None
    return None if value is None else int(value)


def write_version(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Store ``df`` as the next version (optionally partitioned inside it) and return its number."""
    number = (latest_version(df.sparkSession, path) or 0) + 1
    writer = df.withColumn(VERSION, F.lit(number)).write.mode("append")
    writer.partitionBy(VERSION, *(partition_by or [])).parquet(path)
    return number


def read_version(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One stored version (the latest by default), without the version column."""
    number = version if version is not None else latest_version(spark, path)
    if number is None:
        raise FileNotFoundError(f"no version stored under {path}")
    return spark.read.parquet(path).filter(F.col(VERSION) == number).drop(VERSION)


def upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``source`` replace rows of ``target`` with the same key; other rows of
    both are kept. Values come whole from one side (a NULL in the source wins)."""
    values = [c for c in target.columns if c not in keys]
    src = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in values], F.lit(True).alias("_in_source"))
    j = target.join(src, keys, "full_outer")
    hit = F.coalesce(F.col("_in_source"), F.lit(False))
    return j.select(*keys, *[F.when(hit, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) for c in values])


def replace_groups(target: DataFrame, source: DataFrame, group_keys: list[str]) -> DataFrame:
    """All rows of ``source``, plus the rows of ``target`` whose group (``group_keys``)
    the source does not hold: a group is replaced whole."""
    groups = source.select(*group_keys).distinct()
    return target.join(groups, group_keys, "left_anti").unionByName(source.select(*target.columns))

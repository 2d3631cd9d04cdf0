"""Table input and output.

Study tables are read with the explicit schemas of ``brainframe.schemas``; NaN in a
double column is turned into SQL NULL on read, so that "missing" has one meaning in
every later step.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brainframe import schemas


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every double column."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def table_path(tables_dir: str, name: str) -> str:
    return posixpath.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one study table with its schema from ``<tables_dir>/<name>.parquet``, or, where
    there is none, from the header CSV ``<name>.csv`` beside it."""
    schema = schema or schemas.TABLES[name]
    csv = posixpath.join(tables_dir, f"{name}.csv")
    if not path_exists(spark, table_path(tables_dir, name)) and path_exists(spark, csv):
        return read_csv_table(spark, csv, schema)
    df = spark.read.schema(schema).parquet(table_path(tables_dir, name))
    return nan_to_null(df)


def source_key(tables_dir: str) -> str:
    """A short stable name for a folder of input tables, to keep their stored tables apart."""
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def file_states(table: DataFrame, *columns: Column) -> DataFrame:
    """``(file, size, time)`` of the files that a table's rows are in, and the given columns."""
    return table.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"),
                        F.col("_metadata.file_modification_time").alias("time"), *columns).distinct()


def input_key(spark: SparkSession, tables_dir: str, *names: str) -> str:
    """A short name for the given tables as they are now: their files' paths, sizes and times.

    Results stored under it are found again until a file is changed, added or removed. Files
    are listed, not read.
    """
    digest = hashlib.sha1()
    for name in names:
        path = table_path(tables_dir, name)
        path = path if path_exists(spark, path) else posixpath.join(tables_dir, f"{name}.csv")
        files = file_states(spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path))
        count, total = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(20,0)"))).first()
        digest.update(f"{path} {count} {total}\n".encode())
    return digest.hexdigest()[:12]


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Header CSV with empty and ``NA`` cells as missing.

    Columns are found by their names in the header, in any order; others are left out. A
    missing column is an error, a cell that is not of its column's type is missing.
    """
    df = spark.read.option("header", True).option("nullValue", "NA").csv(path)
    absent = [f.name for f in schema if f.name not in df.columns]
    if absent:
        raise ValueError(f"{path} lacks the columns {', '.join(absent)}")
    return nan_to_null(df.select(*(F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema)))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write a result table; CSV gets a header and writes nulls as ``NA``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).option("nullValue", "NA").csv(path)
    else:
        writer.format(fmt).save(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def cached_table(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Read a saved result, or compute, save and re-read it.

    The re-read cuts the lineage, so later stages restart from the saved table after
    an executor loss instead of recomputing ``build``.
    """
    if not path_exists(spark, posixpath.join(path, "_SUCCESS")):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)

"""Tables stored in parts, of which a new version replaces only those that changed.

A version is a small list that names for each part the folder with its rows and a state:
a mark of what the rows were made from. A job compares states, writes the parts that differ
to a new folder and then stores the next list. Files are never changed, so earlier versions
stay readable and a stopped job leaves the last version as it was. Two jobs that write the
same version at once do not overwrite each other; the later one fails.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brainframe.session import remove_staged, staged_copy
from brainframe.sources.tables import file_states, input_key, path_exists, table_path

PART = "_part"
BUCKETS = 64  # parts of a table that is split by subject
WAVE_BUCKETS = 32  # measured and stored at a time; each time reads the tables once
Parts = dict[str, tuple[str, str]]  # state and folder of each part


def stored_parts(spark: SparkSession, path: str) -> tuple[int, Parts]:
    """The number of the latest version, 0 if there is none, and its parts."""
    lists = posixpath.join(path, "versions")
    if not path_exists(spark, lists):
        return 0, {}
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(lists)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    names = sorted(f.getPath().getName() for f in found if path_exists(spark, f"{f.getPath().toString()}/_SUCCESS"))
    if not names:
        return 0, {}
    rows = spark.read.schema("part string, state string, folder string").json(posixpath.join(lists, names[-1])).collect()
    return int(names[-1]), {r["part"]: (r["state"], r["folder"]) for r in rows}


def store_parts(rows: DataFrame, part: Column, states: dict[str, str], path: str, keep: Parts) -> Parts:
    """Store ``rows`` as the parts in ``states``, and a version of them and the parts in ``keep``.

    A part in ``states`` without rows is stored as an empty one.
    """
    spark = rows.sparkSession
    number, _ = stored_parts(spark, path)
    folder = posixpath.join(path, "data", uuid.uuid4().hex)
    rows.withColumn(PART, part).write.partitionBy(PART).parquet(folder)
    parts = keep | {p: (state, folder) for p, state in states.items()}
    listed = [(p, state, where) for p, (state, where) in parts.items()]
    spark.createDataFrame(listed, "part string, state string, folder string").coalesce(1).write.mode("error").json(
        posixpath.join(path, "versions", f"{number + 1:08d}"))
    return parts


def read_parts(spark: SparkSession, parts: Parts, schema: T.StructType) -> DataFrame:
    """The rows of some stored parts."""
    whole = T.StructType([*schema.fields, T.StructField(PART, T.StringType())])
    table = spark.createDataFrame([], schema)
    for folder in sorted({where for _, where in parts.values()}):
        inside = [p for p, (_, where) in parts.items() if where == folder]
        table = table.unionByName(spark.read.schema(whole).parquet(folder).where(F.col(PART).isin(inside)).drop(PART))
    return table


def replace_parts(source: DataFrame, part: Column, path: str, merge: Callable[[DataFrame, DataFrame], DataFrame],
                  seed: DataFrame | None = None) -> DataFrame:
    """Merge ``source`` into the table stored under ``path``, part by part, and return the table.

    ``part`` names a row's part; there should be thousands at most. ``merge`` takes the stored
    and the new rows of some parts. Parts for which ``source`` has the same rows as last time
    are left alone. A table that is not stored yet begins with the rows of ``seed``.
    """
    spark = source.sparkSession
    number, parts = stored_parts(spark, path)
    if not number and seed is not None:
        names = [r[0] for r in seed.select(part).distinct().collect()]
        parts = store_parts(seed, part, dict.fromkeys(names, "seed"), path, {})
    fresh, fresh_at = staged_copy(source.withColumn(PART, part))
    content = F.sum(F.xxhash64(*source.columns, *(F.col(c).isNull() for c in source.columns)).cast("decimal(38,0)"))
    states = {r[PART]: f"{r['n']}:{r['content']}" for r in fresh.groupBy(PART).agg(
        F.count(F.lit(1)).alias("n"), content.alias("content")).collect()}
    changed = {p: s for p, s in states.items() if p not in parts or parts[p][0] != s}
    if changed:
        old = read_parts(spark, {p: parts[p] for p in changed if p in parts}, source.schema)
        new = fresh.where(F.col(PART).isin(list(changed))).drop(PART)
        parts = store_parts(merge(old, new).select(*source.columns), part, changed, path,
                            {p: v for p, v in parts.items() if p not in changed})
    remove_staged(spark, fresh_at)
    return read_parts(spark, parts, source.schema)


def bucket(id_column: str = "id") -> Column:
    """The part of a subject in a table that is split by subject."""
    return F.pmod(F.xxhash64(F.col(id_column).cast("string")), F.lit(BUCKETS)).cast("string")


def measured_by_subject(spark: SparkSession, tables_dir: str, names: list[str], path: str,
                        measure: Callable[[Column], DataFrame]) -> DataFrame:
    """What ``measure`` finds in the named tables, kept up to date under ``path``.

    ``measure`` takes a condition on ``id`` and returns rows with an ``id``. Subjects are
    measured in buckets, and again only when a file that holds rows of their bucket was
    added, changed or removed. Buckets are stored a few at a time, so that a stopped job
    leaves little to do again. While no file changes, no row of the tables is read.
    """
    schema = measure(F.lit(False)).schema
    key = input_key(spark, tables_dir, *names)
    _, parts = stored_parts(spark, path)
    # The part without a name tells which files all others were made from.
    if parts.get("", ("", ""))[0] != key:
        rows = None
        for name in names:
            held = file_states(spark.read.parquet(table_path(tables_dir, name)), bucket().alias("bucket"))
            rows = held if rows is None else rows.unionByName(held)
        states = {r["bucket"]: f"{r['n']}:{r['files']}" for r in rows.distinct().groupBy("bucket").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("file", "size", "time").cast("decimal(38,0)")).alias("files")).collect()}
        stale = sorted(b for b in states if parts.get(b, ("", ""))[0] != states[b])
        parts = {b: v for b, v in parts.items() if b in states}
        for start in range(0, len(stale), WAVE_BUCKETS):
            wave = stale[start:start + WAVE_BUCKETS]
            parts = store_parts(measure(bucket().isin(wave)), bucket(), {b: states[b] for b in wave}, path, parts)
        parts = store_parts(spark.createDataFrame([], schema), bucket(), {"": key}, path, parts)
    return read_parts(spark, {b: v for b, v in parts.items() if b}, schema)

"""Headerless region-statistics text files, read into a long table.

A region-statistics file has one line per label of a label image (label 1 on line
1, and so on) and whitespace-separated numbers on each line, for example the mean,
voxel count and volume of an image within that label. Files are read whole, one row
per file, and taken apart with ``posexplode`` over lines and fields, so the work is
spread over files and needs no per-file Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brainframe.sources.tables import read_table

STATS_COLUMNS = ["region", "field", "value"]


def parse_region_stats(texts: DataFrame, text: str = "text") -> DataFrame:
    """One row per (file, line, field): the other columns of ``texts`` plus ``region``
    (1-based line number), ``field`` (1-based position on the line) and ``value``
    (NULL when the field is not a number). Blank lines keep their number but give no
    rows; a missing final newline changes nothing."""
    keys = [c for c in texts.columns if c != text]
    lines = texts.select(*keys, F.posexplode(F.split(F.col(text), r"\r?\n")).alias("line_pos", "line"))
    fields = lines.select(*keys, (F.col("line_pos") + 1).alias("region"),
                          F.posexplode(F.regexp_extract_all("line", F.lit(r"(\S+)"))).alias("field_pos", "token"))
    return fields.select(*keys, F.col("region").cast("int"), (F.col("field_pos") + 1).cast("int").alias("field"),
                         F.col("token").try_cast("double").alias("value"))


def read_region_stats(spark: SparkSession, path: str) -> DataFrame:
    """Region statistics of every text file under ``path`` (a folder or glob).

    Partition folders in the path (``id=<id>/...``) become columns; ``path`` names the
    file each row came from.
    """
    texts = spark.read.text(path, wholetext=True).select("*", F.col("_metadata.file_path").alias("path"))
    return parse_region_stats(texts.withColumnRenamed("value", "text"))


def region_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region statistics of every subject and parcellation in the ``region_reports`` table."""
    return parse_region_stats(read_table(spark, tables_dir, "region_reports"))

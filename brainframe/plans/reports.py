"""Region-statistics reports of an outside tool, set against the volumes measured from voxels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brainframe.plans.measurement import atlas_volumes_of
from brainframe.session import run_dir
from brainframe.sources import read_table

KEY = ["id", "atlas", "label"]


def report_lines(reports: DataFrame) -> DataFrame:
    """(id, atlas, label, valid, voxels, gm_mean, gm_voxels, gm_mm3), one row per non-blank line.

    A line holds the mean grey-matter fraction of its label, the voxel count and the volume
    in mm3; ``nan`` is null. A line that is not three numbers is not valid and has no values.
    """
    lines = F.filter(F.split("text", r"\r?\n"), lambda line: line.rlike(r"\S"))
    rows = reports.select("id", "atlas", F.posexplode(lines).alias("position", "line"))
    tokens = F.regexp_extract_all("line", F.lit(r"(\S+)"))
    numbers = F.transform(tokens, lambda t: t.try_cast("double"))
    valid = (F.size(tokens) == 3) & F.forall(numbers, lambda n: n.isNotNull())

    def number(i: int):
        value = F.get(F.col("numbers"), i)
        return F.when(F.col("valid") & ~F.isnan(value), value)

    parsed = rows.select("id", "atlas", (F.col("position") + 1).cast("int").alias("label"), numbers.alias("numbers"),
                         valid.alias("valid"))
    return parsed.select(*KEY, "valid", number(1).cast("long").alias("voxels"), number(0).alias("gm_mean"),
                         (number(0) * number(1)).alias("gm_voxels"), (number(0) * number(2)).alias("gm_mm3"))


def compare_reports(reports: DataFrame, measured: DataFrame) -> DataFrame:
    """Reported beside measured volumes, for every label that the report or the atlas holds.

    A blank report still has all labels of its atlas."""
    lines = report_lines(reports)
    reported = measured.join(reports.select("id", "atlas").distinct(), ["id", "atlas"], "left_semi").select(
        *KEY, F.col("gm_mm3").alias("measured_mm3"))
    return lines.drop("valid").join(reported, KEY, "full_outer").withColumn(
        "difference_mm3", F.col("gm_mm3") - F.col("measured_mm3"))


def region_stats_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grey-matter volume per atlas label from the reports and from voxels; subjects and
    atlases whose report has a broken line are also written to a quarantine table."""
    voxels, grid, atlas, reports = (read_table(spark, tables_dir, n) for n in ("voxels", "grid", "atlas", "region_reports"))
    lines = report_lines(reports)
    broken = lines.where("not valid").select("id", "atlas").distinct()
    broken.write.parquet(run_dir(spark, "quarantine", "region_reports"))
    return compare_reports(reports, atlas_volumes_of(voxels, grid, atlas))


# The same result as one SQL statement; ``{ATLAS_VOLUMES_SQL}`` stands for that job's statement.
REGION_STATS_VOLUMES_SQL = r"""
WITH lines AS (
  SELECT id, atlas, unnest(list_filter(string_split_regex(text, '\r?\n'), lambda l: regexp_matches(l, '\S'))) AS line,
    generate_subscripts(list_filter(string_split_regex(text, '\r?\n'), lambda l: regexp_matches(l, '\S')), 1)::INT AS label
  FROM region_reports
), numbers AS (
  SELECT id, atlas, label, list_transform(regexp_extract_all(line, '\S+'), lambda t: try_cast(t AS DOUBLE)) AS n FROM lines
), valid AS (
  SELECT id, atlas, label, CASE WHEN len(n) = 3 AND len(list_filter(n, lambda v: v IS NULL)) = 0
    THEN list_transform(n, lambda v: CASE WHEN isnan(v) THEN NULL ELSE v END) END AS n FROM numbers
), reported AS (
  SELECT id, atlas, label, n[2]::BIGINT AS voxels, n[1] AS gm_mean, n[1] * n[2] AS gm_voxels, n[1] * n[3] AS gm_mm3
  FROM valid
), measured AS (
  SELECT id, atlas, label, gm_mm3 AS measured_mm3 FROM ({ATLAS_VOLUMES_SQL})
  WHERE (id, atlas) IN (SELECT (id, atlas) FROM region_reports)
)
SELECT *, gm_mm3 - measured_mm3 AS difference_mm3 FROM reported FULL JOIN measured USING (id, atlas, label)
"""

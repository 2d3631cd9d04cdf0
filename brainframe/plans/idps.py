"""Imaging-derived phenotypes: gather the measurement jobs into the study's tables.

``collect_measures`` keeps every subject's measures in one long table, partitioned
by measure family and subset; ``whole_brain_idps`` and ``regional_idps`` build the
volume and regional tables that the cohort and regional models read, so the whole
chain from voxels to models runs on tables Spark derives from the raw inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brainframe.plans import acquisition, measurement
from brainframe.plans.cohort import assemble_cohort, write_result
from brainframe.plans.regional import regional_models_of
from brainframe.session import output_dir
from brainframe.sources import read_table
from brainframe.sources.parts import bucket, replace_parts
from brainframe.sources.tables import source_key
from brainframe.sources.versioned import replace_groups, upsert

MEASURE_COLUMNS = ["family", "subset", "id", "name", "value"]
# Atlas whose labels form the regional grey-matter measure.
REGIONAL_ATLAS = "cortical96"
# Tract measures carried into the regional table, with their measure names.
REGIONAL_TRACT_MEASURES = {"FA": "fa", "MD": "md"}
VOLUME_COLUMNS = ["id", "vscale", "gmv", "wmv", "csfv", "icv", "wmh"]
REGIONAL_COLUMNS = ["id", "measure", "region", "value"]


def _long(df: DataFrame, family: str, subset, name, value) -> DataFrame:
    sub = F.lit(subset) if isinstance(subset, str) else subset
    nm = F.lit(name) if isinstance(name, str) else name
    return df.select(F.lit(family).alias("family"), sub.cast("string").alias("subset"),
                     F.col("id").cast("string").alias("id"), nm.cast("string").alias("name"),
                     value.cast("double").alias("value"))


def measures_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long (family, subset, id, name, value) table of every measurement job."""
    voxels = read_table(spark, tables_dir, "voxels")
    grid = read_table(spark, tables_dir, "grid")
    atlas = read_table(spark, tables_dir, "atlas")
    tissue = measurement.tissue_volumes_of(voxels, grid)
    cols = measurement.TISSUE_COLUMNS[1:]
    tissue_long = tissue.unpivot(["id"], cols, "name", "value")
    parts = [
        _long(tissue_long, "tissue", "volumes", F.col("name"), F.col("value")),
        _long(measurement.subcortical_label_counts_of(voxels, grid), "subcortical", "structures",
              F.col("label"), F.col("voxels")),
        _long(measurement.atlas_volumes_of(voxels, grid, atlas), "atlas", F.col("atlas"), F.col("label"),
              F.col("gm_mm3")),
        _long(measurement.lesion_volume_of(voxels, grid), "lesion", "lesions", "mm3", F.col("mm3")),
        _long(measurement.tract_means_of(voxels, atlas), "tract", F.col("measure"), F.col("tract"), F.col("mean")),
        _long(acquisition.volume_scale(spark, tables_dir), "scale", "vscale", "vscale", F.col("vscale")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def collect_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subject's measures in one long table, stored by family and subset; a rerun
    replaces the subjects it measures, in those subsets where a measure changed."""
    return replace_parts(
        measures_of(spark, tables_dir).select(*MEASURE_COLUMNS), F.concat_ws("-", "family", "subset"),
        output_dir(spark, "measures", source_key(tables_dir)),
        lambda stored, fresh: replace_groups(stored, fresh, ["family", "subset", "id"]))


def whole_brain_idps_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    voxels = read_table(spark, tables_dir, "voxels")
    grid = read_table(spark, tables_dir, "grid")
    tissue = measurement.tissue_volumes_of(voxels, grid)
    lesion = measurement.lesion_volume_of(voxels, grid).select("id", F.col("mm3").alias("wmh"))
    scale = (acquisition.volume_scale(spark, tables_dir).groupBy("id").agg(F.max("vscale").alias("vscale")))
    out = (tissue.join(scale, tissue.id.cast("string") == scale.id, "left").drop(scale.id)
           .join(lesion, "id", "left"))
    return out.select(F.col("id").cast("long"), "vscale", "gmv", "wmv", "csfv", "icv", "wmh")


def regional_idps_of(spark: SparkSession, tables_dir: str, atlas_name: str = REGIONAL_ATLAS) -> DataFrame:
    voxels = read_table(spark, tables_dir, "voxels")
    grid = read_table(spark, tables_dir, "grid")
    atlas = read_table(spark, tables_dir, "atlas")
    gm = measurement.atlas_volumes_of(voxels, grid, atlas, [atlas_name]).select(
        "id", F.lit("gmv").alias("measure"), F.col("label").alias("region"), F.col("gm_mm3").alias("value"))
    names = F.create_map(*[F.lit(v) for kv in REGIONAL_TRACT_MEASURES.items() for v in kv])
    tracts = (measurement.tract_means_of(voxels, atlas)
              .filter(F.col("measure").isin(list(REGIONAL_TRACT_MEASURES)))
              .select("id", names[F.col("measure")].alias("measure"), F.col("tract").alias("region"),
                      F.col("mean").alias("value")))
    return gm.unionByName(tracts).select(F.col("id").cast("long"), "measure", F.col("region").cast("int"), "value")


def whole_brain_idps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-brain volume table (the volumes table's schema) from voxels and reports; written."""
    return write_result(whole_brain_idps_of(spark, tables_dir), "idps/volumes")


def regional_idps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long regional table (the regional table's schema) from atlas volumes and tract means; written."""
    return write_result(regional_idps_of(spark, tables_dir), "idps/regional")


def imaging_to_regional_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From voxels to regional marker models: measure, build the volume, regional and
    cohort tables (each written), then fit and adjust the models; written."""
    volumes = whole_brain_idps(spark, tables_dir)
    regional = regional_idps(spark, tables_dir)
    cohort = write_result(assemble_cohort(read_table(spark, tables_dir, "demographics"), volumes,
                                          read_table(spark, tables_dir, "cognition")), "idps/cohort")
    return write_result(regional_models_of(cohort, regional), "idps/regional_marker_models")


def upsert_regional_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge freshly measured regional values into the stored regional table by
    (id, measure, region); rerunning with the same measures changes nothing."""
    target = read_table(spark, tables_dir, "regional").dropDuplicates()
    return replace_parts(
        regional_idps_of(spark, tables_dir).select(*REGIONAL_COLUMNS), bucket(),
        output_dir(spark, "store", "regional", source_key(tables_dir)),
        lambda stored, fresh: upsert(stored, fresh, ["id", "measure", "region"]), target.select(*REGIONAL_COLUMNS))


def upsert_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge freshly measured whole-brain volumes into the stored volume table by subject."""
    target = read_table(spark, tables_dir, "volumes").dropDuplicates()
    return replace_parts(
        whole_brain_idps_of(spark, tables_dir).select(*VOLUME_COLUMNS), bucket(),
        output_dir(spark, "store", "volumes", source_key(tables_dir)),
        lambda stored, fresh: upsert(stored, fresh, ["id"]), target.select(*VOLUME_COLUMNS))


# --- the same results as SQL statements -----------------------------------------------

WHOLE_BRAIN_IDPS_SQL = f"""
WITH t AS ({measurement.TISSUE_VOLUMES_SQL}),
l AS ({measurement.LESION_VOLUME_SQL}),
s AS (SELECT id, max(vscale) AS vscale FROM ({acquisition.VOLUME_SCALE_SQL}) GROUP BY id)
SELECT t.id, s.vscale, t.gmv, t.wmv, t.csfv, t.icv, l.mm3 AS wmh
FROM t LEFT JOIN s ON s.id = t.id::VARCHAR LEFT JOIN l ON l.id = t.id
"""

REGIONAL_IDPS_SQL = f"""
SELECT id, 'gmv' AS measure, label AS region, gm_mm3 AS value FROM ({measurement.ATLAS_VOLUMES_SQL})
WHERE atlas = 'cortical96'
UNION ALL
SELECT id, lower(measure) AS measure, tract AS region, mean AS value FROM ({measurement.TRACT_MEANS_SQL})
WHERE measure IN ('FA', 'MD')
"""

COLLECT_MEASURES_SQL = f"""
SELECT 'tissue' AS family, 'volumes' AS subset, id::VARCHAR AS id, name, value
FROM ({measurement.TISSUE_VOLUMES_SQL}) AS t
UNPIVOT INCLUDE NULLS (value FOR name IN (gmv, wmv, csfvvent, bv, gmvperi, gmvsub, csfv, icv))
UNION ALL
SELECT 'subcortical', 'structures', id::VARCHAR, label::VARCHAR, voxels::DOUBLE
FROM ({measurement.SUBCORTICAL_LABEL_COUNTS_SQL})
UNION ALL
SELECT 'atlas', atlas, id::VARCHAR, label::VARCHAR, gm_mm3 FROM ({measurement.ATLAS_VOLUMES_SQL})
UNION ALL
SELECT 'lesion', 'lesions', id::VARCHAR, 'mm3', mm3 FROM ({measurement.LESION_VOLUME_SQL})
UNION ALL
SELECT 'tract', measure, id::VARCHAR, tract::VARCHAR, mean FROM ({measurement.TRACT_MEANS_SQL})
UNION ALL
SELECT 'scale', 'vscale', id, 'vscale', vscale FROM ({acquisition.VOLUME_SCALE_SQL})
"""

UPSERT_REGIONAL_MEASURES_SQL = f"""
WITH t AS (SELECT DISTINCT id, measure, region, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
           FROM regional),
s AS ({REGIONAL_IDPS_SQL})
SELECT coalesce(s.id, t.id) AS id, coalesce(s.measure, t.measure) AS measure,
  coalesce(s.region, t.region) AS region, CASE WHEN s.id IS NOT NULL THEN s.value ELSE t.value END AS value
FROM t FULL OUTER JOIN s ON t.id = s.id AND t.measure = s.measure AND t.region = s.region
"""

UPSERT_VOLUMES_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM volumes),
s AS ({WHOLE_BRAIN_IDPS_SQL})
SELECT coalesce(s.id, t.id) AS id,
  CASE WHEN s.id IS NOT NULL THEN s.vscale ELSE t.vscale END AS vscale,
  CASE WHEN s.id IS NOT NULL THEN s.gmv ELSE t.gmv END AS gmv,
  CASE WHEN s.id IS NOT NULL THEN s.wmv ELSE t.wmv END AS wmv,
  CASE WHEN s.id IS NOT NULL THEN s.csfv ELSE t.csfv END AS csfv,
  CASE WHEN s.id IS NOT NULL THEN s.icv ELSE t.icv END AS icv,
  CASE WHEN s.id IS NOT NULL THEN s.wmh ELSE t.wmh END AS wmh
FROM t FULL OUTER JOIN s ON t.id = s.id
"""

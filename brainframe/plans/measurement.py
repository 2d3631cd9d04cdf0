"""Imaging-derived measures from voxel tables: tissue, structure, atlas, lesion and
tract volumes and means, plus the voxelwise image operations they rest on.

Every job is a plan of filters, equi-joins on the voxel key and grouped sums; the
only per-subject step is a join to one geometry row for the voxel size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brainframe.operators import voxels as V
from brainframe.session import output_dir
from brainframe.sources import read_table
from brainframe.sources.parts import measured_by_subject
from brainframe.sources.tables import source_key

# Tissue-fraction images and the masks that split grey matter and CSF.
TISSUE_IMAGES = {"gmv": "pve_gm", "wmv": "pve_wm", "csfv": "pve_csf"}
PERIPHERY_MASK, PERIPHERY_MIN = "mask_periphery", 0.5
VENTRICLE_MASK = "mask_ventricle"
TISSUE_COLUMNS = ["id", "gmv", "wmv", "csfvvent", "bv", "gmvperi", "gmvsub", "csfv", "icv"]
# Subcortical structure labels in reporting order (left/right thalamus, caudate,
# putamen, pallidum, hippocampus, amygdala, accumbens, then brain stem).
SUBCORTICAL_LABELS = [10, 49, 11, 50, 12, 51, 13, 52, 17, 53, 18, 54, 26, 58, 16]
# Template-space parcellations measured over the grey-matter map.
ATLASES = ["lobar8", "gyral56", "cortical96", "deep21", "cerebellar28"]
GM_TEMPLATE_IMAGE = "gm_std"
# Lesion probability threshold and the mask it is multiplied with.
LESION_IMAGE, LESION_MASK, LESION_MIN = "lesion_prob", "wm_inclusion_mask", 0.8
# Skeleton: the mean FA skeleton (value x 10,000) thresholded at 2000; 48 tracts.
SKELETON_ATLAS, SKELETON_MIN, TRACT_ATLAS, TRACT_COUNT = "fa_skeleton", 2000, "tracts48", 48
SKELETON_MEASURES = {"FA": "fa_skel", "L1": "l1_skel", "L2": "l2_skel", "L3": "l3_skel",
                     "MO": "mo_skel", "MD": "md_skel"}
# Tissue masks threshold.
TISSUE_MASK_MIN = 0.5
# 4-D series.
SERIES_IMAGES = ["dwi", "bold"]


def _tables(spark: SparkSession, tables_dir: str, *names: str):
    return [read_table(spark, tables_dir, n) for n in names]


# --- tissue volumes -------------------------------------------------------------------


def tissue_subjects(grid: DataFrame) -> DataFrame:
    """(id, vs_pve_gm, vs_pve_wm, vs_pve_csf): voxel volumes of subjects with all three
    tissue grids."""
    images = list(TISSUE_IMAGES.values())
    subjects = (grid.filter(F.col("image").isin(images)).groupBy("id")
                .agg(*[F.max(F.when(F.col("image") == im, F.col("dx") * F.col("dy") * F.col("dz"))).alias(f"vs_{im}")
                       for im in images]))
    return subjects.dropna()


TISSUE_SUMS = ["s_pve_gm", "s_pve_wm", "s_pve_csf", "s_peri", "s_vent"]


def tissue_sums(voxels: DataFrame) -> DataFrame:
    """(id, s_pve_gm, s_pve_wm, s_pve_csf, s_peri, s_vent): voxel sums of each tissue
    fraction, of grey matter inside the periphery mask and of CSF inside the ventricles."""
    images = [*TISSUE_IMAGES.values(), PERIPHERY_MASK, VENTRICLE_MASK]
    # One scan: the images of a voxel meet under its key, then voxels are summed by subject.
    met = voxels.filter(F.col("image").isin(images)).groupBy(*V.VOXEL_KEY).agg(
        *[F.sum(F.when(F.col("image") == im, F.col("value"))).alias(im) for im in images])
    return met.groupBy("id").agg(
        *[F.sum(im).alias(f"s_{im}") for im in TISSUE_IMAGES.values()],
        F.sum(F.when(F.col(PERIPHERY_MASK) >= PERIPHERY_MIN, F.col("pve_gm"))).alias("s_peri"),
        F.sum(F.when(F.col(VENTRICLE_MASK) > 0, F.col("pve_csf"))).alias("s_vent"))


def tissue_volumes_from(subjects: DataFrame, sums: DataFrame) -> DataFrame:
    """Tissue volumes (mm3) from ``tissue_subjects`` rows and ``tissue_sums`` rows."""
    j = subjects.join(sums, "id", "left")

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0.0))

    gmv = z("s_pve_gm") * F.col("vs_pve_gm")
    wmv = z("s_pve_wm") * F.col("vs_pve_wm")
    csfv = z("s_pve_csf") * F.col("vs_pve_csf")
    gmvperi = z("s_peri") * F.col("vs_pve_gm")
    csfvvent = z("s_vent") * F.col("vs_pve_csf")
    return j.select(
        "id", gmv.alias("gmv"), wmv.alias("wmv"), csfvvent.alias("csfvvent"), (gmv + wmv).alias("bv"),
        gmvperi.alias("gmvperi"), (gmv - gmvperi).alias("gmvsub"), csfv.alias("csfv"),
        (gmv + wmv + csfv).alias("icv"))


def tissue_volumes_of(voxels: DataFrame, grid: DataFrame) -> DataFrame:
    """Grey, white, CSF, peripheral grey, ventricular CSF, subcortical grey, brain and
    intracranial volumes (mm3) per subject with all three tissue grids."""
    return tissue_volumes_from(tissue_subjects(grid), tissue_sums(voxels))


def tissue_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tissue volumes per subject. They are stored, and a later run measures only subjects
    near which voxel or grid files changed, or which a stopped run had left."""
    voxels, grid = _tables(spark, tables_dir, "voxels", "grid")
    path = output_dir(spark, "tissue_volumes", source_key(tables_dir))

    def measure(subjects: Column) -> DataFrame:
        return tissue_volumes_of(voxels.where(subjects), grid.where(subjects)).select(*TISSUE_COLUMNS)

    return measured_by_subject(spark, tables_dir, ["voxels", "grid"], path, measure)


# --- labels, atlases, lesions, tracts -------------------------------------------------


def subcortical_label_counts_of(voxels: DataFrame, grid: DataFrame, labels=SUBCORTICAL_LABELS) -> DataFrame:
    spark = voxels.sparkSession
    wanted = spark.createDataFrame([(i + 1, lab) for i, lab in enumerate(labels)], "position int, label int")
    ids = grid.filter(F.col("image") == "subcortical_seg").select("id").distinct()
    seg = voxels.filter(F.col("image") == "subcortical_seg").filter(F.col("value").isin([float(v) for v in labels]))
    counts = seg.groupBy("id", F.col("value").cast("int").alias("label")).agg(F.count(F.lit(1)).alias("voxels"))
    # Fifteen labels: a fixed list.
    full = ids.crossJoin(F.broadcast(wanted))
    out = full.join(counts, ["id", "label"], "left")
    return out.select("id", "position", "label", F.coalesce("voxels", F.lit(0)).cast("long").alias("voxels"))


def atlas_label_sizes(atlas: DataFrame, atlases=ATLASES) -> DataFrame:
    """(atlas, label, voxels) for labels 1..largest stored label of each atlas."""
    a = atlas.filter(F.col("atlas").isin(list(atlases)))
    counts = a.groupBy("atlas", "label").agg(F.count(F.lit(1)).alias("voxels"))
    labels = a.groupBy("atlas").agg(F.max("label").alias("top")).select(
        "atlas", F.explode(F.sequence(F.lit(1), F.col("top"))).alias("label"))
    return labels.join(counts, ["atlas", "label"], "left").select(
        "atlas", "label", F.coalesce("voxels", F.lit(0)).alias("voxels"))


def atlas_volumes_of(voxels: DataFrame, grid: DataFrame, atlas: DataFrame, atlases=ATLASES) -> DataFrame:
    sizes = atlas_label_sizes(atlas, atlases)
    subjects = V.voxel_size(grid, GM_TEMPLATE_IMAGE)
    gm = V.image(voxels, GM_TEMPLATE_IMAGE)
    labelled = atlas.filter(F.col("atlas").isin(list(atlases))).select("atlas", "x", "y", "z", "label")
    sums = gm.join(labelled, ["x", "y", "z"]).groupBy("id", "atlas", "label").agg(F.sum("value").alias("gm_sum"))
    # Labels of the fixed template: a few hundred rows.
    full = subjects.crossJoin(F.broadcast(sizes))
    out = full.join(sums, ["id", "atlas", "label"], "left")
    gm_voxels = F.when(F.col("voxels") > 0, F.coalesce(F.col("gm_sum"), F.lit(0.0)))
    return out.select(
        "id", "atlas", "label", F.col("voxels").cast("long"),
        F.try_divide(gm_voxels, F.col("voxels").cast("double")).alias("gm_mean"),
        gm_voxels.alias("gm_voxels"),
        (gm_voxels * F.col("voxel_mm3")).alias("gm_mm3"))


def lesion_mask_of(voxels: DataFrame) -> DataFrame:
    prod = V.voxelwise(V.image(voxels, LESION_IMAGE, "a"), V.image(voxels, LESION_MASK, "b"), "multiply")
    return prod.filter(F.col("value") >= LESION_MIN).select(*V.VOXEL_KEY)


def lesion_volume_of(voxels: DataFrame, grid: DataFrame) -> DataFrame:
    return lesion_volume_from(grid, lesion_mask_of(voxels).groupBy("id").agg(F.count(F.lit(1)).alias("voxels")))


def lesion_volume_from(grid: DataFrame, counts: DataFrame) -> DataFrame:
    """Lesion volumes from ``counts(id, voxels)``; subjects without a count have 0."""
    subjects = V.voxel_size(grid, LESION_IMAGE)
    out = subjects.join(counts, "id", "left").withColumn("voxels", F.coalesce("voxels", F.lit(0)).cast("long"))
    return out.select("id", "voxels", (F.col("voxels") * F.col("voxel_mm3")).alias("mm3"))


def skeleton_tracts(atlas: DataFrame) -> DataFrame:
    """(x, y, z, tract) of tract voxels on the thresholded skeleton (template space)."""
    mask = atlas.filter((F.col("atlas") == SKELETON_ATLAS) & (F.col("label") >= SKELETON_MIN)).select("x", "y", "z")
    tracts = atlas.filter(F.col("atlas") == TRACT_ATLAS).select("x", "y", "z", F.col("label").alias("tract"))
    return tracts.join(mask, ["x", "y", "z"], "left_semi")


def tract_means_of(voxels: DataFrame, atlas: DataFrame) -> DataFrame:
    spark = voxels.sparkSession
    measure_of = F.create_map(*[F.lit(v) for kv in SKELETON_MEASURES.items() for v in kv[::-1]])
    maps = voxels.filter(F.col("image").isin(list(SKELETON_MEASURES.values())))
    maps = maps.select("id", measure_of[F.col("image")].alias("measure"), "x", "y", "z", "value")
    stats = (maps.join(skeleton_tracts(atlas), ["x", "y", "z"])
             .groupBy("id", "measure", "tract").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean")))
    ids = maps.select("id").distinct()
    grid_rows = [(m, t) for m in SKELETON_MEASURES for t in range(1, TRACT_COUNT + 1)]
    # 6 measures x 48 tracts: a fixed table.
    full = ids.crossJoin(F.broadcast(spark.createDataFrame(grid_rows, "measure string, tract int")))
    out = full.join(stats, ["id", "measure", "tract"], "left")
    return out.select("id", "measure", "tract", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean")


def skeletonised_maps_of(voxels: DataFrame, atlas: DataFrame) -> DataFrame:
    mask = atlas.filter((F.col("atlas") == SKELETON_ATLAS) & (F.col("label") >= SKELETON_MIN)).select("x", "y", "z")
    maps = voxels.filter(F.col("image").isin(list(SKELETON_MEASURES.values())))
    return maps.join(mask, ["x", "y", "z"], "left_semi").select("id", "image", "x", "y", "z", "value")


def bias_corrected_t1_of(voxels: DataFrame) -> DataFrame:
    out = V.voxelwise(V.image(voxels, "t1", "a", t=0), V.image(voxels, "bias_field", "b", t=0), "divide")
    return out.filter(F.col("value") != 0)


def tissue_masks_of(voxels: DataFrame) -> DataFrame:
    pve = voxels.filter(F.col("image").isin(["pve_csf", "pve_gm", "pve_wm"]))
    return pve.filter(F.col("value") >= TISSUE_MASK_MIN).select("id", "image", "x", "y", "z")


def first_volume_of(voxels: DataFrame) -> DataFrame:
    series = voxels.filter(F.col("image").isin(SERIES_IMAGES) & (F.col("t") == 0))
    return series.select("id", "image", "x", "y", "z", "value")


def image_volumes_of(voxels: DataFrame, grid: DataFrame) -> DataFrame:
    images = grid.filter(~F.col("image").isin(SERIES_IMAGES))
    stats = (voxels.filter(~F.col("image").isin(SERIES_IMAGES)).groupBy("id", "image")
             .agg(F.count(F.lit(1)).alias("nonzero"), F.sum("value").alias("total")))
    j = images.join(stats, ["id", "image"], "left")
    total = F.coalesce(F.col("total"), F.lit(0.0))
    cells = F.col("nx").cast("double") * F.col("ny") * F.col("nz")
    return j.select("id", "image", F.coalesce("nonzero", F.lit(0)).cast("long").alias("nonzero"),
                    total.alias("total"), F.try_divide(total, cells).alias("mean"),
                    (total * F.col("dx") * F.col("dy") * F.col("dz")).alias("volume_mm3"))


# --- jobs over the study tables -------------------------------------------------------


def subcortical_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voxel counts of the 15 subcortical structures per subject."""
    return subcortical_label_counts_of(*_tables(spark, tables_dir, "voxels", "grid"))


def atlas_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grey-matter volume per subject and label of five template parcellations."""
    return atlas_volumes_of(*_tables(spark, tables_dir, "voxels", "grid", "atlas"))


def lesion_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lesion voxel count and mm3 per subject."""
    return lesion_volume_of(*_tables(spark, tables_dir, "voxels", "grid"))


def lesion_mask(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary lesion mask voxels per subject."""
    return lesion_mask_of(*_tables(spark, tables_dir, "voxels"))


def tract_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean skeleton value per subject, diffusion measure and tract."""
    return tract_means_of(*_tables(spark, tables_dir, "voxels", "atlas"))


def skeletonised_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diffusion maps restricted to the thresholded group skeleton."""
    return skeletonised_maps_of(*_tables(spark, tables_dir, "voxels", "atlas"))


def bias_corrected_t1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structural images divided by their bias field."""
    return bias_corrected_t1_of(*_tables(spark, tables_dir, "voxels"))


def tissue_masks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary tissue masks at the 0.5 threshold."""
    return tissue_masks_of(*_tables(spark, tables_dir, "voxels"))


def first_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first volume of every diffusion and functional series."""
    return first_volume_of(*_tables(spark, tables_dir, "voxels"))


def image_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-zero count, value sum, whole-grid mean and volume per subject and 3-D image."""
    return image_volumes_of(*_tables(spark, tables_dir, "voxels", "grid"))


# --- the same results as SQL statements -----------------------------------------------

TISSUE_VOLUMES_SQL = """
WITH g AS (
  SELECT id,
    max(CASE WHEN image = 'pve_gm' THEN dx * dy * dz END) AS vs_gm,
    max(CASE WHEN image = 'pve_wm' THEN dx * dy * dz END) AS vs_wm,
    max(CASE WHEN image = 'pve_csf' THEN dx * dy * dz END) AS vs_csf
  FROM grid WHERE image IN ('pve_gm', 'pve_wm', 'pve_csf') GROUP BY id
), s AS (
  SELECT id,
    coalesce(sum(value) FILTER (WHERE image = 'pve_gm'), 0) AS s_gm,
    coalesce(sum(value) FILTER (WHERE image = 'pve_wm'), 0) AS s_wm,
    coalesce(sum(value) FILTER (WHERE image = 'pve_csf'), 0) AS s_csf
  FROM voxels WHERE image IN ('pve_gm', 'pve_wm', 'pve_csf') GROUP BY id
), p AS (
  SELECT a.id, sum(a.value) AS s_peri FROM voxels a
  WHERE a.image = 'pve_gm' AND EXISTS (SELECT 1 FROM voxels m WHERE m.image = 'mask_periphery' AND m.value >= 0.5
    AND m.id = a.id AND m.x = a.x AND m.y = a.y AND m.z = a.z)
  GROUP BY a.id
), v AS (
  SELECT a.id, sum(a.value) AS s_vent FROM voxels a
  WHERE a.image = 'pve_csf' AND EXISTS (SELECT 1 FROM voxels m WHERE m.image = 'mask_ventricle' AND m.value > 0
    AND m.id = a.id AND m.x = a.x AND m.y = a.y AND m.z = a.z)
  GROUP BY a.id
), r AS (
  SELECT g.id, coalesce(s.s_gm, 0) * vs_gm AS gmv, coalesce(s.s_wm, 0) * vs_wm AS wmv,
    coalesce(s.s_csf, 0) * vs_csf AS csfv, coalesce(p.s_peri, 0) * vs_gm AS gmvperi,
    coalesce(v.s_vent, 0) * vs_csf AS csfvvent
  FROM g LEFT JOIN s ON s.id = g.id LEFT JOIN p ON p.id = g.id LEFT JOIN v ON v.id = g.id
  WHERE vs_gm IS NOT NULL AND vs_wm IS NOT NULL AND vs_csf IS NOT NULL
)
SELECT id, gmv, wmv, csfvvent, gmv + wmv AS bv, gmvperi, gmv - gmvperi AS gmvsub, csfv, gmv + wmv + csfv AS icv
FROM r
"""

SUBCORTICAL_LABEL_COUNTS_SQL = """
WITH labels(position, label) AS (VALUES (1, 10), (2, 49), (3, 11), (4, 50), (5, 12), (6, 51), (7, 13), (8, 52),
  (9, 17), (10, 53), (11, 18), (12, 54), (13, 26), (14, 58), (15, 16)),
ids AS (SELECT DISTINCT id FROM grid WHERE image = 'subcortical_seg'),
c AS (SELECT id, value::INT AS label, count(*) AS voxels FROM voxels WHERE image = 'subcortical_seg'
      AND value = round(value) GROUP BY 1, 2)
SELECT ids.id, labels.position, labels.label, coalesce(c.voxels, 0) AS voxels
FROM ids CROSS JOIN labels LEFT JOIN c ON c.id = ids.id AND c.label = labels.label
"""

ATLAS_VOLUMES_SQL = """
WITH a AS (SELECT * FROM atlas WHERE atlas IN ('lobar8', 'gyral56', 'cortical96', 'deep21', 'cerebellar28')),
labels AS (SELECT atlas, unnest(range(1, max(label) + 1)) AS label FROM a GROUP BY atlas),
sizes AS (SELECT l.atlas, l.label, count(a.label) AS voxels FROM labels l
          LEFT JOIN a ON a.atlas = l.atlas AND a.label = l.label GROUP BY 1, 2),
subjects AS (SELECT DISTINCT id, dx * dy * dz AS vs FROM grid WHERE image = 'gm_std'),
sums AS (SELECT v.id, a.atlas, a.label, sum(v.value) AS s FROM voxels v JOIN a ON a.x = v.x AND a.y = v.y AND a.z = v.z
         WHERE v.image = 'gm_std' GROUP BY 1, 2, 3)
SELECT s.id, z.atlas, z.label::INT AS label, z.voxels,
  CASE WHEN z.voxels > 0 THEN coalesce(m.s, 0) / z.voxels END AS gm_mean,
  CASE WHEN z.voxels > 0 THEN coalesce(m.s, 0) END AS gm_voxels,
  CASE WHEN z.voxels > 0 THEN coalesce(m.s, 0) * s.vs END AS gm_mm3
FROM subjects s CROSS JOIN sizes z LEFT JOIN sums m ON m.id = s.id AND m.atlas = z.atlas AND m.label = z.label
"""

LESION_MASK_SQL = """
SELECT p.id, p.x, p.y, p.z FROM voxels p JOIN voxels m
  ON m.id = p.id AND m.x = p.x AND m.y = p.y AND m.z = p.z
WHERE p.image = 'lesion_prob' AND m.image = 'wm_inclusion_mask' AND p.value * m.value >= 0.8
"""

LESION_VOLUME_SQL = f"""
WITH c AS (SELECT id, count(*) AS voxels FROM ({LESION_MASK_SQL}) GROUP BY id),
s AS (SELECT DISTINCT id, dx * dy * dz AS vs FROM grid WHERE image = 'lesion_prob')
SELECT s.id, coalesce(c.voxels, 0) AS voxels, coalesce(c.voxels, 0) * s.vs AS mm3 FROM s LEFT JOIN c ON c.id = s.id
"""

_SKELETON_TRACTS = """
  SELECT t.x, t.y, t.z, t.label AS tract FROM atlas t
  WHERE t.atlas = 'tracts48' AND EXISTS (SELECT 1 FROM atlas s WHERE s.atlas = 'fa_skeleton' AND s.label >= 2000
    AND s.x = t.x AND s.y = t.y AND s.z = t.z)
"""

TRACT_MEANS_SQL = f"""
WITH m(measure, image) AS (VALUES ('FA', 'fa_skel'), ('L1', 'l1_skel'), ('L2', 'l2_skel'), ('L3', 'l3_skel'),
  ('MO', 'mo_skel'), ('MD', 'md_skel')),
maps AS (SELECT v.id, m.measure, v.x, v.y, v.z, v.value FROM voxels v JOIN m ON m.image = v.image),
st AS ({_SKELETON_TRACTS}),
stats AS (SELECT id, measure, tract, count(*) AS n, avg(value) AS mean FROM maps JOIN st USING (x, y, z)
          GROUP BY 1, 2, 3),
ids AS (SELECT DISTINCT id FROM maps)
SELECT ids.id, m.measure, t.tract::INT AS tract, coalesce(s.n, 0) AS n, s.mean
FROM ids CROSS JOIN m CROSS JOIN range(1, 49) t(tract)
LEFT JOIN stats s ON s.id = ids.id AND s.measure = m.measure AND s.tract = t.tract
"""

SKELETONISED_MAPS_SQL = """
SELECT v.id, v.image, v.x, v.y, v.z, v.value FROM voxels v
WHERE v.image IN ('fa_skel', 'l1_skel', 'l2_skel', 'l3_skel', 'mo_skel', 'md_skel')
  AND EXISTS (SELECT 1 FROM atlas s WHERE s.atlas = 'fa_skeleton' AND s.label >= 2000
              AND s.x = v.x AND s.y = v.y AND s.z = v.z)
"""

BIAS_CORRECTED_T1_SQL = """
SELECT a.id, a.x, a.y, a.z, a.value / b.value AS value FROM voxels a JOIN voxels b
  ON b.id = a.id AND b.x = a.x AND b.y = a.y AND b.z = a.z
WHERE a.image = 't1' AND b.image = 'bias_field' AND a.t = 0 AND b.t = 0 AND b.value <> 0 AND a.value / b.value <> 0
"""

TISSUE_MASKS_SQL = """
SELECT id, image, x, y, z FROM voxels WHERE image IN ('pve_csf', 'pve_gm', 'pve_wm') AND value >= 0.5
"""

FIRST_VOLUME_SQL = """
SELECT id, image, x, y, z, value FROM voxels WHERE image IN ('dwi', 'bold') AND t = 0
"""

IMAGE_VOLUMES_SQL = """
WITH s AS (SELECT id, image, count(*) AS nonzero, sum(value) AS total FROM voxels
           WHERE image NOT IN ('dwi', 'bold') GROUP BY 1, 2)
SELECT g.id, g.image, coalesce(s.nonzero, 0) AS nonzero, coalesce(s.total, 0) AS total,
  coalesce(s.total, 0) / (g.nx::DOUBLE * g.ny * g.nz) AS mean,
  coalesce(s.total, 0) * g.dx * g.dy * g.dz AS volume_mm3
FROM grid g LEFT JOIN s ON s.id = g.id AND s.image = g.image
WHERE g.image NOT IN ('dwi', 'bold')
"""

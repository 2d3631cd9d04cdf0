"""Visual review of automatic imaging stages: the image lists to look at, and review rounds
that continue from the control table as a reviewer left it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brainframe.operators.ranking import global_row_number
from brainframe.plans.cohort import write_result
from brainframe.plans.inventory import CONVERTED_ROOT, converted_subjects, read_files, review_round_of
from brainframe.sources.versioned import read_version

TEMPLATE = "templates/MNI152_T1_1mm.nii.gz"
# Image shown for each review report and, where there is one, the image laid over it; both
# below the subject's folder and without extension. TEMPLATE stands for the fixed template.
REPORTS = {
    "sienax_T1_to_MNI_linear": ("transform/T1_to_MNI_linear", TEMPLATE),
    "FNIRT_T1_to_MNI_non_linear": ("transform/T1_in_MNI", TEMPLATE),
    "FAST_CSF": ("T1/T1_fast/T1_brain_CSF_mask", None),
    "FAST_GM": ("T1/T1_fast/T1_brain_GM_mask", None),
    "FAST_WM": ("T1/T1_fast/T1_brain_WM_mask", None),
    "first_seg_subcortical": ("T1/T1_unbiased_brain", "T1/T1_first/T1_first_all_fast_firstseg"),
    "FAST_PERI_GM": ("T1/T1_unbiased", "T1/T1_fast/T1_pve_1_segperiph"),
    "FAST_VENT_CSF": ("T1/T1_unbiased", "T1/T1_fast/T1_pve_0_segvent"),
    "ATLAS_UKB_HO": ("T1/T1_unbiased", "T1/atlases/UKB_HO"),
    "ATLAS_MSA_S1": ("T1/T1_unbiased", "T1/atlases/MSA_S1"),
    "ATLAS_MSA_S2": ("T1/T1_unbiased", "T1/atlases/MSA_S2"),
    "ATLAS_MSA_S3": ("T1/T1_unbiased", "T1/atlases/MSA_S3"),
    "ATLAS_MSA_S4": ("T1/T1_unbiased", "T1/atlases/MSA_S4"),
    "BIANCA_FINAL": ("FLAIR/T2_FLAIR_unbiased", "FLAIR/lesions/final_mask"),
    "nodif_ud_bet": ("DTI/nodif_ud_brain_overlay", None),
    "dtifit_fa": ("DTI/dtifit/dti_FA", None),
    "tbss_fa": ("DTI/TBSS/stats/all_FA", None),
    "tbss_md": ("DTI/TBSS/stats/all_MD", None),
    "freesurfer": ("T1_fs", "aparc+aseg"),
}
# Images to inspect after brain extraction was repeated.
EXTRACTION_BASE, EXTRACTION_OVERLAY = "T1/T1_brain_overlay.nii.gz", "T1/T1_brain_skull.nii.gz"


def review_lists_of(files: DataFrame, root: str = CONVERTED_ROOT, template: str = TEMPLATE,
                    subjects: Sequence[str] | None = None) -> DataFrame:
    """(report, position, id, base, overlay): the images of every report, by subject folder.

    ``subjects`` restricts the lists to chosen folders.
    """
    ids = converted_subjects(files, root).select("id").distinct()
    if subjects is not None:
        ids = ids.filter(F.col("id").isin(list(subjects)))
    folder = F.concat(F.lit(root.rstrip("/") + "/"), F.col("id"), F.lit("/"))

    def image(path: str | None):
        if path is None:
            return F.lit(None).cast("string")
        return F.lit(template) if path == TEMPLATE else F.concat(folder, F.lit(f"{path}.nii.gz"))

    images = F.array(*(F.struct(F.lit(report).alias("report"), image(base).alias("base"),
                                image(overlay).alias("overlay")) for report, (base, overlay) in REPORTS.items()))
    numbered = global_row_number(ids, ["id"], "position")
    return numbered.select(F.col("position").cast("int"), "id", F.inline(images)).select(
        "report", "position", "id", "base", "overlay")


def quality_review_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The images to inspect after each automatic imaging stage; one stored list per report."""
    return write_result(review_lists_of(read_files(spark, tables_dir)), "quality_review_lists", ["report"])


def continue_review(spark: SparkSession, store: str) -> DataFrame:
    """Run the next review round on the latest control table in ``store``.

    Returns the control table after the round. Rows that this round processed name the images
    to inspect; without a flagged row nothing is processed or stored.
    """
    processed = review_round_of(read_version(spark, store), store).select("path_id", F.lit(True).alias("processed"))
    after = read_version(spark, store).join(processed, "path_id", "left")

    def image(path: str):
        return F.when(F.col("processed"), F.concat("path_id", F.lit(f"/{path}")))

    return after.select("path_id", "f", "adjust", "last_round", image(EXTRACTION_BASE).alias("base"),
                        image(EXTRACTION_OVERLAY).alias("overlay"))

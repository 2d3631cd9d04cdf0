"""Voxel-table building blocks.

An image is the set of its stored (non-zero) voxels ``(id, image, x, y, z, t, value)``
plus one geometry row in the grid table; absent voxels are 0. Voxelwise products and
masks are equi-joins on ``(id, x, y, z)`` (a uniform key, so a subject with a third of
all voxels still spreads over every task), and per-subject measures are grouped sums
whose partial aggregation collapses each task's rows before the shuffle.

Template-space tables (atlases, skeletons) do not grow with the number of subjects;
joins against them are left to the planner, which broadcasts them when adaptive
execution measures them small and shuffles on the voxel key otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOXEL_KEY = ["id", "x", "y", "z"]


def image(voxels: DataFrame, name: str, value: str = "value", t: int | None = None) -> DataFrame:
    """One image's voxels as (id, x, y, z, <value>)."""
    out = voxels.filter(F.col("image") == name)
    if t is not None:
        out = out.filter(F.col("t") == t)
    return out.select(*VOXEL_KEY, F.col("value").alias(value))


def voxel_size(grid: DataFrame, name: str, alias: str = "voxel_mm3") -> DataFrame:
    """(id, voxel volume in mm3) from the grid row of one image."""
    return grid.filter(F.col("image") == name).select(
        "id", (F.col("dx") * F.col("dy") * F.col("dz")).alias(alias)).dropDuplicates(["id"])


def threshold(values: Column, t: float, binarize: bool = False) -> Column:
    """Values below ``t`` become 0 (``t`` itself is kept), optionally 1 for the rest."""
    kept = values >= F.lit(t)
    return F.when(kept, F.lit(1.0) if binarize else values).otherwise(F.lit(0.0))


def masked(values: DataFrame, mask: DataFrame, keep: Column | None = None) -> DataFrame:
    """Voxels of ``values`` whose mask voxel is stored (and passes ``keep``); others are 0
    and so dropped."""
    m = mask if keep is None else mask.filter(keep)
    return values.join(m.select(*VOXEL_KEY), VOXEL_KEY, "left_semi")


def voxelwise(a: DataFrame, b: DataFrame, op: str, a_col: str = "a", b_col: str = "b") -> DataFrame:
    """Voxelwise product or quotient of two images; absent voxels count as 0.

    Both operations are 0 where either input is absent (a quotient by 0 is 0), so an
    inner join keeps exactly the voxels that can be non-zero.
    """
    j = a.join(b, VOXEL_KEY)
    if op == "multiply":
        value = F.col(a_col) * F.col(b_col)
    elif op == "divide":
        value = F.coalesce(F.try_divide(F.col(a_col), F.col(b_col)), F.lit(0.0))
    else:
        raise ValueError(f"unknown voxelwise operation {op!r}")
    return j.select(*VOXEL_KEY, value.alias("value"))

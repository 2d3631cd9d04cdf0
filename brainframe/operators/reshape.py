"""Wide/long reshaping and small fixed grids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left equi-join in which NULL keys match each other, as in a data-frame merge.

    The right side's key columns are dropped, so the result has the left keys once.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in keys])


def nest(df: DataFrame, keys: Sequence[str], name: str = "data") -> DataFrame:
    """One row per key with the group's other columns packed as an array of structs.

    Only for groups known to be small (a model's result rows); large groups should
    stay as rows and be processed by key.
    """
    rest = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.collect_list(F.struct(*rest)).alias(name))


def unnest(df: DataFrame, name: str = "data") -> DataFrame:
    """Inverse of ``nest``: one row per packed struct, its fields as columns."""
    keys = [c for c in df.columns if c != name]
    return df.select(*keys, F.inline(name))


def stack_results(*dfs: DataFrame) -> DataFrame:
    """Row-bind results by column name (columns missing in a part become NULL)."""
    out = dfs[0]
    for part in dfs[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def natural_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on every column name the two tables share (each pairing of matching rows
    kept, as a relational join does); the shared columns appear once."""
    shared = [c for c in left.columns if c in set(right.columns)]
    if not shared:
        raise ValueError("the tables share no column to join on")
    return left.join(right, shared, how)

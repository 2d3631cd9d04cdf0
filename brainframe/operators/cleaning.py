"""Row and column cleaning steps of the cohort table (all narrow, no shuffle)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brainframe.functions import columns as C


def column_range(df: DataFrame, first: str, last: str) -> list[str]:
    """Names from ``first`` to ``last`` inclusive, in the table's column order."""
    names = df.columns
    return names[names.index(first): names.index(last) + 1]


def select_range(df: DataFrame, first: str, last: str, drop: bool = False,
                 rename: dict[str, str] | None = None) -> DataFrame:
    """Keep (or drop) the positional range first..last, then rename columns."""
    rng = column_range(df, first, last)
    return (df.drop(*rng) if drop else df.select(*rng)).withColumnsRenamed(rename or {})


def sentinel_to_null(df: DataFrame, cols: Sequence[str], sentinel=0) -> DataFrame:
    return df.withColumns({c: C.sentinel_to_null(c, sentinel) for c in cols})


def drop_empty_rows(df: DataFrame, id_col: str, cols: Sequence[str]) -> DataFrame:
    """Drop rows that have an id and no value in ``cols``; NULL-id rows stay."""
    n_missing = sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))
    return df.filter(F.col(id_col).isNull() | (n_missing < F.lit(len(cols))))


def scale_by(df: DataFrame, cols: Sequence[str], factor: str, rename: Mapping[str, str] | None = None) -> DataFrame:
    rename = rename or {}
    out = df.withColumns({c: F.col(c) * F.col(factor) for c in cols})
    return out.withColumnsRenamed(dict(rename)) if rename else out


def cap(df: DataFrame, limits: Mapping[str, float]) -> DataFrame:
    return df.withColumns({c: C.cap(c, k) for c, k in limits.items()})


def reciprocal(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: C.reciprocal(c) for c in cols})


def composite(df: DataFrame, domains: Mapping[str, Sequence[str]]) -> DataFrame:
    return df.withColumns({name: C.row_mean(list(parts)) for name, parts in domains.items()})


def complete_cases(df: DataFrame) -> DataFrame:
    return df.dropna(how="any")


def convert_units(df: DataFrame, cols: Sequence[str], divisor: float = 1000.0) -> DataFrame:
    return df.withColumns({c: F.col(c) / F.lit(divisor) for c in cols})

"""The study tables that tests read, and DuckDB views of them for comparing with SQL."""

from __future__ import annotations

import os

import duckdb

STUDY_TABLES = [
    "demographics", "cognition", "volumes", "regional", "files", "subject_texts",
    "voxels", "grid", "atlas", "gradients", "affine", "displacement",
    "region_reports",
]


def tables_dir(name: str) -> str:
    """A table folder below the one that TEST_DATA_DIR names."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(tables: str):
    """A DuckDB connection with the study tables registered as views."""
    con = duckdb.connect()
    for t in STUDY_TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con

"""Shared fixtures: one local Spark session and the study tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from study_tables import tables_dir

from brainframe.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="bf-test-")
    session = build_session("local[*]", app="brainframe-tests", shuffle_partitions=8,
                            checkpoint_dir=os.path.join(scratch, "checkpoints"))
    session.conf.set("spark.brainframe.outputDir", os.path.join(scratch, "output"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return tables_dir("odd")

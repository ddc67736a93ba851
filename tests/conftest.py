"""Shared fixtures for the Spark session and study tables."""

from __future__ import annotations

import pytest

from formloom import start_session
from tests.roughen import write_perturbed_tables
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    # Use four threads and allow two attempts per task.
    session = start_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def rough_tables(tmp_path_factory) -> str:
    """Perturb the smallest study tables with edge-case values, duplicates and key collisions."""
    out_dir = tmp_path_factory.mktemp("rough")
    write_perturbed_tables(get_data_dir("sf0.001"), out_dir, seed=7)
    return str(out_dir)

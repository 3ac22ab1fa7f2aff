"""Shared pytest fixtures for the Spark session and test archives."""

import os
from pathlib import Path

import pytest

from shoptally.operators.blocks import BLOCK_ROWS_SETTING
from shoptally.session import session_builder, settings
from shoptally.sources.replay import MIN_STEPS_SETTING
from shoptally.storage import SHARED_FOLDER_SETTING, Folder
from tests.archives import generate_edge_case_tables, write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("shoptally tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config(SHARED_FOLDER_SETTING, str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        # The tests run thousands of tiny jobs that finish before the optimizing JIT compiler (C2) pays off.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def archives(spark, tmp_path_factory):
    """Return archive paths by name: three sample sizes, an edge-case archive and an empty archive."""
    samples_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(samples_dir / "sf0.001"),
        "medium": str(samples_dir / "sf0.01"),
        "large": str(samples_dir / "sf0.1"),
        "odd": write_archive(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
        ),
        "empty": write_archive(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path / "work")


@pytest.fixture(scope="session")
def fine_cuts():
    """Return settings that force the large-input code paths and use a fractional-hour UTC offset."""
    return {
        BLOCK_ROWS_SETTING: "8",
        MIN_STEPS_SETTING: "3",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }


@pytest.fixture
def finely_cut(spark, fine_cuts):
    with settings(spark, fine_cuts):
        yield

"""Shared fixtures for the Spark session, lakes and archives."""

import os
from pathlib import Path

import pytest

from tests.archives import write_archive
from tillstar.operators.skew import MIN_SPLIT_ROWS_SETTING
from tillstar.plans.tables import RetailLake
from tillstar.session import build_session
from tillstar.sources.frames import create_local_df

# These settings make small inputs exercise the code paths for large, skewed tables.
AT_SCALE_CONF = {
    MIN_SPLIT_ROWS_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("local[*]", settings)


@pytest.fixture
def configure(spark):
    """Override session settings and restore them after the test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def at_scale(configure):
    """Disable automatic broadcast joins and treat keys with more than three rows as skewed."""
    configure(AT_SCALE_CONF)


@pytest.fixture(params=[{}, AT_SCALE_CONF], ids=["small", "at_scale"])
def either_scale(request, configure):
    """Run a test with both the small-table and the large-table query plans."""
    configure(request.param)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that creates a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_local_df(spark, rows, schema)


@pytest.fixture
def metered(spark):
    """Return a function that instruments a DataFrame with an accumulator counting row reads."""

    def track_reads(df):
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema), rows_read

    return track_reads


@pytest.fixture
def lake(spark):
    return RetailLake.scratch(spark)


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_archive(data_folder):
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("awkward"), size=120)


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"), size=0)

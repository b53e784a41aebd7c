"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from halfstar.session import LOCAL_JVM_OPTIONS, local_session
from tests.awkward_data import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.sql.shuffle.partitions": "4",
        # The inputs are too small to justify the overhead of the optimising JIT compiler.
        "spark.driver.extraJavaOptions": " ".join(
            ["-XX:TieredStopAtLevel=1", *LOCAL_JVM_OPTIONS]
        ),
    }
    session = local_session(memory="6g", settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = spark.conf.getAll
    changed_keys = set()

    def apply_settings(settings):
        changed_keys.update(settings)
        for key, value in settings.items():
            spark.conf.set(key, value)

    yield apply_settings
    for key in changed_keys:
        if key in original_settings:
            spark.conf.set(key, original_settings[key])
        else:
            spark.conf.unset(key)

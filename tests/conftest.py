from contextlib import contextmanager
from functools import partial

import pytest

from tests.awkward_snapshot import generate_edge_case_tables, write_snapshot
from tests.support import start_session
from tickflow.schemas import TICK
from tickflow.session import small_frame
from tickflow.sources.curated_zone import CuratedZone
from tickflow.sources.raw_zone import Quarantine, RawZone
from tickflow.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("session"))


@pytest.fixture(scope="session")
def awkward_snapshot(spark, tmp_path_factory):
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_snapshot(spark, tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from tuples and a schema."""
    return partial(small_frame, spark)


@pytest.fixture(scope="session")
def ticks(frame):
    """Return a factory that builds a DataFrame from (symbol, price, timestamp) tuples."""
    return lambda *rows: frame(rows, TICK)


@pytest.fixture(scope="session")
def settings_changed(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def raw(spark, tmp_path):
    return RawZone(spark, str(tmp_path / "raw"))


@pytest.fixture
def quarantine(spark, tmp_path):
    return Quarantine(spark, str(tmp_path / "quarantine"))


@pytest.fixture
def curated(spark, tmp_path):
    return CuratedZone(spark, str(tmp_path / "curated"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))

"""Shared Spark session and fixtures for stores and synthetic inputs."""

import itertools

import pytest

from marketpanel import Store
from marketpanel.session import build_session
from tests import feeds, odd_market

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        # Far from UTC and both exchanges, to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def table(spark):
    """Return a factory that creates a DataFrame from a schema and rows."""
    return lambda schema, rows: spark.createDataFrame(feeds.as_arrow(schema, rows))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that writes input tables to a new directory, defaulting any omitted."""
    counter = itertools.count()
    return lambda **tables: feeds.write_inputs(
        tmp_path / f"data{next(counter)}", **tables
    )


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory):
    return feeds.write_inputs(
        tmp_path_factory.mktemp("odd"), **odd_market.generate_tables()
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark configuration for the duration of a test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_slices(settings):
    """Spread small datasets over many shuffle partitions so that groups are split across tasks."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.shuffle.partitions", "9")

import pytest
from pyspark.sql import SparkSession

from cowatch.operators import (
    circles,
    heavy_users,
    hubs,
    joins,
    products,
    pruning,
    ranking,
    resident,
)
from cowatch.runtime import FAST_PLANNING_CONF
from tests import odd_tables
from tests.support import get_sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session tuned for many small jobs. Its time zone observes DST, which must not affect any result."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.session.timeZone", "America/New_York")
        .config(map=FAST_PLANNING_CONF)
        .config("spark.buffer.pageSize", "2m")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    return odd_tables.write_data_dir(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return odd_tables.write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    overridden_keys = []

    def set_conf(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def in_circles(monkeypatch):
    """Force small joins onto the large-join code path, which co-locates ids that share keys."""
    monkeypatch.setattr(circles, "LEAST_NUMBERS", 0)
    monkeypatch.setattr(circles, "LEAST_NUMBERS_PER_LINK", 0)


@pytest.fixture
def everything_is_hot(monkeypatch):
    """Force small tables onto the code paths that handle skew from hot keys."""
    monkeypatch.setattr(heavy_users, "LEAST_ITEMS", 14)
    monkeypatch.setattr(heavy_users, "LEAST_PAIRS_PER_ENTRY", 0)
    monkeypatch.setattr(joins, "TILE_SIDE", 5)
    monkeypatch.setattr(joins, "LEAST_TERMS_PER_TASK", 1)
    monkeypatch.setattr(joins, "PROBED_SHARE", 0.9)
    monkeypatch.setattr(joins, "SMALL_PROBE_BYTES", 0)
    monkeypatch.setattr(products, "MOST_TERMS_PER_ROW", 200)
    monkeypatch.setattr(products, "LONG_PROFILE", 8)
    monkeypatch.setattr(ranking, "STRETCH", 7)
    monkeypatch.setattr(resident, "LEAST_ROWS_PER_TASK", 1)
    monkeypatch.setattr(resident, "MOST_BROADCAST_NUMBERS", 0)
    monkeypatch.setattr(pruning, "LONG_COLUMN", 20)
    monkeypatch.setattr(pruning, "LEAST_TERMS_TO_PRUNE", 0)
    monkeypatch.setattr(pruning, "MARGINS", (15,))
    monkeypatch.setattr(pruning, "FIRST_PADDING", 12)
    monkeypatch.setattr(pruning, "CHEAP_PADDING_ROWS", 0)
    monkeypatch.setattr(hubs, "HUB_PARTNERS", 12)

"""Spark session and dataset fixtures shared by all tests."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetspark.operators.ordered import SLICE_ROWS_CONF
from fleetspark.operators.parallel import SMALL_TABLE_BYTES_CONF
from fleetspark.session import build_session
from tests.odd_fleet import EdgeCaseFleetGenerator
from tests.support import Dataset, get_sample_folder, write_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that forces large-table code paths: hot keys are split and broadcast joins are disabled.

    The session time zone observes daylight saving time, which must not affect wall-clock timestamps.
    """
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_CONF, "24")
    session.conf.set(SMALL_TABLE_BYTES_CONF, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")
    return session


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), EdgeCaseFleetGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def datasets(spark, strained, odd_folder):
    """Yield datasets keyed by name. The sample dataset is resolved lazily on first access."""

    class LazyDatasets(dict):
        def __missing__(self, name):
            return self.setdefault(
                name,
                Dataset(spark, get_sample_folder({"sample": "sf0.001"}[name]), pool),
            )

    pool = ThreadPoolExecutor(6)
    yield LazyDatasets(
        odd=Dataset(spark, odd_folder, pool),
        strained=Dataset(strained, odd_folder, pool),
    )
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def odd(datasets):
    return datasets["odd"]


@pytest.fixture(params=["sample", "odd", "strained"])
def dataset(request, datasets):
    """Parametrize over the datasets, prefetching the ``query`` of each test selected for the dataset in test order."""
    selected_dataset = datasets[request.param]
    for item in request.session.items:
        params = getattr(getattr(item, "callspec", None), "params", {})
        if params.get("dataset") == request.param and "query" in params:
            selected_dataset.start([params["query"]])
    return selected_dataset

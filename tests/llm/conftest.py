"""Spark session fixture that forces large-corpus code paths on small test corpora."""

import pytest


@pytest.fixture(scope="session")
def session(spark):
    """Return a session with auto-broadcast disabled and Arrow batches small enough to split shards and tiles."""
    stress_session = spark.newSession()
    stress_session.conf.set("spark.sql.shuffle.partitions", "3")
    stress_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    stress_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "13")
    return stress_session

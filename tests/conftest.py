"""The local Spark session that all tests share."""

from __future__ import annotations

import tempfile

import pytest

from demandlens.session import get_session


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "demandlens-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="demandlens-test-ckpt-"))
    session.conf.set("spark.demandlens.outputDir", tempfile.mkdtemp(prefix="demandlens-test-out-"))
    yield session

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield the session with partition coalescing and auto-broadcast disabled to mimic shuffles on large data."""
    overrides = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in original_conf.items():
        spark.conf.set(key, value)

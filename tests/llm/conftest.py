from __future__ import annotations

import pytest


@pytest.fixture(autouse=True, scope="package")
def few_partitions(spark):
    """Use fewer shuffle partitions, since task startup dominates these jobs' many small stages."""
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "3")
    yield
    spark.conf.set(config_key, original_value)

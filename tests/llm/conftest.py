"""Spark session settings for the corpus tests."""

import pytest


@pytest.fixture(autouse=True, scope="package")
def few_tasks(spark):
    """Use three shuffle partitions, since eight only add overhead to the many small stages."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)

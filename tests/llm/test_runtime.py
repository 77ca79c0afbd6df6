"""Test that the shuffle partition count scales with corpus size."""

import pytest

from musterbook.llm import runtime
from musterbook.llm.blocks import Blocks
from tests.llm.support import documents


@pytest.mark.parametrize("texts, partitions", [(0, 3), (2, 3), (50, 50)])
def test_shuffle_partitions_increase_but_never_decrease(
    spark, configure, monkeypatch, texts, partitions
):
    configure({"spark.sql.shuffle.partitions": "3"})
    monkeypatch.setattr(runtime, "TASK_BYTES", 10_000)
    Blocks.of(documents(spark, enumerate(["x" * 9900] * texts)))
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) == partitions

"""Joins on a key that many rows share are split over several tasks."""

from __future__ import annotations

import pytest
from conftest import data_root

from tillroll.plans import mix

# Small limits, so that the hot keys of a small table already count as skewed.
SMALL = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32KB",
}


@pytest.fixture
def small_limits(spark):
    before = {k: spark.conf.get(k, None) for k in SMALL}
    for k, v in SMALL.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("query", [mix.discount_tier_margin])
def test_hot_product_is_split(spark, small_limits, query):
    df = query(spark, str(data_root() / "sf0.1"))
    df.toArrow()
    assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()

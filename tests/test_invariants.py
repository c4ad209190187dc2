"""Properties that hold whatever the data: idempotent cleaning, revenue that
reconciles across analyses, running shares ending at 100, balanced tiles,
and answers that do not depend on the partition count."""

from __future__ import annotations

from collections import Counter

import pytest

from conftest import assert_same_rows, spark_rows
from tillroll.operators import cleaning as C
from tillroll.plans import customers, jobs, mix
from tillroll.sources.star import read_star


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_cleaning_customers_is_idempotent(spark, scale, request):
    raw = read_star(spark, request.getfixturevalue(scale)).customers
    once = C.clean_customers(raw)
    twice = C.clean_customers(once.drop("email_valid"))
    assert_same_rows(spark_rows(once), spark_rows(twice.select(*once.columns)))


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_transactions_keep_every_line(spark, scale, request):
    star = read_star(spark, request.getfixturevalue(scale))
    t = jobs.build_transactions(star)
    assert t.count() == star.items.select("order_item_id").distinct().count()


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_running_shares_end_at_100(spark, scale, request):
    folder = request.getfixturevalue(scale)
    assert max(r["cumulative_pct_of_total_revenue"] for r in mix.region_pareto(spark, folder).collect()) == 100.0
    assert max(r["cumulative_pct"] for r in mix.region_share(spark, folder).collect()) == 100.0


def test_rfm_tiles_are_balanced(spark, sf01):
    scores = customers.rfm_scores(read_star(spark, sf01)).collect()
    for col in ("recency_score", "frequency_score", "monetary_score"):
        sizes = Counter(r[col] for r in scores)
        assert sorted(sizes) == [1, 2, 3, 4]
        assert max(sizes.values()) - min(sizes.values()) <= 1
        assert sizes[1] >= sizes[4]


@pytest.mark.parametrize("name", ["rfm_segment_summary", "customer_value_skew", "pareto_core", "product_matrix"])
def test_answers_do_not_depend_on_partition_count(spark, sf01, name):
    fn = getattr(customers, name, None) or getattr(mix, name)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = spark_rows(fn(spark, sf01))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = spark_rows(fn(spark, sf01))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(a, b, tol=0.0)

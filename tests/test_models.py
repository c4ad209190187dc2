"""Model queries obey their laws: stable, numbered k-means clusters and a
churn model that ranks and calibrates well on held-out customers."""

from __future__ import annotations

import math

import pytest

from conftest import duck
from tillroll.plans import models


@pytest.mark.parametrize("scale", ["sf001", "sf01"])
def test_kmeans_is_stable_and_numbered(spark, scale, request):
    folder = request.getfixturevalue(scale)
    out = {r["customer_id"]: (r["cluster"], r["distance"]) for r in models.rfm_kmeans_clusters(spark, folder).collect()}
    feats = duck(folder, """
        WITH o AS (SELECT DISTINCT * FROM fact_orders), l AS (SELECT DISTINCT * FROM fact_order_items),
        t AS (SELECT o.*, abs(l.quantity) * l.unit_price AS amt FROM l JOIN o USING (order_id)),
        s AS (SELECT max(order_date) + 1 AS snap FROM t),
        g AS (SELECT customer_id, max(order_date) AS last, count(DISTINCT order_id) AS f, sum(amt) AS m
              FROM t WHERE order_status = 'Completed' AND customer_id IS NOT NULL GROUP BY 1)
        SELECT customer_id, ln(1 + (snap - last)) AS r, ln(1 + f) AS f, ln(1 + m::DOUBLE) AS m FROM g, s""")
    assert set(out) == set(feats["customer_id"])
    cols = ["r", "f", "m"]
    z = {}
    for c in cols:
        mu = feats[c].mean()
        sd = feats[c].std(ddof=0)
        z[c] = (feats[c] - mu) / sd
    pts = {cid: tuple(z[c][i] for c in cols) for i, cid in enumerate(feats["customer_id"])}
    members: dict[int, list] = {}
    for cid, (k, _) in out.items():
        members.setdefault(k, []).append(pts[cid])
    assert sorted(members) == [0, 1, 2, 3]
    cents = {k: tuple(sum(p[i] for p in v) / len(v) for i in range(3)) for k, v in members.items()}
    assert [cents[k][2] for k in range(4)] == sorted(cents[k][2] for k in range(4))
    for cid, (k, d) in out.items():
        own = math.dist(pts[cid], cents[k])
        assert d == pytest.approx(own, abs=1e-6)
        for other in range(4):
            assert math.dist(pts[cid], cents[other]) >= own - 1e-6


def _auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    ranked = sorted([(s, 1) for s in pos] + [(s, 0) for s in neg])
    # Mann-Whitney U with average ranks for ties.
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        avg = (i + j + 1) / 2
        rank_sum += avg * sum(1 for t in ranked[i:j] if t[1] == 1)
        i = j
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


@pytest.mark.parametrize("scale", ["sf01"])
def test_churn_model_quality_on_held_out(spark, scale, request):
    folder = request.getfixturevalue(scale)
    rows = models.churn_risk_model(spark, folder).collect()
    assert all(0.0 <= r["churn_probability"] <= 1.0 for r in rows)
    assert all(r["in_test"] == (r["customer_id"] % 5 == 0) for r in rows)
    test = [r for r in rows if r["in_test"]]
    labels = [r["churned"] for r in test]
    if min(sum(labels), len(labels) - sum(labels)) < 100:
        pytest.skip("too few held-out customers per label")
    assert _auc([r["churn_probability"] for r in test], labels) >= 0.65
    rate = sum(labels) / len(labels)
    mean_p = sum(r["churn_probability"] for r in test) / len(test)
    assert abs(mean_p - rate) <= 0.05


def test_churn_labels_and_population(spark, sf01):
    rows = {r["customer_id"]: r["churned"] for r in models.churn_risk_model(spark, sf01).collect()}
    exact = duck(sf01, """
        WITH o AS (SELECT DISTINCT * FROM fact_orders WHERE order_status = 'Completed' AND customer_id IS NOT NULL),
        pop AS (SELECT DISTINCT customer_id FROM o WHERE order_date <= DATE '2025-06-30'),
        act AS (SELECT DISTINCT customer_id FROM o WHERE order_date BETWEEN DATE '2025-07-01' AND DATE '2025-12-27')
        SELECT p.customer_id, CASE WHEN a.customer_id IS NULL THEN 1 ELSE 0 END AS churned
        FROM pop p LEFT JOIN act a USING (customer_id)""")
    assert rows == dict(zip(exact["customer_id"], exact["churned"]))


def test_kmeans_rounds_start_few_tasks(spark, monkeypatch):
    parts = []
    lloyd = models._lloyd

    def watched(points, *args):
        parts.append(points.rdd.getNumPartitions())
        return lloyd(points, *args)

    monkeypatch.setattr(models, "_lloyd", watched)
    features = spark.range(40).selectExpr("id AS customer_id", "cast(id % 9 AS int) AS recency_days", "id % 5 AS frequency", "id * 3 AS monetary")
    assert models.kmeans_segments(features.repartition(64)).count() == 40
    assert max(parts) < 16

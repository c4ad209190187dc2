"""Customer models on Spark ML: k-means value segments and churn risk.

Features come from the same per-customer aggregates as the RFM tables;
training and scoring run distributed.  The only values that reach the
driver are model parameters (k centroids, a few coefficients).
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import exprs as X
from tillroll.operators import cleaning as C
from tillroll.operators import facts
from tillroll.plans.customers import customer_rfm_features_of
from tillroll.sources.star import read_star
from tillroll.sources.storage import settled

FEATURES = ("z_recency", "z_frequency", "z_monetary")


def standardized_rfm(features: DataFrame) -> DataFrame:
    """ln(1 + x) of recency, frequency and monetary, each standardized to
    mean 0 and population standard deviation 1 over all customers."""
    logs = features.select(
        "customer_id",
        F.log1p(F.col("recency_days").cast("double")).alias("l_recency"),
        F.log1p(F.col("frequency").cast("double")).alias("l_frequency"),
        F.log1p(F.col("monetary").cast("double")).alias("l_monetary"),
    )
    names = ("recency", "frequency", "monetary")
    stats = logs.agg(*[F.avg(f"l_{n}").alias(f"m_{n}") for n in names], *[F.stddev_pop(f"l_{n}").alias(f"s_{n}") for n in names])
    j = X.with_scalars(logs, stats)
    return j.select(
        "customer_id",
        *[
            F.when(F.col(f"s_{n}") > 0, (F.col(f"l_{n}") - F.col(f"m_{n}")) / F.col(f"s_{n}")).otherwise(F.lit(0.0)).alias(f"z_{n}")
            for n in names
        ],
    )


def _nearest(centers: dict[int, list[float]]):
    """The id of the nearest centroid by squared Euclidean distance, ties to the lower id."""
    distances = [
        F.struct(sum((F.col(f) - F.lit(c[i])) ** 2 for i, f in enumerate(FEATURES)).alias("d"), F.lit(cid).alias("cluster"))
        for cid, c in sorted(centers.items())
    ]
    return F.array_min(F.array(*distances))["cluster"]


def _lloyd(vec: DataFrame, k: int, seed: int, max_rounds: int) -> dict[int, list[float]]:
    """Spark ML k-means, then Lloyd rounds with exact member means until no
    customer changes cluster.  Returns the centroids of the stable assignment.

    A round is one aggregate: it compares the clusters under the centroids before
    and after, so no assignment has to be kept.
    """
    model = KMeans(k=k, seed=seed, maxIter=300, tol=0.0, featuresCol="features", predictionCol="cluster").fit(vec)
    before, centers = None, {i: [float(x) for x in c] for i, c in enumerate(model.clusterCenters())}
    for _ in range(max_rounds):
        moved = F.lit(1) if before is None else F.count_if(_nearest(before) != F.col("cluster"))
        found = vec.withColumn("cluster", _nearest(centers)).groupBy("cluster").agg(*[F.avg(f).alias(f) for f in FEATURES], moved.alias("moved")).collect()
        if not any(r["moved"] for r in found):
            return {r["cluster"]: centers[r["cluster"]] for r in found}
        before, centers = centers, {r["cluster"]: [r[f] for f in FEATURES] for r in found}
    raise RuntimeError(f"customers still change cluster after {max_rounds} rounds")


def kmeans_segments(features: DataFrame, k: int = 4, seed: int = 7, max_rounds: int = 1000, tries: int = 20) -> DataFrame:
    """Stable k-means assignment on standardized log RFM features.

    Spark ML's k-means finds the clusters; a few Lloyd rounds with exact
    member means then make sure no customer is nearer another centroid.  If
    a cluster ends up empty the search restarts from another seed.  Clusters
    are numbered by ascending centroid monetary component.
    """
    # Every round starts a task per partition, so there are only as many as the size of the points asks for.
    pts = settled(standardized_rfm(features).hint("rebalance"))
    # Fewer different customers than clusters: each gets a cluster of its own.
    k = min(k, pts.select(*FEATURES).distinct().limit(k).count())
    if k == 0:
        return features.sparkSession.createDataFrame([], "customer_id bigint, cluster int, distance double")
    vec = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(pts).persist()
    try:
        for attempt in range(tries):
            centers = _lloyd(vec, k, seed + attempt, max_rounds)
            if len(centers) == k:
                break
        else:
            raise RuntimeError(f"a cluster stayed empty after {tries} searches")
    finally:
        vec.unpersist()
    order = sorted(centers, key=lambda cid: (centers[cid][2], cid))
    found = pts.withColumn("_found", _nearest(centers))
    cluster, dist = F.lit(None).cast("int"), F.lit(0.0)
    for i, cid in enumerate(order):
        own = F.col("_found") == cid
        cluster = F.when(own, F.lit(i)).otherwise(cluster)
        dist = F.when(own, F.sqrt(sum((F.col(f) - F.lit(centers[cid][j])) ** 2 for j, f in enumerate(FEATURES)))).otherwise(dist)
    return found.select("customer_id", cluster.alias("cluster"), dist.alias("distance"))


def rfm_kmeans_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Four customer clusters on standardized log recency, frequency and
    monetary value, with each customer's distance to its centroid."""
    return kmeans_segments(customer_rfm_features_of(read_star(spark, folder)))


CUTOFF = "2025-06-30"
WINDOW_START = "2025-07-01"
WINDOW_END = "2025-12-27"


def churn_features(star, cutoff: str = CUTOFF) -> DataFrame:
    """Per customer with a completed order on or before the cutoff: features
    from history up to the cutoff only, plus the customer profile."""
    cut = F.lit(cutoff).cast("date")
    orders = C.unique_orders(star.orders).where(F.col("customer_id").isNotNull() & (F.col("order_date") <= cut))
    per_order = facts.per_order_lines(C.clean_items(star.items))
    o = orders.join(per_order, "order_id", "left")
    done = F.col("order_status") == X.COMPLETED
    days_before = F.datediff(cut, "order_date")
    g = o.groupBy("customer_id").agg(
        F.count_if(done).alias("completed"),
        F.count(F.lit(1)).alias("orders"),
        F.max(F.when(done, F.col("order_date"))).alias("last_done"),
        F.min("order_date").alias("first_order"),
        F.sum(F.when(done, F.col("revenue"))).alias("value"),
        F.count_if(done & (days_before <= 90)).alias("done_90"),
        F.count_if(done & (days_before <= 180)).alias("done_180"),
        F.count_if(done & (days_before <= 365)).alias("done_365"),
    ).where(F.col("completed") > 0)
    cust = C.unique_customers(star.customers).select("customer_id", "loyalty_member", "signup_date")
    g = g.join(cust, "customer_id", "left")
    return g.select(
        "customer_id",
        F.log1p(F.datediff(cut, "last_done").cast("double")).alias("f_recency"),
        F.log1p(F.col("completed").cast("double")).alias("f_frequency"),
        F.log1p(F.coalesce(F.col("value"), F.lit(0)).cast("double")).alias("f_value"),
        F.log1p(F.datediff(cut, "first_order").cast("double")).alias("f_tenure"),
        F.log1p(F.col("done_90").cast("double")).alias("f_recent_90"),
        F.log1p(F.col("done_180").cast("double")).alias("f_recent_180"),
        F.log1p(F.col("done_365").cast("double")).alias("f_recent_365"),
        (1 - F.col("completed") / F.col("orders")).cast("double").alias("f_problem_share"),
        F.coalesce(F.col("loyalty_member").cast("double"), F.lit(0.0)).alias("f_loyalty"),
        F.coalesce(F.log1p(F.greatest(F.datediff(cut, "signup_date"), F.lit(0)).cast("double")), F.lit(0.0)).alias("f_signup_age"),
    )


def churn_labels(star, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """Customers with a completed order inside the label window."""
    o = facts.completed(C.unique_orders(star.orders)).where(
        F.col("customer_id").isNotNull() & F.col("order_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )
    return o.select("customer_id").distinct().withColumn("_active", F.lit(True))


def churn_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a customer makes no completed purchase in the six
    months after the cutoff, learned on four fifths of the customers and
    scored for all; the rest (customer_id divisible by 5) are held out."""
    star = read_star(spark, folder)
    feats = churn_features(star)
    labelled = feats.join(churn_labels(star), "customer_id", "left").withColumns({
        "churned": F.when(F.col("_active"), 0).otherwise(1),
        "in_test": (F.col("customer_id") % 5) == 0,
    }).drop("_active")
    cols = [c for c in feats.columns if c.startswith("f_")]
    data = VectorAssembler(inputCols=cols, outputCol="features").transform(labelled).checkpoint(eager=True)
    if data.where(~F.col("in_test")).limit(1).count() == 0:
        # Nobody to learn from: either outcome is as likely.
        return data.select("customer_id", F.lit(0.5).alias("churn_probability"), F.col("churned").cast("int").alias("churned"), "in_test")
    lr = LogisticRegression(featuresCol="features", labelCol="churned", maxIter=100, regParam=0.001, standardization=True)
    model = lr.fit(data.where(~F.col("in_test")).withColumn("churned", F.col("churned").cast("double")))
    scored = model.transform(data)
    return scored.select(
        "customer_id",
        vector_to_array("probability")[1].alias("churn_probability"),
        F.col("churned").cast("int").alias("churned"),
        "in_test",
    )

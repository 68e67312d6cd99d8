"""Cluster hosts by their daily CPU usage profile, such as idle, daytime, nightly or always busy."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.inventory import CPU_FAMILY, filter_by_families
from fleetgauge.operators.skew import salted_join
from fleetgauge.storage import Store, materialize_with_count

CENTROIDS_TABLE = "usage_centres"
HOURS_PER_DAY = 24


def build_daily_profiles(hours: DataFrame) -> DataFrame:
    """Build each host's ``profile`` of mean CPU usage by hour of day. Hosts missing any of the 24 are dropped."""
    return (
        filter_by_families(hours, CPU_FAMILY)
        .filter("value_avg IS NOT NULL AND hostid != 0")
        .groupBy("hostid", F.hour("hour_ts").alias("hour"))
        .agg(F.avg("value_avg").alias("pct"))
        .groupBy("hostid")
        .agg(
            F.sort_array(F.collect_list(F.struct("hour", "pct")))["pct"].alias(
                "profile"
            ),
            F.avg("pct").alias("mean_pct"),
        )
        .filter(F.size("profile") == HOURS_PER_DAY)
    )


def cluster_hosts(
    hours: DataFrame, store: Store, clusters: int = 4, attempts: int = 3
) -> DataFrame:
    """Run k-means on ``build_daily_profiles``, store the centroids, and return each host's cluster and distance.

    Poor initialisation can merge two patterns into one cluster, so the lowest-cost of ``attempts`` runs is used.
    """
    profiles, host_count = materialize_with_count(build_daily_profiles(hours))
    if host_count:
        features = profiles.withColumn("features", array_to_vector(F.col("profile")))
        # The default block solver fails when there are fewer distinct profiles than clusters.
        kmeans = KMeans(
            k=clusters, maxIter=100, solver="row", predictionCol="cluster_id"
        )
        models = [kmeans.setSeed(seed).fit(features) for seed in range(attempts)]
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(features)
    else:
        assignments = profiles.withColumn("cluster_id", F.lit(0))

    centroid = F.array(
        *(F.avg(F.get("profile", hour)) for hour in range(HOURS_PER_DAY))
    )
    centroids = assignments.groupBy("cluster_id").agg(
        centroid.alias("centre"), F.count("*").alias("hosts")
    )
    with store.transaction():
        centroids = store.replace(CENTROIDS_TABLE, centroids)
    distance = F.expr(
        "sqrt(aggregate(zip_with(profile, centre, (a, b) -> pow(a - b, 2)), 0D, (sum, d) -> sum + d))"
    )
    with_centroids = salted_join(
        assignments, centroids, ["cluster_id"], spread_by=["hostid"]
    )
    return with_centroids.select(
        "hostid", "mean_pct", "cluster_id", distance.alias("distance")
    )

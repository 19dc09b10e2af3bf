"""Cluster sensors by their daily temperature profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, broadcast, count, expr, lit, size

from degreewatch.functions.times import utc_hour
from degreewatch.operators.quantiles import compute_medians
from degreewatch.plans.inputs import load_history_temperatures
from degreewatch.session import materialize, new_work_dir
from degreewatch.sinks.tables import VersionedTable

HOURS = range(24)
MEAN_PROFILES = "cluster_id INT, sensor_count BIGINT, mean_profile ARRAY<DOUBLE>"


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Build a ``profile`` of mean-centred hourly medians for each key with data for all 24 hours.

    Centring keeps only the daily shape, so a stable freezer and a stable office look alike.
    """
    by_hour = readings.withColumn("hour_of_day", utc_hour("ts"))
    return (
        compute_medians(by_hour, ["record_key", "hour_of_day"], "temperature")
        .groupBy("record_key")
        .agg(
            expr("sort_array(collect_list(struct(hour_of_day, median))) AS hours"),
            avg("median").alias("level"),
        )
        .where(size("hours") == len(HOURS))
        .selectExpr(
            "record_key", "transform(hours, entry -> entry.median - level) AS profile"
        )
    )


def assign_clusters(profiles: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Assign each profile a ``cluster_id`` using k-means."""
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", lit(0))
    features = profiles.withColumn("features", array_to_vector("profile"))
    # Unlike the default solver, the row solver handles fewer distinct profiles than clusters.
    kmeans = KMeans(
        k=clusters, seed=seed, maxIter=100, solver="row", predictionCol="cluster_id"
    )
    return kmeans.fit(features).transform(features).drop("features")


def daily_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clusters: int = 4,
    seed: int = 1,
) -> DataFrame:
    """Cluster sensors by daily profile and return each one's squared distance to its centroid.

    The centroids are written to the ``mean_profiles`` table.
    """
    profiles = materialize(
        build_daily_profiles(load_history_temperatures(spark, data_dir))
    )
    clustered = assign_clusters(profiles, clusters, seed)

    output_dir = output or new_work_dir(spark, "profiles")
    centroids = VersionedTable(spark, f"{output_dir}/mean_profiles", MEAN_PROFILES)
    mean_profile = array(*(expr(f"avg(profile[{hour}])") for hour in HOURS))
    centroids.replace(
        clustered.groupBy("cluster_id").agg(
            count("*").alias("sensor_count"), mean_profile.alias("mean_profile")
        )
    )
    squared_distance = " + ".join(
        f"pow(profile[{hour}] - mean_profile[{hour}], 2)" for hour in HOURS
    )
    # Safe to broadcast: there is at most one row per cluster.
    return clustered.join(broadcast(centroids.read()), "cluster_id", "left").selectExpr(
        "record_key", "cluster_id", f"{squared_distance} AS squared_distance"
    )

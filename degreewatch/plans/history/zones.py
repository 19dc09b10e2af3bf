"""Group sensors into thermal zones by temperature correlation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from degreewatch.operators.correlation import find_correlated_components
from degreewatch.plans.history.climate import compute_hourly_means
from degreewatch.plans.inputs import load_history_temperatures
from degreewatch.sources.tables import read_table


def find_zones(
    readings: DataFrame,
    sensors: DataFrame,
    min_shared_hours: int = 24,
    min_correlation: float = 0.8,
) -> DataFrame:
    """Assign every registered sensor to a zone.

    Two sensors at the same site share an edge if their hourly means are strongly correlated. Each
    connected component is a zone, identified by its smallest key. A sensor with no edges forms its
    own zone.
    """
    series = compute_hourly_means(readings).selectExpr(
        "record_key AS node", "unix_seconds(hour_start) AS slot", "temperature AS value"
    )
    sites = sensors.selectExpr("record_key AS node", "site_id AS group_id").dropna()
    components = find_correlated_components(
        series, sites, min_shared_hours, min_correlation
    )
    zone_sizes = components.groupBy(col("root").alias("zone_key")).agg(
        expr("count(*) + 1 AS members")
    )
    return (
        sensors.join(
            components.withColumnRenamed("node", "record_key"), "record_key", "left"
        )
        .withColumn("zone_key", coalesce("root", "record_key"))
        .join(zone_sizes, "zone_key", "left")
        .selectExpr(
            "record_key", "site_id", "zone_key", "coalesce(members, 1) AS zone_size"
        )
    )


def thermal_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensors with correlated temperatures so that their alerts can be handled together."""
    return find_zones(
        load_history_temperatures(spark, data_dir),
        read_table(spark, data_dir, "sensors"),
    )

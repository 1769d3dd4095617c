"""Cluster locations into types based on their statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildclime.operators.clustering import k_means
from wildclime.schemas import Table
from wildclime.scratch import materialize
from wildclime.store import Store

FEATURE_SCALING = Table(
    "feature_scaling", feature="string", mean="double", deviation="double"
)
CLUSTER_MEANS = Table(
    "cluster_means", cluster_id="int", feature="string", mean="double"
)

# A standard deviation below this is treated as rounding error in a constant feature.
_CONSTANT_FEATURE_TOLERANCE = 1e-12


def cluster_by_stats(
    store: Store, stats: DataFrame, num_clusters: int = 5
) -> DataFrame:
    """Run k-means on the location statistics and add ``cluster_id`` and ``distance``.

    Rows containing nulls are dropped. Each feature's scaling parameters and the cluster centroids
    (in standardized units) are written to the store.
    """
    features = {
        "warmth": F.col("avg_temp"),
        "richness": F.log1p("species_count"),
        "warming": F.col("recent_temp_anomaly"),
        "windiness": F.col("avg_wind_speed"),
    }
    feature_names = list(features)
    features_df = materialize(stats.dropna().withColumns(features))
    scaling = (
        features_df.unpivot([], feature_names, "feature", "value")
        .groupBy("feature")
        .agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("deviation"))
    )
    store.replace(FEATURE_SCALING, scaling)
    scaled = {
        name: (
            (F.col(name) - mean) / stddev
            if stddev > _CONSTANT_FEATURE_TOLERANCE
            else F.lit(0.0)
        )
        for name, mean, stddev in store.read(FEATURE_SCALING).collect()
    }
    clustered = k_means(
        features_df.withColumns(scaled), feature_names, "location_id", num_clusters
    )
    centroids = (
        clustered.unpivot("cluster_id", feature_names, "feature", "value")
        .groupBy("cluster_id", "feature")
        .agg(F.avg("value").alias("mean"))
    )
    store.replace(CLUSTER_MEANS, centroids)
    return clustered.drop(*feature_names)

"""Cluster active authors by their hourly activity profiles."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.operators.authors import ACTIVE_AUTHOR_THRESHOLD
from chatlens.operators.history import History
from chatlens.sources.folders import HadoopFolder
from chatlens.sources.scratch import checkpoint

NUM_CLUSTERS = 4

Centroids = dict[int, list[float]]


def hourly_profiles(
    history: History, active_above: int = ACTIVE_AUTHOR_THRESHOLD
) -> DataFrame:
    """Return the 24 hourly message ``shares`` and the ``peak_hour`` of each known, active user, across all chats."""
    hourly_counts = (
        history.with_dimensions("hour").groupBy("sender_user_id", "hour").count()
    )
    users = hourly_counts.groupBy("sender_user_id").agg(
        F.expr("sum(count) AS message_count"),
        F.expr("map_from_entries(collect_list((hour, count))) AS by_hour"),
    )
    active_users = history.of_known_senders(
        users.where(f"message_count > {active_above:d}")
    )
    shares_sql = "transform(sequence(0, 23), hour -> coalesce(by_hour[hour], 0) / message_count) AS shares"
    profiles = active_users.selectExpr(
        "sender_user_id AS user_id", "message_count", shares_sql
    )
    return profiles.withColumn(
        "peak_hour", F.expr("int(array_position(shares, array_max(shares))) - 1")
    )


def cluster_hourly_profiles(
    profiles: DataFrame, model_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Give each profile a ``cluster`` and its ``distance`` from the cluster's mean, and store ``centres.json``.

    This is k-means started from night, morning, afternoon and evening people. MLlib's estimator cannot take a
    given start; with this one the result is repeatable and never worse than that plain split. It runs until
    at most the fraction ``settled`` of authors would move, which it must reach, as every pass lowers the squared
    distances. Each pass collects only 24 means per cluster.
    """
    profiles = checkpoint(profiles)
    cluster_sql = f"int(peak_hour * {NUM_CLUSTERS} DIV 24)"
    centroids, _ = _compute_centroids(profiles, cluster_sql, cluster_sql)
    while len(centroids) > 1:
        distances = f"transform(map_entries({_centroid_map_sql(centroids)}), c -> ({_distance_sql('c.value')}, c.key))"
        nearest_sql = f"int(array_min({distances}).key)"
        next_centroids, reassigned_fraction = _compute_centroids(
            profiles, nearest_sql, cluster_sql
        )
        if reassigned_fraction <= tolerance:
            break
        cluster_sql = nearest_sql
        centroids = next_centroids

    HadoopFolder(profiles.sparkSession, model_dir).create_text(
        "centres.json", json.dumps(centroids)
    )
    distance = _distance_sql(f"{_centroid_map_sql(centroids)}[string(cluster)]")
    clustered = profiles.selectExpr("*", f"{cluster_sql} AS cluster")
    return clustered.selectExpr(
        "user_id", "message_count", "peak_hour", "cluster", f"{distance} AS distance"
    )


def _compute_centroids(
    profiles: DataFrame, cluster_sql: str, prev_cluster_sql: str
) -> tuple[Centroids, float]:
    """Return each cluster's centroid and the fraction of authors whose cluster assignment changed."""
    assigned = profiles.selectExpr(
        "shares", f"{cluster_sql} AS cluster", f"{prev_cluster_sql} AS earlier"
    )
    hourly = assigned.selectExpr(
        "cluster", "earlier", "posexplode(shares) AS (hour, share)"
    ).groupBy("cluster", "hour")
    hourly = hourly.agg(
        F.avg("share"), F.count("share"), F.expr("count_if(cluster != earlier)")
    )
    centroids, total, total_reassigned = {}, 0, 0
    for cluster_id, _, mean, size, reassigned in sorted(hourly.collect()):
        centroids.setdefault(cluster_id, []).append(mean)
        total = total + size
        total_reassigned = total_reassigned + reassigned
    return centroids, total_reassigned / max(total, 1)


def _centroid_map_sql(centroids: Centroids) -> str:
    """Build SQL for a single constant map of centroids, so Spark can reuse its generated code across iterations."""
    return f"from_json('{json.dumps(centroids)}', 'map<string, array<double>>')"


def _distance_sql(centroid: str) -> str:
    return f"sqrt(aggregate(zip_with(shares, {centroid}, (a, b) -> (a - b) * (a - b)), 0D, (total, d) -> total + d))"

"""K-means clustering of provinces by their hourly recharge profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    desc,
    expr,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    transform,
    zeroifnull,
)

from airtally.functions.times import hour_of_day
from airtally.operators import figures
from airtally.session import materialize

HOURS = 24
# Squared distances are rounded to this many decimals so ties do not depend on summation order.
_TIE_DECIMALS = 13

Centroids = list[list[float]]


def build_day_profiles(tallies: DataFrame, province_names: DataFrame) -> DataFrame:
    """Return each province's ``order_count`` and ``profile`` (share of orders by hour of day)."""
    by_hour = figures.sum_by_province(tallies, province_names, hour_of_day("minute"))
    counts = map_from_entries(collect_list(expr("(int(hour_of_day), order_count)")))
    shares = transform(
        sequence(lit(0), lit(HOURS - 1)),
        lambda hour: zeroifnull(col("counts")[hour]) / col("order_count"),
    )
    return (
        by_hour.groupBy("province")
        .agg(F.sum("order_count").alias("order_count"), counts.alias("counts"))
        .select("province", "order_count", shares.alias("profile"))
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, max_iterations: int = 100
) -> DataFrame:
    """Return each province's k-means cluster and its distance from the centroid.

    Centroids are initialized farthest-first from the highest-volume province, so results and
    cluster ids are deterministic. Only the centroids are collected to the driver.
    """
    profiles = materialize(profiles)
    centroids = _init_centroids(profiles, num_clusters)
    previous = None
    for _ in range(max_iterations):
        updated, reassigned = _update_centroids(profiles, centroids, previous)
        previous, centroids = centroids, updated
        if not reassigned:
            break
    return profiles.select(
        "province", _nearest_centroid(centroids).alias("nearest")
    ).select("province", "nearest.cluster", sqrt("nearest.squared").alias("distance"))


def _init_centroids(profiles: DataFrame, num_clusters: int) -> Centroids:
    top_province = profiles.orderBy(desc("order_count"), "province").first()
    if top_province is None:
        return [[0.0] * HOURS]
    centroids = [top_province.profile]
    while len(centroids) < num_clusters:
        distances = profiles.withColumn(
            "gap", _nearest_centroid(centroids)["tie_level"]
        )
        centroids.append(distances.orderBy(desc("gap"), "province").first().profile)
    return centroids


def _update_centroids(
    profiles: DataFrame, centroids: Centroids, previous: Centroids | None
) -> tuple[Centroids, bool]:
    """Recompute centroids as cluster means, and report whether any province changed cluster."""
    cluster = _nearest_centroid(centroids)["cluster"]
    changed = (
        cluster != _nearest_centroid(previous)["cluster"] if previous else lit(True)
    )
    mean = expr(f"array({', '.join(f'avg(profile[{hour}])' for hour in range(HOURS))})")
    groups = (
        profiles.select("profile", cluster.alias("cluster"), changed.alias("changed"))
        .groupBy("cluster")
        .agg(mean.alias("centre"), bool_or("changed").alias("changed"))
        .collect()
    )
    means = {group.cluster: group.centre for group in groups}
    updated = [
        means.get(cluster_id, centroid) for cluster_id, centroid in enumerate(centroids)
    ]
    return updated, any(group.changed for group in groups)


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return (tie_level, cluster, squared) for the nearest centroid. Ties go to the lowest id."""
    points = ", ".join(
        f"array({', '.join(f'{share!r}D' for share in c)})" for c in centroids
    )
    return expr(f"""
        array_min(transform(
            transform(array({points}), centre ->
                aggregate(zip_with(profile, centre, (a, b) -> a - b), 0D, (s, d) -> s + d * d)),
            (squared, cluster) -> named_struct(
                'tie_level', round(squared, {_TIE_DECIMALS}),
                'cluster', cluster,
                'squared', squared)))
        """)

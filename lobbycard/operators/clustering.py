"""K-means with a warm start from given cluster assignments, which MLlib does not support.

No iteration increases the sum of squared distances, so the result is never worse than the initial
assignment. The algorithm is deterministic: a rerun produces the same clusters with the same ids.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    struct,
    when,
)

Centres = Mapping[int, Sequence[float]]


def _squared_distance(feature_cols: Sequence[str], centre: Sequence[float]) -> Column:
    diffs = [
        col(feature) - float(value) for feature, value in zip(feature_cols, centre)
    ]
    return sum(diff * diff for diff in diffs)


def _nearest_centre(feature_cols: Sequence[str], centres: Centres) -> Column:
    candidates = (
        struct(
            _squared_distance(feature_cols, centre).alias("gap"),
            lit(label).alias("number"),
        )
        for label, centre in centres.items()
    )
    return array_min(array(*candidates))["number"]


def _summarise_clusters(
    points: DataFrame,
    feature_cols: Sequence[str],
    label: Column,
    previous_label: Column,
) -> list[Row]:
    """Collect each cluster's size, centre, bounds and number of reassigned points."""
    labelled = points.select(
        *feature_cols, label.alias("number"), previous_label.alias("before")
    )
    clusters = labelled.groupBy("number").agg(
        count("*").alias("size"),
        count_if(col("number") != col("before")).alias("moved"),
        array(*map(avg, feature_cols)).alias("centre"),
        array(*map(F.min, feature_cols)).alias("lows"),
        array(*map(F.max, feature_cols)).alias("highs"),
    )
    return sorted(clusters.collect())


def refine_clusters(
    points: DataFrame,
    feature_cols: Sequence[str],
    initial_label: Column,
    k: int,
    tolerance: float = 0.01,
) -> DataFrame:
    """Run k-means and add a zero-based ``cluster_id`` and the ``distance`` to the cluster centre.

    ``initial_label`` assigns each point a label below ``k``. Each iteration runs one aggregation,
    until the fraction of points that would be reassigned is at most ``tolerance``. All ``k``
    clusters are used if there are at least that many distinct points.
    """
    label, clusters = initial_label, _summarise_clusters(
        points, feature_cols, initial_label, initial_label
    )
    while clusters:
        centres = {cluster.number: cluster.centre for cluster in clusters}
        splittable = [(c.size, c.number) for c in clusters if c.lows != c.highs]
        if len(clusters) < k and splittable:
            # Reseed an empty cluster from an extreme point of the largest splittable cluster.
            largest_cluster = points.filter(label == max(splittable)[1])
            unused_label = min(set(range(k)) - set(centres))
            centres[unused_label] = largest_cluster.agg(
                F.max(struct(*feature_cols))
            ).first()[0]
        next_label = _nearest_centre(feature_cols, centres)
        next_clusters = _summarise_clusters(points, feature_cols, next_label, label)
        reassigned_fraction = sum(c.moved for c in next_clusters) / sum(
            c.size for c in next_clusters
        )
        if len(centres) == len(clusters) and reassigned_fraction <= tolerance:
            break
        label, clusters = next_label, next_clusters

    def select_by_cluster(values: Sequence[Column], data_type: str) -> Column:
        cases = (
            when(col("_label") == c.number, value) for c, value in zip(clusters, values)
        )
        return coalesce(*cases, lit(None)).cast(data_type)

    squared_distances = [
        _squared_distance(feature_cols, cluster.centre) for cluster in clusters
    ]
    return points.withColumn("_label", label).select(
        *points.columns,
        select_by_cluster([lit(cluster_id) for cluster_id in range(k)], "int").alias(
            "cluster_id"
        ),
        sqrt(select_by_cluster(squared_distances, "double")).alias("distance"),
    )

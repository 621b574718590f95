"""Cluster entities by the trajectory of their shift between channels, using k-means.

Clusters are initialized from equal-sized buckets of entities ranked by mean share rather than at random.
This makes the result deterministic under any partitioning, and never worse than the initial bucketing.
Each iteration is a single aggregation that returns one row per cluster.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from crosscurrent.operators.hot_keys import number_rows
from crosscurrent.sources.scratch import checkpoint

Centres = list[list[float]]

# Squared distances below this are treated as floating-point error.
_NOISE_TOLERANCE = 1e-28


class Clustering(NamedTuple):
    """Each entity's cluster and distance to its centre, and each cluster's size and centre."""

    members: DataFrame
    centres: DataFrame


def cluster_profiles(
    profiles: DataFrame, k: int = 4, tolerance: float = 0.01
) -> Clustering:
    """Cluster on the share columns (all but ``entity_id``), numbering clusters by ascending mean share of the centre.

    Iteration stops once the fraction of entities that would be reassigned is at most ``tolerance``.
    """
    feature_cols = profiles.drop("entity_id").columns
    mean_share = sum(F.col(name) for name in feature_cols) / len(feature_cols)
    ranked = number_rows(
        profiles.withColumn("mean_share", mean_share), [], ["mean_share", "entity_id"]
    )
    features = F.array(feature_cols)
    # Average a decimal copy of the shares so that the centres do not depend on row order.
    decimal_features = features.cast("array<decimal(18,17)>")
    points = checkpoint(
        ranked.select(
            "entity_id",
            "mean_share",
            features.alias("at"),
            decimal_features.alias("exact"),
            _run(k),
        )
    )
    assignment, centres = _run_lloyd_iterations(points, len(feature_cols), k, tolerance)

    labels_by_share = sorted(
        range(len(centres)), key=lambda label: (sum(centres[label]), centres[label])
    )
    cluster_numbers = F.lit(
        [labels_by_share.index(label) + 1 for label in range(len(centres))]
    ).cast("array<int>")
    labelled = points.withColumn("label", assignment.cast("int")).withColumn(
        "cluster_no", F.get(cluster_numbers, "label")
    )
    distance = F.sqrt(F.get(_squared_distances(centres), "label"))
    cluster_stats = labelled.groupBy("cluster_no").agg(
        F.count("*").alias("n_entities"), _centroid(len(feature_cols))
    )
    return Clustering(
        labelled.select(
            "entity_id", "mean_share", "cluster_no", distance.alias("distance")
        ),
        cluster_stats.withColumns(
            {name: F.col("centre")[index] for index, name in enumerate(feature_cols)}
        ).drop("centre"),
    )


def _run_lloyd_iterations(
    points: DataFrame, n_features: int, k: int, tolerance: float
) -> tuple[Column, Centres]:
    """Run Lloyd's algorithm from the initial buckets and return the label expression and cluster centres."""
    assignment = F.col("run")
    seeds = centres = [
        cluster.centre
        for cluster in _summarise_clusters(
            points, n_features, assignment, assignment, F.lit(0.0)
        )
    ]
    while seeds:
        sq_distances = _squared_distances(seeds)
        min_sq_distance = F.array_min(sq_distances)
        nearest = F.array_position(sq_distances, min_sq_distance) - 1
        clusters = _summarise_clusters(
            points, n_features, nearest, assignment, min_sq_distance
        )
        needs_seed = len(clusters) < k and any(
            cluster.worst_miss > _NOISE_TOLERANCE for cluster in clusters
        )
        converged = sum(c.n_moved for c in clusters) <= tolerance * sum(
            c.size for c in clusters
        )
        if converged and not needs_seed and len(clusters) == len(seeds) == len(centres):
            break
        # Drop empty clusters and reseed with the entity farthest from its nearest centre.
        assignment = (
            F.array_position(F.lit([cluster.label for cluster in clusters]), nearest)
            - 1
        )
        seeds = centres = [cluster.centre for cluster in clusters]
        if needs_seed:
            seeds = [
                *centres,
                points.orderBy(min_sq_distance.desc(), "entity_id").first().at,
            ]
    return assignment, centres


def _run(k: int) -> Column:
    """Assign each numbered row to one of ``k`` near-equal buckets, larger ones first, like a zero-based ``ntile``."""
    index = F.col("row_no") - 1
    bucket_size = F.floor(F.col("n_rows") / k)
    n_larger = F.col("n_rows") % k
    return F.greatest(
        F.floor(index / (bucket_size + 1)),
        F.floor(F.try_divide(index - n_larger, bucket_size)),
    ).alias("run")


def _squared_distances(centres: Centres) -> Column:
    def build_distance_sql(centre: list[float]) -> str:
        return " + ".join(
            f"pow(at[{index}] - {coordinate!r}D, 2)"
            for index, coordinate in enumerate(centre)
        )

    return F.expr(
        f"cast(array({', '.join(map(build_distance_sql, centres))}) as array<double>)"
    )


def _centroid(n_features: int) -> Column:
    """Return an aggregate expression for the mean feature vector."""
    return F.array(
        *[F.expr(f"double(avg(exact[{index}]))") for index in range(n_features)]
    ).alias("centre")


def _summarise_clusters(
    points: DataFrame,
    n_features: int,
    label: Column,
    previous_label: Column,
    sq_distance: Column,
) -> list[Row]:
    """Collect the size, reassignment count, maximum squared distance and centre of each non-empty cluster."""
    labelled = points.select(
        "exact",
        label.alias("label"),
        previous_label.alias("earlier"),
        sq_distance.alias("miss"),
    )
    clusters = labelled.groupBy("label").agg(
        F.count("*").alias("size"),
        F.count_if(F.col("label") != F.col("earlier")).alias("n_moved"),
        F.max("miss").alias("worst_miss"),
        _centroid(n_features),
    )
    return sorted(clusters.collect())

"""Clusters of embedding vectors around centroids, in exact integer arithmetic.

Vectors become integers first, so that neither the order of rows nor the number of tasks changes a
result. Centroids are literals of the query: each vector finds its nearest one by itself, and each
round sends only the sums of every cluster to the driver. Everything runs as built-in functions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgframe.llm.store import stored

Centroid = Sequence[int]


def whole_vectors(embeddings: DataFrame, components: int, scale: int, vector: str = "embedding") -> DataFrame:
    """``(vec_id, v)``: the integers ``floor(scale * x)`` of every vector that has exactly
    ``components`` components, none of them null, NaN or infinite. Other rows are left out."""
    x = F.transform(F.col(vector), lambda x: x.cast("double"))
    finite = F.forall(x, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.where((F.size(vector) == components) & finite)
            .select("vec_id", F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v")))


def first_centroids(vectors: DataFrame, clusters: int, seed: str) -> list[Centroid]:
    """The vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in that order. Vectors that share
    an id follow each other by their components; vectors without an id come last."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [tuple(r["v"]) for r in vectors.orderBy(place.asc_nulls_last(), "v").limit(clusters).collect()]


def _nearest(centroids: Sequence[Centroid]) -> Column:
    """``(distance, cluster)`` of the nearest centroid; on a tie the one with the smaller number."""
    def distance(centroid: Centroid) -> Column:
        literal = F.expr(f"array({', '.join(f'{x}L' for x in centroid)})")
        return F.aggregate(F.zip_with("v", literal, lambda a, b: (a - b) * (a - b)), F.lit(0).cast("long"), lambda total, x: total + x)

    return F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)]))


def move_centroids(vectors: DataFrame, centroids: Sequence[Centroid]) -> list[Centroid]:
    """Each centroid becomes the mean of the vectors nearest to it, rounded down; one without any stays."""
    sums = [F.sum(F.get("v", F.lit(i))).alias(f"sum{i}") for i in range(len(centroids[0]))]
    rows = vectors.select("v", _nearest(centroids)["cluster"].alias("cluster")).groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect()
    moved = list(centroids)
    for cluster, n, *totals in rows:  # one row for each centroid
        moved[cluster] = tuple(total // n for total in totals)
    return moved


def cluster_vectors(embeddings: DataFrame, components: int = 64, clusters: int = 16, rounds: int = 3, scale: int = 64,
                    seed: str = "1", vector: str = "embedding") -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` for every usable vector.

    ``distance`` is the squared Euclidean distance to the cluster's centroid in scaled integers,
    ``cluster_inertia`` and ``inertia`` its sums over the cluster and over all vectors. The hash is that
    of the centroid's integers joined by commas. With fewer vectors than ``clusters`` there are as many
    clusters as vectors; repeated rows count each time. A distance has to fit a long: components
    stay below 2 ** 20 at the default scale.
    """
    vectors = whole_vectors(embeddings, components, scale, vector)
    centroids = first_centroids(vectors, clusters, seed) or [(0,) * components]  # of an empty table, no row meets it
    for _ in range(rounds):
        centroids = move_centroids(vectors, centroids)
    placed = stored(vectors.select("vec_id", _nearest(centroids).alias("nearest")).select("vec_id", "nearest.cluster", "nearest.distance"), "clusters")
    inertia = [0] * len(centroids)
    for cluster, total in placed.groupBy("cluster").agg(F.sum("distance")).collect():
        inertia[cluster] = total
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    of_cluster = F.get(F.expr(f"array({', '.join(f'{x}L' for x in inertia)})"), F.col("cluster"))
    return placed.select("vec_id", "cluster", "distance", of_cluster.alias("cluster_inertia"), F.lit(sum(inertia)).cast("long").alias("inertia"),
                         F.get(F.array(*map(F.lit, hashes)), F.col("cluster")).alias("centroid_sha256"))

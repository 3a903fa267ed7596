"""K-means clustering of embeddings in whole numbers, with Spark expressions only.

Components are scaled and rounded down to integers, so every sum and distance
is exact and a run gives the same clusters however the rows are partitioned.
The centroids are a small table of bounded size (clusters x components). Each
round writes them into the plan as literals: assigning a vector needs no join
and no shuffle, and the new centroids come from sums that Spark forms in every
partition first. A group of equal vectors therefore never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlens.llm.columns import let

Centroids = list[list[int]]


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id`` and ``v``, the components as ``floor(scale * x)``, of every vector that has ``size`` finite components."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda a: F.coalesce(F.abs(a) < F.lit(float("inf")), F.lit(False)))
    rows = vectors.select("vec_id", F.when((F.size(x) == size) & finite, x).alias("x")).where("x is not null")
    return rows.select("vec_id", F.transform("x", lambda a: F.floor(a * scale)).alias("v"))


def first_centroids(vectors: DataFrame, clusters: int, seed: str) -> Centroids:
    """The vectors with the smallest SHA-256 of seed and id, in that order."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return [list(r.v) for r in vectors.orderBy(drawn, "v").limit(clusters).collect()]


def literal(numbers: list[int]) -> Column:
    """An array literal, passed as one text and turned into numbers when Spark plans the query."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<bigint>")


def product(a: Column, b: Column) -> Column:
    """Scalar product of two arrays of integers."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0).cast("long"), lambda held, x: held + x)


def nearest(v: Column, centroids: Centroids) -> Column:
    """Struct of the squared ``distance`` to the nearest centroid and its number as ``cluster``.

    As |v - c|^2 = |c|^2 - 2vc + |v|^2 and the last part is the same for every
    centroid, only the others are computed for each: as the product of
    (v, 1) and (-2c, |c|^2). The smallest struct has the smallest number among
    equally near centroids.
    """
    sides = F.array(*[literal([*(-2 * x for x in c), sum(x * x for x in c)]) for c in centroids])
    parts = let(F.concat(v, literal([1])), lambda one_more: F.transform(
        sides, lambda side, k: F.struct(product(one_more, side).alias("part"), k.alias("cluster"))))
    return let(F.array_min(parts), lambda best: F.struct((best["part"] + product(v, v)).alias("distance"), best["cluster"].alias("cluster")))


def moved(vectors: DataFrame, centroids: Centroids) -> Centroids:
    """Each centroid as the mean, rounded down, of the vectors nearest to it; one without vectors stays."""
    size = len(centroids[0])
    sums = [F.sum(F.col("v")[i].cast("decimal(20,0)")).alias(f"s{i}") for i in range(size)]
    assigned = vectors.select(nearest(F.col("v"), centroids)["cluster"].alias("cluster"), "v")
    means = {r.cluster: [int(r[f"s{i}"]) // r.n for i in range(size)] for r in assigned.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect()}
    return [means.get(k, c) for k, c in enumerate(centroids)]


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256,
                    seed: str = "2") -> tuple[DataFrame, Centroids]:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector, and the final centroids.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Left
    out are vectors that are null, have another number of components than
    ``size``, or a null or non-finite one. Equal vectors, and rows that repeat an
    id, each count and come back once per row. With fewer vectors than
    ``clusters`` there are as many centroids as vectors, and none without
    vectors. Scaled components must stay below 2^27, so that distances fit into
    64 bits; beyond, Spark's ANSI arithmetic stops with an overflow error.
    """
    whole = whole_vectors(vectors, size, scale)
    centroids = first_centroids(whole, clusters, seed)
    if not centroids:
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        centroids = moved(whole, centroids)
    found = whole.select("vec_id", nearest(F.col("v"), centroids).alias("at"))
    return found.select("vec_id", "at.cluster", "at.distance"), centroids


def with_inertia(clustered: DataFrame, centroids: Centroids) -> DataFrame:
    """Adds the summed distance of each row's cluster and of all rows, and a digest of its centroid."""
    by_cluster = dict(clustered.groupBy("cluster").agg(F.sum("distance")).collect())
    held = F.array(*[F.lit(by_cluster.get(k, 0)).cast("long") for k in range(max(len(centroids), 1))])
    written = F.array(*[F.lit(",".join(map(str, c))) for c in centroids or [[]]])
    return clustered.select(
        "*",
        F.get(held, F.col("cluster")).alias("cluster_inertia"),
        F.lit(sum(by_cluster.values())).cast("long").alias("inertia"),
        F.sha2(F.get(written, F.col("cluster")).cast("binary"), 256).alias("centroid_sha256"),
    )

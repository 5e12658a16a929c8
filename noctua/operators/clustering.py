"""Feature scaling, cluster assignment, k-means and silhouette."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = (("luminosity", "z_luminosity"), ("longitude", "z_x"), ("latitude", "z_y"))
Z_COLS = tuple(z for _, z in FEATURES)


def standardize(df: DataFrame, features=FEATURES) -> DataFrame:
    """Z-scores with the population std; a constant column scores 0.

    The means and stds are one global aggregate (a single row), cross-joined
    back: the broadcast side is bounded to one row by construction.
    """
    aggs = []
    for src, z in features:
        aggs += [F.avg(src).alias(f"_m_{z}"), F.stddev_pop(src).alias(f"_s_{z}")]
    stats = df.agg(*aggs)
    out = df.crossJoin(F.broadcast(stats))
    for src, z in features:
        m, s = F.col(f"_m_{z}"), F.col(f"_s_{z}")
        out = out.withColumn(z, F.when(s > 0, (F.col(src) - m) / s).otherwise(F.lit(0.0)))
    return out.drop(*[c for c in stats.columns])


def nearest_center(df: DataFrame, centers: DataFrame, order: str = "cid", z_cols=Z_COLS,
                   out: str = "cluster") -> DataFrame:
    """Assign each row to the nearest of a few centres (lowest number on ties).

    Centres are numbered 0..k-1 in `order`. They are gathered into one sorted
    array row (bounded by k) and broadcast; each row then picks its centre with
    array expressions, so the points are never shuffled. Also adds `_dist`,
    the Euclidean distance to the chosen centre.
    """
    packed = centers.agg(F.sort_array(F.collect_list(F.struct(order, *z_cols))).alias("_centers"))
    d2 = F.transform(F.col("_centers"), lambda c: sum(
        ((F.col(z) - c[z]) * (F.col(z) - c[z]) for z in z_cols), F.lit(0.0)))
    return (df.crossJoin(F.broadcast(packed))
            .withColumn("_d2", d2)
            .withColumn(out, (F.array_position(F.col("_d2"), F.array_min(F.col("_d2"))) - 1).cast("int"))
            .withColumn("_dist", F.sqrt(F.array_min(F.col("_d2"))))
            .drop("_centers", "_d2"))


def fixed_centers(z: DataFrame, k: int = 5, key: str = "fsq_id",
                  lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Stand-in centroids: features of the k points with the lowest key at
    distinct locations (to be numbered 0..k-1 in key order).

    Per location the smallest key is found with a partial aggregate; the k
    smallest of those are a bounded top-k.
    """
    firsts = z.groupBy(lat, lon).agg(F.min(key).alias(key)).select(key).orderBy(key).limit(k)
    return z.join(F.broadcast(firsts), key, "left_semi").select(key, *Z_COLS)


def with_fixed_clusters(df: DataFrame, k: int = 5, key: str = "fsq_id") -> DataFrame:
    """Standardize, then assign every point to the nearest fixed centre."""
    z = standardize(df)
    return nearest_center(z, fixed_centers(z, k, key), order=key).drop("_dist")


def centers_frame(spark, centers, z_cols=Z_COLS) -> DataFrame:
    """A k-row frame (cid, z...) from centre coordinates held by the driver."""
    rows = [(i, *[float(v) for v in c]) for i, c in enumerate(centers)]
    return spark.createDataFrame(rows, ["cid", *z_cols])


def lloyd_polish(z: DataFrame, centers, z_cols=Z_COLS):
    """Run Lloyd steps from `centers` until the centres stop moving.

    Each step is one assignment (a broadcast of k centres) and one grouped
    mean; only the k centres travel to the driver. Returns the final centres,
    which are then the means of the points nearest to them. Means are compared
    to 12 digits, since Spark adds them up in any order.
    """
    spark = z.sparkSession
    cur = [list(map(float, c)) for c in centers]
    while True:
        assigned = nearest_center(z, centers_frame(spark, cur, z_cols))
        means = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in z_cols]).collect()
        nxt = [list(c) for c in cur]
        for row in means:
            nxt[row["cluster"]] = [float(row[c]) for c in z_cols]
        if all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
               for old, new in zip(cur, nxt, strict=True) for a, b in zip(old, new, strict=True)):
            return nxt
        cur = nxt


def kmeans_centers(z: DataFrame, k: int = 5, seed: int = 42, starts: int = 10, max_iter: int = 100,
                   z_cols=Z_COLS, tol: float = 1e-6, rows_per_partition: int = 250_000):
    """Best of several seeded MLlib k-means fits (lowest within-cluster cost),
    polished to an exact fixed point by `lloyd_polish`. The fits run as
    concurrent jobs on the shared session; the features are cached once."""
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    # Partitions sized to the data: many small tasks per iteration would cost
    # more in scheduling than the distance work they do.
    n = z.count()
    if not n:
        return [[0.0] * len(z_cols)] * k
    parts = max(1, -(-n // rows_per_partition))
    feats = (VectorAssembler(inputCols=list(z_cols), outputCol="features").transform(z.select(*z_cols))
             .repartition(parts).persist())
    try:
        def fit(s):
            model = KMeans(k=k, seed=seed + s, maxIter=max_iter, tol=tol, featuresCol="features").fit(feats)
            summ = model.summary
            return (min(summ.clusterSizes) == 0, summ.trainingCost, s, model.clusterCenters())

        with ThreadPoolExecutor(max_workers=max(1, starts)) as pool:
            fits = list(pool.map(fit, range(starts)))
    finally:
        feats.unpersist()
    best = min(fits, key=lambda f: (f[0], f[1], f[2]))
    return lloyd_polish(z, best[3], z_cols=z_cols)


def silhouette_rows(ordered: DataFrame) -> DataFrame:
    """Per source point, s = (b - a) / max(a, b) from ordered pairs carrying
    the clusters of both ends; a point alone in its cluster scores 0."""
    per = ordered.groupBy("src", "src_cluster", "dst_cluster").agg(
        F.sum("distance").alias("_s"), F.count("*").alias("_c"))
    mean_d = F.col("_s") / F.col("_c")
    pts = per.groupBy("src").agg(
        F.max(F.when(F.col("dst_cluster") == F.col("src_cluster"), mean_d)).alias("a"),
        F.min(F.when(F.col("dst_cluster") != F.col("src_cluster"), mean_d)).alias("b"))
    s = F.when(F.col("a").isNull() | F.col("b").isNull(), F.lit(0.0)).otherwise(
        F.coalesce(F.try_divide(F.col("b") - F.col("a"), F.greatest(F.col("a"), F.col("b"))), F.lit(0.0)))
    return pts.withColumn("s", s)


def silhouette_labels(df: DataFrame) -> DataFrame:
    from noctua.functions.columns import rating
    return (df.withColumn("quality", rating("score", [(0.5, "good"), (0.3, "moderate")], "poor"))
            .withColumn("reading", rating("score", [(0.7, "Excellent"), (0.5, "Good"), (0.3, "Moderate"),
                                                    (0.0, "Weak")], "Poor")))


def cluster_distances(points: DataFrame, block, z_cols=Z_COLS, chunk: int = 512) -> DataFrame:
    """Sum of distances from each point of a block to the points of every
    cluster, and the clusters' sizes, as (src, dst_cluster, _s, _c). A point's
    distance to itself is 0, but it counts in its own cluster's size.

    `block` is a pandas frame (fsq_id, cluster, z...) of a bounded size; it is
    broadcast, and each partition of `points` adds up its distances in NumPy
    and emits one row per (block point, cluster).
    """
    import numpy as np
    import pandas as pd

    cols = list(z_cols)
    bc = points.sparkSession.sparkContext.broadcast((block["fsq_id"].to_numpy(), block[cols].to_numpy(dtype="float64")))

    def score(batches):
        ids, own = bc.value
        sums, sizes = {}, {}
        for pdf in batches:
            for cluster, part in pdf.groupby("cluster"):
                x = part[cols].to_numpy(dtype="float64")
                total = sums.setdefault(cluster, np.zeros(len(ids)))
                sizes[cluster] = sizes.get(cluster, 0) + len(x)
                for at in range(0, len(ids), chunk):
                    square = 0.0
                    for dim in range(len(cols)):
                        apart = own[at:at + chunk, dim, None] - x[None, :, dim]
                        square = square + apart * apart
                    total[at:at + chunk] += np.sqrt(square).sum(1)
        for cluster, total in sums.items():
            yield pd.DataFrame({"src": ids, "dst_cluster": np.int32(cluster), "_s": total, "_c": np.int64(sizes[cluster])})

    parts = points.select("cluster", *cols).mapInPandas(score, "src string, dst_cluster int, _s double, _c long")
    return parts.groupBy("src", "dst_cluster").agg(F.sum("_s").alias("_s"), F.sum("_c").alias("_c"))

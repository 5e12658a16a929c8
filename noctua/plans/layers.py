"""Per-point tables: anomaly flags, hotspots, map layers, features, rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from noctua.functions.columns import ALL_GROUPS, NORMAL, indicator_name
from noctua.operators import layers as L
from noctua.operators import stats as S
from noctua.operators.clustering import standardize
from noctua.operators.quantiles import exact_quantiles
from noctua.plans.inputs import (clustered_points, flag_anomalies, integrated_points, study_points)


def anomaly_flags(spark: SparkSession, folder: str, threshold: float | None = None) -> DataFrame:
    """Bright non-commercial and dark commercial places (threshold: median luminosity)."""
    df = flag_anomalies(integrated_points(spark, folder), threshold)
    return df.select("fsq_id", "category_group", "luminosity", "threshold", "high_luminosity", "anomaly_type")


def anomalous_pois(spark: SparkSession, folder: str, anomaly: str | None = None) -> DataFrame:
    """Points that are not Normal, or only those of one anomaly type."""
    df = flag_anomalies(integrated_points(spark, folder))
    cond = F.col("anomaly_type") != F.lit(NORMAL) if anomaly is None else F.col("anomaly_type") == F.lit(anomaly)
    return df.where(cond).select("fsq_id", "name", "latitude", "longitude", "category_group",
                                 "luminosity", "anomaly_type")


def hotspots(spark: SparkSession, folder: str, q: float = 0.8) -> DataFrame:
    """Points at or above the exact q-quantile of luminosity; ties all kept."""
    df = integrated_points(spark, folder)
    t = exact_quantiles(df, "luminosity", [q]).select(F.col("q0").alias("threshold"))
    return (df.crossJoin(F.broadcast(t)).where(F.col("luminosity") >= F.col("threshold"))
            .select("fsq_id", "category_group", "latitude", "longitude", "luminosity", "threshold"))


def heatmap_points(spark: SparkSession, folder: str) -> DataFrame:
    """(lat, lon, weight) of points with positive light, for a heat layer."""
    return (integrated_points(spark, folder, shared=False).where(F.col("luminosity") > 0)
            .select("fsq_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                    F.col("luminosity").alias("weight")))


def luminosity_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Intensity relative to the brightest point and its red-green colour."""
    return L.intensity(integrated_points(spark, folder)).select("fsq_id", "luminosity", "intensity", "color")


def marker_layer(spark: SparkSession, folder: str, mode: str = "category") -> DataFrame:
    """Marker colour by category, cluster or anomaly type, and a text label."""
    df = clustered_points(spark, folder)
    return df.select("fsq_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                     L.marker_color(mode).alias("color"), L.marker_label().alias("label"))


def category_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """A 0/1 indicator column per category group beside luminosity."""
    df = L.one_hot(integrated_points(spark, folder, shared=False))
    return df.select("fsq_id", "luminosity", *[indicator_name(g) for g in ALL_GROUPS])


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Z-scores (population std) of luminosity, longitude and latitude."""
    return standardize(integrated_points(spark, folder)).select("fsq_id", "z_luminosity", "z_x", "z_y")


def category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-based alphabetical code of each category group within each anomaly type."""
    pairs = flag_anomalies(integrated_points(spark, folder)).groupBy("anomaly_type", "category_group") \
        .agg(F.count("*").alias("n"))
    w = Window.partitionBy("anomaly_type").orderBy("category_group")
    return pairs.withColumn("code", (F.dense_rank().over(w) - 1).cast("int")) \
        .select("anomaly_type", "category_group", "code", "n")


def _ranked(df: DataFrame, *order) -> DataFrame:
    # The input has one row per category group or cluster (a handful), so a
    # global window is bounded.
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def category_ranking(spark: SparkSession, folder: str, order: str = "desc") -> DataFrame:
    """Category groups ranked by mean luminosity (ties by name)."""
    g = S.group_luminosity(integrated_points(spark, folder), "category_group")
    key = F.col("mean_luminosity").desc() if order == "desc" else F.col("mean_luminosity").asc()
    return _ranked(g, key, F.col("category_group")).select("rank", "category_group", "n", "mean_luminosity")


def top_categories(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k most frequent category groups and their share of all points."""
    df = integrated_points(spark, folder)
    counts = df.groupBy("category_group").agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n").alias("_t"))
    r = _ranked(counts, F.col("n").desc(), F.col("category_group")).where(F.col("rank") <= k)
    return r.crossJoin(F.broadcast(total)).select("rank", "category_group", "n",
                                                  S.pct(F.col("n"), F.col("_t")).alias("pct"))


def strongest_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Groups by the magnitude of their luminosity correlation, with the count above 0.3."""
    c = S.category_correlation(integrated_points(spark, folder)).where(F.col("r").isNotNull())
    r = _ranked(c, F.abs(F.col("r")).desc(), F.col("category_group"))
    n = c.agg(F.count_if(F.abs(F.col("r")) > 0.3).alias("n_above_03"))
    return r.crossJoin(F.broadcast(n)).select("rank", "category_group", "r",
                                              (F.col("rank") == 1).alias("is_strongest"), "n_above_03")


def cluster_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Size range and the brightest, darkest and most homogeneous clusters
    (largest single-group share); ties go to the lowest cluster id."""
    df = clustered_points(spark, folder)
    per = df.groupBy("cluster").agg(F.count("*").alias("size"), F.avg("luminosity").alias("mean"))
    comp = df.groupBy("cluster", "category_group").agg(F.count("*").alias("_c"))
    share = (comp.groupBy("cluster").agg(F.max("_c").alias("_top"), F.sum("_c").alias("_size"))
             .withColumn("share", F.col("_top") * 100.0 / F.col("_size")))
    s = per.join(share.select("cluster", "share"), "cluster")
    return s.agg(
        F.count("*").alias("n_clusters"), F.min("size").alias("min_size"), F.max("size").alias("max_size"),
        F.min_by("cluster", F.struct(-F.col("mean"), F.col("cluster"))).alias("brightest"),
        F.min_by("cluster", F.struct(F.col("mean"), F.col("cluster"))).alias("darkest"),
        F.min_by("cluster", F.struct(-F.col("share"), F.col("cluster"))).alias("most_homogeneous"),
        F.max("share").alias("homogeneity_pct"))


def sample_points(df: DataFrame, n: int, seed: int, key: str = "fsq_id") -> DataFrame:
    """At most n rows drawn uniformly without replacement, repeatably.

    Rows are ordered by a seeded hash of their key, which is independent of
    partitioning, and the first n are kept (a bounded top-n per partition)."""
    return df.orderBy(F.xxhash64(F.lit(int(seed)), F.col(key)), F.col(key)).limit(int(n))


def bounded_sample(spark: SparkSession, folder: str, n: int = 500, seed: int = 42) -> DataFrame:
    """A uniform seeded sample of at most n study points."""
    pts = study_points(spark, folder).select("fsq_id", "latitude", "longitude")
    return sample_points(pts, n, seed)


def preview_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n integrated points with the smallest fsq_id."""
    top = integrated_points(spark, folder, shared=False).select("fsq_id", "name", "category_group", "luminosity") \
        .orderBy("fsq_id").limit(int(n))
    return _ranked(top, F.col("fsq_id")).select("rank", "fsq_id", "name", "category_group", "luminosity")

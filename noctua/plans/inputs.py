"""The shared inputs of the jobs: study points, integrated points, anomaly
flags and stand-in clusters, built from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noctua.functions.columns import anomaly_type, category_group, light_zone
from noctua.operators import places as P
from noctua.operators import raster as R
from noctua.operators.clustering import with_fixed_clusters
from noctua.operators.quantiles import exact_quantiles
from noctua.session import materialize
from noctua.sources.tables import Tables

DEFAULT_AREA = 1
DEFAULT_YEAR = 2023


def tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def box_of(t: Tables, area_id: int = DEFAULT_AREA) -> P.Box:
    return P.read_box(t.study_areas, area_id)


def study_points(spark: SparkSession, folder: str, area_id: int = DEFAULT_AREA) -> DataFrame:
    """Current places that are valid points in the study box."""
    t = tables(spark, folder)
    return P.study_points(t.places, box_of(t, area_id))


def with_luminosity(points: DataFrame, t: Tables, box, year: int = DEFAULT_YEAR) -> DataFrame:
    """Locate each point's pixel and attach `value` (NULL when missing, NaN or
    nodata) and `luminosity` (value, or 0). With a box (or a list of boxes),
    only pixels of the boxes' windows (padded by one cell) are read and
    shuffled."""
    scene_set, small = R.scene_catalog(t.light_tiles, year)
    located = R.locate(points, scene_set, small=small)
    if box is not None:
        boxes = box if isinstance(box, (list, tuple)) else [box]
        windows = R.with_window(scene_set, boxes[0], pad=1)
        for b in boxes[1:]:
            windows = windows.unionByName(R.with_window(scene_set, b, pad=1))
        pix = R.pixel_table(t.light_pixels, windows, window=True, small=small)
    else:
        pix = R.pixel_table(t.light_pixels, scene_set, small=small)
    return (R.sample_points(located, pix)
            .withColumn("luminosity", F.coalesce(F.col("value"), F.lit(0.0))))


def integrated_points(spark: SparkSession, folder: str, area_id: int = DEFAULT_AREA,
                      year: int = DEFAULT_YEAR, shared: bool = True) -> DataFrame:
    """Study points with category_group, pixel key, value, luminosity and zone.

    With shared=True (for jobs that read the points more than once) the
    result is written once under the checkpoint folder and read back.
    """
    t = tables(spark, folder)
    out = integrate_places(t.places, t, area_id, year)
    return materialize(out, "integrated_points") if shared else out


def integrate_places(places: DataFrame, t: Tables, area_id: int = DEFAULT_AREA, year: int = DEFAULT_YEAR) -> DataFrame:
    """The study points among any place rows, with their light and category group."""
    box = box_of(t, area_id)
    pts = P.study_points(places, box).withColumn("category_group", category_group("category_name"))
    return with_luminosity(pts, t, box, year).withColumn("zone", light_zone("value"))


def flag_anomalies(df: DataFrame, threshold: float | None = None) -> DataFrame:
    """Add threshold, high_luminosity (strictly above) and anomaly_type.

    The default threshold is the exact median of all rows, a one-row result
    cross-joined back (a broadcast of one row).
    """
    if threshold is None:
        t = exact_quantiles(df, "luminosity", [0.5]).select(F.col("q0").alias("threshold"))
        out = df.crossJoin(F.broadcast(t))
    else:
        out = df.withColumn("threshold", F.lit(float(threshold)))
    return (out.withColumn("high_luminosity", F.col("luminosity") > F.col("threshold"))
            .withColumn("anomaly_type", anomaly_type("high_luminosity", "category_group")))


def flagged_points(spark: SparkSession, folder: str, threshold: float | None = None,
                   area_id: int = DEFAULT_AREA, year: int = DEFAULT_YEAR) -> DataFrame:
    return materialize(flag_anomalies(integrated_points(spark, folder, area_id, year), threshold))


def clustered_points(spark: SparkSession, folder: str, area_id: int = DEFAULT_AREA,
                     year: int = DEFAULT_YEAR, k: int = 5) -> DataFrame:
    """Integrated points with stand-in clusters and anomaly flags.

    The stand-in clusters make every cluster statistic reproducible: centres
    are the standardized features of the k lowest-id points at distinct
    locations, and each point takes the nearest centre.
    """
    pts = integrated_points(spark, folder, area_id, year)
    return materialize(flag_anomalies(with_fixed_clusters(pts, k)))

"""Jobs over light scenes: scan, clip, zones, statistics, quality, sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noctua.operators import raster as R
from noctua.operators.quantiles import exact_quantiles
from noctua.operators.stats import pct
from noctua.plans.inputs import (DEFAULT_AREA, DEFAULT_YEAR, box_of, integrated_points, study_points,
                                 tables, with_luminosity)
from noctua.session import materialize

RASTER_PROBS = (("median", 0.5), ("p10", 0.1), ("p25", 0.25), ("p75", 0.75),
                ("p90", 0.9), ("p95", 0.95), ("p99", 0.99))


def raster_scan(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """One row per distinct cell of the year's scenes, NaN and nodata as NULL, grid spec kept."""
    t = tables(spark, folder)
    sc, small = R.scene_catalog(t.light_tiles, year)
    cells = R.pixel_table(t.light_pixels, sc, small=small)
    grid = sc.select("tile_id", *R.GRID_COLS)
    return cells.join(R.small_side(grid, known_small=small), "tile_id")


def clipped(spark: SparkSession, folder: str, area_id: int = DEFAULT_AREA, year: int = DEFAULT_YEAR) -> DataFrame:
    t = tables(spark, folder)
    sc, small = R.scene_catalog(t.light_tiles, year)
    return R.clip(sc, t.light_pixels, box_of(t, area_id), small=small)


def raster_clip(spark: SparkSession, folder: str, area_id: int = DEFAULT_AREA,
                year: int = DEFAULT_YEAR) -> DataFrame:
    """Cells of each scene's whole-cell window over the box; value NULL where
    the cell centre lies outside. Fails when the box meets no scene."""
    return clipped(spark, folder, area_id, year).select(
        "tile_id", "px_row", "px_col", "value", "win_west", "win_north")


def luminosity_zones(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Light zone 1..5 of every distinct cell of the year (0 for NULL)."""
    t = tables(spark, folder)
    cells = R.scene_pixels(t, year)
    return R.zones(cells)


def value_stats(df: DataFrame, value: str = "value", exact: bool = True) -> DataFrame:
    """count, min, max, mean, population std, sum and quantiles of non-NULL values."""
    v = F.col(value)
    base = df.agg(F.count(v).alias("count"), F.min(v).alias("min"), F.max(v).alias("max"),
                  F.avg(v).alias("mean"), F.stddev_pop(v).alias("std"), F.sum(v).alias("sum"))
    probs = [p for _, p in RASTER_PROBS]
    if exact:
        q = exact_quantiles(df.where(v.isNotNull()), value, probs)
    else:
        # The sketch returns the value at rank ceil(p n), counted from 1; ask for the one nearest p (n - 1) from 0.
        n = df.agg(F.count(v)).first()[0]
        near = [(round(p * (n - 1)) + 0.5) / n for p in probs] if n else probs
        q = df.agg(F.percentile_approx(v, near, 10000).alias("_q"))
        q = q.select(*[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])
    named = q.select(*[F.col(f"q{i}").alias(name) for i, (name, _) in enumerate(RASTER_PROBS)])
    return base.crossJoin(named)


def raster_stats(spark: SparkSession, folder: str, area_id: int = DEFAULT_AREA,
                 year: int = DEFAULT_YEAR) -> DataFrame:
    """Statistics with exact quantiles of the valid values of the clipped window."""
    s = value_stats(clipped(spark, folder, area_id, year))
    return s.select("count", "min", "max", "mean", "std", "median", "sum",
                    "p10", "p25", "p75", "p90", "p95", "p99")


def raster_stats_approx(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Statistics of all valid pixels of a year; quantiles from a sketch whose
    rank error is at most 0.0001 n (accuracy 10000)."""
    t = tables(spark, folder)
    cells = materialize(R.scene_pixels(t, year).select("value"), "pixel_values")
    s = value_stats(cells, exact=False)
    return s.select("count", "min", "max", "mean", "std", "sum", "median",
                    "p10", "p25", "p75", "p90", "p95", "p99")


def raster_quality(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per scene: cells, valid cells, coverage, value statistics and counts of
    zero, negative and above-100 values."""
    t = tables(spark, folder)
    cells = R.scene_pixels(t, year)
    v = F.col("value")
    return (cells.groupBy("tile_id")
            .agg(F.count("*").alias("total"), F.count(v).alias("valid"),
                 F.min(v).alias("min"), F.max(v).alias("max"), F.avg(v).alias("mean"),
                 F.stddev_pop(v).alias("std"), F.count_if(v == 0).alias("n_zero"),
                 F.count_if(v < 0).alias("n_negative"), F.count_if(v > 100).alias("n_above_100"))
            .withColumn("coverage_pct", pct(F.col("valid"), F.col("total")))
            .select("tile_id", "total", "valid", "coverage_pct", "min", "max", "mean", "std",
                    "n_zero", "n_negative", "n_above_100"))


def zone_pixel_counts(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Cells and mean value per light zone of the year, with each zone's share."""
    z = luminosity_zones(spark, folder, year)
    per = z.groupBy("zone").agg(F.count("*").alias("n_pixels"), F.avg("value").alias("mean_value"))
    total = per.agg(F.sum("n_pixels").alias("_all"))
    return per.crossJoin(F.broadcast(total)).select(
        "zone", "n_pixels", "mean_value", pct(F.col("n_pixels"), F.col("_all")).alias("pct"))


def coverage_check(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Whether the study points' extent lies inside the year's scene bounds."""
    t = tables(spark, folder)
    pts = study_points(spark, folder).agg(
        F.min("longitude").alias("min_lon"), F.max("longitude").alias("max_lon"),
        F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"))
    rb = R.scenes(t.light_tiles, year).agg(
        F.min("west").alias("r_west"), F.max("east").alias("r_east"),
        F.min("south").alias("r_south"), F.max("north").alias("r_north"))
    inside = ((F.col("r_west") <= F.col("min_lon")) & (F.col("max_lon") <= F.col("r_east"))
              & (F.col("r_south") <= F.col("min_lat")) & (F.col("max_lat") <= F.col("r_north")))
    return pts.crossJoin(rb).withColumn("inside", F.when(F.col("min_lon").isNotNull(), inside))


def raster_sample_raw(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Cell and value of the pixel holding each study point; NULL where none or nodata."""
    t = tables(spark, folder)
    box = box_of(t)
    pts = study_points(spark, folder)
    return with_luminosity(pts, t, box, year).select("fsq_id", "tile_id", "px_row", "px_col", "value")


def raster_sample_filled(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Luminosity of each study point: its pixel value, or 0."""
    return integrated_points(spark, folder, year=year, shared=False).select("fsq_id", "category_name", "luminosity")


def category_presence_grid(spark: SparkSession, folder: str, area_id: int = DEFAULT_AREA,
                           year: int = DEFAULT_YEAR) -> DataFrame:
    """Points burnt into the window's cells, one layer per category group:
    presence (always 1) and point count per occupied cell."""
    t = tables(spark, folder)
    sc, small = R.scene_catalog(t.light_tiles, year)
    win = R.with_window(sc, box_of(t, area_id)).select("tile_id", "r0", "r1", "c0", "c1")
    pts = integrated_points(spark, folder, area_id, year).where(F.col("tile_id").isNotNull())
    inside = F.col("px_row").between(F.col("r0"), F.col("r1")) & F.col("px_col").between(F.col("c0"), F.col("c1"))
    return (pts.join(R.small_side(win, known_small=small), "tile_id").where(inside)
            .groupBy("category_group", "tile_id", "px_row", "px_col")
            .agg(F.count("*").alias("poi_count"))
            .select("category_group", "tile_id", "px_row", "px_col", F.lit(1).alias("present"), "poi_count"))

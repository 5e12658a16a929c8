"""Descriptive jobs over the integrated points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from noctua.functions.columns import (HIGH_NON_COMMERCIAL, KM_PER_DEGREE, LOW_COMMERCIAL, NORMAL,
                                     category_group, rating)
from noctua.operators import places as P
from noctua.operators import raster as R
from noctua.operators import stats as S
from noctua.operators.joins import local_copy, region_join
from noctua.operators.quantiles import exact_quantiles, weighted_medians
from noctua.plans.inputs import (DEFAULT_AREA, DEFAULT_YEAR, box_of, clustered_points, flagged_points,
                                 integrated_points, study_points, tables, with_luminosity)
from noctua.session import materialize


def bright_place_types(spark: SparkSession, folder: str, area_id: int = DEFAULT_AREA,
                       year: int = DEFAULT_YEAR) -> DataFrame:
    """Which kinds of places stand in the brightest parts: count, mean and
    exact median luminosity per category group of the study points."""
    pts = integrated_points(spark, folder, area_id, year, shared=False)
    return (pts.groupBy("category_group")
            .agg(F.count("*").alias("n"),
                 F.avg("luminosity").alias("mean_luminosity"),
                 F.median("luminosity").alias("median_luminosity")))


def category_luminosity(spark: SparkSession, folder: str, level: str = "group") -> DataFrame:
    """Count, mean and exact median luminosity per category group ('group') or
    per stored category name ('name'; null is its own category)."""
    col = {"group": "category_group", "name": "category_name"}[level]
    pts = integrated_points(spark, folder, shared=False)
    return (S.group_luminosity(pts, col)
            .select(F.lit(level).alias("level"), F.col(col).alias("category"),
                    "n", "mean_luminosity", "median_luminosity"))


def luminosity_describe(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of luminosity."""
    return S.describe(integrated_points(spark, folder, shared=False), "luminosity")


def poi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Size, distinct category names and groups, coordinate ranges of the study points."""
    return poi_summary_of(study_points(spark, folder).withColumn("category_group", category_group("category_name")))


def poi_summary_of(pts: DataFrame) -> DataFrame:
    return pts.agg(F.count("*").alias("n"),
                   F.countDistinct("category_name").alias("n_category_names"),
                   F.countDistinct("category_group").alias("n_groups"),
                   F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
                   F.min("longitude").alias("min_lon"), F.max("longitude").alias("max_lon"))


def spatial_extent_of(pts: DataFrame) -> DataFrame:
    """Bounding box; width along the southern edge at 111 km per degree."""
    b = pts.agg(F.min("longitude").alias("min_lon"), F.min("latitude").alias("min_lat"),
                F.max("longitude").alias("max_lon"), F.max("latitude").alias("max_lat"))
    return (b.withColumn("width_km", (F.col("max_lon") - F.col("min_lon")) * F.lit(KM_PER_DEGREE)
                         * F.cos(F.radians("min_lat")))
            .withColumn("height_km", (F.col("max_lat") - F.col("min_lat")) * F.lit(KM_PER_DEGREE)))


def spatial_extent(spark: SparkSession, folder: str) -> DataFrame:
    return spatial_extent_of(study_points(spark, folder))


def value_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of points by category group, cluster and anomaly type."""
    return S.distribution(clustered_points(spark, folder), ["category_group", "cluster", "anomaly_type"])


def cluster_profile_of(df: DataFrame, digits: int = 3) -> DataFrame:
    return df.groupBy("cluster").agg(
        F.count("*").alias("n"),
        F.bround(F.avg("luminosity"), digits).alias("mean"),
        F.bround(F.stddev_samp("luminosity"), digits).alias("std"),
        F.bround(F.median("luminosity"), digits).alias("median"),
        S.mode_of("category_group").alias("modal_group"))


def cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per cluster: size, mean, sample std, median (3 decimals) and modal group."""
    return cluster_profile_of(clustered_points(spark, folder))


def anomaly_profile_of(df: DataFrame) -> DataFrame:
    return df.groupBy("anomaly_type").agg(
        F.count("*").alias("n"), F.avg("luminosity").alias("mean_luminosity"),
        F.median("luminosity").alias("median_luminosity"),
        S.mode_of("category_group").alias("dominant_group"))


def anomaly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per anomaly type: count, mean and median luminosity, dominant group."""
    return anomaly_profile_of(flagged_points(spark, folder))


def anomaly_rate_of(df: DataFrame) -> DataFrame:
    a = df.agg(F.count_if(F.col("anomaly_type") != F.lit(NORMAL)).alias("n_anomalies"),
               F.count("*").alias("n_total"))
    rate = S.pct(F.col("n_anomalies"), F.col("n_total"))
    return (a.withColumn("rate_pct", rate)
            .withColumn("rating", rating("rate_pct", [(20.0, "High"), (10.0, "Moderate")], "Low")))


def anomaly_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Number and share of points that are not Normal, rated High/Moderate/Low."""
    return anomaly_rate_of(flagged_points(spark, folder))


def cluster_anomaly_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Points by cluster and anomaly type, zero-filled (pivot on known types)."""
    df = clustered_points(spark, folder)
    names = {NORMAL: "normal", HIGH_NON_COMMERCIAL: "high_light_non_commercial",
             LOW_COMMERCIAL: "low_light_commercial"}
    aggs = [F.count_if(F.col("anomaly_type") == F.lit(t)).alias(c) for t, c in names.items()]
    return df.groupBy("cluster").agg(*aggs)


def cluster_composition(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each category group within each cluster (0 when absent)."""
    df = clustered_points(spark, folder)
    counts = df.groupBy("cluster", "category_group").agg(F.count("*").alias("_c"))
    sizes = counts.groupBy("cluster").agg(F.sum("_c").alias("_size"))
    groups = counts.select("category_group").distinct()
    grid = sizes.crossJoin(groups)
    return (grid.join(counts, ["cluster", "category_group"], "left")
            .select("cluster", "category_group",
                    S.pct(F.coalesce(F.col("_c"), F.lit(0)), F.col("_size")).alias("pct")))


def luminosity_histogram(spark: SparkSession, folder: str, source: str = "points",
                         bins: int | None = None, year: int = DEFAULT_YEAR) -> DataFrame:
    """Equal-width histogram of point luminosity (30 bins) or valid pixel values (50 bins)."""
    if source == "points":
        vals = integrated_points(spark, folder, year=year).select(F.col("luminosity").alias("v"))
        k = bins or 30
    elif source == "pixels":
        t = tables(spark, folder)
        vals = R.scene_pixels(t, year).select(F.col("value").alias("v"))
        k = bins or 50
    else:
        raise ValueError("source must be 'points' or 'pixels'")
    return S.histogram(vals, "v", k).select(F.lit(source).alias("source"), "bin", "left", "right",
                                            "count", "density")


def category_histogram(spark: SparkSession, folder: str, bins: int = 30) -> DataFrame:
    """Luminosity histogram per category group on shared edges."""
    pts = integrated_points(spark, folder)
    return S.histogram(pts, "luminosity", bins, by="category_group").select(
        "category_group", "bin", "left", "right", "count")


def box_stats(spark: SparkSession, folder: str, grouped_by: str = "category_group") -> DataFrame:
    """Quartiles, whiskers and outliers of luminosity per category group or cluster."""
    if grouped_by == "cluster":
        df = clustered_points(spark, folder)
    elif grouped_by == "category_group":
        df = integrated_points(spark, folder)
    else:
        raise ValueError("grouped_by must be 'category_group' or 'cluster'")
    b = S.box_stats(df, "luminosity", grouped_by)
    return b.select(F.lit(grouped_by).alias("grouped_by"), F.col(grouped_by).cast("string").alias("grp"),
                    "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "n_outliers")


def luminosity_kde(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density of luminosity at 100 even steps."""
    return S.kde(integrated_points(spark, folder), "luminosity").select("step", "x", "density")


def category_violin(spark: SparkSession, folder: str) -> DataFrame:
    """Per category group: its own density curve, mean and median."""
    return S.kde(integrated_points(spark, folder), "luminosity", by="category_group").select(
        "category_group", "step", "x", "density", "mean", "median")


def zero_luminosity(spark: SparkSession, folder: str) -> DataFrame:
    """Points with luminosity exactly 0, and those among all without a valid pixel."""
    df = integrated_points(spark, folder, shared=False)
    a = df.agg(F.count_if(F.col("luminosity") == 0).alias("n_zero"),
               F.count_if(F.col("value").isNull()).alias("n_no_pixel"),
               F.count("*").alias("n_total"))
    return a.withColumn("zero_pct", S.pct(F.col("n_zero"), F.col("n_total")))


def category_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of each group's indicator with luminosity, with labels."""
    return S.category_correlation(integrated_points(spark, folder))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation matrix of luminosity and group indicators as (a, b, r) rows."""
    return S.correlation_matrix(integrated_points(spark, folder))


def mann_whitney(spark: SparkSession, folder: str) -> DataFrame:
    """Rank-sum test of each group's luminosity against all other points."""
    return S.mann_whitney(integrated_points(spark, folder))


def longitude_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line and Pearson r of luminosity on longitude."""
    return S.linear_trend(integrated_points(spark, folder, shared=False), "longitude", "luminosity")


def centroid_distance_of(df: DataFrame) -> DataFrame:
    c = df.agg(F.avg("longitude").alias("_cx"), F.avg("latitude").alias("_cy"))
    dx = F.col("longitude") - F.col("_cx")
    dy = F.col("latitude") - F.col("_cy")
    return df.crossJoin(F.broadcast(c)).withColumn("distance", F.sqrt(dx * dx + dy * dy)).drop("_cx", "_cy")


def centroid_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Degree distance of each point from the mean coordinate."""
    return centroid_distance_of(integrated_points(spark, folder)).select("fsq_id", "luminosity", "distance")


def distance_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Whether luminosity rises or falls with distance from the centre."""
    t = S.linear_trend(centroid_distance_of(integrated_points(spark, folder)), "distance", "luminosity")
    r = F.col("r")
    return t.withColumn("trend", F.when(r.isNull(), F.lit(None).cast("string"))
                        .when((F.abs(r) > 0.3) & (r < 0), "decreases")
                        .when((F.abs(r) > 0.3) & (r > 0), "increases").otherwise("none"))


def zone_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Points of each category group in each light zone, with shares."""
    df = integrated_points(spark, folder)
    c = df.groupBy("zone", "category_group").agg(F.count("*").alias("n"))
    zt = c.groupBy("zone").agg(F.sum("n").alias("_z"))
    gt = c.groupBy("category_group").agg(F.sum("n").alias("_g"))
    return (c.join(zt, "zone").join(gt, "category_group")
            .select("zone", "category_group", "n", S.pct(F.col("n"), F.col("_z")).alias("pct_of_zone"),
                    S.pct(F.col("n"), F.col("_g")).alias("pct_of_group")))


def area_category_luminosity(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Count, mean and median luminosity per category group for every study area.

    Places are matched to every box holding them with a bucketed join against the
    size-checked area table and counted per cell before they meet the pixels, so a
    crowded cell is one row and the plan is the same for any number of areas."""
    t = tables(spark, folder)
    scenes, few = R.scene_catalog(t.light_tiles, year)
    pts = P.valid_current_places(t.places).select("latitude", "longitude", category_group("category_name").alias("category_group"))
    areas, small = local_copy(t.study_areas.select(
        "area_id", F.col("south").alias("_s"), F.col("north").alias("_n"), F.col("west").alias("_w"), F.col("east").alias("_e")))

    def inside(p, r):
        return (p("latitude") >= r("_s")) & (p("latitude") <= r("_n")) & \
               (p("longitude") >= r("_w")) & (p("longitude") <= r("_e"))

    hits = region_join(R.locate(pts, scenes, small=few), areas, lat="latitude", lon="longitude", south="_s", north="_n",
                       west="_w", east="_e", condition=inside, broadcast=small)
    cell = ["tile_id", "px_row", "px_col"]
    counts = hits.groupBy("area_id", "category_group", *cell).agg(F.count("*").alias("n"))
    lit = counts.join(R.pixel_table(t.light_pixels, scenes, small=few), cell, "left")
    return weighted_medians(lit.withColumn("luminosity", F.coalesce("value", F.lit(0.0))),
                            ["area_id", "category_group"], "luminosity", "n").select(
        "area_id", "category_group", "n", F.col("mean").alias("mean_luminosity"), F.col("median").alias("median_luminosity"))


def locality_light_profile(spark: SparkSession, folder: str, area_id: int = DEFAULT_AREA,
                           year: int = DEFAULT_YEAR) -> DataFrame:
    """Brightest neighbourhoods: per locality of the study points, the count,
    mean and exact median luminosity and the share of points in the two
    brightest zones (4 and 5). Null localities form their own row."""
    pts = integrated_points(spark, folder, area_id, year, shared=False)
    return pts.groupBy("locality").agg(
        F.count("*").alias("n"), F.avg("luminosity").alias("mean_luminosity"),
        F.median("luminosity").alias("median_luminosity"),
        S.pct(F.count_if(F.col("zone") >= 4), F.count("*")).alias("bright_pct"))


def category_light_change(spark: SparkSession, folder: str, area_id: int = DEFAULT_AREA,
                          before: int = 2022, after: int = 2023) -> DataFrame:
    """Change of light between two scene years at the same study points, per
    category group: mean luminosity in each year, the difference, and how
    many points became brighter or darker."""
    t = tables(spark, folder)
    box = box_of(t, area_id)
    pts = P.study_points(t.places, box).withColumn("category_group", category_group("category_name")) \
        .select("fsq_id", "latitude", "longitude", "category_group")
    a = with_luminosity(pts, t, box, before).select("fsq_id", "category_group", F.col("luminosity").alias("_a"))
    b = with_luminosity(pts, t, box, after).select("fsq_id", F.col("luminosity").alias("_b"))
    both = a.join(b, "fsq_id")
    return both.groupBy("category_group").agg(
        F.count("*").alias("n"), F.avg("_a").alias("mean_before"), F.avg("_b").alias("mean_after"),
        (F.avg("_b") - F.avg("_a")).alias("mean_change"),
        F.count_if(F.col("_b") > F.col("_a")).alias("n_brighter"),
        F.count_if(F.col("_b") < F.col("_a")).alias("n_darker"))


def anomaly_localities(spark: SparkSession, folder: str) -> DataFrame:
    """Where to send field checks: localities ranked by their share of points whose
    light does not fit their category, with the mean position of those points.
    Points without a locality count for the threshold but get no row."""
    df = flagged_points(spark, folder).where(F.regexp_like("locality", F.lit(r"\S")))
    odd = F.col("anomaly_type") != NORMAL
    per = df.groupBy("locality").agg(
        F.count("*").alias("n_points"), F.count_if(F.col("anomaly_type") == HIGH_NON_COMMERCIAL).alias("n_bright"),
        F.count_if(F.col("anomaly_type") == LOW_COMMERCIAL).alias("n_dark"),
        F.avg(F.when(odd, F.col("latitude"))).alias("latitude"), F.avg(F.when(odd, F.col("longitude"))).alias("longitude"))
    per = per.withColumn("share_pct", 100 * (F.col("n_bright") + F.col("n_dark")) / F.col("n_points"))
    # Equal shares are few distinct values, so only those are put in one order.
    ranks = per.groupBy("share_pct").agg(F.count("*").alias("_same")).select(
        "share_pct", (F.coalesce(F.sum("_same").over(Window.orderBy(F.desc("share_pct")).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)) + 1).cast("int").alias("rank"))
    return per.join(ranks, "share_pct").select("locality", "rank", "n_points", "n_bright", "n_dark", "share_pct",
                                               "latitude", "longitude")


def taxonomy_light(spark: SparkSession, folder: str, category_ids: list[str] | None = None) -> DataFrame:
    """Count and light of the study points per category at both levels of the
    taxonomy; with category_ids only of points at or below those categories.
    Points outside the taxonomy are level 0, 'Unclassified'."""
    entries = tables(spark, folder).place_categories.select("category_id", "category_label", "level")
    top = F.substring_index("category_label", " > ", 1)
    entries = entries.withColumn("top", top)
    tops = entries.where(F.col("category_label") == F.col("top")).select("top", F.col("category_id").alias("top_id"))
    points = integrated_points(spark, folder).select("category_id", "luminosity").join(
        entries.join(tops, "top", "left"), "category_id", "left")
    if category_ids is not None:
        points = points.where(F.col("top").isNotNull()
                              & (F.col("category_id").isin(category_ids) | F.col("top_id").isin(category_ids)))
    entry = lambda level, label: F.struct(F.lit(level).alias("level"), label.alias("category_label"))
    listed = F.when(F.col("top").isNull(), F.array(entry(0, F.lit("Unclassified")))).when(
        F.col("level") == 2, F.array(entry(1, F.col("top")), entry(2, F.col("category_label")))).otherwise(
        F.array(entry(1, F.col("top"))))
    return points.select("luminosity", F.inline(listed)).groupBy("level", "category_label").agg(
        F.count("*").alias("n"), F.avg("luminosity").alias("mean_luminosity"), F.median("luminosity").alias("median_luminosity"))


def _places_per_cell(spark: SparkSession, folder: str, year: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The year's valid pixels, the places per cell and category group, and the scenes."""
    t = tables(spark, folder)
    scenes, small = R.scene_catalog(t.light_tiles, year)
    cells = R.pixel_table(t.light_pixels, scenes, small=small).where("value IS NOT NULL")
    places = P.valid_current_places(t.places).select(
        "latitude", "longitude", category_group("category_name").alias("category_group"))
    counts = R.locate(places, scenes, small=small).where("tile_id IS NOT NULL").groupBy(
        "tile_id", "px_row", "px_col", "category_group").agg(F.count("*").alias("places"))
    return cells.select("tile_id", "px_row", "px_col", "value"), counts, scenes


def infrastructure_gaps(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Cells where light and places disagree: among the brightest fifth with few
    places, or among the busiest fifth of occupied cells with little light."""
    cells, counts, scenes = _places_per_cell(spark, folder, year)
    key = ["tile_id", "px_row", "px_col"]
    cells = materialize(cells.join(counts.groupBy(*key).agg(F.sum("places").alias("n_places")), key, "left")
                        .withColumn("n_places", F.coalesce("n_places", F.lit(0))), "cells")
    bright = exact_quantiles(cells, "value", [0.8]).select(F.col("q0").alias("_light"))
    busy = exact_quantiles(cells.where("n_places > 0"), "n_places", [0.8]).select(F.col("q0").alias("_many"))
    lit = F.col("value") >= F.col("_light")
    many = F.coalesce((F.col("n_places") > 0) & (F.col("n_places") >= F.col("_many")), F.lit(False))
    return (cells.crossJoin(F.broadcast(bright)).crossJoin(F.broadcast(busy)).where(lit != many)
            .join(scenes.select("tile_id", "west", "north", "dx", "dy"), "tile_id")
            .select(*key, (F.col("north") - (F.col("px_row") + 0.5) * F.col("dy")).alias("latitude"),
                    (F.col("west") + (F.col("px_col") + 0.5) * F.col("dx")).alias("longitude"),
                    F.col("value").alias("light"), "n_places",
                    F.when(lit, "Lit, few places").otherwise("Many places, dim").alias("gap")))


def density_light_correlation(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Whether brighter cells hold more places: Pearson correlation of the places
    per cell with its light, per category group and for all together. Cells
    without places enter through the totals alone, so no cell is repeated per group."""
    cells, counts, _ = _places_per_cell(spark, folder, year)
    key = ["tile_id", "px_row", "px_col"]
    cells = materialize(cells, "cells")
    held = counts.join(cells, key)
    both = held.unionByName(held.groupBy(*key, "value").agg(F.sum("places").alias("places"))
                            .withColumn("category_group", F.lit("All")))
    # Light is taken relative to its mean, which keeps the sums of squares exact enough.
    total = cells.agg(F.count("*").alias("n_cells"), F.avg("value").alias("_m"), F.var_pop("value").alias("_v"),
                      F.min("value").alias("_low"), F.max("value").alias("_high"))
    x, n = F.col("places").cast("double"), F.col("n_cells")
    sums = both.crossJoin(F.broadcast(total)).groupBy("category_group", "n_cells", "_v", "_low", "_high").agg(
        F.sum("places").alias("n_places"), F.sum(x * x).alias("_xx"), F.sum(x * (F.col("value") - F.col("_m"))).alias("_xy"),
        F.count("*").alias("_held"), F.min("places").alias("_least"), F.max("places").alias("_most"))
    spread = F.col("_xx") / n - (F.col("n_places") / n) ** 2
    constant = (F.col("_low") == F.col("_high")) | ((F.col("_held") == n) & (F.col("_least") == F.col("_most")))
    r = F.when(~constant, F.col("_xy") / n / F.sqrt(spread * F.col("_v")))
    return sums.withColumn("r", r).select(
        "category_group", "n_cells", "n_places", "r",
        rating("r", [(0.5, "Strong"), (0.3, "Moderate")], "Weak", absolute=True).alias("strength"))

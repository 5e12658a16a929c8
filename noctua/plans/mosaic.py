"""Jobs over a mosaic: a light product delivered as many adjoining tiles that
share one cell grid, often in another reference system than the places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from noctua.functions.columns import category_group
from noctua.operators import places as P
from noctua.operators import raster as R
from noctua.operators.components import components
from noctua.operators.tile_stats import stats_by_step, tile_summaries
from noctua.plans.inputs import tables
from noctua.session import materialize, run_folder

CELL = ["tile_id", "px_row", "px_col"]


def _light_of(points: DataFrame, t, year: int) -> DataFrame:
    """Points with the mosaic cell that holds them and its value in a year."""
    scenes, small = R.scene_catalog(t.mosaic_tiles, year)
    # Read from a written table, the join can split the few cells that hold very many places.
    cells = materialize(R.pixel_table(t.mosaic_pixels, scenes, small=small), "mosaic_cells")
    return R.sample_points(R.locate(points, scenes, small=small), cells)


def mosaic_place_light(spark: SparkSession, folder: str, before: int = 2022, after: int = 2023,
                       out: str | None = None) -> DataFrame:
    """Light of two years and its change at every current place, for studies wider
    than one scene. Written as a table below `out` and returned as read back.
    Places without a valid cell have light 0."""
    t = tables(spark, folder)
    out = out or run_folder(spark, "mosaic_place_light")
    points = materialize(P.valid_current_places(t.places).select(
        "fsq_id", "latitude", "longitude", category_group("category_name").alias("category_group")), "points")
    light = lambda name: F.coalesce("value", F.lit(0.0)).alias(name)
    first = _light_of(points, t, before).select(*points.columns, light("light_before"))
    both = _light_of(first, t, after).select(*points.columns, *CELL, "light_before", light("light_after"))
    both.withColumn("change", F.col("light_after") - F.col("light_before")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _grid_cells(t, years: tuple[int, int]) -> list[DataFrame]:
    """The cells of each year with their column gx and row gy in the grid that all tiles share."""
    tiles = t.mosaic_tiles.where(F.col("year").isin(*years))
    west, north = tiles.agg(F.min("west"), F.max("north")).first()
    found = []
    for year in years:
        scenes, small = R.scene_catalog(t.mosaic_tiles, year)
        corner = scenes.select("tile_id", F.round((F.col("west") - F.lit(west)) / F.col("dx")).cast("long").alias("_x"),
                               F.round((F.lit(north) - F.col("north")) / F.col("dy")).cast("long").alias("_y"))
        cells = R.pixel_table(t.mosaic_pixels, scenes, small=small).where("value IS NOT NULL")
        found.append(cells.join(R.small_side(corner, known_small=small), "tile_id").select(
            *CELL, "value", (F.col("_x") + F.col("px_col")).alias("gx"), (F.col("_y") + F.col("px_row")).alias("gy")))
    return found


def settlement_growth(spark: SparkSession, folder: str, before: int = 2022, after: int = 2023,
                      threshold: float = 5.0) -> DataFrame:
    """Connected areas brighter than the threshold, across tile seams: their size,
    how many cells are newly lit, their light and its change, and their places.

    Lit cells next to each other in a grid row form one run, and only runs that
    touch between rows are linked, so the graph is far smaller than the raster."""
    t = tables(spark, folder)
    earlier, later = _grid_cells(t, (before, after))
    in_row = F.row_number().over(Window.partitionBy("gy").orderBy("gx"))
    run = F.shiftleft(F.col("gy"), 32) + F.col("gx") - in_row + 1
    lit = materialize(later.where(F.col("value") > threshold).withColumn("run", run), "lit_cells")
    below = lit.select("gx", (F.col("gy") - 1).alias("gy"), F.col("run").alias("b"))
    linked = components(lit.select("gx", "gy", F.col("run").alias("a")).join(below, ["gx", "gy"]).select("a", "b").distinct())

    scenes, small = R.scene_catalog(t.mosaic_tiles, after)
    places = R.locate(P.valid_current_places(t.places).select("latitude", "longitude"), scenes, small=small)
    places = places.where("tile_id IS NOT NULL").groupBy(*CELL).agg(F.count("*").alias("n_places"))
    old = F.col("old")
    cells = (lit.join(earlier.select("gx", "gy", F.col("value").alias("old")), ["gx", "gy"], "left")
             .join(places, CELL, "left"))
    # Runs are summed before they meet their area, so a large area is not one hot key.
    runs = cells.groupBy("run").agg(
        F.min(F.struct(*CELL)).alias("first"), F.count("*").alias("n_cells"),
        F.count_if(old.isNull() | (old <= threshold)).alias("n_new"), F.sum("value").alias("light"),
        F.sum(F.col("value") - old).alias("change"), F.count("old").alias("n_both"), F.sum("n_places").alias("n_places"))
    return (runs.join(linked.withColumnRenamed("node", "run"), "run", "left")
            .groupBy(F.coalesce("component", "run").alias("area")).agg(
                F.min("first").alias("first"), F.sum("n_cells").alias("n_cells"), F.sum("n_new").alias("n_new"),
                F.sum("light").alias("sum_light"), F.try_divide(F.sum("change"), F.sum("n_both")).alias("mean_change"),
                F.coalesce(F.sum("n_places"), F.lit(0)).alias("n_places"))
            .select("first.*", "n_cells", "n_new", "sum_light", "mean_change", "n_places"))


def light_stats_update(spark: SparkSession, folder: str, before: int = 2022, after: int = 2023,
                       out: str | None = None) -> DataFrame:
    """Light statistics of a stored mosaic, and again after each tile of a later year
    replaces the one in its place. Summaries of the tiles are kept below `out`."""
    t = tables(spark, folder)
    out = out or run_folder(spark, "tile_summaries")
    arriving = t.mosaic_tiles.where(F.col("year") == after).withColumn("step", F.row_number().over(Window.orderBy("tile_id")))
    start = t.mosaic_tiles.where(F.col("year") == before).withColumn("step", F.lit(0))
    for tiles, mode in ((start, "overwrite"), (arriving, "append")):
        tile_summaries(t.mosaic_pixels, tiles).write.mode(mode).parquet(out)
    return stats_by_step(spark.read.parquet(out))

"""Jobs over whole regions and their localities, beyond one study box."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noctua.operators import heat
from noctua.operators import places as P
from noctua.operators import raster as R
from noctua.operators.outlines import cell_statistics, outlines, spans_inside
from noctua.operators.rank_test import group_tests
from noctua.plans.inputs import DEFAULT_YEAR, integrated_points, tables, with_luminosity
from noctua.session import materialize, run_folder

# Not null, empty or only white space. The name itself is compared as stored.
NAMED = r"locality RLIKE r'(?U)\S'"


def heat_surface(spark: SparkSession, folder: str, zoom: int = 10, radius: float = 20, blur: float = 15,
                 year: int = DEFAULT_YEAR, out: str | None = None) -> DataFrame:
    """The light of all places blended into a surface for web maps.

    Written below `out` as one folder for each map tile of 256 x 256 pixels, and returned as read back."""
    t = tables(spark, folder)
    out = out or run_folder(spark, "heat_surface")
    places = with_luminosity(P.valid_current_places(t.places), t, None, year)
    surface = heat.heat_surface(places, zoom, radius, blur)
    surface.write.mode("overwrite").partitionBy("tile_x", "tile_y").parquet(out)
    return spark.read.schema("x int, y int, heat double, tile_x int, tile_y int").parquet(out).select("x", "y", "heat")


def locality_category_test(spark: SparkSession, folder: str) -> DataFrame:
    """Which category groups stand in unusual light in each locality of the study area."""
    return group_tests(materialize(integrated_points(spark, folder, shared=False).where(NAMED)
                                   .select("locality", "category_group", "luminosity"), "localities"),
                       "locality", "category_group", "luminosity")


def locality_outline_light(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Light of all ground inside the outline of each locality's places."""
    t = tables(spark, folder)
    scenes, small = R.scene_catalog(t.light_tiles, year)
    places = R.locate(P.valid_current_places(t.places).where(NAMED), scenes, small=small).where("tile_id IS NOT NULL")
    shapes = materialize(outlines(places, "locality"), "outlines")
    values = materialize(R.pixel_table(t.light_pixels, scenes, small=small), "pixels")
    spans = materialize(spans_inside(shapes, scenes, "locality"), "spans")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return shapes.join(cell_statistics(spans, values, "locality"), "locality", "left").select(
        "locality", F.col("n").alias("n_places"), count("n_cells"), count("n_valid"),
        F.col("mean").alias("mean_light"), F.col("median").alias("median_light"), F.col("total").alias("sum_light"))

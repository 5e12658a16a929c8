"""Light scenes as pixel tables.

A scene is one row of the tile catalog (grid spec: west, north, dx, dy,
width, height, crs, nodata); its cells are rows (tile_id, px_row, px_col,
value) with row 0 northmost. Everything below is a join or a filter on those
integer keys, so Spark can prune, broadcast or shuffle as the sizes demand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noctua.functions.columns import grid_lon_lat, grid_xy, light_zone, pixel_value, zone_name
from noctua.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small, local_copy, region_join
from noctua.operators.places import Box

GRID_COLS = ["west", "north", "dx", "dy", "width", "height", "crs"]


def scenes(tiles: DataFrame, year: int = 2023) -> DataFrame:
    """Catalog rows of one year's scene set, with each scene's south and east edges."""
    return (tiles.where(F.col("year") == F.lit(int(year)))
            .withColumn("east", F.col("west") + F.col("width") * F.col("dx"))
            .withColumn("south", F.col("north") - F.col("height") * F.col("dy")))


def cell_col(lon, west, dx):
    return F.floor((lon - west) / dx).cast("int")


def cell_row(lat, north, dy):
    return F.floor((north - lat) / dy).cast("int")


def small_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, known_small: bool | None = None) -> DataFrame:
    """Broadcast hint for a side known to be small, or after checking its size."""
    if known_small is None:
        return broadcast_if_small(df, max_rows)[0]
    return F.broadcast(df) if known_small else df


def scene_catalog(tiles: DataFrame, year: int = 2023,
                  max_scenes: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """The scene set of a year as a small in-memory table when it has at most
    max_scenes scenes (the usual case: a catalog row per scene); otherwise the
    distributed rows. Returns the frame and whether it is the small copy."""
    sc, small = local_copy(tiles.where(F.col("year") == F.lit(int(year))), max_scenes)
    return scenes(sc, year), small


def pixel_table(pixels: DataFrame, scene_set: DataFrame, window: bool = False,
                small: bool | None = None) -> DataFrame:
    """Distinct cells of the scene set with NaN and nodata normalised to NULL.

    `scene_set` may carry window bounds (r0, r1, c0, c1); with window=True only
    cells inside them are kept. The scene side is small and broadcast after a
    size check, so the filter runs on the pixel scan before any shuffle; the
    de-duplication is one aggregate on the cell key, whose partitioning a later
    join on the same key reuses.
    """
    keep = ["tile_id", "nodata"] + (["r0", "r1", "c0", "c1"] if window else [])
    if window and small:
        pixels = pixels.where(window_predicate(scene_set))
    joined = pixels.join(small_side(scene_set.select(*keep), known_small=small), "tile_id")
    if window:
        joined = joined.where(F.col("px_row").between(F.col("r0"), F.col("r1"))
                              & F.col("px_col").between(F.col("c0"), F.col("c1")))
    return (joined
            .select("tile_id", "px_row", "px_col", pixel_value("value", "nodata").alias("value"))
            .dropDuplicates(["tile_id", "px_row", "px_col"]))


# Beyond this many windows the literal scan filter is left to the join alone.
MAX_LITERAL_WINDOWS = 1000


def window_predicate(windows: DataFrame):
    """Literal filter (tile, row range, column range) of a few windows held in
    memory, so that the Parquet scan of the pixels can skip row groups outside
    them instead of reading the whole raster."""
    rows = windows.select("tile_id", "r0", "r1", "c0", "c1").limit(MAX_LITERAL_WINDOWS + 1).collect()
    if not rows or len(rows) > MAX_LITERAL_WINDOWS:
        return F.lit(True) if rows else F.lit(False)
    pred = None
    for r in rows:
        one = ((F.col("tile_id") == F.lit(int(r.tile_id)))
               & F.col("px_row").between(int(r.r0), int(r.r1))
               & F.col("px_col").between(int(r.c0), int(r.c1)))
        pred = one if pred is None else pred | one
    return pred


def scene_pixels(t, year: int = 2023) -> DataFrame:
    """Distinct cells of every scene of a year from a table folder `t`."""
    sc, small = scene_catalog(t.light_tiles, year)
    return pixel_table(t.light_pixels, sc, small=small)


def with_window(scene_set: DataFrame, box: Box, pad: int = 0) -> DataFrame:
    """Whole-cell window of each scene covering the box, cut to the scene.

    The box is expressed in the scene's reference system first.
    Columns floor((B.west - west)/dx) .. ceil((B.east - west)/dx) - 1 and rows
    floor((north - B.north)/dy) .. ceil((north - B.south)/dy) - 1. Scenes the
    box misses are dropped. `pad` widens the window by that many cells on
    every side (still cut to the scene), for lookups of points on box edges.
    """
    w, n, dx, dy = F.col("west"), F.col("north"), F.col("dx"), F.col("dy")
    (west, south), (east, north) = (grid_xy(F.lit(lon), F.lit(lat)) for lon, lat in
                                    ((box.west, box.south), (box.east, box.north)))
    c0 = F.greatest(F.floor((west - w) / dx) - pad, F.lit(0)).cast("int")
    c1 = F.least(F.ceil((east - w) / dx) - 1 + pad, F.col("width") - 1).cast("int")
    r0 = F.greatest(F.floor((n - north) / dy) - pad, F.lit(0)).cast("int")
    r1 = F.least(F.ceil((n - south) / dy) - 1 + pad, F.col("height") - 1).cast("int")
    return (scene_set.withColumn("c0", c0).withColumn("c1", c1)
            .withColumn("r0", r0).withColumn("r1", r1)
            .where((F.col("c0") <= F.col("c1")) & (F.col("r0") <= F.col("r1"))))


def locate(points: DataFrame, scene_set: DataFrame, lat: str = "latitude", lon: str = "longitude",
           cell_deg: float = 1.0, small: bool | None = None) -> DataFrame:
    """Add tile_id, px_row, px_col of the scene cell holding each point (NULL if none).

    c = floor((lon - west) / dx), r = floor((north - lat) / dy), kept when
    0 <= c < width and 0 <= r < height: west and north edges belong to a cell,
    east and south edges do not. Scenes of one set do not overlap, so the left
    join matches each point at most once and keeps every point. Points are
    expressed in the scene's reference system; an unknown one fails.
    """
    (w, s), (e, n) = (grid_lon_lat(F.col(x), F.col(y)) for x, y in (("west", "south"), ("east", "north")))
    sc = scene_set.select(F.col("tile_id").alias("_tile"), F.col("west").alias("_x"),
                          F.col("north").alias("_y"), F.col("dx").alias("_dx"),
                          F.col("dy").alias("_dy"), F.col("width").alias("_width"),
                          F.col("height").alias("_height"), F.col("crs").alias("_crs"),
                          # The scene in degrees, a little wider than rounding could make it.
                          (s - 1e-9).alias("_south"), (n + 1e-9).alias("_north"),
                          (w - 1e-9).alias("_west"), (e + 1e-9).alias("_east"))

    def inside(p, r):
        x, y = grid_xy(p(lon), p(lat), r("_crs"))
        c, rr = F.floor((x - r("_x")) / r("_dx")), F.floor((r("_y") - y) / r("_dy"))
        return (c >= 0) & (c < r("_width")) & (rr >= 0) & (rr < r("_height"))

    joined = region_join(points, sc, lat=lat, lon=lon, south="_south", north="_north",
                         west="_west", east="_east", condition=inside, how="left", cell_deg=cell_deg,
                         broadcast=small)
    held = F.col("_tile").isNotNull()
    x, y = grid_xy(lon, lat, "_crs")
    return (joined
            .withColumn("tile_id", F.col("_tile"))
            .withColumn("px_row", F.when(held, cell_row(y, F.col("_y"), F.col("_dy"))))
            .withColumn("px_col", F.when(held, cell_col(x, F.col("_x"), F.col("_dx"))))
            .drop(*sc.columns))


def sample_points(points: DataFrame, pixel_rows: DataFrame) -> DataFrame:
    """Left join of located points to their cell's value; row count is kept."""
    return points.join(pixel_rows, ["tile_id", "px_row", "px_col"], "left")


def clip(scene_set: DataFrame, pixels: DataFrame, box: Box, small: bool | None = None) -> DataFrame:
    """Cells of each scene's window; value NULL where the cell centre lies outside the box.

    Raises when the box meets no scene.
    """
    win = with_window(scene_set, box)
    if win.limit(1).count() == 0:
        raise ValueError("the study box does not meet any scene of the set")
    cells = pixel_table(pixels, win, window=True, small=small)
    g = small_side(win.select("tile_id", "west", "north", "dx", "dy", "c0", "r0", "crs"), known_small=small)
    cx = F.col("west") + (F.col("px_col") + F.lit(0.5)) * F.col("dx")
    cy = F.col("north") - (F.col("px_row") + F.lit(0.5)) * F.col("dy")
    clon, clat = grid_lon_lat(cx, cy)
    inside = box.contains(clat, clon)
    return (cells.join(g, "tile_id")
            .select("tile_id", "px_row", "px_col",
                    F.when(inside, F.col("value")).alias("value"),
                    (F.col("west") + F.col("c0") * F.col("dx")).alias("win_west"),
                    (F.col("north") - F.col("r0") * F.col("dy")).alias("win_north"),
                    "c0", "r0", "dx", "dy", "crs"))


def zones(pixel_rows: DataFrame, value: str = "value") -> DataFrame:
    return (pixel_rows.withColumn("zone", light_zone(value))
            .withColumn("zone_name", zone_name("zone")))

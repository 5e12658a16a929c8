"""Join helpers: size-checked broadcast and a bucketed region join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a side that may be broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Broadcast `df` only after counting that it has at most `max_rows` rows.

    The check reads at most max_rows + 1 rows. Returns the frame (hinted or
    not) and whether it was hinted, so callers can choose another plan.
    """
    n = df.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(df), True
    return df, False


def region_join(points: DataFrame, regions: DataFrame, *, lat: str, lon: str,
                south: str, north: str, west: str, east: str, condition=None, how: str = "inner",
                cell_deg: float = 1.0, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                broadcast: bool | None = None) -> DataFrame:
    """Join points to the rectangular regions that contain them.

    A range condition alone would make Spark compare every point with every
    region. Instead both sides get a coarse grid key: each region is listed
    once per grid cell it overlaps and each point carries its own cell, so the
    match is an equi-join plus `condition(p, r)` (columns of the aliased point
    and region sides). The region side is broadcast when its size is checked
    small (no shuffle of the points, so a hot cell causes no skew); otherwise
    both sides shuffle on the cell and AQE splits skewed cells. With how="left"
    every point is kept, unmatched ones with NULL region columns. Output: the
    point columns, then the region columns. `broadcast` True or False skips
    the size check when the caller already knows the region side's size.
    """
    g = float(cell_deg)
    cells = (regions
             .withColumn("_gy", F.explode(F.sequence(F.floor(F.col(south) / g), F.floor(F.col(north) / g))))
             .withColumn("_gx", F.explode(F.sequence(F.floor(F.col(west) / g), F.floor(F.col(east) / g)))))
    if broadcast is None:
        cells, _ = broadcast_if_small(cells, max_broadcast_rows)
    elif broadcast:
        cells = F.broadcast(cells)
    keyed = (points
             .withColumn("_gy", F.floor(F.col(lat) / g))
             .withColumn("_gx", F.floor(F.col(lon) / g)))
    p, r = keyed.alias("_p"), cells.alias("_r")
    cond = (F.col("_p._gy") == F.col("_r._gy")) & (F.col("_p._gx") == F.col("_r._gx"))
    if condition is not None:
        cond = cond & condition(lambda c: F.col(f"_p.{c}"), lambda c: F.col(f"_r.{c}"))
    out = [F.col(f"_p.{c}") for c in points.columns] + [F.col(f"_r.{c}") for c in regions.columns]
    return p.join(r, cond, how).select(*out)


def local_copy(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """For a small lookup table (a scene catalog, the study areas): read it
    once, checking that it has at most max_rows rows, and continue from an
    in-memory copy whose exact size Spark then knows, so later joins against
    it broadcast without further checks. Larger tables are returned as they
    are. Returns the frame and whether it is the small copy."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df, False
    return df.sparkSession.createDataFrame(rows, df.schema), True

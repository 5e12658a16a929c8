"""Place rows: release merge, validity, box filter, geometry and category groups."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noctua.functions.columns import category_group, in_box, is_valid_point
from noctua.sources.tables import PLACE_COLUMNS


@dataclass(frozen=True)
class Box:
    """A study box in degrees; all four edges belong to it."""
    south: float
    north: float
    west: float
    east: float

    def contains(self, lat: str | Column = "latitude", lon: str | Column = "longitude") -> Column:
        return in_box(self.south, self.north, self.west, self.east, lat, lon)


def read_box(study_areas: DataFrame, area_id: int = 1) -> Box:
    """Look up one study box by id (a one-row read) so that its bounds become
    literals that push down into the place scan."""
    rows = (study_areas.where(F.col("area_id") == F.lit(int(area_id)))
            .select("south", "north", "west", "east").limit(2).collect())
    if len(rows) != 1:
        raise ValueError(f"study area {area_id} not found")
    r = rows[0]
    return Box(float(r.south), float(r.north), float(r.west), float(r.east))


def current_places(places: DataFrame, where: Column | None = None) -> DataFrame:
    """One row per fsq_id: its row of the greatest release `dt`.

    Exact repeats collapse. The latest release per place is found from the two
    narrow columns (fsq_id, dt) with a map-side partial aggregate; the full rows
    are then kept by a semi-join on (fsq_id, dt). `where` filters the candidate
    rows before the join (and into the scan); it must only be applied to
    properties of the current row, as a place whose latest row fails it is
    dropped rather than replaced by an older row.
    """
    latest = places.groupBy("fsq_id").agg(F.max("dt").alias("dt"))
    rows = places if where is None else places.where(where)
    cols = rows.columns
    # Copies collapse in a map-side partial aggregate first, so a place with
    # very many repeated rows sends one row per task through the shuffle; the
    # semi-join then reuses the (fsq_id, dt) partitioning.
    unique = rows.dropDuplicates(["fsq_id", "dt"])
    return unique.join(latest, ["fsq_id", "dt"], "left_semi").select(*cols)


def study_points(places: DataFrame, box: Box) -> DataFrame:
    """Current places that are valid points inside the box."""
    return current_places(places, is_valid_point() & box.contains())


def valid_current_places(places: DataFrame) -> DataFrame:
    return current_places(places, is_valid_point())


def with_category_group(df: DataFrame, name_col: str = "category_name", out: str = "category_group") -> DataFrame:
    return df.withColumn(out, category_group(name_col))


def point_geometry(lon: str = "longitude", lat: str = "latitude") -> Column:
    """GeoJSON-style point, x (longitude) first."""
    return F.struct(F.lit("Point").alias("type"),
                    F.array(F.col(lon), F.col(lat)).alias("coordinates"))


def with_geometry(df: DataFrame, out: str = "geometry") -> DataFrame:
    return df.withColumn(out, point_geometry())


def invalid_reason() -> Column:
    lat, lon = F.col("latitude"), F.col("longitude")
    return (F.when(~is_valid_point(), F.lit("missing_coordinate"))
            .when((F.abs(lat) > 90) | (F.abs(lon) > 180), F.lit("out_of_range")))


def invalid_places(places: DataFrame) -> DataFrame:
    """Current places whose coordinates cannot be placed, with the reason."""
    bad = ~is_valid_point() | (F.abs(F.col("latitude")) > 90) | (F.abs(F.col("longitude")) > 180)
    return current_places(places, bad).withColumn("reason", invalid_reason())


def release_scan(places: DataFrame, release: str | None = None, country: str | None = None,
                 region: str | None = None, category_ids=None) -> DataFrame:
    """Rows of one release, optionally narrowed by exact country, region and
    category ids. Without a release the greatest dt is used."""
    if release is None:
        release = places.agg(F.max("dt")).first()[0]
        if release is None:
            return places.limit(0)
    cond = F.col("dt") == F.lit(release)
    if country is not None:
        cond = cond & (F.col("country") == F.lit(country))
    if region is not None:
        cond = cond & (F.col("region") == F.lit(region))
    if category_ids is not None:
        cond = cond & F.col("category_id").isin(list(category_ids))
    return places.where(cond)


def place_columns(df: DataFrame) -> DataFrame:
    return df.select(*PLACE_COLUMNS)

"""Reading the input tables.

A folder holds one Parquet dataset per table (`places.parquet`, ...). Every
reader checks that the columns the jobs rely on exist and fails with the
column's name otherwise, instead of silently producing empty results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PLACES_SCHEMA = T.StructType([
    T.StructField("fsq_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("locality", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("postcode", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("date_refreshed", T.TimestampType()),
    T.StructField("dt", T.StringType()),
])
PLACE_COLUMNS = [f.name for f in PLACES_SCHEMA.fields]
REQUIRED_PLACE_COLUMNS = ("fsq_id", "latitude", "longitude", "category_name")

TILES_SCHEMA = T.StructType([
    T.StructField("tile_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("product", T.StringType()),
    T.StructField("tile_row", T.IntegerType()),
    T.StructField("tile_col", T.IntegerType()),
    T.StructField("west", T.DoubleType()),
    T.StructField("north", T.DoubleType()),
    T.StructField("dx", T.DoubleType()),
    T.StructField("dy", T.DoubleType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("crs", T.StringType()),
    T.StructField("nodata", T.DoubleType()),
])

PIXELS_SCHEMA = T.StructType([
    T.StructField("tile_id", T.LongType()),
    T.StructField("px_row", T.IntegerType()),
    T.StructField("px_col", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])

MOSAIC_TILES_SCHEMA = T.StructType([f for f in TILES_SCHEMA.fields if f.name not in ("product", "tile_row", "tile_col")])

AREAS_SCHEMA = T.StructType([
    T.StructField("area_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("south", T.DoubleType()),
    T.StructField("north", T.DoubleType()),
    T.StructField("west", T.DoubleType()),
    T.StructField("east", T.DoubleType()),
])

CATEGORIES_SCHEMA = T.StructType([
    T.StructField("category_id", T.StringType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("category_label", T.StringType()),
    T.StructField("level", T.IntegerType()),
])

TABLE_SCHEMAS = {
    "places": PLACES_SCHEMA,
    "light_tiles": TILES_SCHEMA,
    "light_pixels": PIXELS_SCHEMA,
    "mosaic_tiles": MOSAIC_TILES_SCHEMA,
    "mosaic_pixels": PIXELS_SCHEMA,
    "study_areas": AREAS_SCHEMA,
    "place_categories": CATEGORIES_SCHEMA,
}


class MissingColumnError(ValueError):
    """A required input column is absent."""


def require_columns(df: DataFrame, required, what: str = "input") -> DataFrame:
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df


def conform(df: DataFrame, schema: T.StructType, required=None, what: str = "input") -> DataFrame:
    """Check required columns, then cast the declared ones to their declared types.

    Declared columns that are absent but not required are added as NULL, and
    extra columns pass through after the declared ones.
    """
    required = [f.name for f in schema.fields] if required is None else required
    require_columns(df, required, what)
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(df[f.name].cast(f.dataType).alias(f.name))
        else:
            from pyspark.sql import functions as F
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    declared = {f.name for f in schema.fields}
    cols += [df[c] for c in df.columns if c not in declared]
    return df.select(*cols)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder, checked against its declared schema."""
    df = spark.read.parquet(table_path(folder, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    # Without release dates no current row can be told.
    required = (*REQUIRED_PLACE_COLUMNS, "dt") if name == "places" else None
    return conform(df, schema, required, what=name)


def read_places(spark: SparkSession, path: str) -> DataFrame:
    """Place rows from Parquet file(s), repeats and older releases included.

    Values are not altered: names are not trimmed and NaN stays NaN. A missing
    fsq_id, latitude, longitude or category_name is an error naming the column.
    """
    return conform(spark.read.parquet(path), PLACES_SCHEMA, REQUIRED_PLACE_COLUMNS, what="places")


class Tables:
    """Lazy access to the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

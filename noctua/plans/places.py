"""Jobs over place rows: scans, release merge, validity, box filter, groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from noctua.functions.columns import EARTH_RADIUS_M, category_group
from noctua.operators import places as P
from noctua.plans.inputs import DEFAULT_AREA, study_points, tables
from noctua.session import run_folder
from noctua.sources.tables import PLACE_COLUMNS, read_places, table_path


def poi_parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored place row, values unchanged, with the declared schema.
    Fails naming the column when fsq_id, latitude, longitude or category_name is absent."""
    return read_places(spark, table_path(folder, "places"))


def poi_release_scan(spark: SparkSession, folder: str, release: str | None = None,
                     country: str | None = None, region: str | None = None,
                     category_ids=None) -> DataFrame:
    """Rows of one release (default: the latest), optionally narrowed by exact
    country, region and category id set. Filters are literals and reach the scan."""
    return P.release_scan(tables(spark, folder).places, release, country, region, category_ids)


def place_release_merge(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The current place table: one row per fsq_id from its greatest release.

    The table is written (overwritten, so a rerun after a stop gives the same
    table) to `out`, by default a new folder under the checkpoint root, and
    returned as read back.
    """
    current = P.current_places(tables(spark, folder).places).select(*PLACE_COLUMNS)
    out = out or run_folder(spark, "current_places")
    current.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def bbox_filter(spark: SparkSession, folder: str, area_id: int = DEFAULT_AREA) -> DataFrame:
    """Current places that are valid points inside a study box, edges inclusive."""
    return study_points(spark, folder, area_id).select("fsq_id", "latitude", "longitude", "category_name")


def point_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """A Point geometry [longitude, latitude] for each current place with a valid point."""
    cur = P.valid_current_places(tables(spark, folder).places)
    return cur.select("fsq_id", P.point_geometry().alias("geometry"))


def categorize_pois(spark: SparkSession, folder: str) -> DataFrame:
    """Category group of each current place's stored category name."""
    cur = P.current_places(tables(spark, folder).places)
    return cur.select("fsq_id", "category_name", category_group("category_name").alias("category_group"))


def to_crs(df: DataFrame, target: str = "EPSG:3857", source: str = "EPSG:4326") -> DataFrame:
    """Add x, y in the target system; only EPSG:4326 and EPSG:3857 are known."""
    src, dst = source.upper(), target.upper()
    if src != "EPSG:4326" or dst not in ("EPSG:4326", "EPSG:3857"):
        raise ValueError(f"unsupported reference systems: {source} -> {target}")
    lon, lat = F.col("longitude"), F.col("latitude")
    if dst == "EPSG:4326":
        return df.withColumn("x", lon).withColumn("y", lat)
    r = F.lit(EARTH_RADIUS_M)
    return (df.withColumn("x", r * F.radians(lon))
            .withColumn("y", r * F.ln(F.tan(F.lit(3.141592653589793 / 4) + F.radians(lat) / 2))))


def crs_align(spark: SparkSession, folder: str, target: str = "EPSG:3857") -> DataFrame:
    """Study points expressed in another reference system, originals kept."""
    pts = study_points(spark, folder).select("fsq_id", "latitude", "longitude")
    return to_crs(pts, target)


def invalid_places(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Current places whose coordinates are missing or out of range, with a
    reason, written to a quarantine folder apart from the prepared points and
    returned as read back."""
    bad = P.invalid_places(tables(spark, folder).places)
    out = out or run_folder(spark, "quarantine")
    bad.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("fsq_id", "name", "latitude", "longitude", "dt", "reason")


def duplicate_locations(spark: SparkSession, folder: str) -> DataFrame:
    """How many study points repeat an exact coordinate pair of another."""
    per = study_points(spark, folder).groupBy("latitude", "longitude").agg(F.count("*").alias("_c"))
    return (per.agg(F.sum("_c").alias("n_points"), F.count("*").alias("n_locations"),
                    F.max("_c").alias("max_per_location"))
            .select(F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"), "n_locations",
                    (F.coalesce("n_points", F.lit(0)) - F.col("n_locations")).cast("long").alias("n_duplicates"),
                    "max_per_location"))


def prepared_points(spark: SparkSession, folder: str, area_id: int = DEFAULT_AREA) -> DataFrame:
    """Study points with every source column, geometry and category group."""
    pts = study_points(spark, folder, area_id).select(*PLACE_COLUMNS)
    return P.with_geometry(pts).withColumn("category_group", category_group("category_name"))


def null_profile_of(df: DataFrame) -> DataFrame:
    """Missing values per column (null, or NaN in floating columns), with a verdict.

    One aggregate computes every count; `stack` turns the single row into one
    row per column."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    aggs = []
    for c in df.columns:
        miss = F.col(c).isNull() | F.isnan(F.col(c)) if c in floating else F.col(c).isNull()
        aggs.append(F.count_if(miss).alias(c))
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    long = wide.selectExpr(f"stack({len(df.columns)}, {pairs}) AS (column_name, n_missing)")
    return long.withColumn("status", F.when(F.col("n_missing") == 0, "Good").otherwise("Needs attention"))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the prepared study points (without geometry)."""
    return null_profile_of(prepared_points(spark, folder).drop("geometry"))

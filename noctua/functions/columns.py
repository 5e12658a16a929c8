"""Reusable column expressions: category groups, light zones, pixel values,
labels and the small numeric helpers the statistics need.

Everything here is a plain Spark Column, so it stays inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category group of each category name. Lookup is exact: case and white space
# matter, and any name not listed (null included) belongs to OTHER_GROUP.
CATEGORY_GROUPS: dict[str, tuple[str, ...]] = {
    "Commercial": ("Restaurant", "Shop", "Hotel", "Gas Station"),
    "Essential Services": ("Hospital", "Pharmacy", "Bank", "ATM"),
    "Education": ("School",),
    "Recreation": ("Park",),
}
OTHER_GROUP = "Other"
COMMERCIAL_GROUP = "Commercial"
ALL_GROUPS = ("Commercial", "Education", "Essential Services", "Other", "Recreation")

# Upper bounds (inclusive) of light zones 1 to 4; zone 5 is everything above.
ZONE_BREAKS = (1.0, 5.0, 15.0, 35.0)
ZONE_NAMES = ("Very Low", "Low", "Medium", "High", "Very High")

# Anomaly types of a point whose light does not fit its category.
NORMAL = "Normal"
HIGH_NON_COMMERCIAL = "High Light, Non-Commercial"
LOW_COMMERCIAL = "Low Light, Commercial"
ANOMALY_TYPES = (NORMAL, HIGH_NON_COMMERCIAL, LOW_COMMERCIAL)

KM_PER_DEGREE = 111.0
EARTH_RADIUS_M = 6378137.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def category_group(name: str | Column,
                   groups: dict[str, tuple[str, ...]] | None = None,
                   other: str = OTHER_GROUP) -> Column:
    """Group of a category name; names not listed and nulls give `other`."""
    groups = CATEGORY_GROUPS if groups is None else groups
    c = col(name)
    expr = None
    for group, names in groups.items():
        cond = c.isin(*names)
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return F.lit(other) if expr is None else expr.otherwise(F.lit(other))


def is_valid_point(lat: str | Column = "latitude", lon: str | Column = "longitude") -> Column:
    """Both coordinates present and not NaN."""
    la, lo = col(lat), col(lon)
    return la.isNotNull() & lo.isNotNull() & ~F.isnan(la) & ~F.isnan(lo)


def in_box(south: float, north: float, west: float, east: float,
           lat: str | Column = "latitude", lon: str | Column = "longitude") -> Column:
    """Inside the box, all four edges inclusive. Literal bounds push down to Parquet."""
    la, lo = col(lat), col(lon)
    return (la >= F.lit(float(south))) & (la <= F.lit(float(north))) & \
        (lo >= F.lit(float(west))) & (lo <= F.lit(float(east)))


def pixel_value(value: str | Column = "value", nodata: str | Column = "nodata") -> Column:
    """Stored radiance, or NULL when it is NaN or the scene's declared nodata."""
    v, nd = col(value), col(nodata)
    bad = F.isnan(v) | (nd.isNotNull() & ~F.isnan(nd) & (v == nd))
    return F.when(bad, F.lit(None).cast("double")).otherwise(v)


def light_zone(value: str | Column = "value") -> Column:
    """Zone 1..5, closed on the right; 0 when the value is NULL."""
    v = col(value)
    expr = F.when(v.isNull(), F.lit(0))
    for code, upper in enumerate(ZONE_BREAKS, start=1):
        expr = expr.when(v <= F.lit(upper), F.lit(code))
    return expr.otherwise(F.lit(len(ZONE_BREAKS) + 1)).cast("tinyint")


def zone_name(zone: str | Column = "zone") -> Column:
    z = col(zone)
    expr = None
    for code, name in enumerate(ZONE_NAMES, start=1):
        expr = F.when(z == code, F.lit(name)) if expr is None else expr.when(z == code, F.lit(name))
    return expr


def anomaly_type(high: str | Column, group: str | Column) -> Column:
    """Bright non-commercial and dark commercial places; a NULL test counts as false."""
    h = F.coalesce(col(high), F.lit(False))
    commercial = F.coalesce(col(group) == F.lit(COMMERCIAL_GROUP), F.lit(False))
    return (F.when(h & ~commercial, F.lit(HIGH_NON_COMMERCIAL))
            .when(~h & commercial, F.lit(LOW_COMMERCIAL))
            .otherwise(F.lit(NORMAL)))


def grid_xy(lon: str | Column, lat: str | Column, crs: str | Column = "crs") -> tuple[Column, Column]:
    """A point in the reference system of a grid; any system but EPSG:4326 and
    EPSG:3857 fails."""
    c, lo, la = F.upper(col(crs)), col(lon), col(lat)
    r = F.lit(EARTH_RADIUS_M)
    unknown = F.raise_error(F.concat(F.lit("unsupported reference system: "), F.coalesce(c, F.lit("none")))).cast("double")
    pick = lambda degrees, metres: F.when(c == "EPSG:4326", degrees).when(c == "EPSG:3857", metres).otherwise(unknown)
    return pick(lo, r * F.radians(lo)), pick(la, r * F.ln(F.tan(F.lit(math.pi / 4) + F.radians(la) / 2)))


def grid_lon_lat(x: Column, y: Column, crs: str | Column = "crs") -> tuple[Column, Column]:
    """Longitude and latitude of a point given in the reference system of a grid."""
    c, r = F.upper(col(crs)), F.lit(EARTH_RADIUS_M)
    unknown = F.raise_error(F.concat(F.lit("unsupported reference system: "), F.coalesce(c, F.lit("none")))).cast("double")
    pick = lambda degrees, metres: F.when(c == "EPSG:4326", degrees).when(c == "EPSG:3857", metres).otherwise(unknown)
    return pick(x, F.degrees(x / r)), pick(y, F.degrees(2 * F.atan(F.exp(y / r)) - F.lit(math.pi / 2)))


def slug(value: str | Column, missing: str = "unknown") -> Column:
    """Lower-case file-safe name: spaces and '/' become '_'; NULL gives `missing`."""
    return F.coalesce(F.lower(F.translate(col(value), " /", "__")), F.lit(missing))


def indicator_name(group: str) -> str:
    """Column name of a category group's 0/1 indicator, e.g. is_essential_services."""
    return "is_" + group.lower().replace(" ", "_").replace("/", "_")


def normal_cdf(z: str | Column) -> Column:
    """Standard normal distribution function.

    Spark has no erf, so this uses the Abramowitz-Stegun 26.2.17 series
    (absolute error below 7.5e-8), evaluated for |z| and reflected.
    """
    x = F.abs(col(z))
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.2316419) * x)
    b = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)
    poly = F.lit(0.0)
    for coeff in reversed(b):
        poly = (poly + F.lit(coeff)) * t
    upper_tail = F.exp(-x * x / F.lit(2.0)) / F.lit(math.sqrt(2.0 * math.pi)) * poly
    return F.when(col(z) >= 0, F.lit(1.0) - upper_tail).otherwise(upper_tail)


def rating(value: str | Column, cuts: list[tuple[float, str]], otherwise: str,
           absolute: bool = False) -> Column:
    """Label from strict '>' thresholds, checked in order; NULL stays NULL."""
    v = F.abs(col(value)) if absolute else col(value)
    expr = F.when(col(value).isNull(), F.lit(None).cast("string"))
    for cut, label in cuts:
        expr = expr.when(v > F.lit(float(cut)), F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def hex2(x: Column) -> Column:
    """Two lower-case hex digits of an integer 0..255."""
    return F.lpad(F.lower(F.hex(x.cast("long"))), 2, "0")

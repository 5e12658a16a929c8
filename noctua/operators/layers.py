"""Map-ready tables: heat points, intensity colours, markers, indicators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noctua.functions.columns import ALL_GROUPS, hex2, indicator_name

# Marker colours by category group; any other value is drawn grey.
GROUP_COLORS = {
    "Commercial": "#FF6B6B",
    "Essential Services": "#4ECDC4",
    "Education": "#45B7D1",
    "Recreation": "#96CEB4",
    "Other": "#FECA57",
}
# Marker colours by cluster id, cycled modulo the palette length.
CLUSTER_PALETTE = ("#FF6B6B", "#4ECDC4", "#45B7D1", "#96CEB4", "#FECA57",
                   "#FF9FF3", "#54A0FF", "#5F27CD", "#00D2D3", "#FF9F43")
# Marker colours by anomaly type.
ANOMALY_COLORS = {
    "Normal": "#28a745",
    "High Light, Non-Commercial": "#ffc107",
    "Low Light, Commercial": "#dc3545",
}
GREY = "#888888"


def lookup(mapping: dict[str, str], key: Column, default: str = GREY) -> Column:
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(m, key), F.lit(default))


def intensity(df: DataFrame, value: str = "luminosity") -> DataFrame:
    """Relative intensity against the overall maximum and a red-green colour."""
    m = df.agg(F.max(value).alias("_m"))
    i = F.least(F.greatest(F.col(value) / F.col("_m"), F.lit(0.0)), F.lit(1.0))
    out = df.crossJoin(F.broadcast(m)).withColumn("intensity", F.when(F.col("_m") > 0, i))
    color = F.concat(F.lit("#"), hex2(F.floor(F.lit(255.0) * F.col("intensity"))),
                     hex2(F.floor(F.lit(255.0) * (F.lit(1.0) - F.col("intensity")))), F.lit("00"))
    return out.withColumn("color", F.when(F.col("_m") > 0, color).otherwise(F.lit(GREY))).drop("_m")


def marker_color(mode: str) -> Column:
    if mode == "category":
        return lookup(GROUP_COLORS, F.col("category_group"))
    if mode == "cluster":
        palette = F.array(*[F.lit(c) for c in CLUSTER_PALETTE])
        return F.coalesce(F.element_at(palette, (F.pmod(F.col("cluster"), F.lit(len(CLUSTER_PALETTE))) + 1).cast("int")),
                          F.lit(GREY))
    if mode == "anomaly":
        return lookup(ANOMALY_COLORS, F.col("anomaly_type"))
    raise ValueError("mode must be 'category', 'cluster' or 'anomaly'")


def marker_label() -> Column:
    """'<name> | <category> | <luminosity to two decimals>'."""
    return F.concat_ws(" | ", F.coalesce(F.col("name"), F.lit("Unknown POI")),
                       F.coalesce(F.col("category_name"), F.lit("Unknown")),
                       F.format_string("%.2f", F.col("luminosity")))


def one_hot(df: DataFrame, by: str = "category_group", groups=ALL_GROUPS) -> DataFrame:
    """One 0/1 int column per group, all present even when a group is empty."""
    for g in groups:
        df = df.withColumn(indicator_name(g), (F.col(by) == F.lit(g)).cast("int"))
    return df

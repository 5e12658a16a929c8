"""Statistics of a mosaic that are kept up to date while tiles arrive.

Each tile is summed up once: count, extremes, sums and a quantile sketch. Statistics of
the mosaic come from these summaries alone, so an update reads only the new tile's cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noctua.operators.raster import pixel_table

# Ranks are off by about 0.0002 of all values, and hardly ever by 0.001.
SKETCH_SIZE = 32_000
QUANTILES = {"median": 0.5, "p10": 0.1, "p25": 0.25, "p75": 0.75, "p90": 0.9, "p95": 0.95, "p99": 0.99}


def tile_summaries(pixels: DataFrame, tiles: DataFrame) -> DataFrame:
    """One summary for each row of `tiles` (tile_id, nodata, west, north, step), also for tiles without values."""
    v = F.col("value")
    found = pixel_table(pixels, tiles).groupBy("tile_id").agg(
        F.count(v).alias("count"), F.min(v).alias("min"), F.max(v).alias("max"), F.sum(v).alias("sum"), F.sum(v * v).alias("squares"),
        F.kll_sketch_agg_double(v, SKETCH_SIZE).alias("sketch"))
    return tiles.select("step", "tile_id", "west", "north").join(found, "tile_id", "left")


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.sum("count").alias("count"), F.min("min").alias("min"), F.max("max").alias("max"), F.sum("sum").alias("sum"),
        F.sum("squares").alias("squares"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))


def stats_by_step(summaries: DataFrame) -> DataFrame:
    """Statistics of the mosaic after every step. A tile is valid until one with the same
    west and north arrives.

    The time for which a tile is valid is cut into spans whose lengths are powers of two,
    and the summaries of each span are merged once. A step then merges one span of each
    length, not all tiles."""
    last = summaries.agg(F.max("step")).first()[0] or 0
    span: Column = F.expr("shiftleft(1, level)")
    level = F.explode(F.sequence(F.lit(0), F.lit(last.bit_length()))).alias("level")
    until = F.lead("step", 1, last + 1).over(Window.partitionBy("west", "north").orderBy("step"))
    first, final = F.ceil(F.col("step") / span), F.floor(F.col("until") / span) - 1
    pair = F.floor(F.col("span") / 2) * 2
    spans = (summaries.withColumn("until", until).select("*", level)
             .select("*", F.explode(F.array_distinct(F.array(first, final))).alias("span"))
             .where((F.col("span") >= first) & (F.col("span") <= final))
             # Where the span of double length fits too, it stands for this one.
             .where((pair * span < F.col("step")) | ((pair + 2) * span > F.col("until"))))
    steps = summaries.sparkSession.range(last + 1).select(F.col("id").cast("int").alias("step"), level)
    steps = steps.withColumn("span", F.floor(F.col("step") / span))
    states = _merged(steps.join(_merged(spans, "level", "span"), ["level", "span"], "left"), "step")
    n, mean = F.col("count"), F.col("sum") / F.col("count")
    quantiles = [F.when(n > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p))).alias(name) for name, p in QUANTILES.items()]
    arrived = summaries.where("step > 0").select("step", "tile_id")
    return states.withColumn("count", F.coalesce(n, F.lit(0))).join(arrived, "step", "left").select(
        "step", "tile_id", "count", "min", "max", F.when(n > 0, mean).alias("mean"),
        F.when(n > 0, F.sqrt(F.greatest(F.col("squares") / n - mean * mean, F.lit(0.0)))).alias("std"), "sum", *quantiles)

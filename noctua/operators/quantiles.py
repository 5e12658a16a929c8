"""Exact quantiles without a single in-memory buffer of all values.

Spark's exact `percentile` keeps every distinct value of a group in one
buffer, which suits per-group statistics of moderate size but not a whole
raster or the distances of all point pairs. For large inputs each quantile
is found by refinement: a mergeable sketch (`percentile_approx`) gives a
narrow value bracket that must contain the target ranks; one pass counts the
rows below the bracket and keeps the distinct values inside it (a number
bounded by the sketch's accuracy); the exact ranks are then read off a
running count over those few values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Inputs up to this many rows use Spark's exact `percentile`.
IN_MEMORY_ROWS = 500_000
# Largest number of rows that may fall inside one bracket.
BRACKET_ROWS = 200_000


def exact_quantiles(df: DataFrame, value: str, probs, in_memory_rows: int = IN_MEMORY_ROWS) -> DataFrame:
    """One row with columns q0.. of the exact quantiles (linear interpolation at
    position p (n - 1) of the sorted non-NULL values); NULL for an empty input."""
    probs = [float(p) for p in probs]
    vals = df.where(F.col(value).isNotNull()).select(F.col(value).alias("v"))
    n = vals.count()
    if n <= in_memory_rows:
        q = vals.agg(F.percentile("v", probs).alias("_q"))
        return q.select(*[F.col("_q")[j].alias(f"q{j}") for j in range(len(probs))])
    return _refined(vals, n, probs)


def _refined(vals: DataFrame, n: int, probs) -> DataFrame:
    # The sketch's rank error is at most n / accuracy; widen by three errors.
    accuracy = max(10_000, int(3 * 2 * n / BRACKET_ROWS) + 1)
    margin = 3.0 / accuracy
    edges = []
    for p in probs:
        edges += [max(0.0, p - margin), min(1.0, p + margin)]
    sk = vals.agg(F.percentile_approx("v", edges, accuracy).alias("_e"))
    m = len(probs)
    brackets = F.array(*[F.struct(F.lit(j).alias("j"), F.col("_e")[2 * j].alias("lo"),
                                  F.col("_e")[2 * j + 1].alias("hi")) for j in range(m)])
    tagged = vals.crossJoin(F.broadcast(sk.select(brackets.alias("_b"))))
    wide = tagged.agg(*[F.count_if(F.col("v") < F.col("_b")[j]["lo"]).alias(f"_c{j}") for j in range(m)])
    below = wide.select(F.explode(F.array(*[F.struct(F.lit(j).alias("j"), F.col(f"_c{j}").alias("_below"))
                                            for j in range(m)])).alias("r")).select("r.*")
    any_inside = None
    for j in range(m):
        cond = (F.col("v") >= F.col("_b")[j]["lo"]) & (F.col("v") <= F.col("_b")[j]["hi"])
        any_inside = cond if any_inside is None else any_inside | cond
    inside = (tagged.where(any_inside)
              .select("v", F.explode(F.filter("_b", lambda b: (F.col("v") >= b["lo"]) & (F.col("v") <= b["hi"])))
                      .alias("b"))
              .groupBy(F.col("b.j").alias("j"), "v").agg(F.count("*").alias("_t")))
    # Each bracket holds at most about BRACKET_ROWS distinct values.
    run = inside.withColumn("_end", F.sum("_t").over(
        Window.partitionBy("j").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    targets = []
    for j, p in enumerate(probs):
        h = p * (n - 1)
        k0 = int(h // 1)
        targets.append((j, h, k0, k0 + 1 if h > k0 else k0))
    tg = vals.sparkSession.createDataFrame(targets, "j int, h double, k0 long, k1 long")
    pos = (run.join(F.broadcast(below), "j").join(F.broadcast(tg), "j")
           .withColumn("_first", F.col("_below") + F.col("_end") - F.col("_t"))
           .withColumn("_last", F.col("_below") + F.col("_end")))

    def at(k):
        return F.min(F.when((F.col("_first") <= F.col(k)) & (F.col(k) < F.col("_last")), F.col("v")))

    per = pos.groupBy("j", "h", "k0").agg(at("k0").alias("_v0"), at("k1").alias("_v1"))
    frac = F.col("h") - F.col("k0")
    per = per.withColumn("q", F.when(frac > 0, F.col("_v0") + frac * (F.col("_v1") - F.col("_v0")))
                         .otherwise(F.col("_v0")))
    return per.agg(*[F.max(F.when(F.col("j") == j, F.col("q"))).alias(f"q{j}") for j in range(m)])


def weighted_medians(df: DataFrame, keys: list[str], value: str, count: str) -> DataFrame:
    """Per group: n, mean and exact median of values that each stand for `count` rows.

    The median is read off a running count over the distinct values, which Spark
    sorts and spills, so no group's values are held in one buffer. Values are not NULL."""
    times = df.groupBy(*keys, F.col(value).alias("_v")).agg(F.sum(count).alias("_t"))
    upto = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = times.withColumn("_end", F.sum("_t").over(upto)).withColumn("n", F.sum("_t").over(Window.partitionBy(*keys)))
    at = lambda k: F.min(F.when(F.col("_end") > k, F.col("_v")))
    return run.groupBy(*keys, "n").agg((F.sum(F.col("_v") * F.col("_t")) / F.sum("_t")).alias("mean"),
                                       ((at(F.floor((F.col("n") - 1) / 2)) + at(F.floor(F.col("n") / 2))) / 2).alias("median"))

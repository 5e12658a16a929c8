"""Descriptive statistics, histograms, densities, correlations and rank tests.

All statistics are aggregates Spark computes partially on each partition
and merges after the shuffle. Exact quantiles use `percentile`, whose buffer
holds the distinct values of a group; see `quantiles.py` for inputs too large
for that.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noctua.functions.columns import normal_cdf, rating


def pct(n: Column, total: Column) -> Column:
    """100 * n / total, NULL when total is 0."""
    return F.try_divide(n.cast("double") * F.lit(100.0), total.cast("double"))


def describe(df: DataFrame, value: str = "luminosity") -> DataFrame:
    """count, mean, sample std, min, quartiles and max in one aggregate."""
    v = F.col(value)
    return df.agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.percentile(v, 0.25).alias("q25"), F.median(v).alias("median"),
        F.percentile(v, 0.75).alias("q75"), F.max(v).alias("max"))


def group_luminosity(df: DataFrame, by: str, value: str = "luminosity") -> DataFrame:
    return df.groupBy(by).agg(F.count("*").alias("n"), F.avg(value).alias("mean_luminosity"),
                              F.median(value).alias("median_luminosity"))


def distribution(df: DataFrame, dims: list[str]) -> DataFrame:
    """(dimension, value, n, pct) for each dimension; pct of all rows.

    One grouped count per dimension (tiny outputs), unioned, with the total
    from a one-row aggregate."""
    total = df.agg(F.count("*").alias("_total"))
    parts = [df.groupBy(F.col(d).cast("string").alias("value")).count()
             .select(F.lit(d).alias("dimension"), "value", F.col("count").alias("n")) for d in dims]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.crossJoin(F.broadcast(total)).select(
        "dimension", "value", "n", pct(F.col("n"), F.col("_total")).alias("pct"))


def mode_of(col: str) -> Column:
    """Most frequent value; the smallest among ties."""
    return F.mode(col, True)


def histogram_edges(df: DataFrame, value: str, k: int) -> DataFrame:
    """One row: lo, hi (widened by 0.5 both ways when equal), width, n."""
    lo, hi = F.min(value), F.max(value)
    return (df.agg(lo.alias("_lo"), hi.alias("_hi"), F.count(value).alias("_n"))
            .where(F.col("_n") > 0)
            .select(F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("lo"),
                    F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("hi"),
                    F.col("_n").alias("n"))
            .withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(k))))


def bin_of(v: Column, lo: Column, width: Column, k: int) -> Column:
    """1-based bin; the maximum falls into the last bin."""
    return F.least(F.floor((v - lo) / width).cast("int") + 1, F.lit(k))


def histogram(df: DataFrame, value: str, k: int, by: str | None = None) -> DataFrame:
    """Equal-width histogram with k bins over [min, max], empty bins included.

    Values are counted per (group, bin) with a grouped aggregate, then joined
    to the k x groups grid of bins (small) so empty bins appear as 0.
    """
    vals = df.where(F.col(value).isNotNull())
    edges = histogram_edges(vals, value, k)
    keys = [by] if by else []
    counted = (vals.crossJoin(F.broadcast(edges))
               .withColumn("bin", bin_of(F.col(value), F.col("lo"), F.col("width"), k))
               .groupBy(*keys, "bin").agg(F.count("*").alias("count")))
    grid = edges.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(k))))
    if by:
        grid = grid.crossJoin(vals.select(by).distinct())
    grid = grid.withColumn("left", F.col("lo") + (F.col("bin") - 1) * F.col("width")) \
               .withColumn("right", F.col("lo") + F.col("bin") * F.col("width"))
    out = grid.join(counted, keys + ["bin"], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    return out.withColumn("density", F.col("count") / (F.col("n") * F.col("width")))


def kde(df: DataFrame, value: str, by: str | None = None, steps: int = 100) -> DataFrame:
    """Gaussian kernel density at `steps` even points from min to max.

    Bandwidth h = sample std * n^(-1/5) (Scott's rule) per group. Groups with
    fewer than 2 values or zero spread are absent. Every value meets every
    step: the work is steps x n, spread over the value partitions, with a
    partial sum per (group, step) before the shuffle.
    """
    keys = [by] if by else []
    vals = df.where(F.col(value).isNotNull())
    st = (vals.groupBy(*keys).agg(F.count(value).alias("_n"), F.stddev_samp(value).alias("_sd"),
                                  F.min(value).alias("_lo"), F.max(value).alias("_hi"),
                                  F.avg(value).alias("mean"), F.median(value).alias("median"))
          .where((F.col("_n") >= 2) & (F.col("_sd") > 0))
          .withColumn("_h", F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))))
    steps_df = st.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(steps - 1)))) \
                 .withColumn("x", F.col("_lo") + F.col("step") * (F.col("_hi") - F.col("_lo")) / F.lit(float(steps - 1)))
    if by:
        pairs = vals.join(F.broadcast(steps_df.select(by, "step", "x", "_h")), by)
    else:
        pairs = vals.crossJoin(F.broadcast(steps_df.select("step", "x", "_h")))
    u = (F.col("x") - F.col(value)) / F.col("_h")
    sums = pairs.groupBy(*keys, "step").agg(F.sum(F.exp(-u * u / 2.0)).alias("_s"))
    return (sums.join(steps_df, keys + ["step"])
            .withColumn("density", F.col("_s") / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi)))))


def box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers (furthest values inside) and outlier counts."""
    q = df.groupBy(by).agg(F.count(value).alias("n"), F.percentile(value, 0.25).alias("q1"),
                           F.median(value).alias("median"), F.percentile(value, 0.75).alias("q3")) \
          .withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_f = F.col("q1") - 1.5 * F.col("iqr")
    hi_f = F.col("q3") + 1.5 * F.col("iqr")
    v = F.col(value)
    w = (df.join(q.select(by, "q1", "q3", "iqr"), by)
         .groupBy(by).agg(F.min(F.when(v >= lo_f, v)).alias("lower_whisker"),
                          F.max(F.when(v <= hi_f, v)).alias("upper_whisker"),
                          F.count_if((v < lo_f) | (v > hi_f)).alias("n_outliers")))
    return q.join(w, by)


def indicator_moments(df: DataFrame, by: str, value: str):
    """Per-group counts and sums plus global moments, for indicator correlations."""
    glob = df.agg(F.count("*").alias("_n"), F.avg(value).alias("_mean"), F.stddev_pop(value).alias("_sd"))
    grp = df.groupBy(by).agg(F.count("*").alias("_k"), F.avg(value).alias("_gmean"))
    return grp.crossJoin(F.broadcast(glob))


def indicator_r() -> Column:
    """Pearson r of a 0/1 group indicator with the value, from group and global
    moments: r = (mean_g - mean) / std_pop * sqrt(k / (n - k))."""
    ok = (F.col("_k") < F.col("_n")) & (F.col("_sd") > 0)
    return F.when(ok, (F.col("_gmean") - F.col("_mean")) / F.col("_sd")
                  * F.sqrt(F.col("_k").cast("double") / (F.col("_n") - F.col("_k"))))


def category_correlation(df: DataFrame, by: str = "category_group", value: str = "luminosity") -> DataFrame:
    r = indicator_moments(df, by, value).withColumn("r", indicator_r())
    return r.select(F.col(by).alias(by), "r",
                    rating("r", [(0.5, "Strong"), (0.3, "Moderate")], "Weak", absolute=True).alias("strength"),
                    F.when(F.col("r").isNull(), F.lit(None).cast("string"))
                    .when(F.col("r") > 0, F.lit("Positive")).otherwise(F.lit("Negative")).alias("direction"))


def correlation_matrix(df: DataFrame, by: str = "category_group", value: str = "luminosity",
                       value_name: str = "luminosity") -> DataFrame:
    """Long (a, b, r) rows over the value and one indicator per occurring group.

    Indicator pairs follow from counts alone: r = -sqrt(ka kb / ((n-ka)(n-kb)))
    for distinct groups, so no wide indicator matrix is built."""
    mom = indicator_moments(df, by, value).withColumn("r", indicator_r())
    lum_g = mom.select(F.lit(value_name).alias("a"), F.col(by).alias("b"), "r")
    g_lum = mom.select(F.col(by).alias("a"), F.lit(value_name).alias("b"), "r")
    diag_lum = df.agg(F.stddev_pop(value).alias("_sd")).select(
        F.lit(value_name).alias("a"), F.lit(value_name).alias("b"),
        F.when(F.col("_sd") > 0, F.lit(1.0)).alias("r"))
    ga = mom.select(F.col(by).alias("a"), F.col("_k").alias("_ka"), "_n")
    gb = mom.select(F.col(by).alias("b"), F.col("_k").alias("_kb"))
    const = (F.col("_ka") >= F.col("_n")) | (F.col("_kb") >= F.col("_n"))
    gg = ga.crossJoin(gb).select(
        "a", "b",
        F.when(const, F.lit(None).cast("double"))
        .when(F.col("a") == F.col("b"), F.lit(1.0))
        .otherwise(-F.sqrt(F.col("_ka").cast("double") * F.col("_kb")
                           / ((F.col("_n") - F.col("_ka")) * (F.col("_n") - F.col("_kb"))))).alias("r"))
    return lum_g.unionByName(g_lum).unionByName(diag_lum).unionByName(gg)


def value_ranks(df: DataFrame, value: str, buckets: int = 64) -> DataFrame:
    """Distinct values with their tie count `t` and `below`, the number of rows
    with a strictly smaller value.

    A running sum over all distinct values would need one ordered partition.
    Instead values are cut into ordered buckets at approximate quantiles
    (a small array, broadcast); running sums are taken within each bucket and
    shifted by the totals of the earlier buckets (one row per bucket).
    """
    vc = df.groupBy(value).agg(F.count("*").alias("t"))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = vc.agg(F.percentile_approx(value, probs, 10000).alias("_cuts"))
    b = vc.crossJoin(F.broadcast(cuts)).withColumn(
        "_b", F.size(F.filter(F.col("_cuts"), lambda c: c < F.col(value)))).drop("_cuts")
    within = Window.partitionBy("_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_local", F.coalesce(F.sum("t").over(within), F.lit(0)))
    totals = b.groupBy("_b").agg(F.sum("t").alias("_bt"))
    # One row per bucket: at most `buckets` rows meet this window.
    offs = totals.withColumn("_off", F.coalesce(F.sum("_bt").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (b.join(F.broadcast(offs.select("_b", "_off")), "_b")
            .select(value, "t", (F.col("_local") + F.col("_off")).alias("below")))


def mann_whitney(df: DataFrame, by: str = "category_group", value: str = "luminosity") -> DataFrame:
    """Two-sided Mann-Whitney U of each group against all other rows.

    Mid-ranks come from `value_ranks`; U = rank sum - n1 (n1 + 1) / 2; the
    normal approximation uses tie and continuity corrections, p capped at 1.
    """
    ranks = value_ranks(df, value)
    per = df.groupBy(by, value).agg(F.count("*").alias("_c"))
    scored = per.join(ranks, value).withColumn("_mid", F.col("below") + (F.col("t") + 1) / 2.0)
    rs = scored.groupBy(by).agg(F.sum(F.col("_c") * F.col("_mid")).alias("_rs"), F.sum("_c").alias("n1"))
    ties = ranks.agg(F.sum(F.pow(F.col("t").cast("double"), 3) - F.col("t")).alias("_tt"),
                     F.sum("t").alias("_n"))
    gstats = df.groupBy(by).agg(F.avg(value).alias("mean"), F.median(value).alias("median"))
    n1, n = F.col("n1").cast("double"), F.col("_n").cast("double")
    n2 = n - n1
    var = n1 * n2 / 12.0 * (n + 1 - F.try_divide(F.col("_tt"), n * (n - 1)))
    ok = (n2 > 0) & (var > 0)
    u = F.col("_rs") - n1 * (n1 + 1) / 2.0
    z = (F.abs(u - n1 * n2 / 2.0) - 0.5) / F.sqrt(var)
    out = (rs.crossJoin(F.broadcast(ties))
           .withColumn("n2", (F.col("_n") - F.col("n1")).cast("long"))
           .withColumn("u", F.when(ok, u))
           .withColumn("z", F.when(ok, z))
           .withColumn("p", F.when(ok, F.least(F.lit(1.0), 2.0 * (1.0 - normal_cdf(F.col("z")))))))
    p = F.col("p")
    out = (out.withColumn("significant", F.when(p.isNotNull(), p < 0.05))
           .withColumn("stars", F.when(p.isNull(), F.lit(None).cast("string"))
                       .when(p < 0.001, "***").when(p < 0.01, "**").when(p < 0.05, "*").otherwise("ns"))
           .withColumn("small_sample", (F.col("n1") <= 8) | (F.col("n2") <= 8)))
    return out.join(gstats, by).select(by, F.col("n1").cast("long").alias("n1"), "n2", "u", "z", "p",
                                       "significant", "stars", "small_sample", "mean", "median")


def linear_trend(df: DataFrame, x: str, y: str) -> DataFrame:
    """n, least-squares slope and intercept of y on x, and Pearson r, with
    NULL where the line or r is undefined (constant input, fewer than 2 rows)."""
    s = df.agg(F.count(F.col(x)).alias("n"), F.covar_samp(x, y).alias("_cov"), F.var_samp(x).alias("_vx"),
               F.var_samp(y).alias("_vy"), F.avg(x).alias("_mx"), F.avg(y).alias("_my"))
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0)
    slope = F.when(ok, F.col("_cov") / F.col("_vx"))
    return (s.withColumn("slope", slope)
            .withColumn("intercept", F.when(ok, F.col("_my") - F.col("slope") * F.col("_mx")))
            .withColumn("r", F.when(ok & (F.col("_vy") > 0), F.col("_cov") / F.sqrt(F.col("_vx") * F.col("_vy"))))
            .select("n", "slope", "intercept", "r"))

"""Rank tests inside many small areas, with exact p values for small groups."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noctua.functions.columns import normal_cdf
from noctua.operators.quantiles import weighted_medians

# The normal approximation serves groups larger than this.
SMALL = 8
# Ranks of areas with more than half as many points are rounded to this many steps.
STEPS = 1 << 21


def rank_sum_tail(sizes: np.ndarray, chosen: int, off: float) -> float:
    """Share of all ways to choose some of the points whose rank sum is at least `off`
    away from the mean. `sizes` are the numbers of tied points, in order of their values.

    The ways are counted by rank sum with a generating function: the elementary
    symmetric polynomial of all points' ranks, from its power sums (Newton's identities),
    taken at roots of unity and turned back by a Fourier transform."""
    n = int(sizes.sum())
    doubled = 2 * np.cumsum(sizes) - sizes + 1  # twice the mid-rank
    scale = min(1.0, STEPS / (2 * n))
    rank = np.rint(doubled * scale).astype(np.int64)
    length = 1 << int(chosen * rank[-1]).bit_length()
    spectrum = np.fft.fft(np.bincount(rank, sizes, length))
    power = [None, *(spectrum[np.arange(length) * k % length] for k in range(1, chosen + 1))]
    ways = [np.ones(length, complex)]  # as shares of all ways to choose k points
    for k in range(1, chosen + 1):
        total = 0
        for i in range(1, k + 1):
            total = total + (-1) ** (i - 1) * ways[k - i] * power[i] * (math.comb(n, k - i) / math.comb(n, k))
        ways.append(total / k)
    share = np.fft.ifft(ways[-1]).real
    away = np.abs(np.arange(length) - chosen * (n + 1) * scale)
    return float(min(1.0, max(0.0, share[away >= 2 * off * scale - (1e-6 if scale == 1 else 0.5)].sum())))


def group_tests(df: DataFrame, area: str, group: str, value: str) -> DataFrame:
    """Per area and group: n1, n2, u, p, exact, significant, mean and median.

    The two-sided test compares the group's values with the area's other ones. u counts
    pairs in which the group is greater, ties half. With SMALL or fewer points on a side p is exact, otherwise it is
    the normal approximation with tie and continuity corrections. Without other
    points, or with one value only, there is no test."""
    counts = df.groupBy(area, group, F.col(value).alias("v")).agg(F.count("*").alias("n"))
    ties = counts.groupBy(area, "v").agg(F.sum("n").alias("t"))
    upto = Window.partitionBy(area).orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranks = ties.withColumn("mid", F.sum("t").over(upto) - (F.col("t") - 1) / 2)
    t = F.col("t").cast("double")
    areas = ties.groupBy(area).agg(F.sum("t").alias("all"), F.sum(t * t * t - t).alias("tied"), F.count("*").alias("values"),
                                   F.transform(F.array_sort(F.collect_list(F.struct("v", "t"))), lambda s: s["t"]).alias("sizes"))
    sums = counts.join(ranks, [area, "v"]).groupBy(area, group).agg(F.sum("n").alias("n1"), F.sum(F.col("n") * F.col("mid")).alias("ranks"))
    n1, n = F.col("n1").cast("double"), F.col("all").cast("double")
    n2 = n - n1
    small = (F.col("n1") <= SMALL) | (F.col("n2") <= SMALL)
    tested = (F.col("n2") > 0) & (F.col("values") > 1)
    u = F.col("ranks") - n1 * (n1 + 1) / 2
    off = F.abs(u - n1 * n2 / 2)
    z = (off - 0.5) / F.sqrt(n1 * n2 / 12 * (n + 1 - F.try_divide(F.col("tied"), n * (n - 1))))

    @F.arrow_udf("double")
    def tail(sizes: pa.Array, chosen: pa.Array, off: pa.Array) -> pa.Array:
        rows = zip(sizes, chosen.to_pylist(), off.to_pylist(), strict=True)
        return pa.array([None if c is None else rank_sum_tail(np.asarray(s.values), c, o) for s, c, o in rows], pa.float64())

    rows = sums.join(areas, area).withColumn("n2", F.col("all") - F.col("n1")).withColumn("u", F.when(tested, u)).withColumn("exact", small)
    exact = rows.where("exact AND u IS NOT NULL").withColumn("p", tail("sizes", F.least("n1", "n2"), off))
    other = rows.where("NOT exact OR u IS NULL").withColumn(
        "p", F.when(tested, F.least(F.lit(1.0), 2 * (1 - normal_cdf(z)))))
    medians = weighted_medians(counts, [area, group], "v", "n").drop("n")
    return (exact.unionByName(other).join(medians, [area, group])
            .select(area, group, "n1", "n2", "u", "p", "exact", (F.col("p") < 0.05).alias("significant"), "mean", "median"))

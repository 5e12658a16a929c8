"""Statistics against brute-force NumPy versions on small generated inputs."""

import math

import numpy as np
import pandas as pd
import pytest
from noctua.operators import stats as S
from noctua.operators.clustering import Z_COLS, centers_frame, kmeans_centers, nearest_center
from noctua.operators.quantiles import exact_quantiles
from noctua.plans.layers import sample_points


def frame(spark, **cols):
    return spark.createDataFrame(pd.DataFrame(cols))


@pytest.mark.parametrize("in_memory", [10_000_000, 0])
def test_exact_quantiles_match_numpy(spark, in_memory):
    rng = np.random.default_rng(7)
    v = np.concatenate([rng.normal(size=3000), np.zeros(500), rng.integers(0, 5, 700).astype(float)])
    df = frame(spark, v=v)
    probs = [0.0, 0.1, 0.25, 0.5, 0.8, 0.99, 1.0]
    got = exact_quantiles(df, "v", probs, in_memory_rows=in_memory).first()
    for j, p in enumerate(probs):
        assert got[f"q{j}"] == pytest.approx(np.quantile(v, p), abs=1e-12)


def test_exact_quantiles_empty(spark):
    df = spark.createDataFrame([], "v double")
    assert exact_quantiles(df, "v", [0.5], in_memory_rows=0).first()["q0"] is None


def midranks(x):
    order = np.argsort(x, kind="mergesort")
    ranks = np.empty(len(x))
    xs = x[order]
    i = 0
    while i < len(x):
        j = i
        while j + 1 < len(x) and xs[j + 1] == xs[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2.0 + 1
        i = j + 1
    return ranks


def test_mann_whitney_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    g = rng.choice(["a", "b", "c", "d"], size=400, p=[0.5, 0.3, 0.15, 0.05])
    y = np.round(rng.gamma(2.0, 3.0, size=400), 1) + (g == "a") * 0.8
    got = {r.category_group: r for r in S.mann_whitney(frame(spark, category_group=g, luminosity=y)).collect()}
    ranks = midranks(y)
    _, t = np.unique(y, return_counts=True)
    n = len(y)
    for k in "abcd":
        n1 = (g == k).sum()
        n2 = n - n1
        u = ranks[g == k].sum() - n1 * (n1 + 1) / 2
        var = n1 * n2 / 12 * (n + 1 - (t ** 3 - t).sum() / (n * (n - 1)))
        z = (abs(u - n1 * n2 / 2) - 0.5) / math.sqrt(var)
        p = min(1.0, math.erfc(z / math.sqrt(2)))
        assert got[k].u == pytest.approx(u)
        assert got[k].p == pytest.approx(p, abs=1e-6)
        assert got[k].small_sample == (n1 <= 8 or n2 <= 8)


def test_kde_matches_numpy(spark):
    rng = np.random.default_rng(5)
    v = rng.normal(10, 3, size=200)
    rows = sorted(S.kde(frame(spark, v=v), "v").collect(), key=lambda r: r.step)
    h = v.std(ddof=1) * len(v) ** -0.2
    xs = np.linspace(v.min(), v.max(), 100)
    dens = np.exp(-((xs[:, None] - v[None, :]) / h) ** 2 / 2).sum(1) / (len(v) * h * math.sqrt(2 * math.pi))
    assert [r.step for r in rows] == list(range(100))
    assert np.allclose([r.density for r in rows], dens, rtol=1e-9)


def test_histogram_maximum_in_last_bin_and_empty_bins(spark):
    v = [0.0, 0.0, 1.0, 10.0]
    rows = sorted(S.histogram(frame(spark, v=v), "v", 5).collect(), key=lambda r: r.bin)
    assert [r["count"] for r in rows] == [3, 0, 0, 0, 1]
    assert rows[-1].right == 10.0 and rows[0].left == 0.0


def points(n, seed=11):
    rng = np.random.default_rng(seed)
    x = np.round(rng.uniform(0, 1, n), 3)
    y = np.round(rng.uniform(0, 1, n), 3)
    x[:5] = x[5]
    y[:5] = y[5]  # coincident points
    return [f"p{i:04d}" for i in range(n)], x, y, rng


def test_kmeans_finds_separated_blobs(spark):
    rng = np.random.default_rng(4)
    centers = np.array([[0, 0, 0], [10, 0, 0], [0, 10, 0], [0, 0, 10], [10, 10, 10]], dtype=float)
    lab = np.repeat(np.arange(5), 40)
    feats = centers[lab] + rng.normal(scale=0.3, size=(200, 3))
    df = frame(spark, fsq_id=[f"k{i}" for i in range(200)], **{c: feats[:, i] for i, c in enumerate(Z_COLS)})
    cs = kmeans_centers(df.select(*Z_COLS), k=5, seed=42, starts=3)
    got = nearest_center(df, centers_frame(spark, cs)).select("fsq_id", "cluster").toPandas()
    got = got.set_index("fsq_id").loc[[f"k{i}" for i in range(200)], "cluster"].to_numpy()
    # Same partition as the blobs, whatever the ids.
    for k in range(5):
        assert len(set(got[lab == k])) == 1
    assert len(set(got)) == 5
    # Fixed point: each centre is the mean of its members.
    for k in range(5):
        assert np.allclose(feats[got == k].mean(0), cs[k], atol=1e-9)


def test_sample_is_repeatable_and_bounded(spark):
    ids = [f"s{i:05d}" for i in range(2000)]
    df = frame(spark, fsq_id=ids, v=np.arange(2000.0))
    a = {r.fsq_id for r in sample_points(df, 100, 42).collect()}
    b = {r.fsq_id for r in sample_points(df.repartition(13), 100, 42).collect()}
    c = {r.fsq_id for r in sample_points(df, 100, 43).collect()}
    assert len(a) == 100 and a == b and a != c
    assert len(sample_points(df, 5000, 42).collect()) == 2000


def test_indicator_correlation_equals_pearson(spark):
    rng = np.random.default_rng(9)
    g = rng.choice(["x", "y", "z"], 300)
    v = rng.normal(size=300) + (g == "x")
    got = {r.category_group: r.r for r in S.category_correlation(frame(spark, category_group=g, luminosity=v)).collect()}
    for k in "xyz":
        assert got[k] == pytest.approx(np.corrcoef((g == k).astype(float), v)[0, 1], rel=1e-9)
    m = {(r.a, r.b): r.r for r in S.correlation_matrix(frame(spark, category_group=g, luminosity=v)).collect()}
    assert m[("x", "y")] == pytest.approx(np.corrcoef((g == "x").astype(float), (g == "y").astype(float))[0, 1])
    assert m[("luminosity", "luminosity")] == 1.0

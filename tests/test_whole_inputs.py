"""Jobs use every point, say so when they can't, and accept empty areas."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from noctua.operators.clustering import Z_COLS, kmeans_centers
from noctua.plans import analysis, jobs
from noctua.sources.tables import read_table


def clustered(n, seed=4):
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(rng.normal(size=(n, 3)), columns=list(Z_COLS))
    pdf["cluster"] = (pdf[Z_COLS[0]] > 0).astype("int32") + 2 * (np.arange(n) == 7)
    pdf.insert(0, "fsq_id", [f"p{i}" for i in range(n)])
    return pdf


def test_empty_points_have_centres_but_no_clusters(spark):
    assert len(kmeans_centers(spark.createDataFrame(clustered(20)).limit(0), k=3)) == 3


def test_prepared_points_come_with_their_own_summary(spark, sf0001, tmp_path):
    points = jobs.prepare_pois(spark, sf0001, str(tmp_path / "out"), area_id=2)
    written = spark.read.json(str(tmp_path / "out/poi_summary")).select("n").first()
    assert written.n == points.count() == spark.read.parquet(str(tmp_path / "out/points_parquet")).count()


def test_places_without_release_dates_are_refused(spark, sf0001, tmp_path):
    spark.read.parquet(os.path.join(sf0001, "places.parquet")).drop("dt").write.parquet(str(tmp_path / "places.parquet"))
    with pytest.raises(ValueError, match="dt"):
        read_table(spark, str(tmp_path), "places")


def test_report_describes_the_clusters_of_the_same_run(spark, sf0001, tmp_path):
    out = str(tmp_path / "run")
    jobs.full_run(spark, sf0001, out)
    table = spark.read.parquet(f"{out}/integrate/integrated_parquet")
    sizes = {str(r.cluster): float(r["count"]) for r in table.groupBy("cluster").count().collect()}
    report = spark.read.json(f"{out}/analysis_report/report").select(F.inline("sections.cluster")).where("metric = 'n' AND key IS NOT NULL")
    assert {r.key: r.value for r in report.collect()} == sizes


def test_shares_rank_localities(spark, sf0001):
    rows = analysis.anomaly_localities(spark, sf0001).collect()
    assert all(r.rank == 1 + sum(o.share_pct > r.share_pct for o in rows) for r in rows)

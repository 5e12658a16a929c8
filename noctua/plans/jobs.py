"""End-to-end jobs: prepare points and raster, integrate, analyse, summarise.

Each stage writes its outputs below one output folder; `full_run` skips a
stage whose outputs are complete, so a run stopped part-way resumes from the
last finished stage.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noctua.functions.columns import rating
from noctua.operators import stats as S
from noctua.operators.clustering import Z_COLS, centers_frame, kmeans_centers, nearest_center, standardize
from noctua.plans import analysis, light, spatial
from noctua.plans.files import raster_export
from noctua.plans.inputs import (DEFAULT_AREA, DEFAULT_YEAR, clustered_points, flag_anomalies,
                                 integrate_places, integrated_points, tables)
from noctua.plans.places import null_profile_of, prepared_points
from noctua.session import materialize, run_folder
from noctua.sources import fs
from noctua.sources.geojson import write_geojson
from noctua.sources.reports import write_csv, write_json_document
from noctua.sources.tables import require_columns

STAGE_DONE = "_STAGE_DONE"
# Neighbours in the reports' spatial sections: about 200 m, a distance that no two
# points with six decimals have exactly.
NEIGHBOUR_DEGREES = 0.0020005


def _done(spark: SparkSession, path: str) -> bool:
    return fs.exists(spark, os.path.join(path, STAGE_DONE))


def _mark(spark: SparkSession, path: str, info: dict) -> None:
    fs.write_text(spark, os.path.join(path, STAGE_DONE), json.dumps(info))


def prepare_pois(spark: SparkSession, folder: str, out: str | None = None,
                 area_id: int = DEFAULT_AREA) -> DataFrame:
    """Study points of the latest releases with geometry and category group;
    written as one GeoJSON point collection per shard and as Parquet without
    geometry, with their poi_summary as JSON. Returns the prepared rows."""
    out = out or run_folder(spark, "prepare_pois")
    pts = materialize(prepared_points(spark, folder, area_id), "prepared_points")
    write_geojson(pts, os.path.join(out, "points_geojson"))
    pts.drop("geometry").write.mode("overwrite").parquet(os.path.join(out, "points_parquet"))
    write_json_document(analysis.poi_summary_of(pts), os.path.join(out, "poi_summary"))
    return pts


def prepare_raster(spark: SparkSession, folder: str, out: str | None = None, area_id: int = DEFAULT_AREA,
                   year: int = DEFAULT_YEAR) -> DataFrame:
    """Clip the year's scenes to the box, classify zones, write the clipped and
    zoned tiles with their grid spec and the clip's statistics as JSON.
    Fails when the box meets no scene."""
    from noctua.functions.columns import light_zone
    out = out or run_folder(spark, "prepare_raster")
    raster_export(spark, folder, os.path.join(out, "clipped"), area_id, year,
                  zones_out=os.path.join(out, "zones"))
    write_json_document(light.raster_stats(spark, folder, area_id, year), os.path.join(out, "raster_stats"))
    clip = light.clipped(spark, folder, area_id, year)
    return clip.select("tile_id", "px_row", "px_col", "value", light_zone("value").alias("zone"))


def integrated_with_kmeans(spark: SparkSession, folder: str, k: int = 5, seed: int = 42,
                           starts: int = 10) -> DataFrame:
    """Integrated points with k-means clusters and median-threshold anomaly flags."""
    pts = integrated_points(spark, folder)
    z = materialize(standardize(pts))
    centers = kmeans_centers(z.select(*Z_COLS), k, seed, starts)
    clustered = nearest_center(z, centers_frame(spark, centers)).drop("_dist")
    return materialize(flag_anomalies(clustered), "integrated")


def integrate_pois_light(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Attach luminosity, cluster by light and position, flag anomalies; write
    the integrated points as GeoJSON and Parquet and their statistics as JSON."""
    out = out or run_folder(spark, "integrate")
    df = integrated_with_kmeans(spark, folder)
    cols = ["fsq_id", "latitude", "longitude", "category_name", "category_group", "luminosity",
            "cluster", "high_luminosity", "anomaly_type"]
    write_geojson(df.drop("geometry"), os.path.join(out, "integrated_geojson"))
    df.write.mode("overwrite").parquet(os.path.join(out, "integrated_parquet"))
    stats = df.groupBy(F.col("category_group").alias("category")).agg(
        F.count("*").alias("n"), F.avg("luminosity").alias("mean_luminosity"),
        F.median("luminosity").alias("median_luminosity")).agg(F.map_from_entries(F.collect_list(F.struct(
        "category", F.struct("n", "mean_luminosity", "median_luminosity")))).alias("categories"))
    extent = analysis.spatial_extent_of(df)
    write_json_document(stats.crossJoin(extent.select(F.struct(*extent.columns).alias("extent"))),
                        os.path.join(out, "integration_stats"))
    return df.select(*cols)


def preprocessing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row: prepared point count, groups, reference system, quality verdict,
    and the clipped raster's coverage, range and mean."""
    pts = prepared_points(spark, folder).drop("geometry")
    nulls = null_profile_of(pts).agg(F.sum("n_missing").alias("_missing"))
    p = pts.agg(F.count("*").alias("total_records"), F.countDistinct("category_group").alias("categories"))
    clip = light.clipped(spark, folder)
    r = clip.agg(F.count("*").alias("total_pixels"), F.count("value").alias("valid_pixels"),
                 F.min("value").alias("pixel_min"), F.max("value").alias("pixel_max"),
                 F.avg("value").alias("pixel_mean"))
    return (p.crossJoin(nulls).crossJoin(r)
            .select("total_records", "categories", F.lit("EPSG:4326").alias("coordinate_system"),
                    F.when(F.col("_missing") == 0, "Good").otherwise("Needs attention").alias("data_quality"),
                    "total_pixels", "valid_pixels",
                    S.pct(F.col("valid_pixels"), F.col("total_pixels")).alias("coverage_percent"),
                    "pixel_min", "pixel_max", "pixel_mean"))


def integration_summary_of(df: DataFrame) -> DataFrame:
    lum = F.col("luminosity")
    return df.agg(
        F.count("*").alias("total_pois"), F.countDistinct("category_group").alias("n_groups"),
        F.countDistinct("cluster").alias("n_clusters"), F.countDistinct("anomaly_type").alias("n_anomaly_types"),
        F.avg(lum).alias("lum_mean"), F.median(lum).alias("lum_median"), F.stddev_samp(lum).alias("lum_std"),
        F.min(lum).alias("lum_min"), F.max(lum).alias("lum_max"),
        F.count_if(lum == 0).alias("zero_count"),
        S.pct(F.count_if(lum == 0), F.count("*")).alias("zero_pct"),
        F.min("longitude").alias("min_lon"), F.min("latitude").alias("min_lat"),
        F.max("longitude").alias("max_lon"), F.max("latitude").alias("max_lat"))


def integration_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row summarising the integrated table: totals, distinct groups,
    clusters and anomaly types, luminosity statistics, zeros and bounds."""
    return integration_summary_of(integrated_with_kmeans(spark, folder))


def key_findings_of(spark: SparkSession, folder: str, df: DataFrame) -> DataFrame:
    """Seven findings rows from the clustered points `df`."""
    ext = analysis.spatial_extent_of(df)
    corr = S.category_correlation(df).where(F.col("r").isNotNull()) \
        .orderBy(F.abs(F.col("r")).desc(), F.col("category_group")).limit(1)
    sil = spatial.silhouette_of(df).select("score", "quality")
    rate = analysis.anomaly_rate_of(df).select("rate_pct")
    ext = ext.select("width_km", "height_km")
    base = df.agg(F.count("*").alias("n"), F.countDistinct("category_group").alias("g"),
                  F.avg("luminosity").alias("m"))
    one = base.crossJoin(ext).crossJoin(sil).crossJoin(rate)
    one = one.join(corr.select(F.col("category_group").alias("_cg"), F.col("r").alias("_r")), how="left")
    def finding(ord_, metric, value, interpretation):
        if isinstance(interpretation, str):
            interpretation = F.lit(interpretation)
        return F.struct(F.lit(ord_).alias("ord"), F.lit(metric).alias("metric"),
                        value.cast("string").alias("value"), interpretation.alias("interpretation"))

    rows = F.array(
        finding(1, "Total POIs", F.col("n"), "Points of interest in the study area"),
        finding(2, "Categories", F.col("g"), "Distinct category groups"),
        finding(3, "Mean Luminosity", F.format_string("%.2f", F.col("m")),
                "Average night-time radiance at the points"),
        finding(4, "Study Area", F.format_string("%.1f x %.1f km", F.col("width_km"), F.col("height_km")),
                "Width and height of the points' bounding box"),
        finding(5, "Strongest Category Correlation", F.format_string("%s: %.3f", F.col("_cg"), F.col("_r")),
                rating("_r", [(0.5, "Strong luminosity association"), (0.3, "Moderate luminosity association")],
                       "Weak luminosity association", absolute=True)),
        finding(6, "Clustering Quality", F.format_string("%s (%.3f)", F.col("quality"), F.col("score")),
                "Mean silhouette of the clusters"),
        finding(7, "Anomaly Rate", F.format_string("%.1f%%", F.col("rate_pct")),
                rating("rate_pct", [(20.0, "High anomaly rate - diverse patterns"),
                                    (10.0, "Moderate anomaly rate - some outliers")],
                       "Low anomaly rate - consistent patterns")))
    return one.select(F.explode(rows).alias("r")).select(
        F.col("r.ord").cast("int").alias("ord"), F.col("r.metric").alias("metric"),
        F.col("r.value").alias("value"), F.col("r.interpretation").alias("interpretation"))


def key_findings(spark: SparkSession, folder: str, out: str | None = None,
                 points: DataFrame | None = None) -> DataFrame:
    """Metric, value and interpretation rows for the study area, also written
    as CSV with a header. `points` is an integrated table made earlier."""
    out = out or run_folder(spark, "key_findings")
    kf = materialize(key_findings_of(spark, folder, clustered_points(spark, folder) if points is None else points), "key_findings")
    write_csv(kf.select("ord", F.col("metric").alias("Metric"), F.col("value").alias("Value"),
                        F.col("interpretation").alias("Interpretation")), out, order="ord")
    return kf


def report_rows(spark: SparkSession, folder: str, df: DataFrame) -> DataFrame:
    """The five-section analysis report as (section, key, metric, value, label) rows."""
    def rows(section, frame, key_col, metrics, label=None):
        key = F.lit(None).cast("string") if key_col is None else F.col(key_col).cast("string")
        lab = F.lit(None).cast("string") if label is None else F.col(label).cast("string")
        return frame.select(F.explode(F.array(*[
            F.struct(F.lit(section).alias("section"), key.alias("key"), F.lit(m).alias("metric"),
                     F.col(m).cast("double").alias("value"), lab.alias("label")) for m in metrics])).alias("r")
        ).select("r.*")

    desc = S.describe(df)
    ext = analysis.spatial_extent_of(df)
    dist = S.distribution(df, ["category_group"])
    corr = S.category_correlation(df)
    mw = S.mann_whitney(df)
    mor = spatial.morans_i_of(df, radius=NEIGHBOUR_DEGREES)
    prof = analysis.cluster_profile_of(df)
    sil = spatial.silhouette_of(df)
    anom = analysis.anomaly_profile_of(df)
    parts = [
        rows("descriptive", desc, None, desc.columns),
        rows("descriptive", ext, None, ext.columns),
        rows("descriptive", dist, "value", ["n", "pct"]),
        rows("correlation", corr, "category_group", ["r"], "strength"),
        rows("correlation", mw, "category_group", ["u", "z", "p", "mean", "median"], "stars"),
        rows("spatial", mor, None, ["n", "cutoff", "morans_i"], "pattern"),
        rows("cluster", prof, "cluster", ["n", "mean", "std", "median"], "modal_group"),
        rows("cluster", sil, None, ["n", "score"], "quality"),
        rows("anomaly", anom, "anomaly_type", ["n", "mean_luminosity", "median_luminosity"], "dominant_group"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def analysis_report(spark: SparkSession, folder: str, out: str | None = None,
                    points: DataFrame | None = None) -> DataFrame:
    """Description, correlation, spatial autocorrelation, clusters and anomalies
    of the integrated points, as rows and as one nested JSON document. All
    points enter every section. `points` is an integrated table made earlier."""
    out = out or run_folder(spark, "analysis_report")
    df = clustered_points(spark, folder) if points is None else points
    rep = materialize(report_rows(spark, folder, df), "analysis_report_rows")
    nested = rep.groupBy("section").agg(F.collect_list(F.struct("key", "metric", "value", "label")).alias("items"))
    doc = nested.agg(F.map_from_entries(F.collect_list(F.struct("section", "items"))).alias("sections"))
    write_json_document(doc, out)
    return rep


REPORT_COLUMNS = ("fsq_id", "latitude", "longitude", "category_group", "luminosity", "cluster", "anomaly_type", *Z_COLS)


def table_report(points: DataFrame) -> DataFrame:
    """Description, correlation, spatial pattern, clusters and anomalies of a stored
    integrated table as (section, item, metric, value) rows over all its points. A
    missing column or a repeated id fails; an undefined metric has a NULL value."""
    require_columns(points, REPORT_COLUMNS, "integrated table")
    twice = points.groupBy("fsq_id").count().where("count > 1").first()
    if twice:
        raise ValueError(f"fsq_id {twice.fsq_id} is stored {twice['count']} times")

    def rows(section: str, frame: DataFrame, item: str | None, metrics: dict[str, str]) -> DataFrame:
        return frame.select(
            F.lit(section).alias("section"), (F.col(item).cast("string") if item else F.lit("all")).alias("item"),
            F.inline(F.array(*[F.struct(F.lit(name).alias("metric"), F.col(c).cast("double").alias("value"))
                               for c, name in metrics.items()])))

    described = S.describe(points)
    clusters = points.groupBy("cluster").agg(F.count("*").alias("n"), F.avg("luminosity").alias("mean"))
    same = lambda *names: {n: n for n in names}
    return (rows("descriptive", described, None, same(*described.columns))
            .unionByName(rows("correlation", S.category_correlation(points), "category_group", same("r")))
            .unionByName(rows("spatial", spatial.morans_i_of(points, radius=NEIGHBOUR_DEGREES), None, same("morans_i")))
            .unionByName(rows("cluster", clusters, "cluster", same("n", "mean")))
            .unionByName(rows("cluster", spatial.silhouette_of(points), None, same("score")))
            .unionByName(rows("anomaly", analysis.anomaly_profile_of(points), "anomaly_type",
                              same("n", "mean_luminosity", "median_luminosity"))))


def integrated_table_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the integrated table, then report on it as stored, also as JSON."""
    out = out or run_folder(spark, "table_report")
    table = os.path.join(out, "integrated")
    clustered_points(spark, folder).select(*REPORT_COLUMNS).write.mode("overwrite").parquet(table)
    report = materialize(table_report(spark.read.parquet(table)), "table_report")
    write_json_document(report.agg(F.collect_list(F.struct(*report.columns)).alias("report")), os.path.join(out, "report"))
    return report


def release_changes(stored: DataFrame, fresh: DataFrame, delivered: DataFrame) -> DataFrame:
    """What a release does to a stored integrated table: every place of either, with
    its new row (the stored one if it was removed) and status added, removed, changed
    or unchanged. `fresh` holds the integrated points of the release, `delivered` the
    ids of all its places; a stored place that the release does not deliver stays."""
    columns = [c for c in stored.columns if c != "fsq_id"]
    row = F.struct(*columns)
    both = (stored.select("fsq_id", row.alias("old")).join(fresh.select("fsq_id", row.alias("new")), "fsq_id", "full")
            .join(delivered.select("fsq_id", F.lit(True).alias("delivered")).distinct(), "fsq_id", "left"))
    same = F.lit(True)
    for c in ("latitude", "longitude", "category_name"):
        same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    status = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull() & F.col("delivered"), "removed")
              .when(F.col("new").isNull() | same, "unchanged").otherwise("changed"))
    return both.select("fsq_id", F.coalesce("new", "old").alias("row"), status.alias("status")).select("fsq_id", "row.*", "status")


def release_update(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Bring the integrated table of all earlier releases up to date with the latest
    one. Only the places of that release are integrated anew. Writes `stored` and
    `updated` below `out` and returns every place with its status."""
    out = out or run_folder(spark, "release_update")
    t = tables(spark, folder)
    latest = F.lit(t.places.agg(F.max("dt")).first()[0])
    columns = ["fsq_id", "latitude", "longitude", "category_name", "category_group", "luminosity"]
    stored = os.path.join(out, "stored")
    integrate_places(t.places.where(F.col("dt") < latest), t).select(*columns).write.mode("overwrite").parquet(stored)
    release = t.places.where(F.col("dt") == latest)
    changes = materialize(release_changes(spark.read.parquet(stored), integrate_places(release, t).select(*columns),
                                          release.select("fsq_id")), "release_changes")
    changes.where("status <> 'removed'").drop("status").write.mode("overwrite").parquet(os.path.join(out, "updated"))
    return changes


def full_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Prepare points and raster, integrate, analyse and summarise, writing
    every output below `out` and a run report. The analysis reads the integrated
    table that the run wrote. Stages whose outputs are complete are skipped while
    the input files are the same, so a stopped run resumes where it left off."""
    out = out or run_folder(spark, "full_run")
    source = fs.fingerprint(spark, folder)

    def integrated() -> DataFrame:
        return spark.read.parquet(os.path.join(out, "integrate", "integrated_parquet"))

    stages = [
        ("prepare_pois", lambda p: prepare_pois(spark, folder, p)),
        ("prepare_raster", lambda p: prepare_raster(spark, folder, p)),
        ("integrate", lambda p: integrate_pois_light(spark, folder, p)),
        ("analysis_report", lambda p: analysis_report(spark, folder, os.path.join(p, "report"), integrated())),
        ("key_findings", lambda p: key_findings(spark, folder, os.path.join(p, "csv"), integrated())),
    ]
    report = []
    for name, run in stages:
        path = os.path.join(out, name)
        info = json.loads(fs.read_text(spark, os.path.join(path, STAGE_DONE))) if _done(spark, path) else {}
        if info.get("source") == source:
            report.append((name, "resumed", path, int(info["rows"])))
            continue
        n = run(path).count()
        _mark(spark, path, {"rows": n, "source": source})
        report.append((name, "completed", path, n))
    rep = spark.createDataFrame(report, "stage string, status string, path string, rows long")
    write_json_document(rep.agg(F.collect_list(F.struct(*rep.columns)).alias("stages")),
                        os.path.join(out, "run_report"))
    return rep

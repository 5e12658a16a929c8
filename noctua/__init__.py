"""noctua: points of interest and night-time light rasters as Spark DataFrames.

The package cuts place releases and light scenes to a study area, joins each
place to the pixel that holds it, and computes quality profiles, light zones,
hotspots, anomaly flags, clusters, correlations, rank tests and spatial
autocorrelation with Spark SQL and MLlib.

Layout:
    sources/    readers and writers (Parquet, GeoJSON, JSON, CSV, raster tiles)
    functions/  column expressions shared by many operators
    operators/  DataFrame -> DataFrame building blocks
    plans/      named jobs over a folder of tables, and their reference SQL
    streaming/  incremental ingest of place releases
"""

__version__ = "0.1.0"

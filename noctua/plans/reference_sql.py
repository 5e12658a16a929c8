"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each `sql/<job>.sql` file holds the final SELECT of one job; the shared
inputs (current places, study points, pixels, integrated points, anomaly
flags and stand-in clusters) are the CTEs of `sql/integrated_points.sql`.
The tables are expected as views named places, study_areas, light_tiles,
light_pixels and place_categories. The test suite runs these statements
with DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
PREFIX = "integrated_points"


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and f[:-4] != PREFIX)


def reference_sql(job: str) -> str:
    with open(os.path.join(SQL_DIR, f"{job}.sql")) as fh:
        return reference_sql_with(fh.read())


def reference_sql_with(body: str) -> str:
    """A final SELECT (or further CTEs and a SELECT) after the shared inputs."""
    with open(os.path.join(SQL_DIR, f"{PREFIX}.sql")) as fh:
        return fh.read() + body

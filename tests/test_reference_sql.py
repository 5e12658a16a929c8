"""Every job with reference SQL returns the same rows as DuckDB running it."""

import os

import pytest

from noctua.plans.reference_sql import available, reference_sql
from duck_compare import assert_same, run_sql
from registry import JOBS
NAMES = [n for n in available() if n in JOBS]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sf0001(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.001")
    assert_same(JOBS[name](spark, folder), run_sql(folder, reference_sql(name)), rel=1e-7, abs_tol=1e-7)

"""Every job that has a SQL restatement returns the same rows as that SQL."""

from __future__ import annotations

import os

import pytest
from compare import assert_same_rows

from fleetlane.plans import jobs, reference_sql, reference_sql_names

# Columns holding generated ids, which the SQL does not restate.
GENERATED = {"geofence_visits": ("id",)}


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    job = getattr(jobs, name)
    assert_same_rows(job(spark, folder), folder, reference_sql(name), ignore=GENERATED.get(name, ()))

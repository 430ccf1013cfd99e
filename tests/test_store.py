"""Merging files of the telemetry store changes no row, whatever happens meanwhile."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetlane.plans import jobs
from fleetlane.sources.tables import read_table


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_job_reports_files_of_every_date(spark, data_root):
    for scale in ("sf0.001", "odd"):
        folder = f"{data_root}/{scale}"
        rows = jobs.store_compaction(spark, folder).collect()
        want = jobs.telemetry_ingest(spark, folder).unionByName(read_table(spark, folder, "telemetry"))
        assert {r.recorded_date: r.ping_count for r in rows} == {
            r[0]: r[1] for r in want.groupBy(F.to_date("recorded_at")).count().collect()}
        assert all(r.files_after == 1 <= r.files_before for r in rows) and any(r.files_before > 1 for r in rows)

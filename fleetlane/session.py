"""SparkSession settings the jobs are designed for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC as the session zone (all dates are UTC
# calendar dates); broadcasts only of sides whose size is checked, first
# from file statistics at planning time (10 MB) and again from measured
# shuffle output at run time (32 MB); and skew handling so a vehicle that
# sends a large share of all pings is split across tasks.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "fleetlane",
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()

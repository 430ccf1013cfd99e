"""Declared layouts of the fleet tables.

Every table is flat and typed up front; nothing is inferred at read time.
Readers cast stored columns to these types so that every operator sees one
schema whatever wrote the files.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


USERS = _schema(
    ("id", ID), ("username", T.StringType()), ("email", T.StringType()),
    ("full_name", T.StringType()), ("role", T.StringType()),
    ("is_active", T.BooleanType()), ("created_at", T.TimestampType()),
    ("last_login", T.TimestampType()),
)

VEHICLES = _schema(
    ("id", ID), ("user_id", ID), ("plate", T.StringType()), ("brand", T.StringType()),
    ("model", T.StringType()), ("year", T.ShortType()), ("vehicle_type", T.StringType()),
    ("capacity_kg", _dec(10, 2)), ("is_active", T.BooleanType()),
    ("created_at", T.TimestampType()),
)

DRIVERS = _schema(
    ("id", ID), ("user_id", ID), ("full_name", T.StringType()), ("license_no", T.StringType()),
    ("phone", T.StringType()), ("birth_date", T.DateType()), ("is_active", T.BooleanType()),
    ("created_at", T.TimestampType()),
)

SENSORS = _schema(
    ("id", ID), ("vehicle_id", ID), ("serial_number", T.StringType()),
    ("firmware_version", T.StringType()), ("is_active", T.BooleanType()),
    ("installed_at", T.TimestampType()), ("notes", T.StringType()),
)

STOP_LOCATIONS = _schema(
    ("id", ID), ("vehicle_id", ID), ("name", T.StringType()), ("lat", _dec(10, 7)),
    ("lon", _dec(10, 7)), ("radius_m", T.IntegerType()), ("kind", T.StringType()),
    ("is_active", T.BooleanType()), ("created_at", T.TimestampType()),
)

VEHICLE_ASSIGNMENTS = _schema(
    ("id", ID), ("vehicle_id", ID), ("driver_id", ID), ("assigned_date", T.DateType()),
    ("released_date", T.DateType()), ("notes", T.StringType()),
    ("created_at", T.TimestampType()),
)

TELEMETRY = _schema(
    ("id", ID), ("sensor_id", ID), ("vehicle_id", ID), ("lat", _dec(10, 7)),
    ("lon", _dec(10, 7)), ("altitude_m", _dec(7, 2)), ("cog_deg", _dec(6, 2)),
    ("fix_valid", T.BooleanType()), ("fix_type", T.ShortType()),
    ("satellites", T.ShortType()), ("speed_kmh", _dec(7, 2)), ("speed_knots", _dec(7, 2)),
    ("load_kg", _dec(10, 2)), ("temperature_c", _dec(6, 2)), ("humidity_pct", _dec(5, 2)),
    ("pressure_hpa", _dec(7, 2)), ("motion", T.BooleanType()), ("battery_mv", T.IntegerType()),
    ("recorded_at", T.TimestampType()), ("received_at", T.TimestampType()),
)

# Columns present in the export written before the environment and GNSS
# quality columns existed.
TELEMETRY_LEGACY_COLUMNS = (
    "id", "sensor_id", "vehicle_id", "lat", "lon", "cog_deg", "fix_valid",
    "speed_kmh", "speed_knots", "load_kg", "recorded_at", "received_at",
)

WAYPOINTS = _schema(
    ("id", ID), ("vehicle_id", ID), ("driver_id", ID), ("location_name", T.StringType()),
    ("lat", _dec(10, 7)), ("lon", _dec(10, 7)), ("load_received_kg", _dec(10, 2)),
    ("load_delivered_kg", _dec(10, 2)), ("arrived_at", T.TimestampType()),
    ("departed_at", T.TimestampType()), ("notes", T.StringType()),
    ("stop_location_id", ID),
)

DAILY_SUMMARIES = _schema(
    ("vehicle_id", ID), ("driver_id", ID), ("summary_date", T.DateType()),
    ("avg_speed_kmh", _dec(7, 2)), ("max_speed_kmh", _dec(7, 2)),
    ("total_distance_km", _dec(10, 2)), ("waypoint_count", T.IntegerType()),
    ("total_load_kg", _dec(12, 2)), ("avg_load_kg", _dec(10, 2)),
    ("telemetry_count", T.IntegerType()), ("avg_temperature_c", _dec(6, 2)),
    ("min_temperature_c", _dec(6, 2)), ("max_temperature_c", _dec(6, 2)),
    ("avg_humidity_pct", _dec(5, 2)), ("avg_pressure_hpa", _dec(7, 2)),
    ("motion_count", T.IntegerType()), ("avg_battery_mv", T.IntegerType()),
    ("created_at", T.TimestampType()),
)

RAW_PINGS = _schema(
    ("ingest_id", ID), ("payload", T.StringType()), ("received_at", T.TimestampType()),
)

CHANGE_REQUESTS = _schema(
    ("change_seq", ID), ("actor_id", ID), ("actor_role", T.StringType()),
    ("entity", T.StringType()), ("action", T.StringType()), ("target_id", ID),
    ("route_vehicle_id", ID), ("body", T.StringType()), ("requested_at", T.TimestampType()),
)

REJECTS = _schema(
    ("ingest_id", ID), ("received_at", T.TimestampType()), ("payload", T.StringType()),
    ("reason", T.StringType()),
)

OUTCOMES = _schema(
    ("change_seq", ID), ("status", T.StringType()), ("reason", T.StringType()),
)

TABLES: dict[str, T.StructType] = {
    "users": USERS,
    "vehicles": VEHICLES,
    "drivers": DRIVERS,
    "sensors": SENSORS,
    "stop_locations": STOP_LOCATIONS,
    "vehicle_assignments": VEHICLE_ASSIGNMENTS,
    "telemetry": TELEMETRY,
    "waypoints": WAYPOINTS,
    "daily_summaries": DAILY_SUMMARIES,
    "raw_pings": RAW_PINGS,
    "quarantine": REJECTS,
    "change_requests": CHANGE_REQUESTS,
}


def columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]

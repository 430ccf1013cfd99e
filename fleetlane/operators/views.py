"""Read-side views: positions, histories, rosters and tenant scoping.

Each view answers for every vehicle (or tenant) at once; a single-vehicle
question is the same DataFrame filtered by ``vehicle_id``, which Spark pushes
down to the Parquet scan.

Tenancy: a *viewer* is ``(viewer_id, viewer_role)``.  An administrator sees
all vehicles and everything hanging off them, but gets no bypass for drivers
or assignments; a customer sees what hangs off their own vehicles.  The
tenant's vehicle list is one small table, so scoping a large table is a
semi join that adaptive execution turns into a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlane.functions.dates import date_lit, timestamp_lit
from fleetlane.operators.ranking import global_rank, rank_within, top_within
from fleetlane.operators.summaries import active_driver

ADMIN = "admin"

POSITION_COLUMNS = (
    "lat", "lon", "altitude_m", "cog_deg", "speed_kmh", "speed_knots", "load_kg",
    "fix_valid", "fix_type", "satellites", "recorded_at",
)

# Tables whose rows belong to a vehicle, and so follow the vehicle's owner.
VEHICLE_OWNED = ("telemetry", "waypoints", "sensors", "stop_locations", "daily_summaries")


def latest_position(telemetry: DataFrame) -> DataFrame:
    """Newest ping of every vehicle by ``recorded_at`` (ties to the larger id),
    valid fix or not.

    The newest time per vehicle is a hash aggregate over two columns, combined
    before the shuffle.  Only the pings recorded at that time are read in full
    to break ties, so telemetry is never sorted.
    """
    newest = telemetry.groupBy("vehicle_id").agg(F.max("recorded_at").alias("recorded_at"))
    best = telemetry.join(newest, ["vehicle_id", "recorded_at"], "left_semi").groupBy("vehicle_id").agg(
        F.max_by(F.struct(F.col("id").alias("telemetry_id"), *POSITION_COLUMNS),
                 F.struct("recorded_at", "id")).alias("p")
    )
    return best.select("vehicle_id", "p.telemetry_id", *[f"p.{c}" for c in POSITION_COLUMNS])


def newer_positions(known: DataFrame, heard: DataFrame) -> DataFrame:
    """The newer of two positions of each vehicle, by the order of :func:`latest_position`."""
    return known.unionByName(heard).groupBy("vehicle_id").agg(
        F.max_by(F.struct("telemetry_id", *POSITION_COLUMNS), F.struct("recorded_at", "telemetry_id")).alias("p")
    ).select("vehicle_id", "p.*")


def _clamp_limit(limit, default: int, cap: int) -> int:
    if limit is None or limit == 0:
        return default
    return max(1, min(int(limit), cap))


def telemetry_history(telemetry: DataFrame, start=None, end=None, fix_valid: bool | None = None,
                      limit: int | None = 100, offset: int | None = 0) -> DataFrame:
    """A newest-first page of each vehicle's pings.

    Bounds on ``recorded_at`` are inclusive (NULL means unbounded); ``fix_valid``
    NULL keeps all.  A limit of 0 or NULL means 100, others are clamped to
    [1, 1000]; a NULL or negative offset means 0.  Rows are numbered per
    vehicle by ``recorded_at`` then ``id``, both descending, as ``rank``.
    """
    lim = _clamp_limit(limit, 100, 1000)
    off = max(0, int(offset or 0))
    df = telemetry
    if start is not None:
        df = df.filter(F.col("recorded_at") >= timestamp_lit(start))
    if end is not None:
        df = df.filter(F.col("recorded_at") <= timestamp_lit(end))
    if fix_valid is not None:
        df = df.filter(F.col("fix_valid") == F.lit(bool(fix_valid)))
    return top_within(df, ["vehicle_id"], [F.col("recorded_at").desc(), F.col("id").desc()],
                      off + 1, off + lim)


def waypoint_history(waypoints: DataFrame, stops: DataFrame, start=None, end=None,
                     limit: int | None = 50) -> DataFrame:
    """Each vehicle's most recent visits within inclusive bounds on
    ``arrived_at``, open ones included, with the linked stop's kind.

    A limit of 0 or NULL means 50, others are clamped to [1, 500].  The
    per-vehicle limit is applied before the stop lookup, so the join sees at
    most ``limit`` rows per vehicle.
    """
    lim = _clamp_limit(limit, 50, 500)
    df = waypoints
    if start is not None:
        df = df.filter(F.col("arrived_at") >= timestamp_lit(start))
    if end is not None:
        df = df.filter(F.col("arrived_at") <= timestamp_lit(end))
    top = top_within(df, ["vehicle_id"], [F.col("arrived_at").desc(), F.col("id").desc()], 1, lim)
    kinds = stops.select(F.col("id").alias("stop_location_id"), F.col("kind").alias("stop_kind")) \
        .dropDuplicates(["stop_location_id"])
    out = top.join(kinds, "stop_location_id", "left")
    return out.select(*waypoints.columns, "stop_kind", "rank")


def vehicle_sensors(sensors: DataFrame) -> DataFrame:
    """Every vehicle's sensors, inactive included, newest installation first."""
    return rank_within(sensors, ["vehicle_id"], [F.col("installed_at").desc(), F.col("id").desc()])


def vehicle_stops(stops: DataFrame) -> DataFrame:
    """Every vehicle's geofences, inactive included, newest first."""
    return rank_within(stops, ["vehicle_id"], [F.col("created_at").desc(), F.col("id").desc()])


def owned_vehicle_ids(vehicles: DataFrame, viewer_id: int) -> DataFrame:
    """Ids of the vehicles a user owns, active or not."""
    return vehicles.filter(F.col("user_id") == F.lit(viewer_id)).select(F.col("id").alias("vehicle_id")).distinct()


def tenant_scope(df: DataFrame, table: str, vehicles: DataFrame, viewer_id: int, viewer_role: str) -> DataFrame:
    """Restrict ``df`` (a fleet table named ``table``) to the viewer's rows."""
    admin = viewer_role == ADMIN
    if table == "users":
        return df.filter(F.col("id") == F.lit(viewer_id))
    if table == "drivers":
        return df.filter(F.col("user_id") == F.lit(viewer_id))
    if table == "vehicles":
        return df if admin else df.filter(F.col("user_id") == F.lit(viewer_id))
    if table == "vehicle_assignments":
        return df.join(owned_vehicle_ids(vehicles, viewer_id), "vehicle_id", "left_semi")
    if table in VEHICLE_OWNED:
        return df if admin else df.join(owned_vehicle_ids(vehicles, viewer_id), "vehicle_id", "left_semi")
    raise ValueError(f"no tenancy rule for table {table!r}")


def entity_lookup(df: DataFrame, table: str, ids: DataFrame, vehicles: DataFrame,
                  viewer_id: int, viewer_role: str) -> DataFrame:
    """Rows of ``table`` whose id is in ``ids`` (first column) and that the viewer may see."""
    wanted = ids.select(F.col(ids.columns[0]).alias("id"))
    return tenant_scope(df, table, vehicles, viewer_id, viewer_role).join(wanted, "id", "left_semi")


def user_search(users: DataFrame, search: str | None = None) -> DataFrame:
    """Active users whose username or full name contains the trimmed term.

    Case is ignored by lower-casing both sides (root locale); ``%`` and ``_``
    in the term act as wildcards; a blank term returns all active users.
    Numbered by username in binary order as ``rank``.
    """
    df = users.filter(F.col("is_active"))
    term = (search or "").strip()
    if term:
        pattern = F.concat(F.lit("%"), F.lower(F.lit(term.replace("\\", "\\\\"))), F.lit("%"))
        hit = F.like(F.lower(F.col("username")), pattern) | F.coalesce(
            F.like(F.lower(F.col("full_name")), pattern), F.lit(False))
        df = df.filter(hit)
    return global_rank(df, [F.col("username"), F.col("id")])


def driver_roster(drivers: DataFrame, viewer_id: int, include_inactive: bool = False) -> DataFrame:
    """The viewer's own drivers by full name (binary order, ties by id)."""
    df = drivers.filter(F.col("user_id") == F.lit(viewer_id))
    if not include_inactive:
        df = df.filter(F.col("is_active"))
    return global_rank(df, [F.col("full_name"), F.col("id")])


def vehicle_roster(vehicles: DataFrame, users: DataFrame, viewer_id: int, viewer_role: str,
                   owner_id: int | None = None) -> DataFrame:
    """Active vehicles the viewer sees, with the owner's username and full name.

    An administrator without ``owner_id`` gets rows ordered by owner username
    then plate; otherwise rows are ordered by plate (binary order, ties by id).
    """
    df = vehicles.filter(F.col("is_active"))
    admin = viewer_role == ADMIN
    if not admin:
        df = df.filter(F.col("user_id") == F.lit(viewer_id))
    elif owner_id is not None:
        df = df.filter(F.col("user_id") == F.lit(owner_id))
    owners = users.select(F.col("id").alias("user_id"), F.col("username").alias("owner_username"),
                          F.col("full_name").alias("owner_full_name")).dropDuplicates(["user_id"])
    joined = df.join(owners, "user_id", "left").select(*vehicles.columns, "owner_username", "owner_full_name")
    order: list[Column] = [F.col("plate"), F.col("id")]
    if admin and owner_id is None:
        order = [F.col("owner_username")] + order
    return global_rank(joined, order)


def assignment_details(assignments: DataFrame, vehicles: DataFrame, drivers: DataFrame, viewer_id: int,
                       vehicle_id: int | None = None, driver_id: int | None = None,
                       active_only: bool = False) -> DataFrame:
    """Assignments on the viewer's own vehicles with driver name and plate,
    newest ``assigned_date`` first (ties by id), optionally filtered.

    ``active_only`` keeps rows with no release date at all.  Rows whose
    driver row is missing are left out.
    """
    df = assignments
    if vehicle_id is not None:
        df = df.filter(F.col("vehicle_id") == F.lit(vehicle_id))
    if driver_id is not None:
        df = df.filter(F.col("driver_id") == F.lit(driver_id))
    if active_only:
        df = df.filter(F.col("released_date").isNull())
    own = vehicles.filter(F.col("user_id") == F.lit(viewer_id)).select(
        F.col("id").alias("vehicle_id"), F.col("plate").alias("vehicle_plate")).dropDuplicates(["vehicle_id"])
    names = drivers.select(F.col("id").alias("driver_id"), F.col("full_name").alias("driver_name")) \
        .dropDuplicates(["driver_id"])
    joined = df.join(own, "vehicle_id").join(names, "driver_id")
    joined = joined.select(*assignments.columns, "driver_name", "vehicle_plate")
    return global_rank(joined, [F.col("assigned_date").desc(), F.col("id").desc()])


def fleet_overview(vehicles: DataFrame, assignments: DataFrame, drivers: DataFrame, telemetry: DataFrame,
                   summaries: DataFrame, viewer_id: int, viewer_role: str, as_of, day) -> DataFrame:
    """Each active vehicle the viewer sees with its current driver, latest
    position and the stored summary of ``day`` (nothing recomputed)."""
    vs = tenant_scope(vehicles.filter(F.col("is_active")), "vehicles", vehicles, viewer_id, viewer_role)
    vs = vs.select(F.col("id").alias("vehicle_id"), "plate", "user_id")
    ad = active_driver(assignments, as_of).select("vehicle_id", "driver_id")
    names = drivers.select(F.col("id").alias("driver_id"), F.col("full_name").alias("driver_name")) \
        .dropDuplicates(["driver_id"])
    pings = telemetry.join(vs.select("vehicle_id"), "vehicle_id", "left_semi")
    pos = latest_position(pings).select(
        "vehicle_id", F.col("recorded_at").alias("last_recorded_at"), F.col("lat").alias("last_lat"),
        F.col("lon").alias("last_lon"), F.col("speed_kmh").alias("last_speed_kmh"),
        F.col("fix_valid").alias("last_fix_valid"))
    day_rows = summaries.filter(F.col("summary_date") == date_lit(day)).dropDuplicates(["vehicle_id"]).select(
        "vehicle_id", F.col("telemetry_count").alias("day_telemetry_count"),
        F.col("waypoint_count").alias("day_waypoint_count"), F.col("total_load_kg").alias("day_total_load_kg"))
    out = (vs.join(ad, "vehicle_id", "left").join(names, "driver_id", "left")
             .join(pos, "vehicle_id", "left").join(day_rows, "vehicle_id", "left"))
    return out.select(
        "vehicle_id", "plate", "user_id", "driver_id", "driver_name", "last_recorded_at", "last_lat",
        "last_lon", "last_speed_kmh", "last_fix_valid", "day_telemetry_count", "day_waypoint_count",
        "day_total_load_kg",
    )


def entity_lookup_by_actor(rows: DataFrame, table: str, requests: DataFrame, vehicles: DataFrame) -> DataFrame:
    """For each request ``(change_seq, actor_id, actor_role, target_id)``, the
    row of ``table`` with that id if the request's actor may see it.

    The tenancy rules are those of :func:`tenant_scope`, evaluated per request
    by joins, so any number of actors is handled in one pass.  Output:
    ``change_seq, entity, id, row`` with the row as JSON.
    """
    req = requests.select("change_seq", "actor_id", "actor_role", F.col("target_id").alias("id"))
    cand = req.join(rows.select("id", F.struct(*rows.columns).alias("r")), "id")
    admin = F.col("actor_role") == ADMIN
    if table == "users":
        visible = cand.filter(F.col("r.id") == F.col("actor_id"))
    elif table == "drivers":
        visible = cand.filter(F.col("r.user_id") == F.col("actor_id"))
    else:
        owners = vehicles.select(F.col("id").alias("_vid"), F.col("user_id").alias("_owner")).dropDuplicates(["_vid"])
        withv = cand.join(owners, F.col("r.vehicle_id") == F.col("_vid"), "left")
        owned = F.coalesce(F.col("_owner") == F.col("actor_id"), F.lit(False))
        if table == "vehicle_assignments":
            visible = withv.filter(owned)
        elif table in VEHICLE_OWNED:
            visible = withv.filter(admin | owned)
        else:
            raise ValueError(f"no tenancy rule for table {table!r}")
    return visible.select("change_seq", F.lit(table).alias("entity"), "id", F.to_json("r").alias("row"))


def fleet_state(t: dict[str, DataFrame], as_of) -> DataFrame:
    """What is on record for every vehicle, active or not.

    One row per vehicle: ``plate, user_id, is_active, capacity_kg``, the
    owner's email, its active sensors and active stops, its stops of kind
    ``start`` (active or not), its driver as of a date, and the number and
    loads of its visits.
    """
    key = "vehicle_id"
    sensors = t["sensors"].groupBy(key).agg(F.count_if("is_active").alias("sensor_count"))
    stops = t["stop_locations"].groupBy(key).agg(
        F.count_if("is_active").alias("stop_count"), F.count_if(F.col("kind") == "start").alias("start_count"))
    loads = ("load_received_kg", "load_delivered_kg")
    visits = t["waypoints"].groupBy(key).agg(
        F.count("*").alias("visit_count"), *[F.sum(c).cast("decimal(14,2)").alias(c) for c in loads])
    drivers = active_driver(t["vehicle_assignments"], as_of).join(
        t["drivers"].select(F.col("id").alias("driver_id"), F.col("full_name").alias("driver_name")), "driver_id")
    owners = t["users"].select(F.col("id").alias("user_id"), F.col("email").alias("owner_email"))
    out = t["vehicles"].withColumnRenamed("id", key).join(owners, "user_id", "left")
    for part in (sensors, stops, drivers.select(key, "driver_name"), visits):
        out = out.join(part, key, "left")

    def known(*columns: str) -> list[Column]:
        return [F.coalesce(F.col(c), F.lit(0).cast(out.schema[c].dataType)).alias(c) for c in columns]

    return out.select("plate", "user_id", "is_active", "capacity_kg", "owner_email",
                      *known("sensor_count", "stop_count", "start_count"), "driver_name", *known("visit_count", *loads))

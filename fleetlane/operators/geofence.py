"""Geofencing: distances from pings to a vehicle's own fences, and visits.

A *visit* of a vehicle at one of its active stops opens at a valid-fix ping
inside the fence while no visit is open, and closes at the first later ping
outside it (departure = that ping's time); a visit still open after the last
ping has no departure.  Pings are taken per vehicle in ``(recorded_at, id)``
order; invalid-fix pings are ignored; overlapping fences give independent
visits; there is no minimum stay and no midnight split.

Set-based form, built so that no step needs all of one vehicle's pings in
one task (a single vehicle may send a third of all pings):

1. *Sequence.*  Each vehicle's valid pings get a running number ``seq`` and
   the time of the next ping ``next_ts``.  Both are computed inside
   ``(vehicle, hour)`` windows and stitched with a per-(vehicle, hour) table
   of counts and first pings, which is tiny next to the pings.
2. *Inside pairs.*  Pings are joined to their vehicle's active stops on
   ``vehicle_id`` and only pairs inside the fence are kept.
3. *Islands.*  A visit is a maximal run of consecutive ``seq`` inside one
   fence.  Runs start where ``seq - 1`` is not inside and end where
   ``seq + 1`` is not; one grouped pass on ``(vehicle, stop, seq)``, a key that
   spreads evenly, finds both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlane import schemas
from fleetlane.functions.dates import timestamp_lit
from fleetlane.functions.scalars import haversine_m
from fleetlane.sources.tables import work_root

# Width of the time buckets used to sequence pings: one hour.  A bucket is
# the largest unit one task sorts, so it bounds the cost of a vehicle that
# sends a large share of all pings; the stitching table has at most one row
# per vehicle and hour.
BUCKET_MICROS = 3_600_000_000
# The same for pings in order of arrival, whose ids grow: the ids of a bucket.
BUCKET_IDS = 1 << 16
# Consecutive pings of a vehicle that are searched together for the end of a visit.
SPAN = 256

# Degrees of latitude per metre on the sphere of radius 6,371 km, with a
# margin; used only to skip the trigonometry for pings far from a fence.
DEG_PER_M = 1.0 / 111_000.0


def active_stops(stops: DataFrame) -> DataFrame:
    return stops.filter(F.col("is_active")).select(
        F.col("id").alias("stop_location_id"), F.col("vehicle_id"), F.col("name").alias("stop_name"),
        F.col("lat").alias("stop_lat"), F.col("lon").alias("stop_lon"), "radius_m",
    )


def geofence_match(telemetry: DataFrame, stops: DataFrame) -> DataFrame:
    """Every valid-fix ping paired with each active stop of its own vehicle,
    with the haversine ``distance_m`` and ``inside = distance_m <= radius_m``."""
    pings = telemetry.filter(F.col("fix_valid")).select(
        F.col("id").alias("telemetry_id"), "vehicle_id", "recorded_at", "lat", "lon")
    pairs = pings.join(active_stops(stops), "vehicle_id")
    dist = haversine_m(F.col("lat"), F.col("lon"), F.col("stop_lat"), F.col("stop_lon"))
    return pairs.select("telemetry_id", "vehicle_id", "stop_location_id", "recorded_at", "radius_m",
                        dist.alias("distance_m")) \
        .withColumn("inside", F.col("distance_m") <= F.col("radius_m")) \
        .select("telemetry_id", "vehicle_id", "stop_location_id", "recorded_at", "distance_m", "inside")


def sequence_pings(pings: DataFrame, by_arrival: bool = False) -> DataFrame:
    """Number each vehicle's pings in ``(recorded_at, id)`` order, or in order of arrival, that is of ``id``.

    Input needs ``vehicle_id, id, recorded_at`` (other columns are kept).
    Adds ``seq`` (from 1) and ``next_ts`` (time of the vehicle's next ping,
    NULL for its last).
    """
    order = ["id"] if by_arrival else ["recorded_at", "id"]
    b = F.floor(F.col("id") / F.lit(BUCKET_IDS)) if by_arrival else F.floor(
        F.unix_micros(F.col("recorded_at")) / F.lit(BUCKET_MICROS))
    p = pings.withColumn("_b", b)
    within = Window.partitionBy("vehicle_id", "_b").orderBy(*order)
    p = p.withColumn("_rn", F.row_number().over(within)) \
        .withColumn("_next_in", F.lead("recorded_at").over(within))
    buckets = p.groupBy("vehicle_id", "_b").agg(
        F.count(F.lit(1)).alias("_n"), F.min_by("recorded_at", F.struct(*order)).alias("_first_ts"))
    across = Window.partitionBy("vehicle_id").orderBy("_b")
    buckets = buckets.select(
        "vehicle_id", "_b",
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lead("_first_ts").over(across).alias("_next_first"),
    )
    out = p.join(buckets, ["vehicle_id", "_b"])
    return out.withColumn("seq", (F.col("_offset") + F.col("_rn")).cast("long")) \
        .withColumn("next_ts", F.coalesce(F.col("_next_in"), F.col("_next_first"))) \
        .drop("_b", "_rn", "_next_in", "_offset", "_next_first")


def inside_pairs(seq_pings: DataFrame, stops: DataFrame) -> DataFrame:
    """Sequenced pings paired with the active fences of their vehicle that
    contain them: ``vehicle_id, stop_location_id, seq, ping_id, recorded_at,
    next_ts``."""
    fences = active_stops(stops)
    pairs = seq_pings.select("vehicle_id", "seq", F.col("id").alias("ping_id"), "recorded_at", "next_ts",
                             "lat", "lon").join(fences, "vehicle_id")
    near = F.abs(F.col("lat").cast("double") - F.col("stop_lat").cast("double")) <= \
        (F.col("radius_m") * F.lit(DEG_PER_M) + F.lit(1e-6))
    dist = haversine_m(F.col("lat"), F.col("lon"), F.col("stop_lat"), F.col("stop_lon"))
    return pairs.filter(near & (dist <= F.col("radius_m"))).select(
        "vehicle_id", "stop_location_id", "seq", "ping_id", "recorded_at", "next_ts",
        F.lit(False).alias("carried"))


def visit_runs(inside: DataFrame) -> DataFrame:
    """Maximal runs of consecutive ``seq`` per ``(vehicle_id, stop_location_id)``.

    Returns ``vehicle_id, stop_location_id, start_seq, end_seq, arrived_at,
    departed_at, carried`` where ``carried`` tells that the run starts with a
    carried-over open visit.

    One grouped pass finds the run boundaries: every inside row also emits a
    marker at ``seq + 1`` (its successor has a predecessor) and ``seq - 1``
    (its predecessor has a successor); grouping on ``(vehicle, stop, seq)``
    then tells each inside row whether its neighbours are inside too.  The key
    is one struct, so that Spark shuffles by all of it rather than keep the
    rows where a join on ``vehicle_id`` has put them: a vehicle with very many
    pings is spread over all tasks, and that join can split it.

    Only the first and last row of each run are then ordered per stop.
    """
    key = ["vehicle_id", "stop_location_id"]
    marks = inside.select(*key, "recorded_at", "next_ts", "carried", F.explode(F.array(
        F.struct(F.col("seq").alias("s"), F.lit(0).alias("m")),
        F.struct((F.col("seq") + 1).alias("s"), F.lit(1).alias("m")),
        F.struct((F.col("seq") - 1).alias("s"), F.lit(2).alias("m")),
    )).alias("x"))
    me = F.col("x.m") == 0
    flags = marks.groupBy(F.struct(*key, F.col("x.s").alias("seq")).alias("at")).agg(
        F.max(me).alias("inside"), F.max(F.col("x.m") == 1).alias("has_prev"),
        F.max(F.col("x.m") == 2).alias("has_next"),
        F.max(F.when(me, F.col("recorded_at"))).alias("recorded_at"),
        F.max(F.when(me, F.col("next_ts"))).alias("next_ts"),
        F.max(F.when(me, F.col("carried"))).alias("carried"),
    ).filter(F.col("inside") & ~(F.col("has_prev") & F.col("has_next"))).select("at.*", "*")
    # after a run's first row comes its last one, unless they are the same
    last = F.struct(F.col("seq").alias("end_seq"), F.col("next_ts").alias("departed_at"))
    following = F.lead(last).over(Window.partitionBy(*key).orderBy("seq"))
    return flags.withColumn("end", F.when(F.col("has_next"), following).otherwise(last)) \
        .filter(~F.col("has_prev")).select(
            *key, F.col("seq").alias("start_seq"), "end.end_seq", F.col("recorded_at").alias("arrived_at"),
            "end.departed_at", "carried")


def _visit_rows(runs: DataFrame, stops: DataFrame) -> DataFrame:
    """New visits in the waypoints layout (without ``id``)."""
    fences = stops.select(F.col("id").alias("stop_location_id"), F.col("name").alias("location_name"),
                          "lat", "lon").dropDuplicates(["stop_location_id"])
    return runs.join(fences, "stop_location_id").select(
        "vehicle_id",
        F.lit(None).cast("long").alias("driver_id"),
        "location_name", "lat", "lon",
        F.lit(0).cast("decimal(10,2)").alias("load_received_kg"),
        F.lit(0).cast("decimal(10,2)").alias("load_delivered_kg"),
        "arrived_at", "departed_at",
        F.lit(None).cast("string").alias("notes"),
        "stop_location_id",
    )


def _with_new_ids(rows: DataFrame, first_id: Column | int) -> DataFrame:
    """Give ``rows`` ids from ``first_id`` up, unique without a global sort.

    ``monotonically_increasing_id`` is unique across partitions (the
    partition index is in its high bits), needs no extra pass over the data
    and stays unique when a task is retried; the numbers are not dense and
    differ between runs, which visits do not require: an id only has to be
    unique and above every stored id.
    """
    first = first_id if isinstance(first_id, Column) else F.lit(first_id)
    out = rows.withColumn("id", (first + F.monotonically_increasing_id()).cast("long"))
    return out.select(schemas.columns(schemas.WAYPOINTS))


def geofence_visits(telemetry: DataFrame, stops: DataFrame) -> DataFrame:
    """Rebuild every visit from the full ping history, in the waypoints layout.

    Visits carry the stop's name and centre, no driver, zero loads and no
    notes; ids are unique positive numbers.
    """
    stops = stops.dropDuplicates(["id"])
    pings = telemetry.filter(F.col("fix_valid")).select("vehicle_id", "id", "recorded_at", "lat", "lon")
    runs = visit_runs(inside_pairs(sequence_pings(pings), stops))
    return _with_new_ids(_visit_rows(runs, stops), 1)


def geofence_visits_incremental(waypoints: DataFrame, telemetry: DataFrame, stops: DataFrame,
                                since=None, batch: DataFrame | None = None,
                                id_floor: Column | None = None) -> DataFrame:
    """Continue stored visits with a batch of newer pings.

    The batch is ``batch`` when given, else the telemetry rows received at or
    after ``since``; only valid-fix pings count.  For each vehicle and active
    stop with an open stored visit, the batch's pings recorded before that
    visit's latest arrival are skipped, and the open visit behaves as if an
    inside ping came just before the first remaining one.  Closing sets
    ``departed_at`` on every open waypoint of the pair.  Returns the whole
    waypoints table afterwards: stored rows unchanged except ``departed_at``
    where closed, plus new visits with ids above every stored id (and above
    ``id_floor`` when given, for callers that pass only the open visits).
    """
    stops = stops.dropDuplicates(["id"])
    if batch is None:
        batch = telemetry.filter(F.col("received_at") >= timestamp_lit(since))
    pings = batch.filter(F.col("fix_valid")).select("vehicle_id", "id", "recorded_at", "lat", "lon")
    seq = sequence_pings(pings)
    key = ["vehicle_id", "stop_location_id"]

    fences = active_stops(stops).select(*key)
    open_pairs = waypoints.filter(F.col("departed_at").isNull() & F.col("stop_location_id").isNotNull()) \
        .join(fences, key).groupBy(*key).agg(F.max("arrived_at").alias("open_since"))
    # First batch ping of the vehicle at or after the open visit's arrival.
    resume = open_pairs.join(seq.select("vehicle_id", "seq", "recorded_at"), "vehicle_id") \
        .filter(F.col("recorded_at") >= F.col("open_since")) \
        .groupBy(*key).agg(F.min_by(F.struct("seq", "recorded_at"), F.col("seq")).alias("f"))
    state = open_pairs.join(resume, key, "left").select(
        *key, "open_since", F.col("f.seq").alias("first_seq"), F.col("f.recorded_at").alias("first_ts"))

    inside = inside_pairs(seq, stops).join(state.select(*key, "open_since", "first_seq"), key, "left") \
        .filter(F.col("open_since").isNull() | (F.col("seq") >= F.col("first_seq"))) \
        .drop("open_since", "first_seq")
    carried = state.filter(F.col("first_seq").isNotNull()).select(
        *key, (F.col("first_seq") - 1).alias("seq"), F.lit(None).cast("long").alias("ping_id"),
        F.col("open_since").alias("recorded_at"), F.col("first_ts").alias("next_ts"),
        F.lit(True).alias("carried"))
    runs = visit_runs(inside.unionByName(carried))

    closes = runs.filter(F.col("carried") & F.col("departed_at").isNotNull()) \
        .select(*key, F.col("departed_at").alias("_close_at"))
    stored = waypoints.join(closes, key, "left").withColumn(
        "departed_at",
        F.when(F.col("departed_at").isNull() & F.col("_close_at").isNotNull(), F.col("_close_at"))
        .otherwise(F.col("departed_at")),
    ).select(schemas.columns(schemas.WAYPOINTS))

    fresh = _visit_rows(runs.filter(~F.col("carried")), stops)
    floor = _max_id(waypoints) if id_floor is None else F.greatest(_max_id(waypoints), id_floor)
    return stored.unionByName(_with_new_ids(fresh, floor + 1))


def visits_by_arrival(open_visits: DataFrame, pings: DataFrame, stops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Take pings one by one as they arrived, late ones included.

    In order of ``id``, each valid-fix ping meets every active stop of its
    vehicle.  Inside, it opens a visit unless one is open.  Outside, it closes
    all open visits there, unless it was recorded before the latest of their
    arrivals; then they stay open.

    Returns ``closed`` (``vehicle_id, stop_location_id, departed_at`` of open
    visits that end) and ``new`` visits in the waypoints layout without id.

    What a ping does depends on all earlier ones, but only through the arrival
    time of the open visit.  So each run of pings inside a fence is taken as a
    visit that might begin with it, and its end is looked up: nearly always
    the next ping, else the first later one outside that wasn't recorded too
    early.  Runs that begin before the end of an earlier visit belong to it.
    Only groups of such runs are walked through in order.
    """
    key = ["vehicle_id", "stop_location_id"]
    stops = stops.dropDuplicates(["id"])
    work_root(pings.sparkSession)
    seq = sequence_pings(pings.filter(F.col("fix_valid")).select(
        "vehicle_id", "id", "recorded_at", "lat", "lon"), by_arrival=True).checkpoint()  # read several times below
    carried = open_visits.filter(F.col("departed_at").isNull()).join(active_stops(stops).select(*key), key).groupBy(*key).agg(
        F.max("arrived_at").alias("recorded_at")).join(
        seq.filter("seq = 1").select("vehicle_id", F.col("recorded_at").alias("next_ts")), "vehicle_id").select(
        *key, F.lit(0).cast("long").alias("seq"), F.lit(None).cast("long").alias("ping_id"), "recorded_at", "next_ts",
        F.lit(True).alias("carried"))
    runs = visit_runs(inside_pairs(seq, stops).unionByName(carried))

    early = F.col("departed_at") < F.col("arrived_at")
    ends = runs.filter(early).select(*key, "start_seq", "end_seq", "arrived_at").join(active_stops(stops).drop("stop_name"), key)
    later = _later_departures(ends, seq)
    never = F.lit((1 << 63) - 1)
    visits = runs.join(later, [*key, "start_seq"], "left").select(
        *key, "start_seq", "arrived_at", "carried",
        F.coalesce(F.when(early, F.col("later.seq")).when(F.col("departed_at").isNotNull(), F.col("end_seq") + 1), never).alias("until"),
        F.when(early, F.col("later.recorded_at")).otherwise(F.col("departed_at")).alias("departed_at"))

    before = Window.partitionBy(*key).orderBy("start_seq")
    apart = F.coalesce(F.max("until").over(before.rowsBetween(Window.unboundedPreceding, -1)) < F.col("start_seq"), F.lit(True))
    grouped = visits.withColumn("apart", apart).withColumn("group", F.count_if("apart").over(before)).groupBy(*key, "group").agg(
        F.array_sort(F.collect_list(F.struct("start_seq", "until", "arrived_at", "departed_at", "carried"))).alias("runs"))
    begun = F.aggregate(
        "runs", F.struct(F.slice("runs", 1, 0).alias("kept"), F.lit(-1).cast("long").alias("until")),
        lambda done, run: F.when(run["start_seq"] > done["until"], F.struct(
            F.concat(done["kept"], F.array(run)).alias("kept"), run["until"].alias("until"))).otherwise(done),
        lambda done: done["kept"])
    real = grouped.select(*key, F.inline(begun)).checkpoint()  # both results come from it
    closed = real.filter(F.col("carried") & F.col("departed_at").isNotNull()).select(*key, "departed_at")
    return closed, _visit_rows(real.filter(~F.col("carried")), stops)


def _later_departures(runs: DataFrame, seq_pings: DataFrame) -> DataFrame:
    """First ping after each run's next one that is outside its fence and not recorded before the arrival.

    Returns ``vehicle_id, stop_location_id, start_seq, later`` (``seq`` and
    ``recorded_at`` of that ping) for the runs that have one.

    A vehicle may have very many such runs and pings, so they are not all
    paired.  Of every ``SPAN`` pings, the one recorded last tells whether any
    of them can be the one looked for, and if it is outside itself, no later
    span matters.  That leaves one or two spans for most runs.
    """
    run = ["vehicle_id", "stop_location_id", "start_seq"]
    span = F.floor(F.col("seq") / SPAN)
    pings = seq_pings.select("vehicle_id", "seq", "recorded_at", "lat", "lon", span.alias("span"))
    outside = haversine_m(F.col("lat"), F.col("lon"), F.col("stop_lat"), F.col("stop_lon")) > F.col("radius_m")
    in_time = F.col("recorded_at") >= F.col("arrived_at")
    newest = pings.groupBy("vehicle_id", "span").agg(
        F.max_by(F.struct("recorded_at", "lat", "lon"), "recorded_at").alias("newest")).select("vehicle_id", "span", "newest.*")
    first = F.floor((F.col("end_seq") + 2) / SPAN)
    last = F.min(F.when((F.col("span") > first) & outside, F.col("span"))).over(Window.partitionBy(*run))
    spans = runs.join(newest, "vehicle_id").filter((F.col("span") >= first) & in_time).withColumn("last", last).filter(
        F.col("last").isNull() | (F.col("span") <= F.col("last"))).drop("recorded_at", "lat", "lon", "last")
    return spans.join(pings, ["vehicle_id", "span"]).filter(
        (F.col("seq") > F.col("end_seq") + 1) & in_time & outside).groupBy(*run).agg(
        F.min(F.struct("seq", "recorded_at")).alias("later"))


def _max_id(waypoints: DataFrame) -> Column:
    """Largest stored waypoint id (0 when empty), as a scalar subquery."""
    return waypoints.select(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()


def geofence_repair(waypoints: DataFrame, telemetry: DataFrame, stops: DataFrame) -> DataFrame:
    """Rebuild visits from all pings and keep every manual edit.

    Stored visits at a vehicle's own active stops are replaced by the rebuilt
    ones.  A stored visit belongs to the rebuilt visit of its vehicle and stop
    that it overlaps, the one with the closest arrival if there are several;
    that visit takes its id, driver, loads and notes.  If several stored visits
    belong to one, an edited one goes first, then the closest, then the lowest
    id.  Edited visits (with a driver, a load or notes) that no rebuilt visit
    takes over stay as they are, as do visits of inactive stops and those
    without a stop.  Other rebuilt visits get ids above every stored id.
    """
    stops = stops.dropDuplicates(["id"])
    key = ["vehicle_id", "stop_location_id"]
    columns = schemas.columns(schemas.WAYPOINTS)
    fences = active_stops(stops).select(*key)
    fenced = waypoints.join(fences, key, "left_semi").withColumn(
        "edited", F.col("driver_id").isNotNull() | F.col("notes").isNotNull()
        | (F.coalesce("load_received_kg", F.lit(0)) != 0) | (F.coalesce("load_delivered_kg", F.lit(0)) != 0))
    kept = waypoints.join(fences, key, "left_anti")

    pings = telemetry.filter(F.col("fix_valid")).select("vehicle_id", "id", "recorded_at", "lat", "lon")
    rebuilt = _visit_rows(visit_runs(inside_pairs(sequence_pings(pings), stops)), stops)

    spans = rebuilt.select(*key, F.col("arrived_at").alias("from"), F.col("departed_at").alias("to"))
    gap = F.abs(F.unix_micros("arrived_at") - F.unix_micros("from"))
    owners = fenced.join(spans, key).filter(
        (F.coalesce("to", "arrived_at") >= F.col("arrived_at"))
        & (F.coalesce("departed_at", "from") >= F.col("from"))
    ).groupBy("id", *key, "edited").agg(F.min(F.struct(gap.alias("gap"), "from")).alias("m"))
    taken = owners.groupBy(*key, F.col("m.from").alias("arrived_at")).agg(
        F.min(F.struct(~F.col("edited"), "m.gap", "id")).getField("id").alias("old_id"))
    edits = fenced.select(F.col("id").alias("old_id"), *[
        F.col(c).alias(f"old_{c}") for c in ("driver_id", "load_received_kg", "load_delivered_kg", "notes")])
    matched = rebuilt.join(taken.join(edits, "old_id"), [*key, "arrived_at"], "left")
    carried = matched.filter(F.col("old_id").isNotNull()).select(
        *[F.col(f"old_{c}").alias(c) if f"old_{c}" in matched.columns else F.col(c) for c in columns])
    new = matched.filter(F.col("old_id").isNull()).select(rebuilt.columns)
    left = fenced.filter("edited").join(taken, fenced.id == taken.old_id, "left_anti")
    return kept.select(columns).unionByName(left.select(columns)).unionByName(carried).unionByName(
        _with_new_ids(new, _max_id(waypoints) + 1))


def late_pings(telemetry: DataFrame) -> DataFrame:
    """Valid-fix pings that arrived after a later-recorded ping of their vehicle.

    Taking each vehicle's valid-fix pings in arrival order ``(received_at,
    id)``, a ping is late when its ``recorded_at`` is older than the newest
    ``recorded_at`` among the pings that arrived before it: detection that
    follows arrival order cannot apply it, and :func:`geofence_repair`
    rebuilds the visits it affects.  Output: ``telemetry_id, vehicle_id,
    recorded_at, received_at, last_processed_at`` (that newest earlier time).

    The running maximum is taken inside ``(vehicle, arrival hour)`` windows
    and stitched with a per-(vehicle, hour) table of maxima, so no task
    holds a whole vehicle's history.
    """
    p = telemetry.filter(F.col("fix_valid")).select("vehicle_id", "id", "recorded_at", "received_at") \
        .withColumn("_b", F.floor(F.unix_micros(F.col("received_at")) / F.lit(BUCKET_MICROS)))
    before = Window.partitionBy("vehicle_id", "_b").orderBy("received_at", "id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    p = p.withColumn("_prev_in", F.max("recorded_at").over(before))
    buckets = p.groupBy("vehicle_id", "_b").agg(F.max("recorded_at").alias("_bmax"))
    earlier = Window.partitionBy("vehicle_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("vehicle_id", "_b", F.max("_bmax").over(earlier).alias("_prev_b"))
    out = p.join(buckets, ["vehicle_id", "_b"]).withColumn(
        "last_processed_at", F.greatest(F.col("_prev_in"), F.col("_prev_b")))
    return out.filter(F.col("recorded_at") < F.col("last_processed_at")).select(
        F.col("id").alias("telemetry_id"), "vehicle_id", "recorded_at", "received_at", "last_processed_at")

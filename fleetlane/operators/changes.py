"""Bulk master-data changes: validate a table of change requests, report an
outcome per request and produce the new snapshots.

A request is ``(change_seq, actor_id, actor_role, entity, action, target_id,
route_vehicle_id, body)``; ``body`` is a JSON object whose present keys set
fields (``null`` clears) and whose absent keys leave them alone.  It is
parsed once into a VARIANT, which keeps absent and ``null`` apart.

Rules see the tables as they were before the batch.  Each request gets the
first failing rule's code as ``reason`` (``invalid``, ``forbidden``,
``not_found``, ``duplicate``, ``blocked``); among requests passing every rule
that collide on one target or unique value, only the lowest ``change_seq``
applies and the others get ``conflict``.  Collisions are found with grouped
minima joined back (map-side combined), never with a window over a hot key.
In a batch they are found across all entities and actions.

Every operation is a pair of functions: ``validate`` (requests -> requests
with ``reason`` and the typed values they would write) and ``apply``
(snapshot, applied requests -> new snapshot).  :func:`apply_change_batch`
chains all of them so one batch can touch every table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlane import schemas
from fleetlane.functions.dates import date_lit, timestamp_lit
from fleetlane.functions.scalars import js_number_sql, last_key_counts, variant_kind_sql
from fleetlane.operators.quality import VALID_KINDS
from fleetlane.sources.tables import work_root

ADMIN = "admin"

# ------------------------------------------------------------- body access

# Body fields each entity's requests may carry.
BODY_FIELDS = {
    "vehicles": ("plate", "brand", "model", "year", "vehicle_type", "capacity_kg"),
    "drivers": ("full_name", "license_no", "phone", "birth_date", "is_active"),
    "users": ("username", "email", "full_name"),
    "sensors": ("vehicle_id", "serial_number", "firmware_version", "is_active", "notes"),
    "stop_locations": ("vehicle_id", "name", "lat", "lon", "radius_m", "kind", "is_active"),
    "waypoints": ("driver_id", "location_name", "lat", "lon", "load_received_kg", "load_delivered_kg",
                  "arrived_at", "departed_at", "notes"),
    "vehicle_assignments": ("vehicle_id", "driver_id", "assigned_date", "released_date", "notes"),
}


def with_body_fields(reqs: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Parse ``body`` once and add, per field, its JSON kind ``_k_<f>`` (NULL
    when absent, 'null' for JSON null), its text ``_t_<f>`` (numbers as their
    JSON text) and its value read as a number ``_n_<f>``.

    Every rule then works on plain columns; the VARIANT is dropped, which
    keeps rule expressions small and the evaluated requests cacheable.  The
    typing expressions are written as SQL text, one projection each.
    """
    last_key_counts(reqs.sparkSession)
    keep = [f"`{c}`" for c in reqs.columns]
    vs = reqs.selectExpr(*keep, *[
        f"variant_get(try_parse_json(body), '$[\"{n}\"]', 'variant') AS _v_{n}" for n in names])
    ks = vs.selectExpr("*", *[f"{variant_kind_sql(f'_v_{n}')} AS _k_{n}" for n in names])
    ts = ks.selectExpr("*", *[
        f"CASE WHEN _k_{n} IS NOT NULL AND _k_{n} != 'null' THEN try_variant_get(_v_{n}, '$', 'string') END AS _t_{n}"
        for n in names])
    ns = ts.selectExpr("*", *[f"{js_number_sql(f'_v_{n}', f'_k_{n}', f'_t_{n}')} AS _n_{n}" for n in names])
    return ns.drop(*[f"_v_{n}" for n in names])


def _k(name: str) -> Column:
    return F.col(f"_k_{name}")


def present(name: str) -> Column:
    return _k(name).isNotNull()


def is_null(name: str) -> Column:
    return present(name) & (_k(name) == "null")


def text(name: str) -> Column:
    """The field as text (numbers as their JSON text); NULL when absent or null."""
    return F.col(f"_t_{name}")


def absent_null_or_empty(name: str) -> Column:
    return F.coalesce(text(name) == "", F.lit(True)) & ~F.coalesce(_k(name).isin("object", "array"), F.lit(False))


def truthy(name: str) -> Column:
    """JavaScript truthiness; NULL when absent or null."""
    k = _k(name)
    return (
        F.when(k.isNull() | (k == "null"), F.lit(None).cast("boolean"))
        .when(k.isin("boolean", "number"), number(name) != 0)
        .when(k == "string", text(name) != "")
        .otherwise(F.lit(True))
    )


def falsy(name: str) -> Column:
    """Absent, null, false, 0 or the empty string."""
    return F.coalesce(~truthy(name), F.lit(True))


def number(name: str) -> Column:
    return F.col(f"_n_{name}")


def whole(name: str) -> Column:
    return number(name).try_cast("long")


def decimal(name: str, precision: int, scale: int) -> Column:
    """A JSON number or decimal string as DECIMAL(p,s), rounded half away from
    zero; NULL when not numeric or too large."""
    t = f"decimal({precision},{scale})"
    return F.when(_k(name).isin("number", "string"), F.trim(text(name)).try_cast(t))


def boolean(name: str) -> Column:
    """A JSON boolean's value; NULL for anything else."""
    return F.when(_k(name) == "boolean", text(name) == "true")


def any_present(names: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a | b, [present(n) for n in names])


def any_of(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conds])


def iso_timestamp(name: str) -> Column:
    """A time with its date; NULL for anything else, such as a time of day alone."""
    return F.when(text(name).rlike(r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"), text(name).try_cast("timestamp"))


def full_date(name: str) -> Column:
    """The date of a full date or of a valid time; NULL for anything else."""
    return F.when(iso_timestamp(name).isNotNull(), prefix_date(name))


def prefix_date(name: str) -> Column:
    t = text(name)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.substring(t, 1, 10).try_cast("date"))


def first_reason(rules: list[tuple[str, Column]]) -> Column:
    """The code of the first rule whose condition holds, else NULL."""
    out = None
    for code, cond in rules:
        c = F.coalesce(cond, F.lit(False))
        out = F.when(c, F.lit(code)) if out is None else out.when(c, F.lit(code))
    return out


# ------------------------------------------------------------ framework


@dataclass
class Params:
    now: dt.datetime
    as_of: dt.date


@dataclass
class ChangeResult:
    """New snapshots by table name, and the outcome report."""

    snapshots: dict[str, DataFrame]
    outcomes: DataFrame

    def __getitem__(self, name: str) -> DataFrame:
        return self.outcomes if name == "outcomes" else self.snapshots[name]

    def get(self, name: str, default=None):
        return self.outcomes if name == "outcomes" else self.snapshots.get(name, default)


@dataclass
class Operation:
    entity: str
    action: str
    table: str
    validate: Callable[[DataFrame, dict[str, DataFrame], Params], DataFrame]
    apply: Callable[[DataFrame, DataFrame, dict[str, DataFrame], Params], DataFrame]
    collide: tuple[str, ...] = ()
    extra_outcome: tuple[str, ...] = field(default_factory=tuple)
    # Tables whose rows a request relies on staying in use, and the column with the row's id.
    uses: dict[str, str] = field(default_factory=dict)

    def claims(self) -> list[tuple[str, str, bool]]:
        """What its requests claim, as :func:`claims_of` takes it: their target
        row, unique values, and rows they rely on or take out of use."""
        own = [(f"row of {self.table}" if k == "k_target" else k, k, True) for k in self.collide]
        ended = [(f"use of {self.table}", "k_target", True)] if self.action in ("deactivate", "delete") else []
        return own + ended + [(f"use of {table}", column, False) for table, column in self.uses.items()]


def requests_for(changes: DataFrame, entity: str, action: str) -> DataFrame:
    """The requests of one entity and action, with their body fields typed."""
    reqs = changes.filter((F.col("entity") == entity) & (F.col("action") == action))
    return with_body_fields(reqs, BODY_FIELDS[entity])


def claims_of(checked: DataFrame, claims: list[tuple[str, str, bool]]) -> DataFrame:
    """``change_seq, what, value, alone`` for everything that passing requests claim.

    ``claims`` has, per claim, its name, the column with its value (NULL claims
    nothing) and whether only one request may have it."""
    each = [F.struct(F.lit(what).alias("what"), F.col(column).cast("string").alias("value"), F.lit(alone).alias("alone"))
            for what, column, alone in claims]
    return checked.filter(F.col("reason").isNull()).select("change_seq", F.inline(F.array(*each))).filter(
        F.col("value").isNotNull())


def losers(claims: DataFrame) -> DataFrame:
    """``change_seq`` of requests that a lower one beats to a claim.

    A claim to have something alone loses to any lower claim on it, a shared
    one only to a lower claim to have it alone.  All claims are compared with
    each other at once, so no order of operations or keys matters."""
    lowest = claims.groupBy("what", "value").agg(
        F.min("change_seq").alias("first"), F.min(F.when(F.col("alone"), F.col("change_seq"))).alias("first_alone"))
    rival = F.when(F.col("alone"), F.col("first")).otherwise(F.col("first_alone"))
    return claims.join(lowest, ["what", "value"]).filter(rival < F.col("change_seq")).select("change_seq").distinct()


def decide(checked: DataFrame, lost: DataFrame | None) -> DataFrame:
    """Add ``status``; passing requests among ``lost`` are refused as ``conflict``."""
    if lost is not None:
        beaten = F.col("reason").isNull() & F.col("_lost")
        checked = checked.join(lost.withColumn("_lost", F.lit(True)), "change_seq", "left").withColumn(
            "reason", F.when(beaten, F.lit("conflict")).otherwise(F.col("reason"))).drop("_lost")
    return checked.withColumn("status", F.when(F.col("reason").isNull(), F.lit("applied")).otherwise(F.lit("refused")))


def evaluate(ops: list[Operation], changes: DataFrame, tables: dict[str, DataFrame], p: Params) -> list[DataFrame]:
    """Requests of each operation with ``status`` and ``reason`` decided;
    conflicts are settled among all of ``ops``.

    Checked requests are written to the checkpoint folder, several operations
    at a time.  The outcome report and every snapshot read them from there, so
    the rules run once and stay out of all later plans."""

    def check(op: Operation) -> DataFrame:
        return op.validate(requests_for(changes, op.entity, op.action), tables, p).checkpoint()

    work_root(changes.sparkSession)
    with ThreadPoolExecutor(max_workers=8) as pool:
        checked = list(pool.map(check, ops))
    claims = [claims_of(reqs, op.claims()) for op, reqs in zip(ops, checked, strict=True) if op.claims()]
    lost = losers(reduce(DataFrame.unionByName, claims)).checkpoint() if claims else None
    return [decide(reqs, lost if op.claims() else None) for op, reqs in zip(ops, checked, strict=True)]


def outcomes(evaluated: DataFrame, op: Operation) -> DataFrame:
    return evaluated.select("change_seq", "status", "reason", *op.extra_outcome)


# ---------------------------------------------------------------- lookups


def _by_id(df: DataFrame, prefix: str, cols: list[str]) -> DataFrame:
    """One row per id (repeated stored copies collapse) with prefixed columns."""
    return df.dropDuplicates(["id"]).select(F.col("id").alias(f"{prefix}_id"),
                                            *[F.col(c).alias(f"{prefix}_{c}") for c in cols])


def _join_target(reqs: DataFrame, table: DataFrame, prefix: str, cols: list[str], on: str = "target_id") -> DataFrame:
    t = _by_id(table, prefix, cols).withColumn(f"{prefix}_exists", F.lit(True))
    out = reqs.join(t, reqs[on] == t[f"{prefix}_id"], "left")
    return out.withColumn(f"{prefix}_exists", F.coalesce(F.col(f"{prefix}_exists"), F.lit(False)))


def _exists(reqs: DataFrame, values: DataFrame, req_col: Column, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``req_col`` is among ``values`` (first column)."""
    v = values.select(F.col(values.columns[0]).alias("_v")).filter(F.col("_v").isNotNull()).distinct() \
        .withColumn(flag, F.lit(True))
    out = reqs.withColumn("_probe", req_col).join(v, F.col("_probe") == F.col("_v"), "left").drop("_v", "_probe")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _owned(reqs: DataFrame, vehicles: DataFrame, vehicle_col: Column, flag: str, active_only: bool = False
           ) -> DataFrame:
    """Add ``flag``: whether the actor owns the vehicle ``vehicle_col``."""
    v = vehicles.filter(F.col("is_active")) if active_only else vehicles
    pairs = v.select(F.col("id").alias("_ov"), F.col("user_id").alias("_ou")).distinct().withColumn(flag, F.lit(True))
    out = reqs.withColumn("_pv", vehicle_col).join(
        pairs, (F.col("_pv") == F.col("_ov")) & (F.col("actor_id") == F.col("_ou")), "left").drop("_ov", "_ou", "_pv")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _admin() -> Column:
    return F.col("actor_role") == ADMIN


def _new_id(table: DataFrame) -> Column:
    """New ids above every stored id: the stored maximum plus ``change_seq``,
    unique because change sequence numbers are.  The maximum is a scalar
    subquery (a partial then final aggregate), not a round trip through the
    driver."""
    return max_id(table) + F.col("change_seq")


def max_id(table: DataFrame) -> Column:
    return table.select(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()


def _null_if_empty(name: str) -> Column:
    return F.when(~absent_null_or_empty(name), text(name))


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _patch(snapshot: DataFrame, applied: DataFrame, setters: dict[str, tuple[str, Column]], schema) -> DataFrame:
    """Overwrite fields of target rows: ``setters`` maps a column to
    (body key, value); a column changes only where its key is present."""
    cols = applied.select(F.col("target_id").alias("_tid"), *[
        F.struct(present(key).alias("p"), value.alias("v")).alias(f"_set_{c}") for c, (key, value) in setters.items()])
    joined = snapshot.join(cols, snapshot["id"] == F.col("_tid"), "left")
    out = []
    for f in schema.fields:
        if f.name in setters:
            s = F.col(f"_set_{f.name}")
            out.append(F.when(F.coalesce(s["p"], F.lit(False)), s["v"].cast(f.dataType))
                       .otherwise(F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return joined.select(out)


def _set_where(snapshot: DataFrame, applied: DataFrame, col: str, value: Column) -> DataFrame:
    """Set ``col`` to ``value`` (evaluated on the request) on target rows."""
    a = applied.select(F.col("target_id").alias("_tid"), value.alias("_val"))
    joined = snapshot.join(a, snapshot["id"] == F.col("_tid"), "left")
    return joined.withColumn(col, F.when(F.col("_tid").isNotNull(), F.col("_val")).otherwise(F.col(col))) \
        .select(snapshot.columns)


def _delete(snapshot: DataFrame, applied: DataFrame) -> DataFrame:
    ids = applied.select(F.col("target_id").alias("id"))
    return snapshot.join(ids, "id", "left_anti")


# --------------------------------------------------------------- vehicles

VEHICLE_FIELDS = ("plate", "brand", "model", "year", "vehicle_type", "capacity_kg")


def _bad_year() -> Column:
    y = number("year")
    return present("year") & (is_null("year") | (text("year").rlike(r"^\s*$")) | y.isNull() | ~y.between(1900, 2100))


def _vehicle_values(reqs: DataFrame) -> DataFrame:
    return reqs.withColumn("v_plate", text("plate")).withColumn("v_capacity", number("capacity_kg"))


def validate_vehicle_insert(reqs, t, p):
    r = _vehicle_values(reqs)
    r = _exists(r, t["vehicles"].select("plate"), F.col("v_plate"), "plate_taken")
    return r.withColumn("k_plate", F.col("v_plate")).withColumn("reason", first_reason([
        ("invalid", absent_null_or_empty("plate") | _bad_year() | (F.col("v_capacity") < 0)),
        ("duplicate", F.col("plate_taken")),
    ]))


def apply_vehicle_insert(snapshot, applied, t, p):
    cap = F.when(F.coalesce(F.col("v_capacity") == 0, F.lit(True)), F.lit(None)).otherwise(
        decimal("capacity_kg", 10, 2))
    rows = applied.select(
        _new_id(snapshot).alias("id"), F.col("actor_id").alias("user_id"), F.col("v_plate").alias("plate"),
        _null_if_empty("brand").alias("brand"), _null_if_empty("model").alias("model"),
        whole("year").alias("year"), _null_if_empty("vehicle_type").alias("vehicle_type"),
        cap.alias("capacity_kg"), F.lit(True).alias("is_active"), timestamp_lit(p.now).alias("created_at"))
    return snapshot.unionByName(_conform(rows, schemas.VEHICLES))


def _vehicle_target(reqs, t):
    r = _join_target(reqs, t["vehicles"], "veh", ["user_id"])
    return r.withColumn("forbidden", ~_admin() & ~(F.col("veh_exists") & (F.col("veh_user_id") == F.col("actor_id"))))


def validate_vehicle_patch(reqs, t, p):
    r = _vehicle_target(_vehicle_values(reqs), t)
    others = t["vehicles"].select(F.col("plate").alias("_pl"), F.col("id").alias("_pid")).distinct()
    clash = r.select("change_seq", "target_id", "v_plate").join(
        others, (F.col("v_plate") == F.col("_pl")) & (F.col("_pid") != F.col("target_id"))) \
        .select("change_seq").distinct().withColumn("plate_taken", F.lit(True))
    r = r.join(clash, "change_seq", "left").withColumn("plate_taken", F.coalesce("plate_taken", F.lit(False)))
    r = r.withColumn("reason", first_reason([
        ("forbidden", F.col("forbidden")),
        ("not_found", ~F.col("veh_exists")),
        ("duplicate", present("plate") & F.col("plate_taken")),
        ("invalid", is_null("plate") | _bad_year() | (F.col("v_capacity") < 0) | ~any_present(VEHICLE_FIELDS)),
    ]))
    return r.withColumn("k_target", F.col("target_id")).withColumn("k_plate", F.when(present("plate"), F.col("v_plate")))


def apply_vehicle_patch(snapshot, applied, t, p):
    return _patch(snapshot, applied, {
        "plate": ("plate", text("plate")), "brand": ("brand", text("brand")), "model": ("model", text("model")),
        "year": ("year", whole("year")), "vehicle_type": ("vehicle_type", text("vehicle_type")),
        "capacity_kg": ("capacity_kg", decimal("capacity_kg", 10, 2)),
    }, schemas.VEHICLES)


def validate_vehicle_deactivate(reqs, t, p):
    r = _vehicle_target(reqs, t)
    r = _exists(r, t["sensors"].filter(F.col("is_active")).select("vehicle_id"), F.col("target_id"), "has_sensor")
    r = r.withColumn("reason", first_reason([
        ("forbidden", F.col("forbidden")), ("not_found", ~F.col("veh_exists")), ("blocked", F.col("has_sensor"))]))
    return r.withColumn("k_target", F.col("target_id"))


def apply_deactivate(snapshot, applied, t, p):
    return _set_where(snapshot, applied, "is_active", F.lit(False))


# ---------------------------------------------------------------- drivers

DRIVER_FIELDS = ("full_name", "license_no", "phone", "birth_date", "is_active")


def _bad_birth_date() -> Column:
    given = present("birth_date") & ~is_null("birth_date")
    return given & full_date("birth_date").isNull()


def validate_driver_insert(reqs, t, p):
    r = reqs.withColumn("v_license", F.when(~absent_null_or_empty("license_no"), text("license_no")))
    given_date = ~absent_null_or_empty("birth_date")
    taken = t["drivers"].select(F.col("user_id").alias("_u"), F.col("license_no").alias("_l")).distinct() \
        .withColumn("license_taken", F.lit(True))
    r = r.join(taken, (F.col("actor_id") == F.col("_u")) & (F.col("v_license") == F.col("_l")), "left") \
        .drop("_u", "_l").withColumn("license_taken", F.coalesce("license_taken", F.lit(False)))
    r = r.withColumn("reason", first_reason([
        ("invalid", absent_null_or_empty("full_name") | (given_date & full_date("birth_date").isNull())),
        ("duplicate", F.col("license_taken")),
    ]))
    return r.withColumn("k_license", F.when(F.col("v_license").isNotNull(),
                                            F.struct(F.col("actor_id"), F.col("v_license"))))


def apply_driver_insert(snapshot, applied, t, p):
    rows = applied.select(
        _new_id(snapshot).alias("id"), F.col("actor_id").alias("user_id"), text("full_name").alias("full_name"),
        F.col("v_license").alias("license_no"), _null_if_empty("phone").alias("phone"),
        full_date("birth_date").alias("birth_date"), F.lit(True).alias("is_active"),
        timestamp_lit(p.now).alias("created_at"))
    return snapshot.unionByName(_conform(rows, schemas.DRIVERS))


def _own_driver(reqs, t):
    r = _join_target(reqs, t["drivers"], "drv", ["user_id"])
    return r.withColumn("mine", F.col("drv_exists") & (F.coalesce(F.col("drv_user_id") == F.col("actor_id"), F.lit(False))))


def validate_driver_patch(reqs, t, p):
    r = _own_driver(reqs, t).withColumn("v_license", text("license_no"))
    others = t["drivers"].select(F.col("user_id").alias("_u"), F.col("license_no").alias("_l"),
                                 F.col("id").alias("_did")).distinct()
    clash = r.select("change_seq", "actor_id", "target_id", "v_license").join(
        others, (F.col("_u") == F.col("actor_id")) & (F.col("_l") == F.col("v_license"))
        & (F.col("_did") != F.col("target_id"))).select("change_seq").distinct().withColumn("license_taken", F.lit(True))
    r = r.join(clash, "change_seq", "left").withColumn("license_taken", F.coalesce("license_taken", F.lit(False)))
    r = r.withColumn("reason", first_reason([
        ("not_found", ~F.col("mine")),
        ("duplicate", F.col("v_license").isNotNull() & F.col("license_taken")),
        ("invalid", is_null("full_name") | _bad_birth_date() | ~any_present(DRIVER_FIELDS)),
    ]))
    return r.withColumn("k_target", F.col("target_id")).withColumn(
        "k_license", F.when(F.col("v_license").isNotNull(), F.struct(F.col("actor_id"), F.col("v_license"))))


def apply_driver_patch(snapshot, applied, t, p):
    return _patch(snapshot, applied, {
        "full_name": ("full_name", text("full_name")), "license_no": ("license_no", text("license_no")),
        "phone": ("phone", text("phone")), "birth_date": ("birth_date", full_date("birth_date")),
        "is_active": ("is_active", F.coalesce(truthy("is_active"), F.lit(False))),
    }, schemas.DRIVERS)


def validate_driver_deactivate(reqs, t, p):
    r = _own_driver(reqs, t)
    r = _exists(r, t["vehicle_assignments"].filter(F.col("released_date").isNull()).select("driver_id"),
                F.col("target_id"), "has_open")
    r = r.withColumn("reason", first_reason([("not_found", ~F.col("mine")), ("blocked", F.col("has_open"))]))
    return r.withColumn("k_target", F.col("target_id"))


def validate_driver_delete(reqs, t, p):
    r = _own_driver(reqs, t)
    refs = t["vehicle_assignments"].select("driver_id").unionByName(t["waypoints"].select("driver_id")) \
        .unionByName(t["daily_summaries"].select("driver_id"))
    r = _exists(r, refs, F.col("target_id"), "referenced")
    r = r.withColumn("reason", first_reason([("not_found", ~F.col("mine")), ("blocked", F.col("referenced"))]))
    return r.withColumn("k_target", F.col("target_id"))


def apply_delete(snapshot, applied, t, p):
    return _delete(snapshot, applied)


# ------------------------------------------------------------------ users


def validate_user_insert(reqs, t, p):
    r = reqs.withColumn("v_username", text("username")).withColumn("v_email", text("email"))
    r = _exists(r, t["users"].select("username"), F.col("v_username"), "username_taken")
    r = _exists(r, t["users"].select("email"), F.col("v_email"), "email_taken")
    r = r.withColumn("reason", first_reason([
        ("forbidden", ~_admin()),
        ("invalid", absent_null_or_empty("username") | absent_null_or_empty("email")),
        ("duplicate", F.col("username_taken") | F.col("email_taken")),
    ]))
    return r.withColumn("k_username", F.col("v_username")).withColumn("k_email", F.col("v_email"))


def apply_user_insert(snapshot, applied, t, p):
    rows = applied.select(
        _new_id(snapshot).alias("id"), F.col("v_username").alias("username"), F.col("v_email").alias("email"),
        _null_if_empty("full_name").alias("full_name"), F.lit("customer").alias("role"),
        F.lit(True).alias("is_active"), timestamp_lit(p.now).alias("created_at"),
        F.lit(None).cast("timestamp").alias("last_login"))
    return snapshot.unionByName(_conform(rows, schemas.USERS))


def validate_user_patch(reqs, t, p):
    r = reqs.withColumn("target_id", F.col("actor_id")).withColumn("v_email", text("email"))
    r = _join_target(r, t["users"], "usr", [])
    others = t["users"].select(F.col("email").alias("_e"), F.col("id").alias("_uid")).distinct()
    clash = r.select("change_seq", "actor_id", "v_email").join(
        others, (F.col("_e") == F.col("v_email")) & (F.col("_uid") != F.col("actor_id"))) \
        .select("change_seq").distinct().withColumn("email_taken", F.lit(True))
    r = r.join(clash, "change_seq", "left").withColumn("email_taken", F.coalesce("email_taken", F.lit(False)))
    r = r.withColumn("reason", first_reason([
        ("not_found", ~F.col("usr_exists")),
        ("duplicate", present("email") & F.col("email_taken")),
        ("invalid", is_null("email") | ~any_present(("email", "full_name"))),
    ]))
    return r.withColumn("k_target", F.col("target_id")).withColumn("k_email", F.when(present("email"), F.col("v_email")))


def apply_user_patch(snapshot, applied, t, p):
    return _patch(snapshot, applied, {"email": ("email", text("email")),
                                      "full_name": ("full_name", text("full_name"))}, schemas.USERS)


# ---------------------------------------------------------------- sensors

SENSOR_FIELDS = ("serial_number", "firmware_version", "is_active", "notes")


def validate_sensor_insert(reqs, t, p):
    r = reqs.withColumn("v_vehicle", whole("vehicle_id")).withColumn("v_serial", text("serial_number"))
    r = _owned(r, t["vehicles"], F.col("v_vehicle"), "owns")
    r = _exists(r, t["sensors"].select("serial_number"), F.col("v_serial"), "serial_taken")
    r = r.withColumn("reason", first_reason([
        ("invalid", falsy("vehicle_id") | falsy("serial_number")),
        ("forbidden", ~F.col("owns")),
        ("duplicate", F.col("serial_taken")),
    ]))
    return r.withColumn("k_serial", F.col("v_serial"))


def apply_sensor_insert(snapshot, applied, t, p):
    rows = applied.select(
        _new_id(snapshot).alias("id"), F.col("v_vehicle").alias("vehicle_id"), F.col("v_serial").alias("serial_number"),
        _null_if_empty("firmware_version").alias("firmware_version"), F.lit(True).alias("is_active"),
        timestamp_lit(p.now).alias("installed_at"), _null_if_empty("notes").alias("notes"))
    return snapshot.unionByName(_conform(rows, schemas.SENSORS))


def _vehicle_child_target(reqs, t, table, prefix):
    """Target row of a vehicle-owned table, with ownership of its vehicle."""
    r = _join_target(reqs, t[table], prefix, ["vehicle_id"])
    r = _owned(r, t["vehicles"], F.col(f"{prefix}_vehicle_id"), "owns")
    return r.withColumn("forbidden", ~_admin() & ~F.col("owns"))


def validate_sensor_patch(reqs, t, p):
    r = _vehicle_child_target(reqs, t, "sensors", "sen").withColumn("v_serial", text("serial_number"))
    others = t["sensors"].select(F.col("serial_number").alias("_s"), F.col("id").alias("_sid")).distinct()
    clash = r.select("change_seq", "target_id", "v_serial").join(
        others, (F.col("_s") == F.col("v_serial")) & (F.col("_sid") != F.col("target_id"))) \
        .select("change_seq").distinct().withColumn("serial_taken", F.lit(True))
    r = r.join(clash, "change_seq", "left").withColumn("serial_taken", F.coalesce("serial_taken", F.lit(False)))
    bad_active = present("is_active") & ~F.coalesce(_k("is_active") == "boolean", F.lit(False))
    r = r.withColumn("reason", first_reason([
        ("not_found", ~F.col("sen_exists")),
        ("forbidden", F.col("forbidden")),
        ("duplicate", present("serial_number") & F.col("serial_taken")),
        ("invalid", is_null("serial_number") | bad_active | ~any_present(SENSOR_FIELDS)),
    ]))
    return r.withColumn("k_target", F.col("target_id")).withColumn(
        "k_serial", F.when(present("serial_number"), F.col("v_serial"))).withColumn(
        "u_vehicle", F.when(boolean("is_active"), F.col("sen_vehicle_id")))


def apply_sensor_patch(snapshot, applied, t, p):
    return _patch(snapshot, applied, {
        "serial_number": ("serial_number", text("serial_number")),
        "firmware_version": ("firmware_version", text("firmware_version")),
        "is_active": ("is_active", boolean("is_active")),
        "notes": ("notes", text("notes")),
    }, schemas.SENSORS)


def validate_sensor_deactivate(reqs, t, p):
    r = _vehicle_child_target(reqs, t, "sensors", "sen")
    r = r.withColumn("reason", first_reason([("not_found", ~F.col("sen_exists")), ("forbidden", F.col("forbidden"))]))
    return r.withColumn("k_target", F.col("target_id"))


def validate_sensor_delete(reqs, t, p):
    r = _vehicle_child_target(reqs, t, "sensors", "sen")
    r = _exists(r, t["telemetry"].select("sensor_id"), F.col("target_id"), "has_pings")
    r = r.withColumn("reason", first_reason([
        ("not_found", ~F.col("sen_exists")), ("forbidden", F.col("forbidden")), ("blocked", F.col("has_pings"))]))
    return r.withColumn("k_target", F.col("target_id"))


# ------------------------------------------------------------------- stops

STOP_FIELDS = ("name", "lat", "lon", "radius_m", "is_active", "kind")


def _numeric(name: str) -> Column:
    return decimal(name, 10, 7).isNotNull()


def validate_stop_insert(reqs, t, p):
    r = reqs.withColumn("v_vehicle", whole("vehicle_id"))
    r = _owned(r, t["vehicles"], F.col("v_vehicle"), "owns")
    bad_kind = present("kind") & ~is_null("kind") & ~F.coalesce(text("kind").isin(*VALID_KINDS), F.lit(False))
    r = r.withColumn("reason", first_reason([
        ("invalid", falsy("vehicle_id") | falsy("name") | ~present("lat") | ~present("lon") | bad_kind),
        ("forbidden", ~F.col("owns")),
        ("invalid", ~_numeric("lat") | ~_numeric("lon") | (~falsy("radius_m") & whole("radius_m").isNull())),
    ]))
    return r.withColumn("v_kind", F.when(falsy("kind"), F.lit("stop")).otherwise(text("kind")))


def apply_stop_insert(snapshot, applied, t, p):
    radius = F.when(falsy("radius_m"), F.lit(5)).otherwise(whole("radius_m"))
    rows = applied.select(
        _new_id(snapshot).alias("id"), F.col("v_vehicle").alias("vehicle_id"), text("name").alias("name"),
        decimal("lat", 10, 7).alias("lat"), decimal("lon", 10, 7).alias("lon"),
        radius.alias("radius_m"), F.col("v_kind").alias("kind"), F.lit(True).alias("is_active"),
        timestamp_lit(p.now).alias("created_at"))
    new = _conform(rows, schemas.STOP_LOCATIONS)
    claims = applied.select(F.col("v_vehicle").alias("vehicle_id"), F.col("v_kind").alias("kind"),
                            _new_id(snapshot).alias("id"), "change_seq")
    return demote_claimed_kinds(snapshot.unionByName(new), claims)


def validate_stop_patch(reqs, t, p):
    r = _vehicle_child_target(reqs, t, "stop_locations", "stp")
    bad_kind = present("kind") & ~F.coalesce(text("kind").isin(*VALID_KINDS), F.lit(False))
    nulls = any_of([is_null(n) for n in ("name", "lat", "lon", "radius_m", "is_active")])
    bad_coord = (present("lat") & ~_numeric("lat")) | (present("lon") & ~_numeric("lon"))
    bad_radius = present("radius_m") & whole("radius_m").isNull()
    r = r.withColumn("reason", first_reason([
        ("not_found", ~F.col("stp_exists")),
        ("forbidden", F.col("forbidden")),
        ("invalid", bad_kind | nulls | bad_coord | bad_radius | ~any_present(STOP_FIELDS)),
    ]))
    return r.withColumn("k_target", F.col("target_id"))


def apply_stop_patch(snapshot, applied, t, p):
    out = _patch(snapshot, applied, {
        "name": ("name", text("name")), "lat": ("lat", decimal("lat", 10, 7)),
        "lon": ("lon", decimal("lon", 10, 7)), "radius_m": ("radius_m", whole("radius_m")),
        "is_active": ("is_active", F.coalesce(truthy("is_active"), F.lit(False))), "kind": ("kind", text("kind")),
    }, schemas.STOP_LOCATIONS)
    claims = applied.filter(present("kind")).select(
        F.col("stp_vehicle_id").alias("vehicle_id"), text("kind").alias("kind"), F.col("target_id").alias("id"),
        "change_seq")
    return demote_claimed_kinds(out, claims)


def demote_claimed_kinds(stops: DataFrame, claims: DataFrame) -> DataFrame:
    """After ``claims`` (vehicle_id, kind, id, change_seq) set start or end
    kinds, every other stop of that vehicle with that kind becomes ``stop``;
    among several claims in one batch the highest ``change_seq`` keeps it."""
    special = claims.filter(F.col("kind").isin("start", "end"))
    winners = special.groupBy("vehicle_id", "kind").agg(F.max_by("id", "change_seq").alias("_keep"))
    joined = stops.join(winners, ["vehicle_id", "kind"], "left")
    demote = F.col("_keep").isNotNull() & (F.col("id") != F.col("_keep"))
    return joined.withColumn("kind", F.when(demote, F.lit("stop")).otherwise(F.col("kind"))).select(stops.columns)


def validate_stop_deactivate(reqs, t, p):
    r = _vehicle_child_target(reqs, t, "stop_locations", "stp")
    r = r.withColumn("reason", first_reason([("not_found", ~F.col("stp_exists")), ("forbidden", F.col("forbidden"))]))
    return r.withColumn("k_target", F.col("target_id"))


def validate_stop_delete(reqs, t, p):
    r = validate_stop_deactivate(reqs, t, p)
    visits = t["waypoints"].filter(F.col("stop_location_id").isNotNull()).groupBy(
        F.col("stop_location_id").alias("_sid")).agg(F.count(F.lit(1)).alias("_visits"))
    return r.join(visits, F.col("target_id") == F.col("_sid"), "left").drop("_sid")


def stop_delete_outcome(ev: DataFrame) -> DataFrame:
    return ev.withColumn("unlinked_waypoints", F.when(F.col("status") == "applied",
                                                      F.coalesce(F.col("_visits"), F.lit(0)).cast("long")))


def unlink_waypoints(waypoints: DataFrame, deleted_stop_ids: DataFrame) -> DataFrame:
    """Keep every waypoint; those naming a deleted stop lose the link."""
    gone = deleted_stop_ids.select(F.col(deleted_stop_ids.columns[0]).alias("_gone")).distinct()
    joined = waypoints.join(gone, waypoints["stop_location_id"] == gone["_gone"], "left")
    return joined.withColumn("stop_location_id", F.when(F.col("_gone").isNotNull(), F.lit(None).cast("long"))
                             .otherwise(F.col("stop_location_id"))).select(waypoints.columns)


# --------------------------------------------------------------- waypoints

WAYPOINT_FIELDS = ("driver_id", "location_name", "lat", "lon", "load_received_kg", "load_delivered_kg",
                   "arrived_at", "departed_at", "notes")


def _route_vehicle(reqs, t):
    r = _join_target(reqs, t["vehicles"], "rv", ["user_id"], on="route_vehicle_id")
    return r.withColumn("forbidden", ~_admin() & ~(F.col("rv_exists") & (F.col("rv_user_id") == F.col("actor_id"))))


def _out_of_range() -> Column:
    return F.coalesce(~number("lat").between(-90, 90), F.lit(False)) | \
        F.coalesce(~number("lon").between(-180, 180), F.lit(False))


def validate_waypoint_insert(reqs, t, p):
    r = _route_vehicle(reqs, t)
    r = r.withColumn("v_driver", F.when(~absent_null_or_empty("driver_id"), whole("driver_id")))
    r = _exists(r, t["drivers"].filter(F.col("is_active")).select("id"), F.col("v_driver"), "driver_ok")
    arrived, departed = iso_timestamp("arrived_at"), iso_timestamp("departed_at")
    bad_time = arrived.isNull() | (~absent_null_or_empty("departed_at") & departed.isNull())
    r = r.withColumn("reason", first_reason([
        ("forbidden", F.col("forbidden")),
        ("not_found", ~F.col("rv_exists")),
        ("invalid", ~present("lat") | ~present("lon") | absent_null_or_empty("arrived_at") | _out_of_range()
         | ~_numeric("lat") | ~_numeric("lon")),
        ("not_found", ~absent_null_or_empty("driver_id") & ~F.col("driver_ok")),
        ("invalid", (departed < arrived) | bad_time | any_of([
            _load(n).isNull() for n in ("load_received_kg", "load_delivered_kg")])),
    ]))
    return r


def _load(name: str) -> Column:
    return F.when(falsy(name), F.lit(0).cast("decimal(10,2)")).otherwise(decimal(name, 10, 2))


def apply_waypoint_insert(snapshot, applied, t, p):
    rows = applied.select(
        _new_id(snapshot).alias("id"), F.col("route_vehicle_id").alias("vehicle_id"),
        F.col("v_driver").alias("driver_id"), _null_if_empty("location_name").alias("location_name"),
        decimal("lat", 10, 7).alias("lat"), decimal("lon", 10, 7).alias("lon"),
        _load("load_received_kg").alias("load_received_kg"), _load("load_delivered_kg").alias("load_delivered_kg"),
        iso_timestamp("arrived_at").alias("arrived_at"),
        F.when(~absent_null_or_empty("departed_at"), iso_timestamp("departed_at")).alias("departed_at"),
        _null_if_empty("notes").alias("notes"), F.lit(None).cast("long").alias("stop_location_id"))
    return snapshot.unionByName(_conform(rows, schemas.WAYPOINTS))


def _waypoint_target(reqs, t):
    r = _route_vehicle(reqs, t)
    r = _join_target(r, t["waypoints"], "wp", ["vehicle_id", "arrived_at", "departed_at"])
    return r.withColumn("wp_mine", F.col("wp_exists") & (F.col("wp_vehicle_id") == F.col("route_vehicle_id")))


def validate_waypoint_patch(reqs, t, p):
    r = _waypoint_target(reqs, t)
    r = r.withColumn("v_driver", whole("driver_id"))
    r = _exists(r, t["drivers"].select("id"), F.col("v_driver"), "driver_known")
    nulls = any_of([is_null(n) for n in ("lat", "lon", "arrived_at", "load_received_kg", "load_delivered_kg")])
    arr = F.when(present("arrived_at"), iso_timestamp("arrived_at")).otherwise(F.col("wp_arrived_at"))
    dep = F.when(present("departed_at"), iso_timestamp("departed_at")).otherwise(F.col("wp_departed_at"))
    unparseable = (present("arrived_at") & ~is_null("arrived_at") & iso_timestamp("arrived_at").isNull()) | \
        (present("departed_at") & ~is_null("departed_at") & iso_timestamp("departed_at").isNull())
    bad_number = any_of([present(n) & decimal(n, p, s).isNull() for n, p, s in (
        ("lat", 10, 7), ("lon", 10, 7), ("load_received_kg", 10, 2), ("load_delivered_kg", 10, 2))])
    r = r.withColumn("reason", first_reason([
        ("forbidden", F.col("forbidden")),
        ("not_found", ~F.col("wp_mine")),
        ("invalid", _out_of_range() | nulls | bad_number | (present("driver_id") & ~is_null("driver_id") & ~F.col("driver_known"))
         | (dep < arr) | unparseable | ~any_present(WAYPOINT_FIELDS)),
    ]))
    return r.withColumn("k_target", F.col("target_id"))


def apply_waypoint_patch(snapshot, applied, t, p):
    return _patch(snapshot, applied, {
        "driver_id": ("driver_id", whole("driver_id")), "location_name": ("location_name", text("location_name")),
        "lat": ("lat", decimal("lat", 10, 7)), "lon": ("lon", decimal("lon", 10, 7)),
        "load_received_kg": ("load_received_kg", decimal("load_received_kg", 10, 2)),
        "load_delivered_kg": ("load_delivered_kg", decimal("load_delivered_kg", 10, 2)),
        "arrived_at": ("arrived_at", iso_timestamp("arrived_at")),
        "departed_at": ("departed_at", iso_timestamp("departed_at")), "notes": ("notes", text("notes")),
    }, schemas.WAYPOINTS)


def validate_waypoint_delete(reqs, t, p):
    r = _waypoint_target(reqs, t)
    r = r.withColumn("reason", first_reason([("forbidden", F.col("forbidden")), ("not_found", ~F.col("wp_mine"))]))
    return r.withColumn("k_target", F.col("target_id"))


# ------------------------------------------------------------ assignments


def validate_assignment_insert(reqs, t, p):
    r = reqs.withColumn("v_vehicle", whole("vehicle_id")).withColumn("v_driver", whole("driver_id"))
    r = _owned(r, t["vehicles"], F.col("v_vehicle"), "owns", active_only=True)
    r = _exists(r, t["drivers"].filter(F.col("is_active")).select("id"), F.col("v_driver"), "driver_ok")
    r = _exists(r, t["vehicle_assignments"].filter(F.col("released_date").isNull()).select("vehicle_id"),
                F.col("v_vehicle"), "has_open")
    given = ~absent_null_or_empty("assigned_date")
    r = r.withColumn("reason", first_reason([
        ("invalid", falsy("vehicle_id") | falsy("driver_id")),
        ("forbidden", ~F.col("owns")),
        ("not_found", ~F.col("driver_ok")),
        ("blocked", F.col("has_open")),
        ("invalid", given & prefix_date("assigned_date").isNull()),
    ]))
    return r.withColumn("k_open", F.col("v_vehicle"))


def apply_assignment_insert(snapshot, applied, t, p):
    assigned = F.when(absent_null_or_empty("assigned_date"), date_lit(p.as_of)).otherwise(prefix_date("assigned_date"))
    rows = applied.select(
        _new_id(snapshot).alias("id"), F.col("v_vehicle").alias("vehicle_id"), F.col("v_driver").alias("driver_id"),
        assigned.alias("assigned_date"), F.lit(None).cast("date").alias("released_date"),
        F.when(~falsy("notes"), text("notes")).alias("notes"), timestamp_lit(p.now).alias("created_at"))
    return snapshot.unionByName(_conform(rows, schemas.VEHICLE_ASSIGNMENTS))


def _own_assignment(reqs, t):
    r = _join_target(reqs, t["vehicle_assignments"], "asg", ["vehicle_id", "driver_id", "assigned_date", "released_date"])
    r = _owned(r, t["vehicles"], F.col("asg_vehicle_id"), "owns")
    return r.withColumn("mine", F.col("asg_exists") & F.col("owns"))


def validate_assignment_patch(reqs, t, p):
    r = _own_assignment(reqs, t)
    reopen = present("released_date") & absent_null_or_empty("released_date")
    open_rows = t["vehicle_assignments"].filter(F.col("released_date").isNull()).select(
        F.col("vehicle_id").alias("_ov"), F.col("id").alias("_oid")).distinct()
    other_open = r.select("change_seq", "asg_vehicle_id", "target_id").join(
        open_rows, (F.col("_ov") == F.col("asg_vehicle_id")) & (F.col("_oid") != F.col("target_id"))) \
        .select("change_seq").distinct().withColumn("other_open", F.lit(True))
    r = r.join(other_open, "change_seq", "left").withColumn("other_open", F.coalesce("other_open", F.lit(False)))
    new_date = prefix_date("released_date")
    bad_date = present("released_date") & ~reopen & (new_date.isNull() | (new_date < F.col("asg_assigned_date")))
    r = r.withColumn("reason", first_reason([
        ("not_found", ~F.col("mine")),
        ("blocked", reopen & F.col("asg_released_date").isNotNull() & F.col("other_open")),
        ("invalid", bad_date | ~any_present(("released_date", "notes"))),
    ]))
    return r.withColumn("k_target", F.col("target_id")).withColumn(
        "k_open", F.when(reopen, F.col("asg_vehicle_id"))).withColumn("u_driver", F.when(reopen, F.col("asg_driver_id")))


def apply_assignment_patch(snapshot, applied, t, p):
    released = F.when(absent_null_or_empty("released_date"), F.lit(None).cast("date")).otherwise(
        prefix_date("released_date"))
    return _patch(snapshot, applied, {"released_date": ("released_date", released),
                                      "notes": ("notes", text("notes"))}, schemas.VEHICLE_ASSIGNMENTS)


def validate_assignment_end(reqs, t, p):
    r = _own_assignment(reqs, t)
    r = r.withColumn("reason", first_reason([
        ("not_found", ~F.col("mine")), ("blocked", F.col("asg_released_date").isNotNull())]))
    return r.withColumn("k_target", F.col("target_id"))


def apply_assignment_end(snapshot, applied, t, p):
    return _set_where(snapshot, applied, "released_date",
                      F.greatest(date_lit(p.as_of), F.col("asg_assigned_date")))


def validate_assignment_delete(reqs, t, p):
    r = _own_assignment(reqs, t)
    return r.withColumn("reason", first_reason([("not_found", ~F.col("mine"))])).withColumn(
        "k_target", F.col("target_id"))


# ------------------------------------------------------------ registry

OPERATIONS: dict[str, Operation] = {op.entity + "." + op.action: op for op in [
    Operation("vehicles", "insert", "vehicles", validate_vehicle_insert, apply_vehicle_insert, ("k_plate",)),
    Operation("vehicles", "patch", "vehicles", validate_vehicle_patch, apply_vehicle_patch, ("k_target", "k_plate")),
    Operation("vehicles", "deactivate", "vehicles", validate_vehicle_deactivate, apply_deactivate, ("k_target",)),
    Operation("drivers", "insert", "drivers", validate_driver_insert, apply_driver_insert, ("k_license",)),
    Operation("drivers", "patch", "drivers", validate_driver_patch, apply_driver_patch, ("k_target", "k_license")),
    Operation("drivers", "deactivate", "drivers", validate_driver_deactivate, apply_deactivate, ("k_target",)),
    Operation("drivers", "delete", "drivers", validate_driver_delete, apply_delete, ("k_target",)),
    Operation("users", "insert", "users", validate_user_insert, apply_user_insert, ("k_username", "k_email")),
    Operation("users", "patch", "users", validate_user_patch, apply_user_patch, ("k_target", "k_email")),
    Operation("sensors", "insert", "sensors", validate_sensor_insert, apply_sensor_insert, ("k_serial",),
              uses={"vehicles": "v_vehicle"}),
    Operation("sensors", "patch", "sensors", validate_sensor_patch, apply_sensor_patch, ("k_target", "k_serial"),
              uses={"vehicles": "u_vehicle"}),
    Operation("sensors", "deactivate", "sensors", validate_sensor_deactivate, apply_deactivate, ("k_target",)),
    Operation("sensors", "delete", "sensors", validate_sensor_delete, apply_delete, ("k_target",)),
    Operation("stop_locations", "insert", "stop_locations", validate_stop_insert, apply_stop_insert),
    Operation("stop_locations", "patch", "stop_locations", validate_stop_patch, apply_stop_patch, ("k_target",)),
    Operation("stop_locations", "deactivate", "stop_locations", validate_stop_deactivate, apply_deactivate,
              ("k_target",)),
    Operation("stop_locations", "delete", "stop_locations", validate_stop_delete, apply_delete, ("k_target",),
              ("unlinked_waypoints",)),
    Operation("waypoints", "insert", "waypoints", validate_waypoint_insert, apply_waypoint_insert,
              uses={"drivers": "v_driver"}),
    Operation("waypoints", "patch", "waypoints", validate_waypoint_patch, apply_waypoint_patch, ("k_target",),
              uses={"drivers": "v_driver"}),
    Operation("waypoints", "delete", "waypoints", validate_waypoint_delete, apply_delete, ("k_target",)),
    Operation("vehicle_assignments", "insert", "vehicle_assignments", validate_assignment_insert,
              apply_assignment_insert, ("k_open",), uses={"vehicles": "v_vehicle", "drivers": "v_driver"}),
    Operation("vehicle_assignments", "patch", "vehicle_assignments", validate_assignment_patch,
              apply_assignment_patch, ("k_target", "k_open"), uses={"drivers": "u_driver"}),
    Operation("vehicle_assignments", "end", "vehicle_assignments", validate_assignment_end, apply_assignment_end,
              ("k_target",)),
    Operation("vehicle_assignments", "delete", "vehicle_assignments", validate_assignment_delete, apply_delete,
              ("k_target",)),
]}

# Order in which applied changes of one batch are laid onto a table.
ACTION_ORDER = ("insert", "patch", "deactivate", "end", "delete")


def run_change(entity: str, action: str, changes: DataFrame, tables: dict[str, DataFrame], p: Params
               ) -> ChangeResult:
    """One entity and action: the outcomes and the new snapshot of its table.

    Deleting stops also yields the ``waypoints`` snapshot with their links
    cleared."""
    op = OPERATIONS[f"{entity}.{action}"]
    (ev,) = evaluate([op], changes, tables, p)
    if op.entity == "stop_locations" and op.action == "delete":
        ev = stop_delete_outcome(ev)
    applied = ev.filter(F.col("status") == "applied")
    snaps = {op.table: op.apply(tables[op.table], applied, tables, p)}
    if op.entity == "stop_locations" and op.action == "delete":
        snaps["waypoints"] = unlink_waypoints(tables["waypoints"], applied.select("target_id"))
    return ChangeResult(snaps, outcomes(ev, op))


# Order in which the tables of a batch change when each change sees the ones before it.
ENTITY_ORDER = ("sensors", "stop_locations", "vehicle_assignments", "waypoints", "vehicles", "drivers", "users")


def apply_in_turn(changes: DataFrame, tables: dict[str, DataFrame], p: Params, write: Callable[[str, DataFrame], DataFrame],
                  entities: tuple[str, ...] = ENTITY_ORDER) -> ChangeResult:
    """Let the requests of each entity and action take effect before the next ones are checked.

    Entities go in the order given and their actions in ``ACTION_ORDER``.
    ``write`` stores a new snapshot of a table and returns it read back, which
    is what the next step sees; steps without requests are skipped.  Returns
    the last snapshot of every table that changed, and ``outcomes`` as
    :func:`apply_change_batch` has them.
    """
    kinds = F.concat_ws(".", "entity", "action")
    wanted = {r[0] for r in changes.select(kinds).where(kinds.isin(list(OPERATIONS))).distinct().collect()}
    now, changed, parts = dict(tables), {}, [unsupported(changes)]
    for key in (f"{entity}.{action}" for entity in entities for action in ACTION_ORDER):
        if key not in wanted:
            continue
        entity, action = key.split(".")
        result = run_change(entity, action, changes, now, p)
        for name, snapshot in result.snapshots.items():
            changed[name] = now[name] = write(name, snapshot)
        done = result.outcomes
        unlinked = F.col("unlinked_waypoints") if "unlinked_waypoints" in done.columns else F.lit(None).cast("long")
        parts.append(done.select("change_seq", F.lit(entity).alias("entity"), F.lit(action).alias("action"), "status",
                                 "reason", unlinked.alias("unlinked_waypoints")))
    return ChangeResult(changed, reduce(DataFrame.unionByName, parts))


def unsupported(changes: DataFrame) -> DataFrame:
    """Outcomes of requests that name an unknown entity or action."""
    known = F.concat_ws(".", "entity", "action").isin(list(OPERATIONS))
    return changes.filter(~F.coalesce(known, F.lit(False))).select(
        "change_seq", "entity", "action", F.lit("refused").alias("status"), F.lit("unsupported").alias("reason"),
        F.lit(None).cast("long").alias("unlinked_waypoints"))


def apply_change_batch(changes: DataFrame, tables: dict[str, DataFrame], p: Params) -> ChangeResult:
    """Apply a whole batch of change requests, every entity and action.

    All rules see ``tables`` as before the batch, and requests of different
    entities and actions can be in conflict: two that write one row or one
    unique value, or one that removes a row and one that relies on it.  The
    lowest ``change_seq`` applies.  Applied changes are laid
    onto each table in the order insert, patch, deactivate, end, delete;
    deleted stops unlink their visits.  Requests naming an unknown entity or
    action are refused as ``unsupported``.  Returns the new snapshots by
    table name and ``outcomes`` (change_seq, entity, action, status, reason,
    unlinked_waypoints).
    """
    snaps = {}
    parts = []
    deleted_stops = None
    ops = sorted(OPERATIONS.values(), key=lambda op: ACTION_ORDER.index(op.action))
    for op, ev in zip(ops, evaluate(ops, changes, tables, p), strict=True):
        if op.entity == "stop_locations" and op.action == "delete":
            ev = stop_delete_outcome(ev)
            deleted_stops = ev.filter(F.col("status") == "applied").select("target_id")
        else:
            ev = ev.withColumn("unlinked_waypoints", F.lit(None).cast("long"))
        applied = ev.filter(F.col("status") == "applied")
        snaps[op.table] = op.apply(snaps.get(op.table, tables[op.table]), applied, tables, p)
        parts.append(ev.select("change_seq", "entity", "action", "status", "reason", "unlinked_waypoints"))
    if deleted_stops is not None:
        snaps["waypoints"] = unlink_waypoints(snaps.get("waypoints", tables["waypoints"]), deleted_stops)
    parts.append(unsupported(changes))
    return ChangeResult(snaps, reduce(DataFrame.unionByName, parts))

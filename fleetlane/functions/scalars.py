"""Scalar Column expressions: distance, unit conversion, exact rounding,
JSON value coercion and dates.

All of these are built from Spark's own functions so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Mean Earth radius in metres used for all geofence distances.
EARTH_RADIUS_M = 6371000.0

# A JSON string counts as a decimal number when, after trimming white space,
# it is an optional sign, digits with an optional fraction (or a bare
# fraction) and an optional exponent.
DECIMAL_STRING = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
BLANK_STRING = r"^\s*$"

# Unix epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z,
# the range of representable calendar years.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between two points given in degrees;
    NULL if a coordinate is."""
    rad = F.lit(3.141592653589793 / 180.0)
    la1 = lat1.cast("double")
    la2 = lat2.cast("double")
    dlat = (la2 - la1) * rad
    dlon = (lon2.cast("double") - lon1.cast("double")) * rad
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(la1 * rad) * F.cos(la2 * rad) * F.pow(F.sin(dlon / 2), 2)
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_M) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def kmh_to_knots(speed_kmh: Column) -> Column:
    """Knots from an unrounded km/h value, rounded half up to two places."""
    return F.floor(speed_kmh / F.lit(1.852) * 100 + F.lit(0.5)) / 100


def exact_mean(sum_units: Column, n: Column) -> Column:
    """Mean of integers ``sum_units / n`` rounded half away from zero, in integers.

    Used with sums in the column's smallest unit (hundredths for DECIMAL(p,2),
    whole units for INT), so the mean is rounded exactly once.  NULL when ``n``
    is 0.
    """
    s = sum_units.cast("decimal(38,0)")
    cnt = n.cast("decimal(38,0)")
    q = F.floor((F.abs(s) * 2 + cnt) / (cnt * 2))
    return F.when(n > 0, F.signum(s).cast("decimal(38,0)") * q)


# ---------------------------------------------------------------- JSON values

def last_key_counts(spark: SparkSession) -> None:
    """Let JSON objects repeat a key; the last value counts, as it does for the devices and applications that write them."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def variant_kind_sql(v: str) -> str:
    """SQL text of :func:`variant_kind` for the VARIANT column named ``v``.

    Building the expression as text costs one call into the JVM instead of
    dozens, which matters when many fields are typed at once.
    """
    s = f"schema_of_variant({v})"
    return (f"CASE WHEN {v} IS NULL THEN NULL WHEN is_variant_null({v}) THEN 'null' "
            f"WHEN startswith({s}, 'OBJECT') THEN 'object' WHEN startswith({s}, 'ARRAY') THEN 'array' "
            f"WHEN {s} = 'STRING' THEN 'string' WHEN {s} = 'BOOLEAN' THEN 'boolean' ELSE 'number' END")


def js_number_sql(v: str, kind: str, text: str) -> str:
    """SQL text of a value as a number, given the VARIANT column ``v``, its kind
    column and its text column (the string value when a string)."""
    return (f"CASE WHEN {kind} = 'number' THEN try_variant_get({v}, '$', 'double') "
            f"WHEN {kind} = 'boolean' THEN CASE WHEN try_variant_get({v}, '$', 'boolean') THEN 1.0D ELSE 0.0D END "
            f"WHEN {kind} = 'string' AND {text} RLIKE '{BLANK_STRING}' THEN 0.0D "
            f"WHEN {kind} = 'string' AND {text} RLIKE '{DECIMAL_STRING}' THEN try_cast(trim({text}) AS DOUBLE) END")


def variant_kind(v: Column) -> Column:
    """Coarse JSON type of a variant: object, array, string, number, boolean,
    null, or SQL NULL when the value is absent."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def _as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def js_truthy(v: Column) -> Column:
    """JavaScript truthiness of a present, non-null JSON value: ``false``, 0
    and the empty string are false, everything else (the string "false"
    included) is true.  NULL for absent or JSON null values."""
    kind = variant_kind(v)
    return (
        F.when(kind.isNull() | (kind == "null"), F.lit(None).cast("boolean"))
        .when(kind == "boolean", F.try_variant_get(v, "$", "boolean"))
        .when(kind == "number", F.try_variant_get(v, "$", "double") != 0)
        .when(kind == "string", _as_string(v) != "")
        .otherwise(F.lit(True))
    )


def to_decimal(x: Column, precision: int, scale: int) -> Column:
    """Round a double half away from zero into DECIMAL(p,s); NULL on overflow."""
    return x.try_cast(f"decimal({precision},{scale})")


# ---------------------------------------------------------------------- dates

DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Timestamp of Unix seconds, truncated to whole milliseconds.

    The multiplication is done in double precision and the product truncated
    toward zero, as a JavaScript ``Date`` does; NULL outside years 1-9999.
    """
    ms = seconds * F.lit(1000.0)
    ok = ms.between(F.lit(float(MIN_EPOCH_MS)), F.lit(float(MAX_EPOCH_MS) + 0.999))
    return F.when(ok, F.timestamp_millis(ms.cast("long")))

-- Valid-fix pings paired with their own vehicle's active stops, haversine
-- distance in metres (R = 6,371,000 m) and whether the ping is inside.
WITH pairs AS (
    SELECT t.id AS telemetry_id, t.vehicle_id, s.id AS stop_location_id, t.recorded_at,
           radians(CAST(s.lat AS DOUBLE) - CAST(t.lat AS DOUBLE)) AS dlat,
           radians(CAST(s.lon AS DOUBLE) - CAST(t.lon AS DOUBLE)) AS dlon,
           radians(CAST(t.lat AS DOUBLE)) AS la1, radians(CAST(s.lat AS DOUBLE)) AS la2,
           s.radius_m
    FROM telemetry t JOIN stop_locations s ON s.vehicle_id = t.vehicle_id AND s.is_active
    WHERE t.fix_valid
),
a AS (
    SELECT *, least(pow(sin(dlat / 2), 2) + cos(la1) * cos(la2) * pow(sin(dlon / 2), 2), 1.0) AS a
    FROM pairs
)
SELECT telemetry_id, vehicle_id, stop_location_id, recorded_at,
       2 * 6371000.0 * atan2(sqrt(a), sqrt(1 - a)) AS distance_m,
       2 * 6371000.0 * atan2(sqrt(a), sqrt(1 - a)) <= radius_m AS inside
FROM a

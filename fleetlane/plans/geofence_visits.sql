-- Visits rebuilt from all valid-fix pings: runs of consecutive pings (per
-- vehicle, in recorded_at, id order) inside one active stop; arrival at the
-- run's first ping, departure at the ping after its last (NULL if none).
WITH p AS (
    SELECT vehicle_id, id, recorded_at, lat, lon,
           row_number() OVER (PARTITION BY vehicle_id ORDER BY recorded_at, id) AS seq,
           lead(recorded_at) OVER (PARTITION BY vehicle_id ORDER BY recorded_at, id) AS next_ts
    FROM telemetry WHERE fix_valid
),
s AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id) AS k FROM stop_locations) WHERE k = 1 AND is_active
),
pairs AS (
    SELECT p.*, s.id AS stop_id, s.radius_m,
           radians(CAST(s.lat AS DOUBLE) - CAST(p.lat AS DOUBLE)) AS dlat,
           radians(CAST(s.lon AS DOUBLE) - CAST(p.lon AS DOUBLE)) AS dlon,
           radians(CAST(p.lat AS DOUBLE)) AS la1, radians(CAST(s.lat AS DOUBLE)) AS la2
    FROM p JOIN s ON s.vehicle_id = p.vehicle_id
),
i AS (
    SELECT *, seq - row_number() OVER (PARTITION BY vehicle_id, stop_id ORDER BY seq) AS grp
    FROM (SELECT *, least(pow(sin(dlat / 2), 2) + cos(la1) * cos(la2) * pow(sin(dlon / 2), 2), 1.0) AS a FROM pairs)
    WHERE 2 * 6371000.0 * atan2(sqrt(a), sqrt(1 - a)) <= radius_m
),
runs AS (
    SELECT vehicle_id, stop_id, min(seq) AS s0, max(seq) AS s1 FROM i GROUP BY vehicle_id, stop_id, grp
)
SELECT CAST(NULL AS BIGINT) AS id, r.vehicle_id, CAST(NULL AS BIGINT) AS driver_id,
       s.name AS location_name, s.lat, s.lon,
       CAST(0 AS DECIMAL(10,2)) AS load_received_kg, CAST(0 AS DECIMAL(10,2)) AS load_delivered_kg,
       a.recorded_at AS arrived_at, b.next_ts AS departed_at, CAST(NULL AS VARCHAR) AS notes,
       r.stop_id AS stop_location_id
FROM runs r
JOIN p a ON a.vehicle_id = r.vehicle_id AND a.seq = r.s0
JOIN p b ON b.vehicle_id = r.vehicle_id AND b.seq = r.s1
JOIN s ON s.id = r.stop_id

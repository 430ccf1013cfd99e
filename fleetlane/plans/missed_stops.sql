-- Active stops without a visit on a UTC day on which their vehicle sent pings.
WITH s AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id) AS k FROM stop_locations WHERE is_active) WHERE k = 1
),
v AS (
    SELECT vehicle_id, stop_location_id, arrived_at, CAST(timezone('UTC', arrived_at) AS DATE) AS day FROM waypoints
),
d AS (SELECT DISTINCT vehicle_id, CAST(timezone('UTC', recorded_at) AS DATE) AS day FROM telemetry)
SELECT d.vehicle_id, d.day AS missed_date, s.id AS stop_location_id, s.name AS stop_name, s.kind,
       (SELECT max(v.arrived_at) FROM v
        WHERE v.vehicle_id = d.vehicle_id AND v.stop_location_id = s.id AND v.day < d.day) AS last_visit_at
FROM d JOIN s ON s.vehicle_id = d.vehicle_id AND CAST(timezone('UTC', s.created_at) AS DATE) <= d.day
WHERE NOT EXISTS (SELECT 1 FROM v
                  WHERE v.vehicle_id = d.vehicle_id AND v.stop_location_id = s.id AND v.day = d.day)

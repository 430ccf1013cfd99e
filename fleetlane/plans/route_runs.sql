-- Runs from a start visit to the next end visit, with no other start or end between.
WITH k AS (
    SELECT * FROM (SELECT id, kind, row_number() OVER (PARTITION BY id) AS n FROM stop_locations) WHERE n = 1
),
v AS (
    SELECT w.*, k.kind, row_number() OVER (PARTITION BY w.vehicle_id ORDER BY w.arrived_at, w.id) AS seq
    FROM waypoints w LEFT JOIN k ON k.id = w.stop_location_id
),
turns AS (
    SELECT *, lag(kind) OVER o AS kind0, lag(id) OVER o AS id0, lag(seq) OVER o AS seq0,
           lag(departed_at) OVER o AS departed0
    FROM v WHERE kind IN ('start', 'end') WINDOW o AS (PARTITION BY vehicle_id ORDER BY seq)
)
SELECT t.vehicle_id, t.id0 AS start_waypoint_id, t.id AS end_waypoint_id, t.departed0 AS started_at,
       t.arrived_at AS ended_at, count(*) FILTER (WHERE v.kind = 'stop') AS stop_count,
       CAST(sum(v.load_received_kg) AS DECIMAL(12,2)) AS load_received_kg,
       CAST(sum(v.load_delivered_kg) AS DECIMAL(12,2)) AS load_delivered_kg
FROM turns t JOIN v ON v.vehicle_id = t.vehicle_id AND v.seq BETWEEN t.seq0 AND t.seq
WHERE t.kind = 'end' AND t.kind0 = 'start'
GROUP BY ALL

-- Per driver and UTC day: the vehicle-days of all vehicles assigned to the
-- driver on that date.
WITH t AS (
    SELECT vehicle_id, CAST(timezone('UTC', recorded_at) AS DATE) AS day, count(*) AS pings,
           count(*) FILTER (WHERE motion) AS moving, coalesce(max(speed_kmh), 0) AS top_speed
    FROM telemetry GROUP BY 1, 2
),
w AS (
    SELECT vehicle_id, CAST(timezone('UTC', arrived_at) AS DATE) AS day, count(*) AS visits,
           sum(load_received_kg) AS load
    FROM waypoints GROUP BY 1, 2
)
SELECT d.driver_id, t.day AS activity_date, count(*) AS vehicle_count,
       CAST(sum(t.pings) AS BIGINT) AS telemetry_count,
       CAST(sum(coalesce(w.visits, 0)) AS BIGINT) AS waypoint_count,
       CAST(coalesce(sum(w.load), 0) AS DECIMAL(14,2)) AS total_load_kg,
       CAST(sum(t.moving) AS BIGINT) AS motion_count,
       CAST(max(t.top_speed) AS DECIMAL(7,2)) AS max_speed_kmh
FROM t
LEFT JOIN w ON w.vehicle_id = t.vehicle_id AND w.day = t.day
JOIN (SELECT DISTINCT driver_id FROM vehicle_assignments WHERE driver_id IS NOT NULL) d
  ON EXISTS (SELECT 1 FROM vehicle_assignments a
             WHERE a.driver_id = d.driver_id AND a.vehicle_id = t.vehicle_id AND a.assigned_date <= t.day
               AND (a.released_date IS NULL OR a.released_date >= t.day))
GROUP BY d.driver_id, t.day

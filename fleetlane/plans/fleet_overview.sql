-- Customer 102's active vehicles with current driver (as of 2026-03-30),
-- latest ping and the stored summary of 2026-03-20.
WITH d AS (
    SELECT vehicle_id, arg_max(driver_id, (assigned_date, id)) AS driver_id
    FROM vehicle_assignments
    WHERE released_date IS NULL OR released_date >= DATE '2026-03-30'
    GROUP BY vehicle_id
),
p AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY recorded_at DESC, id DESC) AS rn
        FROM telemetry
    ) WHERE rn = 1
)
SELECT v.id AS vehicle_id, v.plate, v.user_id, d.driver_id, dr.full_name AS driver_name,
       p.recorded_at AS last_recorded_at, p.lat AS last_lat, p.lon AS last_lon,
       p.speed_kmh AS last_speed_kmh, p.fix_valid AS last_fix_valid,
       s.telemetry_count AS day_telemetry_count, s.waypoint_count AS day_waypoint_count,
       s.total_load_kg AS day_total_load_kg
FROM vehicles v
LEFT JOIN d ON d.vehicle_id = v.id
LEFT JOIN drivers dr ON dr.id = d.driver_id
LEFT JOIN p ON p.vehicle_id = v.id
LEFT JOIN daily_summaries s ON s.vehicle_id = v.id AND s.summary_date = DATE '2026-03-20'
WHERE v.is_active AND v.user_id = 102

-- Every stored row breaking a key, reference or check rule.
WITH dup_ids AS (
    SELECT 'users' AS table_name, CAST(id AS VARCHAR) AS row_key FROM users WHERE id IN (SELECT id FROM users GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'vehicles', CAST(id AS VARCHAR) FROM vehicles WHERE id IN (SELECT id FROM vehicles GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'drivers', CAST(id AS VARCHAR) FROM drivers WHERE id IN (SELECT id FROM drivers GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'sensors', CAST(id AS VARCHAR) FROM sensors WHERE id IN (SELECT id FROM sensors GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'stop_locations', CAST(id AS VARCHAR) FROM stop_locations WHERE id IN (SELECT id FROM stop_locations GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'vehicle_assignments', CAST(id AS VARCHAR) FROM vehicle_assignments WHERE id IN (SELECT id FROM vehicle_assignments GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'telemetry', CAST(id AS VARCHAR) FROM telemetry WHERE id IN (SELECT id FROM telemetry GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'waypoints', CAST(id AS VARCHAR) FROM waypoints WHERE id IN (SELECT id FROM waypoints GROUP BY id HAVING count(*) > 1)
),
breaches AS (
    SELECT table_name, row_key, 'duplicate:id' AS rule FROM dup_ids
    UNION ALL SELECT 'users', CAST(id AS VARCHAR), 'duplicate:username' FROM users WHERE username IN (SELECT username FROM users GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'users', CAST(id AS VARCHAR), 'duplicate:email' FROM users WHERE email IN (SELECT email FROM users GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'vehicles', CAST(id AS VARCHAR), 'duplicate:plate' FROM vehicles WHERE plate IN (SELECT plate FROM vehicles GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'sensors', CAST(id AS VARCHAR), 'duplicate:serial_number' FROM sensors WHERE serial_number IN (SELECT serial_number FROM sensors GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'daily_summaries', CAST(vehicle_id AS VARCHAR) || '|' || CAST(summary_date AS VARCHAR), 'duplicate:vehicle_id,summary_date'
        FROM daily_summaries WHERE (vehicle_id, summary_date) IN (SELECT (vehicle_id, summary_date) FROM daily_summaries GROUP BY vehicle_id, summary_date HAVING count(*) > 1)
    UNION ALL SELECT 'vehicles', CAST(id AS VARCHAR), 'orphan:user_id' FROM vehicles WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
    UNION ALL SELECT 'drivers', CAST(id AS VARCHAR), 'orphan:user_id' FROM drivers WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
    UNION ALL SELECT 'sensors', CAST(id AS VARCHAR), 'orphan:vehicle_id' FROM sensors WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT id FROM vehicles)
    UNION ALL SELECT 'stop_locations', CAST(id AS VARCHAR), 'orphan:vehicle_id' FROM stop_locations WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT id FROM vehicles)
    UNION ALL SELECT 'vehicle_assignments', CAST(id AS VARCHAR), 'orphan:vehicle_id' FROM vehicle_assignments WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT id FROM vehicles)
    UNION ALL SELECT 'telemetry', CAST(id AS VARCHAR), 'orphan:vehicle_id' FROM telemetry WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT id FROM vehicles)
    UNION ALL SELECT 'waypoints', CAST(id AS VARCHAR), 'orphan:vehicle_id' FROM waypoints WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT id FROM vehicles)
    UNION ALL SELECT 'daily_summaries', CAST(vehicle_id AS VARCHAR) || '|' || CAST(summary_date AS VARCHAR), 'orphan:vehicle_id' FROM daily_summaries WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT id FROM vehicles)
    UNION ALL SELECT 'vehicle_assignments', CAST(id AS VARCHAR), 'orphan:driver_id' FROM vehicle_assignments WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT id FROM drivers)
    UNION ALL SELECT 'waypoints', CAST(id AS VARCHAR), 'orphan:driver_id' FROM waypoints WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT id FROM drivers)
    UNION ALL SELECT 'daily_summaries', CAST(vehicle_id AS VARCHAR) || '|' || CAST(summary_date AS VARCHAR), 'orphan:driver_id' FROM daily_summaries WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT id FROM drivers)
    UNION ALL SELECT 'telemetry', CAST(id AS VARCHAR), 'orphan:sensor_id' FROM telemetry WHERE sensor_id IS NOT NULL AND sensor_id NOT IN (SELECT id FROM sensors)
    UNION ALL SELECT 'waypoints', CAST(id AS VARCHAR), 'orphan:stop_location_id' FROM waypoints WHERE stop_location_id IS NOT NULL AND stop_location_id NOT IN (SELECT id FROM stop_locations)
    UNION ALL SELECT 'vehicle_assignments', CAST(id AS VARCHAR), 'released_before_assigned' FROM vehicle_assignments WHERE released_date < assigned_date
    UNION ALL SELECT 'waypoints', CAST(id AS VARCHAR), 'departed_before_arrived' FROM waypoints WHERE departed_at < arrived_at
    UNION ALL SELECT 'stop_locations', CAST(id AS VARCHAR), 'bad_kind' FROM stop_locations WHERE kind IS NULL OR kind NOT IN ('start', 'stop', 'end')
    UNION ALL SELECT 'vehicle_assignments', CAST(id AS VARCHAR), 'second_open_assignment' FROM vehicle_assignments
        WHERE released_date IS NULL AND vehicle_id IN (SELECT vehicle_id FROM vehicle_assignments WHERE released_date IS NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'drivers', CAST(id AS VARCHAR), 'repeated_license' FROM drivers
        WHERE (user_id, license_no) IN (SELECT (user_id, license_no) FROM drivers WHERE user_id IS NOT NULL AND license_no IS NOT NULL GROUP BY user_id, license_no HAVING count(*) > 1)
    UNION ALL SELECT 'stop_locations', CAST(id AS VARCHAR), 'second_start' FROM stop_locations
        WHERE kind = 'start' AND vehicle_id IN (SELECT vehicle_id FROM stop_locations WHERE kind = 'start' GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'stop_locations', CAST(id AS VARCHAR), 'second_end' FROM stop_locations
        WHERE kind = 'end' AND vehicle_id IN (SELECT vehicle_id FROM stop_locations WHERE kind = 'end' GROUP BY 1 HAVING count(*) > 1)
)
SELECT DISTINCT table_name, row_key, rule FROM breaches

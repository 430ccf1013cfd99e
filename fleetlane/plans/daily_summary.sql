-- Daily summary per vehicle and UTC day with pings, driver as of 2026-03-30,
-- created at 2026-03-30 00:00 UTC.  Means are exact and rounded once, half
-- away from zero, computed on integer sums of hundredths.
WITH t AS (
    SELECT vehicle_id,
           CAST(timezone('UTC', recorded_at) AS DATE) AS summary_date,
           speed_kmh, temperature_c, humidity_pct, pressure_hpa, battery_mv, motion
    FROM telemetry
),
s AS (
    SELECT vehicle_id, summary_date,
           count(*) AS telemetry_count,
           sum(CAST(speed_kmh * 100 AS BIGINT)) AS s_speed, count(speed_kmh) AS n_speed,
           max(speed_kmh) AS max_speed,
           sum(CAST(temperature_c * 100 AS BIGINT)) AS s_temp, count(temperature_c) AS n_temp,
           min(temperature_c) AS min_temp, max(temperature_c) AS max_temp,
           sum(CAST(humidity_pct * 100 AS BIGINT)) AS s_hum, count(humidity_pct) AS n_hum,
           sum(CAST(pressure_hpa * 100 AS BIGINT)) AS s_pres, count(pressure_hpa) AS n_pres,
           sum(CAST(battery_mv AS BIGINT)) AS s_batt, count(battery_mv) AS n_batt,
           count(*) FILTER (WHERE motion) AS motion_count
    FROM t GROUP BY vehicle_id, summary_date
),
w AS (
    SELECT vehicle_id, CAST(timezone('UTC', arrived_at) AS DATE) AS summary_date,
           count(*) AS waypoint_count, sum(load_received_kg) AS total_load_kg
    FROM waypoints GROUP BY 1, 2
),
d AS (
    SELECT vehicle_id, arg_max(driver_id, (assigned_date, id)) AS driver_id
    FROM vehicle_assignments
    WHERE released_date IS NULL OR released_date >= DATE '2026-03-30'
    GROUP BY vehicle_id
)
SELECT s.vehicle_id,
       d.driver_id,
       s.summary_date,
       CAST(coalesce(CASE WHEN n_speed > 0 THEN sign(s_speed) * ((2 * abs(s_speed) + n_speed) // (2 * n_speed)) END / 100.0, 0) AS DECIMAL(7,2)) AS avg_speed_kmh,
       CAST(coalesce(max_speed, 0) AS DECIMAL(7,2)) AS max_speed_kmh,
       CAST(NULL AS DECIMAL(10,2)) AS total_distance_km,
       CAST(coalesce(w.waypoint_count, 0) AS INTEGER) AS waypoint_count,
       CAST(coalesce(w.total_load_kg, 0) AS DECIMAL(12,2)) AS total_load_kg,
       CAST(NULL AS DECIMAL(10,2)) AS avg_load_kg,
       CAST(telemetry_count AS INTEGER) AS telemetry_count,
       CAST(CASE WHEN n_temp > 0 THEN sign(s_temp) * ((2 * abs(s_temp) + n_temp) // (2 * n_temp)) END / 100.0 AS DECIMAL(6,2)) AS avg_temperature_c,
       min_temp AS min_temperature_c,
       max_temp AS max_temperature_c,
       CAST(CASE WHEN n_hum > 0 THEN sign(s_hum) * ((2 * abs(s_hum) + n_hum) // (2 * n_hum)) END / 100.0 AS DECIMAL(5,2)) AS avg_humidity_pct,
       CAST(CASE WHEN n_pres > 0 THEN sign(s_pres) * ((2 * abs(s_pres) + n_pres) // (2 * n_pres)) END / 100.0 AS DECIMAL(7,2)) AS avg_pressure_hpa,
       CAST(motion_count AS INTEGER) AS motion_count,
       CAST(CASE WHEN n_batt > 0 THEN sign(s_batt) * ((2 * abs(s_batt) + n_batt) // (2 * n_batt)) END AS INTEGER) AS avg_battery_mv,
       TIMESTAMPTZ '2026-03-30 00:00:00+00' AS created_at
FROM s
LEFT JOIN w USING (vehicle_id, summary_date)
LEFT JOIN d USING (vehicle_id)

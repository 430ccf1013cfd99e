-- Pings, distance, visits and loads per tenant and month, over both layouts of pings.
WITH pings AS (
    SELECT id, vehicle_id, recorded_at, fix_valid, lat, lon FROM telemetry
    UNION ALL
    SELECT DISTINCT id, vehicle_id, recorded_at, fix_valid, lat, lon FROM telemetry_legacy
    WHERE id NOT IN (SELECT id FROM telemetry)
),
owned AS (
    SELECT v.user_id, p.*, CAST(timezone('UTC', recorded_at) AS DATE) AS day
    FROM pings p JOIN (SELECT DISTINCT id, user_id FROM vehicles) v ON v.id = p.vehicle_id
),
legs AS (
    SELECT user_id, day, radians(CAST(lat AS DOUBLE)) AS lat1, radians(CAST(lon AS DOUBLE)) AS lon1,
           lag(radians(CAST(lat AS DOUBLE))) OVER o AS lat0, lag(radians(CAST(lon AS DOUBLE))) OVER o AS lon0
    FROM owned WHERE fix_valid WINDOW o AS (PARTITION BY vehicle_id, day ORDER BY recorded_at, id, lat, lon)
),
distance AS (
    SELECT user_id, date_trunc('month', day) AS month,
           sum(2 * 6371.0 * asin(sqrt(pow(sin((lat1 - lat0) / 2), 2)
               + cos(lat0) * cos(lat1) * pow(sin((lon1 - lon0) / 2), 2)))) AS km
    FROM legs GROUP BY ALL
),
driven AS (
    SELECT user_id, date_trunc('month', day) AS month, count(DISTINCT vehicle_id) AS vehicle_count,
           count(DISTINCT (vehicle_id, day)) AS vehicle_days, count(*) AS telemetry_count
    FROM owned GROUP BY ALL
),
visits AS (
    SELECT v.user_id, date_trunc('month', CAST(timezone('UTC', arrived_at) AS DATE)) AS month, count(*) AS waypoint_count,
           sum(load_received_kg) AS received, sum(load_delivered_kg) AS delivered
    FROM waypoints w JOIN (SELECT DISTINCT id, user_id FROM vehicles) v ON v.id = w.vehicle_id GROUP BY ALL
)
SELECT user_id, CAST(month AS DATE) AS month, coalesce(vehicle_count, 0) AS vehicle_count,
       coalesce(vehicle_days, 0) AS vehicle_days, coalesce(telemetry_count, 0) AS telemetry_count,
       coalesce(km, 0.0) AS total_distance_km, coalesce(waypoint_count, 0) AS waypoint_count,
       CAST(coalesce(received, 0) AS DECIMAL(14,2)) AS load_received_kg,
       CAST(coalesce(delivered, 0) AS DECIMAL(14,2)) AS load_delivered_kg
FROM driven FULL JOIN visits USING (user_id, month) LEFT JOIN distance USING (user_id, month)

-- Stored pings per sensor, repeats counted; 0 when none.
SELECT s.id AS sensor_id, s.vehicle_id, s.serial_number, coalesce(c.n, 0) AS ping_count
FROM sensors s
LEFT JOIN (SELECT sensor_id, count(*) AS n FROM telemetry GROUP BY 1) c ON c.sensor_id = s.id

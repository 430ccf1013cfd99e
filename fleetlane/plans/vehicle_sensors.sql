-- Sensors numbered per vehicle by installation time, newest first.
SELECT *, CAST(row_number() OVER (PARTITION BY vehicle_id ORDER BY installed_at DESC, id DESC) AS INTEGER) AS rank
FROM sensors

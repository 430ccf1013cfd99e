-- Geofences numbered per vehicle by creation time, newest first.
SELECT *, CAST(row_number() OVER (PARTITION BY vehicle_id ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank
FROM stop_locations

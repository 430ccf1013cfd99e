-- Each vehicle's 50 most recent visits with the kind of the linked stop.
SELECT w.*, s.kind AS stop_kind, CAST(w.rn AS INTEGER) AS rank
FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY arrived_at DESC, id DESC) AS rn
    FROM waypoints
) w
LEFT JOIN stop_locations s ON s.id = w.stop_location_id
WHERE w.rn <= 50

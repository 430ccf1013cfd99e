-- Visits naming each stop, of any vehicle; 0 when none.
SELECT s.id AS stop_location_id, s.vehicle_id, coalesce(c.n, 0) AS visit_count
FROM stop_locations s
LEFT JOIN (SELECT stop_location_id, count(*) AS n FROM waypoints GROUP BY 1) c ON c.stop_location_id = s.id

-- Assignments, visits and summaries naming each driver, and their total.
WITH a AS (SELECT driver_id, count(*) AS n FROM vehicle_assignments GROUP BY 1),
     w AS (SELECT driver_id, count(*) AS n FROM waypoints GROUP BY 1),
     s AS (SELECT driver_id, count(*) AS n FROM daily_summaries GROUP BY 1)
SELECT d.id AS driver_id, d.user_id,
       coalesce(a.n, 0) AS assignment_count, coalesce(w.n, 0) AS waypoint_count,
       coalesce(s.n, 0) AS summary_count,
       coalesce(a.n, 0) + coalesce(w.n, 0) + coalesce(s.n, 0) AS total
FROM drivers d
LEFT JOIN a ON a.driver_id = d.id
LEFT JOIN w ON w.driver_id = d.id
LEFT JOIN s ON s.driver_id = d.id

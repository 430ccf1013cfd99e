-- Per vehicle, the assignment open or released on/after 2026-03-30 with the
-- latest assigned_date, ties to the larger id.
SELECT vehicle_id,
       arg_max(driver_id, (assigned_date, id)) AS driver_id,
       arg_max(id, (assigned_date, id)) AS assignment_id
FROM vehicle_assignments
WHERE released_date IS NULL OR released_date >= DATE '2026-03-30'
GROUP BY vehicle_id

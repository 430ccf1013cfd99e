-- Assignments on tenant 102's vehicles with driver name and plate, newest first.
SELECT a.*, d.full_name AS driver_name, v.plate AS vehicle_plate,
       CAST(row_number() OVER (ORDER BY a.assigned_date DESC, a.id DESC) AS INTEGER) AS rank
FROM vehicle_assignments a
JOIN vehicles v ON v.id = a.vehicle_id AND v.user_id = 102
JOIN drivers d ON d.id = a.driver_id

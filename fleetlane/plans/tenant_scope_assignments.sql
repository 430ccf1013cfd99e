-- Assignments on vehicles that user 102 owns.
SELECT * FROM vehicle_assignments
WHERE vehicle_id IN (SELECT id FROM vehicles WHERE user_id = 102)

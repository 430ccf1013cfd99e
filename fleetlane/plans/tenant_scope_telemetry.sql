-- Pings of the vehicles customer 102 owns, active or not.
SELECT * FROM telemetry
WHERE vehicle_id IN (SELECT id FROM vehicles WHERE user_id = 102)

-- Newest ping per vehicle by recorded_at, ties to the larger id.
SELECT vehicle_id, id AS telemetry_id, lat, lon, altitude_m, cog_deg, speed_kmh, speed_knots,
       load_kg, fix_valid, fix_type, satellites, recorded_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY recorded_at DESC, id DESC) AS rn
    FROM telemetry
) WHERE rn = 1

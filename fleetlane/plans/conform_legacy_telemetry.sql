-- The old-layout export in the current telemetry schema: old columns copied,
-- columns added later NULL, repeated rows kept.
SELECT id, sensor_id, vehicle_id, lat, lon,
       CAST(NULL AS DECIMAL(7,2)) AS altitude_m, cog_deg, fix_valid,
       CAST(NULL AS SMALLINT) AS fix_type, CAST(NULL AS SMALLINT) AS satellites,
       speed_kmh, speed_knots, load_kg,
       CAST(NULL AS DECIMAL(6,2)) AS temperature_c, CAST(NULL AS DECIMAL(5,2)) AS humidity_pct,
       CAST(NULL AS DECIMAL(7,2)) AS pressure_hpa, CAST(NULL AS BOOLEAN) AS motion,
       CAST(NULL AS INTEGER) AS battery_mv, recorded_at, received_at
FROM telemetry_legacy

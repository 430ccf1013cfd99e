-- Valid-fix pings recorded before the newest recorded_at among the pings of
-- the same vehicle that arrived earlier (arrival order: received_at, id).
SELECT telemetry_id, vehicle_id, recorded_at, received_at, last_processed_at FROM (
    SELECT id AS telemetry_id, vehicle_id, recorded_at, received_at,
           max(recorded_at) OVER (PARTITION BY vehicle_id ORDER BY received_at, id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_processed_at
    FROM telemetry WHERE fix_valid
) WHERE recorded_at < last_processed_at

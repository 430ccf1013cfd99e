-- Runs of weighings above the vehicle's capacity, with the weighing that ended each.
WITH w AS (
    SELECT t.vehicle_id, t.id, t.recorded_at, t.load_kg, t.load_kg > v.capacity_kg AS over
    FROM telemetry t JOIN (SELECT DISTINCT id, capacity_kg FROM vehicles) v ON v.id = t.vehicle_id
    WHERE t.load_kg IS NOT NULL AND v.capacity_kg > 0
),
n AS (
    SELECT *, lead(recorded_at) OVER o AS next_at,
           row_number() OVER o - row_number() OVER (PARTITION BY vehicle_id, over ORDER BY recorded_at, id) AS island
    FROM w WINDOW o AS (PARTITION BY vehicle_id ORDER BY recorded_at, id)
)
SELECT vehicle_id, arg_min(id, (recorded_at, id)) AS first_telemetry_id, min(recorded_at) AS started_at,
       max(recorded_at) AS last_over_at, arg_max(struct_pack(t := next_at), (recorded_at, id)).t AS ended_at,
       count(*) AS ping_count, max(load_kg) AS max_load_kg
FROM n WHERE over GROUP BY vehicle_id, island

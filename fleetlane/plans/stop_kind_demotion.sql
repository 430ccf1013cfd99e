-- Per vehicle, only the latest start and the latest end stop keep their kind.
SELECT id, vehicle_id, kind AS kind_before,
       CASE WHEN kind IN ('start', 'end')
             AND row_number() OVER (PARTITION BY vehicle_id, kind ORDER BY created_at DESC, id DESC) > 1
            THEN 'stop' ELSE kind END AS kind
FROM stop_locations

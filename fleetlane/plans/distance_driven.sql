-- Kilometres per vehicle and UTC day between consecutive valid-fix pings.
WITH p AS (
    SELECT vehicle_id, CAST(timezone('UTC', recorded_at) AS DATE) AS summary_date, recorded_at, id,
           CAST(lat AS DOUBLE) AS lat, CAST(lon AS DOUBLE) AS lon
    FROM telemetry WHERE fix_valid
),
s AS (
    SELECT *, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
    FROM p WINDOW w AS (PARTITION BY vehicle_id, summary_date ORDER BY recorded_at, id, lat, lon)
),
a AS (
    SELECT *, pow(sin(radians(lat - lat0) / 2), 2)
              + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2) AS a
    FROM s
)
SELECT vehicle_id, summary_date, count(*) AS fix_count,
       coalesce(sum(2 * 6371.0 * atan2(sqrt(a), sqrt(greatest(1 - a, 0)))), 0.0) AS total_distance_km
FROM a GROUP BY vehicle_id, summary_date

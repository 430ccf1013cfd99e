-- Per linked stop and UTC arrival day: visits, open and closed ones, and the
-- whole-second dwell of closed visits (total, mean rounded half away from
-- zero, maximum); visits departing before they arrive add no dwell.
WITH w AS (
    SELECT stop_location_id, CAST(timezone('UTC', arrived_at) AS DATE) AS visit_date, departed_at,
           CASE WHEN departed_at >= arrived_at
                THEN (epoch_us(departed_at) - epoch_us(arrived_at)) // 1000000 END AS dwell_s
    FROM waypoints WHERE stop_location_id IS NOT NULL
),
a AS (
    SELECT stop_location_id, visit_date, count(*) AS visits,
           count(*) FILTER (WHERE departed_at IS NULL) AS open_visits,
           count(departed_at) AS closed_visits,
           sum(dwell_s) AS total_dwell_s, count(dwell_s) AS n, max(dwell_s) AS max_dwell_s
    FROM w GROUP BY 1, 2
),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id) AS k FROM stop_locations) WHERE k = 1)
SELECT a.stop_location_id, s.vehicle_id, s.name AS stop_name, a.visit_date, a.visits, a.open_visits,
       a.closed_visits, CAST(a.total_dwell_s AS BIGINT) AS total_dwell_s,
       CAST(CASE WHEN n > 0 THEN sign(total_dwell_s) * ((2 * abs(total_dwell_s) + n) // (2 * n)) END AS BIGINT) AS avg_dwell_s,
       a.max_dwell_s
FROM a LEFT JOIN s ON s.id = a.stop_location_id

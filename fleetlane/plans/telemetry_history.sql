-- First page of 100 pings per vehicle, newest first, ties by id descending.
SELECT * EXCLUDE (rn), CAST(rn AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY recorded_at DESC, id DESC) AS rn
    FROM telemetry
) WHERE rn BETWEEN 1 AND 100

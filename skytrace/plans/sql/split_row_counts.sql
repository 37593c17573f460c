-- Current rows before and from the training cutoff.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY flight_id, latitude, longitude, current_flight_time, flight_level
            ORDER BY written_at DESC, ingest_seq DESC) AS rn
        FROM flight_weather_rows
        WHERE flight_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
          AND current_flight_time IS NOT NULL AND flight_level IS NOT NULL)
    WHERE rn = 1)
SELECT 'train' AS split, count(*) FILTER (WHERE current_flight_time < 1773187200) AS n_rows FROM cur
UNION ALL
SELECT 'test', count(*) FILTER (WHERE current_flight_time >= 1773187200) FROM cur

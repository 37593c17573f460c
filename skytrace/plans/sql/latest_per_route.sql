-- The newest current row of every route.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY flight_id, latitude, longitude, current_flight_time, flight_level
            ORDER BY written_at DESC, ingest_seq DESC) AS rn
        FROM flight_weather_rows
        WHERE flight_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
          AND current_flight_time IS NOT NULL AND flight_level IS NOT NULL)
    WHERE rn = 1)
SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY route ORDER BY current_flight_time DESC, ingest_seq DESC) AS rk
    FROM cur WHERE route IS NOT NULL)
WHERE rk = 1

-- The latest current row of each (flight, minute).
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY flight_id, latitude, longitude, current_flight_time, flight_level
            ORDER BY written_at DESC, ingest_seq DESC) AS rn
        FROM flight_weather_rows
        WHERE flight_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
          AND current_flight_time IS NOT NULL AND flight_level IS NOT NULL)
    WHERE rn = 1)
SELECT flight_id, minute, ingest_seq FROM (
    SELECT flight_id, make_timestamp((current_flight_time - current_flight_time % 60) * 1000000) AS minute,
           ingest_seq,
           row_number() OVER (PARTITION BY flight_id, current_flight_time - current_flight_time % 60
                              ORDER BY current_flight_time DESC, ingest_seq DESC) AS rk
    FROM cur)
WHERE rk = 1

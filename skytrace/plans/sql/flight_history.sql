-- Current rows of flight ZQ100 in the three days up to 2026-03-16 00:00 UTC, both ends included.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY flight_id, latitude, longitude, current_flight_time, flight_level
            ORDER BY written_at DESC, ingest_seq DESC) AS rn
        FROM flight_weather_rows
        WHERE flight_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
          AND current_flight_time IS NOT NULL AND flight_level IS NOT NULL)
    WHERE rn = 1)
SELECT * FROM cur
WHERE flight_id = 'ZQ100' AND current_flight_time >= 1773619200 - 3 * 86400 AND current_flight_time <= 1773619200

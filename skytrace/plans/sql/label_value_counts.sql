-- Current rows per contrail label and each label's share.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY flight_id, latitude, longitude, current_flight_time, flight_level
            ORDER BY written_at DESC, ingest_seq DESC) AS rn
        FROM flight_weather_rows
        WHERE flight_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
          AND current_flight_time IS NOT NULL AND flight_level IS NOT NULL)
    WHERE rn = 1)
SELECT label, n_rows, n_rows / sum(n_rows) OVER () AS share FROM (
    SELECT CASE WHEN prob_contrails_percent >= 50 THEN 1 ELSE 0 END AS label, count(*) AS n_rows
    FROM cur GROUP BY 1)

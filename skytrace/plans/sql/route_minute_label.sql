-- Per (route, minute) of current rows: row count and the all-rows-form-contrails label.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY flight_id, latitude, longitude, current_flight_time, flight_level
            ORDER BY written_at DESC, ingest_seq DESC) AS rn
        FROM flight_weather_rows
        WHERE flight_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
          AND current_flight_time IS NOT NULL AND flight_level IS NOT NULL)
    WHERE rn = 1)
SELECT route, make_timestamp((current_flight_time - current_flight_time % 60) * 1000000) AS minute,
       count(*) AS n_rows,
       CAST(trunc(avg(CASE WHEN prob_contrails_percent >= 50 THEN 1 ELSE 0 END)) AS INTEGER) AS label
FROM cur WHERE route IS NOT NULL GROUP BY ALL

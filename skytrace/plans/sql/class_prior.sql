-- Training rows and their share of contrail-forming rows.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY flight_id, latitude, longitude, current_flight_time, flight_level
            ORDER BY written_at DESC, ingest_seq DESC) AS rn
        FROM flight_weather_rows
        WHERE flight_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
          AND current_flight_time IS NOT NULL AND flight_level IS NOT NULL)
    WHERE rn = 1)
SELECT count(*) AS n_train, avg(CASE WHEN prob_contrails_percent >= 50 THEN 1.0 ELSE 0.0 END) AS prior
FROM cur WHERE current_flight_time < 1773187200

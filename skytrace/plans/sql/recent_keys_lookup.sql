-- Current rows, as known at now, of keys whose flight time lies in the last hour.
WITH known AS (
    SELECT * FROM flight_weather_rows WHERE written_at <= make_timestamp(CAST(1773619200 AS BIGINT) * 1000000)
), recent AS (
    SELECT * FROM known
    WHERE flight_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
      AND current_flight_time IS NOT NULL AND flight_level IS NOT NULL
      AND current_flight_time > 1773619200 - 3600 AND current_flight_time <= 1773619200
)
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY flight_id, latitude, longitude, current_flight_time, flight_level
        ORDER BY written_at DESC, ingest_seq DESC) AS rn
    FROM recent)
WHERE rn = 1

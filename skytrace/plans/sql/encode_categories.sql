-- Route and flight-phase codes learned from training rows; unseen or null values get the extra code.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY flight_id, latitude, longitude, current_flight_time, flight_level
            ORDER BY written_at DESC, ingest_seq DESC) AS rn
        FROM flight_weather_rows
        WHERE flight_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
          AND current_flight_time IS NOT NULL AND flight_level IS NOT NULL)
    WHERE rn = 1),
rows AS (
    SELECT ingest_seq, current_flight_time, route,
           CASE WHEN vertical_speed > 0 THEN 'ascend' WHEN vertical_speed < 0 THEN 'descend' ELSE 'cruise' END
               AS flight_phase
    FROM cur),
routes AS (
    SELECT route, CAST(row_number() OVER (ORDER BY route COLLATE "C") - 1 AS INTEGER) AS code
    FROM (SELECT DISTINCT route FROM rows WHERE current_flight_time < 1773187200 AND route IS NOT NULL)),
phases AS (
    SELECT flight_phase, CAST(row_number() OVER (ORDER BY flight_phase COLLATE "C") - 1 AS INTEGER) AS code
    FROM (SELECT DISTINCT flight_phase FROM rows WHERE current_flight_time < 1773187200))
SELECT ingest_seq,
       coalesce(r.code, CAST((SELECT count(*) FROM routes) AS INTEGER)) AS route_code,
       coalesce(p.code, CAST((SELECT count(*) FROM phases) AS INTEGER)) AS phase_code
FROM rows LEFT JOIN routes r USING (route) LEFT JOIN phases p USING (flight_phase)

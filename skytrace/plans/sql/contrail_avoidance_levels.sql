-- Nearest level without contrails at the place and time of every report that forms them.
WITH cur AS (
    SELECT * FROM flight_weather_rows
    WHERE flight_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
      AND current_flight_time IS NOT NULL AND flight_level IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY flight_id, latitude, longitude, current_flight_time, flight_level
        ORDER BY written_at DESC, ingest_seq DESC) = 1
), r AS (
    SELECT ingest_seq, flight_id, route,
           make_timestamp((current_flight_time - (current_flight_time % 10800 + 10800) % 10800) * 1000000) AS valid_time,
           CASE WHEN altitude IS NULL THEN NULL ELSE (SELECT v FROM unnest([1000, 925, 850, 700, 500, 250, 200, 100]) WITH ORDINALITY AS l(v, i) WHERE NOT isnan(1013.25 * pow(1 - 0.0065 * altitude / 288.15, 9.80665 * 0.0289644 / (8.31432 * 0.0065))) ORDER BY abs(1013.25 * pow(1 - 0.0065 * altitude / 288.15, 9.80665 * 0.0289644 / (8.31432 * 0.0065)) - v), i LIMIT 1) END AS level,
           round(TRY_CAST(CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN trim(latitude) END AS DOUBLE) / 0.25) * 0.25 AS lat_cell,
           round(TRY_CAST(CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN trim(longitude) END AS DOUBLE) / 0.25) * 0.25 AS lon_cell
    FROM cur WHERE prob_contrails_percent >= 50 AND isground IS NOT TRUE
), clear AS (
    SELECT valid_time, level, lat_cell, lon_cell,
           arg_min(prob_contrails_percent, priority) FILTER (WHERE prob_contrails_percent IS NOT NULL) AS percent
    FROM weather_grid GROUP BY ALL HAVING percent < 50
)
SELECT r.ingest_seq, r.flight_id, r.route, CAST(r.level AS INTEGER) AS level, c.level AS avoid_level, c.percent AS avoid_percent
FROM r LEFT JOIN clear c ON c.valid_time = r.valid_time AND c.lat_cell = r.lat_cell AND c.lon_cell = r.lon_cell AND c.level <> r.level
QUALIFY row_number() OVER (PARTITION BY r.ingest_seq ORDER BY abs(c.level - r.level), c.level DESC) = 1

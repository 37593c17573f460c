-- Grid key of every feature row (3-hour time step, nearest pressure level, 0.25 degree cell)
-- and whether the weather grid holds that key.
WITH r AS (
    SELECT ingest_seq,
           make_timestamp((current_flight_time - (current_flight_time % 10800 + 10800) % 10800) * 1000000) AS valid_time,
           CASE WHEN altitude IS NULL THEN NULL ELSE (SELECT v FROM unnest([1000, 925, 850, 700, 500, 250, 200, 100]) WITH ORDINALITY AS l(v, i) WHERE NOT isnan(1013.25 * pow(1 - 0.0065 * altitude / 288.15, 9.80665 * 0.0289644 / (8.31432 * 0.0065))) ORDER BY abs(1013.25 * pow(1 - 0.0065 * altitude / 288.15, 9.80665 * 0.0289644 / (8.31432 * 0.0065)) - v), i LIMIT 1) END AS level,
           round(TRY_CAST(CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN trim(latitude) END AS DOUBLE) / 0.25) * 0.25 AS lat_cell,
           round(TRY_CAST(CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN trim(longitude) END AS DOUBLE) / 0.25) * 0.25 AS lon_cell
    FROM flight_weather_rows),
k AS (SELECT DISTINCT valid_time, level, lat_cell, lon_cell FROM weather_grid)
SELECT ingest_seq, valid_time, CAST(level AS INTEGER) AS level, lat_cell, lon_cell,
       EXISTS (SELECT 1 FROM k WHERE k.valid_time = r.valid_time AND k.level = r.level
               AND k.lat_cell = r.lat_cell AND k.lon_cell = r.lon_cell) AS matched
FROM r

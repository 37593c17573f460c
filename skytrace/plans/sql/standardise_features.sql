-- z-scores with the training rows' mean and population deviation.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY flight_id, latitude, longitude, current_flight_time, flight_level
            ORDER BY written_at DESC, ingest_seq DESC) AS rn
        FROM flight_weather_rows
        WHERE flight_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
          AND current_flight_time IS NOT NULL AND flight_level IS NOT NULL)
    WHERE rn = 1),
m AS (
    SELECT avg(altitude) AS m1, stddev_pop(altitude) AS s1, avg(horizontal_speed) AS m2,
           stddev_pop(horizontal_speed) AS s2, avg(vertical_speed) AS m3, stddev_pop(vertical_speed) AS s3,
           avg(temperature_c) AS m4, stddev_pop(temperature_c) AS s4
    FROM cur WHERE current_flight_time < 1773187200)
SELECT ingest_seq,
       CASE WHEN s1 > 0 THEN (altitude - m1) / s1 ELSE altitude - m1 END AS altitude_z,
       CASE WHEN s2 > 0 THEN (horizontal_speed - m2) / s2 ELSE horizontal_speed - m2 END AS horizontal_speed_z,
       CASE WHEN s3 > 0 THEN (vertical_speed - m3) / s3 ELSE vertical_speed - m3 END AS vertical_speed_z,
       CASE WHEN s4 > 0 THEN (temperature_c - m4) / s4 ELSE temperature_c - m4 END AS temperature_c_z
FROM cur, m

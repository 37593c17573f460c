-- Training columns with the label in place of the probability it is made from.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY flight_id, latitude, longitude, current_flight_time, flight_level
            ORDER BY written_at DESC, ingest_seq DESC) AS rn
        FROM flight_weather_rows
        WHERE flight_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
          AND current_flight_time IS NOT NULL AND flight_level IS NOT NULL)
    WHERE rn = 1)
SELECT current_flight_time, route, flight_id, aircraft_icao_code AS aircraft_type, aircraft_mtow_kg, aircraft_malw_kg, aircraft_engine_class, aircraft_num_engines, departure_airport_lat, departure_airport_long, arrival_airport_lat, arrival_airport_long, horizontal_speed, vertical_speed, mach_number, true_airspeed_ms, altitude, flight_level, CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(latitude) AS DOUBLE) END AS latitude, CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(longitude) AS DOUBLE) END AS longitude, direction, temperature_c, pressure_hpa, wind_speed_u_ms, wind_speed_v_ms, wind_speed_ms, geopotential_height_m, relative_humidity_percent, total_cloud_cover_octas, high_cloud_cover_octas, specific_humidity_kg_kg, global_radiation_w_m2,
       CASE WHEN prob_contrails_percent >= 50 THEN 1 ELSE 0 END AS label
FROM cur

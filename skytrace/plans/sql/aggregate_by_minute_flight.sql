-- One row per (flight, minute) of current rows: first known static value, mean of the moving ones.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY flight_id, latitude, longitude, current_flight_time, flight_level
            ORDER BY written_at DESC, ingest_seq DESC) AS rn
        FROM flight_weather_rows
        WHERE flight_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
          AND current_flight_time IS NOT NULL AND flight_level IS NOT NULL)
    WHERE rn = 1),
r AS (
    SELECT *, aircraft_icao_code AS aircraft_type,
           CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(latitude) AS DOUBLE) END AS lat_d,
           CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(longitude) AS DOUBLE) END AS lon_d
    FROM cur)
SELECT flight_id, make_timestamp((current_flight_time - current_flight_time % 60) * 1000000) AS minute,
       arg_min(route, (current_flight_time, ingest_seq)) FILTER (WHERE route IS NOT NULL) AS route,
       arg_min(aircraft_type, (current_flight_time, ingest_seq)) FILTER (WHERE aircraft_type IS NOT NULL) AS aircraft_type,
       arg_min(aircraft_mtow_kg, (current_flight_time, ingest_seq)) FILTER (WHERE aircraft_mtow_kg IS NOT NULL) AS aircraft_mtow_kg,
       arg_min(aircraft_malw_kg, (current_flight_time, ingest_seq)) FILTER (WHERE aircraft_malw_kg IS NOT NULL) AS aircraft_malw_kg,
       arg_min(aircraft_engine_class, (current_flight_time, ingest_seq)) FILTER (WHERE aircraft_engine_class IS NOT NULL) AS aircraft_engine_class,
       arg_min(aircraft_num_engines, (current_flight_time, ingest_seq)) FILTER (WHERE aircraft_num_engines IS NOT NULL) AS aircraft_num_engines,
       arg_min(departure_airport_lat, (current_flight_time, ingest_seq)) FILTER (WHERE departure_airport_lat IS NOT NULL) AS departure_airport_lat,
       arg_min(departure_airport_long, (current_flight_time, ingest_seq)) FILTER (WHERE departure_airport_long IS NOT NULL) AS departure_airport_long,
       arg_min(arrival_airport_lat, (current_flight_time, ingest_seq)) FILTER (WHERE arrival_airport_lat IS NOT NULL) AS arrival_airport_lat,
       arg_min(arrival_airport_long, (current_flight_time, ingest_seq)) FILTER (WHERE arrival_airport_long IS NOT NULL) AS arrival_airport_long,
       arg_min(flight_level, (current_flight_time, ingest_seq)) FILTER (WHERE flight_level IS NOT NULL) AS flight_level,
       avg(horizontal_speed) AS horizontal_speed,
       avg(vertical_speed) AS vertical_speed,
       avg(mach_number) AS mach_number,
       avg(true_airspeed_ms) AS true_airspeed_ms,
       avg(altitude) AS altitude,
       avg(lat_d) AS latitude, avg(lon_d) AS longitude,
       avg(direction) AS direction,
       avg(temperature_c) AS temperature_c,
       avg(pressure_hpa) AS pressure_hpa,
       avg(wind_speed_u_ms) AS wind_speed_u_ms,
       avg(wind_speed_v_ms) AS wind_speed_v_ms,
       avg(wind_speed_ms) AS wind_speed_ms,
       avg(geopotential_height_m) AS geopotential_height_m,
       avg(relative_humidity_percent) AS relative_humidity_percent,
       avg(total_cloud_cover_octas) AS total_cloud_cover_octas,
       avg(high_cloud_cover_octas) AS high_cloud_cover_octas,
       avg(specific_humidity_kg_kg) AS specific_humidity_kg_kg,
       avg(prob_contrails_percent) AS prob_contrails_percent,
       avg(global_radiation_w_m2) AS global_radiation_w_m2
FROM r GROUP BY flight_id, current_flight_time - current_flight_time % 60

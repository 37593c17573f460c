-- Offline feature rows: every row with a full key, coordinates as numbers, event time and date.
SELECT ingest_seq,
       written_at,
       aircraft_iata_code,
       aircraft_icao_code,
       aircraft_engine_class,
       aircraft_mtow_kg,
       aircraft_malw_kg,
       aircraft_num_engines,
       airline_iata_code,
       airline_icao_code,
       airline_name,
       altitude,
       flight_level,
       arrival_airport_iata,
       arrival_airport_icao,
       arrival_airport_lat,
       arrival_airport_long,
       arrival_city,
       arrival_country,
       current_flight_time,
       departure_airport_iata,
       departure_airport_icao,
       departure_airport_lat,
       departure_airport_long,
       departure_city,
       departure_country,
       direction,
       flight_icao_number,
       flight_number,
       flight_id,
       flight_status,
       horizontal_speed,
       isground,
       CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(latitude) AS DOUBLE) END AS latitude,
       CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(longitude) AS DOUBLE) END AS longitude,
       route,
       true_airspeed_ms,
       vertical_speed,
       mach_number,
       temperature_c,
       pressure_hpa,
       wind_speed_u_ms,
       wind_speed_v_ms,
       wind_speed_ms,
       geopotential_height_m,
       relative_humidity_percent,
       total_cloud_cover_octas,
       high_cloud_cover_octas,
       specific_humidity_kg_kg,
       prob_contrails_percent,
       global_radiation_w_m2,
       make_timestamp(current_flight_time * 1000000) AS event_time,
       CAST(make_timestamp(current_flight_time * 1000000) AS DATE) AS event_date
FROM flight_weather_rows
WHERE flight_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND current_flight_time IS NOT NULL AND flight_level IS NOT NULL

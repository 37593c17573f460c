-- Per flight: accepted messages, those published more than two hours after their flight time, largest lateness.
WITH objects AS (
    SELECT msg_offset, published_at, value FROM flight_messages
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'),
accepted AS (
    SELECT msg_offset, published_at,
           CASE WHEN NOT json_type(value, '$.aircraft_iata_code') = 'NULL' AND json_type(value, '$.aircraft_iata_code') = 'VARCHAR' THEN json_extract_string(value, '$.aircraft_iata_code') END AS aircraft_iata_code,
           CASE WHEN NOT json_type(value, '$.aircraft_icao_code') = 'NULL' AND json_type(value, '$.aircraft_icao_code') = 'VARCHAR' THEN json_extract_string(value, '$.aircraft_icao_code') END AS aircraft_icao_code,
           CASE WHEN NOT json_type(value, '$.aircraft_engine_class') = 'NULL' AND json_type(value, '$.aircraft_engine_class') = 'VARCHAR' THEN json_extract_string(value, '$.aircraft_engine_class') END AS aircraft_engine_class,
           CASE WHEN NOT (json_type(value, '$.aircraft_mtow_kg') = 'NULL' OR (json_type(value, '$.aircraft_mtow_kg') = 'VARCHAR' AND json_extract_string(value, '$.aircraft_mtow_kg') = 'unknown')) AND json_type(value, '$.aircraft_mtow_kg') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(value, '$.aircraft_mtow_kg') AS DOUBLE) END AS aircraft_mtow_kg,
           CASE WHEN NOT (json_type(value, '$.aircraft_malw_kg') = 'NULL' OR (json_type(value, '$.aircraft_malw_kg') = 'VARCHAR' AND json_extract_string(value, '$.aircraft_malw_kg') = 'unknown')) AND json_type(value, '$.aircraft_malw_kg') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(value, '$.aircraft_malw_kg') AS DOUBLE) END AS aircraft_malw_kg,
           CASE WHEN NOT json_type(value, '$.aircraft_num_engines') = 'NULL' AND (json_type(value, '$.aircraft_num_engines') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(value, '$.aircraft_num_engines') AS DOUBLE) = floor(TRY_CAST(json_extract(value, '$.aircraft_num_engines') AS DOUBLE)) AND TRY_CAST(TRY_CAST(json_extract(value, '$.aircraft_num_engines') AS DOUBLE) AS INTEGER) IS NOT NULL) THEN TRY_CAST(TRY_CAST(json_extract(value, '$.aircraft_num_engines') AS DOUBLE) AS INTEGER) END AS aircraft_num_engines,
           CASE WHEN NOT json_type(value, '$.airline_iata_code') = 'NULL' AND json_type(value, '$.airline_iata_code') = 'VARCHAR' THEN json_extract_string(value, '$.airline_iata_code') END AS airline_iata_code,
           CASE WHEN NOT json_type(value, '$.airline_icao_code') = 'NULL' AND json_type(value, '$.airline_icao_code') = 'VARCHAR' THEN json_extract_string(value, '$.airline_icao_code') END AS airline_icao_code,
           CASE WHEN NOT json_type(value, '$.airline_name') = 'NULL' AND json_type(value, '$.airline_name') = 'VARCHAR' THEN json_extract_string(value, '$.airline_name') END AS airline_name,
           CASE WHEN NOT json_type(value, '$.altitude') = 'NULL' AND json_type(value, '$.altitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(value, '$.altitude') AS DOUBLE) END AS altitude,
           CASE WHEN NOT json_type(value, '$.flight_level') = 'NULL' AND json_type(value, '$.flight_level') = 'VARCHAR' THEN json_extract_string(value, '$.flight_level') END AS flight_level,
           CASE WHEN NOT json_type(value, '$.arrival_airport_iata') = 'NULL' AND json_type(value, '$.arrival_airport_iata') = 'VARCHAR' THEN json_extract_string(value, '$.arrival_airport_iata') END AS arrival_airport_iata,
           CASE WHEN NOT json_type(value, '$.arrival_airport_icao') = 'NULL' AND json_type(value, '$.arrival_airport_icao') = 'VARCHAR' THEN json_extract_string(value, '$.arrival_airport_icao') END AS arrival_airport_icao,
           CASE WHEN NOT json_type(value, '$.arrival_airport_lat') = 'NULL' AND json_type(value, '$.arrival_airport_lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(value, '$.arrival_airport_lat') AS DOUBLE) END AS arrival_airport_lat,
           CASE WHEN NOT json_type(value, '$.arrival_airport_long') = 'NULL' AND json_type(value, '$.arrival_airport_long') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(value, '$.arrival_airport_long') AS DOUBLE) END AS arrival_airport_long,
           CASE WHEN NOT json_type(value, '$.arrival_city') = 'NULL' AND json_type(value, '$.arrival_city') = 'VARCHAR' THEN json_extract_string(value, '$.arrival_city') END AS arrival_city,
           CASE WHEN NOT json_type(value, '$.arrival_country') = 'NULL' AND json_type(value, '$.arrival_country') = 'VARCHAR' THEN json_extract_string(value, '$.arrival_country') END AS arrival_country,
           CASE WHEN NOT json_type(value, '$.current_flight_time') = 'NULL' AND (json_type(value, '$.current_flight_time') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(value, '$.current_flight_time') AS DOUBLE) = floor(TRY_CAST(json_extract(value, '$.current_flight_time') AS DOUBLE)) AND TRY_CAST(TRY_CAST(json_extract(value, '$.current_flight_time') AS DOUBLE) AS BIGINT) IS NOT NULL) THEN TRY_CAST(TRY_CAST(json_extract(value, '$.current_flight_time') AS DOUBLE) AS BIGINT) END AS current_flight_time,
           CASE WHEN NOT json_type(value, '$.departure_airport_iata') = 'NULL' AND json_type(value, '$.departure_airport_iata') = 'VARCHAR' THEN json_extract_string(value, '$.departure_airport_iata') END AS departure_airport_iata,
           CASE WHEN NOT json_type(value, '$.departure_airport_icao') = 'NULL' AND json_type(value, '$.departure_airport_icao') = 'VARCHAR' THEN json_extract_string(value, '$.departure_airport_icao') END AS departure_airport_icao,
           CASE WHEN NOT json_type(value, '$.departure_airport_lat') = 'NULL' AND json_type(value, '$.departure_airport_lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(value, '$.departure_airport_lat') AS DOUBLE) END AS departure_airport_lat,
           CASE WHEN NOT json_type(value, '$.departure_airport_long') = 'NULL' AND json_type(value, '$.departure_airport_long') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(value, '$.departure_airport_long') AS DOUBLE) END AS departure_airport_long,
           CASE WHEN NOT json_type(value, '$.departure_city') = 'NULL' AND json_type(value, '$.departure_city') = 'VARCHAR' THEN json_extract_string(value, '$.departure_city') END AS departure_city,
           CASE WHEN NOT json_type(value, '$.departure_country') = 'NULL' AND json_type(value, '$.departure_country') = 'VARCHAR' THEN json_extract_string(value, '$.departure_country') END AS departure_country,
           CASE WHEN NOT json_type(value, '$.direction') = 'NULL' AND json_type(value, '$.direction') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(value, '$.direction') AS DOUBLE) END AS direction,
           CASE WHEN NOT json_type(value, '$.flight_icao_number') = 'NULL' AND json_type(value, '$.flight_icao_number') = 'VARCHAR' THEN json_extract_string(value, '$.flight_icao_number') END AS flight_icao_number,
           CASE WHEN NOT json_type(value, '$.flight_number') = 'NULL' AND json_type(value, '$.flight_number') = 'VARCHAR' THEN json_extract_string(value, '$.flight_number') END AS flight_number,
           CASE WHEN NOT json_type(value, '$.flight_id') = 'NULL' AND json_type(value, '$.flight_id') = 'VARCHAR' THEN json_extract_string(value, '$.flight_id') END AS flight_id,
           CASE WHEN NOT json_type(value, '$.flight_status') = 'NULL' AND json_type(value, '$.flight_status') = 'VARCHAR' THEN json_extract_string(value, '$.flight_status') END AS flight_status,
           CASE WHEN NOT json_type(value, '$.horizontal_speed') = 'NULL' AND json_type(value, '$.horizontal_speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(value, '$.horizontal_speed') AS DOUBLE) END AS horizontal_speed,
           CASE WHEN NOT json_type(value, '$.isGround') = 'NULL' AND json_type(value, '$.isGround') = 'BOOLEAN' THEN CAST(json_extract(value, '$.isGround') AS BOOLEAN) END AS isGround,
           CASE WHEN NOT json_type(value, '$.latitude') = 'NULL' AND json_type(value, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(value, '$.latitude') AS DOUBLE) END AS latitude,
           CASE WHEN NOT json_type(value, '$.longitude') = 'NULL' AND json_type(value, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(value, '$.longitude') AS DOUBLE) END AS longitude,
           CASE WHEN NOT json_type(value, '$.route') = 'NULL' AND json_type(value, '$.route') = 'VARCHAR' THEN json_extract_string(value, '$.route') END AS route,
           CASE WHEN NOT json_type(value, '$.true_airspeed_ms') = 'NULL' AND json_type(value, '$.true_airspeed_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(value, '$.true_airspeed_ms') AS DOUBLE) END AS true_airspeed_ms,
           CASE WHEN NOT json_type(value, '$.vertical_speed') = 'NULL' AND json_type(value, '$.vertical_speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(value, '$.vertical_speed') AS DOUBLE) END AS vertical_speed
    FROM objects
    WHERE (json_type(value, '$.aircraft_iata_code') IS NOT NULL AND NOT json_type(value, '$.aircraft_iata_code') = 'NULL' AND json_type(value, '$.aircraft_iata_code') = 'VARCHAR')
      AND (json_type(value, '$.aircraft_icao_code') IS NOT NULL AND NOT json_type(value, '$.aircraft_icao_code') = 'NULL' AND json_type(value, '$.aircraft_icao_code') = 'VARCHAR')
      AND (json_type(value, '$.aircraft_engine_class') IS NOT NULL AND (json_type(value, '$.aircraft_engine_class') = 'NULL' OR json_type(value, '$.aircraft_engine_class') = 'VARCHAR'))
      AND (json_type(value, '$.aircraft_mtow_kg') IS NOT NULL AND ((json_type(value, '$.aircraft_mtow_kg') = 'NULL' OR (json_type(value, '$.aircraft_mtow_kg') = 'VARCHAR' AND json_extract_string(value, '$.aircraft_mtow_kg') = 'unknown')) OR json_type(value, '$.aircraft_mtow_kg') IN ('BIGINT', 'UBIGINT', 'DOUBLE')))
      AND (json_type(value, '$.aircraft_malw_kg') IS NOT NULL AND ((json_type(value, '$.aircraft_malw_kg') = 'NULL' OR (json_type(value, '$.aircraft_malw_kg') = 'VARCHAR' AND json_extract_string(value, '$.aircraft_malw_kg') = 'unknown')) OR json_type(value, '$.aircraft_malw_kg') IN ('BIGINT', 'UBIGINT', 'DOUBLE')))
      AND (json_type(value, '$.aircraft_num_engines') IS NOT NULL AND (json_type(value, '$.aircraft_num_engines') = 'NULL' OR (json_type(value, '$.aircraft_num_engines') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(value, '$.aircraft_num_engines') AS DOUBLE) = floor(TRY_CAST(json_extract(value, '$.aircraft_num_engines') AS DOUBLE)) AND TRY_CAST(TRY_CAST(json_extract(value, '$.aircraft_num_engines') AS DOUBLE) AS INTEGER) IS NOT NULL)))
      AND (json_type(value, '$.airline_iata_code') IS NOT NULL AND NOT json_type(value, '$.airline_iata_code') = 'NULL' AND json_type(value, '$.airline_iata_code') = 'VARCHAR')
      AND (json_type(value, '$.airline_icao_code') IS NOT NULL AND NOT json_type(value, '$.airline_icao_code') = 'NULL' AND json_type(value, '$.airline_icao_code') = 'VARCHAR')
      AND (json_type(value, '$.airline_name') IS NOT NULL AND NOT json_type(value, '$.airline_name') = 'NULL' AND json_type(value, '$.airline_name') = 'VARCHAR')
      AND (json_type(value, '$.altitude') IS NOT NULL AND NOT json_type(value, '$.altitude') = 'NULL' AND json_type(value, '$.altitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
      AND (json_type(value, '$.flight_level') IS NOT NULL AND NOT json_type(value, '$.flight_level') = 'NULL' AND json_type(value, '$.flight_level') = 'VARCHAR')
      AND (json_type(value, '$.arrival_airport_iata') IS NOT NULL AND NOT json_type(value, '$.arrival_airport_iata') = 'NULL' AND json_type(value, '$.arrival_airport_iata') = 'VARCHAR')
      AND (json_type(value, '$.arrival_airport_icao') IS NOT NULL AND NOT json_type(value, '$.arrival_airport_icao') = 'NULL' AND json_type(value, '$.arrival_airport_icao') = 'VARCHAR')
      AND (json_type(value, '$.arrival_airport_lat') IS NOT NULL AND (json_type(value, '$.arrival_airport_lat') = 'NULL' OR json_type(value, '$.arrival_airport_lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')))
      AND (json_type(value, '$.arrival_airport_long') IS NOT NULL AND (json_type(value, '$.arrival_airport_long') = 'NULL' OR json_type(value, '$.arrival_airport_long') IN ('BIGINT', 'UBIGINT', 'DOUBLE')))
      AND (json_type(value, '$.arrival_city') IS NOT NULL AND NOT json_type(value, '$.arrival_city') = 'NULL' AND json_type(value, '$.arrival_city') = 'VARCHAR')
      AND (json_type(value, '$.arrival_country') IS NOT NULL AND NOT json_type(value, '$.arrival_country') = 'NULL' AND json_type(value, '$.arrival_country') = 'VARCHAR')
      AND (json_type(value, '$.current_flight_time') IS NOT NULL AND NOT json_type(value, '$.current_flight_time') = 'NULL' AND (json_type(value, '$.current_flight_time') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(value, '$.current_flight_time') AS DOUBLE) = floor(TRY_CAST(json_extract(value, '$.current_flight_time') AS DOUBLE)) AND TRY_CAST(TRY_CAST(json_extract(value, '$.current_flight_time') AS DOUBLE) AS BIGINT) IS NOT NULL))
      AND (json_type(value, '$.departure_airport_iata') IS NOT NULL AND NOT json_type(value, '$.departure_airport_iata') = 'NULL' AND json_type(value, '$.departure_airport_iata') = 'VARCHAR')
      AND (json_type(value, '$.departure_airport_icao') IS NOT NULL AND NOT json_type(value, '$.departure_airport_icao') = 'NULL' AND json_type(value, '$.departure_airport_icao') = 'VARCHAR')
      AND (json_type(value, '$.departure_airport_lat') IS NOT NULL AND (json_type(value, '$.departure_airport_lat') = 'NULL' OR json_type(value, '$.departure_airport_lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')))
      AND (json_type(value, '$.departure_airport_long') IS NOT NULL AND (json_type(value, '$.departure_airport_long') = 'NULL' OR json_type(value, '$.departure_airport_long') IN ('BIGINT', 'UBIGINT', 'DOUBLE')))
      AND (json_type(value, '$.departure_city') IS NOT NULL AND NOT json_type(value, '$.departure_city') = 'NULL' AND json_type(value, '$.departure_city') = 'VARCHAR')
      AND (json_type(value, '$.departure_country') IS NOT NULL AND NOT json_type(value, '$.departure_country') = 'NULL' AND json_type(value, '$.departure_country') = 'VARCHAR')
      AND (json_type(value, '$.direction') IS NOT NULL AND NOT json_type(value, '$.direction') = 'NULL' AND json_type(value, '$.direction') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
      AND (json_type(value, '$.flight_icao_number') IS NOT NULL AND NOT json_type(value, '$.flight_icao_number') = 'NULL' AND json_type(value, '$.flight_icao_number') = 'VARCHAR')
      AND (json_type(value, '$.flight_number') IS NOT NULL AND NOT json_type(value, '$.flight_number') = 'NULL' AND json_type(value, '$.flight_number') = 'VARCHAR')
      AND (json_type(value, '$.flight_id') IS NOT NULL AND NOT json_type(value, '$.flight_id') = 'NULL' AND json_type(value, '$.flight_id') = 'VARCHAR')
      AND (json_type(value, '$.flight_status') IS NOT NULL AND NOT json_type(value, '$.flight_status') = 'NULL' AND json_type(value, '$.flight_status') = 'VARCHAR')
      AND (json_type(value, '$.horizontal_speed') IS NOT NULL AND NOT json_type(value, '$.horizontal_speed') = 'NULL' AND json_type(value, '$.horizontal_speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
      AND (json_type(value, '$.isGround') IS NOT NULL AND NOT json_type(value, '$.isGround') = 'NULL' AND json_type(value, '$.isGround') = 'BOOLEAN')
      AND (json_type(value, '$.latitude') IS NOT NULL AND NOT json_type(value, '$.latitude') = 'NULL' AND json_type(value, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
      AND (json_type(value, '$.longitude') IS NOT NULL AND NOT json_type(value, '$.longitude') = 'NULL' AND json_type(value, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
      AND (json_type(value, '$.route') IS NOT NULL AND NOT json_type(value, '$.route') = 'NULL' AND json_type(value, '$.route') = 'VARCHAR')
      AND (json_type(value, '$.true_airspeed_ms') IS NOT NULL AND NOT json_type(value, '$.true_airspeed_ms') = 'NULL' AND json_type(value, '$.true_airspeed_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
      AND (json_type(value, '$.vertical_speed') IS NOT NULL AND NOT json_type(value, '$.vertical_speed') = 'NULL' AND json_type(value, '$.vertical_speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')))
SELECT flight_id, count(*) AS n_messages,
       count(*) FILTER (WHERE epoch_us(published_at) // 1000000 - current_flight_time > 7200) AS n_late,
       max(epoch_us(published_at) // 1000000 - current_flight_time) AS max_lateness_s
FROM accepted GROUP BY flight_id

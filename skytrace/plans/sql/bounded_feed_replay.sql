-- The enriched flight rows of the feed records reported in the two days from the replay start.
WITH good AS (
    SELECT * FROM feed_records
    WHERE geography IS NOT NULL AND flight.iataNumber IS NOT NULL AND system.updated IS NOT NULL
      AND system.updated >= 1772409600 AND system.updated < 1772409600 + 2 * 86400),
flat AS (
SELECT polled_at, CAST(system.updated AS BIGINT) AS current_flight_time,
       departure.icaoCode AS departure_icao, departure.iataCode AS departure_iata,
       arrival.icaoCode AS arrival_icao, arrival.iataCode AS arrival_iata,
       airline.icaoCode AS airline_icao, airline.iataCode AS airline_iata,
       aircraft.icaoCode AS aircraft_icao, aircraft.iataCode AS aircraft_iata,
       flight.number AS flight_number, flight.iataNumber AS flight_id, flight.icaoNumber AS flight_icao_number,
       CASE WHEN isnan(geography.altitude) THEN NULL ELSE geography.altitude END AS altitude,
       CASE WHEN isnan(geography.latitude) THEN NULL ELSE geography.latitude END AS latitude,
       CASE WHEN isnan(geography.longitude) THEN NULL ELSE geography.longitude END AS longitude,
       CASE WHEN isnan(geography.direction) THEN NULL ELSE geography.direction END AS direction,
       CASE WHEN isnan(speed.horizontal) THEN NULL ELSE speed.horizontal END AS horizontal_speed,
       CASE WHEN isnan(speed.vspeed) THEN NULL ELSE speed.vspeed END AS vertical_speed,
       CAST(speed.isGround AS INTEGER) AS is_ground, status AS flight_status
FROM good),
air AS (
    SELECT * FROM flat
    WHERE NOT (coalesce(flight_number = 'XXF', false) OR coalesce(is_ground = 1, false)
               OR coalesce(altitude <= 0, false) OR coalesce(flight_status = 'landed', false))),
by_icao AS (SELECT ICAO AS code, arg_min(struct_pack(City, Country, Latitude, Longitude), row_no) AS a
            FROM airports WHERE ICAO IS NOT NULL GROUP BY ICAO),
by_iata AS (SELECT IATA AS code, arg_min(struct_pack(City, Country, Latitude, Longitude), row_no) AS a
            FROM airports WHERE IATA IS NOT NULL GROUP BY IATA),
al_iata AS (SELECT IATA AS code, arg_min(Name, row_no) AS name FROM airlines WHERE IATA IS NOT NULL GROUP BY IATA),
al_icao AS (SELECT ICAO AS code, arg_min(Name, row_no) AS name FROM airlines WHERE ICAO IS NOT NULL GROUP BY ICAO),
ac AS (SELECT ICAO_Code AS code, arg_min(struct_pack(MTOW_lb, MALW_lb, Physical_Class_Engine, Num_Engines), row_no) AS a
       FROM aircraft_types GROUP BY ICAO_Code),
e AS (
    SELECT air.*,
           CASE WHEN departure_icao IS NOT NULL AND length(departure_icao) > 0 THEN di.a ELSE dt.a END AS dep,
           CASE WHEN arrival_icao IS NOT NULL AND length(arrival_icao) > 0 THEN ai.a ELSE aa.a END AS arr,
           CASE WHEN airline_iata IS NOT NULL AND length(airline_iata) > 0 THEN li.name
                WHEN airline_icao IS NOT NULL AND length(airline_icao) > 0 THEN lc.name END AS al_name,
           ac.a AS acr
    FROM air
    LEFT JOIN by_icao di ON air.departure_icao = di.code LEFT JOIN by_iata dt ON air.departure_iata = dt.code
    LEFT JOIN by_icao ai ON air.arrival_icao = ai.code LEFT JOIN by_iata aa ON air.arrival_iata = aa.code
    LEFT JOIN al_iata li ON air.airline_iata = li.code LEFT JOIN al_icao lc ON air.airline_icao = lc.code
    LEFT JOIN ac ON air.aircraft_icao = ac.code),
rows AS (
    SELECT aircraft_iata AS aircraft_iata_code, aircraft_icao AS aircraft_icao_code,
           CASE WHEN acr IS NULL THEN 'unknown' ELSE acr.Physical_Class_Engine END AS aircraft_engine_class,
           acr.MTOW_lb * 0.453592 AS aircraft_mtow_kg, acr.MALW_lb * 0.453592 AS aircraft_malw_kg,
           CAST(acr.Num_Engines AS INTEGER) AS aircraft_num_engines,
           airline_iata AS airline_iata_code, airline_icao AS airline_icao_code,
           coalesce(trim(al_name), 'Unknown') AS airline_name, altitude,
           'FL' || CAST(CAST(round_even(altitude / 0.3048 / 100, 0) AS BIGINT) AS VARCHAR) AS flight_level,
           arrival_iata AS arrival_airport_iata, arrival_icao AS arrival_airport_icao,
           round(arr.Latitude, 7) AS arrival_airport_lat, round(arr.Longitude, 7) AS arrival_airport_long,
           coalesce(trim(arr.City), 'Unknown') AS arrival_city, coalesce(trim(arr.Country), 'Unknown') AS arrival_country,
           current_flight_time,
           departure_iata AS departure_airport_iata, departure_icao AS departure_airport_icao,
           round(dep.Latitude, 7) AS departure_airport_lat, round(dep.Longitude, 7) AS departure_airport_long,
           coalesce(trim(dep.City), 'Unknown') AS departure_city, coalesce(trim(dep.Country), 'Unknown') AS departure_country,
           direction, flight_icao_number, flight_number, flight_id, flight_status, horizontal_speed,
           is_ground = 1 AS isGround, latitude, longitude,
           coalesce(trim(dep.City), 'Unknown') || ' - ' || coalesce(trim(arr.City), 'Unknown') AS route,
           sqrt(horizontal_speed * horizontal_speed + vertical_speed * vertical_speed) AS true_airspeed_ms,
           vertical_speed
    FROM e)
SELECT aircraft_iata_code, aircraft_icao_code, aircraft_engine_class, aircraft_mtow_kg, aircraft_malw_kg, aircraft_num_engines, airline_iata_code, airline_icao_code, airline_name, altitude, flight_level, arrival_airport_iata, arrival_airport_icao, arrival_airport_lat, arrival_airport_long, arrival_city, arrival_country, current_flight_time, departure_airport_iata, departure_airport_icao, departure_airport_lat, departure_airport_long, departure_city, departure_country, direction, flight_icao_number, flight_number, flight_id, flight_status, horizontal_speed, isGround, latitude, longitude, route, true_airspeed_ms, vertical_speed FROM rows WHERE route IN (SELECT route FROM route_allowlist)

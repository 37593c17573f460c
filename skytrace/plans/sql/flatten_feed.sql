-- One flat row per raw feed record; NaN readings become NULL.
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
FROM feed_records

-- Distinct non-null flights, routes and aircraft types over all rows.
SELECT count(DISTINCT flight_id) AS n_flights, count(DISTINCT route) AS n_routes,
       count(DISTINCT aircraft_icao_code) AS n_aircraft_types
FROM flight_weather_rows

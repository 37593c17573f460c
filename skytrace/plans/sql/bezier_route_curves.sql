-- 100 points of the quadratic Bezier display curve of every flown airport pair.
WITH pairs AS (
    SELECT DISTINCT route, departure_airport_lat, departure_airport_long, arrival_airport_lat, arrival_airport_long
    FROM flight_weather_rows
    WHERE departure_airport_lat IS NOT NULL AND departure_airport_long IS NOT NULL
      AND arrival_airport_lat IS NOT NULL AND arrival_airport_long IS NOT NULL),
pts AS (
    SELECT p.*, CAST(i AS INTEGER) AS point_index, i / 99.0 AS t
    FROM pairs p, range(0, 100) r(i))
SELECT route, departure_airport_lat, departure_airport_long, arrival_airport_lat, arrival_airport_long, point_index,
       (1 - t) * (1 - t) * departure_airport_lat + 2 * (1 - t) * t * ((departure_airport_lat + arrival_airport_lat) / 2)
           + t * t * arrival_airport_lat AS curve_lat,
       (1 - t) * (1 - t) * departure_airport_long
           + 2 * (1 - t) * t * ((departure_airport_long + arrival_airport_long) / 2 + 2.0)
           + t * t * arrival_airport_long AS curve_lon
FROM pts

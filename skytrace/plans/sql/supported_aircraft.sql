-- Rows per aircraft type (case and outer spaces ignored) and whether engine data exist for it.
WITH known AS (SELECT DISTINCT lower(trim(aircraft_type)) AS tk FROM aircraft_engines)
SELECT lower(trim(aircraft_icao_code)) AS aircraft_type,
       coalesce(bool_or(k.tk IS NOT NULL), false) AS supported, count(*) AS n_rows
FROM flight_weather_rows LEFT JOIN known k ON lower(trim(aircraft_icao_code)) = k.tk
GROUP BY 1

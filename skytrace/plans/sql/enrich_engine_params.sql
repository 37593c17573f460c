-- Default engine of every aircraft type in the feature rows and that engine's parameters.
WITH types AS (SELECT DISTINCT aircraft_icao_code AS aircraft_type FROM flight_weather_rows
               WHERE aircraft_icao_code IS NOT NULL),
eng AS (SELECT lower(trim(aircraft_type)) AS tk, min(engine_type COLLATE "C") AS engine_type
        FROM aircraft_engines GROUP BY 1)
SELECT t.aircraft_type, e.engine_type, p.bypass_ratio, p.cruise_thrust, p.cruise_sfc, p.ei_nox_to, p.ei_nox_co,
       p.ei_nox_app, p.ei_nox_idl, p.ei_co_to, p.ei_co_co, p.ei_co_app, p.ei_co_idl
FROM types t LEFT JOIN eng e ON lower(trim(t.aircraft_type)) = e.tk
LEFT JOIN engine_params p ON p.engine_type = e.engine_type

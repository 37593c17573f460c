-- Relative humidity over ice from specific humidity, pressure and temperature.
SELECT ingest_seq,
       100 * (specific_humidity_kg_kg * pressure_hpa / (0.622 + 0.378 * specific_humidity_kg_kg))
           / (6.112 * exp(22.46 * temperature_c / (272.62 + temperature_c))) AS rh_ice_percent
FROM flight_weather_rows

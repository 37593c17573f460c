-- One row per grid point: each weather variable from the best-priority source that has it.
SELECT valid_time, level, lat_cell, lon_cell,
       arg_min(temperature_C, priority) FILTER (WHERE temperature_C IS NOT NULL) AS temperature_C,
       arg_min(pressure_hPa, priority) FILTER (WHERE pressure_hPa IS NOT NULL) AS pressure_hPa,
       arg_min(wind_speed_u_ms, priority) FILTER (WHERE wind_speed_u_ms IS NOT NULL) AS wind_speed_u_ms,
       arg_min(wind_speed_v_ms, priority) FILTER (WHERE wind_speed_v_ms IS NOT NULL) AS wind_speed_v_ms,
       arg_min(wind_speed_ms, priority) FILTER (WHERE wind_speed_ms IS NOT NULL) AS wind_speed_ms,
       arg_min(geopotential_height_m, priority) FILTER (WHERE geopotential_height_m IS NOT NULL) AS geopotential_height_m,
       arg_min(relative_humidity_percent, priority) FILTER (WHERE relative_humidity_percent IS NOT NULL) AS relative_humidity_percent,
       arg_min(total_cloud_cover_octas, priority) FILTER (WHERE total_cloud_cover_octas IS NOT NULL) AS total_cloud_cover_octas,
       arg_min(high_cloud_cover_octas, priority) FILTER (WHERE high_cloud_cover_octas IS NOT NULL) AS high_cloud_cover_octas,
       arg_min(specific_humidity_kg_kg, priority) FILTER (WHERE specific_humidity_kg_kg IS NOT NULL) AS specific_humidity_kg_kg,
       arg_min(prob_contrails_percent, priority) FILTER (WHERE prob_contrails_percent IS NOT NULL) AS prob_contrails_percent,
       arg_min(global_radiation_W_m2, priority) FILTER (WHERE global_radiation_W_m2 IS NOT NULL) AS global_radiation_W_m2,
       CAST(count(*) AS INTEGER) AS n_sources
FROM weather_grid GROUP BY valid_time, level, lat_cell, lon_cell

-- Missing vertical speed carried forward, zero before the first known value.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY flight_id, latitude, longitude, current_flight_time, flight_level
            ORDER BY written_at DESC, ingest_seq DESC) AS rn
        FROM flight_weather_rows
        WHERE flight_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
          AND current_flight_time IS NOT NULL AND flight_level IS NOT NULL)
    WHERE rn = 1),
r AS (
    SELECT *, aircraft_icao_code AS aircraft_type,
           CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(latitude) AS DOUBLE) END AS lat_d,
           CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(longitude) AS DOUBLE) END AS lon_d
    FROM cur),
agg AS (
SELECT flight_id, make_timestamp((current_flight_time - current_flight_time % 60) * 1000000) AS minute,
       arg_min(route, (current_flight_time, ingest_seq)) FILTER (WHERE route IS NOT NULL) AS route,
       arg_min(aircraft_type, (current_flight_time, ingest_seq)) FILTER (WHERE aircraft_type IS NOT NULL) AS aircraft_type,
       arg_min(aircraft_mtow_kg, (current_flight_time, ingest_seq)) FILTER (WHERE aircraft_mtow_kg IS NOT NULL) AS aircraft_mtow_kg,
       arg_min(aircraft_malw_kg, (current_flight_time, ingest_seq)) FILTER (WHERE aircraft_malw_kg IS NOT NULL) AS aircraft_malw_kg,
       arg_min(aircraft_engine_class, (current_flight_time, ingest_seq)) FILTER (WHERE aircraft_engine_class IS NOT NULL) AS aircraft_engine_class,
       arg_min(aircraft_num_engines, (current_flight_time, ingest_seq)) FILTER (WHERE aircraft_num_engines IS NOT NULL) AS aircraft_num_engines,
       arg_min(departure_airport_lat, (current_flight_time, ingest_seq)) FILTER (WHERE departure_airport_lat IS NOT NULL) AS departure_airport_lat,
       arg_min(departure_airport_long, (current_flight_time, ingest_seq)) FILTER (WHERE departure_airport_long IS NOT NULL) AS departure_airport_long,
       arg_min(arrival_airport_lat, (current_flight_time, ingest_seq)) FILTER (WHERE arrival_airport_lat IS NOT NULL) AS arrival_airport_lat,
       arg_min(arrival_airport_long, (current_flight_time, ingest_seq)) FILTER (WHERE arrival_airport_long IS NOT NULL) AS arrival_airport_long,
       arg_min(flight_level, (current_flight_time, ingest_seq)) FILTER (WHERE flight_level IS NOT NULL) AS flight_level,
       avg(horizontal_speed) AS horizontal_speed,
       avg(vertical_speed) AS vertical_speed,
       avg(mach_number) AS mach_number,
       avg(true_airspeed_ms) AS true_airspeed_ms,
       avg(altitude) AS altitude,
       avg(lat_d) AS latitude, avg(lon_d) AS longitude,
       avg(direction) AS direction,
       avg(temperature_c) AS temperature_c,
       avg(pressure_hpa) AS pressure_hpa,
       avg(wind_speed_u_ms) AS wind_speed_u_ms,
       avg(wind_speed_v_ms) AS wind_speed_v_ms,
       avg(wind_speed_ms) AS wind_speed_ms,
       avg(geopotential_height_m) AS geopotential_height_m,
       avg(relative_humidity_percent) AS relative_humidity_percent,
       avg(total_cloud_cover_octas) AS total_cloud_cover_octas,
       avg(high_cloud_cover_octas) AS high_cloud_cover_octas,
       avg(specific_humidity_kg_kg) AS specific_humidity_kg_kg,
       avg(prob_contrails_percent) AS prob_contrails_percent,
       avg(global_radiation_w_m2) AS global_radiation_w_m2
FROM r GROUP BY flight_id, current_flight_time - current_flight_time % 60),
bounds AS (SELECT flight_id, min(epoch_us(minute) // 1000000) AS lo, max(epoch_us(minute) // 1000000) AS hi
           FROM agg GROUP BY flight_id),
slots AS (SELECT flight_id, make_timestamp(s * 1000000) AS minute
          FROM bounds, generate_series(lo, hi, 60) AS g(s)),
grid AS (SELECT slots.flight_id, slots.minute, agg.route, agg.aircraft_type, agg.aircraft_mtow_kg, agg.aircraft_malw_kg, agg.aircraft_engine_class, agg.aircraft_num_engines, agg.departure_airport_lat, agg.departure_airport_long, agg.arrival_airport_lat, agg.arrival_airport_long, agg.flight_level, agg.horizontal_speed, agg.vertical_speed, agg.mach_number, agg.true_airspeed_ms, agg.altitude, agg.latitude, agg.longitude, agg.direction, agg.temperature_c, agg.pressure_hpa, agg.wind_speed_u_ms, agg.wind_speed_v_ms, agg.wind_speed_ms, agg.geopotential_height_m, agg.relative_humidity_percent, agg.total_cloud_cover_octas, agg.high_cloud_cover_octas, agg.specific_humidity_kg_kg, agg.prob_contrails_percent, agg.global_radiation_w_m2
         FROM slots LEFT JOIN agg ON agg.flight_id = slots.flight_id AND agg.minute = slots.minute),
ffill AS (SELECT flight_id, minute, coalesce(route, last_value(route IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS route, coalesce(aircraft_type, last_value(aircraft_type IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS aircraft_type, coalesce(aircraft_mtow_kg, last_value(aircraft_mtow_kg IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS aircraft_mtow_kg, coalesce(aircraft_malw_kg, last_value(aircraft_malw_kg IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS aircraft_malw_kg, coalesce(aircraft_engine_class, last_value(aircraft_engine_class IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS aircraft_engine_class, coalesce(aircraft_num_engines, last_value(aircraft_num_engines IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS aircraft_num_engines, coalesce(departure_airport_lat, last_value(departure_airport_lat IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS departure_airport_lat, coalesce(departure_airport_long, last_value(departure_airport_long IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS departure_airport_long, coalesce(arrival_airport_lat, last_value(arrival_airport_lat IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS arrival_airport_lat, coalesce(arrival_airport_long, last_value(arrival_airport_long IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS arrival_airport_long, flight_level, horizontal_speed, vertical_speed, mach_number, true_airspeed_ms, altitude, latitude, longitude, direction, temperature_c, pressure_hpa, wind_speed_u_ms, wind_speed_v_ms, wind_speed_ms, geopotential_height_m, relative_humidity_percent, total_cloud_cover_octas, high_cloud_cover_octas, specific_humidity_kg_kg, prob_contrails_percent, global_radiation_w_m2 FROM grid),
interp_pre AS (SELECT *, last_value(CASE WHEN mach_number IS NOT NULL THEN struct_pack(t := (epoch_us(minute) // 1000000), v := mach_number) END IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a_mach_number, first_value(CASE WHEN mach_number IS NOT NULL THEN struct_pack(t := (epoch_us(minute) // 1000000), v := mach_number) END IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b_mach_number, last_value(CASE WHEN true_airspeed_ms IS NOT NULL THEN struct_pack(t := (epoch_us(minute) // 1000000), v := true_airspeed_ms) END IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a_true_airspeed_ms, first_value(CASE WHEN true_airspeed_ms IS NOT NULL THEN struct_pack(t := (epoch_us(minute) // 1000000), v := true_airspeed_ms) END IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b_true_airspeed_ms, last_value(CASE WHEN horizontal_speed IS NOT NULL THEN struct_pack(t := (epoch_us(minute) // 1000000), v := horizontal_speed) END IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a_horizontal_speed, first_value(CASE WHEN horizontal_speed IS NOT NULL THEN struct_pack(t := (epoch_us(minute) // 1000000), v := horizontal_speed) END IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b_horizontal_speed, last_value(CASE WHEN latitude IS NOT NULL THEN struct_pack(t := (epoch_us(minute) // 1000000), v := latitude) END IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a_latitude, first_value(CASE WHEN latitude IS NOT NULL THEN struct_pack(t := (epoch_us(minute) // 1000000), v := latitude) END IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b_latitude, last_value(CASE WHEN longitude IS NOT NULL THEN struct_pack(t := (epoch_us(minute) // 1000000), v := longitude) END IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a_longitude, first_value(CASE WHEN longitude IS NOT NULL THEN struct_pack(t := (epoch_us(minute) // 1000000), v := longitude) END IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b_longitude, last_value(CASE WHEN direction IS NOT NULL THEN struct_pack(t := (epoch_us(minute) // 1000000), v := direction) END IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a_direction, first_value(CASE WHEN direction IS NOT NULL THEN struct_pack(t := (epoch_us(minute) // 1000000), v := direction) END IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b_direction, last_value(CASE WHEN departure_airport_lat IS NOT NULL THEN struct_pack(t := (epoch_us(minute) // 1000000), v := departure_airport_lat) END IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a_departure_airport_lat, first_value(CASE WHEN departure_airport_lat IS NOT NULL THEN struct_pack(t := (epoch_us(minute) // 1000000), v := departure_airport_lat) END IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b_departure_airport_lat, last_value(CASE WHEN departure_airport_long IS NOT NULL THEN struct_pack(t := (epoch_us(minute) // 1000000), v := departure_airport_long) END IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a_departure_airport_long, first_value(CASE WHEN departure_airport_long IS NOT NULL THEN struct_pack(t := (epoch_us(minute) // 1000000), v := departure_airport_long) END IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b_departure_airport_long, last_value(CASE WHEN arrival_airport_lat IS NOT NULL THEN struct_pack(t := (epoch_us(minute) // 1000000), v := arrival_airport_lat) END IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a_arrival_airport_lat, first_value(CASE WHEN arrival_airport_lat IS NOT NULL THEN struct_pack(t := (epoch_us(minute) // 1000000), v := arrival_airport_lat) END IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b_arrival_airport_lat, last_value(CASE WHEN arrival_airport_long IS NOT NULL THEN struct_pack(t := (epoch_us(minute) // 1000000), v := arrival_airport_long) END IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a_arrival_airport_long, first_value(CASE WHEN arrival_airport_long IS NOT NULL THEN struct_pack(t := (epoch_us(minute) // 1000000), v := arrival_airport_long) END IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b_arrival_airport_long, last_value(CASE WHEN wind_speed_u_ms IS NOT NULL THEN struct_pack(t := (epoch_us(minute) // 1000000), v := wind_speed_u_ms) END IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a_wind_speed_u_ms, first_value(CASE WHEN wind_speed_u_ms IS NOT NULL THEN struct_pack(t := (epoch_us(minute) // 1000000), v := wind_speed_u_ms) END IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b_wind_speed_u_ms, last_value(CASE WHEN wind_speed_v_ms IS NOT NULL THEN struct_pack(t := (epoch_us(minute) // 1000000), v := wind_speed_v_ms) END IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a_wind_speed_v_ms, first_value(CASE WHEN wind_speed_v_ms IS NOT NULL THEN struct_pack(t := (epoch_us(minute) // 1000000), v := wind_speed_v_ms) END IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b_wind_speed_v_ms, last_value(CASE WHEN wind_speed_ms IS NOT NULL THEN struct_pack(t := (epoch_us(minute) // 1000000), v := wind_speed_ms) END IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a_wind_speed_ms, first_value(CASE WHEN wind_speed_ms IS NOT NULL THEN struct_pack(t := (epoch_us(minute) // 1000000), v := wind_speed_ms) END IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b_wind_speed_ms FROM ffill),
interp AS (SELECT flight_id, minute, route, aircraft_type, aircraft_mtow_kg, aircraft_malw_kg, aircraft_engine_class, aircraft_num_engines, CASE WHEN departure_airport_lat IS NOT NULL THEN departure_airport_lat WHEN a_departure_airport_lat IS NOT NULL AND b_departure_airport_lat IS NOT NULL THEN CASE WHEN b_departure_airport_lat.t = a_departure_airport_lat.t THEN a_departure_airport_lat.v ELSE a_departure_airport_lat.v + (b_departure_airport_lat.v - a_departure_airport_lat.v) * ((epoch_us(minute) // 1000000) - a_departure_airport_lat.t) / (b_departure_airport_lat.t - a_departure_airport_lat.t) END WHEN a_departure_airport_lat IS NOT NULL THEN a_departure_airport_lat.v ELSE b_departure_airport_lat.v END AS departure_airport_lat, CASE WHEN departure_airport_long IS NOT NULL THEN departure_airport_long WHEN a_departure_airport_long IS NOT NULL AND b_departure_airport_long IS NOT NULL THEN CASE WHEN b_departure_airport_long.t = a_departure_airport_long.t THEN a_departure_airport_long.v ELSE a_departure_airport_long.v + (b_departure_airport_long.v - a_departure_airport_long.v) * ((epoch_us(minute) // 1000000) - a_departure_airport_long.t) / (b_departure_airport_long.t - a_departure_airport_long.t) END WHEN a_departure_airport_long IS NOT NULL THEN a_departure_airport_long.v ELSE b_departure_airport_long.v END AS departure_airport_long, CASE WHEN arrival_airport_lat IS NOT NULL THEN arrival_airport_lat WHEN a_arrival_airport_lat IS NOT NULL AND b_arrival_airport_lat IS NOT NULL THEN CASE WHEN b_arrival_airport_lat.t = a_arrival_airport_lat.t THEN a_arrival_airport_lat.v ELSE a_arrival_airport_lat.v + (b_arrival_airport_lat.v - a_arrival_airport_lat.v) * ((epoch_us(minute) // 1000000) - a_arrival_airport_lat.t) / (b_arrival_airport_lat.t - a_arrival_airport_lat.t) END WHEN a_arrival_airport_lat IS NOT NULL THEN a_arrival_airport_lat.v ELSE b_arrival_airport_lat.v END AS arrival_airport_lat, CASE WHEN arrival_airport_long IS NOT NULL THEN arrival_airport_long WHEN a_arrival_airport_long IS NOT NULL AND b_arrival_airport_long IS NOT NULL THEN CASE WHEN b_arrival_airport_long.t = a_arrival_airport_long.t THEN a_arrival_airport_long.v ELSE a_arrival_airport_long.v + (b_arrival_airport_long.v - a_arrival_airport_long.v) * ((epoch_us(minute) // 1000000) - a_arrival_airport_long.t) / (b_arrival_airport_long.t - a_arrival_airport_long.t) END WHEN a_arrival_airport_long IS NOT NULL THEN a_arrival_airport_long.v ELSE b_arrival_airport_long.v END AS arrival_airport_long, flight_level, CASE WHEN horizontal_speed IS NOT NULL THEN horizontal_speed WHEN a_horizontal_speed IS NOT NULL AND b_horizontal_speed IS NOT NULL THEN CASE WHEN b_horizontal_speed.t = a_horizontal_speed.t THEN a_horizontal_speed.v ELSE a_horizontal_speed.v + (b_horizontal_speed.v - a_horizontal_speed.v) * ((epoch_us(minute) // 1000000) - a_horizontal_speed.t) / (b_horizontal_speed.t - a_horizontal_speed.t) END WHEN a_horizontal_speed IS NOT NULL THEN a_horizontal_speed.v ELSE b_horizontal_speed.v END AS horizontal_speed, vertical_speed, CASE WHEN mach_number IS NOT NULL THEN mach_number WHEN a_mach_number IS NOT NULL AND b_mach_number IS NOT NULL THEN CASE WHEN b_mach_number.t = a_mach_number.t THEN a_mach_number.v ELSE a_mach_number.v + (b_mach_number.v - a_mach_number.v) * ((epoch_us(minute) // 1000000) - a_mach_number.t) / (b_mach_number.t - a_mach_number.t) END WHEN a_mach_number IS NOT NULL THEN a_mach_number.v ELSE b_mach_number.v END AS mach_number, CASE WHEN true_airspeed_ms IS NOT NULL THEN true_airspeed_ms WHEN a_true_airspeed_ms IS NOT NULL AND b_true_airspeed_ms IS NOT NULL THEN CASE WHEN b_true_airspeed_ms.t = a_true_airspeed_ms.t THEN a_true_airspeed_ms.v ELSE a_true_airspeed_ms.v + (b_true_airspeed_ms.v - a_true_airspeed_ms.v) * ((epoch_us(minute) // 1000000) - a_true_airspeed_ms.t) / (b_true_airspeed_ms.t - a_true_airspeed_ms.t) END WHEN a_true_airspeed_ms IS NOT NULL THEN a_true_airspeed_ms.v ELSE b_true_airspeed_ms.v END AS true_airspeed_ms, altitude, CASE WHEN latitude IS NOT NULL THEN latitude WHEN a_latitude IS NOT NULL AND b_latitude IS NOT NULL THEN CASE WHEN b_latitude.t = a_latitude.t THEN a_latitude.v ELSE a_latitude.v + (b_latitude.v - a_latitude.v) * ((epoch_us(minute) // 1000000) - a_latitude.t) / (b_latitude.t - a_latitude.t) END WHEN a_latitude IS NOT NULL THEN a_latitude.v ELSE b_latitude.v END AS latitude, CASE WHEN longitude IS NOT NULL THEN longitude WHEN a_longitude IS NOT NULL AND b_longitude IS NOT NULL THEN CASE WHEN b_longitude.t = a_longitude.t THEN a_longitude.v ELSE a_longitude.v + (b_longitude.v - a_longitude.v) * ((epoch_us(minute) // 1000000) - a_longitude.t) / (b_longitude.t - a_longitude.t) END WHEN a_longitude IS NOT NULL THEN a_longitude.v ELSE b_longitude.v END AS longitude, CASE WHEN direction IS NOT NULL THEN direction WHEN a_direction IS NOT NULL AND b_direction IS NOT NULL THEN CASE WHEN b_direction.t = a_direction.t THEN a_direction.v ELSE a_direction.v + (b_direction.v - a_direction.v) * ((epoch_us(minute) // 1000000) - a_direction.t) / (b_direction.t - a_direction.t) END WHEN a_direction IS NOT NULL THEN a_direction.v ELSE b_direction.v END AS direction, temperature_c, pressure_hpa, CASE WHEN wind_speed_u_ms IS NOT NULL THEN wind_speed_u_ms WHEN a_wind_speed_u_ms IS NOT NULL AND b_wind_speed_u_ms IS NOT NULL THEN CASE WHEN b_wind_speed_u_ms.t = a_wind_speed_u_ms.t THEN a_wind_speed_u_ms.v ELSE a_wind_speed_u_ms.v + (b_wind_speed_u_ms.v - a_wind_speed_u_ms.v) * ((epoch_us(minute) // 1000000) - a_wind_speed_u_ms.t) / (b_wind_speed_u_ms.t - a_wind_speed_u_ms.t) END WHEN a_wind_speed_u_ms IS NOT NULL THEN a_wind_speed_u_ms.v ELSE b_wind_speed_u_ms.v END AS wind_speed_u_ms, CASE WHEN wind_speed_v_ms IS NOT NULL THEN wind_speed_v_ms WHEN a_wind_speed_v_ms IS NOT NULL AND b_wind_speed_v_ms IS NOT NULL THEN CASE WHEN b_wind_speed_v_ms.t = a_wind_speed_v_ms.t THEN a_wind_speed_v_ms.v ELSE a_wind_speed_v_ms.v + (b_wind_speed_v_ms.v - a_wind_speed_v_ms.v) * ((epoch_us(minute) // 1000000) - a_wind_speed_v_ms.t) / (b_wind_speed_v_ms.t - a_wind_speed_v_ms.t) END WHEN a_wind_speed_v_ms IS NOT NULL THEN a_wind_speed_v_ms.v ELSE b_wind_speed_v_ms.v END AS wind_speed_v_ms, CASE WHEN wind_speed_ms IS NOT NULL THEN wind_speed_ms WHEN a_wind_speed_ms IS NOT NULL AND b_wind_speed_ms IS NOT NULL THEN CASE WHEN b_wind_speed_ms.t = a_wind_speed_ms.t THEN a_wind_speed_ms.v ELSE a_wind_speed_ms.v + (b_wind_speed_ms.v - a_wind_speed_ms.v) * ((epoch_us(minute) // 1000000) - a_wind_speed_ms.t) / (b_wind_speed_ms.t - a_wind_speed_ms.t) END WHEN a_wind_speed_ms IS NOT NULL THEN a_wind_speed_ms.v ELSE b_wind_speed_ms.v END AS wind_speed_ms, geopotential_height_m, relative_humidity_percent, total_cloud_cover_octas, high_cloud_cover_octas, specific_humidity_kg_kg, prob_contrails_percent, global_radiation_w_m2 FROM interp_pre),
carry AS (SELECT flight_id, minute, route, aircraft_type, aircraft_mtow_kg, aircraft_malw_kg, aircraft_engine_class, aircraft_num_engines, departure_airport_lat, departure_airport_long, arrival_airport_lat, arrival_airport_long, flight_level, horizontal_speed, coalesce(vertical_speed, last_value(vertical_speed IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS vertical_speed, mach_number, true_airspeed_ms, altitude, latitude, longitude, direction, temperature_c, pressure_hpa, wind_speed_u_ms, wind_speed_v_ms, wind_speed_ms, geopotential_height_m, relative_humidity_percent, total_cloud_cover_octas, high_cloud_cover_octas, specific_humidity_kg_kg, prob_contrails_percent, global_radiation_w_m2 FROM interp)
SELECT flight_id, minute, route, aircraft_type, aircraft_mtow_kg, aircraft_malw_kg, aircraft_engine_class, aircraft_num_engines, departure_airport_lat, departure_airport_long, arrival_airport_lat, arrival_airport_long, flight_level, horizontal_speed, vertical_speed, mach_number, true_airspeed_ms, altitude, latitude, longitude, direction, temperature_c, pressure_hpa, wind_speed_u_ms, wind_speed_v_ms, wind_speed_ms, geopotential_height_m, relative_humidity_percent, total_cloud_cover_octas, high_cloud_cover_octas, specific_humidity_kg_kg, prob_contrails_percent, global_radiation_w_m2 FROM carry

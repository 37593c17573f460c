-- Fuel and emission flows of every current feature row.
WITH cur AS (
    SELECT * FROM flight_weather_rows
    WHERE flight_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
      AND current_flight_time IS NOT NULL AND flight_level IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY flight_id, latitude, longitude, current_flight_time, flight_level
        ORDER BY written_at DESC, ingest_seq DESC) = 1
), engines AS (
    SELECT lower(trim(aircraft_type)) AS tk, min(engine_type) AS engine_type FROM aircraft_engines GROUP BY 1
), drag AS (
    SELECT lower(trim(aircraft_type)) AS tk, wing_area_m2 AS s, cd0, k FROM aircraft_drag
), known AS (
    SELECT cur.*, e.engine_type, aircraft_num_engines AS n, true_airspeed_ms AS v, aircraft_mtow_kg * 9.80665 AS w,
           p.* EXCLUDE (engine_type), r.* EXCLUDE (engine_type), s, cd0, k,
           100 * 1013.25 * (1 - 0.0065 * altitude / 288.15) ^ (9.80665 * 0.0289644 / (8.31432 * 0.0065)) * 0.0289644
               / (8.31432 * greatest(288.15 - 0.0065 * altitude, 216.65)) AS density
    FROM cur LEFT JOIN engines e ON e.tk = lower(trim(aircraft_icao_code))
    LEFT JOIN drag ON drag.tk = lower(trim(aircraft_icao_code))
    LEFT JOIN engine_params p ON p.engine_type = e.engine_type
    LEFT JOIN engine_ratings r ON r.engine_type = e.engine_type
), pushed AS (
    SELECT *, density * v * v / 2 * s AS q FROM known
), thrust AS (
    SELECT *, (q * cd0 + k * w * w / nullif(q, 0)
               + w * greatest(-1, least(1, CASE WHEN isnan(vertical_speed) THEN 0 ELSE coalesce(vertical_speed, 0) END / nullif(v, 0))))
              / nullif(n * max_thrust_n, 0) AS x FROM pushed
), share AS (
    SELECT *, CASE WHEN isground THEN 0.07 WHEN x IS NOT NULL THEN greatest(0.07, least(1.0, x)) END AS phi FROM thrust
), settings AS (  -- the two certified settings around the thrust share
    SELECT *, CASE WHEN phi <= 0.3 THEN [0.07, 0.3] WHEN phi <= 0.85 THEN [0.3, 0.85] ELSE [0.85, 1.0] END AS shares,
           CASE WHEN phi <= 0.3 THEN [ff_idl, ff_app] WHEN phi <= 0.85 THEN [ff_app, ff_co] ELSE [ff_co, ff_to] END AS ff,
           CASE WHEN phi <= 0.3 THEN [ei_nox_idl, ei_nox_app] WHEN phi <= 0.85 THEN [ei_nox_app, ei_nox_co] ELSE [ei_nox_co, ei_nox_to] END AS nox,
           CASE WHEN phi <= 0.3 THEN [ei_co_idl, ei_co_app] WHEN phi <= 0.85 THEN [ei_co_app, ei_co_co] ELSE [ei_co_co, ei_co_to] END AS co,
           CASE WHEN phi <= 0.3 THEN [ei_hc_idl, ei_hc_app] WHEN phi <= 0.85 THEN [ei_hc_app, ei_hc_co] ELSE [ei_hc_co, ei_hc_to] END AS hc
    FROM share
), burnt AS (
    SELECT *, ff[1] + (ff[2] - ff[1]) * (phi - shares[1]) / (shares[2] - shares[1]) AS f FROM settings
), flows AS (
    SELECT *, f * n AS fuel_flow, ln(f / ff[1]) / nullif(ln(ff[2] / ff[1]), 0) AS way FROM burnt
)
SELECT ingest_seq, aircraft_icao_code AS aircraft_type, engine_type, fuel_flow, fuel_flow * 3.16 AS co2_flow, fuel_flow * 1.23 AS h2o_flow,
       fuel_flow * exp(ln(nox[1]) + ln(nox[2] / nox[1]) * way) / 1000 AS nox_flow,
       fuel_flow * exp(ln(co[1]) + ln(co[2] / co[1]) * way) / 1000 AS co_flow,
       fuel_flow * exp(ln(hc[1]) + ln(hc[2] / hc[1]) * way) / 1000 AS hc_flow,
       fuel_flow * 0.03 / 1000 AS soot_flow
FROM flows

-- Stability index of each feature and day against the deciles of the training rows.
WITH cur AS (
    SELECT * FROM flight_weather_rows
    WHERE flight_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
      AND current_flight_time IS NOT NULL AND flight_level IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY flight_id, latitude, longitude, current_flight_time, flight_level
        ORDER BY written_at DESC, ingest_seq DESC) = 1
), wide AS (
    SELECT ingest_seq, current_flight_time < 1773187200 AS training,
           CASE WHEN current_flight_time >= 1773187200 THEN (TIMESTAMP '1970-01-01' + to_seconds(current_flight_time))::DATE END AS day,
           altitude, horizontal_speed, vertical_speed, true_airspeed_ms, mach_number, direction,
           temperature_c, pressure_hpa, wind_speed_u_ms, wind_speed_v_ms, wind_speed_ms, geopotential_height_m,
           relative_humidity_percent, total_cloud_cover_octas, high_cloud_cover_octas, specific_humidity_kg_kg,
           prob_contrails_percent, global_radiation_w_m2
    FROM cur
), long AS (
    SELECT * FROM wide UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (ingest_seq, training, day))))
), ranked AS (
    SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS place, count(*) OVER (PARTITION BY feature) AS n
    FROM long WHERE training AND value IS NOT NULL
), edges AS (
    SELECT feature, list(value) AS edges FROM ranked, range(1, 10) AS k(k) WHERE place = (k * n + 9) // 10 GROUP BY feature
), binned AS (
    SELECT feature, training, day, value IS NULL AS missing,
           CASE WHEN value IS NULL THEN 10 ELSE len(list_filter(edges, lambda x: x < value)) END AS bin, edges IS NOT NULL AS known
    FROM long LEFT JOIN edges USING (feature)
), q AS (
    SELECT feature, b.b AS bin, greatest(count(*) FILTER (WHERE bin = b.b) / count(*), 0.0001) AS q
    FROM binned, range(11) AS b(b) WHERE training GROUP BY ALL
), p AS (
    SELECT feature, day, b.b AS bin, count(*) AS n_rows, avg(missing::INT) AS null_share, bool_or(known) AS known,
           greatest(count(*) FILTER (WHERE bin = b.b) / count(*), 0.0001) AS p
    FROM binned, range(11) AS b(b) WHERE NOT training GROUP BY ALL
)
SELECT feature, day, any_value(n_rows) AS n_rows, any_value(null_share) AS null_share,
       CASE WHEN bool_or(known) THEN sum((p - q) * ln(p / q)) END AS psi,
       CASE WHEN bool_or(known) THEN sum((p - q) * ln(p / q)) > 0.2 END AS drifted
FROM p LEFT JOIN q USING (feature, bin) GROUP BY feature, day

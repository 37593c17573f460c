-- Padded flight level, flight phase and contrail label of every feature row.
SELECT ingest_seq,
       CASE WHEN altitude IS NULL THEN NULL
            ELSE printf('FL%03d', CAST(round_even(altitude / 0.3048 / 100, 0) AS BIGINT)) END AS flight_level_padded,
       CASE WHEN vertical_speed > 0 THEN 'ascend' WHEN vertical_speed < 0 THEN 'descend' ELSE 'cruise' END
           AS flight_phase,
       CASE WHEN prob_contrails_percent >= 50 THEN 1 ELSE 0 END AS contrail_formation
FROM flight_weather_rows

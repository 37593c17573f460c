-- Calendar fields of each row's UTC flight time.
WITH t AS (SELECT ingest_seq, make_timestamp(current_flight_time * 1000000) AS ts FROM flight_weather_rows)
SELECT ingest_seq,
       CAST(hour(ts) AS INTEGER) AS hour_of_day,
       CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week,
       CAST(day(ts) AS INTEGER) AS day_of_month,
       CAST(week(ts) AS INTEGER) AS week_of_year,
       CAST(month(ts) AS INTEGER) AS month,
       CAST(quarter(ts) AS INTEGER) AS quarter,
       CAST(year(ts) AS INTEGER) AS year,
       CASE WHEN isodow(ts) - 1 IN (5, 6) THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hour(ts) < 6 OR hour(ts) >= 18 THEN 1 ELSE 0 END AS is_night
FROM t

-- Weights (kg) and engine data of every distinct aircraft code of the feed.
WITH codes AS (SELECT DISTINCT aircraft.icaoCode AS aircraft_icao_code FROM feed_records),
dim AS (SELECT ICAO_Code AS code,
               arg_min(struct_pack(MTOW_lb, MALW_lb, Physical_Class_Engine, Num_Engines), row_no) AS a
        FROM aircraft_types GROUP BY ICAO_Code)
SELECT aircraft_icao_code, a.MTOW_lb * 0.453592 AS aircraft_mtow_kg, a.MALW_lb * 0.453592 AS aircraft_malw_kg,
       CASE WHEN a IS NULL THEN 'unknown' ELSE a.Physical_Class_Engine END AS aircraft_engine_class,
       CAST(a.Num_Engines AS INTEGER) AS aircraft_num_engines
FROM codes LEFT JOIN dim ON codes.aircraft_icao_code = dim.code

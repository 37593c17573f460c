-- Airline name of every distinct airline code pair of the feed: IATA when given, else ICAO.
WITH pairs AS (SELECT DISTINCT airline.icaoCode AS icao_code, airline.iataCode AS iata_code FROM feed_records),
by_iata AS (SELECT IATA AS code, arg_min(Name, row_no) AS name FROM airlines WHERE IATA IS NOT NULL GROUP BY IATA),
by_icao AS (SELECT ICAO AS code, arg_min(Name, row_no) AS name FROM airlines WHERE ICAO IS NOT NULL GROUP BY ICAO)
SELECT p.icao_code, p.iata_code,
       coalesce(trim(CASE WHEN p.iata_code IS NOT NULL AND length(p.iata_code) > 0 THEN t.name
                          WHEN p.icao_code IS NOT NULL AND length(p.icao_code) > 0 THEN i.name END), 'Unknown')
           AS airline_name
FROM pairs p LEFT JOIN by_iata t ON p.iata_code = t.code LEFT JOIN by_icao i ON p.icao_code = i.code

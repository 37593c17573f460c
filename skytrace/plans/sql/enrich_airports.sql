-- Airport lookup of every distinct (role, icao, iata) code pair of the feed: ICAO when given,
-- else IATA, no fallback; the first airport row in file order wins.
WITH pairs AS (
    SELECT DISTINCT 'departure' AS role, departure.icaoCode AS icao_code, departure.iataCode AS iata_code FROM feed_records
    UNION
    SELECT DISTINCT 'arrival', arrival.icaoCode, arrival.iataCode FROM feed_records),
by_icao AS (SELECT ICAO AS code, arg_min(struct_pack(City, Country, Latitude, Longitude), row_no) AS a
            FROM airports WHERE ICAO IS NOT NULL GROUP BY ICAO),
by_iata AS (SELECT IATA AS code, arg_min(struct_pack(City, Country, Latitude, Longitude), row_no) AS a
            FROM airports WHERE IATA IS NOT NULL GROUP BY IATA),
hit AS (
    SELECT p.*, CASE WHEN p.icao_code IS NOT NULL AND length(p.icao_code) > 0 THEN i.a ELSE t.a END AS a
    FROM pairs p
    LEFT JOIN by_icao i ON p.icao_code = i.code
    LEFT JOIN by_iata t ON p.iata_code = t.code)
SELECT role, icao_code, iata_code,
       coalesce(trim(a.City), 'Unknown') AS city, coalesce(trim(a.Country), 'Unknown') AS country,
       round(a.Latitude, 7) AS airport_lat, round(a.Longitude, 7) AS airport_long
FROM hit

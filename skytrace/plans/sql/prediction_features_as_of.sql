-- Per allowed request, the newest feature row of its route among those stored by then.
WITH allow AS (
    SELECT regexp_replace(regexp_replace(lower(route), '[\s\pZ]*-[\s\pZ]*', '-', 'g'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS rk,
           min(route) AS route
    FROM route_allowlist GROUP BY 1
), req AS (
    SELECT r.request_id, a.route AS asked, r.requested_at, epoch(r.requested_at) AS t1,
           epoch(r.requested_at) - 60 * r.window_minutes AS t0
    FROM route_requests r JOIN allow a
      ON a.rk = regexp_replace(regexp_replace(lower(r.route), '[\s\pZ]*-[\s\pZ]*', '-', 'g'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
), stored AS (
    SELECT * FROM req JOIN flight_weather_rows f
      ON f.written_at <= req.requested_at AND f.current_flight_time > t0 AND f.current_flight_time <= t1
    WHERE flight_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND flight_level IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY request_id, flight_id, latitude, longitude, current_flight_time, flight_level
        ORDER BY written_at DESC, ingest_seq DESC) = 1
), recent AS (
    SELECT *, count(*) OVER (PARTITION BY request_id) AS n_keys FROM stored WHERE route = asked
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY current_flight_time DESC, ingest_seq DESC) = 1
)
SELECT req.request_id, req.asked AS route, coalesce(n_keys, 0) AS n_keys,
       recent.* EXCLUDE (request_id, asked, requested_at, t0, t1, route, n_keys)
FROM req LEFT JOIN recent USING (request_id)

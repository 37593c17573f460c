-- Requests with their route matched to the allowlist by a case- and spacing-free key.
WITH allow AS (
    SELECT regexp_replace(regexp_replace(lower(route), '[\s\pZ]*-[\s\pZ]*', '-', 'g'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS rk,
           min(route) AS allowed_route
    FROM route_allowlist GROUP BY 1
), req AS (
    SELECT request_id, route,
           regexp_replace(regexp_replace(lower(route), '[\s\pZ]*-[\s\pZ]*', '-', 'g'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS rk
    FROM route_requests
)
SELECT request_id, coalesce(allowed_route, route) AS route, allowed_route IS NOT NULL AS allowed
FROM req LEFT JOIN allow USING (rk)

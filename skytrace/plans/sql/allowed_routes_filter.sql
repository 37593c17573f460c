-- Feature rows on an allowed directional route, compared exactly.
SELECT ingest_seq, route FROM flight_weather_rows
WHERE route IN (SELECT route FROM route_allowlist)

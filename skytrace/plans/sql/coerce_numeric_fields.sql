-- Numeric message fields read leniently: JSON numbers, or text that trimmed is a decimal number.
WITH m AS (SELECT msg_offset, value FROM flight_messages
           WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT')
SELECT msg_offset,
       CASE WHEN json_type(value, '$.altitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(value, '$.altitude') AS DOUBLE)
            WHEN json_type(value, '$.altitude') = 'VARCHAR'
                 AND regexp_full_match(regexp_replace(json_extract_string(value, '$.altitude'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(regexp_replace(json_extract_string(value, '$.altitude'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS DOUBLE) END AS altitude,
       CASE WHEN json_type(value, '$.aircraft_mtow_kg') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(value, '$.aircraft_mtow_kg') AS DOUBLE)
            WHEN json_type(value, '$.aircraft_mtow_kg') = 'VARCHAR'
                 AND regexp_full_match(regexp_replace(json_extract_string(value, '$.aircraft_mtow_kg'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(regexp_replace(json_extract_string(value, '$.aircraft_mtow_kg'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS DOUBLE) END AS aircraft_mtow_kg,
       CASE WHEN json_type(value, '$.aircraft_malw_kg') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(value, '$.aircraft_malw_kg') AS DOUBLE)
            WHEN json_type(value, '$.aircraft_malw_kg') = 'VARCHAR'
                 AND regexp_full_match(regexp_replace(json_extract_string(value, '$.aircraft_malw_kg'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(regexp_replace(json_extract_string(value, '$.aircraft_malw_kg'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS DOUBLE) END AS aircraft_malw_kg,
       CASE WHEN json_type(value, '$.horizontal_speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(value, '$.horizontal_speed') AS DOUBLE)
            WHEN json_type(value, '$.horizontal_speed') = 'VARCHAR'
                 AND regexp_full_match(regexp_replace(json_extract_string(value, '$.horizontal_speed'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(regexp_replace(json_extract_string(value, '$.horizontal_speed'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS DOUBLE) END AS horizontal_speed,
       CASE WHEN json_type(value, '$.vertical_speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(value, '$.vertical_speed') AS DOUBLE)
            WHEN json_type(value, '$.vertical_speed') = 'VARCHAR'
                 AND regexp_full_match(regexp_replace(json_extract_string(value, '$.vertical_speed'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(regexp_replace(json_extract_string(value, '$.vertical_speed'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS DOUBLE) END AS vertical_speed
FROM m

-- Pairs of numeric columns of the current rows whose Pearson correlation is at least 0.7 in size.
WITH cur AS (
    SELECT * EXCLUDE (rn, latitude, longitude), CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(latitude) AS DOUBLE) END AS latitude, CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(longitude) AS DOUBLE) END AS longitude FROM (
        SELECT *, row_number() OVER (
            PARTITION BY flight_id, latitude, longitude, current_flight_time, flight_level
            ORDER BY written_at DESC, ingest_seq DESC) AS rn
        FROM flight_weather_rows
        WHERE flight_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
          AND current_flight_time IS NOT NULL AND flight_level IS NOT NULL)
    WHERE rn = 1),
r AS (SELECT
    corr(aircraft_malw_kg, aircraft_mtow_kg) AS p0,
    corr(aircraft_malw_kg, altitude) AS p1,
    corr(aircraft_malw_kg, arrival_airport_lat) AS p2,
    corr(aircraft_malw_kg, arrival_airport_long) AS p3,
    corr(aircraft_malw_kg, departure_airport_lat) AS p4,
    corr(aircraft_malw_kg, departure_airport_long) AS p5,
    corr(aircraft_malw_kg, direction) AS p6,
    corr(aircraft_malw_kg, geopotential_height_m) AS p7,
    corr(aircraft_malw_kg, global_radiation_w_m2) AS p8,
    corr(aircraft_malw_kg, high_cloud_cover_octas) AS p9,
    corr(aircraft_malw_kg, horizontal_speed) AS p10,
    corr(aircraft_malw_kg, latitude) AS p11,
    corr(aircraft_malw_kg, longitude) AS p12,
    corr(aircraft_malw_kg, mach_number) AS p13,
    corr(aircraft_malw_kg, pressure_hpa) AS p14,
    corr(aircraft_malw_kg, prob_contrails_percent) AS p15,
    corr(aircraft_malw_kg, relative_humidity_percent) AS p16,
    corr(aircraft_malw_kg, specific_humidity_kg_kg) AS p17,
    corr(aircraft_malw_kg, temperature_c) AS p18,
    corr(aircraft_malw_kg, total_cloud_cover_octas) AS p19,
    corr(aircraft_malw_kg, true_airspeed_ms) AS p20,
    corr(aircraft_malw_kg, vertical_speed) AS p21,
    corr(aircraft_malw_kg, wind_speed_ms) AS p22,
    corr(aircraft_malw_kg, wind_speed_u_ms) AS p23,
    corr(aircraft_malw_kg, wind_speed_v_ms) AS p24,
    corr(aircraft_mtow_kg, altitude) AS p25,
    corr(aircraft_mtow_kg, arrival_airport_lat) AS p26,
    corr(aircraft_mtow_kg, arrival_airport_long) AS p27,
    corr(aircraft_mtow_kg, departure_airport_lat) AS p28,
    corr(aircraft_mtow_kg, departure_airport_long) AS p29,
    corr(aircraft_mtow_kg, direction) AS p30,
    corr(aircraft_mtow_kg, geopotential_height_m) AS p31,
    corr(aircraft_mtow_kg, global_radiation_w_m2) AS p32,
    corr(aircraft_mtow_kg, high_cloud_cover_octas) AS p33,
    corr(aircraft_mtow_kg, horizontal_speed) AS p34,
    corr(aircraft_mtow_kg, latitude) AS p35,
    corr(aircraft_mtow_kg, longitude) AS p36,
    corr(aircraft_mtow_kg, mach_number) AS p37,
    corr(aircraft_mtow_kg, pressure_hpa) AS p38,
    corr(aircraft_mtow_kg, prob_contrails_percent) AS p39,
    corr(aircraft_mtow_kg, relative_humidity_percent) AS p40,
    corr(aircraft_mtow_kg, specific_humidity_kg_kg) AS p41,
    corr(aircraft_mtow_kg, temperature_c) AS p42,
    corr(aircraft_mtow_kg, total_cloud_cover_octas) AS p43,
    corr(aircraft_mtow_kg, true_airspeed_ms) AS p44,
    corr(aircraft_mtow_kg, vertical_speed) AS p45,
    corr(aircraft_mtow_kg, wind_speed_ms) AS p46,
    corr(aircraft_mtow_kg, wind_speed_u_ms) AS p47,
    corr(aircraft_mtow_kg, wind_speed_v_ms) AS p48,
    corr(altitude, arrival_airport_lat) AS p49,
    corr(altitude, arrival_airport_long) AS p50,
    corr(altitude, departure_airport_lat) AS p51,
    corr(altitude, departure_airport_long) AS p52,
    corr(altitude, direction) AS p53,
    corr(altitude, geopotential_height_m) AS p54,
    corr(altitude, global_radiation_w_m2) AS p55,
    corr(altitude, high_cloud_cover_octas) AS p56,
    corr(altitude, horizontal_speed) AS p57,
    corr(altitude, latitude) AS p58,
    corr(altitude, longitude) AS p59,
    corr(altitude, mach_number) AS p60,
    corr(altitude, pressure_hpa) AS p61,
    corr(altitude, prob_contrails_percent) AS p62,
    corr(altitude, relative_humidity_percent) AS p63,
    corr(altitude, specific_humidity_kg_kg) AS p64,
    corr(altitude, temperature_c) AS p65,
    corr(altitude, total_cloud_cover_octas) AS p66,
    corr(altitude, true_airspeed_ms) AS p67,
    corr(altitude, vertical_speed) AS p68,
    corr(altitude, wind_speed_ms) AS p69,
    corr(altitude, wind_speed_u_ms) AS p70,
    corr(altitude, wind_speed_v_ms) AS p71,
    corr(arrival_airport_lat, arrival_airport_long) AS p72,
    corr(arrival_airport_lat, departure_airport_lat) AS p73,
    corr(arrival_airport_lat, departure_airport_long) AS p74,
    corr(arrival_airport_lat, direction) AS p75,
    corr(arrival_airport_lat, geopotential_height_m) AS p76,
    corr(arrival_airport_lat, global_radiation_w_m2) AS p77,
    corr(arrival_airport_lat, high_cloud_cover_octas) AS p78,
    corr(arrival_airport_lat, horizontal_speed) AS p79,
    corr(arrival_airport_lat, latitude) AS p80,
    corr(arrival_airport_lat, longitude) AS p81,
    corr(arrival_airport_lat, mach_number) AS p82,
    corr(arrival_airport_lat, pressure_hpa) AS p83,
    corr(arrival_airport_lat, prob_contrails_percent) AS p84,
    corr(arrival_airport_lat, relative_humidity_percent) AS p85,
    corr(arrival_airport_lat, specific_humidity_kg_kg) AS p86,
    corr(arrival_airport_lat, temperature_c) AS p87,
    corr(arrival_airport_lat, total_cloud_cover_octas) AS p88,
    corr(arrival_airport_lat, true_airspeed_ms) AS p89,
    corr(arrival_airport_lat, vertical_speed) AS p90,
    corr(arrival_airport_lat, wind_speed_ms) AS p91,
    corr(arrival_airport_lat, wind_speed_u_ms) AS p92,
    corr(arrival_airport_lat, wind_speed_v_ms) AS p93,
    corr(arrival_airport_long, departure_airport_lat) AS p94,
    corr(arrival_airport_long, departure_airport_long) AS p95,
    corr(arrival_airport_long, direction) AS p96,
    corr(arrival_airport_long, geopotential_height_m) AS p97,
    corr(arrival_airport_long, global_radiation_w_m2) AS p98,
    corr(arrival_airport_long, high_cloud_cover_octas) AS p99,
    corr(arrival_airport_long, horizontal_speed) AS p100,
    corr(arrival_airport_long, latitude) AS p101,
    corr(arrival_airport_long, longitude) AS p102,
    corr(arrival_airport_long, mach_number) AS p103,
    corr(arrival_airport_long, pressure_hpa) AS p104,
    corr(arrival_airport_long, prob_contrails_percent) AS p105,
    corr(arrival_airport_long, relative_humidity_percent) AS p106,
    corr(arrival_airport_long, specific_humidity_kg_kg) AS p107,
    corr(arrival_airport_long, temperature_c) AS p108,
    corr(arrival_airport_long, total_cloud_cover_octas) AS p109,
    corr(arrival_airport_long, true_airspeed_ms) AS p110,
    corr(arrival_airport_long, vertical_speed) AS p111,
    corr(arrival_airport_long, wind_speed_ms) AS p112,
    corr(arrival_airport_long, wind_speed_u_ms) AS p113,
    corr(arrival_airport_long, wind_speed_v_ms) AS p114,
    corr(departure_airport_lat, departure_airport_long) AS p115,
    corr(departure_airport_lat, direction) AS p116,
    corr(departure_airport_lat, geopotential_height_m) AS p117,
    corr(departure_airport_lat, global_radiation_w_m2) AS p118,
    corr(departure_airport_lat, high_cloud_cover_octas) AS p119,
    corr(departure_airport_lat, horizontal_speed) AS p120,
    corr(departure_airport_lat, latitude) AS p121,
    corr(departure_airport_lat, longitude) AS p122,
    corr(departure_airport_lat, mach_number) AS p123,
    corr(departure_airport_lat, pressure_hpa) AS p124,
    corr(departure_airport_lat, prob_contrails_percent) AS p125,
    corr(departure_airport_lat, relative_humidity_percent) AS p126,
    corr(departure_airport_lat, specific_humidity_kg_kg) AS p127,
    corr(departure_airport_lat, temperature_c) AS p128,
    corr(departure_airport_lat, total_cloud_cover_octas) AS p129,
    corr(departure_airport_lat, true_airspeed_ms) AS p130,
    corr(departure_airport_lat, vertical_speed) AS p131,
    corr(departure_airport_lat, wind_speed_ms) AS p132,
    corr(departure_airport_lat, wind_speed_u_ms) AS p133,
    corr(departure_airport_lat, wind_speed_v_ms) AS p134,
    corr(departure_airport_long, direction) AS p135,
    corr(departure_airport_long, geopotential_height_m) AS p136,
    corr(departure_airport_long, global_radiation_w_m2) AS p137,
    corr(departure_airport_long, high_cloud_cover_octas) AS p138,
    corr(departure_airport_long, horizontal_speed) AS p139,
    corr(departure_airport_long, latitude) AS p140,
    corr(departure_airport_long, longitude) AS p141,
    corr(departure_airport_long, mach_number) AS p142,
    corr(departure_airport_long, pressure_hpa) AS p143,
    corr(departure_airport_long, prob_contrails_percent) AS p144,
    corr(departure_airport_long, relative_humidity_percent) AS p145,
    corr(departure_airport_long, specific_humidity_kg_kg) AS p146,
    corr(departure_airport_long, temperature_c) AS p147,
    corr(departure_airport_long, total_cloud_cover_octas) AS p148,
    corr(departure_airport_long, true_airspeed_ms) AS p149,
    corr(departure_airport_long, vertical_speed) AS p150,
    corr(departure_airport_long, wind_speed_ms) AS p151,
    corr(departure_airport_long, wind_speed_u_ms) AS p152,
    corr(departure_airport_long, wind_speed_v_ms) AS p153,
    corr(direction, geopotential_height_m) AS p154,
    corr(direction, global_radiation_w_m2) AS p155,
    corr(direction, high_cloud_cover_octas) AS p156,
    corr(direction, horizontal_speed) AS p157,
    corr(direction, latitude) AS p158,
    corr(direction, longitude) AS p159,
    corr(direction, mach_number) AS p160,
    corr(direction, pressure_hpa) AS p161,
    corr(direction, prob_contrails_percent) AS p162,
    corr(direction, relative_humidity_percent) AS p163,
    corr(direction, specific_humidity_kg_kg) AS p164,
    corr(direction, temperature_c) AS p165,
    corr(direction, total_cloud_cover_octas) AS p166,
    corr(direction, true_airspeed_ms) AS p167,
    corr(direction, vertical_speed) AS p168,
    corr(direction, wind_speed_ms) AS p169,
    corr(direction, wind_speed_u_ms) AS p170,
    corr(direction, wind_speed_v_ms) AS p171,
    corr(geopotential_height_m, global_radiation_w_m2) AS p172,
    corr(geopotential_height_m, high_cloud_cover_octas) AS p173,
    corr(geopotential_height_m, horizontal_speed) AS p174,
    corr(geopotential_height_m, latitude) AS p175,
    corr(geopotential_height_m, longitude) AS p176,
    corr(geopotential_height_m, mach_number) AS p177,
    corr(geopotential_height_m, pressure_hpa) AS p178,
    corr(geopotential_height_m, prob_contrails_percent) AS p179,
    corr(geopotential_height_m, relative_humidity_percent) AS p180,
    corr(geopotential_height_m, specific_humidity_kg_kg) AS p181,
    corr(geopotential_height_m, temperature_c) AS p182,
    corr(geopotential_height_m, total_cloud_cover_octas) AS p183,
    corr(geopotential_height_m, true_airspeed_ms) AS p184,
    corr(geopotential_height_m, vertical_speed) AS p185,
    corr(geopotential_height_m, wind_speed_ms) AS p186,
    corr(geopotential_height_m, wind_speed_u_ms) AS p187,
    corr(geopotential_height_m, wind_speed_v_ms) AS p188,
    corr(global_radiation_w_m2, high_cloud_cover_octas) AS p189,
    corr(global_radiation_w_m2, horizontal_speed) AS p190,
    corr(global_radiation_w_m2, latitude) AS p191,
    corr(global_radiation_w_m2, longitude) AS p192,
    corr(global_radiation_w_m2, mach_number) AS p193,
    corr(global_radiation_w_m2, pressure_hpa) AS p194,
    corr(global_radiation_w_m2, prob_contrails_percent) AS p195,
    corr(global_radiation_w_m2, relative_humidity_percent) AS p196,
    corr(global_radiation_w_m2, specific_humidity_kg_kg) AS p197,
    corr(global_radiation_w_m2, temperature_c) AS p198,
    corr(global_radiation_w_m2, total_cloud_cover_octas) AS p199,
    corr(global_radiation_w_m2, true_airspeed_ms) AS p200,
    corr(global_radiation_w_m2, vertical_speed) AS p201,
    corr(global_radiation_w_m2, wind_speed_ms) AS p202,
    corr(global_radiation_w_m2, wind_speed_u_ms) AS p203,
    corr(global_radiation_w_m2, wind_speed_v_ms) AS p204,
    corr(high_cloud_cover_octas, horizontal_speed) AS p205,
    corr(high_cloud_cover_octas, latitude) AS p206,
    corr(high_cloud_cover_octas, longitude) AS p207,
    corr(high_cloud_cover_octas, mach_number) AS p208,
    corr(high_cloud_cover_octas, pressure_hpa) AS p209,
    corr(high_cloud_cover_octas, prob_contrails_percent) AS p210,
    corr(high_cloud_cover_octas, relative_humidity_percent) AS p211,
    corr(high_cloud_cover_octas, specific_humidity_kg_kg) AS p212,
    corr(high_cloud_cover_octas, temperature_c) AS p213,
    corr(high_cloud_cover_octas, total_cloud_cover_octas) AS p214,
    corr(high_cloud_cover_octas, true_airspeed_ms) AS p215,
    corr(high_cloud_cover_octas, vertical_speed) AS p216,
    corr(high_cloud_cover_octas, wind_speed_ms) AS p217,
    corr(high_cloud_cover_octas, wind_speed_u_ms) AS p218,
    corr(high_cloud_cover_octas, wind_speed_v_ms) AS p219,
    corr(horizontal_speed, latitude) AS p220,
    corr(horizontal_speed, longitude) AS p221,
    corr(horizontal_speed, mach_number) AS p222,
    corr(horizontal_speed, pressure_hpa) AS p223,
    corr(horizontal_speed, prob_contrails_percent) AS p224,
    corr(horizontal_speed, relative_humidity_percent) AS p225,
    corr(horizontal_speed, specific_humidity_kg_kg) AS p226,
    corr(horizontal_speed, temperature_c) AS p227,
    corr(horizontal_speed, total_cloud_cover_octas) AS p228,
    corr(horizontal_speed, true_airspeed_ms) AS p229,
    corr(horizontal_speed, vertical_speed) AS p230,
    corr(horizontal_speed, wind_speed_ms) AS p231,
    corr(horizontal_speed, wind_speed_u_ms) AS p232,
    corr(horizontal_speed, wind_speed_v_ms) AS p233,
    corr(latitude, longitude) AS p234,
    corr(latitude, mach_number) AS p235,
    corr(latitude, pressure_hpa) AS p236,
    corr(latitude, prob_contrails_percent) AS p237,
    corr(latitude, relative_humidity_percent) AS p238,
    corr(latitude, specific_humidity_kg_kg) AS p239,
    corr(latitude, temperature_c) AS p240,
    corr(latitude, total_cloud_cover_octas) AS p241,
    corr(latitude, true_airspeed_ms) AS p242,
    corr(latitude, vertical_speed) AS p243,
    corr(latitude, wind_speed_ms) AS p244,
    corr(latitude, wind_speed_u_ms) AS p245,
    corr(latitude, wind_speed_v_ms) AS p246,
    corr(longitude, mach_number) AS p247,
    corr(longitude, pressure_hpa) AS p248,
    corr(longitude, prob_contrails_percent) AS p249,
    corr(longitude, relative_humidity_percent) AS p250,
    corr(longitude, specific_humidity_kg_kg) AS p251,
    corr(longitude, temperature_c) AS p252,
    corr(longitude, total_cloud_cover_octas) AS p253,
    corr(longitude, true_airspeed_ms) AS p254,
    corr(longitude, vertical_speed) AS p255,
    corr(longitude, wind_speed_ms) AS p256,
    corr(longitude, wind_speed_u_ms) AS p257,
    corr(longitude, wind_speed_v_ms) AS p258,
    corr(mach_number, pressure_hpa) AS p259,
    corr(mach_number, prob_contrails_percent) AS p260,
    corr(mach_number, relative_humidity_percent) AS p261,
    corr(mach_number, specific_humidity_kg_kg) AS p262,
    corr(mach_number, temperature_c) AS p263,
    corr(mach_number, total_cloud_cover_octas) AS p264,
    corr(mach_number, true_airspeed_ms) AS p265,
    corr(mach_number, vertical_speed) AS p266,
    corr(mach_number, wind_speed_ms) AS p267,
    corr(mach_number, wind_speed_u_ms) AS p268,
    corr(mach_number, wind_speed_v_ms) AS p269,
    corr(pressure_hpa, prob_contrails_percent) AS p270,
    corr(pressure_hpa, relative_humidity_percent) AS p271,
    corr(pressure_hpa, specific_humidity_kg_kg) AS p272,
    corr(pressure_hpa, temperature_c) AS p273,
    corr(pressure_hpa, total_cloud_cover_octas) AS p274,
    corr(pressure_hpa, true_airspeed_ms) AS p275,
    corr(pressure_hpa, vertical_speed) AS p276,
    corr(pressure_hpa, wind_speed_ms) AS p277,
    corr(pressure_hpa, wind_speed_u_ms) AS p278,
    corr(pressure_hpa, wind_speed_v_ms) AS p279,
    corr(prob_contrails_percent, relative_humidity_percent) AS p280,
    corr(prob_contrails_percent, specific_humidity_kg_kg) AS p281,
    corr(prob_contrails_percent, temperature_c) AS p282,
    corr(prob_contrails_percent, total_cloud_cover_octas) AS p283,
    corr(prob_contrails_percent, true_airspeed_ms) AS p284,
    corr(prob_contrails_percent, vertical_speed) AS p285,
    corr(prob_contrails_percent, wind_speed_ms) AS p286,
    corr(prob_contrails_percent, wind_speed_u_ms) AS p287,
    corr(prob_contrails_percent, wind_speed_v_ms) AS p288,
    corr(relative_humidity_percent, specific_humidity_kg_kg) AS p289,
    corr(relative_humidity_percent, temperature_c) AS p290,
    corr(relative_humidity_percent, total_cloud_cover_octas) AS p291,
    corr(relative_humidity_percent, true_airspeed_ms) AS p292,
    corr(relative_humidity_percent, vertical_speed) AS p293,
    corr(relative_humidity_percent, wind_speed_ms) AS p294,
    corr(relative_humidity_percent, wind_speed_u_ms) AS p295,
    corr(relative_humidity_percent, wind_speed_v_ms) AS p296,
    corr(specific_humidity_kg_kg, temperature_c) AS p297,
    corr(specific_humidity_kg_kg, total_cloud_cover_octas) AS p298,
    corr(specific_humidity_kg_kg, true_airspeed_ms) AS p299,
    corr(specific_humidity_kg_kg, vertical_speed) AS p300,
    corr(specific_humidity_kg_kg, wind_speed_ms) AS p301,
    corr(specific_humidity_kg_kg, wind_speed_u_ms) AS p302,
    corr(specific_humidity_kg_kg, wind_speed_v_ms) AS p303,
    corr(temperature_c, total_cloud_cover_octas) AS p304,
    corr(temperature_c, true_airspeed_ms) AS p305,
    corr(temperature_c, vertical_speed) AS p306,
    corr(temperature_c, wind_speed_ms) AS p307,
    corr(temperature_c, wind_speed_u_ms) AS p308,
    corr(temperature_c, wind_speed_v_ms) AS p309,
    corr(total_cloud_cover_octas, true_airspeed_ms) AS p310,
    corr(total_cloud_cover_octas, vertical_speed) AS p311,
    corr(total_cloud_cover_octas, wind_speed_ms) AS p312,
    corr(total_cloud_cover_octas, wind_speed_u_ms) AS p313,
    corr(total_cloud_cover_octas, wind_speed_v_ms) AS p314,
    corr(true_airspeed_ms, vertical_speed) AS p315,
    corr(true_airspeed_ms, wind_speed_ms) AS p316,
    corr(true_airspeed_ms, wind_speed_u_ms) AS p317,
    corr(true_airspeed_ms, wind_speed_v_ms) AS p318,
    corr(vertical_speed, wind_speed_ms) AS p319,
    corr(vertical_speed, wind_speed_u_ms) AS p320,
    corr(vertical_speed, wind_speed_v_ms) AS p321,
    corr(wind_speed_ms, wind_speed_u_ms) AS p322,
    corr(wind_speed_ms, wind_speed_v_ms) AS p323,
    corr(wind_speed_u_ms, wind_speed_v_ms) AS p324
    FROM cur),
long AS (
    SELECT 'aircraft_malw_kg' AS column_a, 'aircraft_mtow_kg' AS column_b, p0 AS r FROM r
    UNION ALL
    SELECT 'aircraft_malw_kg' AS column_a, 'altitude' AS column_b, p1 AS r FROM r
    UNION ALL
    SELECT 'aircraft_malw_kg' AS column_a, 'arrival_airport_lat' AS column_b, p2 AS r FROM r
    UNION ALL
    SELECT 'aircraft_malw_kg' AS column_a, 'arrival_airport_long' AS column_b, p3 AS r FROM r
    UNION ALL
    SELECT 'aircraft_malw_kg' AS column_a, 'departure_airport_lat' AS column_b, p4 AS r FROM r
    UNION ALL
    SELECT 'aircraft_malw_kg' AS column_a, 'departure_airport_long' AS column_b, p5 AS r FROM r
    UNION ALL
    SELECT 'aircraft_malw_kg' AS column_a, 'direction' AS column_b, p6 AS r FROM r
    UNION ALL
    SELECT 'aircraft_malw_kg' AS column_a, 'geopotential_height_m' AS column_b, p7 AS r FROM r
    UNION ALL
    SELECT 'aircraft_malw_kg' AS column_a, 'global_radiation_w_m2' AS column_b, p8 AS r FROM r
    UNION ALL
    SELECT 'aircraft_malw_kg' AS column_a, 'high_cloud_cover_octas' AS column_b, p9 AS r FROM r
    UNION ALL
    SELECT 'aircraft_malw_kg' AS column_a, 'horizontal_speed' AS column_b, p10 AS r FROM r
    UNION ALL
    SELECT 'aircraft_malw_kg' AS column_a, 'latitude' AS column_b, p11 AS r FROM r
    UNION ALL
    SELECT 'aircraft_malw_kg' AS column_a, 'longitude' AS column_b, p12 AS r FROM r
    UNION ALL
    SELECT 'aircraft_malw_kg' AS column_a, 'mach_number' AS column_b, p13 AS r FROM r
    UNION ALL
    SELECT 'aircraft_malw_kg' AS column_a, 'pressure_hpa' AS column_b, p14 AS r FROM r
    UNION ALL
    SELECT 'aircraft_malw_kg' AS column_a, 'prob_contrails_percent' AS column_b, p15 AS r FROM r
    UNION ALL
    SELECT 'aircraft_malw_kg' AS column_a, 'relative_humidity_percent' AS column_b, p16 AS r FROM r
    UNION ALL
    SELECT 'aircraft_malw_kg' AS column_a, 'specific_humidity_kg_kg' AS column_b, p17 AS r FROM r
    UNION ALL
    SELECT 'aircraft_malw_kg' AS column_a, 'temperature_c' AS column_b, p18 AS r FROM r
    UNION ALL
    SELECT 'aircraft_malw_kg' AS column_a, 'total_cloud_cover_octas' AS column_b, p19 AS r FROM r
    UNION ALL
    SELECT 'aircraft_malw_kg' AS column_a, 'true_airspeed_ms' AS column_b, p20 AS r FROM r
    UNION ALL
    SELECT 'aircraft_malw_kg' AS column_a, 'vertical_speed' AS column_b, p21 AS r FROM r
    UNION ALL
    SELECT 'aircraft_malw_kg' AS column_a, 'wind_speed_ms' AS column_b, p22 AS r FROM r
    UNION ALL
    SELECT 'aircraft_malw_kg' AS column_a, 'wind_speed_u_ms' AS column_b, p23 AS r FROM r
    UNION ALL
    SELECT 'aircraft_malw_kg' AS column_a, 'wind_speed_v_ms' AS column_b, p24 AS r FROM r
    UNION ALL
    SELECT 'aircraft_mtow_kg' AS column_a, 'altitude' AS column_b, p25 AS r FROM r
    UNION ALL
    SELECT 'aircraft_mtow_kg' AS column_a, 'arrival_airport_lat' AS column_b, p26 AS r FROM r
    UNION ALL
    SELECT 'aircraft_mtow_kg' AS column_a, 'arrival_airport_long' AS column_b, p27 AS r FROM r
    UNION ALL
    SELECT 'aircraft_mtow_kg' AS column_a, 'departure_airport_lat' AS column_b, p28 AS r FROM r
    UNION ALL
    SELECT 'aircraft_mtow_kg' AS column_a, 'departure_airport_long' AS column_b, p29 AS r FROM r
    UNION ALL
    SELECT 'aircraft_mtow_kg' AS column_a, 'direction' AS column_b, p30 AS r FROM r
    UNION ALL
    SELECT 'aircraft_mtow_kg' AS column_a, 'geopotential_height_m' AS column_b, p31 AS r FROM r
    UNION ALL
    SELECT 'aircraft_mtow_kg' AS column_a, 'global_radiation_w_m2' AS column_b, p32 AS r FROM r
    UNION ALL
    SELECT 'aircraft_mtow_kg' AS column_a, 'high_cloud_cover_octas' AS column_b, p33 AS r FROM r
    UNION ALL
    SELECT 'aircraft_mtow_kg' AS column_a, 'horizontal_speed' AS column_b, p34 AS r FROM r
    UNION ALL
    SELECT 'aircraft_mtow_kg' AS column_a, 'latitude' AS column_b, p35 AS r FROM r
    UNION ALL
    SELECT 'aircraft_mtow_kg' AS column_a, 'longitude' AS column_b, p36 AS r FROM r
    UNION ALL
    SELECT 'aircraft_mtow_kg' AS column_a, 'mach_number' AS column_b, p37 AS r FROM r
    UNION ALL
    SELECT 'aircraft_mtow_kg' AS column_a, 'pressure_hpa' AS column_b, p38 AS r FROM r
    UNION ALL
    SELECT 'aircraft_mtow_kg' AS column_a, 'prob_contrails_percent' AS column_b, p39 AS r FROM r
    UNION ALL
    SELECT 'aircraft_mtow_kg' AS column_a, 'relative_humidity_percent' AS column_b, p40 AS r FROM r
    UNION ALL
    SELECT 'aircraft_mtow_kg' AS column_a, 'specific_humidity_kg_kg' AS column_b, p41 AS r FROM r
    UNION ALL
    SELECT 'aircraft_mtow_kg' AS column_a, 'temperature_c' AS column_b, p42 AS r FROM r
    UNION ALL
    SELECT 'aircraft_mtow_kg' AS column_a, 'total_cloud_cover_octas' AS column_b, p43 AS r FROM r
    UNION ALL
    SELECT 'aircraft_mtow_kg' AS column_a, 'true_airspeed_ms' AS column_b, p44 AS r FROM r
    UNION ALL
    SELECT 'aircraft_mtow_kg' AS column_a, 'vertical_speed' AS column_b, p45 AS r FROM r
    UNION ALL
    SELECT 'aircraft_mtow_kg' AS column_a, 'wind_speed_ms' AS column_b, p46 AS r FROM r
    UNION ALL
    SELECT 'aircraft_mtow_kg' AS column_a, 'wind_speed_u_ms' AS column_b, p47 AS r FROM r
    UNION ALL
    SELECT 'aircraft_mtow_kg' AS column_a, 'wind_speed_v_ms' AS column_b, p48 AS r FROM r
    UNION ALL
    SELECT 'altitude' AS column_a, 'arrival_airport_lat' AS column_b, p49 AS r FROM r
    UNION ALL
    SELECT 'altitude' AS column_a, 'arrival_airport_long' AS column_b, p50 AS r FROM r
    UNION ALL
    SELECT 'altitude' AS column_a, 'departure_airport_lat' AS column_b, p51 AS r FROM r
    UNION ALL
    SELECT 'altitude' AS column_a, 'departure_airport_long' AS column_b, p52 AS r FROM r
    UNION ALL
    SELECT 'altitude' AS column_a, 'direction' AS column_b, p53 AS r FROM r
    UNION ALL
    SELECT 'altitude' AS column_a, 'geopotential_height_m' AS column_b, p54 AS r FROM r
    UNION ALL
    SELECT 'altitude' AS column_a, 'global_radiation_w_m2' AS column_b, p55 AS r FROM r
    UNION ALL
    SELECT 'altitude' AS column_a, 'high_cloud_cover_octas' AS column_b, p56 AS r FROM r
    UNION ALL
    SELECT 'altitude' AS column_a, 'horizontal_speed' AS column_b, p57 AS r FROM r
    UNION ALL
    SELECT 'altitude' AS column_a, 'latitude' AS column_b, p58 AS r FROM r
    UNION ALL
    SELECT 'altitude' AS column_a, 'longitude' AS column_b, p59 AS r FROM r
    UNION ALL
    SELECT 'altitude' AS column_a, 'mach_number' AS column_b, p60 AS r FROM r
    UNION ALL
    SELECT 'altitude' AS column_a, 'pressure_hpa' AS column_b, p61 AS r FROM r
    UNION ALL
    SELECT 'altitude' AS column_a, 'prob_contrails_percent' AS column_b, p62 AS r FROM r
    UNION ALL
    SELECT 'altitude' AS column_a, 'relative_humidity_percent' AS column_b, p63 AS r FROM r
    UNION ALL
    SELECT 'altitude' AS column_a, 'specific_humidity_kg_kg' AS column_b, p64 AS r FROM r
    UNION ALL
    SELECT 'altitude' AS column_a, 'temperature_c' AS column_b, p65 AS r FROM r
    UNION ALL
    SELECT 'altitude' AS column_a, 'total_cloud_cover_octas' AS column_b, p66 AS r FROM r
    UNION ALL
    SELECT 'altitude' AS column_a, 'true_airspeed_ms' AS column_b, p67 AS r FROM r
    UNION ALL
    SELECT 'altitude' AS column_a, 'vertical_speed' AS column_b, p68 AS r FROM r
    UNION ALL
    SELECT 'altitude' AS column_a, 'wind_speed_ms' AS column_b, p69 AS r FROM r
    UNION ALL
    SELECT 'altitude' AS column_a, 'wind_speed_u_ms' AS column_b, p70 AS r FROM r
    UNION ALL
    SELECT 'altitude' AS column_a, 'wind_speed_v_ms' AS column_b, p71 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_lat' AS column_a, 'arrival_airport_long' AS column_b, p72 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_lat' AS column_a, 'departure_airport_lat' AS column_b, p73 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_lat' AS column_a, 'departure_airport_long' AS column_b, p74 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_lat' AS column_a, 'direction' AS column_b, p75 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_lat' AS column_a, 'geopotential_height_m' AS column_b, p76 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_lat' AS column_a, 'global_radiation_w_m2' AS column_b, p77 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_lat' AS column_a, 'high_cloud_cover_octas' AS column_b, p78 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_lat' AS column_a, 'horizontal_speed' AS column_b, p79 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_lat' AS column_a, 'latitude' AS column_b, p80 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_lat' AS column_a, 'longitude' AS column_b, p81 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_lat' AS column_a, 'mach_number' AS column_b, p82 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_lat' AS column_a, 'pressure_hpa' AS column_b, p83 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_lat' AS column_a, 'prob_contrails_percent' AS column_b, p84 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_lat' AS column_a, 'relative_humidity_percent' AS column_b, p85 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_lat' AS column_a, 'specific_humidity_kg_kg' AS column_b, p86 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_lat' AS column_a, 'temperature_c' AS column_b, p87 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_lat' AS column_a, 'total_cloud_cover_octas' AS column_b, p88 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_lat' AS column_a, 'true_airspeed_ms' AS column_b, p89 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_lat' AS column_a, 'vertical_speed' AS column_b, p90 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_lat' AS column_a, 'wind_speed_ms' AS column_b, p91 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_lat' AS column_a, 'wind_speed_u_ms' AS column_b, p92 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_lat' AS column_a, 'wind_speed_v_ms' AS column_b, p93 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_long' AS column_a, 'departure_airport_lat' AS column_b, p94 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_long' AS column_a, 'departure_airport_long' AS column_b, p95 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_long' AS column_a, 'direction' AS column_b, p96 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_long' AS column_a, 'geopotential_height_m' AS column_b, p97 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_long' AS column_a, 'global_radiation_w_m2' AS column_b, p98 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_long' AS column_a, 'high_cloud_cover_octas' AS column_b, p99 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_long' AS column_a, 'horizontal_speed' AS column_b, p100 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_long' AS column_a, 'latitude' AS column_b, p101 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_long' AS column_a, 'longitude' AS column_b, p102 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_long' AS column_a, 'mach_number' AS column_b, p103 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_long' AS column_a, 'pressure_hpa' AS column_b, p104 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_long' AS column_a, 'prob_contrails_percent' AS column_b, p105 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_long' AS column_a, 'relative_humidity_percent' AS column_b, p106 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_long' AS column_a, 'specific_humidity_kg_kg' AS column_b, p107 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_long' AS column_a, 'temperature_c' AS column_b, p108 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_long' AS column_a, 'total_cloud_cover_octas' AS column_b, p109 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_long' AS column_a, 'true_airspeed_ms' AS column_b, p110 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_long' AS column_a, 'vertical_speed' AS column_b, p111 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_long' AS column_a, 'wind_speed_ms' AS column_b, p112 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_long' AS column_a, 'wind_speed_u_ms' AS column_b, p113 AS r FROM r
    UNION ALL
    SELECT 'arrival_airport_long' AS column_a, 'wind_speed_v_ms' AS column_b, p114 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_lat' AS column_a, 'departure_airport_long' AS column_b, p115 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_lat' AS column_a, 'direction' AS column_b, p116 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_lat' AS column_a, 'geopotential_height_m' AS column_b, p117 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_lat' AS column_a, 'global_radiation_w_m2' AS column_b, p118 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_lat' AS column_a, 'high_cloud_cover_octas' AS column_b, p119 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_lat' AS column_a, 'horizontal_speed' AS column_b, p120 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_lat' AS column_a, 'latitude' AS column_b, p121 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_lat' AS column_a, 'longitude' AS column_b, p122 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_lat' AS column_a, 'mach_number' AS column_b, p123 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_lat' AS column_a, 'pressure_hpa' AS column_b, p124 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_lat' AS column_a, 'prob_contrails_percent' AS column_b, p125 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_lat' AS column_a, 'relative_humidity_percent' AS column_b, p126 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_lat' AS column_a, 'specific_humidity_kg_kg' AS column_b, p127 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_lat' AS column_a, 'temperature_c' AS column_b, p128 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_lat' AS column_a, 'total_cloud_cover_octas' AS column_b, p129 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_lat' AS column_a, 'true_airspeed_ms' AS column_b, p130 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_lat' AS column_a, 'vertical_speed' AS column_b, p131 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_lat' AS column_a, 'wind_speed_ms' AS column_b, p132 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_lat' AS column_a, 'wind_speed_u_ms' AS column_b, p133 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_lat' AS column_a, 'wind_speed_v_ms' AS column_b, p134 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_long' AS column_a, 'direction' AS column_b, p135 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_long' AS column_a, 'geopotential_height_m' AS column_b, p136 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_long' AS column_a, 'global_radiation_w_m2' AS column_b, p137 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_long' AS column_a, 'high_cloud_cover_octas' AS column_b, p138 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_long' AS column_a, 'horizontal_speed' AS column_b, p139 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_long' AS column_a, 'latitude' AS column_b, p140 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_long' AS column_a, 'longitude' AS column_b, p141 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_long' AS column_a, 'mach_number' AS column_b, p142 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_long' AS column_a, 'pressure_hpa' AS column_b, p143 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_long' AS column_a, 'prob_contrails_percent' AS column_b, p144 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_long' AS column_a, 'relative_humidity_percent' AS column_b, p145 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_long' AS column_a, 'specific_humidity_kg_kg' AS column_b, p146 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_long' AS column_a, 'temperature_c' AS column_b, p147 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_long' AS column_a, 'total_cloud_cover_octas' AS column_b, p148 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_long' AS column_a, 'true_airspeed_ms' AS column_b, p149 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_long' AS column_a, 'vertical_speed' AS column_b, p150 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_long' AS column_a, 'wind_speed_ms' AS column_b, p151 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_long' AS column_a, 'wind_speed_u_ms' AS column_b, p152 AS r FROM r
    UNION ALL
    SELECT 'departure_airport_long' AS column_a, 'wind_speed_v_ms' AS column_b, p153 AS r FROM r
    UNION ALL
    SELECT 'direction' AS column_a, 'geopotential_height_m' AS column_b, p154 AS r FROM r
    UNION ALL
    SELECT 'direction' AS column_a, 'global_radiation_w_m2' AS column_b, p155 AS r FROM r
    UNION ALL
    SELECT 'direction' AS column_a, 'high_cloud_cover_octas' AS column_b, p156 AS r FROM r
    UNION ALL
    SELECT 'direction' AS column_a, 'horizontal_speed' AS column_b, p157 AS r FROM r
    UNION ALL
    SELECT 'direction' AS column_a, 'latitude' AS column_b, p158 AS r FROM r
    UNION ALL
    SELECT 'direction' AS column_a, 'longitude' AS column_b, p159 AS r FROM r
    UNION ALL
    SELECT 'direction' AS column_a, 'mach_number' AS column_b, p160 AS r FROM r
    UNION ALL
    SELECT 'direction' AS column_a, 'pressure_hpa' AS column_b, p161 AS r FROM r
    UNION ALL
    SELECT 'direction' AS column_a, 'prob_contrails_percent' AS column_b, p162 AS r FROM r
    UNION ALL
    SELECT 'direction' AS column_a, 'relative_humidity_percent' AS column_b, p163 AS r FROM r
    UNION ALL
    SELECT 'direction' AS column_a, 'specific_humidity_kg_kg' AS column_b, p164 AS r FROM r
    UNION ALL
    SELECT 'direction' AS column_a, 'temperature_c' AS column_b, p165 AS r FROM r
    UNION ALL
    SELECT 'direction' AS column_a, 'total_cloud_cover_octas' AS column_b, p166 AS r FROM r
    UNION ALL
    SELECT 'direction' AS column_a, 'true_airspeed_ms' AS column_b, p167 AS r FROM r
    UNION ALL
    SELECT 'direction' AS column_a, 'vertical_speed' AS column_b, p168 AS r FROM r
    UNION ALL
    SELECT 'direction' AS column_a, 'wind_speed_ms' AS column_b, p169 AS r FROM r
    UNION ALL
    SELECT 'direction' AS column_a, 'wind_speed_u_ms' AS column_b, p170 AS r FROM r
    UNION ALL
    SELECT 'direction' AS column_a, 'wind_speed_v_ms' AS column_b, p171 AS r FROM r
    UNION ALL
    SELECT 'geopotential_height_m' AS column_a, 'global_radiation_w_m2' AS column_b, p172 AS r FROM r
    UNION ALL
    SELECT 'geopotential_height_m' AS column_a, 'high_cloud_cover_octas' AS column_b, p173 AS r FROM r
    UNION ALL
    SELECT 'geopotential_height_m' AS column_a, 'horizontal_speed' AS column_b, p174 AS r FROM r
    UNION ALL
    SELECT 'geopotential_height_m' AS column_a, 'latitude' AS column_b, p175 AS r FROM r
    UNION ALL
    SELECT 'geopotential_height_m' AS column_a, 'longitude' AS column_b, p176 AS r FROM r
    UNION ALL
    SELECT 'geopotential_height_m' AS column_a, 'mach_number' AS column_b, p177 AS r FROM r
    UNION ALL
    SELECT 'geopotential_height_m' AS column_a, 'pressure_hpa' AS column_b, p178 AS r FROM r
    UNION ALL
    SELECT 'geopotential_height_m' AS column_a, 'prob_contrails_percent' AS column_b, p179 AS r FROM r
    UNION ALL
    SELECT 'geopotential_height_m' AS column_a, 'relative_humidity_percent' AS column_b, p180 AS r FROM r
    UNION ALL
    SELECT 'geopotential_height_m' AS column_a, 'specific_humidity_kg_kg' AS column_b, p181 AS r FROM r
    UNION ALL
    SELECT 'geopotential_height_m' AS column_a, 'temperature_c' AS column_b, p182 AS r FROM r
    UNION ALL
    SELECT 'geopotential_height_m' AS column_a, 'total_cloud_cover_octas' AS column_b, p183 AS r FROM r
    UNION ALL
    SELECT 'geopotential_height_m' AS column_a, 'true_airspeed_ms' AS column_b, p184 AS r FROM r
    UNION ALL
    SELECT 'geopotential_height_m' AS column_a, 'vertical_speed' AS column_b, p185 AS r FROM r
    UNION ALL
    SELECT 'geopotential_height_m' AS column_a, 'wind_speed_ms' AS column_b, p186 AS r FROM r
    UNION ALL
    SELECT 'geopotential_height_m' AS column_a, 'wind_speed_u_ms' AS column_b, p187 AS r FROM r
    UNION ALL
    SELECT 'geopotential_height_m' AS column_a, 'wind_speed_v_ms' AS column_b, p188 AS r FROM r
    UNION ALL
    SELECT 'global_radiation_w_m2' AS column_a, 'high_cloud_cover_octas' AS column_b, p189 AS r FROM r
    UNION ALL
    SELECT 'global_radiation_w_m2' AS column_a, 'horizontal_speed' AS column_b, p190 AS r FROM r
    UNION ALL
    SELECT 'global_radiation_w_m2' AS column_a, 'latitude' AS column_b, p191 AS r FROM r
    UNION ALL
    SELECT 'global_radiation_w_m2' AS column_a, 'longitude' AS column_b, p192 AS r FROM r
    UNION ALL
    SELECT 'global_radiation_w_m2' AS column_a, 'mach_number' AS column_b, p193 AS r FROM r
    UNION ALL
    SELECT 'global_radiation_w_m2' AS column_a, 'pressure_hpa' AS column_b, p194 AS r FROM r
    UNION ALL
    SELECT 'global_radiation_w_m2' AS column_a, 'prob_contrails_percent' AS column_b, p195 AS r FROM r
    UNION ALL
    SELECT 'global_radiation_w_m2' AS column_a, 'relative_humidity_percent' AS column_b, p196 AS r FROM r
    UNION ALL
    SELECT 'global_radiation_w_m2' AS column_a, 'specific_humidity_kg_kg' AS column_b, p197 AS r FROM r
    UNION ALL
    SELECT 'global_radiation_w_m2' AS column_a, 'temperature_c' AS column_b, p198 AS r FROM r
    UNION ALL
    SELECT 'global_radiation_w_m2' AS column_a, 'total_cloud_cover_octas' AS column_b, p199 AS r FROM r
    UNION ALL
    SELECT 'global_radiation_w_m2' AS column_a, 'true_airspeed_ms' AS column_b, p200 AS r FROM r
    UNION ALL
    SELECT 'global_radiation_w_m2' AS column_a, 'vertical_speed' AS column_b, p201 AS r FROM r
    UNION ALL
    SELECT 'global_radiation_w_m2' AS column_a, 'wind_speed_ms' AS column_b, p202 AS r FROM r
    UNION ALL
    SELECT 'global_radiation_w_m2' AS column_a, 'wind_speed_u_ms' AS column_b, p203 AS r FROM r
    UNION ALL
    SELECT 'global_radiation_w_m2' AS column_a, 'wind_speed_v_ms' AS column_b, p204 AS r FROM r
    UNION ALL
    SELECT 'high_cloud_cover_octas' AS column_a, 'horizontal_speed' AS column_b, p205 AS r FROM r
    UNION ALL
    SELECT 'high_cloud_cover_octas' AS column_a, 'latitude' AS column_b, p206 AS r FROM r
    UNION ALL
    SELECT 'high_cloud_cover_octas' AS column_a, 'longitude' AS column_b, p207 AS r FROM r
    UNION ALL
    SELECT 'high_cloud_cover_octas' AS column_a, 'mach_number' AS column_b, p208 AS r FROM r
    UNION ALL
    SELECT 'high_cloud_cover_octas' AS column_a, 'pressure_hpa' AS column_b, p209 AS r FROM r
    UNION ALL
    SELECT 'high_cloud_cover_octas' AS column_a, 'prob_contrails_percent' AS column_b, p210 AS r FROM r
    UNION ALL
    SELECT 'high_cloud_cover_octas' AS column_a, 'relative_humidity_percent' AS column_b, p211 AS r FROM r
    UNION ALL
    SELECT 'high_cloud_cover_octas' AS column_a, 'specific_humidity_kg_kg' AS column_b, p212 AS r FROM r
    UNION ALL
    SELECT 'high_cloud_cover_octas' AS column_a, 'temperature_c' AS column_b, p213 AS r FROM r
    UNION ALL
    SELECT 'high_cloud_cover_octas' AS column_a, 'total_cloud_cover_octas' AS column_b, p214 AS r FROM r
    UNION ALL
    SELECT 'high_cloud_cover_octas' AS column_a, 'true_airspeed_ms' AS column_b, p215 AS r FROM r
    UNION ALL
    SELECT 'high_cloud_cover_octas' AS column_a, 'vertical_speed' AS column_b, p216 AS r FROM r
    UNION ALL
    SELECT 'high_cloud_cover_octas' AS column_a, 'wind_speed_ms' AS column_b, p217 AS r FROM r
    UNION ALL
    SELECT 'high_cloud_cover_octas' AS column_a, 'wind_speed_u_ms' AS column_b, p218 AS r FROM r
    UNION ALL
    SELECT 'high_cloud_cover_octas' AS column_a, 'wind_speed_v_ms' AS column_b, p219 AS r FROM r
    UNION ALL
    SELECT 'horizontal_speed' AS column_a, 'latitude' AS column_b, p220 AS r FROM r
    UNION ALL
    SELECT 'horizontal_speed' AS column_a, 'longitude' AS column_b, p221 AS r FROM r
    UNION ALL
    SELECT 'horizontal_speed' AS column_a, 'mach_number' AS column_b, p222 AS r FROM r
    UNION ALL
    SELECT 'horizontal_speed' AS column_a, 'pressure_hpa' AS column_b, p223 AS r FROM r
    UNION ALL
    SELECT 'horizontal_speed' AS column_a, 'prob_contrails_percent' AS column_b, p224 AS r FROM r
    UNION ALL
    SELECT 'horizontal_speed' AS column_a, 'relative_humidity_percent' AS column_b, p225 AS r FROM r
    UNION ALL
    SELECT 'horizontal_speed' AS column_a, 'specific_humidity_kg_kg' AS column_b, p226 AS r FROM r
    UNION ALL
    SELECT 'horizontal_speed' AS column_a, 'temperature_c' AS column_b, p227 AS r FROM r
    UNION ALL
    SELECT 'horizontal_speed' AS column_a, 'total_cloud_cover_octas' AS column_b, p228 AS r FROM r
    UNION ALL
    SELECT 'horizontal_speed' AS column_a, 'true_airspeed_ms' AS column_b, p229 AS r FROM r
    UNION ALL
    SELECT 'horizontal_speed' AS column_a, 'vertical_speed' AS column_b, p230 AS r FROM r
    UNION ALL
    SELECT 'horizontal_speed' AS column_a, 'wind_speed_ms' AS column_b, p231 AS r FROM r
    UNION ALL
    SELECT 'horizontal_speed' AS column_a, 'wind_speed_u_ms' AS column_b, p232 AS r FROM r
    UNION ALL
    SELECT 'horizontal_speed' AS column_a, 'wind_speed_v_ms' AS column_b, p233 AS r FROM r
    UNION ALL
    SELECT 'latitude' AS column_a, 'longitude' AS column_b, p234 AS r FROM r
    UNION ALL
    SELECT 'latitude' AS column_a, 'mach_number' AS column_b, p235 AS r FROM r
    UNION ALL
    SELECT 'latitude' AS column_a, 'pressure_hpa' AS column_b, p236 AS r FROM r
    UNION ALL
    SELECT 'latitude' AS column_a, 'prob_contrails_percent' AS column_b, p237 AS r FROM r
    UNION ALL
    SELECT 'latitude' AS column_a, 'relative_humidity_percent' AS column_b, p238 AS r FROM r
    UNION ALL
    SELECT 'latitude' AS column_a, 'specific_humidity_kg_kg' AS column_b, p239 AS r FROM r
    UNION ALL
    SELECT 'latitude' AS column_a, 'temperature_c' AS column_b, p240 AS r FROM r
    UNION ALL
    SELECT 'latitude' AS column_a, 'total_cloud_cover_octas' AS column_b, p241 AS r FROM r
    UNION ALL
    SELECT 'latitude' AS column_a, 'true_airspeed_ms' AS column_b, p242 AS r FROM r
    UNION ALL
    SELECT 'latitude' AS column_a, 'vertical_speed' AS column_b, p243 AS r FROM r
    UNION ALL
    SELECT 'latitude' AS column_a, 'wind_speed_ms' AS column_b, p244 AS r FROM r
    UNION ALL
    SELECT 'latitude' AS column_a, 'wind_speed_u_ms' AS column_b, p245 AS r FROM r
    UNION ALL
    SELECT 'latitude' AS column_a, 'wind_speed_v_ms' AS column_b, p246 AS r FROM r
    UNION ALL
    SELECT 'longitude' AS column_a, 'mach_number' AS column_b, p247 AS r FROM r
    UNION ALL
    SELECT 'longitude' AS column_a, 'pressure_hpa' AS column_b, p248 AS r FROM r
    UNION ALL
    SELECT 'longitude' AS column_a, 'prob_contrails_percent' AS column_b, p249 AS r FROM r
    UNION ALL
    SELECT 'longitude' AS column_a, 'relative_humidity_percent' AS column_b, p250 AS r FROM r
    UNION ALL
    SELECT 'longitude' AS column_a, 'specific_humidity_kg_kg' AS column_b, p251 AS r FROM r
    UNION ALL
    SELECT 'longitude' AS column_a, 'temperature_c' AS column_b, p252 AS r FROM r
    UNION ALL
    SELECT 'longitude' AS column_a, 'total_cloud_cover_octas' AS column_b, p253 AS r FROM r
    UNION ALL
    SELECT 'longitude' AS column_a, 'true_airspeed_ms' AS column_b, p254 AS r FROM r
    UNION ALL
    SELECT 'longitude' AS column_a, 'vertical_speed' AS column_b, p255 AS r FROM r
    UNION ALL
    SELECT 'longitude' AS column_a, 'wind_speed_ms' AS column_b, p256 AS r FROM r
    UNION ALL
    SELECT 'longitude' AS column_a, 'wind_speed_u_ms' AS column_b, p257 AS r FROM r
    UNION ALL
    SELECT 'longitude' AS column_a, 'wind_speed_v_ms' AS column_b, p258 AS r FROM r
    UNION ALL
    SELECT 'mach_number' AS column_a, 'pressure_hpa' AS column_b, p259 AS r FROM r
    UNION ALL
    SELECT 'mach_number' AS column_a, 'prob_contrails_percent' AS column_b, p260 AS r FROM r
    UNION ALL
    SELECT 'mach_number' AS column_a, 'relative_humidity_percent' AS column_b, p261 AS r FROM r
    UNION ALL
    SELECT 'mach_number' AS column_a, 'specific_humidity_kg_kg' AS column_b, p262 AS r FROM r
    UNION ALL
    SELECT 'mach_number' AS column_a, 'temperature_c' AS column_b, p263 AS r FROM r
    UNION ALL
    SELECT 'mach_number' AS column_a, 'total_cloud_cover_octas' AS column_b, p264 AS r FROM r
    UNION ALL
    SELECT 'mach_number' AS column_a, 'true_airspeed_ms' AS column_b, p265 AS r FROM r
    UNION ALL
    SELECT 'mach_number' AS column_a, 'vertical_speed' AS column_b, p266 AS r FROM r
    UNION ALL
    SELECT 'mach_number' AS column_a, 'wind_speed_ms' AS column_b, p267 AS r FROM r
    UNION ALL
    SELECT 'mach_number' AS column_a, 'wind_speed_u_ms' AS column_b, p268 AS r FROM r
    UNION ALL
    SELECT 'mach_number' AS column_a, 'wind_speed_v_ms' AS column_b, p269 AS r FROM r
    UNION ALL
    SELECT 'pressure_hpa' AS column_a, 'prob_contrails_percent' AS column_b, p270 AS r FROM r
    UNION ALL
    SELECT 'pressure_hpa' AS column_a, 'relative_humidity_percent' AS column_b, p271 AS r FROM r
    UNION ALL
    SELECT 'pressure_hpa' AS column_a, 'specific_humidity_kg_kg' AS column_b, p272 AS r FROM r
    UNION ALL
    SELECT 'pressure_hpa' AS column_a, 'temperature_c' AS column_b, p273 AS r FROM r
    UNION ALL
    SELECT 'pressure_hpa' AS column_a, 'total_cloud_cover_octas' AS column_b, p274 AS r FROM r
    UNION ALL
    SELECT 'pressure_hpa' AS column_a, 'true_airspeed_ms' AS column_b, p275 AS r FROM r
    UNION ALL
    SELECT 'pressure_hpa' AS column_a, 'vertical_speed' AS column_b, p276 AS r FROM r
    UNION ALL
    SELECT 'pressure_hpa' AS column_a, 'wind_speed_ms' AS column_b, p277 AS r FROM r
    UNION ALL
    SELECT 'pressure_hpa' AS column_a, 'wind_speed_u_ms' AS column_b, p278 AS r FROM r
    UNION ALL
    SELECT 'pressure_hpa' AS column_a, 'wind_speed_v_ms' AS column_b, p279 AS r FROM r
    UNION ALL
    SELECT 'prob_contrails_percent' AS column_a, 'relative_humidity_percent' AS column_b, p280 AS r FROM r
    UNION ALL
    SELECT 'prob_contrails_percent' AS column_a, 'specific_humidity_kg_kg' AS column_b, p281 AS r FROM r
    UNION ALL
    SELECT 'prob_contrails_percent' AS column_a, 'temperature_c' AS column_b, p282 AS r FROM r
    UNION ALL
    SELECT 'prob_contrails_percent' AS column_a, 'total_cloud_cover_octas' AS column_b, p283 AS r FROM r
    UNION ALL
    SELECT 'prob_contrails_percent' AS column_a, 'true_airspeed_ms' AS column_b, p284 AS r FROM r
    UNION ALL
    SELECT 'prob_contrails_percent' AS column_a, 'vertical_speed' AS column_b, p285 AS r FROM r
    UNION ALL
    SELECT 'prob_contrails_percent' AS column_a, 'wind_speed_ms' AS column_b, p286 AS r FROM r
    UNION ALL
    SELECT 'prob_contrails_percent' AS column_a, 'wind_speed_u_ms' AS column_b, p287 AS r FROM r
    UNION ALL
    SELECT 'prob_contrails_percent' AS column_a, 'wind_speed_v_ms' AS column_b, p288 AS r FROM r
    UNION ALL
    SELECT 'relative_humidity_percent' AS column_a, 'specific_humidity_kg_kg' AS column_b, p289 AS r FROM r
    UNION ALL
    SELECT 'relative_humidity_percent' AS column_a, 'temperature_c' AS column_b, p290 AS r FROM r
    UNION ALL
    SELECT 'relative_humidity_percent' AS column_a, 'total_cloud_cover_octas' AS column_b, p291 AS r FROM r
    UNION ALL
    SELECT 'relative_humidity_percent' AS column_a, 'true_airspeed_ms' AS column_b, p292 AS r FROM r
    UNION ALL
    SELECT 'relative_humidity_percent' AS column_a, 'vertical_speed' AS column_b, p293 AS r FROM r
    UNION ALL
    SELECT 'relative_humidity_percent' AS column_a, 'wind_speed_ms' AS column_b, p294 AS r FROM r
    UNION ALL
    SELECT 'relative_humidity_percent' AS column_a, 'wind_speed_u_ms' AS column_b, p295 AS r FROM r
    UNION ALL
    SELECT 'relative_humidity_percent' AS column_a, 'wind_speed_v_ms' AS column_b, p296 AS r FROM r
    UNION ALL
    SELECT 'specific_humidity_kg_kg' AS column_a, 'temperature_c' AS column_b, p297 AS r FROM r
    UNION ALL
    SELECT 'specific_humidity_kg_kg' AS column_a, 'total_cloud_cover_octas' AS column_b, p298 AS r FROM r
    UNION ALL
    SELECT 'specific_humidity_kg_kg' AS column_a, 'true_airspeed_ms' AS column_b, p299 AS r FROM r
    UNION ALL
    SELECT 'specific_humidity_kg_kg' AS column_a, 'vertical_speed' AS column_b, p300 AS r FROM r
    UNION ALL
    SELECT 'specific_humidity_kg_kg' AS column_a, 'wind_speed_ms' AS column_b, p301 AS r FROM r
    UNION ALL
    SELECT 'specific_humidity_kg_kg' AS column_a, 'wind_speed_u_ms' AS column_b, p302 AS r FROM r
    UNION ALL
    SELECT 'specific_humidity_kg_kg' AS column_a, 'wind_speed_v_ms' AS column_b, p303 AS r FROM r
    UNION ALL
    SELECT 'temperature_c' AS column_a, 'total_cloud_cover_octas' AS column_b, p304 AS r FROM r
    UNION ALL
    SELECT 'temperature_c' AS column_a, 'true_airspeed_ms' AS column_b, p305 AS r FROM r
    UNION ALL
    SELECT 'temperature_c' AS column_a, 'vertical_speed' AS column_b, p306 AS r FROM r
    UNION ALL
    SELECT 'temperature_c' AS column_a, 'wind_speed_ms' AS column_b, p307 AS r FROM r
    UNION ALL
    SELECT 'temperature_c' AS column_a, 'wind_speed_u_ms' AS column_b, p308 AS r FROM r
    UNION ALL
    SELECT 'temperature_c' AS column_a, 'wind_speed_v_ms' AS column_b, p309 AS r FROM r
    UNION ALL
    SELECT 'total_cloud_cover_octas' AS column_a, 'true_airspeed_ms' AS column_b, p310 AS r FROM r
    UNION ALL
    SELECT 'total_cloud_cover_octas' AS column_a, 'vertical_speed' AS column_b, p311 AS r FROM r
    UNION ALL
    SELECT 'total_cloud_cover_octas' AS column_a, 'wind_speed_ms' AS column_b, p312 AS r FROM r
    UNION ALL
    SELECT 'total_cloud_cover_octas' AS column_a, 'wind_speed_u_ms' AS column_b, p313 AS r FROM r
    UNION ALL
    SELECT 'total_cloud_cover_octas' AS column_a, 'wind_speed_v_ms' AS column_b, p314 AS r FROM r
    UNION ALL
    SELECT 'true_airspeed_ms' AS column_a, 'vertical_speed' AS column_b, p315 AS r FROM r
    UNION ALL
    SELECT 'true_airspeed_ms' AS column_a, 'wind_speed_ms' AS column_b, p316 AS r FROM r
    UNION ALL
    SELECT 'true_airspeed_ms' AS column_a, 'wind_speed_u_ms' AS column_b, p317 AS r FROM r
    UNION ALL
    SELECT 'true_airspeed_ms' AS column_a, 'wind_speed_v_ms' AS column_b, p318 AS r FROM r
    UNION ALL
    SELECT 'vertical_speed' AS column_a, 'wind_speed_ms' AS column_b, p319 AS r FROM r
    UNION ALL
    SELECT 'vertical_speed' AS column_a, 'wind_speed_u_ms' AS column_b, p320 AS r FROM r
    UNION ALL
    SELECT 'vertical_speed' AS column_a, 'wind_speed_v_ms' AS column_b, p321 AS r FROM r
    UNION ALL
    SELECT 'wind_speed_ms' AS column_a, 'wind_speed_u_ms' AS column_b, p322 AS r FROM r
    UNION ALL
    SELECT 'wind_speed_ms' AS column_a, 'wind_speed_v_ms' AS column_b, p323 AS r FROM r
    UNION ALL
    SELECT 'wind_speed_u_ms' AS column_a, 'wind_speed_v_ms' AS column_b, p324 AS r FROM r
)
SELECT * FROM long WHERE r IS NOT NULL AND NOT isnan(r) AND abs(r) >= 0.7

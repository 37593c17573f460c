"""Schemas and column lists shared by all jobs."""

from pyspark.sql import types as T

# Raw feed record: eight nested groups plus the status text.
CODE_PAIR = T.StructType([
    T.StructField("icaoCode", T.StringType()),
    T.StructField("iataCode", T.StringType()),
])

RAW_FEED = T.StructType([
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("system", T.StructType([T.StructField("updated", T.LongType())])),
    T.StructField("departure", CODE_PAIR),
    T.StructField("arrival", CODE_PAIR),
    T.StructField("airline", CODE_PAIR),
    T.StructField("aircraft", CODE_PAIR),
    T.StructField("flight", T.StructType([
        T.StructField("number", T.StringType()),
        T.StructField("iataNumber", T.StringType()),
        T.StructField("icaoNumber", T.StringType()),
    ])),
    T.StructField("geography", T.StructType([
        T.StructField("altitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("direction", T.DoubleType()),
    ])),
    T.StructField("speed", T.StructType([
        T.StructField("horizontal", T.DoubleType()),
        T.StructField("vspeed", T.DoubleType()),
        T.StructField("isGround", T.IntegerType()),
    ])),
    T.StructField("status", T.StringType()),
])

S, D, I, L, B = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.BooleanType()

# The 36 fields of a flight message, in message order.
FLIGHT_FIELDS = [
    ("aircraft_iata_code", S), ("aircraft_icao_code", S), ("aircraft_engine_class", S),
    ("aircraft_mtow_kg", D), ("aircraft_malw_kg", D), ("aircraft_num_engines", I),
    ("airline_iata_code", S), ("airline_icao_code", S), ("airline_name", S),
    ("altitude", D), ("flight_level", S),
    ("arrival_airport_iata", S), ("arrival_airport_icao", S),
    ("arrival_airport_lat", D), ("arrival_airport_long", D),
    ("arrival_city", S), ("arrival_country", S),
    ("current_flight_time", L),
    ("departure_airport_iata", S), ("departure_airport_icao", S),
    ("departure_airport_lat", D), ("departure_airport_long", D),
    ("departure_city", S), ("departure_country", S),
    ("direction", D), ("flight_icao_number", S), ("flight_number", S),
    ("flight_id", S), ("flight_status", S), ("horizontal_speed", D),
    ("isGround", B), ("latitude", D), ("longitude", D), ("route", S),
    ("true_airspeed_ms", D), ("vertical_speed", D),
]
FLIGHT_COLUMNS = [n for n, _ in FLIGHT_FIELDS]

# Flight fields a valid message may leave null.
NULLABLE_FLIGHT_FIELDS = {
    "aircraft_engine_class", "aircraft_mtow_kg", "aircraft_malw_kg", "aircraft_num_engines",
    "departure_airport_lat", "departure_airport_long", "arrival_airport_lat", "arrival_airport_long",
}
# Weight fields that also read the text 'unknown' as null.
UNKNOWN_AS_NULL_FIELDS = {"aircraft_mtow_kg", "aircraft_malw_kg"}

# The 12 weather variables, spelled as the weather grid and the weather stage emit them.
WEATHER_FIELDS = [
    "temperature_C", "pressure_hPa", "wind_speed_u_ms", "wind_speed_v_ms", "wind_speed_ms",
    "geopotential_height_m", "relative_humidity_percent", "total_cloud_cover_octas",
    "high_cloud_cover_octas", "specific_humidity_kg_kg", "prob_contrails_percent",
    "global_radiation_W_m2",
]
WEATHER_COLUMNS = [c.lower() for c in WEATHER_FIELDS]

# Feature-group primary key and event-time column.
FEATURE_KEY = ["flight_id", "latitude", "longitude", "current_flight_time", "flight_level"]
EVENT_TIME = "current_flight_time"

# Columns of a stored feature row (lower-case names), after the two bookkeeping columns.
FEATURE_ROW_COLUMNS = [n.lower() for n in FLIGHT_COLUMNS[:-2]] + ["true_airspeed_ms", "vertical_speed",
                                                                 "mach_number"] + WEATHER_COLUMNS

# Static (per-flight) columns of the training series and the moving columns averaged per minute.
STATIC_COLUMNS = [
    "route", "aircraft_type", "aircraft_mtow_kg", "aircraft_malw_kg", "aircraft_engine_class",
    "aircraft_num_engines", "departure_airport_lat", "departure_airport_long",
    "arrival_airport_lat", "arrival_airport_long",
]
MOVING_COLUMNS = [
    "horizontal_speed", "vertical_speed", "mach_number", "true_airspeed_ms", "altitude",
    "latitude", "longitude", "direction",
] + WEATHER_COLUMNS

# 33-column training projection, in order.
TRAINING_COLUMNS = [
    "current_flight_time", "route", "flight_id", "aircraft_type",
    "aircraft_mtow_kg", "aircraft_malw_kg", "aircraft_engine_class", "aircraft_num_engines",
    "departure_airport_lat", "departure_airport_long", "arrival_airport_lat", "arrival_airport_long",
    "horizontal_speed", "vertical_speed", "mach_number", "true_airspeed_ms", "altitude",
    "flight_level", "latitude", "longitude", "direction",
] + WEATHER_COLUMNS

ENGINE_PARAM_COLUMNS = [
    "bypass_ratio", "cruise_thrust", "cruise_sfc",
    "ei_nox_to", "ei_nox_co", "ei_nox_app", "ei_nox_idl",
    "ei_co_to", "ei_co_co", "ei_co_app", "ei_co_idl",
]

AIRPORTS = T.StructType([
    T.StructField("row_no", L), T.StructField("ICAO", S), T.StructField("IATA", S),
    T.StructField("City", S), T.StructField("Country", S),
    T.StructField("Latitude", D), T.StructField("Longitude", D),
])
AIRLINES = T.StructType([
    T.StructField("row_no", L), T.StructField("IATA", S), T.StructField("ICAO", S),
    T.StructField("Name", S),
])
AIRCRAFT_TYPES = T.StructType([
    T.StructField("row_no", L), T.StructField("ICAO_Code", S), T.StructField("MTOW_lb", D),
    T.StructField("MALW_lb", D), T.StructField("Physical_Class_Engine", S),
    T.StructField("Num_Engines", I),
])

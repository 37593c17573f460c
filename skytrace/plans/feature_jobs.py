"""Jobs over stored feature rows (flight positions with weather): keys, labels, physics
columns, splits and summary statistics."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import physics as P
from ..functions.text import route_key
from ..functions.timefn import floor_ts, temporal_columns
from ..operators import enrich, filters, stats
from ..operators.keys import current_rows, latest_by, parse_coordinate
from ..operators.regions import region_extents
from ..operators.weather import clear_levels, coalesce_sources, grid_key_columns, nearest_clear_level, GRID_KEY
from ..sources.tables import cut_lineage, read_table

TRAIN_CUTOFF_S = 1773187200  # 2026-03-11 00:00 UTC
NOW_S = 1773619200  # 2026-03-16 00:00 UTC


def feature_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flight_weather_rows")


def current_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """The current row of every feature key (last write wins)."""
    return current_rows(feature_rows(spark, root))


def allowed_routes_filter(spark: SparkSession, root: str) -> DataFrame:
    rows = feature_rows(spark, root).select("ingest_seq", "route")
    return enrich.allowed_routes(rows, read_table(spark, root, "route_allowlist"))


def snap_weather(spark: SparkSession, root: str) -> DataFrame:
    """Grid key of each feature row and whether the weather grid holds it."""
    rows = feature_rows(spark, root)
    keyed = rows.select("ingest_seq", *grid_key_columns(F.col("altitude"), parse_coordinate("latitude"),
                                                        parse_coordinate("longitude"), F.col("current_flight_time")))
    keys = read_table(spark, root, "weather_grid").select(*GRID_KEY).distinct().withColumn("matched", F.lit(True))
    return (keyed.join(keys, GRID_KEY, "left")
            .select("ingest_seq", "valid_time", "level", "lat_cell", "lon_cell",
                    F.coalesce(F.col("matched"), F.lit(False)).alias("matched")))


def contrail_avoidance_levels(spark: SparkSession, root: str) -> DataFrame:
    """For every current report of a flight that forms contrails, the nearest pressure level at its
    place and time where none are expected. The grid is folded into one list of clear levels per
    point first, so a report meets one row, not every level."""
    rows = current_feature_rows(spark, root).where("prob_contrails_percent >= 50 and not coalesce(isground, false)")
    keyed = rows.select("ingest_seq", "flight_id", "route", *grid_key_columns(F.col("altitude"), parse_coordinate("latitude"),
                                                                              parse_coordinate("longitude"), F.col("current_flight_time")))
    found = keyed.join(clear_levels(read_table(spark, root, "weather_grid")), ["valid_time", "lat_cell", "lon_cell"], "left")
    found = found.withColumn("avoid", nearest_clear_level("clear", "level"))
    return found.select("ingest_seq", "flight_id", "route", "level", F.col("avoid.level").alias("avoid_level"), F.col("avoid.percent").alias("avoid_percent"))


def contrail_regions(spark: SparkSession, root: str) -> DataFrame:
    """Connected regions of air where the weather grid expects contrails, with their extent and the
    number of flights inside."""
    grid = coalesce_sources(read_table(spark, root, "weather_grid"), variables=["prob_contrails_percent"])
    points = cut_lineage(spark, grid.where("prob_contrails_percent >= 50"), "contrail-points")
    rows = current_feature_rows(spark, root).where("not coalesce(isground, false)")
    flights = rows.select("flight_id", *grid_key_columns(F.col("altitude"), parse_coordinate("latitude"), parse_coordinate("longitude"), F.col("current_flight_time")))
    return region_extents(points, flights, "prob_contrails_percent")


def coalesce_weather_sources(spark: SparkSession, root: str) -> DataFrame:
    return coalesce_sources(read_table(spark, root, "weather_grid"))


def atmosphere_columns(spark: SparkSession, root: str) -> DataFrame:
    r = feature_rows(spark, root)
    h = F.col("altitude")
    p = P.altitude_to_pressure(h)
    return r.select(
        "ingest_seq",
        p.alias("pressure_std_hpa"),
        P.altitude_to_pressure_rounded(h).alias("pressure_std_rounded"),
        P.pressure_level(p).alias("pressure_level"),
        P.allowed_altitude(h).alias("allowed_altitude"),
        P.flight_level_request(F.col("flight_level")).alias("fl_request"),
        P.mach(F.col("true_airspeed_ms"), F.col("temperature_c")).alias("mach_calc"),
        P.specific_humidity(F.col("temperature_c"), F.col("relative_humidity_percent"),
                            F.col("pressure_hpa")).alias("specific_humidity_calc"),
        P.wind_speed(F.col("wind_speed_u_ms"), F.col("wind_speed_v_ms")).alias("wind_speed_calc"),
    )


def rh_over_ice(spark: SparkSession, root: str) -> DataFrame:
    r = feature_rows(spark, root)
    return r.select("ingest_seq", P.rh_over_ice(F.col("specific_humidity_kg_kg"), F.col("pressure_hpa"),
                                                F.col("temperature_c")).alias("rh_ice_percent"))


def flight_phase_label(spark: SparkSession, root: str) -> DataFrame:
    r = feature_rows(spark, root)
    return r.select("ingest_seq", P.flight_level_padded(F.col("altitude")).alias("flight_level_padded"),
                    P.flight_phase(F.col("vertical_speed")).alias("flight_phase"),
                    P.contrail_label(F.col("prob_contrails_percent")).alias("contrail_formation"))


def temporal_features(spark: SparkSession, root: str) -> DataFrame:
    r = feature_rows(spark, root)
    return r.select("ingest_seq", *temporal_columns(F.col("current_flight_time")))


def route_minute_label(spark: SparkSession, root: str) -> DataFrame:
    """Per (route, minute): rows, and label 1 only when every row forms contrails."""
    cur = current_feature_rows(spark, root).where(F.col("route").isNotNull())
    lab = P.contrail_label(F.col("prob_contrails_percent"))
    return (cur.groupBy("route", floor_ts(F.col("current_flight_time"), 60).alias("minute"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(lab).cast("int").alias("label")))


def latest_per_route(spark: SparkSession, root: str) -> DataFrame:
    cur = current_feature_rows(spark, root).where(F.col("route").isNotNull())
    return latest_by(cur, ["route"], ["current_flight_time", "ingest_seq"])


def enrich_engine_params(spark: SparkSession, root: str) -> DataFrame:
    types = (feature_rows(spark, root).where(F.col("aircraft_icao_code").isNotNull())
             .select(F.col("aircraft_icao_code").alias("aircraft_type")).distinct())
    out = enrich.enrich_engine_type(types, read_table(spark, root, "aircraft_engines"))
    out = enrich.enrich_engine_characteristics(out, read_table(spark, root, "engine_params"))
    return out


def supported_aircraft(spark: SparkSession, root: str) -> DataFrame:
    return enrich.supported_types(feature_rows(spark, root), read_table(spark, root, "aircraft_engines"))


def split_column(cutoff_s: int = TRAIN_CUTOFF_S, t="current_flight_time"):
    return F.when(F.col(t) < cutoff_s, "train").otherwise("test")


def split_by_time(spark: SparkSession, root: str, cutoff_s: int = TRAIN_CUTOFF_S) -> DataFrame:
    return current_feature_rows(spark, root).select("ingest_seq", split_column(cutoff_s).alias("split"))


def split_row_counts(spark: SparkSession, root: str, cutoff_s: int = TRAIN_CUTOFF_S) -> DataFrame:
    """Rows per split; both splits present even when empty."""
    cur = current_feature_rows(spark, root)
    counts = cur.agg(F.count_if(F.col("current_flight_time") < cutoff_s).alias("train"),
                     F.count_if(F.col("current_flight_time") >= cutoff_s).alias("test"))
    return counts.select(F.explode(F.array(
        F.struct(F.lit("train").alias("split"), F.col("train").alias("n_rows")),
        F.struct(F.lit("test").alias("split"), F.col("test").alias("n_rows")))).alias("s")).select("s.*")


def label_value_counts(spark: SparkSession, root: str) -> DataFrame:
    cur = current_feature_rows(spark, root).select(P.contrail_label(F.col("prob_contrails_percent")).alias("label"))
    return stats.value_counts(cur, "label")


def numeric_feature_columns(df: DataFrame) -> list[str]:
    return [c for c, t in df.dtypes if t == "double"]


def correlation_pairs(spark: SparkSession, root: str, min_abs: float = 0.7) -> DataFrame:
    cur = current_feature_rows(spark, root)
    cols = numeric_feature_columns(cur)
    cur = cur.withColumn("latitude", parse_coordinate("latitude")).withColumn("longitude", parse_coordinate("longitude"))
    return stats.correlation_pairs(cur, cols + ["latitude", "longitude"], min_abs)


def training_projection(spark: SparkSession, root: str) -> DataFrame:
    return filters.training_projection(current_feature_rows(spark, root))


def drop_leakage(spark: SparkSession, root: str) -> DataFrame:
    return filters.drop_leakage(training_projection(spark, root))


def class_prior(spark: SparkSession, root: str, cutoff_s: int = TRAIN_CUTOFF_S) -> DataFrame:
    train = current_feature_rows(spark, root).where(F.col("current_flight_time") < cutoff_s)
    return train.agg(F.count(F.lit(1)).alias("n_train"),
                     F.avg(P.contrail_label(F.col("prob_contrails_percent")).cast("double")).alias("prior"))


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    return stats.distinct_counts(feature_rows(spark, root), {"n_flights": "flight_id", "n_routes": "route",
                                                             "n_aircraft_types": "aircraft_icao_code"})


def dataset_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    return stats.dataset_fingerprint(feature_rows(spark, root))


def dedupe_flight_minute(spark: SparkSession, root: str) -> DataFrame:
    """Per (flight, minute), the ingest_seq of the latest report of that minute."""
    cur = current_feature_rows(spark, root).withColumn("minute", floor_ts(F.col("current_flight_time"), 60))
    best = latest_by(cur, ["flight_id", "minute"], ["current_flight_time", "ingest_seq"])
    return best.select("flight_id", "minute", "ingest_seq")


def flight_history(spark: SparkSession, root: str, flight_id: str = "ZQ100", now_s: int = NOW_S,
                   days: int = 3) -> DataFrame:
    """Current rows of one flight with now - days*86400 <= t <= now, oldest first. The
    flight and time filters run before the key de-duplication (both are on key columns)."""
    rows = feature_rows(spark, root).where(
        (F.col("flight_id") == flight_id)
        & (F.col("current_flight_time") >= now_s - days * 86400) & (F.col("current_flight_time") <= now_s))
    return current_rows(rows).orderBy("current_flight_time", "ingest_seq")


def recent_keys_lookup(spark: SparkSession, root: str, now_s: int = NOW_S, minutes: int = 60) -> DataFrame:
    """Current rows (as known at now) of the keys whose flight time lies in the last minutes."""
    rows = feature_rows(spark, root).where(F.col("written_at") <= F.timestamp_seconds(F.lit(now_s)))
    return current_rows(filters.recent(rows, now_s, minutes))


def validate_requests(requests: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Prediction requests with their route normalised: allowed when its route key (lower
    case, no white space at the ends or next to a dash) equals that of an allowed route, and
    then spelled as the allowlist spells it; otherwise the request text unchanged."""
    allow = enrich.bounded_broadcast(allowlist.groupBy(route_key(F.col("route")).alias("_rk"))
                                     .agg(F.min("route").alias("_allowed")))
    j = requests.join(allow, route_key(F.col("route")) == F.col("_rk"), "left")
    return j.select(*[c for c in requests.columns if c != "route"],
                    F.coalesce(F.col("_allowed"), F.col("route")).alias("route"),
                    F.col("_allowed").isNotNull().alias("allowed"))


def validated_requests(spark: SparkSession, root: str) -> DataFrame:
    return validate_requests(read_table(spark, root, "route_requests"), read_table(spark, root, "route_allowlist"))


def route_request_validation(spark: SparkSession, root: str) -> DataFrame:
    return validated_requests(spark, root).select("request_id", "route", "allowed")

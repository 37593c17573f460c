"""Dimension lookups: airports (two roles), airline, aircraft type, engine type and parameters.

Dimension lists are small and do not grow with the feed, so they are de-duplicated once
(first row in file order wins) and broadcast after a row-count check."""

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.physics import LB_TO_KG
from ..functions.text import strip_ws, truthy
from ..schemas import ENGINE_PARAM_COLUMNS

BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint for a dimension proven to hold at most max_rows rows; larger ones are
    left to an ordinary shuffle join."""
    return F.broadcast(dim) if dim.count() <= max_rows else dim


def first_per_code(dim: DataFrame, code: str, order: str = "row_no") -> DataFrame:
    """One row per non-null code value, the first in file order."""
    w = Window.partitionBy(code).orderBy(F.col(order).asc())
    return (dim.where(F.col(code).isNotNull())
            .withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn"))


def airport_dim(airports: DataFrame) -> DataFrame:
    """Airports keyed by a tagged code: ('icao', ICAO) and ('iata', IATA), first row per code."""
    cols = [
        F.coalesce(strip_ws(F.col("City")), F.lit("Unknown")).alias("city"),
        F.coalesce(strip_ws(F.col("Country")), F.lit("Unknown")).alias("country"),
        F.round(F.col("Latitude"), 7).alias("airport_lat"),
        F.round(F.col("Longitude"), 7).alias("airport_long"),
    ]
    by_icao = first_per_code(airports, "ICAO").select(F.lit("icao").alias("code_kind"),
                                                      F.col("ICAO").alias("code"), *cols)
    by_iata = first_per_code(airports, "IATA").select(F.lit("iata").alias("code_kind"),
                                                      F.col("IATA").alias("code"), *cols)
    return by_icao.unionByName(by_iata)


def airport_code(icao: Column, iata: Column):
    """(kind, code) used to look an airport up: the ICAO code when given, else the IATA code."""
    use_icao = truthy(icao)
    return F.when(use_icao, F.lit("icao")).otherwise(F.lit("iata")), F.when(use_icao, icao).otherwise(iata)


def enrich_airports(df: DataFrame, airports: DataFrame, roles=("departure", "arrival"),
                    icao_fmt="{role}_icao", iata_fmt="{role}_iata") -> DataFrame:
    """Add <role>_city, <role>_country, <role>_airport_lat, <role>_airport_long for each role.
    Unmatched or null city/country read 'Unknown'; unmatched coordinates are null."""
    dim = bounded_broadcast(airport_dim(airports))
    out = df
    for role in roles:
        kind, code = airport_code(F.col(icao_fmt.format(role=role)), F.col(iata_fmt.format(role=role)))
        out = out.withColumn("_k", kind).withColumn("_c", code)
        d = dim.select(F.col("code_kind").alias("_dk"), F.col("code").alias("_dc"),
                       F.col("city").alias(f"{role}_city"), F.col("country").alias(f"{role}_country"),
                       F.col("airport_lat").alias(f"{role}_airport_lat"),
                       F.col("airport_long").alias(f"{role}_airport_long"))
        out = (out.join(d, (F.col("_k") == F.col("_dk")) & (F.col("_c") == F.col("_dc")), "left")
               .drop("_k", "_c", "_dk", "_dc")
               .withColumn(f"{role}_city", F.coalesce(F.col(f"{role}_city"), F.lit("Unknown")))
               .withColumn(f"{role}_country", F.coalesce(F.col(f"{role}_country"), F.lit("Unknown"))))
    return out


def airline_dim(airlines: DataFrame) -> DataFrame:
    name = strip_ws(F.col("Name")).alias("airline_name")
    by_iata = first_per_code(airlines, "IATA").select(F.lit("iata").alias("code_kind"), F.col("IATA").alias("code"), name)
    by_icao = first_per_code(airlines, "ICAO").select(F.lit("icao").alias("code_kind"), F.col("ICAO").alias("code"), name)
    return by_iata.unionByName(by_icao)


def enrich_airline(df: DataFrame, airlines: DataFrame, icao="airline_icao", iata="airline_iata") -> DataFrame:
    """Add airline_name: by IATA code when given, else by ICAO code, else none; 'Unknown'
    when nothing matches."""
    dim = bounded_broadcast(airline_dim(airlines)).select(
        F.col("code_kind").alias("_dk"), F.col("code").alias("_dc"), "airline_name")
    kind = F.when(truthy(F.col(iata)), "iata").when(truthy(F.col(icao)), "icao")
    code = F.when(truthy(F.col(iata)), F.col(iata)).when(truthy(F.col(icao)), F.col(icao))
    out = df.withColumn("_k", kind).withColumn("_c", code)
    return (out.join(dim, (F.col("_k") == F.col("_dk")) & (F.col("_c") == F.col("_dc")), "left")
            .drop("_k", "_c", "_dk", "_dc")
            .withColumn("airline_name", F.coalesce(F.col("airline_name"), F.lit("Unknown"))))


def aircraft_dim(aircraft_types: DataFrame, default_class: str | None = "unknown") -> DataFrame:
    return first_per_code(aircraft_types, "ICAO_Code").select(
        F.col("ICAO_Code").alias("_ac"),
        (F.col("MTOW_lb") * F.lit(LB_TO_KG)).alias("aircraft_mtow_kg"),
        (F.col("MALW_lb") * F.lit(LB_TO_KG)).alias("aircraft_malw_kg"),
        F.col("Physical_Class_Engine").alias("aircraft_engine_class"),
        F.col("Num_Engines").cast("int").alias("aircraft_num_engines"),
        F.lit(True).alias("_matched"),
    )


def enrich_aircraft(df: DataFrame, aircraft_types: DataFrame, code="aircraft_icao",
                    default_class: str | None = "unknown") -> DataFrame:
    """Add weights (kg), engine class and engine count by exact aircraft ICAO code. An
    unmatched code gets null weights and count and engine class default_class."""
    dim = bounded_broadcast(aircraft_dim(aircraft_types))
    out = df.join(dim, F.col(code) == F.col("_ac"), "left")
    cls = F.when(F.col("_matched").isNull(), F.lit(default_class)).otherwise(F.col("aircraft_engine_class"))
    return out.withColumn("aircraft_engine_class", cls).drop("_ac", "_matched")


def type_key(c) -> Column:
    """Aircraft type compared without case or outer white space."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(strip_ws(c))


def engine_type_dim(aircraft_engines: DataFrame) -> DataFrame:
    """Default engine per aircraft type key: the smallest engine type listed for it."""
    return (aircraft_engines.groupBy(type_key("aircraft_type").alias("_tk"))
            .agg(F.min("engine_type").alias("engine_type")))


def enrich_engine_type(df: DataFrame, aircraft_engines: DataFrame, type_col="aircraft_type") -> DataFrame:
    """Add engine_type, the aircraft type's default engine (null when not listed)."""
    dim = bounded_broadcast(engine_type_dim(aircraft_engines))
    return df.join(dim, type_key(type_col) == F.col("_tk"), "left").drop("_tk")


def enrich_engine_characteristics(df: DataFrame, engine_params: DataFrame) -> DataFrame:
    """Add the 11 thrust, fuel and emission parameters of engine_type."""
    dim = bounded_broadcast(engine_params.select(F.col("engine_type").alias("_et"), *ENGINE_PARAM_COLUMNS))
    return df.join(dim, F.col("engine_type") == F.col("_et"), "left").drop("_et")


def enrich_engine_ratings(df: DataFrame, engine_ratings: DataFrame) -> DataFrame:
    """Add the certified thrust, fuel flows and hydrocarbon indices of engine_type."""
    dim = bounded_broadcast(engine_ratings.withColumnRenamed("engine_type", "_et"))
    return df.join(dim, F.col("engine_type") == F.col("_et"), "left").drop("_et")


def enrich_drag(df: DataFrame, aircraft_drag: DataFrame, type_col="aircraft_type") -> DataFrame:
    """Add the wing area and drag polar of the aircraft type."""
    dim = bounded_broadcast(aircraft_drag.groupBy(type_key("aircraft_type").alias("_tk")).agg(
        F.min_by(F.struct("wing_area_m2", "cd0", "k"), "aircraft_type").alias("_polar")))
    return df.join(dim, type_key(type_col) == F.col("_tk"), "left").select(*df.columns, "_polar.*")


def supported_types(df: DataFrame, aircraft_engines: DataFrame, code="aircraft_icao_code") -> DataFrame:
    """Per aircraft type key of df (null included): whether engine data exist and the row count."""
    known = bounded_broadcast(aircraft_engines.select(type_key("aircraft_type").alias("_tk")).distinct()
                              .withColumn("_known", F.lit(True)))
    counts = df.groupBy(type_key(code).alias("aircraft_type")).agg(F.count(F.lit(1)).alias("n_rows"))
    return (counts.join(known, F.col("aircraft_type") == F.col("_tk"), "left")
            .select("aircraft_type", F.coalesce(F.col("_known"), F.lit(False)).alias("supported"), "n_rows"))


def allowed_route_pairs(routes: DataFrame) -> DataFrame:
    return bounded_broadcast(routes.select(F.col("route").alias("_allowed")).distinct())


def allowed_routes(df: DataFrame, routes: DataFrame, col="route") -> DataFrame:
    """Rows whose route equals an allowed directional route exactly."""
    return df.join(allowed_route_pairs(routes), F.col(col) == F.col("_allowed"), "left_semi")

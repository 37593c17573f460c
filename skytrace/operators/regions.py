"""Connected regions of the weather grid."""

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.physics import PRESSURE_LEVELS
from .components import connected_components
from .weather import GRID_KEY

STEP_DEG = 0.25
#: Places on a parallel and a meridian, as powers of two that hold them all.
LON, LAT = 1 << 11, 1 << 10
LEVELS = sorted(PRESSURE_LEVELS)


def point_number(valid_time="valid_time", level="level", lat="lat_cell", lon="lon_cell") -> Column:
    """One number per grid point, in order of time, level, latitude and longitude; null for other
    levels than the grid's."""
    place = F.array_position(F.array(*map(F.lit, LEVELS)), F.col(level))
    east, north = (F.round((F.col(c) + half) / STEP_DEG).cast("long") for c, half in ((lon, 180), (lat, 90)))
    return F.when(place > 0, ((F.unix_seconds(valid_time) * 16 + place) * LAT + north) * LON + east)


def regions(points: DataFrame) -> DataFrame:
    """(point, region) for the points of a grid (valid_time, level, lat_cell, lon_cell): points of
    one time are linked if they are next to each other on a level, corners included, or above each
    other on neighbouring levels. A region is named by its first point.

    Each point asks for the five neighbours that come after it, so links are found by one join."""
    numbers = points.select(point_number().alias("point")).distinct()
    after = [1, LON - 1, LON, LON + 1, LAT * LON]
    links = numbers.select(F.col("point").alias("a"), F.explode(F.array(*[F.col("point") + n for n in after])).alias("b"))
    links = links.join(numbers.select(F.col("point").alias("b")), "b", "left_semi")
    found = connected_components(links).select(F.col("node").alias("point"), F.col("component").alias("region"))
    return numbers.join(found, "point", "left").select("point", F.coalesce("region", "point").alias("region"))


def region_extents(points: DataFrame, flights: DataFrame, value: str) -> DataFrame:
    """One row per region of ``points``, with its first point, extent, mean ``value``, and number of
    flights in it. flights: flight_id and the grid key each report lies in."""
    named = regions(points)
    placed = points.withColumn("point", point_number()).join(named, "point")
    first = F.min(F.struct("point", *GRID_KEY)).alias("first")
    extents = placed.groupBy("region").agg(
        first, F.count("*").alias("n_points"), F.max("level").alias("max_level"), F.min("lat_cell").alias("lat_min"), F.max("lat_cell").alias("lat_max"),
        F.min("lon_cell").alias("lon_min"), F.max("lon_cell").alias("lon_max"), F.avg(value).alias("mean_percent"))
    inside = flights.select("flight_id", point_number().alias("point")).join(named, "point").select("region", "flight_id").distinct()
    counts = inside.groupBy("region").agg(F.count("flight_id").alias("n_flights"))
    return extents.join(counts, "region", "left").select(*[f"first.{c}" for c in GRID_KEY], *extents.columns[2:], F.coalesce("n_flights", F.lit(0)).alias("n_flights"))

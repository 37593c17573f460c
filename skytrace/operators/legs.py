"""Single legs of flights, cut from their streams of reports.

One flight id flies many times. Its reports are gathered while they follow one another closely; once
a gap has opened and no late report can fall into it, the gathered ones are cut into legs and can go.
So the state holds flights that are under way and nothing else. The same functions work on a table
as a whole."""

from pyspark.sql import DataFrame, Window, functions as F

from ..functions import geo as G
from ..schemas import FEATURE_KEY
from .keys import full_key, parse_coordinate

GAP_S, LATENESS_S = 3600, 7200


def report_groups(rows: DataFrame, gap_s: int = GAP_S, lateness_s: int = LATENESS_S) -> DataFrame:
    """(flight_id, started, reports): the reports of a flight that follow each other within gap_s.
    Those written more than lateness_s after their time are left out, so a watermark of as much
    never drops one that the same job over the whole table would keep."""
    time = F.col("current_flight_time")
    rows = full_key(rows).where(F.unix_micros("written_at") <= (time + lateness_s) * 1_000_000)
    rows = rows.withColumn("_at", F.timestamp_seconds(time)).withWatermark("_at", f"{lateness_s} seconds")
    report = F.struct(*[k for k in FEATURE_KEY if k != "flight_id"], "route", "ingest_seq", "written_at", "prob_contrails_percent")
    # times are whole seconds: half a second more takes in a report exactly gap_s later
    near = F.session_window("_at", f"{1000 * gap_s + 500} milliseconds")
    return rows.groupBy("flight_id", near.alias("near")).agg(F.collect_list(report).alias("reports")).select("flight_id", F.col("near.start").alias("started"), "reports")


def legs(groups: DataFrame, gap_s: int = GAP_S) -> DataFrame:
    """One row per leg: a flight's reports on one route without a gap of more than gap_s. Of repeated
    reports the first written counts; reports without a route or position are left out."""
    rows = groups.select("flight_id", "started", F.explode("reports").alias("r")).select("flight_id", "started", "r.*")
    first = Window.partitionBy("started", *FEATURE_KEY).orderBy("written_at", "ingest_seq")
    rows = rows.withColumn("n", F.row_number().over(first)).where("n = 1 and route is not null")
    rows = rows.select("flight_id", "started", "route", F.col("current_flight_time").alias("t"), "ingest_seq", (F.col("prob_contrails_percent") >= 50).alias("contrail"),
                       parse_coordinate("latitude").alias("lat"), parse_coordinate("longitude").alias("lon")).where("lat is not null and lon is not null")
    order = Window.partitionBy("flight_id", "started", "route").orderBy("t", "ingest_seq")
    rows = rows.withColumns({f"last_{c}": F.lag(c).over(order) for c in ("t", "lat", "lon", "contrail")})
    follows = F.coalesce(F.col("t") - F.col("last_t") <= gap_s, F.lit(False))
    rows = rows.withColumn("leg", F.sum((~follows).cast("int")).over(order))
    km = G.geodesic_km(*[F.when(follows, F.col(c)) for c in ("last_lat", "last_lon", "lat", "lon")])
    rows = rows.withColumn("km", F.coalesce(km, F.lit(0.0)))
    at = F.struct("t", "ingest_seq")
    found = rows.groupBy("flight_id", "started", "route", "leg").agg(
        F.min("t").alias("t0"), F.max("t").alias("t1"), F.count("*").alias("n_reports"), F.sum("km").alias("flown_km"),
        F.sum(F.when(F.col("last_contrail"), F.col("km")).otherwise(0.0)).alias("contrail_km"),
        F.min_by(F.struct("lat", "lon"), at).alias("a"), F.max_by(F.struct("lat", "lon"), at).alias("b"))
    direct = G.geodesic_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"))
    return found.select("flight_id", "route", F.timestamp_seconds("t0").alias("leg_start"), F.timestamp_seconds("t1").alias("leg_end"),
                        "n_reports", "flown_km", direct.alias("direct_km"), "contrail_km")

"""Prediction requests answered from the online feature table as it was when they were made.

Two streams meet here. Feature rows go into an online table that keeps the earlier rows of each
key, and their keys into a narrow table of recent keys. Requests find their route's recent keys
there, and the one they need is looked up in the online table by key. Both tables say from when a
row held, so an answer is the same whether it is given at once or worked out again later to train
a model, and nothing written after the request can leak into it."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..operators.keys import full_key
from ..operators.request_windows import NEVER, answer_by_route, rows_as_of
from ..schemas import FEATURE_KEY
from ..sources import store
from ..sources.run_log import add_batch, read_runs
from ..sources.tables import cut_lineage, new_work_dir, read_table, stream_source_path
from .feature_jobs import validate_requests
from .store_jobs import GROUP, VERSION_ORDER

RECENT_KEYS = "recent_keys"
RECENT = ["route", *FEATURE_KEY, *VERSION_ORDER]


def store_features(features: DataFrame, home: str) -> None:
    """Run a stream of feature rows into the online table with history and the recent keys under
    ``home``, as far as it goes. A batch that is run again adds nothing."""
    spark = features.sparkSession
    checkpoint = f"{home}/checkpoint/features"
    store.create_group(spark, home, GROUP, 1, FEATURE_KEY, "current_flight_time", history=True)
    writer = store.writer_of(spark, checkpoint)

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch = full_key(batch).persist()
        store.upsert_online(spark, batch, home, GROUP, 1, batch_id, FEATURE_KEY, VERSION_ORDER, writer)
        # sorted by time, so that a look-up skips the files and row groups of other hours
        add_batch(batch.select(*RECENT), f"{home}/{RECENT_KEYS}", writer, batch_id,
                  lambda rows, path: rows.repartitionByRange("current_flight_time").sortWithinPartitions("current_flight_time").write.parquet(path))
        batch.unpersist()

    features.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def _latest_key(requests: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    found = rows_as_of(requests, rows)
    chosen = rows[FEATURE_KEY].reindex(rows.index[found["latest"]] if len(rows) else [None] * len(found)).reset_index(drop=True)
    chosen[found["latest"] < 0] = None
    return pd.concat([found[["request_id", "n"]], chosen], axis=1)


def features_of_requests(requests: DataFrame, home: str) -> DataFrame:
    """For each request (request_id, route, requested_at, window_minutes) the number of keys of its
    route in its window and the latest one's row, both as they were at requested_at; null where
    there is none. All rows written until then must have been stored."""
    spark = requests.sparkSession
    requests = requests.select("request_id", "route", "requested_at", "window_minutes")
    until = F.unix_seconds("requested_at")
    span = requests.agg(F.min(until - F.col("window_minutes") * 60), F.max(until), F.max("requested_at")).first()
    keys = read_runs(spark, f"{home}/{RECENT_KEYS}")
    if span[0] is not None:
        keys = keys.where(F.col("current_flight_time").between(span[0], span[1]) & (F.col("written_at") <= F.lit(span[2])))
    newer = F.lead("written_at").over(Window.partitionBy(*FEATURE_KEY).orderBy(*VERSION_ORDER))
    held = keys.withColumn("held_to", F.coalesce(F.unix_micros(newer), F.lit(NEVER))).withColumn("held_from", F.unix_micros("written_at"))
    held = held.where("route is not null").withColumn("t", F.col("current_flight_time") * 1_000_000).drop("written_at")
    key_types = ", ".join(f"{k} {dict(keys.dtypes)[k]}" for k in FEATURE_KEY)
    found = answer_by_route(requests, held, _latest_key, f"request_id long, n long, {key_types}")
    found = cut_lineage(spark, found.join(requests.select("request_id", "requested_at"), "request_id"), "latest-keys")
    rows = store.lookup_online(spark, found.where("n > 0").drop("n"), home, GROUP, 1, as_of="requested_at")
    columns = [c for c in rows.columns if c not in ("request_id", "requested_at", "route")]
    return (requests.select("request_id", "route").join(found.select("request_id", F.col("n").alias("n_keys")), "request_id")
            .join(rows.select("request_id", *columns), "request_id", "left"))


def answer_requests(requests: DataFrame, allowlist: DataFrame, home: str) -> None:
    """Run a stream of requests, as far as it goes, into the table of answers under ``home``; only
    requests for allowed routes are answered."""
    spark = requests.sparkSession
    checkpoint = f"{home}/checkpoint/requests"
    writer = store.writer_of(spark, checkpoint)

    def answer(batch: DataFrame, batch_id: int) -> None:
        allowed = validate_requests(batch, allowlist).where("allowed").persist()
        add_batch(features_of_requests(allowed, home), f"{home}/answers", writer, batch_id, lambda rows, path: rows.write.parquet(path))
        allowed.unpersist()

    requests.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def prediction_features_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The features of every allowed prediction request as the online table held them at that
    moment: the latest row of the route within the request's window, and how many keys it had."""
    home = new_work_dir(spark, "requests")

    def stream(name: str) -> DataFrame:
        return spark.readStream.schema(read_table(spark, root, name).schema).parquet(stream_source_path(f"{root}/{name}.parquet"))

    store_features(stream("flight_weather_rows"), home)
    answer_requests(stream("route_requests"), read_table(spark, root, "route_allowlist"), home)
    columns = [c for c in read_table(spark, root, "flight_weather_rows").columns if c != "route"]
    return read_runs(spark, f"{home}/answers").select("request_id", "route", "n_keys", *columns)

"""Signs that the model needs training again: features that have drifted away from the training
data, and answers that the flights did not bear out."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import physics as P
from ..functions.timefn import utc_date_of
from ..operators import stats
from ..operators.request_windows import answer_by_route
from ..schemas import WEATHER_COLUMNS
from .feature_jobs import TRAIN_CUTOFF_S, current_feature_rows
from .model_jobs import scored_requests

WATCHED = ["altitude", "horizontal_speed", "vertical_speed", "true_airspeed_ms", "mach_number", "direction", *WEATHER_COLUMNS]
#: Stability index above which a feature counts as drifted.
DRIFTED = 0.2


def feature_drift_report(spark: SparkSession, root: str, cutoff_s: int = TRAIN_CUTOFF_S) -> DataFrame:
    """Per feature and day after the cutoff, how far its values have moved from the training rows'."""
    rows = current_feature_rows(spark, root)
    time = F.col("current_flight_time")
    found = stats.population_stability(rows, WATCHED, time < cutoff_s, utc_date_of(time))
    return found.withColumnRenamed("period", "day").withColumn("drifted", F.col("psi") > DRIFTED)


def _next_label(requests: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    order = np.lexsort((rows["ingest_seq"], rows["t"]))
    t, label = rows["t"].to_numpy()[order], rows["label"].to_numpy()[order]
    first, last = (np.searchsorted(t, requests[c].to_numpy(), "right") for c in ("since", "at"))
    outcome = [label[i] if i < j else None for i, j in zip(first, last)]
    return pd.DataFrame({"request_id": requests["request_id"].to_numpy(), "outcome": pd.array(outcome, "Int32")})


def served_prediction_quality(spark: SparkSession, root: str, horizon_minutes: int = 60, cutoff_s: int = TRAIN_CUTOFF_S) -> DataFrame:
    """Per day, how often the answers to requests agreed with what a flight on the route reported
    next, and how often the label of the row they were made from would have."""
    served = scored_requests(spark, root).where(F.col("allowed") & (F.unix_micros("requested_at") >= cutoff_s * 1_000_000))
    # what follows a request is what comes before the end of its horizon
    ends = served.select("request_id", "route", (F.col("requested_at") + F.make_dt_interval(mins=F.lit(horizon_minutes))).alias("requested_at"), F.lit(horizon_minutes).alias("window_minutes"))
    rows = current_feature_rows(spark, root).where("route is not null").select(
        "route", "ingest_seq", (F.col("current_flight_time") * 1_000_000).alias("t"), P.contrail_label(F.col("prob_contrails_percent")).alias("label"))
    judged = served.join(answer_by_route(ends, rows, _next_label, "request_id long, outcome int"), "request_id", "left")
    agrees = lambda c: F.avg((F.coalesce(c, F.lit(0)) == F.col("outcome")).cast("double"))
    return judged.groupBy(utc_date_of(F.unix_seconds("requested_at")).alias("day")).agg(
        F.count("*").alias("n_requests"), F.count("outcome").alias("n_judged"), F.count_if(F.col("outcome") == 1).alias("n_contrail"),
        agrees("prediction").alias("accuracy"), agrees("last_label").alias("last_label_accuracy"))

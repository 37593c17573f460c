"""Answers to route requests from the rows of the route's last minutes.

A busy route has many requests and many rows, so pairing them up would grow with their product.
Instead each (route, hour) is a group of its own: it holds the hour's requests and the narrow rows
they can see, and looks them up by binary search in sorted arrays. Each row goes to the few hours
whose requests can see it."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

BLOCK_S = 3600
#: A moment after all others, in microseconds.
NEVER = 2**62


def count_below(values: np.ndarray, length: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """For each query, how many of the first ``length`` values are below ``limit``. All are whole
    numbers from 0; the values are halved by one bit at a time, for all queries at once."""
    found = np.zeros(len(length), np.int64)
    low, high = np.zeros(len(length), np.int64), length.astype(np.int64)
    for bit in reversed(range(int(max(values.max(initial=0), limit.max(initial=0))).bit_length())):
        one = (values >> bit) & 1
        zeros = np.concatenate([[0], np.cumsum(1 - one)])
        above = ((limit >> bit) & 1).astype(bool)
        found += np.where(above, zeros[high] - zeros[low], 0)
        low, high = (np.where(above, zeros[-1] + x - zeros[x], zeros[x]) for x in (low, high))
        values = np.concatenate([values[one == 0], values[one == 1]])
    return found


def rows_as_of(requests: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """For requests (request_id, at, since) the number of rows (t, held_from, held_to, ingest_seq)
    that held at that moment with since < t <= at, and the place of the latest in ``rows``
    (greatest t, then ingest_seq), -1 if none. All times are microseconds."""
    order = np.lexsort((rows["ingest_seq"], rows["t"]))
    t, start, stop = (rows[c].to_numpy()[order] for c in ("t", "held_from", "held_to"))
    at, since = requests["at"].to_numpy(), requests["since"].to_numpy()
    first, last = np.searchsorted(t, since, "right"), np.searchsorted(t, at, "right")
    n = np.zeros(len(at), np.int64)
    for times, sign in ((start, 1), (stop, -1)):  # held so far, less those replaced so far
        by_time = np.argsort(times, kind="stable")
        so_far = np.searchsorted(times[by_time], at, "right")
        n += sign * (count_below(by_time, so_far, last) - count_below(by_time, so_far, first))
    latest = np.where(n > 0, last - 1, -1)
    open_ = np.flatnonzero(n > 0)
    while len(open_):
        place = latest[open_]
        open_ = open_[(start[place] > at[open_]) | (stop[place] <= at[open_])]
        latest[open_] -= 1
    return pd.DataFrame({"request_id": requests["request_id"].to_numpy(), "n": n, "latest": np.where(latest >= 0, order[latest] if len(order) else -1, -1)})


def flights_in_window(requests: pd.DataFrame, rows: pd.DataFrame) -> tuple[list[list], np.ndarray]:
    """For each request (at, since) the flights with rows (t, flight_id, ingest_seq) in
    since < t <= at, ascending, and the place of the latest row in ``rows``, -1 if none."""
    order = np.lexsort((rows["ingest_seq"], rows["t"]))
    t = rows["t"].to_numpy()[order]
    at, since = requests["at"].to_numpy(), requests["since"].to_numpy()
    first, last = np.searchsorted(t, since, "right"), np.searchsorted(t, at, "right")
    latest = np.where(last > first, order[np.maximum(last - 1, 0)] if len(order) else -1, -1)
    code, names = pd.factorize(rows["flight_id"].to_numpy()[order], sort=True)
    present = np.zeros((len(names), len(at)), bool)
    by_flight = np.argsort(code, kind="stable")  # keeps the order of time
    edges = np.searchsorted(code[by_flight], np.arange(len(names) + 1))
    for flight in range(len(names)):
        own = t[by_flight[edges[flight] : edges[flight + 1]]]
        present[flight] = np.searchsorted(own, at, "right") > np.searchsorted(own, since, "right")
    return [[*names[present[:, i]]] for i in range(len(at))], latest


def answer_by_route(requests: DataFrame, rows: DataFrame, answer: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``answer(requests, rows)`` for each route and hour. requests: request_id, route, requested_at,
    window_minutes; rows: route, t (microseconds), and held_from and held_to if they held for a time
    only. Requests get the columns at and since; those without any row of their route nearby are
    answered with an empty table of rows."""
    micros = F.unix_micros("requested_at")
    asked = requests.select("request_id", "route", micros.alias("at"), (micros - F.col("window_minutes").cast("long") * 60_000_000).alias("since"))
    asked = asked.withColumn("block", F.floor(F.col("at") / (BLOCK_S * 1_000_000)))
    longest = requests.agg(F.max("window_minutes")).first()[0] or 0
    start, stop = F.col("t"), F.col("t") + longest * 60_000_000
    if "held_from" in rows.columns:
        start, stop = F.greatest(start, "held_from"), F.least(stop, "held_to")
    block = lambda x: F.floor(x / (BLOCK_S * 1_000_000))
    seen = rows.where(start <= stop).withColumn("block", F.explode(F.sequence(block(start), block(stop))))
    seen = seen.join(asked.select("route", "block").distinct(), ["route", "block"], "left_semi")
    return asked.groupBy("route", "block").cogroup(seen.groupBy("route", "block")).applyInPandas(answer, schema)

"""Route requests answered from rows as they were, however the streams are cut."""

import numpy as np
import pandas as pd
import pytest

from skytrace.operators.request_windows import count_below, flights_in_window, rows_as_of


def test_windows_equal_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(300):
        n = int(rng.integers(0, 30))
        values, length, limit = rng.permutation(n), rng.integers(0, n + 1, 5), rng.integers(0, n + 2, 5)
        assert [*count_below(values, length, limit)] == [(values[:a] < b).sum() for a, b in zip(length, limit)]
        t = rng.integers(0, 20, n)
        start = t + rng.integers(-2, 6, n)
        rows = pd.DataFrame({"t": t, "held_from": start, "held_to": start + rng.integers(0, 9, n), "ingest_seq": rng.permutation(n), "flight_id": rng.choice([*"abc"], n)})
        at = rng.integers(0, 25, 6)
        requests = pd.DataFrame({"request_id": range(6), "at": at, "since": at - rng.integers(0, 9, 6)})
        held, (flights, latest) = rows_as_of(requests, rows), flights_in_window(requests, rows)
        for i, r in enumerate(requests.itertuples()):
            near = rows[(rows.t > r.since) & (rows.t <= r.at)].sort_values(["t", "ingest_seq"])
            then = near[(near.held_from <= r.at) & (near.held_to > r.at)]
            assert (held.n[i], held.latest[i]) == (len(then), then.index[-1] if len(then) else -1)
            assert (flights[i], latest[i]) == (sorted({*near.flight_id}), near.index[-1] if len(near) else -1)

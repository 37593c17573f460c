"""Operators checked on small rows built here against brute-force Python versions."""

import math
import random

import pandas as pd
from pyspark.sql import functions as F
from skytrace.operators import sampling as SA

DAY = 86400


def _series(spark, rows):
    df = spark.createDataFrame(rows, "flight_id string, e long, a double, b double")
    return df.withColumn("minute", F.timestamp_seconds("e"))


# rows spanning several UTC days, with gaps at the ends and across midnight; made up for the test
ROWS = [("f1", 0, None, 1.0), ("f1", 60, 5.0, None), ("f1", DAY - 60, None, None), ("f1", DAY + 60, 9.0, 4.0),
        ("f1", 2 * DAY + 120, None, None), ("f1", 3 * DAY, 11.0, None), ("f1", 3 * DAY + 60, None, 2.0),
        ("f2", 30, None, None), ("f2", 90, 7.0, None), ("f2", DAY + 10, None, 8.0)]


def _brute_ffill(rows, col):
    out, last = {}, {}
    for f, e, a, b in sorted(rows, key=lambda r: (r[0], r[1])):
        v = {"a": a, "b": b}[col]
        if v is not None:
            last[f] = v
        out[(f, e)] = v if v is not None else last.get(f)
    return out


def _brute_interp(rows, col):
    out = {}
    for f in {r[0] for r in rows}:
        pts = sorted((r[1], {"a": r[2], "b": r[3]}[col]) for r in rows if r[0] == f)
        known = [(e, v) for e, v in pts if v is not None]
        for e, v in pts:
            if v is not None:
                out[(f, e)] = v
                continue
            prev = [k for k in known if k[0] <= e]
            nxt = [k for k in known if k[0] >= e]
            if prev and nxt:
                (ta, va), (tb, vb) = prev[-1], nxt[0]
                out[(f, e)] = va + (vb - va) * (e - ta) / (tb - ta)
            elif prev:
                out[(f, e)] = prev[-1][1]
            elif nxt:
                out[(f, e)] = nxt[0][1]
            else:
                out[(f, e)] = None
    return out


def test_row_positions_are_contiguous(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"))
    pos = sorted(r._pos for r in SA.row_positions(df, "k", partitions=5).collect())
    assert pos == list(range(1000))


def test_row_positions_hold_for_many_rows(spark):
    df = spark.range(0, 200_000).select(F.hash("id").alias("k"), "id", F.lit("other").alias("extra"))
    pos = SA.row_positions(df, ["k", "id"], partitions=16).agg(F.count_distinct("_pos"), F.min("_pos"), F.max("_pos")).first()
    assert tuple(pos) == (200_000, 0, 199_999)


def test_time_aware_downsample_laws(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randrange(0, 10 * 3600), 1 if rnd.random() < 0.2 else 0) for i in range(500)]
    df = spark.createDataFrame(rows, "ingest_seq long, current_flight_time long, label int")
    out = SA.time_aware_downsample(df, seed=42).collect()
    minority = [r for r in rows if r[2] == 1]
    hours = {r[1] // 3600 for r in minority}
    eligible = {r[0] for r in rows if r[2] == 0 and r[1] // 3600 in hours}
    got0 = {r.ingest_seq for r in out if r.label == 0}
    assert {r.ingest_seq for r in out if r.label == 1} == {r[0] for r in minority}
    assert len(got0) == min(len(minority), len(eligible)) and got0 <= eligible
    again = {r.ingest_seq for r in SA.time_aware_downsample(df.repartition(7), seed=42).collect()}
    assert again == {r.ingest_seq for r in out}


def test_force_positive_labels_laws(spark):
    rows = [(i, (i // 3) * 60, i % 2) for i in range(300)]
    df = spark.createDataFrame(rows, "ingest_seq long, current_flight_time long, contrail_formation int")
    out = SA.force_positive_labels(df, frac=0.05, seed=42).collect()
    assert all(r.contrail_formation >= r.original for r in out)
    by_time = {}
    for r in out:
        by_time.setdefault(r.current_flight_time, set()).add(r.contrail_formation == 1 and r.original == 0 or None)
    forced_times = {r.current_flight_time for r in out if r.contrail_formation == 1 and r.original == 0}
    assert all(r.contrail_formation == 1 for r in out if r.current_flight_time in forced_times)
    assert 0 < len(forced_times) <= round(0.05 * 300)


def test_double_text_is_the_shortest_round_trip_text(spark):
    import struct
    rnd = random.Random(1)
    vals = [12.0, 0.1, 9.49e-05, 1e16, 123456789.123, 45.1234567, 1e-4, 0.00012, 2.0000000000000004, 1e7,
            0.30000000000000004, 100.0, 43.6, -7.25, 1.7976931348623157e308, 9.999999999999999e15, -0.5]
    vals += [rnd.uniform(-180, 180) for _ in range(500)]
    vals += [struct.unpack("d", struct.pack("Q", rnd.getrandbits(63)))[0] for _ in range(500)]
    vals = [v for v in vals if v == v and abs(v) != float("inf") and abs(v) >= 1e-300]
    from skytrace.functions.text import double_text
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    bad = [(r.x, r.t) for r in df.select("x", double_text(F.col("x")).alias("t")).collect() if r.t != repr(r.x)]
    assert not bad, bad[:5]

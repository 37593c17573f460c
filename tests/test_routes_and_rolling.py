"""Route geometry, rolling route features, fingerprints and run records on the real tables,
against plain Python versions."""

import math
import random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from skytrace.plans import feature_jobs as FJ

from .helpers import data_dir

AIRPORTS = ["departure_airport_lat", "departure_airport_long", "arrival_airport_lat", "arrival_airport_long"]


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


def curve(a, b, c, d):
    t = np.arange(100) / 99
    bend = lambda p, m, q: (1 - t) ** 2 * p + 2 * t * (1 - t) * m + t**2 * q
    return bend(a, (a + c) / 2, c), bend(b, (b + d) / 2 + 2, d)


def test_fingerprint_depends_on_rows_only(spark, root):
    rows = FJ.feature_rows(spark, root)
    prints = lambda df: tuple(FJ.stats.dataset_fingerprint(df).first())
    first = prints(rows)
    assert first == prints(rows.repartition(7).select(*reversed(rows.columns))) == tuple(FJ.dataset_fingerprint(spark, root).first())
    others = [rows.union(rows.limit(1)), rows.where(F.col("ingest_seq") != 5), rows.withColumn("route", F.when(F.col("ingest_seq") != 5, F.col("route")))]
    assert len({first, *map(prints, others)}) == 4

"""Physical plans keep the properties that matter at scale: filters reach the parquet scan,
scans read only the columns a job needs, and dimension lookups are broadcast joins."""

import re
from skytrace.plans import feature_jobs as FJ

from .helpers import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flight_history_filters_reach_the_scan(spark):
    plan = _plan(FJ.flight_history(spark, data_dir("sf0.01")))
    pushed = re.search(r"PushedFilters: (.*)", plan).group(1)
    assert "flight_id" in pushed and "ZQ100" in pushed and "current_flight_time" in pushed

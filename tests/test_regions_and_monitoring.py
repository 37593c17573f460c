"""Regions of the weather grid and the quality of served predictions against plain Python."""

from collections import defaultdict

import pytest

from skytrace.plans import feature_jobs as FJ

from .helpers import data_dir

LEVELS = [1000, 925, 850, 700, 500, 250, 200, 100]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_regions_are_connected_and_complete(spark, dataset):
    root = data_dir(dataset)
    points = {}
    for r in FJ.coalesce_weather_sources(spark, root).where("prob_contrails_percent >= 50").collect():
        points[r.valid_time, r.level, r.lat_cell, r.lon_cell] = r.prob_contrails_percent
    flights = defaultdict(set)
    current = {r.ingest_seq: r.flight_id for r in FJ.current_feature_rows(spark, root).where("not coalesce(isground, false)").collect()}
    for r in FJ.snap_weather(spark, root).collect():
        if r.ingest_seq in current:
            flights[r.valid_time, r.level, r.lat_cell, r.lon_cell].add(current[r.ingest_seq])
    left, want = set(points), {}
    while left:
        region, open_ = [], [left.pop()]
        while open_:
            time, level, lat, lon = point = open_.pop()
            region.append(point)
            at = LEVELS.index(level)
            near = {(time, level, lat + a / 4, lon + b / 4) for a in (-1, 0, 1) for b in (-1, 0, 1)} | {(time, x, lat, lon) for x in LEVELS[max(at - 1, 0) : at + 2]}
            open_ += near & left
            left -= near
        first = min(region)
        lats, lons = ([p[i] for p in region] for i in (2, 3))
        want[first] = (len(region), max(p[1] for p in region), min(lats), max(lats), min(lons), max(lons), round(sum(points[p] for p in region) / len(region), 6), len(set().union(*(flights[p] for p in region))))
    got = {tuple(r)[:4]: (*tuple(r)[4:10], round(r.mean_percent, 6), r.n_flights) for r in FJ.contrail_regions(spark, root).collect()}
    assert got == want and max(w[0] for w in want.values()) > 1

"""Link visits and travel times against a plain-Python walk over each vehicle's samples."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from roadpulse.operators.spans import link_visits
from roadpulse.sources.tables import read_table
from tests.helpers import diff, rows_of, same_rows, spark_rows


def brute_visits(rows):
    by_vehicle = defaultdict(list)
    for r in rows:
        if r["name"] is None or r["link"] is None or r["time"] is None:
            continue
        t = r["time"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        pos = r["position"]
        by_vehicle[r["name"]].append((t, r["link"], pos))
    out = []
    for name, samples in by_vehicle.items():
        samples.sort(key=lambda s: (s[0], s[1], (0, 0.0) if s[2] is None else (1, s[2])))
        current = None
        for t, link, _ in samples:
            if current is None or current[1] != link:
                if current is not None:
                    out.append(tuple(current))
                current = [name, link, t, t, 0]
            current[3] = t
            current[4] += 1
        out.append(tuple(current))
    return rows_of(out)


@pytest.mark.parametrize("scale,slice_seconds", [("odd", 3600), ("odd", 60), ("sf0.01", 300)])
def test_visits_match_a_walk_over_samples(spark, data_root, scale, slice_seconds):
    tables = f"{data_root}/{scale}"
    rows = pq.read_table(f"{tables}/observations.parquet").to_pylist()
    want = brute_visits(rows)
    got = spark_rows(link_visits(read_table(spark, tables, "observations"), slice_seconds))
    assert same_rows(got, want), diff(got, want)


def test_travel_times_summarize_the_visits(spark, data_root):
    from roadpulse.plans import store_jobs

    tables = f"{data_root}/odd"
    rows = pq.read_table(f"{tables}/observations.parquet").to_pylist()
    start = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    in_period = [r for r in rows if r["time"] is not None and start <= r["time"] <= end]
    per_link = defaultdict(list)
    for name, link, entry, exit_, _ in brute_visits(in_period).elements():
        per_link[link].append((exit_ - entry).total_seconds())
    got = {r["link"]: r for r in store_jobs.link_travel_time(spark, tables).collect()}
    assert set(got) == set(per_link)
    for link, durations in per_link.items():
        r = got[link]
        assert r["visits"] == len(durations)
        assert r["mean_seconds"] == pytest.approx(sum(durations) / len(durations))
        assert r["max_seconds"] == max(durations)
        assert r["median_seconds"] in durations

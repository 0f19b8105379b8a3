"""A 13-row trajectory whose answers are worked out by hand.

The rows are made up for the test; vehicle 1 tells apart the three distance
definitions, and batch 0 is stamped with its first row's time (5 s), not its
earliest time (0 s).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadpulse.operators.replay import as_observations, replay_rule
from roadpulse.plans import store_jobs, trajectory_jobs
from roadpulse.schemas import LINKS, TRAJECTORY

GOLDEN = """\
0,1,P,Q,0,waiting_at_origin_node,-1,-1,-1
1,1,P,Q,5,A,0,-1,30
2,1,P,Q,10,A,150,25.5,30
3,1,P,Q,15,A,400,40,50
4,1,P,Q,20,B,100,-1,40
5,1,P,Q,25,trip_end,-1,-1,-1
6,2,P,R,0,A,50,10,20
7,2,P,R,5,A,150,12.5,10
8,2,P,R,10,A,480,5,-1
9,3,S,R,5,C,200,5,0
10,3,S,R,10,C,200,5,0
11,4,S,Q,15,B,20,-1,8
12,4,S,Q,20,B,60,40,12
"""
ANCHOR = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
TICK = 10


def at(seconds: float) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    rows = []
    for line in GOLDEN.splitlines():
        i, name, o, d, t, link, x, s, v = line.split(",")
        rows.append((int(i), name, o, d, float(t), link, float(x), float(s), float(v)))
    traj = spark.createDataFrame(rows, TRAJECTORY)
    traj.coalesce(1).write.parquet(f"{folder}/trajectories.parquet")
    links = spark.createDataFrame([(n, "a", "b", 500.0, 50.0, 1, 0) for n in "ABC"], LINKS)
    links.coalesce(1).write.parquet(f"{folder}/links.parquet")
    kept = replay_rule(traj, TICK)
    obs = as_observations(kept, ANCHOR).withColumn("batch_id", F.col("time").cast("long") * 0 - 1)
    obs.coalesce(1).write.parquet(f"{folder}/observations.parquet")
    stats = trajectory_jobs.replay_link_stats(spark, folder, ANCHOR, TICK)
    stats.select("time", "link", "vcount", "vspeed", "batch_id").coalesce(1).write.parquet(
        f"{folder}/link_stats.parquet"
    )
    return folder


def table(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_on_road_and_due_rows(spark, golden_dir):
    assert trajectory_jobs.on_road_samples(spark, golden_dir).count() == 11
    assert trajectory_jobs.replay_as_of(spark, golden_dir, ANCHOR, elapsed=5).count() == 4
    assert table(trajectory_jobs.position_range(spark, golden_dir), "min_x", "max_x") == [(-1.0, 480.0)]


def test_link_statistics_per_batch(spark, golden_dir):
    got = trajectory_jobs.replay_link_stats(spark, golden_dir, ANCHOR, TICK)
    rows = [(b, t, link, n, round(v, 6)) for b, t, link, n, v in table(got, "batch_id", "time", "link", "vcount", "vspeed")]
    assert rows == [
        (0, at(5), "A", 3, 20.0),
        (0, at(5), "C", 1, 0.0),
        (1, at(10), "A", 3, 26.333333),
        (1, at(10), "B", 1, 8.0),
        (1, at(10), "C", 1, 0.0),
        (2, at(20), "B", 2, 26.0),
    ]


def test_distances(spark, golden_dir):
    start, end = at(0), at(30)
    span = dict(table(store_jobs.vehicle_span(spark, golden_dir, start, end), "name", "distance"))
    positive = dict(table(store_jobs.vehicle_span_positive(spark, golden_dir, start, end), "name", "distance"))
    route = dict(table(store_jobs.route_length(spark, golden_dir, start, end), "name", "distance"))
    assert span == {"1": 400.0, "2": 430.0, "3": 0.0, "4": 40.0}
    assert positive == {"1": 300.0, "2": 430.0, "3": 0.0, "4": 40.0}
    assert route == {"1": 600.0, "2": 430.0, "3": 0.0, "4": 40.0}


@pytest.mark.parametrize(
    "start,end,expect",
    [
        (0, 30, {"emptiest_link": ("B", 1), "busiest_link": ("A", 3), "fastest_link": ("A", 26.333333),
                 "slowest_link": ("B", 8), "longest_route": ("2", 430), "shortest_route": ("3", 0)}),
        (10, 15, {"emptiest_link": ("B", 1), "busiest_link": ("A", 3), "fastest_link": ("A", 26.333333),
                  "slowest_link": ("B", 8), "longest_route": ("1", 250), "shortest_route": ("2", 0)}),
    ],
)
def test_rankings_and_report(spark, golden_dir, start, end, expect):
    s, e = at(start), at(end)
    single = {
        "emptiest_link": (store_jobs.emptiest_link, "link", "vcount"),
        "busiest_link": (store_jobs.busiest_link, "link", "vcount"),
        "fastest_link": (store_jobs.fastest_link, "link", "vspeed"),
        "slowest_link": (store_jobs.slowest_link, "link", "vspeed"),
        "longest_route": (store_jobs.longest_route, "name", "distance"),
        "shortest_route": (store_jobs.shortest_route, "name", "distance"),
    }
    for question, (job, subject, value) in single.items():
        rows = job(spark, golden_dir, s, e).collect()
        assert len(rows) == 1 and rows[0]["rank"] == 1
        assert (rows[0][subject], round(rows[0][value], 6)) == expect[question], question
    report = {
        r["question"]: (r["subject"], round(r["value"], 6))
        for r in store_jobs.period_report(spark, golden_dir, s, e).collect()
    }
    assert report == {q: (sub, float(v)) for q, (sub, v) in expect.items()}


def test_empty_period_gives_no_rows(spark, golden_dir):
    s, e = at(1000), at(2000)
    for job in (store_jobs.emptiest_link, store_jobs.fastest_link, store_jobs.longest_route):
        assert job(spark, golden_dir, s, e).count() == 0
    assert store_jobs.period_report(spark, golden_dir, s, e).count() == 0


def test_k_larger_than_one(spark, golden_dir):
    rows = store_jobs.busiest_link(spark, golden_dir, at(0), at(30), k=3).collect()
    assert [(r["rank"], r["link"], r["vcount"]) for r in rows] == [(1, "A", 3), (2, "A", 3), (3, "B", 2)]


def test_vehicle_trips(spark, golden_dir):
    rows = {r["name"]: r for r in store_jobs.vehicle_trips(spark, golden_dir, at(0), at(30)).collect()}
    assert set(rows) == {"1", "2", "3", "4"}
    one = rows["1"]
    assert (one["first_seen"], one["last_seen"]) == (at(5), at(20))
    assert (one["origin"], one["destination"], one["samples"], one["links"]) == ("P", "Q", 4, 2)
    assert one["mean_speed"] == pytest.approx(37.5)
    assert rows["2"]["mean_speed"] == pytest.approx(10.0)

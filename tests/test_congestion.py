"""Congestion episodes against a walk over each link's windows, in any arrival order."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

import pytest

from roadpulse.schemas import ENVELOPE, LINKS
from roadpulse.sources.messages import landed_stream
from roadpulse.sources.tables import read_table
from roadpulse.streaming import jobs
from roadpulse.streaming.congestion_watch import CongestionWatch
from roadpulse.streaming.ingest import checkpoint_token
from tests.helpers import diff, rows_of, same_rows, spark_rows

FIVE = dt.timedelta(minutes=5)


def walked(windows: list, free_flow: dict, share: float):
    """Episodes from rows of window_start, link, vcount, vspeed."""
    slow = defaultdict(dict)
    for start, link, vcount, vspeed in windows:
        if link in free_flow and vspeed is not None and vspeed < share * free_flow[link]:
            slow[link][start] = vcount, vspeed
    out = []
    for link, by_start in slow.items():
        run = []
        for start in sorted(by_start):
            if run and run[-1] + FIVE != start:
                out.append((link, run))
                run = []
            run.append(start)
        out.append((link, run))
    return rows_of(
        (link, run[0], run[-1] + FIVE, sum(slow[link][s][0] for s in run), min(slow[link][s][1] for s in run)) for link, run in out
    )


@pytest.mark.parametrize("share", [0.5, 0.9])
def test_episodes_of_the_message_stream(spark, data_root, share):
    tables = f"{data_root}/odd"
    stats = jobs.link_stats_windowed(spark, tables).select("window_start", "link", "vcount", "vspeed")
    free_flow = {row["link"]: row["free_flow_speed"] for row in read_table(spark, tables, "links").collect()}
    want = walked([tuple(row) for row in stats.collect()], free_flow, share)
    got = spark_rows(jobs.congestion_episodes(spark, tables, share))
    assert same_rows(got, want) and len(want) > 20, diff(got, want)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_any_arrival_order_gives_the_same_episodes(spark, work_dir, seed):
    links = spark.createDataFrame([("A", "n", "m", 1.0, 50.0, 1, 0), ("B", "m", "n", 1.0, 50.0, 1, 0)], LINKS)
    pick, start = random.Random(5), dt.datetime(2024, 3, 5, 22)
    samples = []
    for link in "AB":
        for window in range(50):
            speeds = pick.choices([10.0, 20.0, 30.0, 60.0], k=pick.randrange(3))
            if link == "A" and 20 < window < 28:  # across midnight
                speeds = [10.0, 12.0]
            samples += [(start + window * FIVE, link, speed) for speed in speeds]
    stats = defaultdict(list)
    for time, link, speed in samples:
        stats[time, link].append(speed)
    want = walked([(time, link, len(s), sum(s) / len(s)) for (time, link), s in stats.items()], {"A": 50.0, "B": 50.0}, 0.5)

    random.Random(seed).shuffle(samples)
    rows = [
        ("t", 0, i, dt.datetime(2024, 3, 6, 5), None, json.dumps({"name": "v", "time": time.isoformat(), "link": link, "speed": speed}).encode())
        for i, (time, link, speed) in enumerate(samples)
    ]
    watch = CongestionWatch(spark, f"{work_dir}/watch", links)
    for part in range(4):
        # The watch stops and starts again between the parts.
        spark.createDataFrame(rows[part::4], ENVELOPE).coalesce(1).write.mode("append").parquet(f"{work_dir}/topic")
        stream = landed_stream(spark, f"{work_dir}/topic")
        watch.start(stream, f"{work_dir}/checkpoint", {"availableNow": True}).awaitTermination()
    got = spark_rows(watch.episodes())
    assert same_rows(got, want) and len(want) > 8, diff(got, want)
    assert any(row[1].date() != row[2].date() for row in want)
    # A retried micro-batch changes nothing.
    watch.add(spark.createDataFrame(rows[3::4], ENVELOPE), f"{checkpoint_token(f'{work_dir}/checkpoint')}-e{3:012d}")
    assert same_rows(spark_rows(watch.episodes()), want)

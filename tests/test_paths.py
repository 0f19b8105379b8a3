"""Fastest paths against Dijkstra's algorithm in plain Python."""

from __future__ import annotations

import heapq
import math
import random

import pytest

from roadpulse.operators.paths import fastest_paths
from roadpulse.plans import store_jobs
from roadpulse.sources.tables import read_table


def dijkstra(roads: list[tuple], origin: str) -> dict[str, float]:
    """Seconds to every node that can be reached; roads are (origin, destination, link, seconds)."""
    leaving, best, queue = {}, {}, [(0.0, origin)]
    for a, b, _, seconds in roads:
        leaving.setdefault(a, []).append((b, seconds))
    while queue:
        so_far, node = heapq.heappop(queue)
        if node not in best:
            best[node] = so_far
            for other, seconds in leaving.get(node, []):
                heapq.heappush(queue, (so_far + seconds, other))
    del best[origin]
    return best


def check(found: list, roads: list[tuple]) -> None:
    """Every reachable pair is there, as fast as can be, with links that lead from one end to the other."""
    by_link = {link: (a, b, seconds) for a, b, link, seconds in roads}
    times = {(a, b): seconds for a in {road[0] for road in roads} for b, seconds in dijkstra(roads, a).items()}
    assert {(origin, destination) for origin, destination, _, _ in found} == set(times) and len(found) == len(times)
    for origin, destination, seconds, path in found:
        at, total = origin, 0.0
        for link in path:
            start, at_next, more = by_link[link]
            assert start == at
            at, total = at_next, total + more
        assert at == destination
        assert math.isclose(seconds, times[origin, destination]) and math.isclose(total, seconds)


@pytest.mark.parametrize("seed", [1, 2])
def test_random_networks_with_cycles_and_dead_ends(spark, seed):
    pick = random.Random(seed)
    roads = [(f"n{pick.randrange(15)}", f"n{pick.randrange(15)}", f"r{i}", pick.choice([1.0, 2.5, 7.0])) for i in range(28)]
    roads += [(f"c{i}", f"c{i + 1}", f"chain{i}", 1.0) for i in range(20)]
    rows = [(measure, a, b, link, seconds) for measure in ("one", "two") for a, b, link, seconds in roads]
    rows = [(m, a, b, link, s * 2 if m == "two" and link == "r3" else s) for m, a, b, link, s in rows]
    table = spark.createDataFrame(rows, "measure string, origin string, destination string, link string, seconds double")
    found = fastest_paths(table).select("measure", "origin", "destination", "seconds", "path").collect()
    for measure in ("one", "two"):
        own = [(a, b, link, s) for m, a, b, link, s in rows if m == measure]
        check([tuple(row)[1:] for row in found if row["measure"] == measure], own)


def test_the_road_network(spark, data_root, work_dir):
    tables = f"{data_root}/sf0.001"
    links = read_table(spark, tables, "links").collect()
    closed = [row["link"] for row in links[:12]]
    open_links = read_table(spark, tables, "links").selectExpr(
        "* except (length)", f"if(link in ({', '.join(map(repr, closed))}), 0D, length) as length"
    )
    open_links.write.parquet(f"{work_dir}/links.parquet")
    read_table(spark, tables, "observations").write.parquet(f"{work_dir}/observations.parquet")
    rows = store_jobs.fastest_paths(spark, work_dir).collect()
    speeds = {row["link"]: row["vspeed"] for row in store_jobs.link_stats_period(spark, tables).collect()}
    observed, free = [], []
    for row in links:
        if row["link"] not in closed:
            speed = speeds.get(row["link"])
            speed = speed if speed is not None and speed > 0 else row["free_flow_speed"]
            ends = row["from_node"], row["to_node"], row["link"]
            observed.append((*ends, row["length"] / speed))
            free.append((*ends, row["length"] / row["free_flow_speed"]))
    check([(r["origin"], r["destination"], r["seconds"], r["path"]) for r in rows], observed)
    times = {a: dijkstra(free, a) for a in {road[0] for road in free}}
    assert all(math.isclose(r["free_flow_seconds"], times[r["origin"]][r["destination"]]) for r in rows)


def test_no_roads(spark):
    table = spark.createDataFrame([], "measure string, origin string, destination string, link string, seconds double")
    assert fastest_paths(table).count() == 0

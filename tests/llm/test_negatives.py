"""Hard negatives against comparing all rows."""

import math
import random

import numpy as np
import pytest

from roadpulse.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<double>, id string"


def plain(rows: list[tuple], anchors: list[int], positives: int, count: int) -> list[tuple]:
    usable = {}
    for i, label, vector, _ in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = label, [math.floor(256 * x) for x in vector]
    out = []
    for anchor in anchors:
        if anchor not in usable:
            continue
        label, vector = usable[anchor]
        scored = sorted(
            (-sum(a * b for a, b in zip(vector, v)), i, other) for i, (other, v) in usable.items() if i != anchor
        )
        for score, near, _ in [row for row in scored if row[2] == label][:positives]:
            fits = [row for row in scored if row[2] != label and 50 * -score <= 100 * -row[0] <= 95 * -score]
            out += [(anchor, near, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits[:count], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(9)
    centres = [[pick.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = []
    for i in range(900):
        centre = pick.choice(centres)
        rows.append((i, pick.choice([0, 0, 0, 1, 2]), [c + pick.gauss(0, 0.7) for c in centre], "x"))
    rows += [(900, None, [1.0] * 6, "x"), (910, 1, None, "x"), (920, 1, [1.0, None] * 3, "x"), (930, 1, [float("inf")] * 6, "x")]
    rows += [(940, 1, [0.0] * 6, "x"), (950, 2, [1.0, 2.0], "x"), (960, 7, [1.0] * 6, "x"), (970, 8, [9.0] * 6, "x")]
    rows += [(i, *rows[30][1:]) for i in range(1000, 1100)]
    return [*rows, rows[30], rows[30], rows[31]]


@pytest.mark.parametrize(("positives", "count"), [(5, 3), (1, 20)])
@pytest.mark.parametrize("shard_rows", [negatives.SHARD_ROWS, 150])
def test_negatives_equal_brute_force(spark, rows, monkeypatch, positives, count, shard_rows):
    monkeypatch.setattr(negatives, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(negatives, "CLUSTER_ANCHORS", 20)
    table = spark.createDataFrame(rows, SCHEMA)
    got = negatives.hard_negatives(table, table.where("vec_id % 10 = 0"), positives, count).collect()
    want = plain(rows, [i for i in range(0, 1100, 10)], positives, count)
    assert sorted(tuple(r) for r in got) == want and len(want) > 300


def test_walks_stop_early_and_miss_nothing():
    random_rows = np.random.default_rng(2)
    centres = random_rows.normal(0, 100, (20, 8))
    vectors = np.floor(centres[random_rows.integers(0, 20, 20_000)] + random_rows.normal(0, 10, (20_000, 8))).astype(np.int64)
    every = negatives.Candidates(np.arange(20_000), np.zeros(20_000, np.int64), vectors)
    near = np.argsort(-(vectors @ centres[0]))[:100]
    members = negatives.Candidates(near, np.zeros(100, np.int64), vectors[near])
    radius = negatives._angles(members.vectors.astype(float), negatives._units(centres[:1])).max()
    listed = every.sorted_for(negatives._units(centres[:1])[0], radius)
    anything = np.full((100, 1), 1 << 62)
    row, _, candidate, score, compared = negatives.walk(members, True, -anything, anything, listed, 5)
    assert compared < 0.5 * 100 * 20_000
    for member in range(100):
        scores = vectors @ members.vectors[member]
        order = [i for i in np.lexsort([every.ids, -scores]) if i != near[member]][:5]
        assert listed.ids[candidate[row == member]].tolist() == order
        assert score[row == member].tolist() == scores[order].tolist()


def test_large_numbers_stay_exact(spark):
    rows = [(i, i % 2, [float(2**20 + i), 1.0 + i], "x") for i in range(60)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = negatives.hard_negatives(table, table.where("vec_id = 30"), 5, 3).collect()
    assert sorted(tuple(r) for r in got) == plain(rows, [30], 5, 3)


def test_no_rows(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    assert negatives.hard_negatives(table.limit(0), table).count() == 0
    assert negatives.hard_negatives(table, table.limit(0)).count() == 0
    assert negatives.hard_negatives(table, table.where("vec_id in (960, 970)")).count() == 0

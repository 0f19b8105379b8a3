"""Approximate nearest neighbours by robust-pruned graphs, one per shard.

Vectors are dealt to shards of a bounded size by a hash.  Each shard's graph
grows in batches: a greedy search from the entry point proposes neighbours for
the new vectors, and robust pruning keeps the nearest proposal and drops those
that lie much closer to it than to the new vector, so the edges kept point in
different directions.  A query walks every shard's graph with a beam, and the
best of all shards are its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8_000
DEGREE = 32
BEAM = 96
RELAX = 1.2
BATCH = 512


def prune(points: np.ndarray, own: np.ndarray, proposed: np.ndarray, relax: float, degree: int) -> np.ndarray:
    """Each row's diverse neighbours among its proposals (-1: none), nearest first."""
    # Seen from the row's own point, so that distances far below 1 keep their digits.
    vectors = points[proposed] - points[own][:, None]
    distance = np.einsum("bcd,bcd->bc", vectors, vectors)
    between = distance[:, :, None] + distance[:, None] - 2 * np.matmul(vectors, vectors.transpose(0, 2, 1))
    order = np.sort(proposed, axis=1)
    twice = np.zeros(proposed.shape, bool)
    if (order[:, 1:] == order[:, :-1]).any():
        by = np.argsort(proposed, axis=1, kind="stable")
        same = np.diff(np.take_along_axis(proposed, by, 1), axis=1, prepend=-2) == 0
        np.put_along_axis(twice, by, same, 1)
    distance[twice | (proposed < 0) | (proposed == own[:, None])] = np.inf
    kept = np.full((len(own), degree), -1)
    rows = np.arange(len(own))
    for k in range(degree):
        nearest = distance.argmin(1)
        found = np.isfinite(distance[rows, nearest])
        if not found.any():
            break
        kept[found, k] = proposed[rows, nearest][found]
        distance[relax * between[rows, nearest] <= distance] = np.inf
        distance[rows, nearest] = np.inf
    return kept


def walk(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """The ``beam`` nearest points that a greedy walk from point 0 meets, per query (-1: fewer)."""
    n, rows = len(queries), np.arange(len(queries))
    best = np.full((n, beam), -1)
    score = np.full((n, beam), -np.inf, np.float32)
    done = np.ones((n, beam), bool)
    best[:, 0], score[:, 0], done[:, 0] = 0, queries @ points[0], False
    seen = np.zeros((n, len(points)), bool)
    seen[:, 0] = True
    while not done.all():
        going = np.flatnonzero(~done.all(1))
        at = np.where(done[going], -np.inf, score[going]).argmax(1)
        done[going, at] = True
        near = edges[best[going, at]]
        new = (near >= 0) & ~seen[going[:, None], near]
        seen[going[:, None], np.where(new, near, 0)] = True
        near_score = np.einsum("bkd,bd->bk", points[near], queries[going])
        near_score[~new] = -np.inf
        all_scores = np.concatenate([score[going], near_score], 1)
        top = np.argpartition(-all_scores, beam - 1, axis=1)[:, :beam]
        score[going] = np.take_along_axis(all_scores, top, 1)
        best[going] = np.take_along_axis(np.concatenate([best[going], near], 1), top, 1)
        done[going] = np.take_along_axis(np.concatenate([done[going], ~new], 1), top, 1)
    best[np.isneginf(score)] = -1
    return best[rows]


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relax: float = RELAX) -> np.ndarray:
    """Each point's edges (-1: none), for points of unit length with 1 taken off the last coordinate."""
    edges = np.full((len(points), degree), -1)
    whole = points.copy()
    whole[:, -1] += 1
    start, size = 1, 1
    while start < len(points):
        new = np.arange(start, min(len(points), start + size))
        edges[new] = prune(points, new, walk(points, edges[:start], whole[new], beam), relax, degree)
        back: dict[int, list[int]] = {}
        for source, targets in zip(new.tolist(), edges[new].tolist(), strict=True):
            for target in targets:
                if target >= 0:
                    back.setdefault(target, []).append(source)
        full = []
        for target, sources in back.items():
            free = np.flatnonzero(edges[target] < 0)
            if len(free) >= len(sources):
                edges[target, free[: len(sources)]] = sources
            else:
                full.append((target, sources))
        for i in range(0, len(full), BATCH):
            part = full[i : i + BATCH]
            proposed = np.full((len(part), degree + max(len(s) for _, s in part)), -1)
            for row, (target, sources) in enumerate(part):
                proposed[row, :degree] = edges[target]
                proposed[row, degree : degree + len(sources)] = sources
            own = np.array([target for target, _ in part])
            edges[own] = prune(points, own, proposed, relax, degree)
        start, size = start + len(new), min(BATCH, start + len(new))
    return edges


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each query, but for its own id.

    Both have ``vec_id`` (long) and ``embedding`` (array of numbers).  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` in double
    precision; ties go to the smaller id.  Vectors that are null, zero, or
    hold a null or non-finite number take no part, nor do null ids.  Rows that
    repeat an id and vector count once.  Equal vectors are one point of the
    graph that stands for its ``k + 1`` smallest ids, which is all that an
    answer can hold.
    """

    def usable(df: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        zero = F.forall(vector, lambda x: x == 0)
        return df.select(F.col("vec_id").cast("long"), vector.alias("v")).where(
            F.col("vec_id").isNotNull() & F.col("v").isNotNull() & ~wrong & ~zero
        )

    rows = usable(vectors)
    # Ids of equal vectors, cut to the smallest at each of two steps, so no group is gathered whole.
    smallest = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))), 1, k + 1)
    parts = rows.groupBy("v", F.pmod(F.hash("vec_id"), F.lit(1024)).alias("_part")).agg(
        F.slice(F.array_sort(F.collect_set("vec_id")), 1, k + 1).alias("ids")
    )
    points = parts.groupBy("v").agg(smallest.alias("ids"))
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    dealt = points.select(F.pmod(F.xxhash64("v"), F.lit(shards)).cast("int").alias("shard"), "ids", "v")
    asked = usable(queries).distinct().select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.array("vec_id").alias("ids"),
        "v",
    )
    both = dealt.withColumn("is_query", F.lit(False)).union(asked.withColumn("is_query", F.lit(True)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, ids, parts, graph = None, [], [], None
        for batch in batches:
            for group in _runs(batch):
                number, is_query = group.column(0)[0].as_py(), group.column(3)[0].as_py()
                found = np.stack(group.column(2).to_pylist())
                if number != shard:
                    shard, ids, parts, graph = number, [], [], None
                if not is_query:
                    ids += group.column(1).to_pylist()
                    parts.append(found)
                elif parts:
                    if graph is None:
                        exact = np.concatenate(parts)
                        graph = _index(exact)
                    for i in range(0, len(found), BATCH):
                        own = [x[0] for x in group.column(1)[i : i + BATCH].to_pylist()]
                        yield from _answers(own, found[i : i + BATCH], ids, exact, graph, k)

    near = (
        both.repartitionById(shards, F.col("shard"))
        .sortWithinPartitions("shard", "is_query")
        .mapInArrow(search, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        near.distinct()
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch cut where the shard or the kind of row changes."""
    kind = 2 * batch.column(0).to_numpy() + batch.column(3).to_numpy(zero_copy_only=False)
    edges = [*np.flatnonzero(np.diff(kind, prepend=-1)), len(kind)]
    for a, b in zip(edges, edges[1:], strict=False):
        yield batch.slice(a, b - a)


def _index(exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points whose nearness is inner product, and their graph.

    One more coordinate brings all vectors to the same length; a query has
    zero there, so its order of inner products stays.  The coordinate is kept
    less 1: it is near 1 for vectors much shorter than the longest, and single
    precision would not tell them apart.
    """
    lengths = np.linalg.norm(exact, axis=1)
    longest = lengths.max()
    square = np.minimum(1, (lengths / longest) ** 2)
    lowered = -square / (1 + np.sqrt(1 - square))
    points = np.concatenate([exact / longest, lowered[:, None]], 1).astype(np.float32)
    return points, build_graph(points)


def _answers(
    own: list[int], found: np.ndarray, ids: list[list[int]], exact: np.ndarray, graph: tuple, k: int
) -> Iterator[pa.RecordBatch]:
    points, edges = graph
    asked = found / np.linalg.norm(found, axis=1)[:, None]
    asked = np.concatenate([asked, np.zeros((len(found), 1))], 1).astype(np.float32)
    near = walk(points, edges, asked, BEAM)
    out: list[tuple[int, int, float]] = []
    for query, vector, candidates in zip(own, found, near, strict=True):
        candidates = candidates[candidates >= 0]
        scores = (exact[candidates] * vector).sum(1)
        best = sorted(
            (-score, i) for c, score in zip(candidates, scores.tolist(), strict=True) for i in ids[c] if i != query
        )
        out += [(query, i, -score) for score, i in best[:k]]
    columns = list(zip(*out, strict=True)) or [[], [], []]
    kinds = pa.int64(), pa.int64(), pa.float64()
    yield pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["query_id", "vec_id", "score"]
    )

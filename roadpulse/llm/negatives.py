"""Mining hard negatives: near rows of another label, by lists that clusters of anchors share.

Anchors are clustered by direction.  A shard of candidates is sorted once for
each cluster, by the largest inner product that any member could have with
them: the angle between a candidate and a member is at least its angle to the
cluster's centre less the cluster's radius.  Every member walks that list from
the top and stops where no candidate further down can still enter its answer,
so the answer is exact.

Positives come first.  Their scores give each anchor a band of scores in which
its negatives lie, and a second walk fills the bands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.staging import staged

# Components are compared as whole numbers of this fraction.
SCALE = 256
SHARD_ROWS = 1 << 16
# Anchors per cluster to aim for, clusters at most, and anchors that the centres are fitted on.
CLUSTER_ANCHORS = 256
MOST_CLUSTERS = 256
SAMPLE = 8192
MEMBERS_AT_ONCE = 512
CANDIDATES_AT_ONCE = 4096
_LOWEST, _HIGHEST = -(1 << 62), 1 << 62


def whole_vector(embedding: Column, scale: int = SCALE) -> Column:
    """The vector's components times ``scale``, rounded down; null if one is null or not finite, or all are too large."""
    vector = embedding.cast("array<double>")
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    square = F.aggregate(vector, F.lit(0.0), lambda total, x: total + (scale * x) * (scale * x))
    return F.when(~wrong & (square < 2.0**57), F.transform(vector, lambda x: F.floor(scale * x)))


def fit_centres(vectors: np.ndarray, count: int) -> np.ndarray:
    """Unit vectors that the directions of ``vectors`` lie near."""
    units = _units(vectors)
    centres = units[:count]
    for _ in range(8):
        nearest = (units @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = np.where(np.any(sums, axis=1, keepdims=True), _units(sums), centres)
    return centres


def _units(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(length == 0, 1, length)


def _angles(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip((_units(vectors) * centres).sum(1), -1, 1))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 0))


class Candidates:
    """One shard's candidates, in the order that a cluster's members walk them."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.lengths = np.linalg.norm(vectors.astype(float), axis=1)
        self.bounds = np.zeros(0)

    def sorted_for(self, centre: np.ndarray, radius: float) -> Candidates:
        """The candidates by falling bound on their inner product with a member of length 1."""
        nearest = np.maximum(0, _angles(self.vectors.astype(float), centre) - radius)
        bounds = self.lengths * np.cos(nearest)
        order = np.argsort(-bounds, kind="stable")
        out = Candidates(self.ids[order], self.labels[order], self.vectors[order])
        out.bounds = bounds[order]
        return out


def walk(
    members: Candidates, same_label: bool, lowest: np.ndarray, highest: np.ndarray, listed: Candidates, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
    """Each member's ``k`` best candidates in each of its bands of scores, and how many pairs were compared.

    ``lowest`` and ``highest`` have a row per member and a column per band.
    Returns the members' and bands' numbers, the candidates' numbers and the scores.
    """
    # Products are exact: single precision holds whole numbers up to 2**24, double up to 2**53.
    longest = members.lengths.max(initial=0) * listed.lengths.max(initial=0)
    kind = np.float32 if longest < 1 << 24 else np.float64 if longest < 1 << 53 else np.int64
    mine, theirs = members.vectors.astype(kind), listed.vectors.astype(kind)
    slack = 1e-6 * (longest + 1)
    n_bands = lowest.shape[1]
    needed = lowest.copy()
    best = tuple(np.zeros(0, np.int64) for _ in range(3))  # member * bands + band, candidate, score
    start, size, compared = 0, 256, 0
    while start < len(listed.ids):
        reach = members.lengths * listed.bounds[start] + slack
        going = np.flatnonzero(((needed <= reach[:, None]) & (lowest <= highest)).any(1))
        if not len(going):
            break
        part = slice(start, start + size)
        scores = mine[going] @ theirs[part].T
        compared += scores.size
        fits = (members.labels[going][:, None] == listed.labels[part]) == same_label
        fits &= members.ids[going][:, None] != listed.ids[part]
        found = [best]
        for band in range(n_bands):
            inside = fits & (scores >= needed[going, band][:, None]) & (scores <= highest[going, band][:, None])
            row, column = np.nonzero(inside)
            found.append((going[row] * n_bands + band, column + start, scores[row, column].astype(np.int64)))
        place, candidate, score = map(np.concatenate, zip(*found, strict=True))
        order = np.lexsort([listed.ids[candidate], -score, place])
        place, candidate, score = place[order], candidate[order], score[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        last = rank == k - 1
        needed.ravel()[place[last]] = score[last]
        best = tuple(column[rank < k] for column in (place, candidate, score))
        start, size = start + size, min(2 * size, CANDIDATES_AT_ONCE)
    return best[0] // n_bands, best[0] % n_bands, best[1], best[2], compared


def _best(points: DataFrame, asked: DataFrame, same_label: bool, k: int, shards: int, clusters) -> DataFrame:
    """The ``k`` best points in each band of each row asked for: ``anchor``, ``band``, ``id``, ``score``, ``rank``."""
    columns = ["shard", "cluster", "id", "label", "v", "lowest", "highest"]
    none = F.array().cast("array<long>")
    dealt = points.select(
        F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"),
        F.lit(-1).alias("cluster"), "id", "label", "v", none.alias("lowest"), none.alias("highest"),
    )
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    both = dealt.union(asked.select(everywhere, *columns[1:]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, radii = clusters.value
        shard, parts, listed, sorted_for = None, [], None, None
        for batch in batches:
            keys = batch.column(0).to_numpy().astype(np.int64) << 32 | (batch.column(1).to_numpy() + 1)
            edges = [*np.flatnonzero(np.diff(keys, prepend=-1)), len(keys)]
            for a, b in zip(edges, edges[1:], strict=False):
                run = batch.slice(a, b - a)
                number, cluster = run.column(0)[0].as_py(), run.column(1)[0].as_py()
                if number != shard:
                    shard, parts, listed, sorted_for = number, [], None, None
                ids, labels = run.column(2).to_numpy(), run.column(3).to_numpy()
                if cluster < 0:
                    parts.append((ids, labels, _matrix(run.column(4))))
                    continue
                if not parts:
                    continue
                if sorted_for != cluster:
                    whole = Candidates(*map(np.concatenate, zip(*parts, strict=True)))
                    listed, sorted_for = whole.sorted_for(centres[cluster], radii[cluster]), cluster
                for i in range(0, len(ids), MEMBERS_AT_ONCE):
                    some = slice(i, i + MEMBERS_AT_ONCE)
                    members = Candidates(ids[some], labels[some], _matrix(run.column(4)[some]))
                    bands = (_matrix(run.column(c)[some]) for c in (5, 6))
                    row, band, candidate, score, _ = walk(members, same_label, *bands, listed, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in (members.ids[row], band, listed.ids[candidate], score)],
                        names=["anchor", "band", "id", "score"],
                    )

    near = (
        both.repartitionById(shards, F.col("shard"))
        .sortWithinPartitions("shard", "cluster")
        .mapInArrow(search, "anchor long, band long, id long, score long")
    )
    order = Window.partitionBy("anchor", "band").orderBy(F.desc("score"), "id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
) -> DataFrame:
    """Hard negatives of each anchor and each of its nearest rows of the same label.

    Both tables have ``vec_id`` (long), ``label`` (int) and ``embedding``
    (array of numbers).  Nearness is the inner product of the vectors in
    whole 256ths, rounded down; ties go to the smaller id.  An anchor's
    positives are its nearest ``positives`` rows of its label.  For each, the
    nearest ``negatives`` rows of other labels are returned whose score is
    ``least_percent`` to ``most_percent`` per cent of the positive's:
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score``.

    Rows take no part if their id, label, vector or a component of it is null,
    if a component is not finite, or if the vector is longer than about a million,
    whose products would not fit.  Shorter vectors are filled up with zeros.
    Repeated rows count once; no row goes with another of its own id.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("int"), whole_vector(F.col("embedding")).alias("v"))
        return rows.dropna().distinct()

    points, asked = staged(usable(vectors), "points"), staged(usable(anchors), "anchors")
    count, width = points.agg(F.count("*"), F.max(F.size("v"))).first()
    width = max(width or 0, asked.agg(F.max(F.size("v"))).first()[0] or 0, 1)
    shards = -(-count // SHARD_ROWS) or 1
    filled = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("v"))).alias("v")
    points, asked = points.select("id", "label", filled), asked.select("id", "label", filled)

    sample = _matrix(asked.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").toArrow()["v"].combine_chunks())
    centres = np.zeros((1, width))
    if len(sample):
        wanted = min(MOST_CLUSTERS, -(-asked.count() // CLUSTER_ANCHORS), len(sample))
        centres = fit_centres(sample.astype(float), wanted)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(2)).astype(float)
            nearest = (vectors @ centres.T).argmax(1)
            columns = [*batch.columns, pa.array(nearest, pa.int32()), pa.array(_angles(vectors, centres[nearest]))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "label", "v", "cluster", "angle"])

    asked = staged(asked.mapInArrow(assigned, "id long, label int, v array<long>, cluster int, angle double"), "clusters")
    radii = np.zeros(len(centres))
    for cluster, angle in asked.groupBy("cluster").agg(F.max("angle")).collect():
        radii[cluster] = angle
    clusters = spark.sparkContext.broadcast((centres, radii))

    def band(*scores: int) -> Column:
        return F.array(*[F.lit(score).cast("long") for score in scores])

    open_bands = asked.withColumns({"lowest": band(_LOWEST), "highest": band(_HIGHEST)})
    near = staged(_best(points, open_bands, True, positives, shards, clusters), "positives")

    def floor_percent(scores: Column, percent: int) -> Column:
        return F.transform(scores, lambda s: F.floor(s.cast("decimal(18)") * percent / 100).cast("long"))

    ranked = near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("found"))
    scores = F.col("found.score")
    filler = F.array_repeat(F.lit(1).cast("long"), F.lit(positives) - F.size("found"))
    bands = ranked.select(
        F.col("anchor").alias("id"),
        F.concat(F.transform(floor_percent(F.transform(scores, lambda s: -s), least_percent), lambda s: -s), filler).alias("lowest"),
        F.concat(floor_percent(scores, most_percent), F.transform(filler, lambda s: s - 1)).alias("highest"),
    )
    far = _best(points, asked.join(bands, "id"), False, negatives, shards, clusters)
    pairs = near.select(
        F.col("anchor"), (F.col("rank") - 1).cast("long").alias("band"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return far.join(pairs, ["anchor", "band"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )

"""Removing repeated byte strings, by ranks of suffixes at growing lengths.

A suffix array sorts all suffixes; prefix doubling gets there by ranking
positions on their first bytes and ranking again on more, until a position's
rank is its own or covers the length asked for.  Here equal ranks are equal
64-bit hashes, and only positions that still share a rank go on:

1.  Of every ``LENGTH`` bytes the ``SEED``-byte string with the smallest hash is
    the anchor, so equal strings have equal anchors.  Anchors are ranked on
    their ``SEED`` bytes; most are unique and drop out.
2.  The others are ranked on all bytes of the strings they stand for.  Where
    two agree, all strings of the later one are repeats.
3.  First ones of their rank that share a seed with another rank lie at the
    edge of a repeat.  Only there are single strings ranked on all ``LENGTH``
    bytes.

Ranks are counted with map-side sums and joined as tables that adaptive
execution can split, so a passage in a third of all documents is no one's task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.batches import slices, texts
from roadpulse.llm.hashing import SpanHashes
from roadpulse.llm.staging import staged

LENGTH = 100
SEED = 48
# Bytes of a text that are hashed at a time; strings that cross are seen whole.
SEGMENT = 1 << 20
_LOW = np.uint64((1 << 24) - 1)


def anchors(data: bytes, seed: int = SEED, length: int = LENGTH) -> Iterator[tuple[np.ndarray, ...]]:
    """Per segment: seed hashes, context hashes, and the first and last start that each anchor stands for."""
    for offset in range(0, max(0, len(data) - length + 1), SEGMENT):
        hashes = SpanHashes(data[offset : offset + SEGMENT + length - 1])
        seeds = hashes.windows(seed)
        least = (seeds & ~_LOW) | np.arange(len(seeds), dtype=np.uint64)
        width, span = 1, length - seed + 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < span:
            least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
        at = (least & _LOW).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        last = np.append(first[1:], len(at)) - 1
        at = at[first]
        shape = ((at - first) * length + last - first).astype(np.uint64)
        yield seeds[at], hashes.of(first, last + length) + shape, first + offset, last + offset


def _places(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A start and how many more starts follow it, in one number that sorts by start."""
    return first * 128 + last - first


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a whole number ``_doc`` that orders documents; null ids come last, by text."""
    by_text = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    return docs.withColumn("_doc", F.coalesce(F.col("doc_id").cast("long"), by_text))


def _anchor_rows(docs: DataFrame) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found: list[list[np.ndarray]] = [[], [], [], []]
            for row, text in enumerate(texts(batch.column(1))):
                for seeds, contexts, first, last in anchors(text.encode()):
                    parts = seeds.view(np.int64), contexts.view(np.int64), _places(first, last)
                    for column, part in zip(found, (*parts, np.full(len(first), row)), strict=True):
                        column.append(part)
            if found[0]:
                seeds, contexts, places, owner = map(np.concatenate, found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seeds), pa.array(contexts), batch.column(0).take(pa.array(owner)), pa.array(places)],
                    names=["seed", "context", "_doc", "place"],
                )

    return docs.select("_doc", "text").mapInArrow(rows, "seed long, context long, _doc long, place long")


def _string_rows(docs: DataFrame) -> DataFrame:
    """The rank of every single string in ``places`` (array) of each document."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            for doc, text, places in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                packed = np.unique(np.asarray(places, np.int64))
                counts = packed % 128 + 1
                starts = np.repeat(packed // 128, counts)
                starts += np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts)
                ranks = SpanHashes(text.encode()).of(starts, starts + LENGTH)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ranks.view(np.int64)), pa.array(np.full(len(starts), doc)), pa.array(starts * 128)],
                    names=["rank", "_doc", "place"],
                )

    return docs.select("_doc", "text", "places").mapInArrow(rows, "rank long, _doc long, place long")


def _later(rows: DataFrame, firsts: DataFrame, keys: list[str]) -> DataFrame:
    """The places of rows that share a rank with an earlier one."""
    earlier = (F.col("_doc") > F.col("first._doc")) | (
        (F.col("_doc") == F.col("first._doc")) & (F.col("place") > F.col("first.place"))
    )
    return rows.join(firsts, keys).where(earlier).select("_doc", "place")


def _firsts(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.min(F.struct("_doc", "place")).alias("first"), F.count(F.lit(1)).alias("n")
    )


def repeated_places(docs: DataFrame) -> DataFrame:
    """``_doc`` and ``place`` (start * 128 + further starts) of all strings that also start earlier."""
    seeds = _anchor_rows(docs).groupBy("seed").agg(F.count(F.lit(1)).alias("n"))
    seeds = staged(seeds.where("n > 1").select("seed"), "seeds")
    shared = staged(_anchor_rows(docs).join(seeds, "seed", "left_semi"), "anchors")
    contexts = staged(_firsts(shared, ["seed", "context"]), "contexts")
    later = staged(_later(shared, contexts.where("n > 1").drop("n"), ["seed", "context"]), "later")

    mixed = contexts.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("seed")
    edges = (
        contexts.join(staged(mixed, "mixed"), "seed", "left_semi")
        .groupBy(F.col("first._doc").alias("_doc"))
        .agg(F.collect_list("first.place").alias("places"))
    )
    with_edges = docs.select("_doc", "text").join(staged(edges, "edges"), "_doc")
    strings = staged(_string_rows(with_edges), "strings")
    firsts = staged(_firsts(strings, ["rank"]).where("n > 1").drop("n"), "firsts")
    return later.union(_later(strings, firsts, ["rank"]))


def cut(data: bytes, places: list[int] | None) -> tuple[bytes, int]:
    """The bytes outside all repeated strings, and the number of runs taken out."""
    if not places:
        return data, 0
    packed = np.asarray(places, np.int64)
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, packed // 128, 1)
    np.add.at(change, packed // 128 + packed % 128 + LENGTH, -1)
    gone = np.cumsum(change)[:-1] > 0
    runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), runs


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``n_bytes``, ``n_spans`` removed and ``kept``, the bytes left.

    A byte goes if a string of ``LENGTH`` bytes over it also starts earlier: in
    a document with a smaller id, or before it in the same one.  Texts are
    UTF-8 bytes, null is empty.  Ids are whole numbers; null ids come last.
    Rows that repeat id and text are one document, each with its result.
    Rows of one id with different texts are not told apart: give them ids first.
    """
    docs = keyed(docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))
    places = repeated_places(docs).groupBy("_doc").agg(F.collect_list("place").alias("places"))

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            data = [text.encode() for text in texts(batch.column(1))]
            left = [cut(d, p) for d, p in zip(data, batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(map(len, data), pa.int64()),
                    pa.array([n for _, n in left], pa.int64()),
                    pa.array([kept for kept, _ in left], pa.binary()),
                ],
                names=["doc_id", "n_bytes", "n_spans", "kept"],
            )

    schema = docs.select("doc_id").schema.add("n_bytes", "long").add("n_spans", "long").add("kept", "binary")
    joined = docs.join(staged(places, "places"), "_doc", "left")
    return joined.select("doc_id", "text", "places").mapInArrow(removed, schema)

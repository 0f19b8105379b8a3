"""Removing repeated runs of lines, by a suffix array over the lines.

The suffix array is built by prefix doubling.  Places in the documents are
ranked by their line, then by pairs of ranks at a distance of 1, 2, 4 ... lines,
so a rank stands for twice as many lines each round.  Spark sorts the pairs;
places with a pair of their own have no repeat that long and drop out.  The
rounds end at the number of words that makes a run count, since every line has one.

Two places share a run of any length if they share the ranks of its first and of
its last lines.  A line goes if it lies in a run that has enough words and also
starts earlier; it then also lies in one that has too few without its first or
last line, so only those are looked up.  Where they overlap they make up the
longest common runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.llm.batches import slices, texts
from roadpulse.llm.staging import staged

LEAST_WORDS = 10
ASCII_SPACE = " \t\n\v\f\r"
# A document is known by its id and a hash of its text; null ids come last.
DOCUMENT = ["id", "text_hash"]
PLACE = [*DOCUMENT, "line"]


def shortest_runs(words: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """How many lines from each one, and up to each one, have enough words (0: there are not as many)."""
    upto = np.concatenate([[0], np.cumsum(words)])
    lines = np.arange(len(words))
    end = np.searchsorted(upto, upto[:-1] + least_words)
    start = np.searchsorted(upto, upto[1:] - least_words, side="right") - 1
    return np.where(end <= len(words), end - lines, 0), np.where(start >= 0, lines + 1 - start, 0)


def line_rows(docs: DataFrame, least_words: int) -> DataFrame:
    """Every line with a word: its place, two hashes, and the shortest runs from it and up to it."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            owner, number, digests, after, before = [], [], [], [], []
            for row, text in enumerate(texts(batch.column(2))):
                lines = [line for line in text.encode().split(b"\n") if line.strip()]
                if lines:
                    found = shortest_runs(np.array([len(line.split()) for line in lines]), least_words)
                    after.append(found[0])
                    before.append(found[1])
                    digests += map(xxhash.xxh3_128_digest, lines)
                    owner.append(np.full(len(lines), row))
                    number.append(np.arange(len(lines)))
            if owner:
                owners = pa.array(np.concatenate(owner))
                hashes = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(owners),
                        batch.column(1).take(owners),
                        *(pa.array(np.concatenate(c), pa.int32()) for c in (number, after, before)),
                        pa.array(hashes[:, 0].copy()),
                        pa.array(hashes[:, 1].copy()),
                    ],
                    names=[*PLACE, "after", "before", "first", "second"],
                )

    schema = "id long, text_hash long, line int, after int, before int, first long, second long"
    return docs.select(*DOCUMENT, "text").mapInArrow(rows, schema)


def ranked(places: DataFrame, keep: list[str]) -> DataFrame:
    """The places whose pair (first, second) others have too, with its ``rank`` in the order of all such pairs."""
    place = F.struct(*PLACE)
    shared = places.groupBy("first", "second").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a < b")
    in_order = shared.select("first", "second").repartitionByRange("first", "second").sortWithinPartitions("first", "second")
    # Numbers rise from partition to partition and within each.
    ranks = staged(in_order.withColumn("rank", F.monotonically_increasing_id()), "line-ranks")
    return staged(places.join(ranks, ["first", "second"]).select(*PLACE, *keep, "rank").distinct(), "ranked-lines")


def repeated_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Document, ``line`` and ``length`` of runs that also start earlier; together they cover all such runs."""
    lines = ranked(line_rows(docs, least_words), ["after", "before"])
    level = lines.select(*PLACE, "rank")
    levels, reach = [level], 1
    while 2 * reach <= least_words:
        following = level.select(*DOCUMENT, (F.col("line") - reach).alias("line"), F.col("rank").alias("second"))
        level = ranked(level.withColumnRenamed("rank", "first").join(following, PLACE), [])
        levels.append(level)
        reach *= 2

    starts = lines.where("after > 0").select(*PLACE, F.col("after").alias("length"))
    ends = lines.where("before > 0").select(
        *DOCUMENT, (F.col("line") - F.col("before") + 1).alias("line"), F.col("before").alias("length")
    )
    runs = staged(starts.union(ends).distinct(), "shortest-runs")
    found = []
    for k, level in enumerate(levels):
        reach = 1 << k
        here = runs.where(F.col("length").between(reach, 2 * reach - 1))
        head = here.join(level.withColumnRenamed("rank", "head"), PLACE)
        tail = level.select(*DOCUMENT, F.col("line").alias("at"), F.col("rank").alias("tail"))
        at = F.col("line") + F.col("length") - reach
        found.append(head.withColumn("at", at).join(tail, [*DOCUMENT, "at"]).select(*PLACE, "length", "head", "tail"))
    named = found[0]
    for more in found[1:]:
        named = named.union(more)
    named = staged(named, "named-runs")
    run, place = ["length", "head", "tail"], F.struct(*PLACE)
    firsts = named.groupBy(*run).agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    copies = named.join(staged(firsts.drop("last"), "first-runs"), run).where(place != F.col("first"))
    return copies.select(*PLACE, "length")


def without_lines(text: str, runs: list[dict] | None) -> tuple[str, int, int]:
    """The text without the runs, and how many lines and maximal runs went; blank lines go with the line above."""
    if not runs:
        return text, 0, 0
    gone = {i for run in runs for i in range(run["line"], run["line"] + run["length"])}
    kept, number, n_runs, before = [], -1, 0, False
    for line in text.split("\n"):
        if line.strip(ASCII_SPACE):
            number += 1
            n_runs += number in gone and not before
            before = number in gone
        if not before:
            kept.append(line)
    return "\n".join(kept), len(gone), n_runs


def remove_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``document``, the row of ``docs`` without later copies of line runs, and ``n_removed`` lines in ``n_runs`` runs.

    ``docs`` has ``doc_id``, ``text`` and any other columns.  A run counts from
    ``least_words`` words.  The first copy stays: that of the smallest id, or
    the first in its document.  Null texts stay null; texts without words stay
    as they are.  Ids are whole numbers; null ids come last.  Rows that repeat
    id and text are one document, each with its result; rows that share only
    the id are different ones.  A text of any length is read whole by one task.
    """
    docs = docs.withColumn("text", F.col("text").cast("string"))
    keyed = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("id"),
        F.xxhash64("text").alias("text_hash"),
        F.struct("*").alias("document"),
    )
    runs = (
        repeated_runs(keyed.select(*DOCUMENT, "document.text"), least_words)
        .distinct()
        .groupBy(*DOCUMENT)
        .agg(F.collect_list(F.struct("line", "length")).alias("runs"))
    )
    # Both sides grow with the corpus, so neither is ever sent to all tasks.
    joined = keyed.join(staged(runs, "runs").hint("merge"), DOCUMENT, "left").select("document", "runs")

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = batch.column(0)
            fields = dict(zip(names, rows.flatten(), strict=True))
            left = [
                (None, 0, 0) if t is None else without_lines(t, r)
                for t, r in zip(fields["text"].to_pylist(), batch.column(1).to_pylist(), strict=True)
            ]
            fields["text"] = pa.array([t for t, _, _ in left], pa.string())
            counts = [pa.array([row[k] for row in left], pa.int64()) for k in (1, 2)]
            whole = pa.StructArray.from_arrays([*fields.values()], fields=[*rows.type])
            yield pa.RecordBatch.from_arrays([whole, *counts], names=["document", "n_removed", "n_runs"])

    names = docs.columns
    schema = T.StructType([T.StructField("document", docs.schema)]).add("n_removed", "long").add("n_runs", "long")
    return joined.mapInArrow(removed, schema)

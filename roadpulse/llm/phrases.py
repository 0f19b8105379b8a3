"""Mining phrases whose words stand together more often than chance would have it.

Every phrase is known by a Rabin-Karp fingerprint, taken from running sums over
the words' hashes, so no phrase is built as text to be counted:

1.  Fingerprints of single words are counted over all documents.
2.  A pair can only be frequent if both words are, and a longer phrase if all
    its pairs are.  Those pairs are counted next, and then those phrases.
3.  Texts are dealt to many small groups, and each fingerprint's count comes
    with the first group that holds it.  Only there is the phrase written out,
    so a phrase is text once or a few times, however many documents hold it.

Counts also come with the sum of a second, independent hash.  Where that is not
the count times the hash of the phrase written out, different phrases have one
fingerprint.  Those are counted by their texts, so counts are exact.

Which fingerprints matter goes to the tasks as a bit map of fixed size.  It may
let others pass, which are dropped afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.hashing import RunHashes, SpanHashes, mixed
from roadpulse.llm.staging import staged
from roadpulse.llm.words import BYTES_AT_ONCE, joined, lowered, owners, text_slices, word_spans

LONGEST = 5
LEAST_COUNT = 100
NO_LANGUAGE = "und"
# The bit map's size, as a power of two: 4 MB.
MAP_BITS = 25
# Texts are dealt to this many groups, as a power of two.
GROUP_BITS = 16
# Bits of the second hash: few, so that its sums fit 64 bits.
CHECK_BITS = 24

_BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_IN_WORD = ~_BREAK & ~np.isin(np.arange(256), [0x20, 0x09])
_CHECKS = np.random.default_rng(12).integers(1, 1 << 64, 256, np.uint64)
_BREAKS = re.compile(rb"[.,;:!?\n-\r]")


class Phrases:
    """The words of some texts, and the fingerprints of all their phrases.

    A phrase lies within a piece: a part of a text without punctuation and line ends.
    """

    def __init__(self, codes: np.ndarray, bounds: np.ndarray, rows: pa.RecordBatch):
        self.codes, self.rows, self.names = lowered(codes), rows, rows.column(0)
        self.starts, self.ends = word_spans(self.codes, bounds, _IN_WORD)
        self.text = owners(self.starts, bounds)
        self.piece = np.cumsum(_BREAK[self.codes])[self.starts] + self.text
        name_codes, name_bounds = joined(self.names)
        self.language = SpanHashes(name_codes).of(name_bounds[:-1], name_bounds[1:])[self.text]
        self.hashes = SpanHashes(self.codes).of(self.starts, self.ends)
        self._runs = RunHashes(self.hashes)

    def fingerprints(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all phrases of ``size`` words, and their fingerprints, apart by language.

        The phrase of no words stands at every word.
        """
        after = max(0, size - 1)
        n = max(0, len(self.starts) - after)
        first = np.flatnonzero(self.piece[:n] == self.piece[after:][:n])
        return first, mixed(self._runs.windows(size)[first] + self.language[first] * np.uint64(2 * size + 1))

    @cached_property
    def _checks(self) -> RunHashes:
        return RunHashes(RunHashes(_CHECKS[self.codes]).of(self.starts, self.ends))

    def checks(self, first: np.ndarray, size: int) -> np.ndarray:
        """Second hashes of the phrases of ``size`` words that begin at ``first``."""
        return (self._checks.windows(size)[first] >> np.uint64(64 - CHECK_BITS)).astype(np.int64)

    def groups(self, first: np.ndarray) -> np.ndarray:
        """The groups of the texts in which the words ``first`` stand."""
        return self.rows.column(2).to_numpy()[self.text[first]]

    def word_numbers(self) -> np.ndarray:
        """A number for each word, alike only for words of equal bytes and language."""
        _, sample, number = np.unique(self.hashes ^ self.language, return_index=True, return_inverse=True)
        model = sample[number]
        length = self.ends - self.starts
        alike = (length == length[model]) & (self.language == self.language[model])
        rows = np.flatnonzero(alike)
        row = np.repeat(rows, length[rows])
        within = np.arange(len(row)) - np.repeat(np.cumsum(length[rows]) - length[rows], length[rows])
        differs = self.codes[self.starts[row] + within] != self.codes[self.starts[model[row]] + within]
        alike[row[differs]] = False
        return np.where(alike, number, len(sample) + np.arange(len(number)))

    def written(self, first: int, size: int) -> str:
        spans = zip(self.starts[first : first + size].tolist(), self.ends[first : first + size].tolist(), strict=True)
        return b" ".join(self.codes[a:b].tobytes() for a, b in spans).decode()


def parts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[Phrases]:
    """Texts a few at a time; one that is longer than all taken at once is cut between pieces."""
    for batch in text_slices(batches, 1):
        codes, bounds = joined(batch.column(1))
        start = 0
        while start < len(codes):
            cut = _BREAKS.search(codes, start + BYTES_AT_ONCE)
            end = cut.end() if cut else len(codes)
            yield Phrases(codes[start:end], np.clip(bounds, start, end) - start, batch)
            start = end


def _marked(frequent: np.ndarray, prints: np.ndarray) -> np.ndarray:
    at = prints >> np.uint64(64 - MAP_BITS)
    return (frequent[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def bit_map(prints: DataFrame) -> np.ndarray:
    """A bit for each value of the first ``MAP_BITS`` bits of the fingerprints, set where one begins so."""
    at = F.shiftrightunsigned("print", 64 - MAP_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(print, {64 - MAP_BITS}) & 63 as int))")
    rows = prints.groupBy(F.shiftright(at, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(1 << (MAP_BITS - 6), np.int64)
    out[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return out.view(np.uint64)


def tallied(part: Phrases, first: np.ndarray, prints: np.ndarray, size: int) -> pa.RecordBatch:
    """Each fingerprint of some phrases with its count, the sum of its second hashes and its first group."""
    order = np.argsort(prints)
    first, prints = first[order], prints[order]
    begins = np.flatnonzero(np.append(True, prints[1:] != prints[:-1])[: len(prints)])
    return pa.RecordBatch.from_arrays(
        [
            pa.array(prints[begins].view(np.int64)),
            pa.array(np.diff(begins, append=len(prints))),
            pa.array(np.add.reduceat(part.checks(first, size), begins)),
            pa.array(np.minimum.reduceat(part.groups(first), begins)),
        ],
        names=["print", "n", "checks", "home"],
    )


def _frequent(docs: DataFrame, least: int, sizes: range, shorter: DataFrame | None = None) -> DataFrame:
    """Fingerprints of phrases of the given sizes that occur ``least`` times.

    ``shorter`` has the frequent phrases of one word less than the first size.
    Only phrases made of those are counted.
    """
    known = None if shorter is None else docs.sparkSession.sparkContext.broadcast(bit_map(shorter))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts_of(batches):
            if known:
                first, prints = part.fingerprints(sizes[0] - 1)
                often = np.zeros(len(part.starts) + 1, bool)
                often[first] = _marked(known.value, prints)
            for size in sizes:
                first, prints = part.fingerprints(size)
                if known:
                    may = np.logical_and.reduce([often[first + k] for k in range(size - sizes[0] + 2)])
                    first, prints = first[may], prints[may]
                yield tallied(part, first, prints, size)

    counted = (
        docs.mapInArrow(rows, "print long, n long, checks long, home int")
        .groupBy("print")
        .agg(F.sum("n").alias("n"), F.sum("checks").alias("checks"), F.min("home").alias("home"))
    )
    return staged(counted.where(F.col("n") >= least), "frequent-phrases")


def written_at_home(part: Phrases, homes: np.ndarray) -> pa.RecordBatch:
    """The phrases of a part that are marked for the group of their text, each once, with both hashes."""
    found = []
    for size in range(LONGEST + 1):
        first, prints = part.fingerprints(size)
        may = _marked(homes, prints ^ (part.groups(first).astype(np.uint64) << np.uint64(64 - GROUP_BITS)))
        prints, sample = np.unique(prints[may], return_index=True)
        found.append((first[may][sample], prints, size))
    first = np.concatenate([first for first, _, _ in found])
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate([prints for _, prints, _ in found]).view(np.int64)),
            pa.array(np.concatenate([part.checks(first, size) for first, _, size in found])),
            part.names.take(pa.array(part.text[first])),
            pa.array([part.written(i, size) for first, _, size in found for i in first.tolist()], pa.string()),
            pa.array(np.concatenate([np.full(len(first), size, np.int32) for first, _, size in found])),
        ],
        names=["print", "check", "lang", "phrase", "size"],
    )


def _written(docs: DataFrame, frequent: DataFrame) -> DataFrame:
    """The frequent phrases as texts, from the first group of texts that holds each.

    Some others may come with them.
    """
    # A mark is a fingerprint with its group in the first bits, which the bit map is read by.
    mark = F.col("print").bitwiseXOR(F.shiftleft(F.col("home").cast("long"), 64 - GROUP_BITS))
    homes = docs.sparkSession.sparkContext.broadcast(bit_map(frequent.select(mark.alias("print"))))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts_of(batches):
            yield written_at_home(part, homes.value)

    holding = docs.join(F.broadcast(frequent.select("home").distinct()), "home", "left_semi")
    return holding.select("lang", "text", "home").mapInArrow(
        rows, "print long, check long, lang string, phrase string, size int"
    )


def written_out(part: Phrases, frequent: np.ndarray) -> pa.RecordBatch:
    """The phrases of a part whose fingerprints are marked, as texts with their counts.

    A phrase may come in several rows, where another one has its fingerprint.
    """
    _, first, counts = np.unique(part.language, return_index=True, return_counts=True)
    found = [(first, counts, 0)]
    numbers = part.word_numbers()
    for size in range(1, LONGEST + 1):
        first, prints = part.fingerprints(size)
        may = _marked(frequent, prints)
        first = first[may]
        _, sample, group = np.unique(prints[may], return_index=True, return_inverse=True)
        model = first[sample[group]]
        same = np.logical_and.reduce([numbers[first + k] == numbers[model + k] for k in range(size)])
        found.append((first[sample], np.bincount(group[same], minlength=len(sample)), size))
        found.append((first[~same], np.ones(np.count_nonzero(~same), np.int64), size))
    texts = [part.written(i, size) for first, _, size in found for i in first.tolist()]
    return pa.RecordBatch.from_arrays(
        [
            part.names.take(pa.array(part.text[np.concatenate([first for first, _, _ in found])])),
            pa.array(texts, pa.string()),
            pa.array(np.concatenate([np.full(len(first), size, np.int32) for first, _, size in found])),
            pa.array(np.concatenate([counts for _, counts, _ in found])),
        ],
        names=["lang", "phrase", "size", "f"],
    )


def _counted_by_text(docs: DataFrame, prints: DataFrame, least: int) -> DataFrame:
    """Phrases with the given fingerprints that occur ``least`` times, told apart by their texts."""
    frequent = docs.sparkSession.sparkContext.broadcast(bit_map(prints))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts_of(batches):
            yield written_out(part, frequent.value)

    counted = docs.mapInArrow(rows, "lang string, phrase string, size int, f long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """``lang``, ``phrase``, ``size`` in words and count ``f`` of phrases that occur ``least`` times.

    Rows of size 0 hold the number of all words of a language.
    """
    docs = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("string")
    ).withColumn("home", F.shiftrightunsigned(F.xxhash64("lang", "text"), 64 - GROUP_BITS).cast("int"))
    words = _frequent(docs, least, range(2))
    pairs = _frequent(docs, least, range(2, 3), words)
    frequent = words.union(pairs).union(_frequent(docs, least, range(3, LONGEST + 1), pairs))

    found = frequent.join(_written(docs, frequent).distinct(), "print", "left")
    alone = F.coalesce(F.col("checks") == F.col("n") * F.col("check"), F.lit(False))
    found = staged(found.select("print", "lang", "phrase", "size", F.col("n").alias("f"), alone.alias("alone")), "phrases")
    counts = found.where("alone").select("lang", "phrase", "size", "f")
    shared = found.where("not alone").select("print")
    if shared.isEmpty():
        return counts
    return staged(counts.union(_counted_by_text(docs, shared, least)).distinct(), "phrases")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, covered: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words most attract each other.

    ``docs`` has ``lang`` (null: ``und``) and ``text``.  Texts are split at
    ``.,;:!?`` and line ends, and phrases of 2 to 5 words counted within the
    parts, overlaps included; A-Z count as a-z.  A phrase that occurs ``a``
    times, in ``n`` words, is cut in two where that makes its parts (``l`` and
    ``r`` times) the least surprising company: ``score`` is the lowest
    ``floor(1000 * a * n / (l * r))``, at the first cut that has it.  Phrases
    under ``least`` occurrences go, and those of which ``covered`` per cent lie
    in one longer phrase.  Ranks go by score, count and text.  Null, empty and
    wordless texts add nothing; repeated rows count each time.  A text of any
    length is taken in parts.  Counts are exact up to ``1000 * a * n`` of 38 digits.
    """
    counts = phrase_counts(docs, least)
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    phrases = counts.where("size > 1").withColumnRenamed("f", "a")
    words = F.split("phrase", " ")

    inner = phrases.where("size > 2").select(
        "lang",
        F.col("a").alias("longer"),
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(2), F.col("size") - 1),
                    lambda n: F.transform(
                        F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: F.array_join(F.slice(words, i, n), " ")
                    ),
                )
            )
        ).alias("phrase"),
    )
    longest = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = (
        phrases.join(longest, ["lang", "phrase"], "left")
        .where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
        .drop("longer")
    )

    parts = counts.where("size > 0")
    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "*",
        F.array_join(F.slice(words, F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("cut") + 1, F.col("size") - F.col("cut")), " ").alias("right"),
    )
    scored = (
        cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
        .join(parts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
        .join(totals, "lang")
        .withColumn(
            "score",
            F.expr("(cast(1000 * a as decimal(19)) * cast(n as decimal(19))) div (cast(l as decimal(19)) * cast(r as decimal(19)))"),
        )
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
        .select("lang", "phrase", "a", "least.l", "least.r", "n", "least.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

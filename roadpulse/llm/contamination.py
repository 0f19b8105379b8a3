"""Finding benchmark texts in documents, by suffix arrays over the documents' words.

Documents are taken in shards.  A shard's suffix array sorts the places in its
texts by the words that follow, as deep as a window is wide.  Places that are
not followed by enough words of the benchmark's vocabulary match nothing and
are left out of it.  Every suffix of every benchmark text is searched by
bisection; each match is then followed word by word to its full length, and
kept if it could not have started earlier.

A shard lies in one task and no document leaves its place, so nothing is
shuffled.  The benchmark goes to the tasks in blocks of a bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.llm.hashing import SpanHashes
from roadpulse.llm.staging import staged
from roadpulse.llm.words import joined, lowered, owners, text_slices, word_spans

WINDOW = 10
# Bytes of benchmark text that go to every task at once; more are searched block by block.
BLOCK_BYTES = 1 << 24
# Matches followed at a time.
PAIRS_AT_ONCE = 1 << 20

_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_MATCH = "array<struct<item_id:{}, item_word:int, word:int, length:int>>"


def coded_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word (letters, digits and all beyond ASCII, in lower case), and its text's number."""
    codes, bounds = joined(texts)
    codes = lowered(codes)
    starts, ends = word_spans(codes, bounds, _IN_WORD)
    return SpanHashes(codes).of(starts, ends), owners(starts, bounds)


def separated(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values with a zero before, between and after texts, and the new place of each."""
    places = np.arange(1, len(values) + 1) + np.cumsum(np.diff(owner, prepend=owner[:1]) != 0)
    row = np.zeros(len(values) + 2 + (places[-1] - len(values) if len(values) else 0), np.int64)
    row[places] = values
    return row, places


@dataclass(frozen=True)
class Benchmark:
    """One block of benchmark texts, coded for the search."""

    ids: pa.Array
    vocabulary: np.ndarray
    words: np.ndarray  # numbers of words from 1, texts apart by zeros
    item: np.ndarray  # the text of each place in words
    first: np.ndarray  # where each text starts in words
    windows: np.ndarray  # starts of all windows in words
    lengths: np.ndarray  # words in each window
    width: int

    @classmethod
    def coded(cls, ids: pa.Array, texts: pa.Array, width: int) -> Benchmark:
        hashes, owner = coded_words(texts)
        vocabulary = np.unique(hashes)
        words, places = separated(np.searchsorted(vocabulary, hashes) + 1, owner)
        item = np.zeros(len(words), np.int64)
        item[places] = owner
        sizes = np.bincount(owner, minlength=len(texts))
        first = np.zeros(len(texts), np.int64)
        first[owner[::-1]] = places[::-1]
        left = first[owner] + sizes[owner] - places
        is_window = (left >= width) | (places == first[owner]) & (sizes[owner] < width)
        lengths = np.minimum(left, width)[is_window]
        return cls(ids, vocabulary, words, item, first, places[is_window], lengths, width)


def sort_keys(words: np.ndarray, starts: np.ndarray, width: int, bits: int) -> list[np.ndarray]:
    """The ``width`` words from each start, packed into as few numbers as hold them; they sort like the words."""
    per_key = 63 // bits
    keys = []
    for begin in range(0, width, per_key):
        key = np.zeros(len(starts), np.int64)
        for depth in range(begin, min(width, begin + per_key)):
            key = (key << bits) | words[np.minimum(starts + depth, len(words) - 1)]
        keys.append(key)
    return keys


def bisect(keys: list[np.ndarray], wanted: list[np.ndarray], beyond: bool) -> np.ndarray:
    """Per wanted row, the first of the sorted rows that is not below it, or with ``beyond`` that is above it."""
    low = np.zeros(len(wanted[0]), np.int64)
    high = np.full(len(low), len(keys[0]))
    while (open_ := low < high).any():
        middle = np.minimum((low + high) // 2, len(keys[0]) - 1)
        below, tied = np.zeros(len(low), bool), np.ones(len(low), bool)
        for key, want in zip(keys, wanted, strict=True):
            found = key[middle]
            below |= tied & (found < want)
            tied &= found == want
        if beyond:
            below |= tied
        low = np.where(open_ & below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


def longest_matches(words: np.ndarray, benchmark: Benchmark) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places in ``words`` and in the benchmark's where matches start, and their full lengths.

    ``words`` holds the benchmark's word numbers, zero for other words and
    between texts.  A match has at least a window's words and is as long as
    the two texts agree, to both sides.
    """
    places = np.arange(len(words))
    gaps = np.where(words == 0, places, len(words))
    run = np.minimum.accumulate(gaps[::-1])[::-1] - places
    starts = np.flatnonzero(run >= benchmark.lengths.min())
    if not len(starts):
        return
    width, bits = benchmark.width, int(len(benchmark.vocabulary) + 1).bit_length()
    keys = sort_keys(words, starts, width, bits)
    order = np.lexsort(keys[::-1])
    suffixes, keys = starts[order], [key[order] for key in keys]

    # A text shorter than a window is a prefix: all that lies between its lowest and highest continuation.
    own = benchmark.words
    lowest = sort_keys(own, benchmark.windows, width, bits)
    highest = [key.copy() for key in lowest]
    for row in np.flatnonzero(benchmark.lengths < width):
        text = own[benchmark.windows[row] : benchmark.windows[row] + benchmark.lengths[row]]
        for fill, wanted in ((0, lowest), ((1 << bits) - 1, highest)):
            filled = np.concatenate([text, np.full(width - len(text), fill)])
            for key, value in zip(wanted, sort_keys(filled, np.zeros(1, np.int64), width, bits), strict=True):
                key[row] = value[0]
    begin, end = bisect(keys, lowest, False), bisect(keys, highest, True)

    found = np.flatnonzero(end > begin)
    upto = np.cumsum(end[found] - begin[found])
    while len(found):
        n = max(1, int(np.searchsorted(upto, PAIRS_AT_ONCE, side="right")))
        part, found = found[:n], found[n:]
        upto = upto[n:] - upto[n - 1]
        counts = end[part] - begin[part]
        ranks = np.arange(counts.sum()) + np.repeat(begin[part] - np.cumsum(counts) + counts, counts)
        at, theirs = suffixes[ranks], np.repeat(benchmark.windows[part], counts)
        length = np.repeat(benchmark.lengths[part], counts)
        starts_here = (own[theirs - 1] == 0) | (words[at - 1] != own[theirs - 1])
        at, theirs, length = at[starts_here], theirs[starts_here], length[starts_here]
        going = np.arange(len(at))
        while len(going):
            mine, other = words[at[going] + length[going]], own[theirs[going] + length[going]]
            going = going[(mine == other) & (mine > 0)]
            length[going] += 1
        yield at, theirs, length


def _search(batch: pa.RecordBatch, benchmark: Benchmark, kind: pa.DataType) -> tuple[np.ndarray, pa.Array]:
    """The number of words and the matches of each document of a shard."""
    hashes, owner = coded_words(batch.column(0).field("text"))
    n_words = np.bincount(owner, minlength=batch.num_rows)
    if not len(hashes) or not len(benchmark.windows):
        return n_words, pa.array([[]] * batch.num_rows, kind)
    number = np.minimum(np.searchsorted(benchmark.vocabulary, hashes), len(benchmark.vocabulary) - 1)
    words, places = separated(np.where(benchmark.vocabulary[number] == hashes, number + 1, 0), owner)
    document = np.zeros(len(words), np.int64)
    document[places] = owner
    first = np.zeros(batch.num_rows, np.int64)
    first[owner[::-1]] = places[::-1]
    parts = [*longest_matches(words, benchmark)] or [(np.zeros(0, np.int64),) * 3]
    at, theirs, length = map(np.concatenate, zip(*parts, strict=True))
    order = np.lexsort([theirs, at])
    at, theirs, length = at[order], theirs[order], length[order]
    item = benchmark.item[theirs]
    matches = pa.StructArray.from_arrays(
        [
            benchmark.ids.take(pa.array(item)),
            pa.array(theirs - benchmark.first[item], pa.int32()),
            pa.array(at - first[document[at]], pa.int32()),
            pa.array(length, pa.int32()),
        ],
        fields=list(kind.value_type),
    )
    offsets = np.searchsorted(document[at], np.arange(batch.num_rows + 1))
    return n_words, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), matches, type=kind)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """Where texts of ``benchmark`` (item_id, text) stand in ``docs`` (text and any other columns).

    Returns a row per document: ``document`` (its whole row), ``n_words`` and
    ``matches``, an array of ``item_id``, ``item_word`` and ``word`` (where the
    match starts in either text, from 0) and ``length`` in words.  A match
    covers ``width`` words or more, or a whole benchmark text of fewer.  Words
    are runs of ASCII letters and digits and of all characters beyond ASCII;
    A-Z count as a-z.  Null and empty texts have no words and no matches, on
    either side.  Repeated rows each have their result.  A document is taken
    whole: a task needs about 60 bytes for each byte of its longest text.
    Words are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    item_type = benchmark.schema["item_id"].dataType
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("text <> ''").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    out = docs.withColumn("text", F.col("text").cast("string")).select(
        F.struct("*").alias("document"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast(_MATCH.format(item_type.simpleString())).alias("matches"),
    )
    schema = T.StructType([T.StructField(field.name, field.dataType) for field in out.schema])
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        ids, texts = (rows.column(k).combine_chunks() for k in (0, 1))
        coded = spark.sparkContext.broadcast(Benchmark.coded(ids, texts, width))

        def search(batches: Iterator[pa.RecordBatch], coded=coded) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(_with_text(batches), 3):
                n_words, found = _search(batch, coded.value, batch.schema.field("matches").type)
                if blocks > 1:
                    both = [a + b for a, b in zip(batch.column(2).to_pylist(), found.to_pylist(), strict=True)]
                    found = pa.array(both, found.type)
                columns = [batch.column(0), pa.array(n_words, pa.int64()), found]
                yield pa.RecordBatch.from_arrays(columns, names=["document", "n_words", "matches"])

        out = out.mapInArrow(search, schema)
        if blocks > 1:
            out = staged(out, "benchmark-block")
    return out


def _with_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches with the documents' texts as one more column."""
    for batch in batches:
        yield batch.append_column("text", batch.column(0).field("text"))


def words_covered(matches: Column) -> Column:
    """How many words of a document lie in any of its matches."""
    spans = F.array_sort(
        F.transform(matches, lambda m: F.struct(m["word"].alias("a"), (m["word"] + m["length"]).alias("b")))
    )
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))

    def add(so_far: Column, span: Column) -> Column:
        more = F.greatest(F.lit(0), span["b"] - F.greatest(span["a"], so_far["upto"]))
        return F.struct((so_far["n"] + more).alias("n"), F.greatest(so_far["upto"], span["b"]).alias("upto"))

    return F.aggregate(spans, start, add, lambda end: end["n"].cast("long"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that hold no passage of ``benchmark`` (see :func:`find_benchmark`)."""
    return find_benchmark(docs, benchmark, width).where(F.size("matches") == 0).select("document.*")

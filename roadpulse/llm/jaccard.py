"""Near duplicates: a similarity join on sets of word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  With shingles in a common order, rare ones first, two such sets
share a shingle within short prefixes, so documents meet on prefix shingles
only.  Length, position and a sketch of each set (a suffix filter) rule out most pairs that meet; each pair left is verified once.

Large groups of copies are never spelled out as pairs.  Equal sets are one
class from the start.  Then every document that shares a prefix shingle is
compared with the first one that has it, which joins most of a group; only
documents still in different components are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.llm.batches import slices, texts
from roadpulse.llm.components import connected_components
from roadpulse.llm.hashing import mixed, word_hashes
from roadpulse.llm.staging import discard, staged

# Hash buckets in which shingles are counted, for the order; also the size of what is broadcast.
BUCKETS = 1 << 18
# 64-bit words in a set's outline, the short sketch that postings carry.
OUTLINE_WORDS = 8


def shingles(text: str, width: int) -> np.ndarray:
    """The distinct hashed shingles of ``width`` words, sorted; A-Z count as a-z.

    A text of fewer words is one shingle; one without words has none.
    """
    hashes = word_hashes(text.encode().lower())
    if not len(hashes):
        return hashes
    size = min(width, len(hashes))
    rolled = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        rolled = mixed(rolled + hashes[k : len(hashes) - size + 1 + k])
    rolled.sort()
    return rolled[np.diff(rolled, prepend=~rolled[:1]) != 0]


def parity_sketch(hashes: np.ndarray, words: int) -> np.ndarray:
    """One bit per hash class: whether an odd number of the set's hashes is in it.

    Each hash that only one of two sets holds changes one bit, so the sketches
    of two sets differ in no more bits than the sets do in hashes.  There are
    ``words`` times 64 classes, a power of two; a sketch of fewer is the
    exclusive or of equal parts of a longer one.
    """
    classes = (hashes & np.uint64(64 * words - 1)).astype(np.int64)
    odd = np.bincount(classes, minlength=64 * words) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sketch_words(size: int) -> int:
    """The words of a sketch with at least two bits for each hash of a set."""
    return 1 << max(0, (2 * size - 1) // 64).bit_length()


def prefix_length(size: int, percent: int) -> int:
    """How many of a set's first shingles a set similar enough must share one with."""
    return size - -(-percent * size // 100) + 1


def _similar(overlap: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether an overlap makes two sets of sizes a and b similar enough."""
    return 100 * overlap >= percent * (a + b - overlap)


def describe_sets(docs: DataFrame, width: int) -> DataFrame:
    """One pass over all texts for two things, in rows of two kinds.

    Per row of ``docs`` its ``doc_id``, ``key``, ``n_shingles``, ``set_id``, a digest of
    its set (null if empty), and the set's ``sketch``, which grows with it, and ``outline``, which
    does not; and per task and hash ``bucket`` how many shingles of its texts fall there
    (``n_shingles``).
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        id_type = pa.int64()
        for batch in slices(batches):
            sets = [shingles(text, width) for text in texts(batch.column(2))]
            hashes = np.concatenate(sets)
            counts += np.bincount((hashes % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
            digests = [xxhash.xxh128_digest(s.tobytes()) if len(s) else None for s in sets]
            id_type = batch.column(0).type
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(map(len, sets), pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array([parity_sketch(s, sketch_words(len(s))) for s in sets], pa.list_(pa.int64())),
                    pa.array([parity_sketch(s, OUTLINE_WORDS) for s in sets], pa.list_(pa.int64())),
                    pa.nulls(len(sets), pa.int64()),
                ],
                names=names,
            )
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [
                pa.nulls(len(used), id_type),
                pa.nulls(len(used), pa.int64()),
                pa.array(counts[used]),
                pa.nulls(len(used), pa.binary()),
                pa.nulls(len(used), pa.list_(pa.int64())),
                pa.nulls(len(used), pa.list_(pa.int64())),
                pa.array(used),
            ],
            names=names,
        )

    schema = docs.select("doc_id").schema.add("key", "long").add("n_shingles", "long").add("set_id", "binary")
    words = T.ArrayType(T.LongType())
    schema = schema.add("sketch", words).add("outline", words).add("bucket", "long")
    names = schema.names
    return docs.select("doc_id", "key", "text").mapInArrow(describe, schema)


def bucket_counts(described: DataFrame) -> np.ndarray:
    """How many shingles of all documents fall into each hash bucket."""
    rows = described.where("bucket is not null").groupBy("bucket").agg(F.sum("n_shingles")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[rows.column(0).to_numpy()] = rows.column(1).to_numpy()
    return counts


def prefix_postings(docs: DataFrame, counts: np.ndarray, width: int, percent: int) -> DataFrame:
    """The prefix shingles of every document's set: ``token``, ``key``, ``n`` (set size), ``place``."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tokens, sizes, lengths = [], [], []
            for text in texts(batch.column(1)):
                own = shingles(text, width)
                often = shared.value[(own % np.uint64(BUCKETS)).astype(np.int64)]
                length = prefix_length(len(own), percent) if len(own) else 0
                tokens.append(own[np.lexsort((own, often))[:length]])
                sizes.append(len(own))
                lengths.append(length)
            rows = np.repeat(np.arange(len(sizes)), lengths)
            places = np.concatenate([np.arange(n) for n in lengths])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(tokens).view(np.int64)),
                    batch.column(0).take(pa.array(rows)),
                    pa.array(np.asarray(sizes, np.int32)[rows]),
                    pa.array(places.astype(np.int32)),
                ],
                names=["token", "key", "n", "place"],
            )

    return docs.select("key", "text").mapInArrow(post, "token long, key long, n int, place int")


def hashed_sets(docs: DataFrame, width: int) -> DataFrame:
    """Per document its set, as hashes, and the sides of pairs (``is_a``, ``is_b``) that it stands on."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [shingles(text, width).view(np.int64) for text in texts(batch.column(3))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(found, pa.list_(pa.int64()))], names=["key", "is_a", "is_b", "hashes"]
            )

    schema = "key long, is_a boolean, is_b boolean, hashes array<long>"
    return docs.select("key", "is_a", "is_b", "text").mapInArrow(sets, schema)


def may_link(a: str, b: str, percent: int) -> Column:
    """Length and position filter for two postings of one token."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    after = F.least(n - F.col(f"{a}.place"), m - F.col(f"{b}.place"))
    before = F.least(F.col(f"{a}.place"), F.col(f"{b}.place"))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & _similar(after + before, n, m, percent)


def _near(differing: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether sets of n and m hashes may be similar enough if at least ``differing`` are in one only."""
    return 100 * (n + m - differing) >= percent * (n + m + differing)


def _folded(sketch: Column, words: Column) -> Column:
    """The sketch of ``words`` words that a longer one holds."""
    nothing = F.array_repeat(F.lit(0).cast("long"), words)
    return F.aggregate(
        F.sequence(F.lit(1), F.size(sketch), words),
        nothing,
        lambda whole, start: F.zip_with(whole, F.slice(sketch, start, words), lambda x, y: x.bitwiseXOR(y)),
    )


def alike(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Suffix filter: the pairs (a, b) whose sketches differ in few enough bits."""
    left = sketches.select(F.col("key").alias("a"), F.col("n_shingles").alias("n"), F.col("sketch").alias("of_a"))
    right = sketches.select(F.col("key").alias("b"), F.col("n_shingles").alias("m"), F.col("sketch").alias("of_b"))
    words = F.least(F.size("of_a"), F.size("of_b"))
    bits = F.zip_with(_folded(F.col("of_a"), words), _folded(F.col("of_b"), words), lambda x, y: x.bitwiseXOR(y))
    differing = F.aggregate(bits, F.lit(0), lambda total, x: total + F.bit_count(x))
    return pairs.join(left, "a").join(right, "b").where(_near(differing, F.col("n"), F.col("m"), percent)).select("a", "b")


def verified(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of document keys whose sets are similar enough, as a staged table."""
    likely = staged(alike(pairs, sketches, percent), "likely")
    yes, no = F.lit(True), F.lit(False)
    sides = likely.select(F.col("a").alias("key"), yes.alias("is_a"), no.alias("is_b")).union(
        likely.select("b", no, yes)
    )
    named = staged(sides.groupBy("key").agg(F.max("is_a").alias("is_a"), F.max("is_b").alias("is_b")), "paired")
    sets = staged(hashed_sets(docs.join(named, "key").dropDuplicates(["key"]), width), "sets")
    left = sets.where("is_a").select(F.col("key").alias("a"), F.col("hashes").alias("of_a"))
    right = sets.where("is_b").select(F.col("key").alias("b"), F.col("hashes").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    links = staged(
        likely.join(left, "a")
        .join(right, "b")
        .where(_similar(shared, F.size("of_a"), F.size("of_b"), percent))
        .select("a", "b"),
        "links",
    )
    discard(likely, named, sets)
    return links


def document_key() -> Column:
    """A number for each distinct ``doc_id`` and ``text``, also where ids are null or shared."""
    return F.xxhash64("doc_id", F.col("text").cast("string"))


def duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``near_duplicates`` with each row's ``key`` (``document_key``) and ``group``, a key that its component shares."""
    docs = docs.select("doc_id", document_key().alias("key"), F.col("text").cast("string").alias("text"))
    described = staged(describe_sets(docs, width), "shingle-sets")
    own = described.where("bucket is null")
    classes = staged(
        own.where("set_id is not null")
        .groupBy("set_id")
        .agg(F.min("key").alias("first_key"), F.min("doc_id").alias("first_id")),
        "set-classes",
    )
    counts = bucket_counts(described)

    # Postings of tokens that several different sets have in their prefix.
    postings = staged(prefix_postings(docs, counts, width, percent), "postings")
    tokens = staged(
        postings.groupBy("token").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("token"), "tokens"
    )
    met = postings.join(tokens, "token").join(
        classes.select(F.col("first_key").alias("key"), "first_id"), "key"
    )
    met = staged(met.select("token", "key", "first_id", "n", "place"), "met")
    discard(postings, tokens)
    sketches = own.join(classes, "set_id").where("key = first_key").select("key", "n_shingles", "sketch", "outline")
    sketches = staged(sketches.dropDuplicates(["key"]), "sketches")

    # Everyone against the first document with the token: that of the smallest id.
    order = F.struct(F.col("first_id").isNull(), "first_id", "key")
    firsts = staged(
        met.groupBy("token")
        .agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("_rows"))
        .where("_rows > 1")
        .select("token", F.col("first.key").alias("key")),
        "firsts",
    )
    heads = staged(met.join(firsts, ["token", "key"]), "heads")
    tried = staged(
        met.alias("x")
        .join(heads.alias("y"), (F.col("x.token") == F.col("y.token")) & (F.col("y.key") != F.col("x.key")))
        .where(may_link("x", "y", percent))
        .select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b"))
        .distinct(),
        "pairs",
    )
    discard(firsts, heads)
    links = verified(tried, sketches, docs, width, percent)
    labels = connected_components(links)

    # Of each token whose documents are still apart, those of different components.
    placed = met.join(labels, met["key"] == labels["node"], "left").select(
        met["*"], F.coalesce("component", "key").alias("component")
    )
    placed = staged(placed, "placed")
    apart = staged(
        placed.groupBy("token")
        .agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
        .where("_low < _high")
        .select("token"),
        "apart",
    )
    left = staged(placed.join(apart, "token").join(sketches.select("key", "outline"), "key"), "left")
    discard(met, placed, apart)
    differing = sum(F.bit_count(F.col("x.outline")[i].bitwiseXOR(F.col("y.outline")[i])) for i in range(OUTLINE_WORDS))
    rest = staged(
        left.alias("x")
        .join(
            left.alias("y"),
            (F.col("x.token") == F.col("y.token"))
            & (F.col("x.key") < F.col("y.key"))
            & (F.col("x.component") != F.col("y.component"))
            & may_link("x", "y", percent)
            & _near(differing, F.col("x.n"), F.col("y.n"), percent),
        )
        .select(F.col("x.key").alias("a"), F.col("y.key").alias("b"))
        .distinct()
        .join(tried, ["a", "b"], "left_anti"),
        "pairs",
    )
    discard(left)
    links = links.union(verified(rest, sketches, docs, width, percent))
    discard(tried, rest, sketches)
    labels = connected_components(links)

    # Only linked sets take the smallest id of others.
    members = staged(labels.join(classes, labels["node"] == classes["first_key"]), "members")
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = members.join(smallest, "component").select("set_id", "component", "component_id")
    named = staged(
        classes.join(linked, "set_id", "left").select(
            "set_id",
            F.coalesce("component", "first_key").alias("group"),
            F.coalesce("component_id", "first_id").alias("component_id"),
        ),
        "named",
    )
    wordless = F.col("set_id").isNull()
    return own.join(named, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.when(wordless, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        "key",
        F.when(wordless, F.col("key")).otherwise(F.col("group")).alias("group"),
    )


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents link when ``100 * intersection >= percent * union``; the
    component is named by its smallest id.  Documents without words, null texts
    included, link with nothing.  Rows with a null id get the component of the
    rows they link with, or null if none of them has an id.  Rows that share an
    id but not the text are different documents.  Repeated rows give repeated
    results.
    """
    return duplicate_groups(docs, width, percent).select("doc_id", "n_shingles", "component_id")

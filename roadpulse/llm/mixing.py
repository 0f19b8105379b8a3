"""Mixing sources to target weights, in words.

A hash of id and text puts each document into one of a fixed number of blocks
of its source, which is a random permutation cut into blocks.  A source gives
whole passes over its blocks and then the first blocks of one more pass, up to
its target; the document at the border is cut.  A splitting tree divides each
source's quota of blocks among the output shards: at every node one
multivariate hypergeometric draw says how many blocks of each source go left.
Each shard takes the next blocks of its quotas, so shards are disjoint, and
shuffles them locally.

Only sums per block and the border documents are gathered; which words a
document gives then follows from its own row and a small table of cuts, so
texts are neither sorted nor joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = "[^\\x20\\x09-\\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_PASSES = 2
BLOCKS = 1024


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


@dataclass(frozen=True)
class SourcePlan:
    """What one source gives: ``passes`` whole passes and ``rest`` words of another."""

    source: str | None
    size: int
    target: float

    @property
    def passes(self) -> int:
        return int(round(self.target) // self.size) if self.size else 0

    @property
    def rest(self) -> int:
        return round(self.target) - self.passes * self.size


def share_out(
    sizes: dict[str | None, int],
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most_passes: int = MOST_PASSES,
) -> list[SourcePlan]:
    """Targets by weight, none above ``most_passes`` times its source's size.

    Sources in code-point order, null last, take the weights in turn.  What a
    full source leaves over goes to the others by weight, until none is above.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left = min(share, most_passes) * sum(sizes.values())
    targets: dict[str | None, float] = {}
    open_names = list(names)
    while open_names:
        level = left / sum(weight[n] for n in open_names)
        full = [n for n in open_names if level * weight[n] > most_passes * sizes[n]]
        for n in full or open_names:
            targets[n] = float(most_passes * sizes[n]) if full else level * weight[n]
        if not full:
            break
        left = max(0.0, left - sum(targets[n] for n in full))
        open_names = [n for n in open_names if n not in targets]
    return [SourcePlan(n, sizes[n], targets[n]) for n in names]


def split_quotas(quotas: Sequence[int], shards: int, seed: int) -> Iterator[np.ndarray]:
    """Per shard, its number of blocks of each source; the shards add up to ``quotas``."""
    if shards == 1:
        yield np.asarray(quotas)
        return
    half = shards // 2
    draws = round(sum(quotas) * half / shards)
    rng = np.random.default_rng([seed, shards, *quotas])
    left = rng.multivariate_hypergeometric(np.asarray(quotas), draws, method="marginals")
    yield from split_quotas([int(n) for n in left], half, 2 * seed + 1)
    yield from split_quotas([int(n) for n in np.asarray(quotas) - left], shards - half, 2 * seed + 2)


def mix_documents(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most_passes: int = MOST_PASSES,
    seed: int = 0,
    shards: int | None = None,
) -> DataFrame:
    """What the mix takes of each row of ``docs`` (doc_id, text, source and any other columns), and for which shard.

    Returns ``document`` (the whole row), ``doc_id``, ``text``, ``source``,
    ``_size`` (words), ``_source_size``, ``_target`` (words the source is to
    give), ``_passes`` (how often the whole text is taken), ``_part`` (words of
    one more, partial take) and ``_takes``: an entry with ``take``, ``shard``,
    ``words``, ``cut`` (not the whole text) and a random ``order`` for each time
    that words are taken.  A source gives its
    target to the word, save that repeated rows (same id and text) at the cut
    share what is left there in whole words.  Null ids, texts and sources are
    values like others; texts without words give nothing.  By default there are
    as many shards as the session has shuffle partitions.  The driver holds
    one row per source and block (``BLOCKS`` per source).
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", "text", "source", F.struct("*").alias("document"))
    draw = F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"])
    placed = docs.select(
        "*",
        docs["source"].alias("_source"),
        draw.alias("_draw"),
        F.pmod(draw, F.lit(BLOCKS)).cast("int").alias("_block"),
    )
    sums = (
        placed.select("_source", "_block", word_count(F.col("text")).alias("_n"))
        .groupBy("_source", "_block")
        .agg(F.sum("_n").alias("_n"))
        .collect()
    )
    blocks: dict[str | None, np.ndarray] = {}
    for source, block, n in sums:
        blocks.setdefault(source, np.zeros(BLOCKS, np.int64))[block] = n
    plans = share_out({s: int(b.sum()) for s, b in blocks.items()}, weights, share, most_passes)

    # The block in which each source's partial pass ends, and the words it takes there.
    borders = []
    for plan in plans:
        upto = np.cumsum(blocks[plan.source])
        border = int(np.searchsorted(upto, plan.rest)) if plan.rest else -1
        inside = plan.rest - int(upto[border - 1] if border > 0 else 0) if plan.rest else 0
        borders.append((plan.source, plan.size, plan.target, plan.passes, border, inside))
    schema = (
        f"_key {docs.schema['source'].dataType.simpleString()}, _source_size long, "
        "_target double, _passes int, _border int, _inside long"
    )
    border_rows = F.broadcast(spark.createDataFrame(borders, schema))  # a row per source
    at_border = (
        placed.join(border_rows, placed["_source"].eqNullSafe(F.col("_key")))
        .where("_block = _border")
        .groupBy("_source", "_draw", "_inside")
        .agg(F.sum(word_count(F.col("text"))).alias("_n"), F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_before",
            F.sum("_n").over(Window.partitionBy("_source").orderBy("_draw")) - F.col("_n"),
        )
        .where("_before < _inside and _inside <= _before + _n")
        .select("_source", "_draw", ((F.col("_inside") - F.col("_before")) / F.col("_rows")).cast("long"))
        .collect()
    )
    cuts = {source: (draw, part) for source, draw, part in at_border}
    # How many block draws of each source go to the first shards, shard after shard.
    draws = [plan.passes * BLOCKS + border[4] + 1 for plan, border in zip(plans, borders, strict=True)]
    dealt = np.cumsum([*split_quotas(draws, shards, seed)], axis=0) if draws else np.zeros((shards, 0), int)
    rows = [(*b[:5], *cuts.get(b[0], (None, 0)), dealt[:, i].tolist()) for i, b in enumerate(borders)]
    cut_rows = F.broadcast(
        spark.createDataFrame(rows, schema.replace("_inside long", "_cut long, _cut_words long, _dealt array<int>"))
    )
    size = F.col("_size")
    part = (
        F.when(F.col("_block") < F.col("_border"), size)
        .when((F.col("_block") == F.col("_border")) & (F.col("_draw") < F.col("_cut")), size)
        .when(F.col("_draw") == F.col("_cut"), F.least(size, F.col("_cut_words")))
        .otherwise(F.lit(0))
    )

    def take(number: Column) -> Column:
        place = number * BLOCKS + F.col("_block")
        words = F.when(number < F.col("_passes"), size).otherwise(F.col("_part"))
        return F.struct(
            number.alias("take"),
            F.size(F.filter("_dealt", lambda upto: upto <= place)).alias("shard"),
            words.alias("words"),
            (words < size).alias("cut"),
            F.xxhash64(F.lit(seed + 1), "_draw", number).alias("order"),
        )

    takes = F.transform(F.sequence(F.lit(0), F.col("_passes")), take)
    return (
        placed.withColumn("_size", word_count(F.col("text")))
        .join(cut_rows, F.col("_source").eqNullSafe(F.col("_key")))
        .withColumn("_part", part.cast("long"))
        .withColumn("_takes", F.filter(takes, lambda t: t["words"] > 0))
        .drop("_key", "_cut", "_cut_words", "_dealt", "_border", "_source", "_block")
    )


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word."""
    # Every word but the first n, with the space before it, is cut off at the end.
    pieces = F.regexp_extract_all(text, F.lit("[\\x20\\x09-\\x0D]*[^\\x20\\x09-\\x0D]+"), F.lit(0))
    return F.array_join(F.slice(pieces, F.lit(1), n.cast("int")), "")


def mixed_shards(docs: DataFrame, shards: int | None = None, seed: int = 0, **settings) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, a row per take, dealt to ``shards`` partitions.

    A document cut at its source's border keeps its first words (``n_chars``,
    where there is one, is that of the cut text).  Adds no column; rows of a
    partition are in random order.  See :func:`mix_documents`.
    """
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    taken = mix_documents(docs, seed=seed, shards=shards, **settings)
    taken = taken.select("document", "text", F.inline("_takes"))
    cut = F.col("cut")
    text = F.when(cut, first_words(F.col("text"), F.col("words"))).otherwise(F.col("text"))
    row = F.col("document").withField("text", text)
    if "n_chars" in docs.columns:
        n_chars = F.when(cut, F.char_length(text)).otherwise(F.col("document.n_chars"))
        row = row.withField("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return (
        taken.select(row.alias("document"), "shard", "order")
        .repartitionById(shards, F.col("shard"))
        .sortWithinPartitions("shard", "order")
        .select("document.*")
    )

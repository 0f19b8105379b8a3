"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule; a policy is a mask over those bits.  Trying
another policy, or asking what each rule contributes, reads the ledger and not
the texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.batches import slices, texts

SYMBOLS = "#*$%&|<>"
WINDOW = 5

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_shouts",
    "n_distinct_words",
)


def rules() -> dict[str, Column]:
    """Each rule's name and when a document fails it, in the order of its bit."""
    c = F.col
    return {
        "too_few_words": c("n_words") < 10,
        "repeated_windows": 100 * c("n_repeat_words") > 20 * c("n_words"),
        "symbols": 10 * c("n_symbols") > c("n_words"),
        "shouting": 10 * c("n_shouts") > c("n_words"),
        "repeated_lines": 2 * c("n_dup_lines") > c("n_lines"),
        "word_length": (c("word_chars") < 2 * c("n_words")) | (c("word_chars") > 15 * c("n_words")),
        "few_distinct_words": 20 * c("n_distinct_words") < c("n_words"),
    }


# Policies by version: the rules whose failure rejects a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_windows"),
    "v1": ("too_few_words", "repeated_windows", "symbols", "shouting", "repeated_lines", "word_length"),
}
CURRENT = "v1"


def mask(rule_names: tuple[str, ...]) -> int:
    order = list(rules())
    return sum(1 << order.index(name) for name in rule_names)


def rejected(policy: str = CURRENT, bits: str = "failure_bits") -> Column:
    """Whether the ledger's bits fail any rule of a policy."""
    return F.col(bits).bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long")) != 0


def repeated_words(words: list[bytes], width: int = WINDOW) -> int:
    """How many words lie in windows of ``width`` words that occur twice or more."""
    windows = list(zip(*(islice(words, k, None) for k in range(width)), strict=False))
    times = Counter(windows)
    if len(times) == len(windows):
        return 0
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered += start + width - max(start, end)
            end = start + width
    return covered


def measure(text: str) -> tuple[int, ...]:
    """The values of :data:`MEASURES` for one text.

    Words are runs of anything but ASCII white space, which is how ``bytes``
    splits.
    """
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    spaces = sum(map(text.count, " \t\n\v\f\r"))
    return (
        len(words),
        len(text) - spaces,
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        text.count("!!"),
        len(set(words)),
    )


def quality_ledger(docs: DataFrame, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per row of ``docs``: the ``keep`` columns, all measurements and ``failure_bits``.

    Null and empty texts have no words.  Repeated rows give repeated results.
    The columns of ``keep`` must not bear a measurement's name.
    """
    source = docs.select(F.col(text_column).cast("string").alias("_text"), *keep)
    kept = source.schema.fields[1:]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = list(zip(*map(measure, texts(batch.column(0))), strict=True))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], *(pa.array(v, pa.int64()) for v in values)],
                names=[*batch.schema.names[1:], *MEASURES],
            )

    schema = source.select(*keep).schema
    for name in MEASURES:
        schema = schema.add(name, "long")
    bits = [F.when(failed, 1 << i).otherwise(0).cast("long") for i, failed in enumerate(rules().values())]
    ledger = source.mapInArrow(measured, schema)
    return ledger.select(*[f.name for f in kept], *MEASURES, sum(bits[1:], bits[0]).alias("failure_bits"))


def ablation(ledger: DataFrame, policy: str = CURRENT) -> DataFrame:
    """Per rule of a policy: documents that fail it, and that only it rejects.

    The ledger is first counted by bit pattern (at most one row per
    combination of rules), then read bit by bit.
    """
    patterns = ledger.groupBy("failure_bits").agg(F.count(F.lit(1)).alias("n"))
    names = POLICIES[policy]
    chosen = F.col("failure_bits").bitwiseAND(F.lit(mask(names)).cast("long"))
    per_rule = F.explode(
        F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(mask((n,))).cast("long").alias("bit")) for n in names])
    )
    fails = F.col("r.bit").bitwiseAND(F.col("bits")) != 0
    return (
        patterns.select(chosen.alias("bits"), "n", per_rule.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(fails, F.col("n"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_only_this"),
        )
    )

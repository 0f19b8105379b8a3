"""From landed message envelopes to observation rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.payload import all_null, parse_payload, payload_fields
from roadpulse.functions.timecols import tick_of
from roadpulse.schemas import OBSERVATION_FIELDS

# Width of one ingest micro-batch: envelopes are grouped by the 120-second
# tick of their broker timestamp.
DEFAULT_BATCH_SECONDS = 120


def batch_of(timestamp: Column, batch_seconds: int = DEFAULT_BATCH_SECONDS) -> Column:
    """Micro-batch id of an envelope: its broker timestamp's tick number."""
    return tick_of(timestamp, batch_seconds)


def decode_envelopes(envelopes: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """One row per envelope: the ``keep`` columns followed by the eight decoded fields.

    Malformed payloads give eight nulls; nothing is dropped.
    """
    parsed = envelopes.select(
        *keep, parse_payload(F.col("value")).alias("_rec"), F.col("value").cast("string").alias("_text")
    )
    return parsed.select(*keep, *payload_fields(F.col("_rec"), F.col("_text")))


def is_malformed() -> Column:
    """True for a decoded row whose eight fields are all null."""
    return all_null(F.struct(*[F.col(n) for n in OBSERVATION_FIELDS]))

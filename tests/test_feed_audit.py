"""The feed audit against plain Python over all messages."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from roadpulse.operators.feed_audit import audit_feed
from roadpulse.plans import message_jobs
from roadpulse.schemas import ENVELOPE
from roadpulse.sources.tables import read_table
from tests.helpers import diff, spark_rows
from tests.plain_decoder import decode


def audited(envelopes: list, lateness: float) -> Counter:
    messages, rows = {}, Counter()
    for row in envelopes:
        key = row["topic"], row["partition"], row["offset"]
        messages[key] = row["timestamp"], None if row["value"] is None else bytes(row["value"])
        rows[key] += 1
    totals: dict = {}
    before, seen = {}, set()
    fields = {key: decode(value) for key, (_, value) in messages.items()}
    for key in sorted(messages):
        day = totals.setdefault((*key[:2], messages[key][0].date()), Counter())
        day["messages"] += 1
        day["copies"] += rows[key] - 1
        day["missing"] += key[2] - before.get(key[:2], key[2] - 1) - 1
        before[key[:2]] = key[2]
        time = fields[key][3]
        day["late"] += time is not None and messages[key][0] - time > dt.timedelta(seconds=lateness)
    for key in sorted(messages, key=lambda k: (messages[k][0], *k[1:])):
        day = totals[*key[:2], messages[key][0].date()]
        value = key[0], messages[key][1]
        if not any(field is not None for field in fields[key]):
            day["malformed"] += 1
        elif value in seen:
            day["resent"] += 1
        seen.add(value)
    names = "messages", "copies", "missing", "malformed", "resent", "late"
    return Counter((*key, *[day[name] for name in names]) for key, day in totals.items())


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_audit_of_the_message_tables(spark, data_root, scale):
    envelopes = read_table(spark, f"{data_root}/{scale}", "envelopes")
    rows = envelopes.collect()
    got, want = spark_rows(message_jobs.feed_audit(spark, f"{data_root}/{scale}")), audited(rows, 120)
    assert got == want, diff(got, want)
    assert sum(row[3] + row[4] for row in got.elements()) == len(rows)


@pytest.mark.parametrize("block", [1, 3, 1 << 20])
def test_gaps_between_and_within_blocks(spark, block):
    # Payloads made up for the test.
    values = [b'{"name": "a", "time": "2024-03-05T00:00:00"}', b"{}", None, b'{"name": "b"}']
    times = [dt.datetime(2024, 3, 5, 0, 2) + dt.timedelta(hours=9 * (i % 4)) for i in range(12)]
    offsets = [3, 4, 9, 10, 30, 31, 32, 50, 51, 60, 61, 100]
    rows = [(topic, p, o, t, None, values[i % 4]) for topic in "xy" for p in (0, 1) for i, (o, t) in enumerate(zip(offsets, times))]
    table = spark.createDataFrame([*rows, rows[0], rows[0], rows[5]], ENVELOPE)
    got = spark_rows(audit_feed(table, 120, block))
    assert got == audited(table.collect(), 120), diff(got, audited(table.collect(), 120))


def test_no_messages(spark):
    assert audit_feed(spark.createDataFrame([], ENVELOPE)).count() == 0

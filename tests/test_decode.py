"""The Spark payload decoder against a brute-force Python decoder, and the laws
that tie decoding, encoding and quarantine together."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadpulse.plans import message_jobs
from tests.helpers import diff, rows_of, same_rows, spark_rows
from tests.plain_decoder import decode

SCALES = ["odd", "sf0.01"]


def envelopes(data_root, scale):
    return pq.read_table(f"{data_root}/{scale}/envelopes.parquet").to_pylist()


def utc_naive(ts: dt.datetime) -> dt.datetime:
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


@pytest.mark.parametrize("scale", SCALES)
def test_decode_matches_brute_force(spark, data_root, scale):
    want = rows_of([(r["partition"], r["offset"], *decode(r["value"])) for r in envelopes(data_root, scale)])
    got = spark_rows(message_jobs.decode_observations(spark, f"{data_root}/{scale}"))
    assert same_rows(got, want), diff(got, want)


def test_decode_edge_cases(spark):
    # Made-up payloads covering each decoding rule.
    payloads = [
        b'{"name": 7, "spacing": 12.0, "time": "2024-03-05T17:55:10.5+01:00"}',
        b'{"name": "a", "speed": "13.72", "position": NaN, "time": "2024-03-05 17:55:10"}',
        b'{"name": "b", "time": "not-a-time", "extra": {"deep": [1, 2]}}',
        b'{"name": "c", "time": "2024-03-05"}',
        b'{"name": true, "origin": {"a": 1}, "destination": [1, 2]}',
        b'{"name": "1"} trailing',
        b'{"name": "1"}{"name": "2"}',
        b'[{"name": "1"}]',
        b"{}",
        b"not json",
        b'{"name": "58", "origin": "W05", "positi',
        None,
        b'{"Name": "x", "time": "2024-03-05T17:55:10.1234567"}',
        b'{"speed": "Infinity", "position": Infinity, "spacing": "-INF", "name": "q"}',
        b'{"speed": 1e999, "position": "1.5"}',
        b'{"name": 12.50, "origin": -3E2, "destination": "12.5", "link": 7, "debug": "\\"link\\": 1.0"}',
    ]
    rows = [(0, i, p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "partition int, offset long, value binary")
    from roadpulse.operators.decoding import decode_envelopes

    got = spark_rows(decode_envelopes(df))
    want = rows_of([(0, i, *decode(p)) for i, p in enumerate(payloads)])
    assert same_rows(got, want), diff(got, want)
    by_offset = {r["offset"]: r for r in decode_envelopes(df).collect()}
    assert by_offset[0]["name"] == "7" and by_offset[0]["spacing"] == 12.0
    assert by_offset[0]["time"] == dt.datetime(2024, 3, 5, 16, 55, 10, 500000)
    assert by_offset[1]["speed"] is None and by_offset[1]["position"] is None
    assert by_offset[1]["name"] == "a"
    assert by_offset[3]["time"] is None
    assert all(by_offset[i]["name"] is None for i in (5, 6, 7, 8, 9, 10, 11, 12))
    assert by_offset[13]["speed"] is None and by_offset[13]["spacing"] is None
    assert by_offset[13]["position"] == float("inf") and by_offset[14]["speed"] == float("inf")
    assert (by_offset[15]["name"], by_offset[15]["origin"]) == ("12.50", "-3E2")
    assert (by_offset[15]["destination"], by_offset[15]["link"]) == ("12.5", "7")


def brute_link_stats(rows, clamp=False, distinct=False):
    """Per (batch, link) statistics from decoded rows, by hand."""
    groups = defaultdict(list)
    first = {}
    for batch, part, off, fields in rows:
        name, time, link, speed = fields[0], fields[3], fields[4], fields[7]
        groups[(batch, link)].append((name, speed))
        if batch not in first or (part, off) < first[batch][0]:
            first[batch] = ((part, off), time)
    out = []
    for (batch, link), members in groups.items():
        names = [n for n, _ in members if n is not None]
        speeds = [s for _, s in members if s is not None]
        if clamp:
            speeds = [max(s, 0.0) for s in speeds]
        vcount = len(set(names)) if distinct else len(names)
        vspeed = sum(speeds) / len(speeds) if speeds else None
        out.append((batch, first[batch][1], link, vcount, vspeed))
    return rows_of(out)


def decoded_with_batches(data_root, scale):
    out = []
    for r in envelopes(data_root, scale):
        ts = r["timestamp"]
        micros = int((ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
        out.append((micros // 120_000_000, r["partition"], r["offset"], decode(r["value"])))
    return out


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize(
    "job,clamp,distinct",
    [
        (message_jobs.link_stats, False, False),
        (message_jobs.link_stats_clamped, True, False),
        (message_jobs.link_stats_distinct, False, True),
    ],
)
def test_batch_link_stats_match_brute_force(spark, data_root, scale, job, clamp, distinct):
    want = brute_link_stats(decoded_with_batches(data_root, scale), clamp, distinct)
    got = spark_rows(job(spark, f"{data_root}/{scale}"))
    assert same_rows(got, want), diff(got, want)


@pytest.mark.parametrize("scale", SCALES)
def test_strict_decode_splits_every_row_once(spark, data_root, scale, work_dir):
    tables = f"{data_root}/{scale}"
    good = message_jobs.decode_observations_strict(spark, tables, quarantine_path=f"{work_dir}/q")
    bad = message_jobs.read_quarantine_split(spark, f"{work_dir}/q", quarantined=True)
    everything = message_jobs.decode_observations(spark, tables)
    assert good.count() + bad.count() == everything.count()
    malformed = [r for r in envelopes(data_root, scale) if all(v is None for v in decode(r["value"]))]
    assert Counter((r["partition"], r["offset"]) for r in malformed) == Counter(
        (r["partition"], r["offset"]) for r in bad.collect()
    )
    assert set(bad.columns) == {"partition", "offset", "value", "timestamp"}


@pytest.mark.parametrize("scale", SCALES)
def test_encode_then_decode_gives_the_observations_back(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    encoded = message_jobs.encode_observations(spark, tables).collect()
    back = rows_of([decode(r["value"]) for r in encoded])
    stored = pq.read_table(f"{tables}/observations.parquet").to_pylist()
    fields = ("name", "origin", "destination", "time", "link", "position", "spacing", "speed")

    def clean(v):
        if isinstance(v, float) and math.isnan(v):
            return None
        if isinstance(v, dt.datetime):
            return utc_naive(v)
        return v

    want = rows_of([tuple(clean(r[f]) for f in fields) for r in stored])
    assert same_rows(back, want), diff(back, want)
    text = encoded[0]["value"].decode("utf-8")
    assert text.startswith("{") and '"time":"' in text


def test_encoded_time_format(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 5, 7, 54, 35),), (dt.datetime(2024, 3, 5, 7, 54, 35, 120),), (None,)],
        "time timestamp",
    )
    from roadpulse.functions.timecols import iso_text

    got = [r[0] for r in df.select(iso_text(F.col("time"))).collect()]
    assert got == ["2024-03-05T07:54:35", "2024-03-05T07:54:35.000120", None]

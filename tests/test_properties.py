"""Property: decoding inverts encoding, for arbitrary text, numbers and times."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadpulse.functions.payload import encode_rows
from roadpulse.operators.decoding import decode_envelopes
from roadpulse.schemas import OBSERVATION
from tests.helpers import rows_of, same_rows, spark_rows

text = st.one_of(st.none(), st.text(max_size=12))
number = st.one_of(
    st.none(), st.floats(allow_infinity=False, width=64), st.integers(-(10**6), 10**6).map(float)
)
instant = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2200, 1, 1)),
)
observation = st.tuples(text, text, text, instant, text, number, number, number)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(observation, min_size=1, max_size=40))
def test_decode_inverts_encode(spark, rows):
    df = spark.createDataFrame(rows, OBSERVATION)
    encoded = encode_rows(df).select("value")
    envelopes = encoded.selectExpr("0 AS partition", "0L AS offset", "value")
    back = spark_rows(decode_envelopes(envelopes).drop("partition", "offset"))

    def clean(v):
        return None if isinstance(v, float) and math.isnan(v) else v

    want = rows_of([tuple(clean(v) for v in r) for r in rows])
    assert same_rows(back, want)

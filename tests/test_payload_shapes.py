"""Payloads of unusual shape, each with the fields it must decode to."""

import datetime as dt

from roadpulse.operators.decoding import decode_envelopes

# Payloads made up for the test: the value, a field, and what the field holds.
SHAPES = [
    ("{'name': 'single'}", "name", None),
    ('{"name": "x"}] trailing', "name", None),
    ('{"name": "x"} {"name": "y"}', "name", None),
    ('{"name": "x"},{"name": "y"}', "name", None),
    ('{"name": "x"', "name", None),
    ('{"name": "x"}', "name", "x"),
    ('{"meta": {"name": 3.5}, "name": "12.5"}', "name", "12.5"),
    ('{"meta": {"name": 3.5}, "name": 12.50}', "name", "12.50"),
    ('{"name": {"a": 1, "b": 1.50}}', "name", '{"a": 1, "b": 1.50}'),
    ('{"name": 1E400}', "name", "1E400"),
    ('{"meta":{"name":3.5,"b":{"x":1}},"name":12.50}', "name", "12.50"),
    ('{"meta":{"name":{"z":1}},"name":{"a":1.50}}', "name", '{"a":1.50}'),
    ('{"meta":{"speed":"q"},"speed":Infinity}', "speed", float("inf")),
    ('{"speed":"Infinity"}', "speed", None),
    ('{"speed":-Infinity, "x": "\\"speed\\": 1"}', "speed", float("-inf")),
    ('{"origin":"a{b","name":1.50}', "name", "1.50"),
    ('{"name":-0}', "name", "-0"),
    ('{"name":{"a":{"b":1.50}}}', "name", '{"a":{"b":1.50}}'),
    ('{"name": [1.0, {"b" : "x}]" }, 2e1 ] , "link":"l"}', "name", '[1.0, {"b" : "x}]" }, 2e1 ]'),
    ('{"debug":"\\"name\\": 7.50, ","name":"7.5"}', "name", "7.5"),
    ('{"name": 1.0, "name": 2.00}', "name", "2.00"),
    ('{"name": true, "origin": 3}', "name", "true"),
    ('{"debug":"' + "long \\n text " * 3000 + '","name":4.0}', "name", "4.0"),
    ('{"time": "2024-03-05T17:55:10Z\\n"}', "time", None),
    ('{"time": "2024-03-05T17:55:10Z"}', "time", dt.datetime(2024, 3, 5, 17, 55, 10)),
]


def test_unusual_payloads(spark):
    rows = [(0, i, bytearray(value.encode())) for i, (value, _, _) in enumerate(SHAPES)]
    envelopes = spark.createDataFrame(rows, "partition int, offset long, value binary")
    decoded = {row["offset"]: row for row in decode_envelopes(envelopes).collect()}
    got = [(value, decoded[i][field]) for i, (value, field, _) in enumerate(SHAPES)]
    assert got == [(value, expected) for value, _, expected in SHAPES]

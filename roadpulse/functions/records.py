"""Typed access to hand-written JSON records.

Records typed in by people are stricter than machine messages: a text field
takes a JSON string or a number (as its text) and nothing else, a number
field takes only JSON numbers.  Spark's VARIANT type keeps each value's JSON
type, so the checks are exact and stay in built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.functions.payload import END_MARK, value_as_written
from roadpulse.functions.timecols import parse_time_text

_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def parse_object(doc: Column) -> Column:
    """The document as a VARIANT when it is one complete JSON object, else null.

    The parser ignores text after a complete value, so the document is parsed
    as the first element of an array whose second and last one is a marker.
    """
    marked = F.try_parse_json(F.concat(F.lit("["), doc, F.lit(f',{{"{END_MARK}":1}}]')))
    record = F.variant_get(marked, "$[0]", "variant")
    whole = F.variant_get(marked, f"$[1]['{END_MARK}']", "int") == 1
    return F.when(whole & F.schema_of_variant(record).startswith("OBJECT"), record)


def _json_type(record: Column, key: str) -> Column:
    return F.schema_of_variant(F.variant_get(record, f"$.{key}", "variant"))


def is_json_number(record: Column, key: str) -> Column:
    kind = _json_type(record, key)
    return kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")


def text_field(record: Column, key: str, doc: Column) -> Column:
    """A JSON string as it is, a JSON number as its text in ``doc``, anything else null."""
    value = F.variant_get(record, f"$.{key}", "string")
    return F.when(_json_type(record, key) == "STRING", value).when(
        is_json_number(record, key), F.coalesce(value_as_written(doc, key), value)
    )


def number_field(record: Column, key: str) -> Column:
    """A JSON number as a double, anything else (text included) null."""
    return F.when(is_json_number(record, key), F.variant_get(record, f"$.{key}", "double"))


def whole_int_field(record: Column, key: str) -> Column:
    """A JSON number that is whole and fits in 32 bits, as an int; else null."""
    value = number_field(record, key)
    ok = (value == F.floor(value)) & value.between(-(2**31), 2**31 - 1)
    return F.when(ok, value.cast("int"))


def time_field(record: Column, key: str) -> Column:
    """A JSON string in the accepted time format, as a timestamp; else null."""
    kind = _json_type(record, key)
    return F.when(kind == "STRING", parse_time_text(F.variant_get(record, f"$.{key}", "string")))

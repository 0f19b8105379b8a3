"""Message payload codec: one observation as one UTF-8 JSON object.

Decoding is lenient, as a stream consumer must be: a field of the wrong type
becomes null on its own, extra keys are ignored, and anything that is not a
single complete JSON object becomes a record whose eight fields are all null.
Both directions are built-in column expressions, so they run inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions.timecols import iso_text_micros, parse_time_text
from roadpulse.schemas import NUMBER_FIELDS, OBSERVATION_FIELDS, PAYLOAD_JSON

# Key of the object that marks the end of a parsed payload; no payload has it.
END_MARK = "~end~"
# The parts of a JSON text: strings, structural characters, and all between them.
_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[{}\[\]:,]|[^"{}\[\]:,]+'


def nan_to_null(x: Column) -> Column:
    """The value, or null when it is NaN."""
    return F.when(~F.isnan(x), x)


def parse_payload(value: Column) -> Column:
    """The message value (binary or text) parsed once, as an array of parsed objects.

    The text is parsed as the first element of an array that ends in a marker
    object.  Only if the value is one complete JSON object does the parsed
    array have two elements with the marker last: trailing text, several
    objects and truncated input all misplace it.  Select this into a column of
    its own and take the fields with :func:`payload_fields` in a following
    ``select``: the JSON is then parsed once per row, not once per field.
    """
    marked = F.concat(F.lit("["), value.cast("string"), F.lit(f',{{"{END_MARK}":1}}]'))
    element = T.StructType([*PAYLOAD_JSON.fields, T.StructField(END_MARK, T.IntegerType())])
    return F.from_json(marked, T.ArrayType(element), {"allowSingleQuotes": "false"})


def value_as_written(text: Column, key: str) -> Column:
    """The text of the value under a top-level key of a JSON object, as it stands there; null if there is none.

    The object is read token by token, keeping count of how deep it nests, so
    neither nested objects nor the contents of strings are mistaken for the
    key.  Of several equal keys the last one counts.
    """
    start = F.struct(
        F.lit(0).alias("depth"), F.lit("").alias("last"), F.lit(False).alias("inside"), F.lit(None).cast("string").alias("value")
    )

    def read(so_far: Column, token: Column) -> Column:
        opens, closes = token.isin("{", "["), token.isin("}", "]")
        top = so_far["depth"] == 1
        begins, ends = top & (token == ":"), top & (closes | (token == ","))
        found = begins & (so_far["last"] == F.lit(f'"{key}"'))
        return F.struct(
            (so_far["depth"] + opens.cast("int") - closes.cast("int")).alias("depth"),
            F.when(top & token.startswith('"'), token).otherwise(so_far["last"]).alias("last"),
            F.when(begins, found).otherwise(so_far["inside"] & ~ends).alias("inside"),
            F.when(found, F.lit(""))
            .when(so_far["inside"] & ~ends, F.concat(so_far["value"], token))
            .otherwise(so_far["value"])
            .alias("value"),
        )

    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0))
    return F.aggregate(tokens, start, read, lambda end: F.btrim(end["value"], F.lit(" \t\r\n")))


def as_written(raw: Column, name: str, text: Column) -> Column:
    """A text field's value, with numbers, objects and arrays as the payload has them.

    The JSON reader renders such values anew (12.50 as 12.5).  The payload is
    read again only where some key of that name has a value other than text.
    """
    other_than_text = text.rlike('"' + name + r'"\s*:\s*[-0-9{\[IN]')
    written = F.when(raw.isNotNull() & other_than_text, value_as_written(text, name))
    return F.when(written.isNotNull() & ~written.startswith('"'), written).otherwise(raw)


def payload_fields(parsed: Column, text: Column | None = None) -> list[Column]:
    """The eight observation fields of a parsed payload (see :func:`parse_payload`).

    Only a value that held exactly one JSON object yields fields.  Text
    fields take a JSON string as it is and any other JSON value as its JSON
    text; number fields take JSON numbers (NaN becomes null); ``time`` must be
    text in the accepted format.  Anything else gives eight nulls.

    Given the payload ``text``, two readings of the JSON reader are put
    right: a quoted special value ("Infinity") in a number field becomes
    null, and a number or object in a text field keeps its text as written
    (see :func:`as_written`).  The text is looked at only for those rare values.
    """
    whole = (F.size(parsed) == 2) & (F.get(parsed, F.lit(1)).getField(END_MARK) == 1)
    record = F.when(whole, F.get(parsed, F.lit(0)))
    fields = []
    for name in OBSERVATION_FIELDS:
        raw = record.getField(name)
        if name == "time":
            raw = parse_time_text(raw)
        elif name not in NUMBER_FIELDS and text is not None:
            raw = as_written(raw, name, text)
        if name in NUMBER_FIELDS:
            raw = nan_to_null(raw)
            if text is not None:
                infinite = F.abs(raw) == F.lit(float("inf"))
                quoted = F.when(infinite, value_as_written(text, name)).startswith('"')
                raw = F.when(F.coalesce(quoted, F.lit(False)), F.lit(None)).otherwise(raw)
        fields.append(raw.alias(name))
    return fields


def all_null(struct_col: Column, names=OBSERVATION_FIELDS) -> Column:
    """True when every named field of the struct is null."""
    cond = F.lit(True)
    for name in names:
        cond = cond & struct_col.getField(name).isNull()
    return cond


def encode_rows(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The ``keep`` columns plus ``value``: each row's eight observation fields as UTF-8 JSON.

    ``rows`` has the eight observation columns by name.  Every key is
    written, null fields and NaN as JSON null; ``time`` is UTC text without a
    zone, with six fraction digits only when the microseconds are not zero.
    The time's microseconds are selected first so the text is built from a
    plain column.
    """
    staged = rows.select(
        *keep,
        *[F.col(c) for c in OBSERVATION_FIELDS if c != "time"],
        F.unix_micros(F.col("time")).alias("_time_us"),
    )
    record = F.struct(
        F.col("name").cast("string").alias("name"),
        F.col("origin").cast("string").alias("origin"),
        F.col("destination").cast("string").alias("destination"),
        iso_text_micros(F.col("_time_us")).alias("time"),
        F.col("link").cast("string").alias("link"),
        nan_to_null(F.col("position")).alias("position"),
        nan_to_null(F.col("spacing")).alias("spacing"),
        nan_to_null(F.col("speed")).alias("speed"),
    )
    value = F.to_json(record, {"ignoreNullFields": "false"}).cast("binary")
    return staged.select(*keep, value.alias("value"))

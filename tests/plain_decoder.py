"""A plain-Python decoder of message payloads, written from the decoding rules
alone, used as a brute-force check of the Spark decoder."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

FIELDS = ("name", "origin", "destination", "time", "link", "position", "spacing", "speed")
TEXT = ("name", "origin", "destination", "link")
NUMBERS = ("position", "spacing", "speed")
TIME_RE = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\Z"
)


class RawNumber(str):
    """A JSON number kept as the text it was written with."""


def parse_time(text):
    if not isinstance(text, str):
        return None
    m = TIME_RE.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        value = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s))
    except ValueError:
        return None
    if frac:
        value += dt.timedelta(microseconds=int(frac[1:].ljust(6, "0")))
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        value -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return value


def _written(text: str) -> dict[str, str]:
    """The text of each top-level value of a JSON object, as written."""
    scan, values, at = json.JSONDecoder(), {}, text.index("{") + 1
    while (at := at + len(text[at:]) - len(text[at:].lstrip(" \t\r\n,"))) < len(text) and text[at] != "}":
        key, at = scan.raw_decode(text, at)
        at = text.index(":", at) + 1
        at += len(text[at:]) - len(text[at:].lstrip())
        _, end = scan.raw_decode(text, at)
        values[key], at = text[at:end], end
    return values


def _text(v, written):
    if v is None or (isinstance(v, str) and not isinstance(v, RawNumber)):
        return v
    return written


def _number(v):
    if isinstance(v, RawNumber):
        x = float(str.__str__(v))
        return None if math.isnan(x) else x
    return None


def decode(value: bytes | None) -> tuple:
    """The eight decoded fields of one payload."""
    empty = (None,) * 8
    if value is None:
        return empty
    try:
        obj = json.loads(
            bytes(value).decode("utf-8"),
            parse_int=RawNumber,
            parse_float=RawNumber,
            parse_constant=RawNumber,
        )
    except (ValueError, UnicodeDecodeError):
        return empty
    if not isinstance(obj, dict):
        return empty
    written = _written(bytes(value).decode("utf-8"))
    out = []
    for key in FIELDS:
        v = obj.get(key)
        if key in TEXT:
            out.append(_text(v, written.get(key)))
        elif key in NUMBERS:
            out.append(_number(v))
        else:
            out.append(parse_time(v) if isinstance(v, str) and not isinstance(v, RawNumber) else None)
    return tuple(out)

"""A plain-Python reading of raw log lines, used to check the Spark scan.

It applies the ingest rules line by line with the standard json module:
blank, malformed, bad_type, null_uuid or accepted, and the typed values.
"""

from __future__ import annotations

import json
import re

from adlens.schemas import RAW_FIELDS

_INT_TEXT = re.compile(r"^\s*[+-]?[0-9]+\s*$")
_NUM_TEXT = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1


class Whole(int):
    """A JSON integer that keeps its text."""

    def __new__(cls, text):
        value = super().__new__(cls, text)
        value.text = text
        return value


class Fraction(float):
    """Another JSON number that keeps its text."""

    def __new__(cls, text):
        value = super().__new__(cls, text)
        value.text = text
        return value


def _no_constants(name):
    raise ValueError(name)


def _typed(value, typ):
    """(ok, typed value) for one present, non-null JSON value."""
    if typ == "bigint":
        if isinstance(value, bool) or isinstance(value, (float, dict, list)):
            return False, None
        if isinstance(value, int):
            return _LONG_MIN <= value <= _LONG_MAX, value
        if isinstance(value, str) and _INT_TEXT.match(value):
            n = int(value)
            return _LONG_MIN <= n <= _LONG_MAX, n
        return False, None
    if typ == "double":
        if isinstance(value, bool) or isinstance(value, (dict, list)):
            return False, None
        if isinstance(value, (int, float)):
            return True, float(value)
        if isinstance(value, str) and _NUM_TEXT.match(value):
            return True, float(value)
        return False, None
    if isinstance(value, bool):
        return True, "true" if value else "false"
    if isinstance(value, (Whole, Fraction)):
        return True, value.text
    return isinstance(value, str), value


def read_line(line: str) -> tuple[str | None, dict]:
    """(reason or 'blank' or None for accepted, typed fields)."""
    if line.strip() == "":
        return "blank", {}
    try:
        obj = json.loads(line, parse_constant=_no_constants, parse_int=Whole, parse_float=Fraction)
    except ValueError:
        return "malformed", {}
    if not isinstance(obj, dict):
        return "malformed", {}
    fields = {}
    bad = False
    for name, typ in RAW_FIELDS:
        v = obj.get(name)
        if v is None:
            fields[name] = None
            continue
        ok, t = _typed(v, typ)
        bad = bad or not ok
        fields[name] = t
    if bad:
        return "bad_type", {}
    if fields["uuid"] is None:
        return "null_uuid", fields
    return None, fields

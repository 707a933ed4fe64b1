"""Plain-Python versions of the record and request rules, as an independent check.

They run on the test process over small inputs only; the library never does
per-row Python work.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

INT64_MIN, INT64_MAX = -(2**63), 2**63 - 1
ASCII_WS = " \t\n\x0b\x0c\r"
INT_RE = re.compile(r"[+-]?[0-9]+(?:_[0-9]+)*")
FLOAT_RE = re.compile(
    r"(?:[+-]?(?:(?:[0-9]+(?:_[0-9]+)*(?:\.(?:[0-9]+(?:_[0-9]+)*)?)?|\.[0-9]+(?:_[0-9]+)*)(?:e[+-]?[0-9]+(?:_[0-9]+)*)?|inf|infinity)|nan)",
    re.IGNORECASE,
)
EPOCH_RE = re.compile(r"-?[0-9]{1,12}(?:\.[0-9]{1,6})?")
CIVIL_RE = re.compile(
    r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
    r"(?:[ T]([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2})(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?"
)
EPOCH0 = dt.datetime(1970, 1, 1)


class _Reject(Exception):
    pass


def _no_constants(name):
    raise _Reject(name)


def strict_json(text: str):
    """Parse one JSON value; NaN/Infinity rejected; repeated keys keep the last."""
    return json.loads(text, parse_constant=_no_constants, parse_float=Decimal)


def kind(value, present=True):
    if not present:
        return "absent"
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, Decimal)):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, dict):
        return "object"
    return "array"


def to_int(value):
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, (int, Decimal)):
        out = int(value)
    elif isinstance(value, str):
        core = value.strip(ASCII_WS)
        if not INT_RE.fullmatch(core):
            return None
        out = int(core.replace("_", ""))
    else:
        return None
    return out if INT64_MIN <= out <= INT64_MAX else None


def to_float(value):
    if isinstance(value, bool):
        return float(value)
    if isinstance(value, (int, Decimal)):
        return float(value)
    if isinstance(value, str):
        core = value.strip(ASCII_WS)
        if not FLOAT_RE.fullmatch(core):
            return None
        return float(core.replace("_", ""))
    return None


def to_time(value):
    """(event_time as naive UTC datetime or None, failed)."""
    if value is None:
        return None, False
    if isinstance(value, bool) or isinstance(value, (dict, list)):
        return None, True
    text = str(value) if isinstance(value, (int, Decimal)) else value
    out = None
    if EPOCH_RE.fullmatch(text):
        whole, _, frac = text.partition(".")
        micros = int(whole.lstrip("-") or 0) * 1_000_000 + int((frac + "000000")[:6])
        micros = -micros if whole.startswith("-") else micros
        try:
            out = EPOCH0 + dt.timedelta(microseconds=micros)
        except OverflowError:
            return None, True
    elif isinstance(value, str) and CIVIL_RE.fullmatch(text):
        y, mo, d, h, mi, s, frac, off = CIVIL_RE.fullmatch(text).groups()
        try:
            micro = int(((frac or ".")[1:] + "000000")[:6])
            out = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), micro)
            if off and off != "Z":
                sign = -1 if off[0] == "-" else 1
                oh, om = int(off[1:3]), int(off[4:6])
                if oh > 23 or om > 59:
                    return None, True
                out = out - sign * dt.timedelta(hours=oh, minutes=om)
        except (ValueError, OverflowError):
            return None, True
    if out is None or not (1 <= out.year <= 9999):
        return None, True
    return out, False


def classify(payload: bytes | None, is_text: bool = False):
    """(error_code or None, message, number_int, number_float, event_time)."""
    if is_text:
        text = payload
    else:
        try:
            text = payload.decode("utf-8")
        except UnicodeDecodeError:
            return ("invalid_utf8", None, None, None, None)
    if text is None:
        return ("malformed_json", None, None, None, None)
    try:
        doc = strict_json(text)
    except (ValueError, _Reject, RecursionError):
        return ("malformed_json", None, None, None, None)
    if not isinstance(doc, dict):
        return ("not_an_object", None, None, None, None)
    if "message" not in doc or "number_int" not in doc:
        return ("missing_field", None, None, None, None)
    n_int = to_int(doc["number_int"])
    if n_int is None:
        return ("invalid_int", None, None, None, None)
    if "number_float" not in doc:
        return ("missing_field", None, None, None, None)
    n_float = to_float(doc["number_float"])
    if n_float is None:
        return ("invalid_float", None, None, None, None)
    if "timestamp" not in doc:
        return ("missing_field", None, None, None, None)
    message = doc["message"]
    if isinstance(message, (dict, list)):
        return ("invalid_string", None, None, None, None)
    event_time, failed = to_time(doc["timestamp"])
    if failed:
        return ("invalid_timestamp", None, None, None, None)
    if isinstance(message, bool):
        message = "true" if message else "false"
    elif isinstance(message, (int, Decimal)):
        message = str(message)
    return (None, message, n_int, n_float, event_time)


def request_status(method: str, body: str | None):
    if method != "POST":
        return 500, f"{method} method is not supported"
    if body is None:
        return 415, "Function only works with JSON. Error: malformed_json"
    try:
        strict_json(body)
    except (ValueError, _Reject, RecursionError):
        return 415, "Function only works with JSON. Error: malformed_json"
    return 204, None

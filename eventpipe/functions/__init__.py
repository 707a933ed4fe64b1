"""Column expressions: built-in Spark functions composed into the parser's rules.

Everything here returns a ``Column`` and runs inside whole-stage code
generation; no Python runs per row.
"""

from eventpipe.functions.json import field, json_kind, parse_strict_json
from eventpipe.functions.numbers import to_double, to_int64
from eventpipe.functions.text import decode_utf8
from eventpipe.functions.times import to_event_time

__all__ = [
    "decode_utf8",
    "parse_strict_json",
    "field",
    "json_kind",
    "to_int64",
    "to_double",
    "to_event_time",
]

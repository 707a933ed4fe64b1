"""UTF-8 checks on payload bytes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(value: Column) -> Column:
    """Decode BINARY payload bytes as UTF-8.

    Returns the text with every character kept (a byte-order mark or NUL
    included), or null when the bytes are not well-formed UTF-8: stray
    continuation bytes, truncated, overlong and surrogate sequences all fail.
    An empty value is valid and decodes to ''.
    """
    return F.call_function("try_validate_utf8", value.cast("string"))


def utf8_bytes(text: Column) -> Column:
    """Encode text as UTF-8 bytes (the topic's wire format)."""
    return F.encode(text, "UTF-8")

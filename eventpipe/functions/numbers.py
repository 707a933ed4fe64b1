"""Integer and double conversion of JSON values, following the parser's rules.

JSON numbers and booleans convert directly.  Strings follow Python's
``int()``/``float()`` grammar rather than Java's: surrounding ASCII white space
is trimmed, underscores may separate digits, and suffixes such as ``1.5f``,
hex floats or ``1d`` are rejected.  A failed conversion is null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventpipe.functions.json import as_text, json_kind

# ASCII white space trimmed around numeric text.
_WS = r"[ \t\n\x0B\f\r]*"
# Digits with single underscores between them.
_DIGITS = r"[0-9]+(?:_[0-9]+)*"
# Integer text: optional sign and digits.
INT_TEXT = rf"^{_WS}([+-]?{_DIGITS}){_WS}\z"
# Decimal or scientific text, inf/infinity with an optional sign, or nan; any case.
FLOAT_TEXT = (
    rf"(?i)^{_WS}([+-]?(?:(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:e[+-]?{_DIGITS})?"
    rf"|inf|infinity)|nan){_WS}\z"
)


def int_from_text(text: Column) -> Column:
    """Integer text to BIGINT; null unless it matches INT_TEXT and fits 64 bits."""
    core = F.regexp_replace(F.regexp_extract(text, INT_TEXT, 1), "_", "")
    return F.when(text.rlike(INT_TEXT), core.try_cast("bigint"))


def float_from_text(text: Column) -> Column:
    """Float text to DOUBLE; null unless it matches FLOAT_TEXT."""
    core = F.lower(F.regexp_replace(F.regexp_extract(text, FLOAT_TEXT, 1), "_", ""))
    return F.when(text.rlike(FLOAT_TEXT), core.try_cast("double"))


def to_int64(value: Column, kind: Column | None = None, text: Column | None = None) -> Column:
    """Convert a JSON value to BIGINT, or null when it does not convert.

    Integers within 64 bits are themselves; numbers with a fraction or an
    exponent are truncated toward zero and must fit 64 bits; ``true`` and
    ``false`` give 1 and 0; strings must be integer text.  Null, arrays and
    objects fail.
    """
    kind = json_kind(value) if kind is None else kind
    # A number with a fraction or an exponent is held as a double, whose cast would stop at the limits.
    number = F.try_variant_get(value, "$", "double")
    outside = F.schema_of_variant(value).isin("DOUBLE", "FLOAT") & ((number >= 2.0**63) | (number < -(2.0**63)))
    return (
        F.when((kind == "number") & outside, F.lit(None).cast("bigint"))
        .when(kind.isin("number", "boolean"), F.try_variant_get(value, "$", "bigint"))
        .when(kind == "string", int_from_text(as_text(value) if text is None else text))
    )


def to_double(value: Column, kind: Column | None = None, text: Column | None = None) -> Column:
    """Convert a JSON value to DOUBLE, or null when it does not convert.

    Numbers are their double; ``true``/``false`` give 1.0/0.0; strings must be
    decimal or scientific text, ``inf``/``infinity`` (optionally signed) or
    ``nan`` in any case.  ``text``, if given, is a number's written form and
    keeps the sign of ``-0.0``.
    """
    kind = json_kind(value) if kind is None else kind
    number = F.try_variant_get(value, "$", "double")
    if text is not None:
        number = F.when((kind == "number") & (number == 0) & text.startswith("-"), F.lit(-0.0)).otherwise(number)
    return (
        F.when(kind.isin("number", "boolean"), number)
        .when(kind == "string", float_from_text(as_text(value) if text is None else text))
    )

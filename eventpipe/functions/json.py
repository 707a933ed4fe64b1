"""Strict JSON parsing into VARIANT and typed access to top-level fields.

``try_parse_json`` stops after the first complete value and ignores what
follows, so ``{"a":1} x`` would pass.  Wrapping the text twice closes that
gap: ``[text]`` only parses when the first unmatched closer in ``text`` is not
followed by more values, and ``{"p":text}`` only parses when ``text`` has no
top-level comma or stray ``]``.  Both parse exactly when ``text`` is one JSON
value with only JSON white space around it.  The document is then read from
the object wrapper, so the two parses are the only ones per payload.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Path of the payload inside the object wrapper built by parse_strict_json.
ROOT = "$.p"


def parse_strict_json(text: Column) -> Column:
    """Parse text as exactly one JSON value; null when it is not.

    The result is the object wrapper ``{"p": <value>}`` as VARIANT, so a JSON
    ``null`` payload stays distinguishable from malformed text (SQL NULL).
    Empty or blank text, trailing text or commas, single quotes and bare
    ``NaN``/``Infinity`` all give null.  Duplicate keys keep the last value
    when ``spark.sql.variant.allowDuplicateKeys`` is on (see ``configure``).
    """
    wrapped = F.try_parse_json(F.concat(F.lit('{"p":'), text, F.lit("}")))
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(listed.isNotNull(), wrapped)


def document(wrapped: Column) -> Column:
    """The payload value inside a wrapper from :func:`parse_strict_json`."""
    return F.try_variant_get(wrapped, ROOT, "variant")


def is_object_text(text: Column) -> Column:
    """True when valid JSON text is an object (its first non-blank char is '{')."""
    return text.rlike(r"^[ \t\n\r]*\{")


def field(wrapped: Column, name: str) -> Column:
    """A top-level field of the payload as VARIANT.

    SQL NULL when the key is absent or the payload is not an object; a JSON
    ``null`` value is a variant null (see ``is_variant_null``).  Keys match
    case-sensitively.
    """
    return F.try_variant_get(wrapped, f'{ROOT}["{name}"]', "variant")


def json_kind(value: Column) -> Column:
    """JSON type of a VARIANT value.

    One of ``absent`` (SQL NULL), ``null``, ``string``, ``number``,
    ``boolean``, ``object`` or ``array``.
    """
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit("absent"))
        .when(F.is_variant_null(value), F.lit("null"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def as_text(value: Column) -> Column:
    """A scalar VARIANT as text: strings as decoded, numbers and booleans printed."""
    return F.try_variant_get(value, "$", "string")


def written_number(text: Column, name: str, value: Column) -> Column:
    """The digits with which a JSON text writes the number ``value`` of its top-level key ``name``.

    A parsed number can lose digits, its exponent or the sign of ``-0.0``.  Nested
    keys may have the same name, so only a number equal to ``value`` is taken;
    where the key itself is written with escapes, the parsed number is printed.
    Zeros that end a fraction are cut: ``2.50`` gives ``2.5``, and ``2.00`` ``2.0``.
    """
    pattern = rf'"{name}"[ \t\n\r]*:[ \t\n\r]*(-?[0-9][-+.0-9eE]*)'
    number = F.try_variant_get(value, "$", "double")
    equal = F.filter(F.regexp_extract_all(text, F.lit(pattern), 1), lambda written: written.try_cast("double") == number)
    written = F.regexp_replace(F.try_element_at(equal, F.lit(-1)), r"(\.[0-9]+?)0+$", "$1")
    return F.coalesce(written, as_text(value))

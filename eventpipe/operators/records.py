"""Classify topic payloads into typed records or dead letters.

``classify`` is the parse job's only transformation.  It is built from column
expressions alone (no Python UDF, no shuffle), works on batch and streaming
DataFrames alike, and passes every input column through so callers keep ids
such as ``message_id``.

Checks run in a fixed order and the first failure decides the record's
``error_code``:

1. ``invalid_utf8``     the bytes are not well-formed UTF-8
2. ``malformed_json``   not exactly one JSON value
3. ``not_an_object``    the value is not a JSON object
4. ``missing_field``    ``message`` absent, then ``number_int`` absent
5. ``invalid_int``      ``number_int`` does not convert
6. ``missing_field``    ``number_float`` absent
7. ``invalid_float``    ``number_float`` does not convert
8. ``missing_field``    ``timestamp`` absent
9. ``invalid_string``   ``message`` is an object or an array
10. ``invalid_timestamp`` ``timestamp`` does not convert

A JSON ``null`` is present, not missing: a null ``message`` or ``timestamp``
passes, a null number fails.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpipe.functions.json import as_text, field, is_object_text, json_kind, parse_strict_json, written_number
from eventpipe.functions.numbers import to_double, to_int64
from eventpipe.functions.text import decode_utf8, utf8_bytes
from eventpipe.functions.times import event_time_of, parse_instant

FIELDS = ("message", "number_int", "number_float", "timestamp")
ERROR_CODES = (
    "invalid_utf8",
    "malformed_json",
    "not_an_object",
    "missing_field",
    "invalid_int",
    "invalid_float",
    "invalid_string",
    "invalid_timestamp",
)
# Columns classify adds, in order.
RECORD_COLUMNS = ("message", "number_int", "number_float", "timestamp", "error_code", "err_message")

_TEXT, _DOC = "_ep_text", "_ep_doc"
_KINDS = {name: f"_ep_kind_{name}" for name in FIELDS}
_VALUES = {name: f"_ep_value_{name}" for name in FIELDS}
_TEXTS = {name: f"_ep_str_{name}" for name in FIELDS}


def parse_payload(df: DataFrame, value: str = "value", is_text: bool = False) -> DataFrame:
    """Decode and strictly parse a payload column once.

    Adds ``_ep_text`` (the decoded text, null for invalid UTF-8) and
    ``_ep_doc`` (the wrapped JSON document, null when malformed).  They are
    produced by a generator so the optimizer cannot copy the parse into later
    filters: each payload is parsed exactly twice (see
    ``eventpipe.functions.json``), however the result is filtered.
    """
    text = F.col(value) if is_text else decode_utf8(F.col(value))
    pair = F.struct(text.alias(_TEXT), parse_strict_json(text).alias(_DOC))
    return df.select("*", F.inline(F.array(pair)))


def payload_fields(df: DataFrame, value: str = "value", is_text: bool = False) -> DataFrame:
    """Parse payloads and add each expected field's VARIANT value and JSON kind.

    Adds the columns of :func:`parse_payload`, ``_ep_value_<field>`` and
    ``_ep_kind_<field>`` for the four fields, and ``_ep_is_object``.
    """
    parsed = parse_payload(df, value, is_text)
    doc = F.col(_DOC)
    fields = [field(doc, name).alias(_VALUES[name]) for name in FIELDS]
    is_object = (doc.isNotNull() & is_object_text(F.col(_TEXT))).alias("_ep_is_object")
    with_fields = parsed.select("*", is_object, *fields)
    kinds = [json_kind(F.col(_VALUES[name])).alias(_KINDS[name]) for name in FIELDS]
    # The written form is looked up only where it matters: a name's digits and the sign of a zero.
    is_zero = F.try_variant_get(F.col(_VALUES["number_float"]), "$", "double") == 0
    as_written = {"message": F.lit(True), "number_float": is_zero}
    texts = []
    for name in FIELDS:
        value = F.col(_VALUES[name])
        text = as_text(value)
        if name in as_written:
            is_number = json_kind(value) == "number"
            text = F.when(is_number & as_written[name], written_number(F.col(_TEXT), name, value)).otherwise(text)
        texts.append(text.alias(_TEXTS[name]))
    return with_fields.select("*", *kinds, *texts)


def value_of(name: str) -> Column:
    """The VARIANT value of an expected field added by :func:`payload_fields`."""
    return F.col(_VALUES[name])


def text_of(name: str) -> Column:
    """A scalar expected field as text (see ``as_text``), added by :func:`payload_fields`."""
    return F.col(_TEXTS[name])


def kind_of(name: str) -> Column:
    """The JSON kind of an expected field added by :func:`payload_fields`."""
    return F.col(_KINDS[name])


def classify(df: DataFrame, value: str = "value", is_text: bool = False, fields: dict[str, Column] | None = None) -> DataFrame:
    """Type each payload or give the first rule it breaks.

    ``value`` names a BINARY column of UTF-8 bytes, or a STRING column when
    ``is_text`` is true.  Adds ``message``, ``number_int``, ``number_float``,
    ``timestamp``, ``error_code`` (null for a good record) and ``err_message``.
    Typed columns are filled only on good records.  ``fields`` adds further
    columns from the parsed document (see ``optional_fields``).
    """
    typed = payload_fields(df, value, is_text)
    doc = F.col(_DOC)

    kind = {name: F.col(_KINDS[name]) for name in FIELDS}
    val = {name: F.col(_VALUES[name]) for name in FIELDS}
    txt = {name: F.col(_TEXTS[name]) for name in FIELDS}
    int_value = to_int64(val["number_int"], kind["number_int"], txt["number_int"])
    float_value = to_double(val["number_float"], kind["number_float"], txt["number_float"])
    instant = parse_instant(kind["timestamp"], txt["timestamp"])
    converted = typed.select(
        "*",
        int_value.alias("_ep_int"),
        float_value.alias("_ep_float"),
        instant.alias("_ep_instant"),
    ).withColumn("_ep_event", event_time_of(kind["timestamp"], F.col("_ep_instant")))

    absent = {name: kind[name] == "absent" for name in FIELDS}
    code = (
        F.when(F.col(_TEXT).isNull() & F.col(value).isNotNull(), F.lit("invalid_utf8"))
        .when(doc.isNull(), F.lit("malformed_json"))
        .when(~is_object_text(F.col(_TEXT)), F.lit("not_an_object"))
        .when(absent["message"] | absent["number_int"], F.lit("missing_field"))
        .when(F.col("_ep_int").isNull(), F.lit("invalid_int"))
        .when(absent["number_float"], F.lit("missing_field"))
        .when(F.col("_ep_float").isNull(), F.lit("invalid_float"))
        .when(absent["timestamp"], F.lit("missing_field"))
        .when(kind["message"].isin("object", "array"), F.lit("invalid_string"))
        .when(F.col("_ep_event.failed"), F.lit("invalid_timestamp"))
    )
    missing = (
        F.when(absent["message"], F.lit("message"))
        .when(absent["number_int"], F.lit("number_int"))
        .when(absent["number_float"], F.lit("number_float"))
        .otherwise(F.lit("timestamp"))
    )
    with_code = converted.withColumn("error_code", code)
    err = F.col("error_code")
    message = (
        F.when(
            err == "missing_field",
            F.concat(F.lit("'"), missing, F.lit("'")),
        )
        .when(
            (err == "invalid_int") & (kind["number_int"] == "string"),
            F.concat(F.lit("invalid literal for int() with base 10: '"), txt["number_int"], F.lit("'")),
        )
        .when(
            (err == "invalid_float") & (kind["number_float"] == "string"),
            F.concat(F.lit("could not convert string to float: '"), txt["number_float"], F.lit("'")),
        )
        .otherwise(err)
    )
    good = err.isNull()
    out = with_code.select(
        *[c for c in df.columns],
        F.when(good & kind["message"].isin("string", "number", "boolean"), txt["message"]).alias("message"),
        F.when(good, F.col("_ep_int")).alias("number_int"),
        F.when(good, F.col("_ep_float")).alias("number_float"),
        F.when(good, F.col("_ep_event.event_time")).alias("timestamp"),
        err.alias("error_code"),
        message.alias("err_message"),
        *(F.when(good, column).alias(name) for name, column in (fields or {}).items()),
    )
    # Observed metrics report each run's outcome counts.  The observation is
    # also a code-generation boundary: it keeps the classifier's large
    # generated code apart from whatever aggregates its output, so neither
    # stage's generated method outgrows the JVM's 64 KB limit.
    return out.observe(f"record_outcomes_{uuid.uuid4().hex[:12]}", *outcome_counts())


def repair_message_key(topic: DataFrame, value: str = "value") -> DataFrame:
    """Mend payloads of producers that write a comma after the key ``"message"``: ``{"message", ...``.

    Such a text is never JSON as it stands.  All other payloads stay byte for byte.
    """
    space = r"[ \t\n\r]*"
    broken = rf'^(\{{{space}"message"{space}),'
    text = decode_utf8(F.col(value))
    return topic.withColumn(value, F.when(text.rlike(broken), utf8_bytes(F.regexp_replace(text, broken, "$1:"))).otherwise(F.col(value)))


def valid_rows(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Good records as ``messages`` rows, with any ``keep`` columns first."""
    return classified.where(F.col("error_code").isNull()).select(
        *keep, "message", "number_int", "number_float", "timestamp"
    )


def processing_time(now: Column | dt.datetime | None = None) -> Column:
    """Processing time cut to the whole second; one value per query run."""
    if now is None:
        clock = F.current_timestamp()
    elif isinstance(now, Column):
        clock = now
    else:
        clock = F.lit(now).cast("timestamp")
    return F.date_trunc("second", clock)


def error_rows(
    classified: DataFrame,
    now: Column | dt.datetime | None = None,
    keep: tuple[str, ...] = (),
    with_code: bool = False,
) -> DataFrame:
    """Dead-letter rows ``(err_message, timestamp)`` for bad records.

    ``timestamp`` is the processing time; pass ``now`` to fix the clock.
    """
    extra = ("error_code",) if with_code else ()
    return classified.where(F.col("error_code").isNotNull()).select(
        *keep, *extra, "err_message", processing_time(now).alias("timestamp")
    )


def outcome_counts() -> list[Column]:
    """Aggregate expressions for records read, good and dead-lettered."""
    return [
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("error_code").isNull()).alias("good"),
        F.count_if(F.col("error_code").isNotNull()).alias("errors"),
    ]

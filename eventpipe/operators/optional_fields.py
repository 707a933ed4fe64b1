"""Optional payload fields of newer producers: ``source``, ``version`` and, inside ``meta``, ``retry`` and ``tags``.

A value of another type gives null and never makes a record bad.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from eventpipe.functions.json import ROOT, as_text
from eventpipe.operators.records import _DOC

OPTIONAL_FIELDS = StructType(
    [
        StructField("source", StringType(), True),
        StructField("version", LongType(), True),
        StructField("retry", LongType(), True),
        StructField("tags", ArrayType(StringType()), True),
    ]
)


def _value(path: str) -> Column:
    return F.try_variant_get(F.col(_DOC), f"{ROOT}.{path}", "variant")


def _text(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", as_text(value))


def _integer(value: Column) -> Column:
    """A number written without fraction or exponent, within 64 bits."""
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))


def _texts(value: Column) -> Column:
    items = F.transform(F.try_variant_get(value, "$", "array<variant>"), _text)
    return F.when(F.forall(items, lambda item: item.isNotNull()), items)


def optional_fields() -> dict[str, Column]:
    """The fields by name, for ``classify``."""
    return {
        "source": _text(_value("source")),
        "version": _integer(_value("version")),
        "retry": _integer(_value("meta.retry")),
        "tags": _texts(_value("meta.tags")),
    }

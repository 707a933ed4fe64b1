"""The enrich column: ``sum = number_int + number_float`` per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_column(number_int: str = "number_int", number_float: str = "number_float") -> Column:
    """``number_int`` as the nearest double plus ``number_float``, in IEEE arithmetic.

    Null when either input is null; NaN and infinities follow IEEE rules.
    """
    return F.col(number_int).cast("double") + F.col(number_float)


def with_sum(df: DataFrame) -> DataFrame:
    """Keep every row and column and add ``sum``; a per-row value, not an aggregate."""
    return df.withColumn("sum", sum_column())

"""Missing values, type classes and column lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL_TYPES = (T.FloatType, T.DoubleType)
NUMERIC_TYPES = INTEGRAL_TYPES + FRACTIONAL_TYPES + (T.DecimalType,)


def quoted(name: str) -> Column:
    """A column by exact name, safe for names with dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def field_type(df: DataFrame, name: str) -> T.DataType:
    """The type of a column; an unknown column raises ``ValueError``."""
    for field in df.schema.fields:
        if field.name == name:
            return field.dataType
    raise ValueError(f"unknown column {name!r}; columns are {df.columns}")


def is_missing(column: Column, data_type: T.DataType) -> Column:
    """NULL, or NaN in float and double columns: the values a profile treats as absent."""
    if isinstance(data_type, FRACTIONAL_TYPES):
        return column.isNull() | F.isnan(column)
    return column.isNull()


def missing(df: DataFrame, name: str) -> Column:
    return is_missing(quoted(name), field_type(df, name))


def present(df: DataFrame, name: str) -> Column:
    return ~missing(df, name)


def is_numeric(data_type: T.DataType) -> bool:
    return isinstance(data_type, NUMERIC_TYPES)


def plain_decimal_text(column: Column) -> Column:
    """A double as plain decimal text with at least one fractional digit.

    ``1e7`` gives ``10000000.0`` and ``2`` gives ``2.0``; the shortest round-trip
    digits are kept, never an exponent. NULL and NaN give NULL.
    """
    text = column.cast("string")
    expanded = F.coalesce(
        text.try_cast("decimal(38,18)").cast("string"),
        text.try_cast("decimal(38,0)").cast("string"),
    )
    trimmed = F.regexp_replace(F.regexp_replace(expanded, r"(\.[0-9]*?)0+$", "$1"), r"\.$", ".0")
    with_fraction = F.when(trimmed.contains("."), trimmed).otherwise(F.concat(trimmed, F.lit(".0")))
    plain = F.when(text.rlike("[eE]"), with_fraction).otherwise(text)
    return F.when(column.isNull() | F.isnan(column), F.lit(None).cast("string")).otherwise(plain)


def as_text(column: Column, data_type: T.DataType) -> Column:
    """A value as text: doubles in plain decimal (never an exponent), other types cast."""
    if isinstance(data_type, FRACTIONAL_TYPES):
        return plain_decimal_text(column.cast("double"))
    return column.cast("string")

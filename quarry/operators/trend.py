"""Projections, one-condition filters and bounded summaries of a scatter.

A trend question names a y column, an x column and at most one condition
``(field, op, literal)``. The filters keep whole rows; :func:`trend_points`
returns the (x, y) pairs a plot would draw, and :func:`trend_density` and
:func:`trend_by_category` return what a dense scatter shows as a bounded
number of rows, however large the table.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.columns import (
    FRACTIONAL_TYPES,
    INTEGRAL_TYPES,
    field_type,
    is_missing,
    is_numeric,
    present,
    quoted,
)

COMPARISONS = ("<", ">", "<=", ">=", "=")


def select_columns(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None) -> DataFrame:
    """Keep the named columns in order, or drop the named ones; unknown names raise."""
    for name in (keep or []) + (drop or []):
        field_type(df, name)
    if keep is not None:
        df = df.select(*[quoted(c) for c in keep])
    if drop:
        df = df.drop(*drop)
    return df


def numeric_literal(value) -> int | float | Decimal:
    """A comparison literal as a number; text is parsed, anything else raises ``ValueError``."""
    if isinstance(value, bool):
        raise ValueError(f"not a numeric literal: {value!r}")
    if isinstance(value, (int, Decimal)):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            raise ValueError("NaN is not a usable comparison literal")
        return value
    if isinstance(value, str):
        text = value.strip()
        try:
            return int(text)
        except ValueError:
            pass
        try:
            number = float(text)
        except ValueError:
            raise ValueError(f"not a numeric literal: {value!r}") from None
        if math.isnan(number):
            raise ValueError("NaN is not a usable comparison literal")
        return number
    raise ValueError(f"not a numeric literal: {value!r}")


def condition_column(df: DataFrame, field: str, op: str, literal) -> Column:
    """The predicate ``field op literal``, validated against the schema.

    NULL and NaN never satisfy it. Numeric fields compare numerically (3 equals
    3.0, and an integer literal on an integer column stays integral); string
    fields allow only ``=``, exact and case-sensitive. An unknown column, an
    unknown operator or a non-numeric literal on a numeric field raises
    ``ValueError`` instead of leaving the table unfiltered.
    """
    data_type = field_type(df, field)
    if op not in COMPARISONS:
        raise ValueError(f"unknown operator {op!r}; use one of {COMPARISONS}")
    column = quoted(field)
    if isinstance(data_type, T.StringType):
        if op != "=":
            raise ValueError(f"string column {field!r} supports only '='")
        if not isinstance(literal, str):
            raise ValueError(f"string column {field!r} needs a text literal")
        return column.isNotNull() & (column == F.lit(literal))
    if not is_numeric(data_type):
        raise ValueError(f"column {field!r} of type {data_type.simpleString()} cannot be compared")
    number = numeric_literal(literal)
    if isinstance(data_type, INTEGRAL_TYPES) and isinstance(number, float) and number.is_integer() and abs(number) < 2**63:
        number = int(number)
    value = F.lit(number)
    compare = {
        "<": column < value,
        ">": column > value,
        "<=": column <= value,
        ">=": column >= value,
        "=": column == value,
    }[op]
    return ~is_missing(column, data_type) & compare


def drop_empty_pairs(df: DataFrame, x: str, y: str, how: str = "all") -> DataFrame:
    """With no condition: ``how='all'`` drops rows missing both x and y,
    ``how='any'`` drops rows missing either (NaN counts as missing)."""
    if how not in ("all", "any"):
        raise ValueError("how must be 'all' or 'any'")
    has_x, has_y = present(df, x), present(df, y)
    return df.where((has_x | has_y) if how == "all" else (has_x & has_y))


def filter_text_equals(df: DataFrame, field: str, literal: str) -> DataFrame:
    return df.where(condition_column(df, field, "=", literal))


def filter_number_equals(df: DataFrame, field: str, literal) -> DataFrame:
    if isinstance(field_type(df, field), T.StringType):
        raise ValueError(f"column {field!r} is not numeric")
    return df.where(condition_column(df, field, "=", literal))


def filter_range(df: DataFrame, field: str, op: str, literal) -> DataFrame:
    if op not in ("<", ">", "<=", ">="):
        raise ValueError(f"range operator must be <, >, <= or >=, not {op!r}")
    if isinstance(field_type(df, field), T.StringType):
        raise ValueError(f"column {field!r} is not numeric")
    return df.where(condition_column(df, field, op, literal))


def apply_condition(df: DataFrame, x: str, y: str, condition: tuple | None) -> DataFrame:
    """One condition ``(field, op, literal)``, or ``None`` to drop rows missing both x and y."""
    field_type(df, x)
    field_type(df, y)
    if condition is None:
        return drop_empty_pairs(df, x, y, "all")
    field, op, literal = condition
    return df.where(condition_column(df, field, op, literal))


def trend_points(df: DataFrame, x: str, y: str, condition: tuple | None = None, key: str | None = None) -> DataFrame:
    """The rows a trend plot draws: the filtered table's key, x and y, repeats kept."""
    filtered = apply_condition(df, x, y, condition)
    columns = ([key] if key else []) + [x, y]
    return filtered.select(*[quoted(c) for c in columns])


def _points(df: DataFrame, x: str, y: str) -> DataFrame:
    return df.where(present(df, x) & present(df, y))


def trend_density(df: DataFrame, x: str, y: str, buckets: int = 10) -> DataFrame:
    """Point count and mean y per equal-width x interval, one row per non-empty bucket.

    Bounds come from one aggregate evaluated as scalar subqueries, so the
    bucketing is a narrow projection followed by one partially aggregated
    shuffle of at most ``buckets`` keys per task.
    """
    if buckets < 1:
        raise ValueError("buckets must be positive")
    if not isinstance(field_type(df, x), INTEGRAL_TYPES + FRACTIONAL_TYPES + (T.DecimalType,)):
        raise ValueError(f"x column {x!r} must be numeric")
    points = _points(df, x, y).select(quoted(x).cast("double").alias("x"), quoted(y).cast("double").alias("y"))
    bounds = points.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    width = (hi - lo) / F.lit(float(buckets))
    raw_bucket = F.floor((F.col("x") - lo) / width) + 1
    bucket = F.when(hi == lo, F.lit(1)).otherwise(F.least(raw_bucket, F.lit(buckets))).cast("int")
    counted = points.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean_y"))
    return counted.select(
        "bucket",
        (lo + (F.col("bucket") - 1) * width).alias("x_low"),
        (lo + F.col("bucket") * width).alias("x_high"),
        "n",
        "mean_y",
    )


def trend_tiles(df: DataFrame, x: str, y: str, levels: int = 9) -> DataFrame:
    """``(level, x_tile, y_tile, n)``: the points of a scatter at every zoom level.

    Level z cuts the ranges of x and y into 2^z equal intervals each, numbered from 0; a
    value on an inner border belongs to the higher one. Points are counted on the finest
    level only. A coarser tile is the sum of those it is made of, at most 4^(levels - 1)
    rows, so the table is read for the ranges and once more for all levels together.
    Infinite values count as missing.
    """
    if not 1 <= levels <= 12:
        raise ValueError("levels must be between 1 and 12")
    if not all(is_numeric(field_type(df, c)) for c in (x, y)):
        raise ValueError("x and y must be numeric")
    points = _points(df, x, y).select(quoted(x).cast("double").alias("x"), quoted(y).cast("double").alias("y"))
    points = points.where((F.abs("x") < float("inf")) & (F.abs("y") < float("inf")))
    bounds = points.agg(*[f(c).alias(f"{c}_{name}") for c in ("x", "y") for f, name in ((F.min, "low"), (F.max, "high"))]).first()
    cuts = 1 << (levels - 1)

    def tile(axis: str) -> Column:
        low, high = bounds[f"{axis}_low"], bounds[f"{axis}_high"]
        if low is None or low == high:
            return F.lit(0)
        return F.least(F.floor((F.col(axis) - low) * cuts / (high - low)), F.lit(cuts - 1)).cast("int")

    finest = points.groupBy(tile("x").alias("x_tile"), tile("y").alias("y_tile")).agg(F.count("*").alias("n")).checkpoint()
    up = (F.lit(levels - 1) - F.col("level")).cast("int")
    placed = finest.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))))
    placed = placed.select("level", *[F.call_function("shiftright", F.col(c), up).alias(c) for c in ("x_tile", "y_tile")], "n")
    return placed.groupBy("level", "x_tile", "y_tile").agg(F.sum("n").alias("n"))


def trend_by_category(df: DataFrame, x: str, y: str) -> DataFrame:
    """Point count and mean y per exact x value (case and white space matter)."""
    points = _points(df, x, y)
    return points.groupBy(quoted(x).cast("string").alias("x_value")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(quoted(y).cast("double")).alias("mean_y")
    )


def preview(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stable key order (a top-n sort, no full shuffle)."""
    return df.orderBy(*[quoted(c).asc_nulls_last() for c in order_by]).limit(n)

"""A column profile kept current by mergeable summaries of each file.

Each file is summarised once: counts, sum, least and greatest value of every column, a
HyperLogLog sketch of its distinct values and a KLL sketch of its quantiles. The profile
merges the summaries, so a new file costs one pass over its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.columns import FRACTIONAL_TYPES, is_missing, quoted
from quarry.operators.profile import QUARTILES, _summarized_types

SUMMARY = (
    "file string, column_name string, n_values bigint, n_missing bigint, total double, least double, greatest double, distinct binary, quantiles binary"
)
# Standard errors: 1.04 / sqrt(2^12) = 1.6% of a distinct count, about 0.4% of all ranks for a quantile.
DISTINCT_BITS, QUANTILE_SIZE = 12, 800


def _summary(field: T.StructField) -> Column:
    value = quoted(field.name)
    gone = is_missing(value, field.dataType)
    if isinstance(field.dataType, FRACTIONAL_TYPES):
        value = value + F.lit(0.0)  # -0.0 and 0.0 are one value
    kept = F.when(~gone, value)
    number = kept.cast("double") if _summarized_types(field.dataType) else None
    missing = lambda kind: F.lit(None).cast(kind)
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count(kept).alias("n_values"),
        F.count_if(gone).alias("n_missing"),
        (F.sum(number) if number is not None else missing("double")).alias("total"),
        (F.min(number) if number is not None else missing("double")).alias("least"),
        (F.max(number) if number is not None else missing("double")).alias("greatest"),
        F.hll_sketch_agg(kept.cast("string"), F.lit(DISTINCT_BITS)).alias("distinct"),
        (F.kll_sketch_agg_double(number, F.lit(QUANTILE_SIZE)) if number is not None else missing("binary")).alias("quantiles"),
    )


def summarize_files(df: DataFrame, file_col: str) -> DataFrame:
    """One row per file and column of ``df``; rows without a file name share the name ''."""
    file = F.coalesce(quoted(file_col).cast("string"), F.lit("")).alias("file")
    per_file = df.groupBy(file).agg(F.array(*[_summary(f) for f in df.schema.fields]).alias("columns"))
    return per_file.select("file", F.inline("columns"))


def merged_profile(summaries: DataFrame) -> DataFrame:
    """``(column_name, n_values, n_missing, n_distinct_est, mean, min, max, q1, median, q3)``
    over all summarised rows. A summary that is stored twice counts once."""
    once = summaries.dropDuplicates(["file", "column_name"])
    merged = once.groupBy("column_name").agg(
        F.sum("n_values").alias("n_values"),
        F.sum("n_missing").alias("n_missing"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct")).cast("double").alias("n_distinct_est"),
        F.try_divide(F.sum("total"), F.sum("n_values")).alias("mean"),
        F.min("least").alias("min"),
        F.max("greatest").alias("max"),
        F.kll_merge_agg_double("quantiles").alias("sketch"),
    )
    at = lambda p: F.when(F.col("min").isNotNull(), F.kll_sketch_get_quantile_double("sketch", F.lit(p)))
    return merged.select("column_name", "n_values", "n_missing", "n_distinct_est", "mean", "min", "max", *[at(p).alias(name) for p, name in zip(QUARTILES, ("q1", "median", "q3"))])

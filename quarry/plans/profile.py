"""Profiling jobs over the applicants table (raw or cleaned)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import profile as ops
from quarry.operators import summaries
from quarry.plans.cleaning import APPLICANT_COLUMNS, clean_applicants
from quarry.session import work_path
from quarry.sources.tables import read_table, read_written


def _applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applicants")


def profile_table(df: DataFrame, output: str) -> DataFrame:
    """Profile ``df``, write the profile table to ``output`` (replacing it) and return it."""
    ops.column_profile(df).write.mode("overwrite").parquet(output)
    return df.sparkSession.read.parquet(output)


def applicant_profile(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One row per applicants column with counts, categorical flag and summaries; written as a table."""
    return profile_table(_applicants(spark, data_dir), output or work_path(spark, data_dir, "applicant_profile"))


def clean_then_profile(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The same profile over the cleaned table, so it reflects dedupe and standardizing."""
    cleaned = clean_applicants(spark, data_dir)
    return profile_table(cleaned, output or work_path(spark, data_dir, "clean_profile"))


def profile_new_files(spark: SparkSession, rows: DataFrame, summaries_path: str, file_col: str = "source_file") -> DataFrame:
    """Summarise the files among ``rows`` that have no stored summary yet, and return the
    profile of all files so far. A file must arrive whole; one that comes again is not read."""
    known = read_written(spark, summaries_path, summaries.SUMMARY).select("file").distinct()
    files = rows.select(F.coalesce(F.col(file_col), F.lit("")).alias("file")).distinct()
    fresh = files.join(known, "file", "left_anti").checkpoint()
    if not fresh.isEmpty():
        new = rows.join(fresh, F.coalesce(F.col(file_col), F.lit("")) == F.col("file"), "left_semi")
        summaries.summarize_files(new, file_col).write.mode("append").parquet(summaries_path)
    return summaries.merged_profile(read_written(spark, summaries_path, summaries.SUMMARY))


def update_profile(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Bring the applicants profile up to date with the upload files that arrived since the
    last run, and write it: exact counts, means and bounds, estimated distinct counts and quartiles."""
    output = output or work_path(spark, data_dir, "current_profile")
    profile_new_files(spark, _applicants(spark, data_dir), work_path(spark, data_dir, "file_summaries")).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def categorical_values(spark: SparkSession, data_dir: str, cap: int = 20) -> DataFrame:
    df = _applicants(spark, data_dir)
    values = ops.value_table(df)
    return ops.categorical_values(df, ops.column_profile(df, values), cap, values)


def profile_context_text(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _applicants(spark, data_dir)
    values = ops.value_table(df)
    profile = ops.column_profile(df, values)
    return ops.profile_text(df, profile, ops.categorical_values(df, profile, values=values))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_distinct_counts(_applicants(spark, data_dir))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_quartiles(_applicants(spark, data_dir))


_SPARK_TYPE = {"bigint": "bigint", "int": "int", "double": "double", "string": "string", "timestamp": "timestamp_ntz"}


def _profile_row_sql(position: int, name: str, kind: str) -> str:
    spark_type = _SPARK_TYPE[kind]
    if kind in ("bigint", "int", "double"):
        x = f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END" if kind == "double" else name
        return (
            f"SELECT {position} AS position, '{name}' AS column_name, '{spark_type}' AS data_type, "
            f"count({x}) AS n_values, count(*) - count({x}) AS n_missing, count(DISTINCT {x}) AS n_distinct, "
            f"count(DISTINCT {x}) < 10 AS is_categorical, avg({x}) AS mean, stddev_samp({x}) AS std, "
            f"CAST(min({x}) AS DOUBLE) AS min, quantile_cont({x}, 0.25) AS q1, quantile_cont({x}, 0.5) AS median, "
            f"quantile_cont({x}, 0.75) AS q3, CAST(max({x}) AS DOUBLE) AS max, NULL AS top, NULL AS top_count FROM applicants"
        )
    top = (
        f"(SELECT v FROM (SELECT CAST({name} AS VARCHAR) AS v, count(*) AS n FROM applicants WHERE {name} IS NOT NULL "
        f"GROUP BY v) ORDER BY n DESC, v ASC LIMIT 1)"
    )
    top_count = f"(SELECT max(n) FROM (SELECT count(*) AS n FROM applicants WHERE {name} IS NOT NULL GROUP BY {name}))"
    categorical = "true" if kind == "string" else f"count(DISTINCT {name}) < 10"
    return (
        f"SELECT {position} AS position, '{name}' AS column_name, '{spark_type}' AS data_type, "
        f"count({name}) AS n_values, count(*) - count({name}) AS n_missing, count(DISTINCT {name}) AS n_distinct, "
        f"{categorical} AS is_categorical, NULL AS mean, NULL AS std, NULL AS min, NULL AS q1, NULL AS median, "
        f"NULL AS q3, NULL AS max, {top} AS top, {top_count} AS top_count FROM applicants"
    )


# Reference SQL (DuckDB): the applicants profile, one SELECT per column.
APPLICANT_PROFILE_SQL = "\nUNION ALL\n".join(_profile_row_sql(i, n, k) for i, (n, k) in enumerate(APPLICANT_COLUMNS, 1))


def _cell_sql(name: str, kind: str) -> str:
    value = f"CASE WHEN isnan({name}) THEN NULL ELSE CAST({name} AS VARCHAR) END" if kind == "double" else f"CAST({name} AS VARCHAR)"
    return f"SELECT '{name}' AS column_name, {value} AS value, '{kind}' AS kind FROM applicants"


# Reference SQL (DuckDB): values of the categorical columns, most frequent first.
CATEGORICAL_VALUES_SQL = (
    "WITH cells AS (\n"
    + "\nUNION ALL\n".join(_cell_sql(n, k) for n, k in APPLICANT_COLUMNS)
    + """
), counts AS (SELECT column_name, value, any_value(kind) AS kind, count(*) AS n FROM cells GROUP BY column_name, value),
sizes AS (SELECT column_name, count(value) AS nd, count(*) AS n_shown, any_value(kind) AS kind FROM counts GROUP BY column_name),
cats AS (SELECT column_name, n_shown > 20 AS truncated FROM sizes WHERE kind = 'string' OR nd < 10),
ranked AS (
  SELECT c.column_name, row_number() OVER (PARTITION BY c.column_name ORDER BY c.n DESC, c.value ASC NULLS LAST) AS rank,
         c.value, c.n, t.truncated
  FROM counts c JOIN cats t ON c.column_name = t.column_name
)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, n, truncated FROM ranked WHERE rank <= 20
"""
)

"""Trend questions over the applicants table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import trend as ops
from quarry.session import work_path
from quarry.sources.tables import read_table

DEFAULT_CONDITION = ("days_birth", "<", -3000)


def applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applicants")


def trend_analysis(
    spark: SparkSession,
    data_dir: str,
    x: str = "family_size",
    y: str = "income",
    condition: tuple | None = DEFAULT_CONDITION,
) -> DataFrame:
    """The (app_id, x, y) points of a trend question after its one condition."""
    return ops.trend_points(applicants(spark, data_dir), x, y, condition, key="app_id")


def drop_empty_pairs(spark: SparkSession, data_dir: str, x: str = "family_size", y: str = "income", how: str = "all") -> DataFrame:
    return ops.drop_empty_pairs(applicants(spark, data_dir), x, y, how)


def filter_text_equals(spark: SparkSession, data_dir: str, field: str = "income_type", literal: str = "Retired") -> DataFrame:
    return ops.filter_text_equals(applicants(spark, data_dir), field, literal)


def filter_number_equals(spark: SparkSession, data_dir: str, field: str = "family_size", literal=3) -> DataFrame:
    return ops.filter_number_equals(applicants(spark, data_dir), field, literal)


def filter_range(spark: SparkSession, data_dir: str, field: str = "income", op: str = ">=", literal=250000) -> DataFrame:
    return ops.filter_range(applicants(spark, data_dir), field, op, literal)


def trend_density(spark: SparkSession, data_dir: str, x: str = "days_birth", y: str = "income", buckets: int = 10) -> DataFrame:
    return ops.trend_density(applicants(spark, data_dir), x, y, buckets)


def trend_tiles(spark: SparkSession, data_dir: str, x: str = "days_birth", y: str = "income", levels: int = 9, output: str | None = None) -> DataFrame:
    """Point counts of a scatter from one tile to 256 by 256, written as a table."""
    output = output or work_path(spark, data_dir, "trend_tiles")
    ops.trend_tiles(applicants(spark, data_dir), x, y, levels).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def trend_by_category(spark: SparkSession, data_dir: str, x: str = "income_type", y: str = "income") -> DataFrame:
    return ops.trend_by_category(applicants(spark, data_dir), x, y)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first rows by (app_id, received_at), as a profile's head shows them."""
    return ops.preview(applicants(spark, data_dir), ["app_id", "received_at"], n)


# Caller-written SQL over the loaded table; ``{t}`` is the table. The default
# answers "how does income vary across income types and housing?".
DEFAULT_TABLE_QUESTION = (
    "SELECT income_type, housing_type, COUNT(*) AS n, AVG(income) AS mean_income "
    "FROM {t} WHERE income IS NOT NULL AND NOT isnan(income) "
    "GROUP BY income_type, housing_type"
)


def query_table(spark: SparkSession, data_dir: str, sql: str = DEFAULT_TABLE_QUESTION) -> DataFrame:
    """Answer an analytic question with SQL over the applicants DataFrame itself
    (so it sees whatever cleaning the caller applied, not a re-read file)."""
    return spark.sql(sql, t=applicants(spark, data_dir))


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what each job above returns with its default parameters.
TREND_POINTS_SQL = "SELECT app_id, family_size, income FROM applicants WHERE days_birth < -3000"
NON_EMPTY_PAIRS_SQL = (
    "SELECT * FROM applicants WHERE NOT ((family_size IS NULL OR isnan(family_size)) "
    "AND (income IS NULL OR isnan(income)))"
)
TEXT_EQUALS_SQL = "SELECT * FROM applicants WHERE income_type = 'Retired'"
NUMBER_EQUALS_SQL = "SELECT * FROM applicants WHERE family_size = 3 AND NOT isnan(family_size)"
RANGE_SQL = "SELECT * FROM applicants WHERE income >= 250000 AND NOT isnan(income)"
DENSITY_SQL = """
WITH p AS (
  SELECT CAST(days_birth AS DOUBLE) AS x, income AS y FROM applicants
  WHERE days_birth IS NOT NULL AND income IS NOT NULL AND NOT isnan(income)
), b AS (SELECT min(x) AS lo, max(x) AS hi FROM p),
k AS (
  SELECT CAST(CASE WHEN hi = lo THEN 1 ELSE least(floor((x - lo) / ((hi - lo) / 10.0)) + 1, 10) END AS INTEGER) AS bucket,
         y, lo, (hi - lo) / 10.0 AS w
  FROM p, b
)
SELECT bucket, any_value(lo) + (bucket - 1) * any_value(w) AS x_low, any_value(lo) + bucket * any_value(w) AS x_high,
       count(*) AS n, avg(y) AS mean_y
FROM k GROUP BY bucket
"""
TILES_SQL = """
WITH p AS (
  SELECT CAST(days_birth AS DOUBLE) AS x, income AS y FROM applicants WHERE days_birth IS NOT NULL AND isfinite(income)
), b AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM p),
f AS (
  SELECT CASE WHEN x1 = x0 THEN 0 ELSE least(floor((x - x0) * 256 / (x1 - x0)), 255) END AS x_tile,
         CASE WHEN y1 = y0 THEN 0 ELSE least(floor((y - y0) * 256 / (y1 - y0)), 255) END AS y_tile
  FROM p, b
)
SELECT CAST(level AS INTEGER) AS level, CAST(floor(x_tile / 2 ** (8 - level)) AS INTEGER) AS x_tile,
       CAST(floor(y_tile / 2 ** (8 - level)) AS INTEGER) AS y_tile, count(*) AS n
FROM f, range(9) AS z(level) GROUP BY ALL
"""
BY_CATEGORY_SQL = (
    "SELECT income_type AS x_value, count(*) AS n, avg(income) AS mean_y FROM applicants "
    "WHERE income_type IS NOT NULL AND income IS NOT NULL AND NOT isnan(income) GROUP BY income_type"
)
PREVIEW_SQL = "SELECT * FROM applicants ORDER BY app_id, received_at LIMIT 5"

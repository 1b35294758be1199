"""Cleaning jobs over the applicants table and its rule tables."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import formats
from quarry.operators import cleaning as ops
from quarry.operators.layout import spread
from quarry.session import path_exists, work_path
from quarry.sources.tables import read_table, read_written

log = logging.getLogger(__name__)


def _applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applicants")


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.fill_missing(_applicants(spark, data_dir))


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.drop_duplicates(_applicants(spark, data_dir))


def clean_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.clean_data(_applicants(spark, data_dir))


def standardize_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_rewrites(_applicants(spark, data_dir), "phone", formats.standardize_phone, "phone_std")


def standardize_email(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_rewrites(_applicants(spark, data_dir), "email", formats.standardize_email, "email_std")


def standardize_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_rewrites(_applicants(spark, data_dir), "birth_date", formats.standardize_date, "birth_date_std")


def format_guards(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.format_guards(_applicants(spark, data_dir), read_table(spark, data_dir, "format_rules"))


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.standardize_columns(spread(_applicants(spark, data_dir)), read_table(spark, data_dir, "format_rules"))


def canonicalize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.canonicalize_values(_applicants(spark, data_dir), read_table(spark, data_dir, "variant_rules"))


def suggest_standards(spark: SparkSession, data_dir: str, min_share: float = 0.5) -> DataFrame:
    return ops.suggest_standards(_applicants(spark, data_dir), min_share)


def suggest_variants(spark: SparkSession, data_dir: str, column: str = "employer", max_distance: int = 1) -> DataFrame:
    return ops.suggest_variants(_applicants(spark, data_dir), column, max_distance)


def suggest_and_apply_standards(spark: SparkSession, data_dir: str, min_share: float = 0.5) -> DataFrame:
    """Standardize with the format rules the data itself suggests; guards still apply."""
    df = _applicants(spark, data_dir)
    suggested = ops.suggest_standards(df, min_share).select("column_name", "format_name")
    return ops.standardize_columns(spread(df), suggested)


def clean_applicants(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Dedupe, standardize by format_rules, canonicalize by variant_rules, write.

    The cleaned table replaces the previous one at ``output`` (default: this
    job's folder under the shared work folder); a one-row report beside it
    records rows removed as duplicates and date values that became NULL.
    """
    output = output or work_path(spark, data_dir, "clean_applicants")
    report = ops.clean_table(
        _applicants(spark, data_dir),
        read_table(spark, data_dir, "format_rules"),
        read_table(spark, data_dir, "variant_rules"),
        output,
    )
    log.info("clean_applicants: %s", report)
    spark.createDataFrame(
        [(report.rows_in, report.rows_out, report.duplicates_removed, json.dumps(report.active_formats), json.dumps(report.date_values_nulled))],
        "rows_in long, rows_out long, duplicates_removed long, active_formats string, date_values_nulled string",
    ).coalesce(1).write.mode("overwrite").parquet(output + "_report")
    return spark.read.parquet(output)


def clean_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: rows in and out of the cleaning job, duplicates removed, the
    formats applied and the date values that became NULL (running the job)."""
    output = work_path(spark, data_dir, "clean_applicants")
    clean_applicants(spark, data_dir, output)
    return spark.read.parquet(output + "_report")


# Reference SQL (DuckDB) for the jobs above. The column list is the applicants
# schema; fill values follow each column's type.
APPLICANT_COLUMNS = [
    ("app_id", "bigint"), ("gender", "string"), ("owns_car", "string"), ("owns_realty", "string"),
    ("children", "int"), ("income", "double"), ("income_type", "string"), ("education", "string"),
    ("family_status", "string"), ("housing_type", "string"), ("days_birth", "int"), ("days_employed", "int"),
    ("flag_mobile", "int"), ("flag_work_phone", "int"), ("flag_phone", "int"), ("flag_email", "int"),
    ("occupation", "string"), ("family_size", "double"), ("city", "string"), ("employer", "string"),
    ("phone", "string"), ("email", "string"), ("birth_date", "string"), ("notes", "string"),
    ("submitted_at", "timestamp"), ("received_at", "timestamp"), ("source_file", "string"), ("approved", "int"),
]


def _fill_expression(name: str, kind: str) -> str:
    if kind == "double":
        return f"CASE WHEN {name} IS NULL OR isnan({name}) THEN 0.0 ELSE {name} END AS {name}"
    if kind in ("int", "bigint"):
        return f"coalesce({name}, 0) AS {name}"
    if kind == "string":
        return f"coalesce({name}, '0') AS {name}"
    return name


FILLED_SQL = "SELECT " + ", ".join(_fill_expression(n, k) for n, k in APPLICANT_COLUMNS) + " FROM applicants"
DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM applicants"
FILLED_DISTINCT_SQL = f"SELECT DISTINCT * FROM ({FILLED_SQL})"
PHONE_REWRITE_SQL = r"""
WITH v AS (SELECT DISTINCT phone FROM applicants),
p AS (
  SELECT phone,
         regexp_replace(string_split_regex(phone, '(?i),|ext')[1], '[^0-9]', '', 'g') AS num,
         regexp_replace(coalesce(string_split_regex(phone, '(?i),|ext')[2], ''), '[^0-9]', '', 'g') AS ext
  FROM v
)
SELECT phone, CASE WHEN num = '' THEN NULL ELSE '+' || num || CASE WHEN ext <> '' THEN ' Ext ' || ext ELSE '' END END AS phone_std
FROM p
"""
EMAIL_REWRITE_SQL = r"""
WITH v AS (SELECT DISTINCT email FROM applicants),
j AS (SELECT email, regexp_replace(email, '(?i)\s+at\s+', '@', 'g') AS e FROM v)
SELECT email, CASE WHEN regexp_matches(e, '^[^@]*@[^@.]+$') THEN e || '.com' ELSE e END AS email_std FROM j
"""

LATEST_RECORDS_SQL = "SELECT DISTINCT ON (app_id) * FROM applicants ORDER BY app_id, received_at DESC"


# The day a row arrived: stored tables are laid out by it, so a batch reads only its own days.
ARRIVAL_DAY = "_arrival_day"


def _append_by_day(rows: DataFrame, path: str, arrival: str, mode: str = "append") -> None:
    dated = rows.withColumn(ARRIVAL_DAY, F.to_date(arrival)).hint("rebalance", ARRIVAL_DAY)
    dated.write.mode(mode).partitionBy(ARRIVAL_DAY).parquet(path)


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> list:
    """Join conditions under which NULL equals NULL."""
    return [left[c].eqNullSafe(right[c]) for c in columns]


def merge_clean_batch(
    spark: SparkSession,
    batch: DataFrame,
    state_dir: str,
    format_rules: DataFrame | list,
    finals: DataFrame,
    key: str = "app_id",
    arrival: str = "received_at",
) -> None:
    """Clean one arriving batch and merge it into the cleaned table under ``state_dir``.

    ``state_dir`` holds ``raw`` (each distinct row seen once), ``guards`` (each
    format rule's guard over every row seen) and ``clean`` (the cleaned
    table, keyed by ``key`` and ``arrival``). ``finals`` are the variant rules as
    :func:`quarry.operators.cleaning.resolve_variants` gives them. A row already
    seen is not added again; while no guard changes, only rows missing from the cleaned
    table are cleaned and appended, and only the batch's arrival days are read; when a guard first holds, the cleaned
    table is rebuilt from the raw rows so the rewrite applies to every row seen. Re-running a merged
    batch changes nothing, and a batch stopped part-way is completed when it runs again.
    """
    raw_path, clean_path, guards_path = f"{state_dir}/raw", f"{state_dir}/clean", f"{state_dir}/guards"
    columns, keys = batch.columns, [key, arrival]
    dated_schema = T.StructType([*batch.schema.fields, T.StructField(ARRIVAL_DAY, T.DateType())])
    first, last = batch.agg(F.min(F.to_date(arrival)), F.max(F.to_date(arrival))).collect()[0]

    def same_days(path: str) -> DataFrame:
        day = F.col(ARRIVAL_DAY)
        return read_written(spark, path, dated_schema).where(day.isNull() | day.between(F.lit(first), F.lit(last))).select(*columns)

    distinct, stored = ops.drop_duplicates(batch), same_days(raw_path)
    _append_by_day(distinct.join(stored, _same(distinct, stored, columns), "left_anti"), raw_path, arrival)
    pairs = ops.applicable_format_rules(batch, format_rules)
    held = read_written(spark, guards_path, "column_name string, format_name string, guard boolean")
    before = {(r["column_name"], r["format_name"]): r["guard"] for r in held.collect()}
    fresh = ops.evaluate_guards(batch, pairs)
    guards = {p: bool(before.get(p, False) or fresh.get(p, False)) for p in pairs}
    active = [p for p in pairs if guards[p]]
    flipped = any(guards[p] and not before.get(p, False) for p in pairs)
    if flipped or not path_exists(spark, clean_path):
        raw = read_written(spark, raw_path, dated_schema).select(*columns)
        _append_by_day(ops.apply_variants(ops.standardize_with(raw, active), finals), clean_path, arrival, "overwrite")
    else:
        raw, clean = same_days(raw_path), same_days(clean_path)
        missing = raw.join(clean, _same(raw, clean, keys), "left_anti")
        _append_by_day(ops.apply_variants(ops.standardize_with(missing, active), finals), clean_path, arrival)
    spark.createDataFrame([(c, f, g) for (c, f), g in guards.items()], "column_name string, format_name string, guard boolean").coalesce(
        1
    ).write.mode("overwrite").parquet(guards_path)


def merge_records(spark: SparkSession, batch: DataFrame, path: str, key: str = "app_id", version: str = "received_at") -> DataFrame:
    """Merge a batch of records into the table at ``path``; the latest record of each key.

    The table keeps every version once and readers take the latest, so the order of
    batches does not matter, and merging one again, whole or after a stop, changes nothing."""
    stored = read_written(spark, path, batch.schema)
    batch.join(stored.select(key, version), [key, version], "left_anti").write.mode("append").parquet(path)
    return ops.latest_records(read_written(spark, path, batch.schema), key, version)


def merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per applicant, from all upload batches that have arrived."""
    return merge_records(spark, _applicants(spark, data_dir), work_path(spark, data_dir, "applicant_versions"))


def read_merged_clean(spark: SparkSession, state_dir: str, columns: list[str] | None = None) -> DataFrame:
    clean = spark.read.parquet(f"{state_dir}/clean")
    return clean.select(*(columns or [c for c, _ in APPLICANT_COLUMNS if c in clean.columns]))


# Month names for the date reference SQL (English, calendar order).
_MONTHS_SQL = "[" + ", ".join(f"'{m}'" for m in (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)) + "]"
DATE_REWRITE_SQL = r"""
WITH v AS (SELECT DISTINCT birth_date FROM applicants),
a AS (
  SELECT birth_date,
         regexp_replace(regexp_replace(birth_date, '^\s+|\s+$', '', 'g'), ' [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?$', '') AS t
  FROM v
),
b AS (
  SELECT birth_date,
         CASE WHEN NOT regexp_matches(t, '[0-9]{4}') AND regexp_matches(t, '[/ -][0-9]{2}$')
              THEN left(t, length(t) - 2) || CAST(CASE WHEN CAST(right(t, 2) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END
                                                  + CAST(right(t, 2) AS INTEGER) AS VARCHAR)
              ELSE t END AS t
  FROM a
),
c AS (
  SELECT birth_date, t,
         regexp_extract_all(t, '[0-9]+') AS nums,
         coalesce(nullif(list_position(MONTHS, lower(regexp_extract(t, '[A-Za-z]+'))), 0),
                  nullif(list_position(list_transform(MONTHS, lambda m: left(m, 3)), lower(regexp_extract(t, '[A-Za-z]+'))), 0)) AS month_name
  FROM b
),
d AS (
  SELECT birth_date,
         CASE
           WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') OR regexp_matches(t, '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$')
             THEN [[CAST(nums[1] AS INTEGER), CAST(nums[2] AS INTEGER), CAST(nums[3] AS INTEGER)]]
           WHEN regexp_matches(t, '^[0-9]{8}$')
             THEN [[CAST(substr(t, 1, 4) AS INTEGER), CAST(substr(t, 5, 2) AS INTEGER), CAST(substr(t, 7, 2) AS INTEGER)]]
           WHEN regexp_matches(t, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') OR regexp_matches(t, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$')
             THEN [[CAST(nums[3] AS INTEGER), CAST(nums[1] AS INTEGER), CAST(nums[2] AS INTEGER)],
                   [CAST(nums[3] AS INTEGER), CAST(nums[2] AS INTEGER), CAST(nums[1] AS INTEGER)]]
           WHEN regexp_matches(t, '^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$')
             THEN [[CAST(nums[2] AS INTEGER), month_name, CAST(nums[1] AS INTEGER)]]
           WHEN regexp_matches(t, '^[0-9]{1,2} [A-Za-z]+ [0-9]{4}$')
             THEN [[CAST(nums[2] AS INTEGER), month_name, CAST(nums[1] AS INTEGER)]]
         END AS readings
  FROM c
)
SELECT birth_date,
       strftime(list_filter(list_transform(readings, lambda r: CASE WHEN r[1] >= 1 AND r[2] IS NOT NULL
                                                     THEN TRY_CAST(printf('%04d-%02d-%02d', r[1], r[2], r[3]) AS DATE) END),
                            lambda x: x IS NOT NULL)[1], '%Y-%m-%d') AS birth_date_std
FROM d
""".replace("MONTHS", _MONTHS_SQL)

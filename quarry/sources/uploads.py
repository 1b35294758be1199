"""Typed applicant records from raw CSV upload lines, with a quarantine.

Upload files arrive as rows ``(file_name, line_no, line, arrived_at)``, one
per physical line. Parsing is declarative: a running count of quote
characters per file (a window ordered by line number) tells which lines
continue a quoted field, lines group into records, fields split at commas
outside quotes, and each field is converted with ``try_cast`` so a bad value
marks its record instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.layout import running_before

# The upload layout: header name and column name with its type, in file order.
UPLOAD_FIELDS = [
    ("ID", "app_id", "bigint"), ("GENDER", "gender", "string"), ("OWNS_CAR", "owns_car", "string"),
    ("OWNS_REALTY", "owns_realty", "string"), ("CHILDREN", "children", "int"), ("INCOME", "income", "double"),
    ("INCOME_TYPE", "income_type", "string"), ("EDUCATION", "education", "string"),
    ("FAMILY_STATUS", "family_status", "string"), ("HOUSING_TYPE", "housing_type", "string"),
    ("DAYS_BIRTH", "days_birth", "int"), ("DAYS_EMPLOYED", "days_employed", "int"),
    ("FLAG_MOBILE", "flag_mobile", "int"), ("FLAG_WORK_PHONE", "flag_work_phone", "int"),
    ("FLAG_PHONE", "flag_phone", "int"), ("FLAG_EMAIL", "flag_email", "int"), ("OCCUPATION", "occupation", "string"),
    ("FAMILY_SIZE", "family_size", "double"), ("CITY", "city", "string"), ("EMPLOYER", "employer", "string"),
    ("PHONE", "phone", "string"), ("EMAIL", "email", "string"), ("BIRTH_DATE", "birth_date", "string"),
]
HEADER = ",".join(h for h, _, _ in UPLOAD_FIELDS)
# Field spellings read as missing in every column.
NULL_TOKENS = ["", "NA", "N/A", "null", "NULL", "NaN", "nan", "None"]
# A comma and the field after it; quoted runs may hold commas. The pattern never backtracks,
# so its work and depth do not grow with the number of quotes.
COMMA_AND_FIELD = ',((?:[^",]++|"[^"]*+")*+)'

LINES_SCHEMA = "file_name string, line_no bigint, line string, arrived_at timestamp_ntz"
TYPED_COLUMNS = [name for _, name, _ in UPLOAD_FIELDS] + ["file_name", "line_no"]
TYPED_SCHEMA = ", ".join(f"{name} {kind}" for _, name, kind in UPLOAD_FIELDS) + ", file_name string, line_no bigint"
QUARANTINE_SCHEMA = "file_name string, line_no bigint, record string, reason string"


def _quote_count(text: Column) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, '"', ""))


# Lines per block for the two-level running sums inside a file.
BLOCK_LINES = 4096


def assemble_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """``(file_name, line_no, record, n_lines, closed)``: physical lines joined into records.

    One trailing carriage return is dropped, empty lines and header lines are
    skipped, and a line continues the previous record while that record has
    an open quoted field (an odd number of quote characters so far in the file).
    A record whose quoted field never closes is returned with its first line
    as ``record`` and ``closed`` false.
    """
    cleaned = lines.select("file_name", "line_no", F.regexp_replace("line", "\\r\\z", "").alias("line"))
    kept = cleaned.where((F.col("line") != "") & (F.col("line") != HEADER))
    block = F.floor(F.col("line_no") / block_lines)
    quotes = running_before(kept, "file_name", ["line_no"], block, _quote_count(F.col("line")), "sum", "_quotes_before")
    marked = quotes.withColumn("_starts", F.coalesce(F.col("_quotes_before"), F.lit(0)) % 2 == 0)
    start_line = F.when(F.col("_starts"), F.col("line_no"))
    starts = running_before(marked, "file_name", ["line_no"], block, start_line, "max", "_last_start").withColumn(
        "record_start", F.when(F.col("_starts"), F.col("line_no")).otherwise(F.col("_last_start"))
    )
    keys = ["file_name", "record_start"]
    status = starts.groupBy(*keys).agg(
        (F.sum(_quote_count(F.col("line"))) % 2 == 0).alias("closed"), F.count(F.lit(1)).alias("n_lines")
    )
    closed_lines = starts.join(status.where("closed").select(*keys), keys, "left_semi")
    grouped = closed_lines.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
    record = F.array_join(F.transform("parts", lambda p: p["line"]), "\n")
    closed = grouped.select(
        "file_name", F.col("record_start").alias("line_no"), record.alias("record"), F.size("parts").alias("n_lines"), F.lit(True).alias("closed")
    )
    # a quoted field that never closes runs to the end of its file: keep its first line, never gather it
    unclosed = (
        starts.where(F.col("line_no") == F.col("record_start"))
        .join(status.where(~F.col("closed")), keys)
        .select("file_name", F.col("record_start").alias("line_no"), F.col("line").alias("record"), "n_lines", F.lit(False).alias("closed"))
    )
    return closed.unionByName(unclosed)


def _unquoted(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def split_records(records: DataFrame) -> DataFrame:
    """Add ``_values``, the record's fields as unquoted text with NULL for missing ones, and ``_n``, their number."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("record")), F.lit(COMMA_AND_FIELD), 1)
    values = F.transform(fields, lambda f: F.when(~_unquoted(f).isin(NULL_TOKENS), _unquoted(f)))
    return records.withColumn("_values", values).withColumn("_n", F.size("_values"))


def parse_records(records: DataFrame) -> DataFrame:
    """Split, unquote, null and type each record; add ``reason`` (NULL when the
    record is good) and the typed columns."""
    parsed = split_records(records)
    typed, bad = {}, []
    for i, (header, name, kind) in enumerate(UPLOAD_FIELDS):
        raw = F.get(F.col("_values"), i)
        converted = raw if kind == "string" else raw.try_cast(kind)
        typed[name] = converted
        bad.append(F.when(raw.isNotNull() & converted.isNull(), F.lit(header)))
    unconverted = F.filter(F.array(*bad), lambda b: b.isNotNull())
    reason = (
        F.when(~F.col("closed"), F.format_string("quoted field never closed (%d lines)", F.col("n_lines")))
        .when(F.col("_n") != len(UPLOAD_FIELDS), F.format_string(f"expected {len(UPLOAD_FIELDS)} fields, found %d", F.col("_n")))
        .when(F.size(unconverted) > 0, F.concat(F.lit("not convertible: "), F.array_join(unconverted, ", ")))
    )
    return parsed.withColumns(typed).withColumn("reason", reason)


def parse_uploads(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(typed rows, quarantined records, parsed records) from upload lines.

    The parsed records are persisted: both outputs filter them on ``reason``,
    and a filter would otherwise be pushed below the parse and repeat the
    field split once per field it mentions. Unpersist the third value once
    both outputs are written. Typed rows carry the 23 applicant fields plus
    ``file_name`` and the ``line_no`` of the record's first line; quarantined
    records keep ``(file_name, line_no, record, reason)``.
    """
    parsed = parse_records(assemble_records(lines)).select(*TYPED_COLUMNS, "record", "reason").persist()
    good = parsed.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)
    bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "record", "reason")
    return good, bad, parsed

"""Upload ingest: typed applicant records from raw CSV lines, written incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.cleaning import clean_table
from quarry.session import fresh_path, work_path
from quarry.sources.csv import choose_types, converted, describe_load
from quarry.sources.tables import read_table, read_written
from quarry.sources.uploads import (
    LINES_SCHEMA,
    QUARANTINE_SCHEMA,
    TYPED_COLUMNS,
    TYPED_SCHEMA,
    UPLOAD_FIELDS,
    assemble_records,
    parse_uploads,
    split_records,
)


def ingest_lines(spark: SparkSession, lines: DataFrame, output: str) -> DataFrame:
    """Parse the lines of files not loaded before and append to ``output``.

    ``output`` holds ``typed`` (the records), ``quarantine`` (bad records with
    file, line and reason) and ``loaded`` (one row per file loaded). The file
    log is written last, so a stop mid-way redoes only the unfinished files;
    their earlier rows are skipped by key when appended again.
    """
    typed_path, bad_path, log_path = f"{output}/typed", f"{output}/quarantine", f"{output}/loaded"
    key = ["file_name", "line_no"]
    lines = lines.join(read_written(spark, log_path, "file_name string"), "file_name", "left_anti").persist()
    good, bad, parsed = parse_uploads(lines)
    good = good.join(read_written(spark, typed_path, TYPED_SCHEMA).select(*key), key, "left_anti")
    bad = bad.join(read_written(spark, bad_path, QUARANTINE_SCHEMA).select(*key), key, "left_anti")
    good.select(*TYPED_COLUMNS).write.mode("append").parquet(typed_path)
    bad.select("file_name", "line_no", "record", "reason").write.mode("append").parquet(bad_path)
    lines.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("n_lines")).write.mode(
        "append"
    ).parquet(log_path)
    parsed.unpersist()
    lines.unpersist()
    return read_written(spark, typed_path, TYPED_SCHEMA)


def ingest_application_uploads(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed applicant records from every upload file; malformed records are quarantined."""
    lines = read_table(spark, data_dir, "application_files", schema=LINES_SCHEMA)
    return ingest_lines(spark, lines, output or work_path(spark, data_dir, "uploads"))


def upload_quarantine(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """``(file_name, line_no, record, reason)`` of upload records set aside by the
    ingest (running it first for files not loaded yet)."""
    output = output or work_path(spark, data_dir, "uploads")
    ingest_application_uploads(spark, data_dir, output)
    return read_written(spark, f"{output}/quarantine", QUARANTINE_SCHEMA)


def clean_uploads(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Upload files to one table of distinct, standardized records in a single run.

    Loads new files, drops exact copies, applies the format and variant rules and
    replaces the table at ``output``; a one-row report beside it counts the records
    read, quarantined and removed as copies."""
    output = output or work_path(spark, data_dir, "clean_uploads")
    records = ingest_application_uploads(spark, data_dir).drop("file_name", "line_no")
    report = clean_table(records, read_table(spark, data_dir, "format_rules"), read_table(spark, data_dir, "variant_rules"), output)
    quarantined = upload_quarantine(spark, data_dir).count()
    counts = [(report.rows_in + quarantined, quarantined, report.duplicates_removed)]
    spark.createDataFrame(counts, "records_read long, quarantined long, duplicates_removed long").coalesce(1).write.mode("overwrite").parquet(output + "_report")
    return spark.read.parquet(output)


def load_inferred(spark: SparkSession, lines: DataFrame, output: str) -> DataFrame:
    """Upload lines as a table whose column types follow from all their values.

    Writes three new tables under ``output``: ``records`` (fields as text), ``set_aside`` (the
    records with a wrong number of fields) and ``table`` (typed), which is returned."""
    split = split_records(assemble_records(lines)).select("file_name", "line_no", "record", "_values", "_n", "closed")
    split.write.parquet(f"{output}/records")
    records = spark.read.schema(split.schema).parquet(f"{output}/records")
    whole = F.col("closed") & (F.col("_n") == len(UPLOAD_FIELDS))
    records.where(~whole).select("file_name", "line_no", "record").write.parquet(f"{output}/set_aside")
    text = records.where(whole).select(*[F.get("_values", F.lit(i)).alias(header) for i, (header, _, _) in enumerate(UPLOAD_FIELDS)])
    table = text.select(*[converted(F.col(c), kind).alias(c) for c, kind in choose_types(text).items()])
    table.write.parquet(f"{output}/table")
    return spark.read.schema(table.schema).parquet(f"{output}/table")


def load_csv_inferred(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The columns of the upload files as loaded without a schema: type, values, missing and distinct ones."""
    lines = read_table(spark, data_dir, "application_files", schema=LINES_SCHEMA)
    return describe_load(load_inferred(spark, lines, output or fresh_path(spark, "inferred_uploads")))

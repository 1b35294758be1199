"""Answers to batches of questions about the applicants table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import questions as ops
from quarry.plans.cleaning import clean_applicants
from quarry.session import fresh_path
from quarry.sources.tables import read_table


def _write(spark: SparkSession, answers: DataFrame, name: str, output: str | None) -> DataFrame:
    output = output or fresh_path(spark, name)
    answers.write.parquet(output)
    return spark.read.parquet(output)


def answer_table_questions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Averages and trends that the questions ask for, from the cleaned applicants; written as a new table."""
    table = clean_applicants(spark, data_dir, fresh_path(spark, "clean_applicants"))
    return _write(spark, ops.average_and_trend_answers(read_table(spark, data_dir, "questions"), table), "table_answers", output)


def answer_prediction_questions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Hold-out errors of the regressions that the questions ask about; written as a new table."""
    applicants = read_table(spark, data_dir, "applicants")
    return _write(spark, ops.prediction_answers(read_table(spark, data_dir, "questions"), applicants), "prediction_answers", output)

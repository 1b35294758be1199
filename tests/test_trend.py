import math

import pytest
from pyspark.sql import types as T

from quarry.operators import trend as ops
from quarry.plans import trend as jobs
from tests.oracle import assert_same, duck

NAN = float("nan")

PAIRS = T.StructType([T.StructField("id", T.LongType()), T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])


def ids(df):
    return sorted(r["id"] for r in df.collect())


def test_drop_empty_pairs_keeps_rows_with_either_value(spark):
    df = spark.createDataFrame([(1, 1.0, 1.0), (2, None, 1.0), (3, 1.0, None), (4, None, None), (5, NAN, None)], PAIRS)
    assert ids(ops.drop_empty_pairs(df, "x", "y")) == [1, 2, 3]
    assert ids(ops.drop_empty_pairs(df, "x", "y", how="any")) == [1]


def test_all_four_range_operators_work_and_nan_never_matches(spark):
    df = spark.createDataFrame([(1, 1.0, 0.0), (2, 2.0, 0.0), (3, 3.0, 0.0), (4, None, 0.0), (5, NAN, 0.0)], PAIRS)
    assert ids(ops.filter_range(df, "x", ">=", 2)) == [2, 3]
    assert ids(ops.filter_range(df, "x", "<=", 2)) == [1, 2]
    assert ids(ops.filter_range(df, "x", ">", "2")) == [3]
    assert ids(ops.filter_range(df, "x", "<", 2.5)) == [1, 2]


def test_bad_literal_or_column_raises_instead_of_returning_everything(spark):
    df = spark.createDataFrame([(1, 1.0, 0.0)], PAIRS)
    with pytest.raises(ValueError):
        ops.filter_range(df, "x", ">", "abc")
    with pytest.raises(ValueError):
        ops.filter_range(df, "nope", ">", 1)
    with pytest.raises(ValueError):
        ops.trend_points(df, "x", "y", ("x", "!=", 1))


def test_number_equals_is_numeric_and_integral(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("n", T.IntegerType()), T.StructField("d", T.DoubleType())])
    df = spark.createDataFrame([(1, 3, 3.0), (2, 4, NAN), (3, None, 3.5)], schema)
    assert ids(ops.filter_number_equals(df, "n", 3)) == [1]
    assert ids(ops.filter_number_equals(df, "d", "3")) == [1]
    assert ids(ops.filter_number_equals(df, "n", 3.0)) == [1]


def test_text_equals_is_exact(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("s", T.StringType())])
    df = spark.createDataFrame([(1, "Retired"), (2, "retired"), (3, "Retired "), (4, None)], schema)
    assert ids(ops.filter_text_equals(df, "s", "Retired")) == [1]
    with pytest.raises(ValueError):
        ops.trend_points(df, "id", "id", ("s", "<", "Retired"))


def test_condition_keeps_rows_missing_x_or_y(spark):
    df = spark.createDataFrame([(1, None, 5.0), (2, 1.0, None), (3, 1.0, 1.0)], PAIRS)
    got = ops.trend_points(df, "x", "y", ("id", "<", 3), key="id")
    assert ids(got) == [1, 2]


def test_trend_density_buckets_and_constant_column(spark):
    df = spark.createDataFrame([(i, float(i), 2.0 * i) for i in range(11)] + [(99, None, 1.0), (98, 4.0, NAN)], PAIRS)
    rows = {r["bucket"]: r for r in ops.trend_density(df, "x", "y", 10).collect()}
    assert sorted(rows) == list(range(1, 11))
    assert rows[10]["n"] == 2  # the maximum lands in the last bucket
    assert math.isclose(rows[1]["x_low"], 0.0) and math.isclose(rows[10]["x_high"], 10.0)
    same = spark.createDataFrame([(1, 5.0, 1.0), (2, 5.0, 3.0)], PAIRS)
    only = ops.trend_density(same, "x", "y", 10).collect()
    assert [(r["bucket"], r["n"], r["mean_y"]) for r in only] == [(1, 2, 2.0)]
    empty = spark.createDataFrame([(1, None, 1.0)], PAIRS)
    assert ops.trend_density(empty, "x", "y").count() == 0


def test_filter_reaches_the_parquet_scan(spark, sf_small):
    plan = jobs.trend_analysis(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(days_birth), LessThan(days_birth,-3000)]" in plan


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.trend_analysis, jobs.TREND_POINTS_SQL),
        (jobs.drop_empty_pairs, jobs.NON_EMPTY_PAIRS_SQL),
        (jobs.filter_text_equals, jobs.TEXT_EQUALS_SQL),
        (jobs.filter_number_equals, jobs.NUMBER_EQUALS_SQL),
        (jobs.filter_range, jobs.RANGE_SQL),
        (jobs.trend_density, jobs.DENSITY_SQL),
        (jobs.trend_by_category, jobs.BY_CATEGORY_SQL),
        (jobs.preview_rows, jobs.PREVIEW_SQL),
    ],
)
def test_jobs_match_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), duck(sf_mid), sql)


def test_query_table_runs_caller_sql(spark, sf_small):
    out = jobs.query_table(spark, sf_small, "SELECT count(*) AS n FROM {t}")
    assert out.collect()[0]["n"] == spark.read.parquet(f"{sf_small}/applicants.parquet").count()


def test_select_columns_keeps_or_drops_by_name(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0)], PAIRS)
    assert ops.select_columns(df, keep=["y", "id"]).columns == ["y", "id"]
    assert ops.select_columns(df, drop=["x"]).columns == ["id", "y"]
    with pytest.raises(ValueError):
        ops.select_columns(df, keep=["nope"])


def test_tiles_of_every_level(spark, sf_small):
    assert_same(jobs.trend_tiles(spark, sf_small), duck(sf_small), jobs.TILES_SQL)
    points = [(i, float(v), float(v)) for i, v in enumerate([0, 1, 2, 3, 4, 4])] + [(9, NAN, 1.0), (10, 1.0, float("inf")), (11, None, 1.0)]
    found = {tuple(r) for r in ops.trend_tiles(spark.createDataFrame(points, PAIRS), "x", "y", levels=3).collect()}
    assert found == {(0, 0, 0, 6), (1, 0, 0, 2), (1, 1, 1, 4), (2, 0, 0, 1), (2, 1, 1, 1), (2, 2, 2, 1), (2, 3, 3, 3)}
    flat = spark.createDataFrame([(1, 5.0, 5.0), (2, 5.0, 5.0)], PAIRS)
    assert {tuple(r) for r in ops.trend_tiles(flat, "x", "y", levels=2).collect()} == {(0, 0, 0, 2), (1, 0, 0, 2)}
    assert ops.trend_tiles(flat.limit(0), "x", "y").count() == 0

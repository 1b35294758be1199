"""Answers to worded questions against plain numpy versions, and tables loaded without a schema."""

import datetime

import numpy as np
import pytest

from quarry.functions.split import split_label
from quarry.operators import questions as ops
from quarry.plans import uploads
from quarry.sources.uploads import HEADER, LINES_SCHEMA, UPLOAD_FIELDS
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def people(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(300):  # invented applicants with gaps
        size, age = float(rng.integers(1, 6)), int(rng.integers(-20000, -7000))
        income = 900.0 * size - 0.3 * age + float(rng.normal(0, 50))
        rows.append((i, [" Port Alder", "PORT ALDER", "Mill", None][i % 4], ["Cook", "cook ", "Nurse"][i % 3],
                     float("nan") if i % 17 == 0 else income, None if i % 23 == 0 else size, age))
    return rows, spark.createDataFrame(rows, "app_id bigint, city string, occupation string, income double, family_size double, Days_Birth int")


def test_averages_and_trends(spark, people):
    rows, table = people
    questions = spark.createDataFrame([  # invented questions
        (1, "How does income  vary with DAYS_BIRTH for applicants in port   alder?"), (2, " what is the average income of COOK applicants"),
        (3, "how does income vary with city for applicants in Mill"), (4, "what is the average income of Pilot applicants ?"), (5, None), (6, ""),
        (7, "how does family_size vary with family_size for applicants in Mill"),
    ], "query_id bigint, question string")
    got = {r["query_id"]: r for r in ops.average_and_trend_answers(questions, table).collect()}
    assert set(got) == {1, 2, 4, 7}
    pairs = np.array([(r[5], r[3]) for r in rows if (r[1] or "").strip().lower() == "port alder" and not np.isnan(r[3])])
    assert got[1]["n"] == len(pairs) and got[1]["slope"] == pytest.approx(np.polyfit(pairs[:, 0], pairs[:, 1], 1)[0])
    cooks = [r[3] for r in rows if r[2].strip().lower() == "cook" and not np.isnan(r[3])]
    assert (got[2]["n"], got[2]["slope"]) == (len(cooks), None) and got[2]["mean_y"] == pytest.approx(np.mean(cooks))
    assert tuple(got[4])[1:] == (0, None, None)
    assert got[7]["slope"] == pytest.approx(1)


def test_predictions(spark, people):
    rows, table = people
    questions = spark.createDataFrame([  # invented questions
        (1, "Can you predict days_birth from income and family_size?"), (2, "can you predict DAYS_BIRTH from family_size and income"),
        (3, "can you predict income from income and family_size"), (4, "can you predict city from income and family_size"),
    ], "query_id bigint, question string")
    got = {r["query_id"]: r for r in ops.prediction_answers(questions, table).collect()}
    assert set(got) == {1, 2} and tuple(got[1])[1:] == tuple(got[2])[1:] and got[1]["target"] == "Days_Birth"
    split = dict(table.select("app_id", split_label(F.col("app_id"), 42, 20)).collect())
    whole = [r for r in rows if not np.isnan(r[3]) and r[4] is not None]
    parts = {s: np.array([(1.0, r[3], r[4], r[5]) for r in whole if split[r[0]] == s]) for s in ("train", "test")}
    weights = np.linalg.lstsq(parts["train"][:, :3], parts["train"][:, 3], rcond=None)[0]
    assert (got[1]["n_train"], got[1]["n_test"]) == (len(parts["train"]), len(parts["test"]))
    assert got[1]["mse"] == pytest.approx(np.mean((parts["test"][:, 3] - parts["test"][:, :3] @ weights) ** 2))
    assert got[1]["mean_mse"] == pytest.approx(np.mean((parts["test"][:, 3] - parts["train"][:, 3].mean()) ** 2))


def test_types_follow_from_all_values(spark, tmp_path):
    def record(*first):
        return ",".join([*first, *[""] * (len(UPLOAD_FIELDS) - len(first))])

    lines = [HEADER, record("1", "2", "true", "x", "9223372036854775808"), record(" +1", "2.0", "FALSE", "1", "1"), record("NA", "-1e2", "True", "x", "0"), "1,2,3"]
    at = datetime.datetime(2024, 1, 1)
    df = spark.createDataFrame([("f", i, line, at) for i, line in enumerate(lines, 1)], LINES_SCHEMA)
    table = uploads.load_inferred(spark, df, str(tmp_path / "load"))
    got = [tuple(r)[2:] for r in uploads.describe_load(table).orderBy("position").collect()]
    assert got[:6] == [("bigint", 2, 1, 1), ("double", 3, 0, 2), ("boolean", 3, 0, 2), ("string", 3, 0, 2), ("double", 3, 0, 3), ("double", 0, 3, 0)]
    assert spark.read.parquet(str(tmp_path / "load" / "set_aside")).count() == 1

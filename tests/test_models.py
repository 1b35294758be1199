import math
import random

import numpy as np
from pyspark.sql import functions as F

from quarry.functions.split import split_label
from quarry.operators import models as ops
from quarry.operators import routing
from quarry.plans import modeling as jobs
from tests.oracle import assert_same, duck


def test_split_is_stable_under_repartition_and_repeats(spark):
    df = spark.range(2000).select(F.col("id").alias("k"))
    a = {r["k"]: r["split"] for r in ops.train_test_split(df, "k").collect()}
    b = {r["k"]: r["split"] for r in ops.train_test_split(df.union(df).repartition(7), "k").collect()}
    assert a == b and len(a) == 2000
    share = sum(v == "test" for v in a.values()) / len(a)
    assert 0.15 < share < 0.25


def test_split_matches_sql(spark, sf_mid):
    assert_same(jobs.train_test_split(spark, sf_mid), duck(sf_mid), jobs.SPLIT_SQL)


def test_regression_recovers_planted_coefficients(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(400):
        x1, x2 = rnd.uniform(-5, 5), rnd.uniform(-5, 5)
        rows.append((i, x1, x2, 3 * x1 - 2 * x2 + 5))
    rows.append((999, None, 1.0, 2.0))  # incomplete row, dropped and counted
    df = spark.createDataFrame(rows, "id long, x1 double, x2 double, y double")
    scored, labelled, model, report = ops.regress(df, ["x1", "x2"], "y", "id", ["id"])
    lr = model.stages[-1]
    assert np.allclose(lr.coefficients.toArray(), [3, -2]) and math.isclose(lr.intercept, 5, abs_tol=1e-8)
    assert report.rows_dropped == 1
    mse = ops.mean_squared_error(scored, "actual", "predicted").collect()[0]["mse"]
    assert mse < 1e-12


def test_classifier_separates_planted_labels(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.gauss(0, 1) + (4 if i % 2 else -4), rnd.gauss(0, 1), i % 2) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, a double, b double, label int")
    scored, _, report = ops.classify(df, ["a", "b"], "label", "id", ["id", "label"])
    acc = ops.accuracy(scored, "label", "predicted").collect()[0]["accuracy"]
    assert acc > 0.97 and report.rows_dropped == 0


def test_metric_fixtures(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (1, 1)], "t int, p int")
    assert ops.accuracy(df, "t", "p").collect()[0]["accuracy"] == 0.75
    cells = {(r[0], r[1]): r[2] for r in ops.confusion_matrix(df, "t", "p", [0, 1]).collect()}
    assert cells == {(0, 0): 1, (0, 1): 1, (1, 0): 0, (1, 1): 2}
    m = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "a double, b double")
    assert math.isclose(ops.mean_squared_error(m, "a", "b").collect()[0]["mse"], 4 / 3)
    empty = m.where("a > 10")
    assert tuple(ops.accuracy(empty, "a", "b").collect()[0]) == (0, None)


def test_two_means_finds_separated_groups_and_is_a_fixed_point(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.gauss(0, 1), rnd.gauss(0, 1)) for i in range(200)] + [(1000 + i, 100 + rnd.gauss(0, 1), 100 + rnd.gauss(0, 1)) for i in range(100)]
    df = spark.createDataFrame(rows + [(9999, None, 1.0)], "id long, x double, y double")
    out, report = ops.two_means(df, ["x", "y"], ["id", "x", "y"])
    got = {r["id"]: r["cluster"] for r in out.collect()}
    assert all(got[i] == 0 for i in range(200)) and all(got[1000 + i] == 1 for i in range(100))
    pts = np.array([(r["x"], r["y"], r["cluster"]) for r in out.collect()])
    centers = [pts[pts[:, 2] == c][:, :2].mean(axis=0) for c in (0, 1)]
    d = [((pts[:, :2] - c) ** 2).sum(axis=1) for c in centers]
    assert np.all(np.where(d[0] <= d[1], 0, 1) == pts[:, 2])


def test_cluster_applicants_law(spark, sf_small):
    rows = jobs.cluster_applicants(spark, sf_small).collect()
    pts = np.array([(r["income"], r["days_birth"], r["cluster"]) for r in rows], dtype=float)
    assert set(pts[:, 2]) == {0.0, 1.0}
    centers = [pts[pts[:, 2] == c][:, :2].mean(axis=0) for c in (0, 1)]
    assert centers[0][0] < centers[1][0]
    d = [((pts[:, :2] - c) ** 2).sum(axis=1) for c in centers]
    assert np.all(np.where(d[0] <= d[1], 0, 1) == pts[:, 2])


def test_classification_report_laws(spark, sf_small):
    cells = jobs.classification_report(spark, sf_small).collect()
    scored = jobs.classify_applicants(spark, sf_small)
    assert len(cells) == 4 and sum(r["n"] for r in cells) == scored.count()
    for label in (0, 1):
        assert sum(r["n"] for r in cells if r["true_label"] == label) == scored.where(F.col("approved") == label).count()


def test_routes_canonical_labels(spark):
    df = spark.createDataFrame([(" trend analysis ",), ("GPT Analysis",), ("other",), (None,)], "a string")
    got = [r[0] for r in df.select(routing.canonical_route(F.col("a"))).collect()]
    assert got == ["Trend Analysis", "GPT Analysis", None, None]


def test_router_beats_majority_on_held_out_sessions(spark, sf_mid):
    routed = jobs.route_questions(spark, sf_mid)
    assert routed.count() == spark.read.parquet(f"{sf_mid}/questions.parquet").count()
    assert {r[0] for r in routed.select("analysis_type").distinct().collect()} <= set(routing.ANALYSIS_TYPES) | {None}
    check = jobs.route_accuracy(spark, sf_mid).collect()[0]
    assert check["accuracy"] > check["majority_share"]


def test_string_features_and_many_labels(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(900):
        segment = ["north", "south", "east"][i % 3]
        label = {"north": "low", "south": "mid", "east": "high"}[segment]
        rows.append((i, segment, rnd.gauss(0, 1), label))
    rows.append((5000, None, 1.0, "low"))  # incomplete: no segment
    df = spark.createDataFrame(rows, "id long, segment string, noise double, label string")
    scored, model, report = ops.classify(df, ["segment", "noise"], "label", "id", ["id", "label"], family="multinomial")
    got = scored.collect()
    assert report.rows_dropped == 1
    assert all(r["predicted"] == r["label"] for r in got)
    assert all(0.0 < r["probability"] <= 1.0 for r in got)
    planted = spark.createDataFrame([(i, ["a", "b"][i % 2], float(i % 7), 10.0 * (i % 2) + 2.0 * (i % 7) + 1.0) for i in range(300)], "id long, g string, x double, y double")
    scored, _, model, _ = ops.regress(planted, ["g", "x"], "y", "id", ["id"])
    assert ops.mean_squared_error(scored, "actual", "predicted").collect()[0]["mse"] < 1e-12


def test_classifier_matches_newton_solution_of_the_objective(spark, sf_mid):
    rows = jobs.classify_applicants(spark, sf_mid).collect()
    df = spark.read.parquet(f"{sf_mid}/applicants.parquet")
    feats = jobs.CLASSIFIER_FEATURES
    complete = df.dropna(subset=["approved", *feats]).where(~F.isnan("income") & ~F.isnan("family_size"))
    data = complete.select("app_id", "received_at", "approved", *[F.col(f).cast("double") for f in feats], split_label(F.col("app_id")).alias("split")).collect()
    train = np.array([[r[f] for f in feats] for r in data if r["split"] == "train"])
    y = np.array([r["approved"] for r in data if r["split"] == "train"], dtype=float)
    n = len(y)
    mu, sd = train.mean(0), train.std(0)
    X = np.hstack([np.ones((n, 1)), (train - mu) / sd])
    w = np.zeros(X.shape[1])
    penalty = np.diag([0.0] + list((1.0 / n) / sd**2))  # (1/2n)|w|^2 on the unscaled weights
    for _ in range(50):
        p = 1 / (1 + np.exp(-X @ w))
        grad = X.T @ (p - y) / n + penalty @ w
        hess = (X.T * (p * (1 - p))) @ X / n + penalty
        w -= np.linalg.solve(hess, grad)
    test = {(r["app_id"], r["received_at"]): r for r in data if r["split"] == "test"}
    worst = 0.0
    flips = 0
    for r in rows:
        x = np.array([1.0] + list((np.array([test[(r["app_id"], r["received_at"])][f] for f in feats]) - mu) / sd))
        p = 1 / (1 + np.exp(-x @ w))
        worst = max(worst, abs(r["probability"] - p) / p)
        flips += int((p > 0.5) != (r["predicted"] == 1))
    assert worst < 0.01
    assert flips <= 0.005 * len(rows)


def test_regression_report_matches_least_squares(spark, sf_mid):
    feats = jobs.REGRESSION_FEATURES
    df = spark.read.parquet(f"{sf_mid}/applicants.parquet")
    complete = df.dropna(subset=["income", *feats]).where(~F.isnan("income") & ~F.isnan("family_size"))
    data = complete.select("income", *[F.col(f).cast("double") for f in feats], split_label(F.col("app_id")).alias("split")).collect()
    train = [r for r in data if r["split"] == "train"]
    test = [r for r in data if r["split"] == "test"]
    X = np.array([[1.0] + [r[f] for f in feats] for r in train])
    beta, *_ = np.linalg.lstsq(X, np.array([r["income"] for r in train]), rcond=None)
    Xt = np.array([[1.0] + [r[f] for f in feats] for r in test])
    mse = float(np.mean((np.array([r["income"] for r in test]) - Xt @ beta) ** 2))
    got = jobs.regression_report(spark, sf_mid).collect()[0]
    assert (got["n_train"], got["n_test"]) == (len(train), len(test))
    assert math.isclose(got["mse"], mse, rel_tol=1e-6)


def test_jobs_store_their_reports(spark, sf_small):
    jobs.classify_applicants(spark, sf_small)
    jobs.regression_predictions(spark, sf_small)
    points = jobs.cluster_applicants(spark, sf_small)
    fit = jobs.read_report(spark, sf_small, "approval_classifier").collect()[0]
    assert fit["rows_dropped"] >= 0 and fit["n_train"] > 0
    assert jobs.read_report(spark, sf_small, "income_regression").collect()[0]["rows_in"] > 0
    clusters = jobs.read_report(spark, sf_small, "applicant_clusters").collect()[0]
    assert clusters["size_0"] + clusters["size_1"] == points.count()
    assert clusters["income_0"] <= clusters["income_1"] and clusters["cost"] > 0


def test_router_leaves_blank_questions_unrouted(spark, sf_small):
    from pyspark.ml import PipelineModel

    from quarry.session import work_path

    jobs.route_questions(spark, sf_small)
    model = PipelineModel.load(work_path(spark, sf_small, "models", "question_router"))
    df = spark.createDataFrame([(1, None), (2, ""), (3, " \t "), (4, "\u00a0\u2003"), (5, "how does income vary with age?")], "query_id long, text string")
    got = {r["query_id"]: r["analysis_type"] for r in routing.route(model, df, "text", "query_id").collect()}
    assert got[1] is None and got[2] is None and got[3] is None and got[4] is None
    assert got[5] in routing.ANALYSIS_TYPES


def test_segments_on_five_columns_are_a_fixed_point(spark, sf_small):
    points = jobs.segment_applicants(spark, sf_small)
    features = spark.read.parquet(f"{sf_small}/applicants.parquet").select("app_id", "received_at", *jobs.SEGMENT_COLUMNS).distinct()
    rows = np.array([r[2:] for r in points.join(features, ["app_id", "received_at"]).collect()], dtype=float)
    label, values = rows[:, 0], rows[:, 1:]
    centers = [values[label == c].mean(axis=0) for c in (0, 1)]
    near = np.argmin([((values - c) ** 2).sum(axis=1) for c in centers], axis=0)
    assert len(rows) == points.count() and np.array_equal(near, label) and centers[0][0] < centers[1][0]
    same = spark.createDataFrame([(1, 2.0), (2, 2.0)], "id long, x double")
    assert [r["cluster"] for r in ops.two_means(same, ["x"], ["id"])[0].collect()] == [0, 0]


def test_several_targets_match_least_squares(spark, sf_mid):
    got = {r["target"]: r for r in jobs.regress_several_targets(spark, sf_mid).collect()}
    columns = ["children", "family_size", "days_birth", "income", "days_employed"]
    df = spark.read.parquet(f"{sf_mid}/applicants.parquet").dropna(subset=columns)
    rows = df.select(*[F.col(c).cast("double") for c in columns], split_label(F.col("app_id")).alias("split")).collect()
    sides = {s: np.array([r[:5] for r in rows if r["split"] == s]) for s in ("train", "test")}
    design = lambda a: np.hstack([np.ones((len(a), 1)), a[:, :3]])
    errors = []
    for i, target in ((3, "income"), (4, "days_employed")):
        beta, *_ = np.linalg.lstsq(design(sides["train"]), sides["train"][:, i], rcond=None)
        errors.append(np.mean((sides["test"][:, i] - design(sides["test"]) @ beta) ** 2))
        assert math.isclose(got[target]["mse"], errors[-1], rel_tol=1e-6)
        assert (got[target]["n_train"], got[target]["n_test"]) == (len(sides["train"]), len(sides["test"]))
    assert math.isclose(got["income"]["mean_mse"], np.mean(errors), rel_tol=1e-6)


def test_undecided_rows_are_scored_or_kept_with_nulls(spark):
    rows = [(i, float(i % 2 * 6 + i % 3), i % 2) for i in range(100)] + [(200, 7.0, None), (201, 0.0, None), (202, None, None)]
    df = spark.createDataFrame(rows, "id long, x double, y int")
    scored, model, n_train = ops.score_undecided(df, ["x"], "y", "id")
    assert n_train == 100 and {r["id"]: r["predicted"] for r in scored.collect()} == {200: 1, 201: 0, 202: None}
    scored, model, _ = ops.score_undecided(df.where("y = 1 OR y IS NULL"), ["x"], "y", "id")
    assert model is None and {r["predicted"] for r in scored.collect()} == {None}

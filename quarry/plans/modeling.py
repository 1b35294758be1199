"""Modelling jobs over applicants, and question routing over the session log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.split import is_test
from quarry.operators import grouping
from quarry.operators import models as ops
from quarry.operators import routing
from quarry.plans.cleaning import clean_applicants, merge_corrections
from quarry.session import work_path
from quarry.sources.tables import read_table

log = logging.getLogger(__name__)

CLASSIFIER_FEATURES = ["income", "family_size", "days_birth", "children"]
REGRESSION_FEATURES = ["children", "family_size", "days_birth", "days_employed"]


def _applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applicants")


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """``(app_id, split)``: a seeded 80/20 split by applicant id."""
    return ops.train_test_split(_applicants(spark, data_dir), "app_id", seed)


def _classify(spark: SparkSession, df: DataFrame, data_dir: str, model_name: str) -> tuple[DataFrame, ops.FitReport]:
    scored, model, report = ops.classify(
        df, CLASSIFIER_FEATURES, "approved", "app_id", ["app_id", "received_at", "approved"]
    )
    model.write().overwrite().save(work_path(spark, data_dir, "models", model_name))
    log.info("%s: dropped %d incomplete rows of %d", model_name, report.rows_dropped, report.rows_in)
    _write_report(spark, data_dir, model_name, {"rows_in": report.rows_in, "rows_dropped": report.rows_dropped, "n_train": report.n_train})
    return scored, report


def _write_report(spark: SparkSession, data_dir: str, name: str, values: dict) -> None:
    """Store a job's one-row report beside its model, replacing the previous one."""
    row = spark.createDataFrame([tuple(values.values())], ", ".join(f"{k} {_ddl(v)}" for k, v in values.items()))
    row.coalesce(1).write.mode("overwrite").parquet(work_path(spark, data_dir, "reports", name))


def _ddl(value) -> str:
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "bigint"
    if isinstance(value, float):
        return "double"
    return "string"


def read_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(work_path(spark, data_dir, "reports", name))


def classify_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval probability and prediction for every complete test row; the
    fitted pipeline is saved for reuse and incomplete rows are reported."""
    scored, _ = _classify(spark, _applicants(spark, data_dir), data_dir, "approval_classifier")
    return scored.select("app_id", "received_at", F.col("approved").cast("int").alias("approved"), "probability", "predicted")


def clean_then_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """The approval classifier trained and scored on the cleaned table."""
    cleaned = clean_applicants(spark, data_dir)
    scored, _ = _classify(spark, cleaned, data_dir, "approval_classifier_cleaned")
    return scored.select("app_id", "received_at", F.col("approved").cast("int").alias("approved"), "probability", "predicted")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix cells with the overall accuracy on every row."""
    scored = classify_applicants(spark, data_dir)
    cells = ops.confusion_matrix(scored, "approved", "predicted", [0, 1])
    overall = ops.accuracy(scored, "approved", "predicted").select("accuracy").scalar()
    return cells.select("true_label", "predicted_label", "n", overall.alias("accuracy"))


def regression_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted income for test rows of an OLS fit on household and age features."""
    scored, _, model, report = ops.regress(
        _applicants(spark, data_dir), REGRESSION_FEATURES, "income", "app_id", ["app_id", "received_at"]
    )
    model.write().overwrite().save(work_path(spark, data_dir, "models", "income_regression"))
    log.info("income regression: dropped %d incomplete rows of %d", report.rows_dropped, report.rows_in)
    _write_report(spark, data_dir, "income_regression", {"rows_in": report.rows_in, "rows_dropped": report.rows_dropped})
    return scored


def regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(n_train, n_test, mse)`` of the income regression."""
    scored, labelled, _, _ = ops.regress(
        _applicants(spark, data_dir), REGRESSION_FEATURES, "income", "app_id", ["app_id"]
    )
    sizes = labelled.agg(
        F.count_if(F.col("split") == "train").cast("bigint").alias("n_train"),
        F.count_if(F.col("split") == "test").cast("bigint").alias("n_test"),
    )
    error = ops.mean_squared_error(scored, "actual", "predicted").select("mse").scalar()
    return sizes.select("n_train", "n_test", error.alias("mse"))


def cluster_applicants(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Two k-means groups by income and age; centroids and cost are reported."""
    points, report = ops.two_means(_applicants(spark, data_dir), ["income", "days_birth"], ["app_id", "income", "days_birth"], seed)
    log.info("cluster_applicants: centroids %s, cost %s, sizes %s", report.centroids, report.cost, report.sizes)
    (c0, c1), (n0, n1) = report.centroids, report.sizes
    _write_report(
        spark, data_dir, "applicant_clusters",
        {"income_0": float(c0[0]), "days_birth_0": float(c0[1]), "size_0": int(n0),
         "income_1": float(c1[0]), "days_birth_1": float(c1[1]), "size_1": int(n1), "cost": float(report.cost)},
    )
    return points


def choose_cluster_count(spark: SparkSession, data_dir: str, x: str = "days_birth", y: str = "days_employed", most: int = 9, seed: int = 42) -> DataFrame:
    """``(k, cluster, center_<x>, center_<y>, n, silhouette, best)``: k-means splits of the applicants into two to
    ``most`` groups and how well each separates them. Every applicant's cluster for the best
    k is written to the work folder."""
    applicants, _ = ops.complete_rows(_applicants(spark, data_dir), [x, y])
    rows = applicants.select("app_id", "received_at", F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).checkpoint()
    centres, sizes = grouping.fit_all(rows.select("x", "y"), list(range(2, most + 1)), seed)
    schema = f"k int, cluster int, center_{x} double, center_{y} double, n bigint, silhouette double, best boolean"
    if not centres:
        return spark.createDataFrame([], schema)
    values = grouping.silhouettes(rows.select("x", "y"), centres)
    best = min(values, key=lambda k: (-values[k], k))
    placed = rows.select("app_id", "received_at", F.col("x").alias(x), F.col("y").alias(y), grouping.nearest_centre(centres[best]).alias("cluster"))
    placed.write.mode("overwrite").parquet(work_path(spark, data_dir, "applicant_groups"))
    found = [(k, c, float(centre[0]), float(centre[1]), int(sizes[k][c]), float(values[k]), k == best) for k in centres for c, centre in enumerate(centres[k])]
    return spark.createDataFrame(found, schema)


SEGMENT_COLUMNS = ["income", "family_size", "children", "days_birth", "days_employed"]


def segment_applicants(spark: SparkSession, data_dir: str, columns: list[str] | None = None, seed: int = 42) -> DataFrame:
    """Two k-means groups over any numeric columns; centroids and cost are reported."""
    columns = columns or SEGMENT_COLUMNS
    points, report = ops.two_means(_applicants(spark, data_dir), columns, ["app_id", "received_at"], seed)
    centroids = {f"{c}_{i}": center[j] for i, center in enumerate(report.centroids) for j, c in enumerate(columns)}
    _write_report(spark, data_dir, "applicant_segments", centroids | {"size_0": report.sizes[0], "size_1": report.sizes[1], "cost": report.cost})
    return points


def regress_several_targets(spark: SparkSession, data_dir: str, targets: tuple = ("income", "days_employed"), features: tuple = ("children", "family_size", "days_birth")) -> DataFrame:
    """``(target, n_train, n_test, mse, mean_mse)``: hold-out error of one regression per
    target. Actual and predicted values are written, and dropped rows reported."""
    scored, labelled, report = ops.regress_targets(_applicants(spark, data_dir), list(features), list(targets), "app_id", ["app_id", "received_at"])
    path = work_path(spark, data_dir, "target_predictions")
    scored.write.mode("overwrite").parquet(path)
    _write_report(spark, data_dir, "target_regressions", {"rows_in": report.rows_in, "rows_dropped": report.rows_dropped})
    n_test = labelled.where(F.col("split") == "test").count()
    errors = spark.read.parquet(path).groupBy("target").agg(F.avg((F.col("actual") - F.col("predicted")) ** 2).alias("mse"))
    rows = spark.createDataFrame([(t, report.n_train, n_test) for t in targets], "target string, n_train bigint, n_test bigint").join(errors, "target", "left")
    return rows.select("target", "n_train", "n_test", "mse", errors.agg(F.avg("mse")).scalar().alias("mean_mse"))


def score_pending_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval probability of every applicant still undecided, from a classifier fitted on
    all decided ones. The model, the scores and a report are written."""
    scored, model, n_train = ops.score_undecided(merge_corrections(spark, data_dir), CLASSIFIER_FEATURES, "approved", "app_id")
    if model:
        model.write().overwrite().save(work_path(spark, data_dir, "models", "pending_classifier"))
    path = work_path(spark, data_dir, "pending_scores")
    scored.write.mode("overwrite").parquet(path)
    scores = spark.read.parquet(path)
    _write_report(spark, data_dir, "pending_scores", {"n_train": n_train, "not_scored": scores.where(F.col("probability").isNull()).count()})
    return scores


def _labelled_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """User turns with a known route, once each."""
    sessions = read_table(spark, data_dir, "sessions")
    return (
        sessions.where((F.col("role") == "user") & F.col("analysis_type").isNotNull())
        .dropDuplicates(["session_id", "turn", "role"])
        .select("session_id", "turn", "text", routing.canonical_route(F.col("analysis_type")).alias("route"))
        .where(F.col("route").isNotNull())
    )


def route_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each question to an analysis type with a router learned from all
    labelled user turns; the router is saved."""
    model = routing.fit_router(_labelled_turns(spark, data_dir).select("session_id", "text", "route"))
    model.write().overwrite().save(work_path(spark, data_dir, "models", "question_router"))
    questions = read_table(spark, data_dir, "questions")
    return routing.route(model, questions.select("query_id", F.col("question").alias("text")), "text", "query_id")


def route_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out check of the router: a fit on the training sessions, its accuracy
    on the other sessions' user turns, and the share of the most frequent label there."""
    labelled = _labelled_turns(spark, data_dir).withColumn("row_key", F.concat_ws(":", "session_id", "turn"))
    model = routing.fit_router(labelled.where(~is_test(F.col("session_id"))).select("session_id", "text", "route"))
    test = labelled.where(is_test(F.col("session_id")))
    routed = routing.route(model, test.select("row_key", "text"), "text", "row_key")
    joined = test.join(routed, "row_key")
    majority = test.groupBy("route").count().agg(F.max("count")).scalar()
    scored = joined.agg(F.avg((F.col("route") == F.col("analysis_type")).cast("double")).alias("accuracy"), F.count(F.lit(1)).alias("n"))
    return scored.select("accuracy", "n", (majority / F.col("n")).alias("majority_share"))


# Reference SQL (DuckDB) for the seeded split.
SPLIT_SQL = """
SELECT app_id, CASE WHEN ('0x' || substr(md5('42:' || CAST(app_id AS VARCHAR)), 1, 8))::UBIGINT % 100 < 20
                    THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT app_id FROM applicants)
"""

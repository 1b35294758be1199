"""Classification, regression, clustering and their hold-out metrics, on MLlib.

Rows with a missing target or feature (NULL, or NaN) are dropped and counted;
the split is a seeded hash of a key, so it does not depend on partitioning,
row order or repeats, and all rows of one key fall on one side.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql import types as T

from quarry.functions.columns import missing, quoted
from quarry.functions.split import split_label


def train_test_split(df: DataFrame, key: str, seed: int = 42, test_percent: int = 20) -> DataFrame:
    """``(key, split)`` per distinct key."""
    return df.select(quoted(key).alias(key)).distinct().select(key, split_label(F.col(key), seed, test_percent).alias("split"))


def with_split(df: DataFrame, key: str, seed: int = 42, test_percent: int = 20) -> DataFrame:
    return df.withColumn("split", split_label(quoted(key), seed, test_percent))


def complete_rows(df: DataFrame, columns: list[str]) -> tuple[DataFrame, dict]:
    """Rows with every listed column present, and ``{rows_in, rows_kept}``
    from one aggregate that reads only the listed columns."""
    kept = F.lit(True)
    for c in columns:
        kept = kept & ~missing(df, c)
    row = df.agg(F.count(F.lit(1)).alias("rows_in"), F.count_if(kept).alias("rows_kept")).collect()[0]
    return df.where(kept), {"rows_in": row["rows_in"], "rows_kept": row["rows_kept"]}


@dataclass
class FitReport:
    rows_in: int = 0
    rows_dropped: int = 0
    n_train: int = 0
    details: dict = field(default_factory=dict)


def feature_stages(df: DataFrame, features: list[str], out_col: str = "features") -> list:
    """Stages turning ``features`` into one vector: numbers as they are,
    strings indexed (unseen values get their own slot) and one-hot encoded."""
    text = [f for f in features if isinstance(df.schema[f].dataType, T.StringType)]
    stages = []
    if text:
        stages.append(StringIndexer(inputCols=text, outputCols=[f"{f}__index" for f in text], handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCols=[f"{f}__index" for f in text], outputCols=[f"{f}__onehot" for f in text], handleInvalid="keep"))
    inputs = [f"{f}__onehot" if f in text else f for f in features]
    stages.append(VectorAssembler(inputCols=inputs, outputCol=out_col))
    return stages


def _numeric_features(df: DataFrame, features: list[str]) -> dict:
    return {f: quoted(f).cast("double") for f in features if not isinstance(df.schema[f].dataType, T.StringType)}


def fit_logistic(train: DataFrame, features: list[str], label: str, n_train: int, max_iter: int = 100) -> PipelineModel:
    """Binary logistic regression on unscaled features with an L2 penalty of
    ``1 / (2 n_train) * |w|^2`` on the weights (not the intercept) added to the
    mean log-loss, the objective of a unit inverse-regularization strength."""
    lr = LogisticRegression(
        featuresCol="features",
        labelCol=label,
        family="binomial",
        regParam=1.0 / max(n_train, 1),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=1e-10,
    )
    return Pipeline(stages=[*feature_stages(train, features), lr]).fit(train)


def classify(
    df: DataFrame,
    features: list[str],
    target: str,
    key: str,
    keep: list[str],
    seed: int = 42,
    family: str = "binomial",
) -> tuple[DataFrame, PipelineModel, FitReport]:
    """Fit on the training rows and score the test rows.

    With ``family="binomial"`` the target holds 0/1 and each complete test row
    gets ``probability`` of label 1 and ``predicted`` (1 when it exceeds 0.5).
    With ``"multinomial"`` the target may hold any labels (text included):
    ``predicted`` is the most probable label as text and ``probability`` its
    probability. Returns the rows, the fitted pipeline and a report of
    dropped rows.
    """
    complete, stats = complete_rows(df, [target, *features])
    labelled = with_split(complete, key, seed).withColumns(_numeric_features(complete, features))
    if family == "binomial":
        labelled = labelled.withColumn("_label", quoted(target).cast("double"))
    else:
        labelled = labelled.withColumn("_target_text", quoted(target).cast("string"))
    label_col = "_label" if family == "binomial" else "_target_text"
    train = labelled.where(F.col("split") == "train").select(label_col, *[quoted(f) for f in features]).persist()
    n_train = train.count()
    if family == "binomial":
        model = fit_logistic(train, features, "_label", n_train)
    else:
        indexer = StringIndexer(inputCol="_target_text", outputCol="_label")
        lr = LogisticRegression(featuresCol="features", labelCol="_label", family="multinomial", regParam=1.0 / max(n_train, 1),
                                elasticNetParam=0.0, standardization=False, maxIter=100, tol=1e-10)
        model = Pipeline(stages=[indexer, *feature_stages(train, features), lr]).fit(train)
    train.unpersist()
    scored = model.transform(labelled.where(F.col("split") == "test"))
    report = FitReport(stats["rows_in"], stats["rows_in"] - stats["rows_kept"], n_train)
    if family == "binomial":
        probability = F.get(vector_to_array("probability"), 1)
        out = scored.select(*[quoted(c) for c in keep], probability.alias("probability"), F.when(probability > 0.5, 1).otherwise(0).alias("predicted"))
    else:
        labels = model.stages[0].labels
        named = IndexToString(inputCol="prediction", outputCol="_predicted", labels=labels).transform(scored)
        out = named.select(*[quoted(c) for c in keep], F.array_max(vector_to_array("probability")).alias("probability"), F.col("_predicted").alias("predicted"))
    return out, model, report


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """``(n, accuracy)``: rows scored and the share where label equals prediction."""
    n = F.count(F.lit(1))
    return df.agg(
        n.cast("bigint").alias("n"),
        F.when(n > 0, F.avg((quoted(label) == quoted(prediction)).cast("double"))).alias("accuracy"),
    )


def confusion_matrix(df: DataFrame, label: str, prediction: str, labels: list) -> DataFrame:
    """``(true_label, predicted_label, n)`` for every pair of ``labels``, zeros included."""
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, b) for a in labels for b in labels], "true_label int, predicted_label int")
    counts = df.groupBy(quoted(label).cast("int").alias("true_label"), quoted(prediction).cast("int").alias("predicted_label")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return grid.join(counts, ["true_label", "predicted_label"], "left").select(
        "true_label", "predicted_label", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def mean_squared_error(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """``(n, mse)`` over the rows given; mse is NULL when there are none."""
    n = F.count(F.lit(1))
    err = quoted(label).cast("double") - quoted(prediction).cast("double")
    return df.agg(n.cast("bigint").alias("n"), F.when(n > 0, F.avg(err * err)).alias("mse"))


def regress(
    df: DataFrame,
    features: list[str],
    target: str,
    key: str,
    keep: list[str],
    seed: int = 42,
) -> tuple[DataFrame, DataFrame, PipelineModel, FitReport]:
    """Ordinary least squares with an intercept, fitted on the training rows by
    the normal equations (one distributed pass building a small Gram matrix).

    Returns scored test rows (``keep`` + ``actual`` + ``predicted``), the
    complete labelled rows (with ``split``), the model and a report.
    """
    complete, seen = complete_rows(df, [target, *features])
    labelled = with_split(complete, key, seed).withColumns(_numeric_features(complete, features)).withColumn(
        "actual", quoted(target).cast("double")
    )
    train = labelled.where(F.col("split") == "train")
    lr = LinearRegression(featuresCol="features", labelCol="actual", solver="normal", regParam=0.0, fitIntercept=True, standardization=False)
    model = Pipeline(stages=[*feature_stages(train, features), lr]).fit(train)
    stats = seen
    test = labelled.where(F.col("split") == "test")
    scored = model.transform(test).select(*[quoted(c) for c in keep], "actual", F.col("prediction").alias("predicted"))
    report = FitReport(stats["rows_in"], stats["rows_in"] - stats["rows_kept"])
    return scored, labelled, model, report


def regress_targets(df: DataFrame, features: list[str], targets: list[str], key: str, keep: list[str], seed: int = 42) -> tuple[DataFrame, DataFrame, FitReport]:
    """One least-squares fit per target, all on the rows where every target and feature is present.

    Returns test rows ``(*keep, target, actual, predicted)``, the complete rows with
    their ``split``, and a report. Without training rows nothing is predicted."""
    complete, seen = complete_rows(df, [*targets, *features])
    labelled = with_split(complete, key, seed).withColumns(_numeric_features(complete, features))
    train, scored = labelled.where(F.col("split") == "train"), labelled.where(F.col("split") == "test")
    n_train, entries = train.count(), []
    for i, target in enumerate(targets):
        actual, predicted = quoted(target).cast("double"), F.lit(None).cast("double")
        if n_train:
            lr = LinearRegression(featuresCol=f"_features{i}", labelCol="_actual", predictionCol=f"_predicted{i}", solver="normal", regParam=0.0, standardization=False)
            scored = Pipeline(stages=[*feature_stages(train, features, f"_features{i}"), lr]).fit(train.withColumn("_actual", actual)).transform(scored)
            scored, predicted = scored.drop(*[c for c in scored.columns if c.endswith(("__index", "__onehot"))]), F.col(f"_predicted{i}")
        entries.append(F.struct(F.lit(target).alias("target"), actual.alias("actual"), predicted.alias("predicted")))
    rows = scored.select(*[quoted(c) for c in keep], F.explode(F.array(*entries)).alias("_scored")).select(*[quoted(c) for c in keep], "_scored.*")
    return rows, labelled, FitReport(seen["rows_in"], seen["rows_in"] - seen["rows_kept"], n_train)


def score_undecided(df: DataFrame, features: list[str], label: str, key: str) -> tuple[DataFrame, PipelineModel | None, int]:
    """Fit :func:`fit_logistic` on all rows with a label and score those without.

    Returns ``(key, probability, predicted)``, the model and the number of rows it was
    fitted on. Rows missing a feature keep their place with NULLs, as do all rows when
    the labels known are not both 0 and 1 (there is no model then)."""
    whole = F.lit(True)
    for f in features:
        whole = whole & ~missing(df, f)
    rows = df.select(quoted(key).alias(key), quoted(label).cast("double").alias("_label"), whole.alias("_whole"), *[quoted(f).cast("double").alias(f) for f in features])
    train = rows.where(F.col("_whole") & F.col("_label").isNotNull()).persist()
    n_train, n_labels = train.agg(F.count("*"), F.count_distinct("_label")).first()
    model = fit_logistic(train, features, "_label", n_train) if n_labels == 2 else None
    train.unpersist()
    waiting = rows.where(F.col("_label").isNull())
    if model is None:
        return waiting.select(key, F.lit(None).cast("double").alias("probability"), F.lit(None).cast("int").alias("predicted")), None, n_train
    probability = F.get(vector_to_array("probability"), 1)
    filled = waiting.fillna(0.0, subset=features)  # stand-ins for rows whose score is dropped below
    scored = model.transform(filled).select(key, F.when(F.col("_whole"), probability).alias("probability"))
    return scored.select(key, "probability", (F.col("probability") > 0.5).cast("int").alias("predicted")), model, n_train


@dataclass
class ClusterReport:
    centroids: list
    cost: float
    sizes: list
    iterations: int


def two_means(df: DataFrame, columns: list[str], keep: list[str], seed: int = 42) -> tuple[DataFrame, ClusterReport]:
    """k-means with k = 2 on any numeric ``columns``, unscaled, one label per complete row.

    MLlib's k-means|| seeding and solver give the start; further steps, one
    two-group aggregate each, run until no point changes its cluster, so every point is
    in the cluster whose mean is nearer (ties to cluster 0). Cluster 0 is the one whose
    centroid is smaller in the first column, on a tie in the next. Equal points are all in cluster 0.
    """
    complete, _ = complete_rows(df, columns)
    names = [f"_x{i}" for i in range(len(columns))]
    points = complete.select(*[quoted(c) for c in keep], *[quoted(c).cast("double").alias(n) for c, n in zip(columns, names)]).persist()
    span = points.agg(*[F.min(n) for n in names], *[F.max(n) for n in names]).first()
    centers = [tuple(span[: len(names)])] * 2
    if centers[0] != tuple(span[len(names) :]):
        assembled = VectorAssembler(inputCols=names, outputCol="features").transform(points)
        fitted = KMeans(k=2, seed=seed, maxIter=100, tol=0.0, featuresCol="features").fit(assembled)
        centers = sorted(tuple(float(v) for v in c) for c in fitted.clusterCenters())

    def away(center: tuple) -> Column:
        return sum(((F.col(n) - F.lit(v)) ** 2 for n, v in zip(names, center)), F.lit(0.0))

    def label(pair: list[tuple]) -> Column:
        return F.when(away(pair[0]) <= away(pair[1]), 0).otherwise(1)

    before, last_cost, iterations = centers, float("inf"), 0
    while True:
        iterations += 1
        totals = [F.avg(n) for n in names]
        groups = points.groupBy(label(centers).alias("c")).agg(
            F.count("*"), F.count_if(label(centers) != label(before)), F.sum(F.least(away(centers[0]), away(centers[1]))), *totals
        ).collect()
        sizes = [sum(r[1] for r in groups if r[0] == c) for c in (0, 1)]
        cost, moved = sum(r[3] for r in groups), sum(r[2] for r in groups)
        # the cost falls with every step that moves a point, so the search ends
        if len(groups) < 2 or (iterations > 1 and not moved) or cost >= last_cost:
            break
        before, last_cost = centers, cost
        centers = sorted(tuple(r[4:]) for r in groups)
    out = points.withColumn("cluster", label(centers)).select(*[quoted(c) for c in keep], "cluster")
    points.unpersist()
    return out, ClusterReport([list(c) for c in centers], float(cost), sizes, iterations)

"""Questions in fixed wordings, answered from the numbers of a table.

The columns that questions may name are few, however many questions there are. So
each distinct combination of columns is computed once, in one grouped pass over the
table, and the questions are joined to the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.columns import present, quoted
from quarry.operators.models import with_split

TREND_WORDING = r"(?is)^\s*how\s+does\s+(\S+)\s+vary\s+with\s+(\S+)\s+for\s+applicants\s+in\s+(\S.*?)\s*\??\s*$"
AVERAGE_WORDING = r"(?is)^\s*what\s+is\s+the\s+average\s+(\S+)\s+of\s+(\S.*?)\s+applicants\s*\??\s*$"
PREDICTION_WORDING = r"(?is)^\s*can\s+you\s+predict\s+(\S+)\s+from\s+(\S+)\s+and\s+(\S+?)\s*\??\s*$"


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType))]


def _part(wording: str, group: int) -> Column:
    """One part of a question, in lower case with single blanks."""
    return F.regexp_replace(F.lower(F.regexp_extract("question", wording, group)), r"\s+", " ")


def _number(df: DataFrame, name: str) -> Column:
    return F.when(present(df, name), quoted(name).cast("double")) if name else F.lit(None).cast("double")


def average_and_trend_answers(questions: DataFrame, table: DataFrame) -> DataFrame:
    """``(query_id, n, mean_y, slope)`` for questions about an average or a trend.

    A trend question names a city and two columns, an average question an occupation and
    one column. Rows count where the columns named are present. ``slope`` is that of the
    least-squares line; NULL for averages or when the second column does not vary.
    Questions in other wordings, or that name no numeric column, give no row.
    """
    names = {c.lower(): c for c in numeric_columns(table)}
    trends = questions.where(F.col("question").rlike(TREND_WORDING)).select(
        "query_id", F.lit("city").alias("by"), _part(TREND_WORDING, 3).alias("member"), _part(TREND_WORDING, 1).alias("y"), _part(TREND_WORDING, 2).alias("x")
    )
    averages = questions.where(F.col("question").rlike(AVERAGE_WORDING)).select(
        "query_id", F.lit("occupation").alias("by"), _part(AVERAGE_WORDING, 2).alias("member"), _part(AVERAGE_WORDING, 1).alias("y"), F.lit("").alias("x")
    )
    asked = trends.where(F.col("x").isin(list(names))).unionByName(averages).where(F.col("y").isin(list(names)))
    combinations = asked.select("by", "y", "x").distinct().collect()  # bounded by the table's columns
    if not combinations:
        return questions.sparkSession.createDataFrame([], "query_id bigint, n bigint, mean_y double, slope double")
    cells = [
        F.struct(
            F.lit(by).alias("by"), F.regexp_replace(F.lower(quoted(by)), r"^\s+|\s+$", "").alias("member"), F.lit(y).alias("y"), F.lit(x).alias("x"),
            _number(table, names[y]).alias("y_value"), _number(table, names.get(x, "")).alias("x_value"),
        )
        for by, y, x in combinations
    ]
    rows = table.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
    rows = rows.where(F.col("y_value").isNotNull() & ((F.col("x") == "") | F.col("x_value").isNotNull()))
    results = rows.groupBy("by", "member", "y", "x").agg(
        F.count(F.lit(1)).alias("n"), F.avg("y_value").alias("mean_y"), F.regr_slope("y_value", "x_value").alias("slope")
    )
    answers = asked.join(results, ["by", "member", "y", "x"], "left")
    return answers.select("query_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean_y", "slope")


def _least_squares(s: str) -> tuple[Column, Column]:
    """Slopes of y on a and b from the moments with prefix ``s``; one feature where the two are collinear."""
    aa, bb, ab, ay, by = (F.col(f"{s}_{m}") for m in ("aa", "bb", "ab", "ay", "by"))
    det = aa * bb - ab * ab
    both = det > 1e-12 * aa * bb
    slope_a = F.when(both, (ay * bb - by * ab) / det).when(aa > 0, ay / aa).otherwise(0.0)
    slope_b = F.when(both, (by * aa - ay * ab) / det).when(aa > 0, 0.0).when(bb > 0, by / bb).otherwise(0.0)
    return slope_a, slope_b


def prediction_answers(questions: DataFrame, table: DataFrame, key: str = "app_id", seed: int = 42) -> DataFrame:
    """``(query_id, target, n_train, n_test, mse, mean_mse)`` for questions whether one
    column can be predicted from two others.

    A least-squares fit with intercept needs only means, variances and covariances, and
    so does its error on the test rows: one grouped pass fits and checks every regression
    asked for. ``mean_mse`` is the error of predicting the training mean. Both
    are NULL without training or test rows.
    """
    names = {c.lower(): c for c in numeric_columns(table)}
    y, a, b = (_part(PREDICTION_WORDING, i) for i in (1, 2, 3))
    known = [F.col(c).isin(list(names)) for c in ("y", "a", "b")]
    asked = (
        questions.where(F.col("question").rlike(PREDICTION_WORDING))
        .select("query_id", y.alias("y"), F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .where(known[0] & known[1] & known[2] & (F.col("y") != F.col("a")) & (F.col("y") != F.col("b")) & (F.col("a") != F.col("b")))
    )
    fits = asked.select("y", "a", "b").distinct().collect()  # bounded by the table's columns
    if not fits:
        return questions.sparkSession.createDataFrame([], "query_id bigint, target string, n_train bigint, n_test bigint, mse double, mean_mse double")
    cells = [
        F.struct(*[F.lit(fit[c]).alias(c) for c in "yab"], *[_number(table, names[fit[c]]).alias(f"{c}_value") for c in "yab"])
        for fit in fits
    ]
    rows = with_split(table, key, seed).select("split", F.explode(F.array(*cells)).alias("c")).select("split", "c.*").dropna(subset=["y_value", "a_value", "b_value"])
    moments = []
    for s in ("train", "test"):
        v = {c: F.when(F.col("split") == s, F.col(f"{c}_value")) for c in "yab"}
        moments.append(F.count(v["y"]).alias(f"n_{s}"))
        moments += [F.avg(v[c]).alias(f"{s}_{c}") for c in "yab"]
        moments += [F.covar_pop(v[p[0]], v[p[1]]).alias(f"{s}_{p}") for p in ("yy", "aa", "bb", "ab", "ay", "by")]
    fitted = rows.groupBy("y", "a", "b").agg(*moments)
    slope_a, slope_b = _least_squares("train")
    fitted = fitted.withColumns({"pa": slope_a, "pb": slope_b})
    shift = {c: F.col(f"test_{c}") - F.col(f"train_{c}") for c in "yab"}
    pa, pb = F.col("pa"), F.col("pb")
    spread = (
        F.col("test_yy") + pa * pa * F.col("test_aa") + pb * pb * F.col("test_bb")
        + 2 * (pa * pb * F.col("test_ab") - pa * F.col("test_ay") - pb * F.col("test_by"))
    )
    off = shift["y"] - pa * shift["a"] - pb * shift["b"]
    both = (F.col("n_train") > 0) & (F.col("n_test") > 0)
    errors = fitted.select(
        "y", "a", "b", "n_train", "n_test",
        F.when(both, F.greatest(spread, F.lit(0.0)) + off * off).alias("mse"),
        F.when(both, F.col("test_yy") + shift["y"] * shift["y"]).alias("mean_mse"),
    )
    spelled = F.coalesce(*[F.when(F.col("y") == low, F.lit(name)) for low, name in names.items()])
    answers = asked.join(errors, ["y", "a", "b"], "left").withColumn("target", spelled)
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_train", "n_test")]
    return answers.select("query_id", "target", *counts, "mse", "mean_mse")

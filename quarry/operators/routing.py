"""Question routing: learn which analysis a question needs from labelled turns.

A bag of words and word pairs, hashed into a fixed-width vector, feeds a
multinomial naive Bayes model, whose training is one aggregation pass over
the labelled rows. Training and scoring are ordinary distributed MLlib
stages; the fitted pipeline can be saved and reused on later batches.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import TOKEN_PATTERN

# The four analysis routes, spelled as the assistant names them.
ANALYSIS_TYPES = ["Trend Analysis", "Data Cleaning", "Machine Learning tasks", "GPT Analysis"]


def canonical_route(label: Column) -> Column:
    """A logged label trimmed and matched case-insensitively to one of the four routes, else NULL."""
    key = F.lower(F.regexp_replace(label, r"^\s+|\s+$", ""))
    out = F.lit(None).cast("string")
    for name in reversed(ANALYSIS_TYPES):
        out = F.when(key == name.lower(), F.lit(name)).otherwise(out)
    return out


def router_pipeline(text_col: str = "text", label_col: str = "route", features: int = 1 << 18) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol=label_col, outputCol="label", handleInvalid="error"),
            RegexTokenizer(inputCol=text_col, outputCol="words", pattern=TOKEN_PATTERN, gaps=False, toLowercase=True),
            NGram(n=2, inputCol="words", outputCol="pairs"),
            SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
            HashingTF(inputCol="terms", outputCol="features", numFeatures=features, binary=True),
            NaiveBayes(modelType="multinomial", smoothing=1.0),
        ]
    )


def fit_router(labelled: DataFrame, text_col: str = "text", label_col: str = "route") -> PipelineModel:
    """Fit on rows with non-blank text and a route label."""
    usable = labelled.where(F.col(text_col).isNotNull() & (F.trim(F.col(text_col)) != "") & F.col(label_col).isNotNull())
    return router_pipeline(text_col, label_col).fit(usable)


def route(model: PipelineModel, df: DataFrame, text_col: str, key: str) -> DataFrame:
    """``(key, analysis_type)``; NULL, empty or blank text gets NULL."""
    blank = F.col(text_col).isNull() | (F.regexp_replace(F.col(text_col), r"(?U)\s", "") == "")
    usable = df.where(~blank)
    labels = model.stages[0].labels
    scored = IndexToString(inputCol="prediction", outputCol="analysis_type", labels=labels).transform(
        model.transform(usable.withColumn("route", F.lit(labels[0])))
    )
    routed = scored.select(key, "analysis_type")
    unrouted = df.where(blank).select(key, F.lit(None).cast("string").alias("analysis_type"))
    return routed.unionByName(unrouted)

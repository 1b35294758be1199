"""From raw documents to tokens: five stages, each written as Parquet for the next.

Run it with ``run(spark, data_dir)``, where the folder holds ``documents.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import encode_documents, read_ranks
from quarry.llm.jobs import RANKS, mix_documents
from quarry.llm.lines import drop_shared_lines
from quarry.llm.quality import judge, text_statistics
from quarry.llm.simhash import drop_near_duplicates
from quarry.session import fresh_path
from quarry.sources.tables import read_table


def _small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of a thousand, which bounds a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge(text_statistics(docs)).where("kept").select("doc.*")


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with each line that ten or more of them share kept only where it occurs first, so one
    of many equal documents stays whole; those left without text go."""
    _small_batches(spark)
    cut = drop_shared_lines(docs, min_docs=10, min_chars=1, keep_first=True).select("doc.*")
    cut = cut.where(F.trim("text") != "")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    _small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def target_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample of documents by target shares of source, language and topic."""
    return mix_documents(docs).where("sampled").select("doc.*")


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Byte-pair tokens of every document, by the rank file in TOKENIZER_DIR."""
    _small_batches(spark)
    return encode_documents(docs, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS)))


STAGES = [("quality rules", quality_rules), ("line dedup", line_dedup), ("near dedup", near_dedup), ("target mix", target_mix), ("tokens", tokens)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of the documents that all stages keep."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "_"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

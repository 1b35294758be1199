"""Streaming jobs over landing folders of Parquet files.

Every ``start_*`` function returns the running ``StreamingQuery``. Pass
``trigger={"availableNow": True}`` to process what has landed and stop, or a
processing-time trigger to keep running. ``read_*`` functions read the
current result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quarry.operators import retrieval
from quarry.operators.layout import sized_shuffles
from quarry.operators.retrieval import conversation_context
from quarry.plans.documents import index_files, indexed_chunks
from quarry.plans.uploads import ingest_lines
from quarry.session import path_exists

CATEGORY_COLUMNS = ["gender", "owns_car", "owns_realty", "income_type", "education", "family_status", "housing_type", "occupation", "city"]


def landing_stream(spark: SparkSession, landing_dir: str, schema: StructType | str, files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files appearing in ``landing_dir``, oldest first."""
    reader = spark.readStream.schema(schema).format("parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(landing_dir)


def _start(writer, trigger: dict | None) -> StreamingQuery:
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def start_trend_by_category(stream: DataFrame, output: str, checkpoint: str, x: str = "income_type", y: str = "income", trigger: dict | None = None) -> StreamingQuery:
    """Running point count and mean y per x value; the result table is rewritten each micro-batch."""
    points = stream.where(F.col(x).isNotNull() & F.col(y).isNotNull() & ~F.isnan(F.col(y)))
    running = points.groupBy(F.col(x).cast("string").alias("x_value")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(y).cast("double")).alias("total")
    )
    shaped = running.select("x_value", "n", (F.col("total") / F.col("n")).alias("mean_y"))
    writer = shaped.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(_overwrite(output))
    return _start(writer, trigger)


def start_category_counts(stream: DataFrame, output: str, checkpoint: str, columns: list[str] = CATEGORY_COLUMNS, trigger: dict | None = None) -> StreamingQuery:
    """Running count per (column, value) of the listed string columns; NULL is its own value."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    counts = stream.select(cells.alias("c")).select("c.*").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(_overwrite(output))
    return _start(writer, trigger)


def start_dedupe(stream: DataFrame, output: str, checkpoint: str, event_time: str = "received_at", delay: str = "7 days", trigger: dict | None = None) -> StreamingQuery:
    """Emit each distinct row once. Copies repeat the row exactly, event time
    included, so duplicate-tracking state is dropped once the watermark on
    ``event_time`` passes it; rows must not arrive later than ``delay``.
    A zone-free event time is read as UTC for the watermark."""
    columns = stream.columns
    timed = stream.withColumn("_event_time", F.col(event_time).cast("timestamp"))
    distinct = timed.withWatermark("_event_time", delay).dropDuplicates().select(*columns)
    writer = distinct.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint).option("path", output)
    return _start(writer, trigger)


def start_session_context(stream: DataFrame, output: str, checkpoint: str, base: str = "", trigger: dict | None = None) -> StreamingQuery:
    """Keep each session's context current as log rows arrive out of order.

    A stateful operator keyed by session keeps the session's logged texts by
    (turn, role) in the state store (repeated rows overwrite themselves) and,
    for every session a micro-batch touches, emits the rebuilt context: base,
    then per turn in order the agent and the assistant text. Updates are
    stored under their batch id, which a replayed batch overwrites;
    :func:`read_session_context` keeps the latest context per session.
    """
    import json

    import pandas as pd
    from pyspark.sql.streaming.state import GroupStateTimeout

    order = {"agent": 0, "assistant": 1}

    def update(key, frames, state):
        parts = json.loads(state.get[0]) if state.exists else {}
        for frame in frames:
            for turn, role, text in zip(frame["turn"], frame["role"], frame["text"]):
                parts[f"{int(turn)}|{role}"] = text
        state.update((json.dumps(parts),))
        logged = [(int(k.split("|", 1)[0]), k.split("|", 1)[1], v) for k, v in parts.items()]
        texts = sorted((turn, order[role], text or "") for turn, role, text in logged if role in order)
        context = base + "".join(text for _, _, text in texts)
        yield pd.DataFrame({"session_id": [key[0]], "context": [context], "n_turns": [len({t for t, _, _ in logged})]})

    contexts = stream.select("session_id", "turn", "role", "text").groupBy("session_id").applyInPandasWithState(
        update,
        "session_id long, context string, n_turns int",
        "parts string",
        "update",
        GroupStateTimeout.NoTimeout,
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/contexts/batch_id={batch_id}")

    writer = contexts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(store)
    return _start(writer, trigger)


def read_session_context(spark: SparkSession, output: str) -> DataFrame:
    contexts = spark.read.parquet(f"{output}/contexts")
    latest = contexts.groupBy("session_id").agg(F.max_by(F.struct("context", "n_turns"), F.col("batch_id")).alias("c"))
    return latest.select("session_id", "c.context", "c.n_turns")


def start_document_indexing(stream: DataFrame, index_path: str, log_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Index files as they land; the file log and keyed appends make replays harmless."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        index_files(batch.sparkSession, batch.select("path", "content"), index_path, log_path)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _start(writer, trigger)


def start_question_answering(stream: DataFrame, index_path: str, log_path: str, output: str, checkpoint: str, k: int = 5, trigger: dict | None = None) -> StreamingQuery:
    """Answer questions as they arrive against the index as written; answers of a
    micro-batch are stored under its batch id, so a replay overwrites them."""

    def answer(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        index = indexed_chunks(spark, index_path, log_path)
        hits = retrieval.retrieve(index, batch, k)
        retrieval.answer_rows(hits, batch).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(answer)
    return _start(writer, trigger)


def read_answers(spark: SparkSession, output: str) -> DataFrame:
    if not path_exists(spark, output):
        return spark.createDataFrame([], "query_id bigint, rank int, path string, chunk_id int, answer string, score double")
    return spark.read.parquet(output).drop("batch_id")


def start_upload_ingest(stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Ingest upload files as they land (each file lands whole), with the batch
    ingest's records and quarantine; the file log skips files already loaded."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        ingest_lines(batch.sparkSession, batch, output)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(ingest)
    return _start(writer, trigger)


def start_clean_merge(
    stream: DataFrame, state_dir: str, format_rules: DataFrame, variant_rules: DataFrame, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Clean applicant arrivals micro-batch by micro-batch and merge them into
    the cleaned table (see :func:`quarry.plans.cleaning.merge_clean_batch`)."""
    from quarry.operators.cleaning import applicable_format_rules, resolve_variants
    from quarry.plans.cleaning import merge_clean_batch

    formats, finals = applicable_format_rules(stream, format_rules), resolve_variants(stream.sparkSession, variant_rules)

    def merge(batch: DataFrame, batch_id: int) -> None:
        with sized_shuffles(batch):
            merge_clean_batch(batch.sparkSession, batch, state_dir, formats, finals)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _start(writer, trigger)

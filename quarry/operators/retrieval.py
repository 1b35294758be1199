"""Chunk, embed, index, retrieve and answer, as table-to-table operators.

Documents are rows ``(path, text)``; chunks are rows ``(path, chunk_id,
chunk)``; the index is a stored table of chunks with their embeddings, keyed
by path, version of the file (a digest of its bytes) and chunk. Questions are a table too, so one job answers a whole
batch of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import EMBED_DIM, SENTENCE_BREAK, distinct_tokens, lexical_embedding, sentences
from quarry.operators.layout import fan_out, running_before, spread
from quarry.operators.search import nearest, nearest_pairs, squared_distance
from quarry.sources.tables import read_written

CHUNK_SIZE = 1000
INDEX_KEY = ["path", "digest", "chunk_id"]
INDEX_SCHEMA = "path string, digest string, chunk_id int, chunk string, embedding array<float>"


def chunk_text(docs: DataFrame, keys: list[str], text_col: str = "text", size: int = CHUNK_SIZE, out_col: str = "chunk") -> DataFrame:
    """Consecutive ``size``-code-point slices, no overlap, the last one shorter.

    ``(?s).{1,size}`` counts code points (an emoji or a newline is one, a CRLF
    two) and yields nothing for empty text; joining a document's chunks in
    ``chunk_id`` order gives back its text.
    """
    pieces = F.regexp_extract_all(F.col(text_col), F.lit(f"(?s).{{1,{size}}}"), 0)
    exploded = docs.where(F.col(text_col).isNotNull()).select(*keys, F.posexplode(pieces).alias("chunk_id", out_col))
    return exploded.select(*keys, F.col("chunk_id").cast("int").alias("chunk_id"), out_col)


def embed(df: DataFrame, text_col: str, out_col: str = "embedding", dim: int = EMBED_DIM) -> DataFrame:
    """Add the lexical embedding of ``text_col``."""
    return df.withColumn(out_col, lexical_embedding(F.col(text_col), dim))


def index_rows(texts: DataFrame, dim: int = EMBED_DIM) -> DataFrame:
    """``(path, chunk_id, chunk, embedding)`` for extracted texts ``(path, text)``, with
    their ``digest`` where they have one."""
    keys = [c for c in ("path", "digest") if c in texts.columns]
    chunks = chunk_text(spread(texts.where(F.col("text").isNotNull())), keys)
    return embed(spread(chunks), "chunk", "embedding", dim)


def append_to_index(spark: SparkSession, rows: DataFrame, index_path: str) -> DataFrame:
    """Append rows whose path, digest and chunk are not in the stored index yet.

    Existing rows are never replaced, so appending the same batch twice
    changes nothing. Returns the index as stored afterwards.
    """
    fresh = rows.join(read_written(spark, index_path, INDEX_SCHEMA).select(*INDEX_KEY), INDEX_KEY, "left_anti")
    fresh.select("path", "digest", "chunk_id", "chunk", "embedding").write.mode("append").parquet(index_path)
    return read_written(spark, index_path, INDEX_SCHEMA)


def retrieve(index: DataFrame, questions: DataFrame, k: int = 5, dim: int = EMBED_DIM, scope_col: str | None = "about_path") -> DataFrame:
    """``(query_id, rank, path, chunk_id, chunk, distance)``: the ``k`` chunks nearest
    each non-NULL question; a question with a scope path only sees that file's chunks.

    Vectors are searched with the chunks' keys alone; the texts are joined to the hits. Questions
    with equal vectors, whose words are the same, are searched once."""
    keys = ["path", "chunk_id"]
    asked = questions.where(F.col("question").isNotNull())
    scoped = scope_col if scope_col in questions.columns else None
    free = asked.where(F.col(scoped).isNull()) if scoped else asked
    vectors = embed(free.select("query_id", "question"), "question", "vector", dim).select("query_id", "vector").checkpoint()
    leaders = vectors.groupBy("vector").agg(F.min("query_id").alias("leader")).checkpoint()
    found = nearest(leaders, index, k, query_id="leader", item_keys=tuple(keys), item_vector="embedding")
    hits = vectors.join(leaders, "vector").select("query_id", "leader").join(found, "leader").drop("leader")
    if scoped:
        inside = embed(asked.where(F.col(scoped).isNotNull()).select("query_id", "question", F.col(scoped).alias("path")), "question", "vector", dim)
        hits = hits.unionByName(nearest_pairs(inside.join(index.select(*keys, "embedding"), "path"), k, ["query_id"], keys))
    return hits.join(index.select(*keys, "chunk"), keys).select("query_id", "rank", "path", "chunk_id", "chunk", "distance")


def assemble_context(hits: DataFrame, key: str = "query_id", separator: str = ",") -> DataFrame:
    """``(key, context, n_chunks)``: the hits' chunks in rank order joined by ``separator``."""
    ordered = F.array_sort(F.collect_list(F.struct("rank", "chunk")))
    return hits.groupBy(key).agg(
        F.array_join(F.transform(ordered, lambda e: e["chunk"]), separator).alias("context"),
        F.count(F.lit(1)).cast("int").alias("n_chunks"),
    )


PROMPT_HEAD = "Context: "
PROMPT_MIDDLE = " Question: "
PROMPT_TAIL = " Answer:"


def build_prompts(hits: DataFrame, questions: DataFrame, max_chars: int = 2000) -> DataFrame:
    """One prompt per hit: ``Context: <chunk> Question: <question> Answer:``.

    When the prompt would pass ``max_chars`` code points, the chunk is cut
    from its end just enough to fit; the question is never cut, so a question
    too long for the budget gets an empty context and an over-long prompt.
    """
    joined = hits.join(questions.select("query_id", "question"), "query_id")
    fixed = F.length(F.lit(PROMPT_HEAD + PROMPT_MIDDLE + PROMPT_TAIL)) + F.length("question")
    room = F.greatest(F.lit(max_chars) - fixed, F.lit(0))
    kept = F.substring(F.col("chunk"), F.lit(1), F.least(room, F.length("chunk")))
    prompt = F.concat(F.lit(PROMPT_HEAD), kept, F.lit(PROMPT_MIDDLE), F.col("question"), F.lit(PROMPT_TAIL))
    return joined.select("query_id", "rank", prompt.alias("prompt"), F.length(kept).cast("int").alias("context_chars"))


def best_sentence(chunk: Column, q_tokens: Column) -> Column:
    """The sentence of one chunk that shares the most distinct tokens with a question, given by
    its distinct tokens, ties to the earliest: ``shared``, their number, and ``sentence``."""
    scored = F.transform(
        sentences(chunk),
        lambda s, i: F.struct(F.size(F.array_intersect(distinct_tokens(s), q_tokens)).alias("shared"), (-i).alias("order"), s.alias("sentence")),
    )
    return F.array_max(scored)


def answer_rows(hits: DataFrame, questions: DataFrame) -> DataFrame:
    """``(query_id, rank, path, chunk_id, answer, score)``: the token-overlap reader's answer
    from each hit. Columns that ``hits`` lacks are left out.

    The answer is the :func:`best_sentence`; score is shared / distinct question
    tokens. No shared token, or a question without tokens, gives (NULL, 0)."""
    # A question's tokens are found once, before the join, and not again for each sentence.
    joined = fan_out(hits.join(questions.select("query_id", distinct_tokens(F.col("question")).alias("asked")), "query_id"))
    kept = [c for c in ("query_id", "rank", "path", "chunk_id") if c in hits.columns]
    # A column of its own, so that a chunk is read once for both answer and score.
    read = joined.select(*kept, F.size("asked").alias("n_asked"), best_sentence(F.col("chunk"), F.col("asked")).alias("best"))
    usable = (F.col("n_asked") > 0) & (F.col("best.shared") > 0)
    score = F.when(usable, F.col("best.shared") / F.col("n_asked")).otherwise(F.lit(0.0)).cast("double")
    return read.select(*kept, F.when(usable, F.col("best.sentence")).alias("answer"), score.alias("score"))


def extract_answers(hits: DataFrame, questions: DataFrame) -> DataFrame:
    """``(query_id, rank, answer, score)`` per hit with the token-overlap reader."""
    return answer_rows(hits, questions).select("query_id", "rank", "answer", "score")


def conversation_context(sessions: DataFrame, base: str = "") -> DataFrame:
    """``(session_id, context, n_turns)``: ``base`` followed, turn by turn, by the
    agent text then the assistant text. Repeated log rows count once."""
    logged = sessions.dropDuplicates(["session_id", "turn", "role"])
    role_order = F.when(F.col("role") == "agent", 0).when(F.col("role") == "assistant", 1)
    parts = F.when(role_order.isNotNull(), F.struct(F.col("turn"), role_order.alias("r"), F.col("text")))
    grouped = logged.groupBy("session_id").agg(
        F.array_sort(F.collect_list(parts)).alias("parts"),
        F.count_distinct("turn").cast("int").alias("n_turns"),
    )
    context = F.concat(F.lit(base), F.array_join(F.transform("parts", lambda p: F.coalesce(p["text"], F.lit(""))), ""))
    return grouped.select("session_id", context.alias("context"), "n_turns")


def session_grounded_hits(sessions: DataFrame, k: int = 5, base: str = "", size: int = CHUNK_SIZE, dim: int = EMBED_DIM) -> DataFrame:
    """For each user turn, the ``k`` chunks nearest its text among the chunks of
    the context its session had built before that turn.

    The context before turn t is a prefix of the session's whole context, so
    its chunks are the whole context's first ``floor(L / size)`` chunks plus,
    when ``L`` is not a multiple of ``size``, one partial chunk. The whole
    context is chunked and embedded once per session; each user turn adds at
    most one partial chunk of its own. Returns ``(session_id, turn, rank,
    chunk_id, chunk, distance)``.
    """
    logged = sessions.dropDuplicates(["session_id", "turn", "role"])
    role_order = F.when(F.col("role") == "user", -1).when(F.col("role") == "agent", 0).when(F.col("role") == "assistant", 1)
    ordered = logged.select("session_id", "turn", "role", "text", role_order.alias("r")).where(F.col("r").isNotNull())
    contributes = F.when(F.col("r") >= 0, F.length(F.coalesce("text", F.lit("")))).otherwise(0)
    block = F.floor(F.col("turn") / 1024)
    prefix = running_before(ordered, "session_id", ["turn", "r"], block, contributes, "sum", "_before").withColumn(
        "L", F.coalesce(F.col("_before"), F.lit(0)) + F.length(F.lit(base))
    )
    users = prefix.where(F.col("role") == "user").select(
        "session_id", "turn", F.col("text").alias("question"), F.col("L").cast("long").alias("L")
    ).where(F.col("L") > 0)
    whole = conversation_context(sessions, base).select("session_id", "context")
    full_chunks = embed(spread(chunk_text(whole, ["session_id"], "context", size)), "chunk", "embedding", dim).checkpoint()
    asked = embed(users, "question", "vector", dim).withColumn("qid", F.concat_ws(":", "session_id", "turn")).withColumn(
        "limit", F.floor(F.col("L") / size).cast("long")
    )
    earlier = asked.select("qid", "session_id", "vector", "limit").join(full_chunks, "session_id").where(F.col("chunk_id") < F.col("limit"))
    shared = nearest_pairs(earlier, k, ["qid", "session_id"], ["chunk_id"])
    shared = shared.join(full_chunks.select("session_id", "chunk_id", "chunk"), ["session_id", "chunk_id"]).select("qid", "chunk_id", "chunk", "distance")
    partial_len = (F.col("L") % size).cast("int")
    partial = (
        asked.where(partial_len > 0)
        .join(whole, "session_id")
        .select(
            "qid",
            F.col("limit").cast("int").alias("chunk_id"),
            F.substring(F.col("context"), (F.col("limit") * size + 1).cast("int"), partial_len).alias("chunk"),
            "vector",
        )
    )
    partial = embed(partial, "chunk", "embedding", dim).select("qid", "chunk_id", "chunk", squared_distance(F.col("vector"), F.col("embedding")).alias("distance"))
    hits = shared.unionByName(partial)
    order = Window.partitionBy("qid").orderBy(F.col("distance").asc(), F.col("chunk_id").asc())
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    keys = asked.select("qid", "session_id", "turn")
    return ranked.join(keys, "qid").select(
        "session_id", F.col("turn").cast("int").alias("turn"), F.col("rank").cast("int").alias("rank"), F.col("chunk_id").cast("int").alias("chunk_id"), "chunk", "distance"
    )

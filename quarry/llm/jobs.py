"""The operators applied to the tables of a data folder, with a digest of each result."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import encode_documents, read_ranks
from quarry.llm.chat import read_back, training_examples
from quarry.llm.factors import drop_copied_passages
from quarry.llm.language import fit_languages, language_of
from quarry.llm.lexical import best_documents
from quarry.llm.lines import drop_shared_lines
from quarry.llm.mixing import sample_by_targets, word_topic
from quarry.llm.personal import KINDS, personal_spans
from quarry.llm.prefixes import conversation_trie
from quarry.llm.quality import judge, text_statistics
from quarry.llm.repeats import remove_repeats
from quarry.llm.simhash import near_duplicates
from quarry.llm.topk import top_matches
from quarry.sources.tables import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the bytes of any 100-byte passage that starts earlier."""
    return remove_repeats(read_table(spark, data_dir, "documents"), window=100, keep_text=False)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document; fingerprints link at two bits or fewer."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Training examples of all conversations, read back and digested per conversation."""
    found = read_back(training_examples(turns))
    joined = lambda parts: F.array_join(parts, "")
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(joined(lines), 256).alias("turns_sha256"),
        F.length(joined("replies")).cast("long").alias("loss_chars"),
        F.sha2(joined("replies"), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def trie_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix trie, each with a digest of the ids that end there."""
    nodes, ends = conversation_trie(turns, conversations)
    ordered = ends.repartition("node").sortWithinPartitions("node", F.get("conv_ids", F.lit(0)))
    digests = ordered.mapInArrow(_digest_ids, "node binary, ends_sha256 string")
    return nodes.join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of rows of a node, fed row by row, so that no node is held whole."""
    row = lambda: pa.RecordBatch.from_pydict({"node": pa.array([current], pa.binary()), "ends_sha256": [digest.hexdigest()]})
    current, digest = None, None
    for batch in batches:
        for node, ids in zip(batch["node"].to_pylist(), batch["conv_ids"]):
            text = ",".join(map(str, ids.as_py())).encode()
            if node == current:
                digest.update(b"," + text)
                continue
            if digest:
                yield row()
            current, digest = node, hashlib.sha256(text)
    if digest:
        yield row()


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that at least ten documents hold."""
    cut = drop_shared_lines(read_table(spark, data_dir, "documents"), min_docs=10, min_chars=1)
    return cut.select("doc.doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("doc.text", 256).alias("kept_sha256"))


def byte_pair_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document.

    ``tokenizers`` is the folder of the rank file, TOKENIZER_DIR unless given."""
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS))
    found = encode_documents(read_table(spark, data_dir, "documents"), ranks, decode=True)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products for every hundredth vector, among all others."""
    return top_matches(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the words of any 13-word passage that an earlier document holds."""
    return drop_copied_passages(read_table(spark, data_dir, "documents"), window=13, keep_text=False)


def matching_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=10)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document. A fifth of the documents, by a checksum of
    their id, is held out of training; so are documents without id."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    model = fit_languages(docs.where(~held_out))
    found = language_of(docs, F.col("text"), model)
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    found = judge(text_statistics(read_table(spark, data_dir, "documents"), keep=["doc_id", "lang", "source"]))
    return found.select("doc.doc_id", "stats.*", "base_failed", "kept")


def target_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling probability and draw of every document, for tempered shares of source, language
    and topic, with the target and expected share of its value in each."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    found = mix_documents(docs)
    shares = [F.col(f"shares.{m}.{part}").alias(f"{m}_{part}") for m in ("source", "language", "topic") for part in ("target", "expected")]
    return found.select("doc.doc_id", "doc.source", "doc.lang", F.col("margins.topic").substr(2, 10).cast("int").alias("topic"), "tokens", "probability", "sampled", *shares)


def mix_documents(docs: DataFrame) -> DataFrame:
    """:func:`sample_by_targets` for documents with text, source and lang; a token is four bytes of text."""
    margins = {"source": F.col("source"), "language": F.col("lang"), "topic": word_topic("text")}
    return sample_by_targets(docs, margins, F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_spans(read_table(spark, data_dir, "documents"))
    name = lambda s: F.concat_ws(":", F.get(F.array(*map(F.lit, KINDS)), s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
    listed = lambda c: F.array_join(F.transform(c, name), ",")
    of_kind = lambda k: F.filter("checked", lambda s: s["kind"] == k)
    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("checked"), 256).alias("base_sha256"), listed("spans").alias("spans"))

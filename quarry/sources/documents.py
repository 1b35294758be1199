"""Document files to text, one row per file, with an error column instead of failures."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NOT_UTF8 = "content is not valid UTF-8 text"


def read_document_files(spark: SparkSession, path_glob: str, recursive: bool = True) -> DataFrame:
    """Files as ``(path, content, modified_at, size_bytes)`` via the binary file source."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower()).load(path_glob)
    return files.select(
        "path", "content", F.col("modificationTime").alias("modified_at"), F.col("length").alias("size_bytes")
    )


def extract_text(files: DataFrame, extractor: Callable[[str, bytes], str] | None = None, keep: tuple = ()) -> DataFrame:
    """``(path, text, error)`` per file, then the columns named in ``keep``.

    By default the bytes are decoded as UTF-8 unchanged (byte-order mark,
    carriage returns and all); invalid bytes give a NULL text and an error.
    A caller-supplied ``extractor(path, content) -> str`` (a PDF reader, for
    instance) runs in Arrow batches on the executors instead; an exception
    for one file becomes that file's error and never fails the job.
    """
    if extractor is None:
        text = F.try_validate_utf8(F.col("content").cast("string"))
        return files.select(
            "path",
            text.alias("text"),
            F.when(text.isNull(), F.lit(NOT_UTF8)).alias("error"),
            *keep,
        )

    def run(batches):
        for batch in batches:
            texts, errors = [], []
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    texts.append(extractor(path, bytes(content)))
                    errors.append(None)
                except Exception as exc:
                    texts.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}" or "extraction failed")
            yield pd.DataFrame({"path": batch["path"], "text": texts, "error": errors} | {c: batch[c] for c in keep})

    kept = "".join(f", {c} {files.schema[c].dataType.simpleString()}" for c in keep)
    return files.select("path", "content", *keep).mapInPandas(run, "path string, text string, error string" + kept)

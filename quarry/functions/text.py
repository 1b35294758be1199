"""Tokens, sentences and the offline lexical embedding.

Tokens are maximal runs of Unicode letters or digits in the lower-cased text.
The lexical embedding hashes each token into one of ``dim`` buckets with MD5,
counts tokens per bucket and scales the vector to unit length. It is
reproducible anywhere (SQL engines included) and needs no model download;
being lexical, it will not match a neural sentence model's neighbours.
"""

from __future__ import annotations

import hashlib
import sys

import numpy as np
import pandas as pd
import regex
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Functions here run inside Python workers; ship them by value so workers
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKEN_PATTERN = r"[\p{L}\p{N}]+"
EMBED_DIM = 384
# Sentence ends: after ".", "!" or "?" followed by white space, and every line break.
SENTENCE_BREAK = r"(?<=[.!?])\s+|\r\n|\r|\n"

_TOKEN_RE = regex.compile(TOKEN_PATTERN)


def tokens(text: Column) -> Column:
    """Lower-cased runs of letters or digits, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def distinct_tokens(text: Column) -> Column:
    return F.array_distinct(tokens(text))


def sentences(text: Column) -> Column:
    """Trimmed, non-empty sentences in order."""
    pieces = F.split(text, SENTENCE_BREAK)
    trimmed = F.transform(pieces, lambda s: F.regexp_replace(s, r"^\s+|\s+$", ""))
    return F.filter(trimmed, lambda s: s != "")


def token_bucket(token: str, dim: int = EMBED_DIM) -> int:
    return int(hashlib.md5(token.encode("utf-8")).hexdigest()[:8], 16) % dim


def embed_one(text: str | None, dim: int = EMBED_DIM, cache: dict | None = None) -> np.ndarray | None:
    """The lexical vector of one text; no tokens gives zeros, None gives None."""
    if text is None:
        return None
    cache = {} if cache is None else cache
    vector = np.zeros(dim, dtype=np.float64)
    for token in _TOKEN_RE.findall(text.lower()):
        bucket = cache.get(token)
        if bucket is None:
            bucket = token_bucket(token, dim)
            cache[token] = bucket
        vector[bucket] += 1.0
    norm = float(np.sqrt(np.dot(vector, vector)))
    if norm > 0:
        vector /= norm
    return vector.astype(np.float32)


def lexical_embedding(text: Column, dim: int = EMBED_DIM) -> Column:
    """``array<float>`` of length ``dim``: token counts per MD5 bucket, unit length.

    Runs as an Arrow-batched pandas function; token-to-bucket hashes are cached
    per batch because tokens repeat heavily.
    """

    @pandas_udf(T.ArrayType(T.FloatType()))
    def embed(texts: pd.Series) -> pd.Series:
        cache: dict[str, int] = {}
        return pd.Series([embed_one(t, dim, cache) for t in texts], dtype=object)

    return embed(text)

"""A seeded hold-out split that depends only on the key, never on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_bucket(key: Column, seed: int = 42) -> Column:
    """0..99 from the first 8 hex digits of ``md5('<seed>:<key>')``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def split_label(key: Column, seed: int = 42, test_percent: int = 20) -> Column:
    """``'test'`` for about ``test_percent`` percent of keys, else ``'train'``.

    Every row with the same key lands on the same side, so repeated rows and
    re-deliveries never leak from train to test.
    """
    return F.when(split_bucket(key, seed) < test_percent, F.lit("test")).otherwise(F.lit("train"))


def is_test(key: Column, seed: int = 42, test_percent: int = 20) -> Column:
    return split_bucket(key, seed) < test_percent

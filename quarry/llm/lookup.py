"""Joining rows with facts about their groups, whatever share of the rows one group holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_small(table: DataFrame, most_bytes: int = 32 << 20) -> bool:
    """Whether the rows of ``table``, written as text, take at most ``most_bytes``."""
    return (table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0) <= most_bytes


def with_facts(rows: DataFrame, facts: DataFrame, keys: list[str], small: bool, salt: Column, how: str = "left", salts: int = 64) -> DataFrame:
    """``rows`` joined with ``facts``, which has one row for each value of ``keys``.

    ``small`` facts (see :func:`is_small`) are sent to all tasks. Others are repeated for
    each of ``salts`` parts, into which ``salt``, an integer that differs among the rows
    of a group, deals the rows, so that no task receives a whole large group.
    """
    if small:
        return rows.join(F.broadcast(facts), keys, how)
    dealt = rows.withColumn("_salt", F.pmod(salt, F.lit(salts)).cast("int"))
    copies = facts.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return dealt.join(copies, [*keys, "_salt"], how).drop("_salt")

"""Sampling documents so that their tokens follow target shares.

The tokens of all documents are counted by source, language and topic. Iterative
proportional fitting then weighs the cells of that table until the sums over each
of the three match their targets. A document is sampled with the probability that
its cell's weight calls for.

Everything runs as built-in expressions and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.lookup import is_small, with_facts


def word_topic(text: str, topics: int = 8, min_letters: int = 6) -> Column:
    """A coarse topic from 0: the bucket of the least hash among the longer words, so
    texts share a topic as often as they share vocabulary. -1 without longer words."""
    longer = F.filter(F.split(F.lower(text), "[^\\p{L}]+"), lambda w: F.length(w) >= min_letters)
    least = F.array_min(F.transform(longer, lambda w: F.xxhash64(w)))
    return F.coalesce(F.pmod(least, F.lit(topics)), F.lit(-1)).cast("int")


def sample_by_targets(
    docs: DataFrame, margins: dict[str, Column], tokens: Column, share: float = 0.8, temper: float = 0.7, seed: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc`` (a struct of all columns), ``margins`` (a struct), ``tokens``,
    ``probability``, ``sampled`` and ``shares`` for every document.

    ``margins`` names the columns whose shares are set; a null is a value of its own.
    The target share of a value is its share of tokens to the power ``temper``, so
    small ones gain. ``share`` is the part of all tokens to expect in the sample. As no
    document is drawn twice, a large sample can't hold every target: ``shares`` has, for
    the document's value in each margin, the ``target`` and the ``expected`` share. The
    draw hashes id, text and ``seed``, so it is the same in each run, and equal rows
    share their fate. Documents without tokens are never drawn.
    """
    names = list(margins)
    keys = [F.coalesce(F.concat(F.lit("="), margins[m].cast("string")), F.lit("")).alias(m) for m in names]
    draw = F.pmod(F.xxhash64(F.col(f"`{id_column}`"), F.col(f"`{text_column}`"), F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.struct(*keys).alias("margins"), tokens.cast("long").alias("tokens"), draw.alias("draw"))
    cells = rows.groupBy("margins").agg(F.sum("tokens").alias("total")).where("total > 0").checkpoint()
    scaled = _probabilities(fit_margins(cells, names, temper, share), names, share).checkpoint()
    joined = with_facts(rows, scaled, ["margins"], is_small(scaled), F.xxhash64("draw")).withColumn("probability", F.coalesce("probability", F.lit(0.0)))
    return joined.select("doc", "margins", "tokens", "probability", (F.col("draw") < F.col("probability")).alias("sampled"), "shares")


def fit_margins(cells: DataFrame, names: list[str], temper: float, share: float = 1e-9, tolerance: float = 1e-3) -> DataFrame:
    """``cells`` with a ``weight`` and the target of each margin. The sums of weights over
    each margin match the targets to within ``tolerance`` of every target.

    No cell weighs more than all its tokens do in a sample of ``share`` of the tokens; the
    other cells of a margin value make up for it. Ends early when a round brings little
    gain, as where the targets can't all hold."""
    most = F.col("total") / (share * (cells.agg(F.sum("total")).first()[0] or 1))
    out = cells.withColumn("weight", F.col("total").cast("double"))
    for name in names:
        shares = cells.groupBy(F.col(f"margins.{name}").alias("value")).agg(F.pow(F.sum("total"), F.lit(temper)).alias("part"))
        whole = shares.agg(F.sum("part")).first()[0] or 1.0
        out = out.join(shares.select(F.col("value"), (F.col("part") / whole).alias(f"{name}_target")), F.col(f"margins.{name}") == F.col("value")).drop("value")
    out, before = out.checkpoint(), float("inf")
    while True:
        for name in names:
            held = F.sum("weight").over(Window.partitionBy(f"margins.{name}"))
            out = out.withColumn("weight", F.least(most, F.col("weight") * F.col(f"{name}_target") / held))
        out = out.checkpoint()
        off = [F.abs(F.sum("weight").over(Window.partitionBy(f"margins.{m}")) / F.col(f"{m}_target") - 1) for m in names]
        worst = out.select(F.greatest(F.lit(0.0), *off).alias("off")).agg(F.max("off")).first()[0] or 0.0
        if worst < tolerance or worst >= 0.95 * before:
            return out
        before = worst


def _probabilities(weights: DataFrame, names: list[str], share: float) -> DataFrame:
    """``margins``, ``probability`` and ``shares``: weights per token, scaled so that the expected
    sample holds ``share`` of all tokens, as far as probabilities up to 1 allow."""
    ratio = F.col("weight") / F.col("total")
    total, scale = weights.agg(F.sum("total"), F.sum("total") / F.sum("weight")).first()
    scale, expected = (scale or 1.0) * share, 1.0
    while total:
        chance = F.least(F.lit(1.0), ratio * scale)
        expected, room = weights.agg(F.sum(F.col("total") * chance), F.sum(F.when(chance < 1, F.col("total") * chance))).first()
        missing = share * total - expected
        if not room or missing <= 1e-4 * total:
            break
        scale *= 1 + missing / room
    chosen = weights.withColumn("probability", F.least(F.lit(1.0), ratio * scale))
    held = lambda m: F.sum(F.col("total") * F.col("probability")).over(Window.partitionBy(f"margins.{m}")) / expected
    shares = [F.struct(F.col(f"{m}_target").alias("target"), held(m).alias("expected")).alias(m) for m in names]
    return chosen.select("margins", "probability", F.struct(*shares).alias("shares"))

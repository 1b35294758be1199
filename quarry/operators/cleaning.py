"""Cleaning: missing values, duplicates, formats and variant spellings.

Rules arrive as tables. Format rules ``(column_name, format_name)`` matter only
where they name a column of the data and a known format, so at most a few per
column are read and turned into native column expressions. Variant rules
``(rule_id, column_name, canonical, variant)`` may be many: they stay a table,
which is joined to the values.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import formats
from quarry.functions.columns import FRACTIONAL_TYPES, NUMERIC_TYPES, as_text, quoted
from quarry.operators.layout import cut_lineage, sized_shuffles, spread
from quarry.session import fresh_path


def fill_missing(df: DataFrame, values: dict | None = None) -> DataFrame:
    """Missing values become a zero of the column's type.

    NULL or NaN in numeric columns becomes 0, NULL strings become ``'0'``, NULL
    booleans become false; dates, timestamps and other types stay as they are.
    ``values`` overrides the fill value per column.
    """
    values = values or {}
    replaced = {}
    for f in df.schema.fields:
        c = quoted(f.name)
        if f.name in values:
            fill = F.lit(values[f.name]).cast(f.dataType)
        elif isinstance(f.dataType, NUMERIC_TYPES):
            fill = F.lit(0).cast(f.dataType)
        elif isinstance(f.dataType, T.StringType):
            fill = F.lit("0")
        elif isinstance(f.dataType, T.BooleanType):
            fill = F.lit(False)
        else:
            continue
        gone = c.isNull() | F.isnan(c) if isinstance(f.dataType, FRACTIONAL_TYPES) else c.isNull()
        replaced[f.name] = F.when(gone, fill).otherwise(c)
    return df.withColumns(replaced) if replaced else df


def drop_duplicates(df: DataFrame) -> DataFrame:
    """One row per distinct row; NULL equals NULL and NaN equals NaN.

    A hash aggregate over all columns with a map-side partial step, so copies
    of a hot row collapse before the shuffle.
    """
    return df.dropDuplicates()


def latest_records(df: DataFrame, key: str, version: str) -> DataFrame:
    """The record of each ``key`` with the latest ``version``, as a whole; records equal in both are copies."""
    whole = F.struct(*[quoted(c) for c in df.columns])
    return df.groupBy(quoted(key)).agg(F.max_by(whole, quoted(version)).alias("_latest")).select("_latest.*")


def clean_data(df: DataFrame, values: dict | None = None) -> DataFrame:
    """Fill, then dedupe: rows differing only in missing versus zero merge."""
    return drop_duplicates(fill_missing(df, values))


def distinct_rewrites(df: DataFrame, column: str, rewrite, out_name: str) -> DataFrame:
    """Each distinct value of a column (NULL once) beside its rewritten form."""
    values = df.select(quoted(column).alias(column)).distinct()
    return values.select(quoted(column), rewrite(quoted(column)).alias(out_name))


# ---------------------------------------------------------------- format rules


def applicable_format_rules(df: DataFrame, rules: DataFrame | list) -> list[tuple[str, str]]:
    """Rules naming an existing column and a known format, in column order."""
    if isinstance(rules, DataFrame):
        named = F.col("column_name").isin(df.columns) & F.col("format_name").isin(list(formats.STANDARDIZERS))
        rules = rules.where(named).select("column_name", "format_name").distinct().collect()
    known = {(c, f) for c, f in rules if c in df.columns and f in formats.STANDARDIZERS}
    return [(c, f) for c in df.columns for (rc, f) in sorted(known) if rc == c]


def guard_columns(pairs: list[tuple[str, str]], schema: T.StructType | None = None) -> list[Column]:
    """One ``bool_or`` per rule: does any value of the column, as text, look like the format?"""
    def text(c: str) -> Column:
        return as_text(quoted(c), schema[c].dataType) if schema is not None else quoted(c).cast("string")

    return [
        F.coalesce(F.bool_or(formats.GUARDS[f](text(c))), F.lit(False)).alias(f"g{i}")
        for i, (c, f) in enumerate(pairs)
    ]


def format_guards(df: DataFrame, rules: DataFrame | list) -> DataFrame:
    """``(column_name, format_name, guard)`` per applicable rule, from one aggregate pass."""
    pairs = applicable_format_rules(df, rules)
    schema = "column_name string, format_name string, guard boolean"
    if not pairs:
        return df.sparkSession.createDataFrame([], schema)
    one_row = spread(df.select(*[quoted(c) for c in dict.fromkeys(c for c, _ in pairs)])).agg(*guard_columns(pairs, df.schema))
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.lit(f).alias("format_name"), F.col(f"g{i}").alias("guard"))
        for i, (c, f) in enumerate(pairs)
    ]
    return one_row.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def evaluate_guards(df: DataFrame, pairs: list[tuple[str, str]]) -> dict[tuple[str, str], bool]:
    """Guards as Python booleans (one aggregate job, one small row back)."""
    if not pairs:
        return {}
    row = spread(df.select(*[quoted(c) for c in dict.fromkeys(c for c, _ in pairs)])).agg(*guard_columns(pairs, df.schema)).collect()[0]
    return {pair: bool(row[f"g{i}"]) for i, pair in enumerate(pairs)}


def standardize_with(df: DataFrame, active: list[tuple[str, str]]) -> DataFrame:
    """Rewrite each (column, format) in ``active``; non-string columns keep their type."""
    rewrites = {}
    for c, f in active:
        data_type = df.schema[c].dataType
        rewritten = formats.STANDARDIZERS[f](as_text(quoted(c), data_type))
        rewrites[c] = rewritten if isinstance(data_type, T.StringType) else rewritten.try_cast(data_type)
    return df.withColumns(rewrites) if rewrites else df


def standardize_columns(df: DataFrame, rules: DataFrame | list, guards_over: DataFrame | None = None) -> DataFrame:
    """Apply format rules to whole columns, each only when its guard holds.

    Guards are decided over ``guards_over`` (default: ``df`` itself). Unknown
    columns and formats are skipped; other columns are untouched.
    """
    pairs = applicable_format_rules(df, rules)
    guards = evaluate_guards(guards_over if guards_over is not None else df, pairs)
    return standardize_with(df, [p for p in pairs if guards[p]])


# ---------------------------------------------------------------- variant rules


RULES_SCHEMA = "rule_id bigint, column_name string, canonical string, variant string"


# Rule tables up to this size are resolved on the driver, larger ones by joins.
FEW_RULES = 10_000


def _final_values(rules: list) -> dict[tuple[str, str], str]:
    """Each column's variants with their value after all rules.

    Read from the last rule to the first, a variant ends where its canonical value
    ends under the later rules, so one pass follows every chain."""
    finals: dict[tuple[str, str], str] = {}
    for _, column, variant, canonical in sorted(rules, reverse=True):
        finals[column, variant] = finals.get((column, canonical), canonical)
    return finals


def _linked_values(rules: DataFrame) -> DataFrame:
    """:func:`_final_values` for any number of rules.

    An ordered join finds the rule that takes over where each one ends: the first
    later rule whose variant is its canonical value. Then every rule jumps to where its successor
    leads, so the steps left halve each time and a chain of n rules takes log2(n) rounds.
    """
    order = F.struct("rule_id", "variant", "canonical")
    rules = rules.distinct().withColumn("rule", F.monotonically_increasing_id()).checkpoint()
    offers = rules.select("column_name", F.col("variant").alias("value"), order.alias("order"), F.col("rule").alias("offer"), F.lit(None).cast("long").alias("ask"))
    # Most canonical values are no rule's variant: their rules end there and need no place in the order.
    asks = rules.select("column_name", F.col("canonical").alias("value"), order.alias("order"), F.lit(None).cast("long").alias("offer"), F.col("rule").alias("ask"))
    asks = asks.join(offers.select("column_name", "value").distinct(), ["column_name", "value"], "left_semi")
    # A rule whose variant is also its canonical value asks and offers at one place: asking comes first, so it never follows itself.
    later_first = [F.desc("order"), F.desc(F.col("ask").isNotNull())]
    later = Window.partitionBy("column_name", "value").orderBy(*later_first).rowsBetween(Window.unboundedPreceding, -1)
    following = offers.unionByName(asks).withColumn("next", F.last("offer", ignorenulls=True).over(later)).where(F.col("ask").isNotNull()).select(F.col("ask").alias("rule"), "next")
    jumps = rules.join(following, "rule", "left").select("rule", "next", F.col("canonical").alias("final")).checkpoint()
    while not jumps.where(F.col("next").isNotNull()).isEmpty():
        there = jumps.select(F.col("rule").alias("next"), F.col("next").alias("further"), F.col("final").alias("end"))
        jumps = jumps.join(there, "next", "left").select("rule", F.col("further").alias("next"), F.coalesce("end", "final").alias("final")).checkpoint()
    first = rules.groupBy("column_name", "variant").agg(F.min_by("rule", order).alias("rule"))
    return first.join(jumps, "rule").select("column_name", "variant", "final")


def resolve_variants(spark: SparkSession, rules: DataFrame | list) -> DataFrame:
    """``(column_name, variant, final)``: each variant's value after all rules in ``rule_id`` order.

    A value only changes when it equals some rule's variant, so resolving the
    variants resolves every value, and chains (a to b, then b to c) end at c.
    Rules without a variant or a canonical value are ignored. The result is kept,
    so that every use of it reads the same rows.
    """
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(rules, RULES_SCHEMA)
    number = F.coalesce(F.col("rule_id").cast("long"), F.lit(-(2**63))).alias("rule_id")
    whole = rules.dropna(subset=["column_name", "canonical", "variant"]).select(number, "column_name", "variant", "canonical")
    few = whole.limit(FEW_RULES + 1).collect()
    if len(few) > FEW_RULES:
        return cut_lineage(_linked_values(whole))
    # So few rules go to all tasks: Spark cannot tell their size and would shuffle whole rows of the data to them.
    return F.broadcast(spark.createDataFrame([(*key, final) for key, final in _final_values(few).items()], "column_name string, variant string, final string"))


def _columns_with_rules(df: DataFrame, finals: DataFrame) -> list[str]:
    rows = finals.where(F.col("column_name").isin(df.columns)).select("column_name").distinct().collect()
    named = {r["column_name"] for r in rows}
    return [c for c in df.columns if c in named]


def apply_variants(df: DataFrame, finals: DataFrame) -> DataFrame:
    """Replace whole values by those of :func:`resolve_variants`, one join for each text column with rules.

    Up to ``FEW_RULES`` rules are broadcast; Spark shuffles both sides where many more are too large for that."""
    order = df.columns
    for c in _columns_with_rules(df, finals):
        if isinstance(df.schema[c].dataType, T.StringType):
            rules = finals.where(F.col("column_name") == c).select(F.col("variant").alias("_variant"), F.col("final").alias("_final"))
            df = df.join(rules, quoted(c) == F.col("_variant"), "left").withColumn(c, F.coalesce(F.col("_final"), quoted(c))).drop("_variant", "_final")
    return df.select(*[quoted(c) for c in order])


def canonicalize(df: DataFrame, rules: DataFrame | list) -> DataFrame:
    """Replace whole values by their canonical spelling; columns not in ``df`` are ignored."""
    return apply_variants(df, resolve_variants(df.sparkSession, rules))


def canonicalize_values(df: DataFrame, rules: DataFrame | list) -> DataFrame:
    """``(column_name, value, canonical_value)`` for every distinct value (NULL once)
    of each column named by the rules."""
    finals = resolve_variants(df.sparkSession, rules)
    columns = _columns_with_rules(df, finals)
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, value string, canonical_value string")
    entries = [F.struct(F.lit(c).alias("column_name"), quoted(c).cast("string").alias("value")) for c in columns]
    values = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*").distinct()
    joined = values.join(finals.withColumnRenamed("variant", "value"), ["column_name", "value"], "left")
    return joined.select("column_name", "value", F.coalesce("final", "value").alias("canonical_value"))


# ---------------------------------------------------------------- suggestions

SUGGEST_ORDER = [formats.PHONE_FORMAT, formats.EMAIL_FORMAT, formats.DATE_FORMAT]


def suggest_standards(df: DataFrame, min_share: float = 0.5) -> DataFrame:
    """String columns whose non-NULL values mostly are phones, emails or dates.

    The string cells are exploded into one ``(column_name, value)`` row each
    and grouped by column, so one small aggregate computes, per column and
    format, the share of non-NULL values that fully match; the best format
    wins (ties in the order phone, email, date) when its share is at least
    ``min_share``.
    """
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    schema = "column_name string, format_name string, share double"
    if not strings:
        return df.sparkSession.createDataFrame([], schema)
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), quoted(c).alias("v")) for c in strings]))
    values = spread(df.select(*[quoted(c) for c in strings])).select(cells.alias("c")).select("c.*").where(F.col("v").isNotNull())
    shares = values.groupBy("column_name").agg(
        *[F.avg(formats.DETECTORS[fmt](F.col("v")).cast("double")).alias(f"s{j}") for j, fmt in enumerate(SUGGEST_ORDER)]
    )
    entries = [
        F.struct(F.lit(fmt).alias("format_name"), F.col(f"s{j}").alias("share"), F.lit(j).alias("preference"))
        for j, fmt in enumerate(SUGGEST_ORDER)
    ]
    best = shares.select("column_name", F.array_max(F.array(*[
        F.struct(e["share"].alias("share"), (-e["preference"]).alias("order"), e["format_name"].alias("format_name")) for e in entries
    ])).alias("b"))
    return best.where(F.col("b.share") >= min_share).select("column_name", "b.format_name", "b.share")


def variant_key(value: Column) -> Column:
    """Lower-case letters and digits only, with one trailing ``inc`` removed."""
    compact = F.regexp_replace(F.lower(value), r"[^\p{L}\p{N}]", "")
    return F.regexp_replace(compact, "inc$", "")


def _one_deletion(key: Column) -> Column:
    """Every string made from ``key`` by deleting one character (the empty key gives itself)."""
    positions = F.sequence(F.lit(1), F.greatest(F.length(key), F.lit(1)))
    return F.transform(positions, lambda i: F.concat(F.substring(key, 1, i - 1), F.substring(key, i + 1, F.length(key))))


def _deletion_neighbourhood(key: Column, depth: int) -> Column:
    """The key and every string made from it by deleting up to ``depth`` characters."""
    keys = F.array(key)
    for _ in range(depth):
        keys = F.array_distinct(F.flatten(F.transform(keys, lambda k: F.array_union(F.array(k), _one_deletion(k)))))
    return keys


def suggest_variants(df: DataFrame, column: str, max_distance: int = 1) -> DataFrame:
    """``(variant, canonical)``: values pointing at the most frequent spelling among
    themselves and their neighbours (keys equal or within ``max_distance`` edits).

    Only the most frequent spelling of each key can be chosen, so keys are paired
    instead of values. Candidate pairs come from an equi-join on shared
    deletion-neighbourhood strings, which finds every pair within the distance without
    comparing all pairs; each candidate is then checked with ``levenshtein``.
    """
    if max_distance < 0:
        raise ValueError("max_distance must be non-negative")
    counts = (
        df.where(quoted(column).isNotNull())
        .groupBy(quoted(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("key", variant_key(F.col("value")))
    )
    # the least of (-count, spelling) is the most frequent spelling, ties to the first in order
    keys = counts.groupBy("key").agg(F.min(F.struct((-F.col("n")).alias("rank"), "value")).alias("top"))
    probes = keys.select("key", "top", F.explode(_deletion_neighbourhood(F.col("key"), max_distance)).alias("probe"))
    others = probes.select(F.col("key").alias("near"), F.col("top").alias("near_top"), "probe")
    best = (
        probes.join(others, "probe")
        .where(F.levenshtein(F.col("key"), F.col("near"), max_distance) >= 0)
        .groupBy("key")
        .agg(F.min("near_top").alias("best"))
    )
    chosen = counts.join(best, "key").select(F.col("value").alias("variant"), F.col("best.value").alias("canonical"))
    return chosen.where(F.col("canonical") != F.col("variant"))


# ---------------------------------------------------------------- cleaning job


@dataclass
class CleanReport:
    rows_in: int = 0
    rows_out: int = 0
    duplicates_removed: int = 0
    active_formats: list = field(default_factory=list)
    date_values_nulled: dict = field(default_factory=dict)


def clean_table(df: DataFrame, format_rules: DataFrame | list, variant_rules: DataFrame | list, output: str) -> CleanReport:
    """Dedupe, standardize by format rules (guarded), canonicalize variants and write to ``output``.

    Reports rows removed as duplicates and date values that standardizing turned NULL.
    The distinct rows are written once. One pass over their rule columns decides the guards
    and counts what is there; after the output is written, its date columns are counted.
    """
    spark = df.sparkSession
    distinct_path = fresh_path(spark, "distinct_rows")
    with sized_shuffles(df):
        drop_duplicates(df).write.parquet(distinct_path)
    distinct = spark.read.schema(df.schema).parquet(distinct_path)
    pairs = applicable_format_rules(df, format_rules)
    present = lambda columns: [F.count(F.lit(1)).alias("__rows"), *[F.count(quoted(c)).alias(f"__n{c}") for c in columns]]
    before = spread(distinct.select(*[quoted(c) for c in dict.fromkeys(c for c, _ in pairs)])).agg(*guard_columns(pairs, df.schema), *present(dict.fromkeys(c for c, f in pairs if f == formats.DATE_FORMAT))).first()
    active = [p for i, p in enumerate(pairs) if before[f"g{i}"]]
    with sized_shuffles(df):
        canonicalize(standardize_with(spread(distinct), active), variant_rules).write.mode("overwrite").parquet(output)
    dates = [c for c, f in active if f == formats.DATE_FORMAT]
    after = spark.read.schema(df.schema).parquet(output).agg(*present(dates)).first()
    rows_in, rows_out = df.count(), before["__rows"]
    return CleanReport(rows_in, rows_out, rows_in - rows_out, [list(p) for p in active], {c: before[f"__n{c}"] - after[f"__n{c}"] for c in dates})

"""Quality rules: fixed limits, and outliers among documents of one kind.

Each document gets a few statistics of its text. Within each language and source,
the statistics of good documents lie close together; their centre and spread are
estimated by the minimum covariance determinant, which looks for the ``core`` share
of documents with the tightest spread, so junk does not widen it. A document far from
the centre, by Mahalanobis distance, is rejected.

Everything runs as built-in expressions and aggregates.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.lookup import is_small, with_facts

BLANKS = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]"
FEATURES = ("word_length", "symbols", "dup_lines", "repeats")
# Of the chi-squared distribution with as many degrees of freedom as features: its median, and what 99.9% lie under.
MEDIAN_CHI2, OUTER_CHI2 = 3.357, 18.467


def text_statistics(docs: DataFrame, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Two columns: ``doc``, a struct of the columns ``keep`` (all unless given), and ``stats``, a struct of
    counts (long). A null text has no words.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, characters that are
    one of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in runs of three that the text holds at least twice.
    """
    columns = F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("doc")
    texts = docs.select(columns, F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    cut = texts.select(
        "doc", F.filter(F.split("text", BLANKS), lambda w: w != "").alias("words"), lines.alias("lines"), F.regexp_count("text", F.lit(SYMBOLS)).alias("n_symbols")
    )
    triples = F.slice(F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))), F.lit(1), F.greatest(F.size("words") - 2, F.lit(0)))
    counted = cut.select(
        "doc",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        triples.alias("triples"),
    )
    repeated = F.size("triples") > F.size(F.array_distinct("triples"))
    placed = F.when(repeated, F.array_sort(F.transform("triples", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    counted = counted.withColumn("placed", placed).drop("triples")
    same = lambda x, i: F.coalesce(F.get("placed", i)["h"] == x["h"], F.lit(False))
    shared = F.filter("placed", lambda x, i: same(x, i - 1) | same(x, i + 1))
    covered = F.array_distinct(F.flatten(F.transform(shared, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    counted = counted.withColumn("n_repeat_words", F.coalesce(F.size(covered), F.lit(0)))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return counted.select("doc", F.struct(*[F.greatest(F.col(c), F.lit(0)).cast("long").alias(c) for c in names]).alias("stats"))


def fails_limits(stats: str = "stats", min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Whether a text is too short or mostly repeats itself."""
    words = F.col(f"{stats}.n_words")
    return (words < min_words) | (100 * F.col(f"{stats}.n_repeat_words") > max_repeat_percent * words)


def judge(statistics: DataFrame, groups: tuple[str, ...] = ("lang", "source"), core: float = 0.75, cutoff: float = OUTER_CHI2, tolerance: float = 0.05, pooled_docs: int = 50) -> DataFrame:
    """``statistics`` with ``base_failed`` and ``kept``.

    ``groups`` are columns of ``doc``; a null is a value of its own. ``cutoff`` is the
    largest squared distance kept, in units of the core's spread. Differences well under
    ``tolerance`` never reject. Repeats enter as half their plain share of the words, a
    line counting as ten: most good documents have none, and a root would make an
    outlier of a short one that says a sentence twice. Each estimate also counts ``pooled_docs`` documents
    with the language's average, so small groups lean on their language (the first
    of ``groups``).
    """
    words = F.greatest(F.col("stats.n_words"), F.lit(1))
    share = lambda c, of: F.sqrt(F.col(f"stats.{c}") / F.greatest(of, F.lit(1)))
    features = {
        "word_length": F.log(F.greatest(F.col("stats.word_chars") / words, F.lit(0.5))),
        "symbols": share("n_symbols", F.col("stats.word_chars")),
        "dup_lines": 5 * F.col("stats.n_dup_lines") / words,
        "repeats": F.col("stats.n_repeat_words") / words / 2,
    }
    keys = [f"g{i}" for i in range(len(groups))]
    group = [F.coalesce(F.concat(F.lit("="), F.col(f"doc.`{g}`").cast("string")), F.lit("")).alias(k) for g, k in zip(groups, keys)]
    # Written once: texts are read a single time, and no later filter is pushed into the array expressions.
    judged = statistics.select("*", fails_limits().alias("base_failed"), F.monotonically_increasing_id().alias("row"), *group, *[v.alias(k) for k, v in features.items()]).checkpoint()
    points = judged.where(~F.col("base_failed")).select("row", *keys, *FEATURES)
    centres = core_estimates(points, keys, core, tolerance, pooled_docs)
    near = F.coalesce(F.col("distance") <= cutoff * F.col("unit"), F.lit(True))
    return with_distance(judged, centres, keys, is_small(centres)).select("doc", "stats", "base_failed", (~F.col("base_failed") & near).alias("kept"), (F.col("distance") / F.col("unit")).alias("distance"))


def core_estimates(points: DataFrame, keys: list[str], core: float, tolerance: float, pooled_docs: int) -> DataFrame:
    """Centre, triangular root of the covariance and unit of distance for each group.

    Starts from medians and quartile ranges, then repeats: keep the ``core`` share of
    points nearest to the centre, estimate again. The determinants fall with each
    step; the search ends when they stop falling.
    """
    quartiles = points.groupBy(*keys).agg(*[F.percentile_approx(f, [0.25, 0.5, 0.75], 1000).alias(f) for f in FEATURES])
    spread = lambda f: F.greatest((F.col(f)[2] - F.col(f)[0]) / 1.349, F.lit(tolerance))
    roots = [(spread(f) if i == j else F.lit(0.0)).alias(f"l{i}{j}") for i, f in enumerate(FEATURES) for j in range(i + 1)]
    centres = quartiles.select(*keys, *[F.col(f)[1].alias(f"m{i}") for i, f in enumerate(FEATURES)], *roots).checkpoint()
    small, before = is_small(centres), float("inf")
    while True:
        placed = with_distance(points, centres, keys, small)
        cuts = placed.groupBy(*keys).agg(F.percentile_approx("distance", core, 1000).alias("cut"))
        kept = with_facts(placed, cuts, keys, small, F.col("row"), "inner").where(F.col("distance") <= F.col("cut"))
        refined = _estimate(kept, keys, tolerance, pooled_docs).checkpoint()
        size = refined.agg(F.sum(reduce(add, [F.log(f"l{i}{i}") for i in range(len(FEATURES))]))).first()[0]
        if size is None or size >= before - 1e-3:
            break
        centres, before = refined, size
    middle = with_distance(points, centres, keys, small).groupBy(*keys).agg((F.greatest(F.percentile_approx("distance", 0.5, 1000) / MEDIAN_CHI2, F.lit(1.0))).alias("unit"))
    return centres.join(middle, keys).checkpoint()


def with_distance(points: DataFrame, centres: DataFrame, keys: list[str], small: bool) -> DataFrame:
    """``points`` with their squared Mahalanobis distance from the centre of their group."""
    out = with_facts(points, centres, keys, small, F.col("row"))
    for i, feature in enumerate(FEATURES):
        rest = F.col(feature) - F.col(f"m{i}") - reduce(add, [F.col(f"l{i}{j}") * F.col(f"y{j}") for j in range(i)], F.lit(0.0))
        out = out.withColumn(f"y{i}", rest / F.col(f"l{i}{i}"))
    return out.withColumn("distance", reduce(add, [F.col(f"y{i}") * F.col(f"y{i}") for i in range(len(FEATURES))])).drop(*[f"y{i}" for i in range(len(FEATURES))], *[c for c in centres.columns if c[0] in "ml"])


def _estimate(kept: DataFrame, keys: list[str], tolerance: float, pooled_docs: int) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group, with ``pooled_docs``
    points of its language's average added and ``tolerance`` squared on the diagonal."""
    places = range(len(FEATURES))
    pairs = [(i, j) for i in places for j in range(i + 1)]
    sums = kept.groupBy(*keys).agg(
        F.count("*").alias("n"), *[F.sum(FEATURES[i]).alias(f"s{i}") for i in places], *[F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"q{i}{j}") for i, j in pairs]
    )
    language = Window.partitionBy(keys[0])
    totals = ["n", *[f"s{i}" for i in places], *[f"q{i}{j}" for i, j in pairs]]
    sums = sums.select(*keys, *[(F.col(t) + pooled_docs * F.sum(t).over(language) / F.sum("n").over(language)).alias(t) for t in totals])
    out = sums.select("*", *[(F.col(f"s{i}") / F.col("n")).alias(f"m{i}") for i in places])
    for i, j in pairs:
        spread = F.col(f"q{i}{j}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}") - reduce(add, [F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)], F.lit(0.0))
        out = out.withColumn(f"l{i}{j}", F.sqrt(F.greatest(spread, F.lit(0.0)) + tolerance**2) if i == j else spread / F.col(f"l{j}{j}"))
    return out.select(*keys, *[f"m{i}" for i in places], *[f"l{i}{j}" for i, j in pairs])

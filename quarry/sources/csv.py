"""CSV tables with a header, several missing-value spellings and chosen types.

Spark's CSV reader knows one null token; tables exported by analysts spell
missing values many ways (``NA``, ``N/A``, ``null``, ``NaN``...). Columns are
read as text, every listed token becomes NULL, and then each column's type is
either taken from the given schema or chosen by one aggregate over all
columns: integers if every value is one, else doubles, else booleans, else text
(dates stay text, as typed). Files split across tasks, also with ``multi_line``,
which quoted fields with line breaks need: each byte range is then read on its own,
and the quotes counted in earlier ranges tell whether it begins inside a field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.columns import quoted
from quarry.operators.layout import running_before

# Spellings read as missing, in addition to an empty field.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "#N/A", "<NA>", "-NaN", "-nan"]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    missing_tokens: list[str] = MISSING_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Read a headed CSV file or folder into typed columns with NULL for every missing token."""
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("inferSchema", False)
        .csv(path)
    )
    if multi_line:
        layout = ", ".join("`" + c.replace("`", "``") + "` string" for c in raw.columns)
        fields = F.from_csv("record", F.lit(layout), {"escape": '"', "multiLine": "true"})
        raw = csv_records(spark, path).select(fields.alias("fields")).select("fields.*")
    nulled = raw.select(*[F.when(~quoted(c).isin(missing_tokens), quoted(c)).alias(c) for c in raw.columns])
    if schema is not None:
        missing = [f.name for f in schema.fields if f.name not in nulled.columns]
        if missing:
            raise ValueError(f"columns {missing} are not in the file header")
        return nulled.select(*[quoted(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
    return nulled.select(*[converted(quoted(c), t).alias(c) for c, t in choose_types(nulled).items()])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``record``: the text of each record after the header of its file, where quoted fields may hold line breaks.

    A line begins a record if an even number of quotes stands before it in the file. Quotes are
    totalled by byte range first, so no task reads a whole file, and only records of several
    lines are gathered. Empty lines between records are skipped. A file with an odd number of
    quotes has a field that never closes; reading it fails with its name.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("line"), F.col("value").alias("text")
    )
    quotes = F.regexp_count("text", F.lit('"'))
    place, blank = F.struct("start", "line"), F.col("text").isin("", "\r")
    files = lines.groupBy("file").agg(F.min(F.when(~blank, place)).alias("header"), (F.sum(quotes) % 2 == 1).alias("open"))
    placed = running_before(lines.withColumn("place", place), "file", ["start", "line"], F.col("start"), quotes, "sum", "before")
    begins = F.coalesce("before", F.lit(0)) % 2 == 0
    placed = placed.join(files, "file").where(~F.col("open") | F.raise_error(F.concat(F.lit("a quoted field never closes in "), "file")).cast("boolean"))
    placed = placed.select("file", "start", "line", "place", "header", "text", begins.alias("begins"), (begins & (quotes % 2 == 0)).alias("whole")).where(~(F.col("begins") & blank))
    whole = placed.where(F.col("whole") & (F.col("place") != F.col("header"))).select(F.regexp_replace("text", "\r\\z", "").alias("record"))
    parts = running_before(placed.where(~F.col("whole")), "file", ["start", "line"], F.col("start"), F.when(F.col("begins"), F.col("place")), "max", "opened")
    parts = parts.withColumn("opened", F.when(F.col("begins"), F.col("place")).otherwise(F.col("opened"))).where(F.col("opened") != F.col("header"))
    gathered = parts.groupBy("file", "opened").agg(F.array_sort(F.collect_list(F.struct("place", "text"))).alias("parts"))
    joined = F.array_join(F.transform("parts", lambda p: p["text"]), "\n")
    return whole.union(gathered.select(F.regexp_replace(joined, "\r\\z", "")))


INTEGER = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
BOOLEAN = "^(?i)(true|false)$"


def converted(text: Column, kind: str) -> Column:
    """Text as a value of a type from :func:`choose_types`; white space around numbers is ignored."""
    return text if kind == "string" else F.regexp_replace(text, r"^\s+|\s+$", "").try_cast(kind)


def choose_types(text: DataFrame) -> dict[str, str]:
    """Per text column, by its non-NULL values (one pass over all of them): ``bigint`` if
    all are integers of 64 bits, else ``double`` if all are decimal numbers, else
    ``boolean`` if all are true or false, else ``string``. Without values: ``double``."""
    checks = []
    for i, c in enumerate(text.columns):
        value = quoted(c)
        fits = {"bigint": value.rlike(INTEGER) & converted(value, "bigint").isNotNull(), "double": value.rlike(DECIMAL), "boolean": value.rlike(BOOLEAN)}
        checks += [F.bool_and(F.when(value.isNotNull(), test)).alias(f"{kind}{i}") for kind, test in fits.items()]
        checks.append(F.count(value).alias(f"n{i}"))
    row = text.agg(*checks).collect()[0]
    return {
        c: next((kind for kind in ("bigint", "double", "boolean") if row[f"{kind}{i}"]), "string") if row[f"n{i}"] else "double"
        for i, c in enumerate(text.columns)
    }


def describe_load(table: DataFrame) -> DataFrame:
    """``(position, column_name, data_type, n_values, n_missing, n_distinct)`` per column of a loaded table."""
    spark, fields = table.sparkSession, table.schema.fields
    # adding zero makes -0.0 and 0.0 one value
    cells = [
        F.struct(F.lit(i).alias("position"), (quoted(f.name) + 0.0 if f.dataType == T.DoubleType() else quoted(f.name)).cast("string").alias("value"))
        for i, f in enumerate(fields, 1)
    ]
    values = table.select(F.explode(F.array(*cells)).alias("c")).select("c.*").groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    held = F.col("value").isNotNull()
    counts = values.groupBy("position").agg(
        F.sum(F.when(held, F.col("n"))).alias("n_values"), F.sum(F.when(~held, F.col("n"))).alias("n_missing"), F.count("value").alias("n_distinct")
    )
    columns = spark.createDataFrame([(i, f.name, f.dataType.simpleString()) for i, f in enumerate(fields, 1)], "position int, column_name string, data_type string")
    numbers = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_values", "n_missing", "n_distinct")]
    return columns.join(counts, "position", "left").select("position", "column_name", "data_type", *numbers)

from pyspark.sql import functions as F

from quarry.llm.lookup import is_small, with_facts


def test_salted_and_sent_facts_give_the_same_rows(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 == 1, None).otherwise(F.col("id").cast("string")).alias("key"), "id")
    facts = rows.where("id % 7 <> 2").groupBy("key").agg(F.count("*").alias("n"))
    for how in ("left", "inner"):
        sent, salted = ({r.id: r.n for r in with_facts(rows, facts, ["key"], small, F.col("id"), how).collect()} for small in (True, False))
        assert sent == salted and len(sent) == rows.join(facts, "key", how).count()


def test_size_is_measured_in_bytes(spark):
    table = spark.range(10).select(F.repeat(F.lit("x"), 100).alias("key"))
    assert is_small(table, 2000) and not is_small(table, 1000) and is_small(table.limit(0), 0)

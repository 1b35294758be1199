import random

import pytest
from pyspark.sql import functions as F

from quarry.functions import formats
from quarry.operators import cleaning as ops
from quarry.operators.layout import sized_shuffles
from quarry.plans import cleaning as jobs
from tests.oracle import assert_same, duck

NAN = float("nan")


def rewrite(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r["s"] for r in df.select(fn(F.col("v")).alias("s")).collect()]


PHONES = {
    "+1 (743) 555-3824": "+17435553824",
    "555.123.4567": "+5551234567",
    "(91) 9876543210, 2362": "+919876543210 Ext 2362",
    "555-1234 EXTN. 9": "+5551234 Ext 9",
    "555-1234 x89": "+555123489",
    "555-1234, ext 12": "+5551234",
    "unknown": None,
    None: None,
}
EMAILS = {
    "Kim@Example.org": "Kim@Example.org",
    "kim AT example.org": "kim@example.org",
    "kim.lee@example": "kim.lee@example.com",
    "kim at example": "kim@example.com",
    "no address": "no address",
    None: None,
}
DATES = {
    "2020-1-2": "2020-01-02",
    "2020-01-02 10:30:00": "2020-01-02",
    "20200102": "2020-01-02",
    "01/02/2020": "2020-01-02",
    "13/02/2020": "2020-02-13",
    "jan 5, 2020": "2020-01-05",
    "5 January 2020": "2020-01-05",
    "01-02-99": "1999-01-02",
    "01/02/20": "2020-01-02",
    "2020-02-30": None,
    "Jan 01": None,
    "": None,
    "  ": None,
    "not a date": None,
    None: None,
}


@pytest.mark.parametrize("fn,cases", [(formats.standardize_phone, PHONES), (formats.standardize_email, EMAILS), (formats.standardize_date, DATES)])
def test_standardizers_match_cases_and_are_idempotent(spark, fn, cases):
    got = rewrite(spark, fn, list(cases))
    assert got == list(cases.values())
    again = rewrite(spark, fn, got)
    assert again == got


def test_fill_then_dedupe_merges_missing_and_zero(spark):
    df = spark.createDataFrame([(1, None, None, None), (1, 0.0, "0", 0), (2, NAN, "x", 3)], "id long, d double, s string, i int")
    filled = ops.fill_missing(df)
    assert sorted(tuple(r) for r in filled.collect()) == [(1, 0.0, "0", 0), (1, 0.0, "0", 0), (2, 0.0, "x", 3)]
    assert ops.clean_data(df).count() == 2


def test_drop_duplicates_treats_nan_and_null_as_equal_and_is_idempotent(spark):
    df = spark.createDataFrame([(1, NAN, None), (1, NAN, None), (1, 1.0, "a"), (1, 1.0, "A")], "id long, d double, s string")
    once = ops.drop_duplicates(df)
    assert once.count() == 3
    assert ops.drop_duplicates(once).count() == 3


def test_guards_use_loose_patterns_and_skip_unknown_rules(spark):
    df = spark.createDataFrame([("call 5551234", "kim at example.org", "x", 1)], "phone string, email string, d string, flag int")
    rules = [("phone", "phone number format"), ("email", "email format"), ("d", "date format"), ("flag", "phone number format"), ("nope", "date format"), ("d", "postcode format")]
    got = {(r["column_name"], r["format_name"]): r["guard"] for r in ops.format_guards(df, rules).collect()}
    assert got == {("phone", "phone number format"): True, ("email", "email format"): False, ("d", "date format"): False, ("flag", "phone number format"): False}
    out = ops.standardize_columns(df, rules).collect()[0]
    assert out["phone"] == "+5551234" and out["email"] == "kim at example.org"


def test_variant_rules_chain_in_rule_order(spark):
    df = spark.createDataFrame([("a",), ("b",), ("z",), (None,)], "c string")
    rules = [(1, "c", "b", "a"), (2, "c", "c", "b"), (3, "other", "q", "z")]
    assert sorted((r["c"] for r in ops.canonicalize(df, rules).collect()), key=str) == [None, "c", "c", "z"]
    values = {(r["value"], r["canonical_value"]) for r in ops.canonicalize_values(df, rules).collect()}
    assert values == {("a", "c"), ("b", "c"), ("z", "z"), (None, None)}


def test_variant_rules_have_no_size_limit(spark):
    n = 200_000
    rules = spark.range(n).selectExpr("id AS rule_id", "'c' AS column_name", "concat('v', id + 1) AS canonical", "concat('v', id) AS variant")
    df = spark.createDataFrame([("v0",), ("v77",), ("w",), (None,)], "c string")
    assert [r["c"] for r in ops.canonicalize(df, rules).orderBy("c").collect()] == [None, f"v{n}", f"v{n}", "w"]


@pytest.mark.parametrize("few_rules, seed", [(10_000, 5), (0, 5), (0, 6), (0, 7)])
def test_variant_rules_apply_in_order_to_each_value(spark, monkeypatch, few_rules, seed):
    monkeypatch.setattr(ops, "FEW_RULES", few_rules)
    rng = random.Random(seed)
    rules = [(i, "c", rng.choice("abcdef"), rng.choice("abcdef")) for i in range(12)]  # some repeat a rule or lead a value to itself

    def rewritten(value):
        for _, _, canonical, variant in rules:
            value = canonical if value == variant else value
        return value

    values = spark.createDataFrame([(v,) for v in "abcdefg"], "c string")
    got = {r["value"]: r["canonical_value"] for r in ops.canonicalize_values(values, rules).collect()}
    assert got == {v: rewritten(v) for v in "abcdefg"}


def test_suggest_variants_finds_typos_and_suffixes(spark):
    rows = [("Acme Tools",)] * 5 + [("ACME TOOLS",), ("Acme Tools Inc.",), ("Acmee Tools",), ("Zenith",), ("Zenith",), ("Zenit",)] + [(None,)]
    df = spark.createDataFrame(rows, "employer string")
    got = {(r["variant"], r["canonical"]) for r in ops.suggest_variants(df, "employer").collect()}
    assert got == {("ACME TOOLS", "Acme Tools"), ("Acme Tools Inc.", "Acme Tools"), ("Acmee Tools", "Acme Tools"), ("Zenit", "Zenith")}


def test_suggest_variants_matches_brute_force(spark, sf_small):
    import collections
    import re

    df = spark.read.parquet(f"{sf_small}/applicants.parquet")
    counts = collections.Counter(r["employer"] for r in df.select("employer").collect() if r["employer"] is not None)

    def key(v):
        k = re.sub(r"[^\w]|_", "", v.lower())
        return k[:-3] if k.endswith("inc") else k

    def lev(a, b):
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]

    values = sorted(counts)
    want = set()
    for v in values:
        near = [w for w in values if lev(key(v), key(w)) <= 1]
        best = min(near, key=lambda w: (-counts[w], w))
        if best != v:
            want.add((v, best))
    got = {(r["variant"], r["canonical"]) for r in ops.suggest_variants(df, "employer").collect()}
    assert got == want


def test_suggest_standards_picks_real_formats(spark, sf_mid):
    got = {r["column_name"]: r["format_name"] for r in jobs.suggest_standards(spark, sf_mid).collect()}
    assert got == {"phone": "phone number format", "email": "email format", "birth_date": "date format"}


def test_clean_applicants_writes_and_reports(spark, sf_small, tmp_path):
    out = str(tmp_path / "clean")
    cleaned = jobs.clean_applicants(spark, sf_small, output=out)
    raw = spark.read.parquet(f"{sf_small}/applicants.parquet")
    assert cleaned.columns == raw.columns
    assert cleaned.count() == raw.dropDuplicates().count()
    assert cleaned.groupBy("app_id", "received_at").count().where("count > 1").count() == 0
    report = spark.read.parquet(out + "_report").collect()[0]
    assert report["duplicates_removed"] == raw.count() - cleaned.count()
    assert cleaned.where("city = 'Pt Alder' OR city = 'PORT ALDER'").count() == 0


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.fill_missing, jobs.FILLED_SQL),
        (jobs.drop_duplicates, jobs.DISTINCT_ROWS_SQL),
        (jobs.clean_data, jobs.FILLED_DISTINCT_SQL),
        (jobs.standardize_phone, jobs.PHONE_REWRITE_SQL),
        (jobs.standardize_email, jobs.EMAIL_REWRITE_SQL),
    ],
)
def test_jobs_match_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), duck(sf_mid), sql)


def test_guards_read_doubles_as_plain_decimals(spark):
    df = spark.createDataFrame([(1e7,), (None,)], "d double")
    got = ops.format_guards(df, [("d", "phone number format")]).collect()[0]
    assert got["guard"] is True


def test_date_rewrites_match_sql(spark, sf_mid):
    assert_same(jobs.standardize_date(spark, sf_mid), duck(sf_mid), jobs.DATE_REWRITE_SQL)


def test_merged_corrections_match_sql_in_any_order(spark, sf_small, tmp_path):
    from quarry.plans import cleaning as plans
    from tests.oracle import assert_same, duck

    df = spark.read.parquet(f"{sf_small}/applicants.parquet")
    for part in ("app_id % 2 = 1 OR approved = 1", "approved IS NULL", "true", "true"):
        merged = plans.merge_records(spark, df.where(part), str(tmp_path / "merged"))
    assert_same(merged, duck(sf_small), plans.LATEST_RECORDS_SQL)


def test_shuffle_partitions_grow_with_the_table(spark):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    with sized_shuffles(spark.range(100, numPartitions=5)):
        assert spark.conf.get(name) == "40"
    assert spark.conf.get(name) == before


def test_few_variant_rules_move_no_rows(spark):
    rows = spark.createDataFrame([(1, "NYC"), (2, "Rome"), (3, None)], "id long, city string")
    mended = ops.canonicalize(rows, [(1, "city", "New York", "NYC")])
    assert "hashpartitioning" not in mended._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, mended.collect())) == [(1, "New York"), (2, "Rome"), (3, None)]

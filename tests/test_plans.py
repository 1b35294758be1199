"""Plan properties that keep the jobs fast at scale."""

from quarry.operators import cleaning
from quarry.operators.layout import spread
from quarry.plans import cleaning as cleaning_jobs
from quarry.plans import profile as profile_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas", "FlatMapGroupsInArrow", "FlatMapCoGroupsInPandas", "FlatMapCoGroupsInArrow")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_profiling_and_cleaning_stay_in_the_jvm(spark, sf_small):
    plans = [
        _plan(profile_jobs.applicant_profile(spark, sf_small)),
        _plan(profile_jobs.categorical_values(spark, sf_small)),
        _plan(cleaning_jobs.standardize_columns(spark, sf_small)),
        _plan(cleaning_jobs.clean_data(spark, sf_small)),
        _plan(cleaning_jobs.suggest_variants(spark, sf_small)),
    ]
    for plan in plans:
        assert not any(node in plan for node in PYTHON_NODES), plan


def _jobs_for(spark, name, build):
    sc = spark.sparkContext
    sc.setJobGroup(name, name)
    build().write.format("noop").mode("overwrite").save()
    count = len(sc.statusTracker().getJobIdsForGroup(name))
    sc.setLocalProperty("spark.jobGroup.id", None)
    return count


def test_top_values_trim_before_the_shuffle(spark, sf_small):
    plan = _plan(profile_jobs.categorical_values(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_dedupe_aggregates_before_the_shuffle(spark, sf_small):
    plan = _plan(cleaning_jobs.drop_duplicates(spark, sf_small))
    assert plan.count("HashAggregate") >= 2


def test_guard_pass_reads_only_rule_columns(spark, sf_small):
    df = spark.read.parquet(f"{sf_small}/applicants.parquet")
    pairs = cleaning.applicable_format_rules(df, spark.read.parquet(f"{sf_small}/format_rules.parquet"))
    one_row = spread(df.select("phone", "email", "birth_date", "days_birth", "flag_phone")).agg(*cleaning.guard_columns(pairs, df.schema))
    scan = [line for line in _plan(one_row).splitlines() if "FileScan" in line][0]
    assert "notes" not in scan and "employer" not in scan

import math
from quarry.plans import profile as jobs
from tests.oracle import assert_same, duck

NAN = float("nan")


def test_applicant_profile_matches_sql(spark, sf_mid, tmp_path):
    out = jobs.applicant_profile(spark, sf_mid, output=str(tmp_path / "profile"))
    assert_same(out, duck(sf_mid), jobs.APPLICANT_PROFILE_SQL, key=[0])


def test_approximations_are_within_bounds(spark, sf_mid):
    exact = {r["column_name"]: r for r in jobs.applicant_profile(spark, sf_mid, output=None).collect()}
    for r in jobs.approx_distinct_counts(spark, sf_mid).collect():
        n = exact[r["column_name"]]["n_distinct"]
        assert abs(r["n_distinct_est"] - n) <= 0.15 * max(n, 1)
    for r in jobs.approx_quartiles(spark, sf_mid).collect():
        assert r["median"] is not None


def test_profile_text_has_plain_numbers(spark, sf_small):
    lines = {r["column_name"]: r["line"] for r in jobs.profile_context_text(spark, sf_small).collect()}
    assert len(lines) == 28
    assert "E7" not in lines["income"] and "income" in lines["income"]


def test_categorical_values_match_sql(spark, sf_mid):
    assert_same(jobs.categorical_values(spark, sf_mid), duck(sf_mid), jobs.CATEGORICAL_VALUES_SQL)

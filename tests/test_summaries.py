"""The profile kept from file summaries, against exact statistics of the whole table."""

from pyspark.sql import functions as F

from quarry.plans import profile as jobs
from quarry.plans import trend


def rows_of(profile):
    return {r.column_name: r for r in profile.collect()}


def test_profile_of_applicants_in_any_grouping(spark, sf_mid, tmp_path):
    applicants = trend.applicants(spark, sf_mid)
    turn = F.crc32(F.col("source_file").cast("binary")) % 3
    paths = str(tmp_path / "by_thirds"), str(tmp_path / "at_once")
    for third in (2, 0, 1, 0):
        by_thirds = jobs.profile_new_files(spark, applicants.where(turn == third), paths[0])
    found, at_once = rows_of(by_thirds), rows_of(jobs.profile_new_files(spark, applicants, paths[1]))
    assert [*sorted(found)] == sorted(applicants.columns) and found.keys() == at_once.keys()
    table = applicants.toPandas()
    for name, row in found.items():
        values = table[name].dropna()
        assert (row.n_values, row.n_missing) == (len(values), len(table) - len(values)) == (at_once[name].n_values, at_once[name].n_missing)
        assert abs(row.n_distinct_est - values.nunique()) <= 0.15 * values.nunique()
        if dict(applicants.dtypes)[name] not in ("int", "bigint", "double"):
            assert row["mean"] is None and row.q1 is None
            continue
        assert abs(row["mean"] - values.mean()) <= 1e-9 * abs(values).max() and (row["min"], row["max"]) == (values.min(), values.max())
        for p, quantile in zip((0.25, 0.5, 0.75), (row.q1, row.median, row.q3)):
            below, upto = (values < quantile).sum(), (values <= quantile).sum()
            assert upto > below and below - 0.01 * len(values) <= p * (len(values) - 1) <= upto + 0.01 * len(values)


def test_columns_without_values_and_no_files(spark, tmp_path):
    frame = spark.createDataFrame([("a", None, float("nan"), None)], "source_file string, i int, d double, s string")
    found = rows_of(jobs.profile_new_files(spark, frame, str(tmp_path / "empty")))
    assert all((found[c].n_values, found[c].n_missing, found[c].n_distinct_est, found[c]["mean"], found[c].median) == (0, 1, 0.0, None, None) for c in "ids")
    assert jobs.profile_new_files(spark, frame.limit(0), str(tmp_path / "none")).count() == 0

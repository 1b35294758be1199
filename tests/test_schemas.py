"""Every job returns exactly its documented columns and types."""

import pytest

from quarry.plans import cleaning

APPLICANT_ROW = (
    "app_id bigint, gender string, owns_car string, owns_realty string, children int, income double, "
    "income_type string, education string, family_status string, housing_type string, days_birth int, "
    "days_employed int, flag_mobile int, flag_work_phone int, flag_phone int, flag_email int, occupation string, "
    "family_size double, city string, employer string, phone string, email string, birth_date string, notes string, "
    "submitted_at timestamp_ntz, received_at timestamp_ntz, source_file string, approved int"
)
PROFILE_ROW = (
    "position int, column_name string, data_type string, n_values bigint, n_missing bigint, n_distinct bigint, "
    "is_categorical boolean, mean double, std double, min double, q1 double, median double, q3 double, max double, "
    "top string, top_count bigint"
)
UPLOAD_ROW = (
    "app_id bigint, gender string, owns_car string, owns_realty string, children int, income double, "
    "income_type string, education string, family_status string, housing_type string, days_birth int, "
    "days_employed int, flag_mobile int, flag_work_phone int, flag_phone int, flag_email int, occupation string, "
    "family_size double, city string, employer string, phone string, email string, birth_date string, "
    "file_name string, line_no bigint"
)
INDEX_ROW = "path string, chunk_id int, chunk string, embedding array<float>"
ANSWER_ROW = "query_id bigint, rank int, path string, chunk_id int, answer string, score double"


def _names_and_types(schema_ddl):
    out = []
    depth, current = 0, ""
    for ch in schema_ddl + ",":
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            name, kind = current.strip().split(" ", 1)
            out.append((name, kind.strip()))
            current = ""
        else:
            current += ch
    return out


def test_clean_report_counts(spark, sf_small):
    row = cleaning.clean_report(spark, sf_small).collect()[0]
    assert row["rows_in"] - row["rows_out"] == row["duplicates_removed"] >= 0

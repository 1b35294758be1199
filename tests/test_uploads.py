import csv
import datetime
import io

from quarry.plans.uploads import ingest_lines
from quarry.sources.uploads import HEADER, NULL_TOKENS, UPLOAD_FIELDS, parse_uploads

T0 = datetime.datetime(2024, 5, 1)


def _row(i, name='"Kim, Lee"', income="1000.5"):
    return f"{i},F,N,Y,0,{income},Salaried,Higher degree,Married,Own home,-9000,-100,1,0,0,0,{name},2.0,Port Alder,Acme,555-1234,a@b.c,2000-01-02"


def test_parses_quotes_nulls_crlf_and_quarantines_bad_records(spark):
    # made-up upload lines covering the odd cases of the format
    lines = [
        ("f1", 1, HEADER + "\r"),
        ("f1", 2, _row(1) + "\r"),
        ("f1", 3, _row(2, name='"He said ""hi"""')),
        ("f1", 4, ""),
        ("f1", 5, HEADER),
        ("f1", 6, _row(3, name='"broken\nfield"').split("\n")[0]),
        ("f1", 7, _row(3, name='"broken\nfield"').split("\n")[1]),
        ("f1", 8, _row(4, income="NA")),
        ("f1", 9, "5,F,N"),
        ("f1", 10, _row(6, income="lots")),
        ("f1", 11, _row(7) + ",extra"),
        ("f2", 1, HEADER),
        ("f2", 2, _row(1)),
    ]
    df = spark.createDataFrame([(f, n, l, T0) for f, n, l in lines], "file_name string, line_no bigint, line string, arrived_at timestamp_ntz")
    good, bad, _ = parse_uploads(df)
    typed = {(r["file_name"], r["line_no"]): r for r in good.collect()}
    assert sorted(typed) == [("f1", 2), ("f1", 3), ("f1", 6), ("f1", 8), ("f2", 2)]
    assert typed[("f1", 2)]["occupation"] == "Kim, Lee" and typed[("f1", 2)]["income"] == 1000.5
    assert typed[("f1", 3)]["occupation"] == 'He said "hi"'
    assert typed[("f1", 6)]["occupation"] == "broken\nfield"
    assert typed[("f1", 8)]["income"] is None
    reasons = {r["line_no"]: r["reason"] for r in bad.collect()}
    assert set(reasons) == {9, 10, 11}
    assert "INCOME" in reasons[10] and "found 24" in reasons[11]


def _brute_force(rows):
    by_file = {}
    for f, n, line in rows:
        by_file.setdefault(f, []).append((n, line))
    out = {}
    for f, items in by_file.items():
        items.sort()
        records, current, start = [], None, None
        for n, line in items:
            line = line[:-1] if line.endswith("\r") else line
            if current is None:
                if line == "" or line == HEADER:
                    continue
                current, start = line, n
            else:
                if line == "" or line == HEADER:
                    continue
                current += "\n" + line
            if current.count('"') % 2 == 0:
                records.append((start, current))
                current = None
        for start, text in records:
            fields = next(csv.reader(io.StringIO(text), quotechar='"', doublequote=True, strict=False))
            if len(fields) != len(UPLOAD_FIELDS):
                continue
            values, ok = [], True
            for value, (_, _, kind) in zip(fields, UPLOAD_FIELDS):
                if value in NULL_TOKENS:
                    values.append(None)
                    continue
                try:
                    values.append(int(value.strip()) if kind in ("int", "bigint") else float(value) if kind == "double" else value)
                except ValueError:
                    ok = False
                    break
            if ok:
                out[(f, start)] = tuple(values)
    return out


def test_ingest_matches_brute_force_and_reruns_add_nothing(spark, sf_mid, tmp_path):
    raw = spark.read.parquet(f"{sf_mid}/application_files.parquet")
    out = str(tmp_path / "uploads")
    typed = ingest_lines(spark, raw, out)
    got = {(r["file_name"], r["line_no"]): tuple(r[name] for _, name, _ in UPLOAD_FIELDS) for r in typed.collect()}
    want = _brute_force([(r["file_name"], r["line_no"], r["line"]) for r in raw.collect()])
    assert got.keys() == want.keys()
    for key in want:
        assert got[key] == want[key], key
    assert ingest_lines(spark, raw, out).count() == len(got)


def test_csv_round_trip_matches_parquet_source(spark, sf_small, tmp_path):
    from pyspark.sql import functions as F

    from quarry.sources.csv import MISSING_TOKENS, read_csv

    source = spark.read.parquet(f"{sf_small}/applicants.parquet")
    out = str(tmp_path / "applicants_csv")
    writer = source.write.option("header", True).option("escape", '"').option("nullValue", "NA")
    writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(out)
    # notes hold line breaks inside quoted fields
    back = read_csv(spark, out, schema=source.schema, multi_line=True)
    # NaN is written as "NaN" and, like the other missing spellings in the text, reads back as NULL
    def expected_column(c, t):
        if t == "double":
            return F.when(~F.isnan(c), F.col(c)).alias(c)
        if t == "string":
            return F.when(~F.col(c).isin(MISSING_TOKENS), F.col(c)).alias(c)
        return F.col(c)

    expected = source.select(*[expected_column(c, t) for c, t in source.dtypes])
    assert back.count() == expected.count()
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_csv_types_are_chosen_from_values(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text('a,b,c,d\n1,1.5,x,2020-01-02\nNA,2,"y, z",N/A\n3,null,,2021-03-04\n')
    df = read_csv_local(spark, str(path))
    assert dict(df.dtypes) == {"a": "bigint", "b": "double", "c": "string", "d": "string"}
    assert [tuple(r) for r in df.collect()] == [(1, 1.5, "x", "2020-01-02"), (None, 2.0, "y, z", None), (3, None, None, "2021-03-04")]


def read_csv_local(spark, path):
    from quarry.sources.csv import read_csv

    return read_csv(spark, path)


def test_record_assembly_is_the_same_with_tiny_blocks(spark, sf_mid):
    from quarry.sources.uploads import assemble_records

    raw = spark.read.parquet(f"{sf_mid}/application_files.parquet")
    whole = assemble_records(raw)
    blocked = assemble_records(raw, block_lines=3)
    assert whole.count() == blocked.count()
    assert whole.exceptAll(blocked).count() == 0


def test_unclosed_quote_is_quarantined_without_gathering_the_file(spark):
    # made-up upload whose quoted field opens and never closes
    lines = [("f", 1, HEADER), ("f", 2, _row(1)), ("f", 3, _row(2, name='"open')), ("f", 4, "more"), ("f", 5, "and more")]
    df = spark.createDataFrame([(f, n, l, T0) for f, n, l in lines], "file_name string, line_no bigint, line string, arrived_at timestamp_ntz")
    good, bad, _ = parse_uploads(df)
    assert [r["line_no"] for r in good.collect()] == [2]
    row = bad.collect()[0]
    assert row["line_no"] == 3 and "never closed (3 lines)" in row["reason"] and row["record"] == _row(2, name='"open')


def test_many_quotes_and_an_interrupted_first_write_lose_no_record(spark, tmp_path):
    # made-up upload: one field of 100,000 doubled quotes between two plain records
    lines = [("f", 1, HEADER), ("f", 2, _row(1)), ("f", 3, _row(2, name='"' + '""' * 100_000 + '"')), ("f", 4, _row(3))]
    df = spark.createDataFrame([(f, n, l, T0) for f, n, l in lines], "file_name string, line_no bigint, line string, arrived_at timestamp_ntz")
    for table in ("typed", "quarantine", "loaded"):
        (tmp_path / "out" / table / "_temporary").mkdir(parents=True)
    got = {r["app_id"]: r["occupation"] for r in ingest_lines(spark, df, str(tmp_path / "out")).collect()}
    assert got == {1: "Kim, Lee", 2: '"' * 100_000, 3: "Kim, Lee"}


def test_clean_uploads_holds_distinct_records(spark, sf_small):
    from quarry.plans.uploads import clean_uploads, ingest_application_uploads

    records = ingest_application_uploads(spark, sf_small).drop("file_name", "line_no").distinct()
    assert clean_uploads(spark, sf_small).count() == records.count()

import csv
import random

import pytest

from quarry.sources.csv import csv_records, read_csv


def test_quoted_line_breaks_across_byte_ranges(spark, tmp_path):
    """Files read in many small ranges give the rows of a plain parser. The texts are made up for the test."""
    pick = random.Random(5)
    pieces = ["a", "bc ", "\n", "\n\n", '"', ",", "é", "ID,note,size"]
    expected = []
    for name in ("one.csv", "two.csv"):
        rows = [[str(i), "n" + "".join(pick.choices(pieces, k=pick.choice([1, 3, 9]))) + ".", pick.choice(["1.5", "NA", ""])] for i in range(1500)]
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as out:
            csv.writer(out, lineterminator="\n" if name == "one.csv" else "\r\n").writerows([["ID", "the\nnote", "size"], *rows])
        expected += [(int(i), note, float(size) if size == "1.5" else None) for i, note, size in rows]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        found = read_csv(spark, str(tmp_path), multi_line=True)
        assert found.columns == ["ID", "the\nnote", "size"]
        assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_field_that_never_closes_is_named(spark, tmp_path):
    (tmp_path / "open.csv").write_text('a,b\n1,"x\n2,y\n')
    with pytest.raises(Exception, match="never closes in .*open.csv"):
        csv_records(spark, str(tmp_path)).collect()

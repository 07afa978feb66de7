"""CSV round trips, Parquet overwrites into exact file counts, and month-partitioned writes."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from contrail.plans import jobs
from contrail.sources.csv import inferred_types, read_csv_inferred, read_csv_text, write_csv
from contrail.sources.parquet import check_output_path, sql_on_path, write_overwrite


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="contrail-src-")


def test_empty_text_reads_back_as_null(spark, scratch):
    df = spark.createDataFrame([("AA", "")], "Code string, Description string")
    write_csv(df, f"{scratch}/e", files=1)
    assert read_csv_text(spark, f"{scratch}/e", multi_line=True).first()["Description"] is None


def test_inference_reports_int_bigint_double_string(spark, scratch):
    path = f"{scratch}/raw.csv"
    with open(path, "w") as fh:
        fh.write("a,b,c,d,e\n007,9999999999,1.5,NA,x\n010,1,2,3,\n")
    got = [(r["column_name"], r["inferred_type"]) for r in inferred_types(spark, path).collect()]
    assert got == [("a", "int"), ("b", "bigint"), ("c", "double"), ("d", "string"),
                   ("e", "string")]
    assert read_csv_inferred(spark, path).first()["a"] == 7


@pytest.fixture()
def tiny_blocks(spark):
    """Files are cut into blocks of 3000 bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "3000", "spark.sql.files.openCostInBytes": "1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_windows_line_ends_do_not_join_values(spark, scratch):
    with open(f"{scratch}/w.csv", "w", newline="") as fh:
        fh.write('a,b\r\n1,"x\r\ny"\r\n2,z\r\n')
    assert [tuple(r) for r in read_csv_inferred(spark, f"{scratch}/w.csv", multi_line=None)
            .orderBy("a").collect()] == [(1, "x\r\ny"), (2, "z")]


def test_a_file_that_ends_within_quotes_is_refused(spark, scratch):
    with open(f"{scratch}/open.csv", "w") as fh:
        fh.write('a,b\n1,"x\n2,y\n')
    with pytest.raises(ValueError, match="ends within quotes"):
        read_csv_text(spark, f"{scratch}/open.csv", multi_line=None)


def test_output_inside_input_is_refused(spark, scratch):
    with pytest.raises(ValueError):
        check_output_path(f"{scratch}/in/out", [f"{scratch}/in"])
    with pytest.raises(ValueError):
        check_output_path(f"{scratch}/in", [f"file:{scratch}/in/"])
    check_output_path(f"{scratch}/input2", [f"{scratch}/in"])


def test_sql_on_path_needs_no_registered_table(spark, sf001):
    df = sql_on_path(spark, "SELECT count(*) AS n FROM {table}", f"{sf001}/carrier_codes.parquet")
    assert df.first()["n"] == spark.read.parquet(f"{sf001}/carrier_codes.parquet").count()


def test_both_strategies_are_timed_tagged_and_compared(spark, sf0001, scratch):
    out = jobs.compare_strategies(spark, f"{sf0001}/flight_legs.parquet",
                                  f"{sf0001}/carrier_codes.parquet", f"{scratch}/cmp")
    rows = {r["strategy"]: r for r in out.collect()}
    assert set(rows) == {"broadcast", "shuffle"}
    assert rows["broadcast"]["output_rows"] == rows["shuffle"]["output_rows"] > 0
    assert all(r["identical"] and r["seconds"] > 0 for r in rows.values())
    assert spark.sparkContext.getLocalProperty("spark.jobGroup.id") is None


def test_a_folder_with_foreign_files_is_never_replaced(spark, sf0001, scratch):
    target = f"{scratch}/notes"
    os.makedirs(target)
    with open(f"{target}/notes.txt", "w") as fh:
        fh.write("not a table")  # made up for the test
    flights = spark.read.parquet(f"{sf0001}/carrier_codes.parquet")
    with pytest.raises(ValueError, match="refusing"):
        write_overwrite(flights, target)
    assert os.path.exists(f"{target}/notes.txt")
    write_overwrite(flights, f"{scratch}/table")
    write_overwrite(flights, f"{scratch}/table")

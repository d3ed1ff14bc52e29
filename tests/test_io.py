import os
import uuid

import pytest
from loglens.sources.files import from_records, read_csv, read_delimited, number_range

PEOPLE = [(1, " ann", 12, 90.0, "Kylu"), (2, "bo, jr", None, 98.5, None), (3, None, 40, None, "Drimi"),
          (4, 'say "hi"', 13, 0.0, "kylu")]
SCHEMA = "id bigint, name string, age int, fv double, nation string"


def people(spark):
    return spark.createDataFrame(PEOPLE, SCHEMA)


def derby():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true"


def test_delimited_lines_by_position(spark, scratch):
    path = scratch + "/lines"
    spark.createDataFrame([("1,ann,12,90.5",), ("2,,x,",), ("3, bo",), ("x,y,1,2",)], "value string") \
        .write.text(path)
    parsed = read_delimited(spark, path, ",", "id bigint, name string, age int, fv double")
    got = sorted((tuple(r) for r in parsed.collect()), key=repr)
    assert got == sorted([(1, "ann", 12, 90.5), (2, "", None, None), (3, " bo", None, None),
                          (None, "y", 1, 2.0)], key=repr)


def test_records_and_ranges(spark):
    df = from_records(spark, ["Drimi,亢亐", "A,b,c", "Drimi,亢亐"], "ename string, cname string", sep=",")
    assert sorted(tuple(r) for r in df.collect()) == [("A", "b,c"), ("Drimi", "亢亐"), ("Drimi", "亢亐")]
    assert [r.id for r in number_range(spark, 1, 4).collect()] == [1, 2, 3]


def test_kafka_records_decode_to_strings(spark):
    import datetime as dt

    from loglens.sources.kafka import decode_messages

    raw = spark.createDataFrame(
        [(None, bytearray("1706745961963 1.0.1.0 books p 10.50".encode()), "orders", 0, 7,
          dt.datetime(2024, 2, 1, 0, 6, 4)),
         (bytearray(b"k1"), bytearray("é x".encode()), "orders", 1, 0, dt.datetime(2024, 2, 1, 0, 7))],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp_ntz")
    got = [tuple(r) for r in decode_messages(raw).orderBy("partition").collect()]
    assert got == [(None, "1706745961963 1.0.1.0 books p 10.50", "orders", 0, 7, dt.datetime(2024, 2, 1, 0, 6, 4)),
                   ("k1", "é x", "orders", 1, 0, dt.datetime(2024, 2, 1, 0, 7))]


def test_materialize_cuts_the_lineage(spark):
    from pyspark.sql import functions as F

    from loglens.session import materialize

    df = spark.range(100).groupBy((F.col("id") % 3).alias("k")).count()
    written = materialize(df, spark, "test-table")
    assert sorted(tuple(r) for r in written.collect()) == sorted(tuple(r) for r in df.collect())
    plan = written._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan and "FileScan parquet" in plan


def test_csv_quotes_by_doubling(spark, scratch):
    from loglens.plans.people import write_csv_table
    from loglens.sources.files import read_csv

    with open(scratch + "/in.csv", "w", encoding="utf-8") as f:
        f.write('1,"say ""hi"", bo",x\\y\n2,,""\n')
    assert [tuple(r) for r in read_csv(spark, scratch + "/in.csv", ["a", "b", "c"]).collect()][0] == ("1", 'say "hi", bo', "x\\y")
    rows = [(1, "", None, None, None), (2, None, 3, 1.5, ""), (3, 'a "b", c', 1, 0.0, "x\\"), (4, "\\", 1, 0.0, '"')]
    spark.createDataFrame(rows, SCHEMA).write.parquet(scratch + "/people.parquet")
    assert sorted(tuple(r) for r in write_csv_table(spark, scratch).collect()) == rows

import datetime as dt

from pyspark.sql import functions as F

from loglens.functions import ipv4_to_number, parse_compact_time, parse_game_time, split_words


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_ipv4_numbers(spark):
    values = ["255.255.255.255", "1.0.1.0", "0.0.0.0", "1.2.3", "1.2.3.256", "", "-",
              "2001:db8::1", "a.b.c.d", "1.2.3.4.5", "01.2.3.4", None]
    got = one_col(spark, values, ipv4_to_number)
    assert got == [4294967295, 16777472, 0, None, None, None, None, None, None, None, 16909060, None]


def test_split_words_follows_the_space_rules(spark):
    values = [" a  b  ", "a b a", "", "  ", "a\tb c", "x y z"]
    got = one_col(spark, values, split_words)
    assert got == [["", "a", "", "b"], ["a", "b", "a"], [""], [], ["a\tb", "c"], ["x y", "z"]]


def test_game_time(spark):
    values = ["2016年02月01日,星期一,09:00:00", "2024年2月3日,星期六,9:5:7", "2024年02月30日,星期五,10:00:00",
              "2024年02月03日,星期六,24:00:00", "2024-02-03 10:00:00", None]
    got = one_col(spark, values, parse_game_time)
    assert got == [dt.datetime(2016, 2, 1, 9), dt.datetime(2024, 2, 3, 9, 5, 7), None, None, None, None]


def test_compact_time(spark):
    got = one_col(spark, ["20240201000000", "20240230000000", "2024020100000", "x"], parse_compact_time)
    assert got == [dt.datetime(2024, 2, 1), None, None, None]


def test_leading_field_matches_split(spark):
    from loglens.functions import field, leading_field, split_fields

    values = ["a|b|c", "a", "", "|", "a||c", "|b", "a|", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for pos in range(4):
        rows = df.select(leading_field("v", "|", pos).alias("x"), field(split_fields("v", "|"), pos).alias("y"))
        assert [r.x for r in rows.collect()] == [r.y for r in rows.collect()]


def test_wall_clock_truncation_ignores_the_session_zone(spark):
    from loglens.functions import truncate_wall_clock

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 15),)], "t timestamp_ntz")
        row = df.select(truncate_wall_clock("t", "hour").alias("h"), truncate_wall_clock("t", "minute").alias("m")).first()
        assert (row.h, row.m) == (dt.datetime(2024, 3, 10, 2, 0), dt.datetime(2024, 3, 10, 2, 30))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_trailing_line_breaks_and_java_numbers_are_refused(spark):
    from pyspark.sql import functions as F

    from loglens.functions.ip import ipv4_to_number
    from loglens.functions.timefmt import parse_compact_time, parse_game_time
    from loglens.operators.parsing import finite_double, price_of

    good = ("1.0.1.0", "20240203130522", "2024年02月03日,x,13:05:22", "10.50", "7.5")
    rows = [good, *[tuple(v + end for v in good) for end in ("\r", "\n", "\r\n", "\u2028", "\u0085")]]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    found = df.select(ipv4_to_number("a"), parse_compact_time("b"), parse_game_time("c"), price_of(F.col("d")), finite_double(F.col("e"))).collect()
    assert None not in tuple(found[0])
    assert all(tuple(r) == (None,) * 5 for r in found[1:])
    levels = spark.createDataFrame([(v,) for v in ("7d", "0x1p3", "NaN", "Infinity", "1e999", "3", "-2.5", "1e2")], "v string")
    assert [r[0] for r in levels.select(finite_double(F.col("v"))).collect()] == [None] * 5 + [3.0, -2.5, 100.0]

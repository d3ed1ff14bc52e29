import decimal

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from loglens.operators.parsing import (parse_access_log, parse_clicks, parse_game_log_with_rejects,
                                       parse_ip_rules, parse_ip_rules_with_rejects, parse_orders_with_rejects)

RULES = ["start_ip|end_ip|start_num|end_num|continent|country|province|city|isp|code",
         "x|x|16777472|16778239|x|x|North|c|i|1",
         "x|x|16779264|16781311|x|x|South|c|i|2",
         "x|x|16779264|16781311|x|x|South|c|i|2",
         "",
         "x|x|1|2|x",
         "x|x|abc|20|x|x|Bad|c|i|3",
         "x|x|30|20|x|x|Backwards|c|i|4",
         "x|x|4294967290|4294967295|x|x|Top End|c|i|5",
         "x|x|4294967296|4294967297|x|x|Too Big|c|i|6"]


def rule_lines(spark, lines):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(lines)], "line_no bigint, value string")


def test_ip_rules_keep_valid_distinct_rules(spark):
    parsed = parse_ip_rules_with_rejects(rule_lines(spark, RULES))
    rules = sorted(tuple(r) for r in parsed.rows.collect())
    assert rules == [(16777472, 16778239, "North"), (16779264, 16781311, "South"),
                     (4294967290, 4294967295, "Top End")]
    assert sorted(r.line_no for r in parsed.rejects.collect()) == [1, 5, 6, 7, 8, 10]


def test_touching_rules_are_not_overlaps(spark):
    lines = ["x|x|0|9|x|x|A", "x|x|10|19|x|x|B", "x|x|20|65535|x|x|C", "x|x|65536|70000|x|x|D"]
    assert parse_ip_rules(rule_lines(spark, lines)).count() == 4


@pytest.mark.parametrize("lines", [
    ["x|x|0|100|x|x|A", "x|x|50|60|x|x|B"],
    ["x|x|0|100|x|x|A", "x|x|0|100|x|x|B"],
    ["x|x|0|200000|x|x|A", "x|x|150000|150000|x|x|B"],
    ["x|x|70000|80000|x|x|B", "x|x|0|4294967295|x|x|Everything"],
])
def test_overlapping_rules_fail_the_job(spark, lines):
    with pytest.raises((PySparkException, Py4JJavaError)):
        parse_ip_rules(rule_lines(spark, lines)).collect()


def test_overlaps_allowed_on_request(spark):
    lines = ["x|x|0|100|x|x|A", "x|x|50|60|x|x|B", "x|x|50|60|x|x|B"]
    assert parse_ip_rules(rule_lines(spark, lines), allow_overlaps=True).count() == 2


def test_access_log_takes_field_one(spark):
    lines = spark.createDataFrame([(1, "t|1.0.1.0|h"), (2, "t"), (3, ""), (4, "t|1.2.3|x"), (5, "t|1.0.1.0")],
                                  "line_id bigint, value string")
    got = sorted(tuple(r) for r in parse_access_log(lines).collect())
    assert got == [(1, "1.0.1.0", 16777472), (2, None, None), (3, None, None), (4, "1.2.3", None),
                   (5, "1.0.1.0", 16777472)]


def test_clicks(spark):
    urls = ["http://math.example.com/ann", "http://math.example.com/ann/", "http://math.x.example:80/x/ann?q=1",
            "https://ART.learnhub.example/bo#top", "math.learnhub.example/cy", None, "http://h.example/a?b=/c"]
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "click_id bigint, url string")
    got = [(r.subject, r.teacher) for r in parse_clicks(df).orderBy("click_id").collect()]
    assert got == [("math", "ann"), ("math", ""), ("math", "ann?q=1"), ("ART", "bo#top"), (None, "cy"),
                   (None, None), ("h", "c")]


def test_game_log_quarantines_short_lines(spark):
    lines = ["1|2016年02月01日,星期一,00:00:00|1.0.1.0|ann|mage|f|1|0|0",
             "4|2016年02月03日,星期三,12:00:00|1.0.1.0|ann|mage|f|7.5|0|0|extra",
             "2|2016年02月03日,星期三,12:00:00|1.0.1.0|ann|mage|f|NaN|0|0",
             "2|2016年02月03日,星期三,12:00:00|1.0.1.0|ann|mage|f|lvl|0|0",
             "2|2016年02月03日,星期三,12:00:00|1.0.1.0",
             ""]
    df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(lines)], "line_id bigint, value string")
    parsed = parse_game_log_with_rejects(df)
    rows = {r.line_id: r for r in parsed.rows.collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[1].level == 1.0 and rows[2].level == 7.5 and rows[3].level is None and rows[4].level is None
    assert sorted(r.line_id for r in parsed.rejects.collect()) == [5, 6]


def test_orders(spark):
    values = ["1 1.0.1.0 books p 10.50", "1 1.0.8.0 Books p 20", "1 - toys p N/A", "1 1.0.4.0 toys p -4.2",
              "1 1.0.4.0 toys", "1 1.0.4.0 toys p 1.234"]
    df = spark.createDataFrame([("orders", 0, i, v) for i, v in enumerate(values)],
                               "topic string, partition int, offset bigint, value string")
    parsed = parse_orders_with_rejects(df)
    got = [(r.category, r.price) for r in parsed.rows.orderBy("offset").collect()]
    assert got == [("books", decimal.Decimal("10.50")), ("Books", decimal.Decimal("20.00")), ("toys", None),
                   ("toys", decimal.Decimal("-4.20")), ("toys", None)]
    assert [r.offset for r in parsed.rejects.collect()] == [4]

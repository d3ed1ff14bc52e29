import datetime as dt

from loglens.operators import orders
from loglens.operators.parsing import parse_orders

#: Made-up messages: key, value, partition, offset and second of arrival after midnight of 1 February 2024.
MIDNIGHT_MS = 1706745600000
MESSAGES = [("a", f"{MIDNIGHT_MS} 1.0.1.0 books x 10.50", 0, 0, 60), ("a", f"{MIDNIGHT_MS} 1.0.1.0 books x 10.50", 1, 7, 61),
            (None, f"{MIDNIGHT_MS - 1} 1.2.3 toys y N/A", 0, 1, 62), (None, f"{MIDNIGHT_MS - 1} 1.2.3 toys y N/A", 0, 2, 62),
            ("b", "soon 1.0.1.0 toys z 1", 0, 3, 63), ("b", "too short", 0, 4, 64)]


def messages(spark):
    rows = spark.createDataFrame(MESSAGES, "key string, value string, partition int, offset bigint, s int")
    return rows.selectExpr("key", "value", "'orders' AS topic", "partition", "offset", "TIMESTAMP_NTZ'2024-02-01' + make_dt_interval(0, 0, 0, s) AS timestamp")


def test_orders_are_late_after_more_than_the_delay(spark):
    row = orders.late_order_share(parse_orders(messages(spark))).collect()
    assert [(str(r.minute), r.orders, r.late_orders, r.late_share) for r in row] == [("2024-02-01 00:01:00", 4, 3, 0.75)]

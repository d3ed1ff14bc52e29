import decimal

from loglens.operators import orders
from loglens.operators.parsing import parse_orders

D = decimal.Decimal


def frames(spark):
    msgs = ["x 1.0.1.0 books x 10.50", "x 1.0.8.0 toys x 20.00", "x 1.0.4.0 books x 4.25",
            "x 1.0.8.0 North x N/A"]
    m = spark.createDataFrame([("orders", 0, i, v) for i, v in enumerate(msgs)],
                              "topic string, partition int, offset bigint, value string")
    r = spark.createDataFrame([(16777472, 16778239, "North"), (16779264, 16781311, "South")],
                              "start_num bigint, end_num bigint, province string")
    return parse_orders(m), r


def test_revenue_breakdowns(spark):
    o, r = frames(spark)
    assert orders.total_revenue(o).first().revenue == D("34.75")
    assert {x.category: x.revenue for x in orders.revenue_by_category(o).collect()} == {
        "books": D("14.75"), "toys": D("20.00"), "North": D("0.00")}
    assert {x.province: x.revenue for x in orders.revenue_by_region(o, r).collect()} == {
        "North": D("10.50"), "South": D("20.00"), "unknown": D("4.25")}


def test_metrics_keep_category_and_province_apart(spark):
    o, r = frames(spark)
    got = {(x.metric, x.key): x.revenue for x in orders.order_metrics(o, r).collect()}
    assert got[("total", "TOTAL_INCOME")] == D("34.75")
    assert got[("category", "North")] == D("0.00") and got[("province", "North")] == D("10.50")
    assert len(got) == 1 + 3 + 3


def test_pairs_sum_to_each_breakdown(spark):
    o, r = frames(spark)
    pairs = orders.revenue_by_region_and_category(o, r).collect()
    assert sum(x.orders for x in pairs) == 4
    assert sum(x.revenue for x in pairs) == D("34.75")

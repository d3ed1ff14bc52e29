"""Revenue reports over typed orders ``(ip_num, category, price)``.

Prices are decimals, so every sum is exact and independent of the order in
which partitions are combined: batch, streaming and SQL results agree to the
cent. Sums of ``decimal(18,2)`` are ``decimal(28,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import truncate_wall_clock
from loglens.operators.ranges import range_lookup

TOTAL_KEY = "TOTAL_INCOME"


def revenue_sum(price: str = "price", precision: int = 28, scale: int = 2) -> Column:
    """Exact sum of non-null prices; 0.00 when there are none."""
    return F.coalesce(F.sum(price), F.lit(0).cast(f"decimal({precision},{scale})"))


def total_revenue(orders: DataFrame) -> DataFrame:
    """``revenue``: the sum of all prices (no quantity factor)."""
    return orders.agg(revenue_sum().alias("revenue"))


def revenue_by_category(orders: DataFrame) -> DataFrame:
    """``(category, revenue)``, categories compared exactly."""
    return orders.groupBy("category").agg(revenue_sum().alias("revenue"))


def locate_buyers(orders: DataFrame, rules: DataFrame, default: str = "unknown") -> DataFrame:
    """Orders with the ``province`` of their buyer address, or ``default``."""
    return range_lookup(orders, rules, "ip_num", default=default)


def revenue_by_region(orders: DataFrame, rules: DataFrame, default: str = "unknown") -> DataFrame:
    """``(province, revenue)`` with a ``default`` bucket for unmatched buyers."""
    located = locate_buyers(orders.select("ip_num", "price"), rules, default)
    return located.groupBy("province").agg(revenue_sum().alias("revenue"))


def revenue_by_region_and_category(orders: DataFrame, rules: DataFrame,
                                   default: str = "unknown") -> DataFrame:
    """``(province, category, revenue, orders)`` for every pair that occurs."""
    located = locate_buyers(orders.select("ip_num", "category", "price"), rules, default)
    return located.groupBy("province", "category").agg(
        revenue_sum().alias("revenue"), F.count(F.lit(1)).alias("orders"))


def revenue_per_minute(orders: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """``(minute, revenue, orders)`` per minute of the message time."""
    minute = truncate_wall_clock(F.col(time_col).cast("timestamp_ntz"), "minute")
    return orders.groupBy(minute.alias("minute")).agg(
        revenue_sum().alias("revenue"), F.count(F.lit(1)).alias("orders"))


EPOCH = "1970-01-01 00:00:00"


def order_time(ms_col: str = "order_ms"):
    """Epoch milliseconds as wall-clock UTC ``timestamp_ntz``, whatever the session zone."""
    return F.timestamp_add("MILLISECOND", F.col(ms_col), F.to_timestamp_ntz(F.lit(EPOCH)))


def hourly_revenue_by_region(orders: DataFrame, rules: DataFrame, default: str = "unknown") -> DataFrame:
    """``(hour, province, revenue, orders)`` by hour of order time; orders without one are left out."""
    timed = orders.where(F.col("order_ms").isNotNull()).select(
        truncate_wall_clock(order_time(), "hour").alias("hour"), "ip_num", "price")
    located = locate_buyers(timed, rules, default)
    return located.groupBy("hour", "province").agg(
        revenue_sum().alias("revenue"), F.count(F.lit(1)).alias("orders"))


def late_order_share(orders: DataFrame, delay_seconds: int = 60, time_col: str = "timestamp") -> DataFrame:
    """``(minute, orders, late_orders, late_share)`` per minute of the message time.

    An order is late if it was placed more than ``delay_seconds`` before its
    message arrived. Orders without an order time are left out.
    """
    arrived = F.col(time_col).cast("timestamp_ntz")
    is_late = F.timestamp_add("SECOND", F.lit(delay_seconds), order_time()) < arrived
    counts = (orders.where(F.col("order_ms").isNotNull()).groupBy(truncate_wall_clock(arrived, "minute").alias("minute"))
              .agg(F.count(F.lit(1)).alias("orders"), F.count_if(is_late).alias("late_orders")))
    return counts.withColumn("late_share", F.col("late_orders") / F.col("orders"))


def first_sent(messages: DataFrame) -> DataFrame:
    """Each order's first message: of those equal in topic, key and value, the earliest, then lowest partition and offset.

    A producer that gets no answer sends its message again. Repeats are combined
    before the shuffle, however many there are.
    """
    position = F.struct("timestamp", "partition", "offset")
    return messages.groupBy("topic", "key", "value").agg(F.min(position).alias("_first")).select("topic", "key", "value", "_first.*")


def order_metric_rows(located: DataFrame) -> DataFrame:
    """Each located order as three ``(metric, key, price)`` rows.

    One aggregation over these rows computes the total, per-category and
    per-province revenue together; category and province names never collide
    because the metric is part of the key.
    """
    pairs = F.array(
        F.struct(F.lit("total").alias("metric"), F.lit(TOTAL_KEY).alias("key")),
        F.struct(F.lit("category").alias("metric"), F.col("category").alias("key")),
        F.struct(F.lit("province").alias("metric"), F.col("province").alias("key")),
    )
    return located.select(F.inline(pairs), "price")


def order_metrics(orders: DataFrame, rules: DataFrame, default: str = "unknown") -> DataFrame:
    """``(metric, key, revenue)`` for the total, each category and each province."""
    located = locate_buyers(orders.select("ip_num", "category", "price"), rules, default)
    return order_metric_rows(located).groupBy("metric", "key").agg(revenue_sum().alias("revenue"))

"""Order revenue reports over ``order_messages`` (Kafka-shaped: key, value,
topic, partition, offset, timestamp) and the ``ip_rules`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import orders as ops
from loglens.operators.location import daily_shop_report
from loglens.operators.parsing import parse_ip_rules, parse_orders, parse_orders_with_rejects
from loglens.plans.ip_location import IP_RULES_SQL, IPV4_NUMBER_SQL, WEB_VISITS_SQL, web_visits
from loglens.plans.jobs import load_orders, publish_report
from loglens.session import fresh_dir, materialize
from loglens.sources.files import read_table


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_orders(read_table(spark, data_dir, "order_messages"))


def _rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_ip_rules(read_table(spark, data_dir, "ip_rules"))


def parse_orders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed orders: buyer address and number, category and price; short messages go to a quarantine table."""
    parsed = parse_orders_with_rejects(read_table(spark, data_dir, "order_messages"))
    materialize(parsed.rejects, spark, "order-quarantine")
    return parsed.rows.select("topic", "partition", "offset", "ip", "ip_num",
                                           "category", "price")


def order_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order messages with fewer than five fields, kept with their position."""
    return parse_orders_with_rejects(read_table(spark, data_dir, "order_messages")).rejects


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of all prices."""
    return ops.total_revenue(_orders(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per item category."""
    return ops.revenue_by_category(_orders(spark, data_dir))


def revenue_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per buyer province, with an ``unknown`` bucket."""
    return ops.revenue_by_region(_orders(spark, data_dir), _rules(spark, data_dir))


def revenue_by_province_and_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and order count per (province, category)."""
    return ops.revenue_by_region_and_category(_orders(spark, data_dir), _rules(spark, data_dir))


def hourly_revenue_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and order count per hour of order time and buyer province."""
    return ops.hourly_revenue_by_region(_orders(spark, data_dir), _rules(spark, data_dir))


def late_order_share(spark: SparkSession, data_dir: str, delay_seconds: int = 60) -> DataFrame:
    """Per minute of broker time, the share of orders that arrived more than ``delay_seconds`` late."""
    return ops.late_order_share(_orders(spark, data_dir), delay_seconds)


def load_order_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The order topic loaded into a clean table by order day, each order once; returns the table read back."""
    out = out_dir or fresh_dir(spark, "order-table")
    return load_orders(read_table(spark, data_dir, "order_messages"), _rules(spark, data_dir), f"{out}/orders", f"{out}/quarantine")


def shop_daily_report(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Visits, orders, revenue and orders per visit of every day and province, written as a table and read back."""
    report = daily_shop_report(web_visits(spark, data_dir), load_order_table(spark, data_dir))
    return publish_report(report, table_path or fresh_dir(spark, "shop-report"))


def order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, per-category and per-province revenue as ``(metric, key, revenue)``."""
    return ops.order_metrics(_orders(spark, data_dir), _rules(spark, data_dir))


# --- SQL oracles (DuckDB dialect) -------------------------------------------

ORDERS_WITH_TIME_SQL = f"""SELECT topic, "partition", "offset", "timestamp",
  CASE WHEN regexp_full_match(f[1], '[0-9]{{1,13}}') THEN CAST(f[1] AS BIGINT) END AS order_ms, f[2] AS ip,
  {IPV4_NUMBER_SQL.format(ip='f[2]')} AS ip_num, f[3] AS category, f[4] AS product,
  CASE WHEN regexp_full_match(f[5], '-?[0-9]+(\\.[0-9]{{1,2}})?') THEN TRY_CAST(f[5] AS DECIMAL(18,2)) END AS price
FROM (SELECT *, string_split(value, ' ') AS f FROM order_messages) WHERE len(f) >= 5"""

PARSE_ORDERS_SQL = f"""SELECT topic, "partition", "offset", ip, ip_num, category, price
FROM ({ORDERS_WITH_TIME_SQL})"""

_ORD = f"({ORDERS_WITH_TIME_SQL})"

TOTAL_REVENUE_SQL = f"SELECT COALESCE(SUM(price), 0) AS revenue FROM {_ORD}"
REVENUE_BY_CATEGORY_SQL = f"SELECT category, COALESCE(SUM(price), 0) AS revenue FROM {_ORD} GROUP BY category"
_LOCATED = f"""(SELECT o.*, COALESCE(r.province, 'unknown') AS province FROM {_ORD} o
  LEFT JOIN ({IP_RULES_SQL}) r ON o.ip_num BETWEEN r.start_num AND r.end_num)"""
REVENUE_BY_PROVINCE_SQL = f"SELECT province, COALESCE(SUM(price), 0) AS revenue FROM {_LOCATED} GROUP BY province"
REVENUE_BY_PROVINCE_AND_CATEGORY_SQL = f"""SELECT province, category, COALESCE(SUM(price), 0) AS revenue,
  COUNT(*) AS orders FROM {_LOCATED} GROUP BY province, category"""
ORDER_METRICS_SQL = f"""SELECT 'total' AS metric, 'TOTAL_INCOME' AS key, COALESCE(SUM(price), 0) AS revenue FROM {_ORD}
UNION ALL SELECT 'category', category, COALESCE(SUM(price), 0) FROM {_ORD} GROUP BY category
UNION ALL SELECT 'province', province, COALESCE(SUM(price), 0) FROM {_LOCATED} GROUP BY province"""
REVENUE_PER_MINUTE_SQL = f"""SELECT date_trunc('minute', "timestamp") AS minute,
  COALESCE(SUM(price), 0) AS revenue, COUNT(*) AS orders FROM {_ORD} GROUP BY 1"""
LATE_ORDER_SHARE_SQL = f"""SELECT *, late_orders / orders AS late_share FROM (
  SELECT date_trunc('minute', "timestamp") AS minute, COUNT(*) AS orders,
    COUNT(*) FILTER (WHERE epoch_ms(order_ms) + INTERVAL 60 SECOND < "timestamp") AS late_orders
  FROM {_ORD} WHERE order_ms IS NOT NULL GROUP BY 1)"""
_FIRST_SENT = """(SELECT * FROM order_messages QUALIFY
  row_number() OVER (PARTITION BY topic, key, value ORDER BY "timestamp", "partition", "offset") = 1)"""
LOAD_ORDER_TABLE_SQL = f"""SELECT topic, "partition", "offset", epoch_ms(order_ms) AS order_time, category, product, price,
  province, CAST(epoch_ms(order_ms) AS DATE) AS day FROM {_LOCATED.replace("order_messages", _FIRST_SENT)}"""
SHOP_DAILY_REPORT_SQL = f"""SELECT *, CASE WHEN visits > 0 THEN orders / visits END AS orders_per_visit FROM (
  SELECT day, province, CAST(SUM(v) AS BIGINT) AS visits, CAST(SUM(o) AS BIGINT) AS orders, COALESCE(SUM(price), 0) AS revenue FROM (
    SELECT CAST(visit_start AS DATE) AS day, province, 1 AS v, 0 AS o, NULL AS price FROM ({WEB_VISITS_SQL})
    UNION ALL SELECT day, province, 0, 1, price FROM ({LOAD_ORDER_TABLE_SQL})) GROUP BY day, province)"""
TOTAL_REVENUE_BY_KEY_SQL = f"SELECT 'TOTAL_INCOME' AS key, COALESCE(SUM(price), 0) AS revenue FROM {_ORD}"
ORDER_MESSAGE_REJECTS_SQL = """SELECT topic, "partition", "offset", value FROM order_messages
WHERE len(string_split(value, ' ')) < 5"""
HOURLY_REVENUE_BY_PROVINCE_SQL = f"""SELECT date_trunc('hour', epoch_ms(order_ms)) AS hour, province,
  COALESCE(SUM(price), 0) AS revenue, COUNT(*) AS orders FROM {_LOCATED} WHERE order_ms IS NOT NULL GROUP BY 1, 2"""

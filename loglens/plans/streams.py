"""Streaming reports over the ``text_lines``, ``order_messages`` and ``ip_rules`` tables.

Each function reads a table as a stream, runs a checkpointed query until all
available input is processed, and returns the sink's content read back. The
checkpoint and sink folders are new folders below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglens.operators import location
from loglens.operators import orders as order_ops
from loglens.operators.parsing import parse_access_log, parse_game_log, parse_ip_rules, parse_orders
from loglens.plans import game as _game_sql
from loglens.plans import ip_location as _ip_sql
from loglens.plans import orders as _orders_sql
from loglens.plans import text as _text_sql
from loglens.session import fresh_dir, materialize
from loglens.sources import jdbc, kafka
from loglens.sources.files import read_table
from loglens.sources.topic_log import SCHEMA, topic_log_stream
from loglens.streaming import queries as sq
from loglens.streaming.sinks import batch_folder_writer, merge_writer, read_batches, read_latest, run_of
from loglens.streaming.sources import table_stream


def _folders(spark: SparkSession, label: str) -> tuple[str, str]:
    base = fresh_dir(spark, label)
    return f"{base}/sink", f"{base}/checkpoint"


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_orders(table_stream(spark, data_dir, "order_messages"))


def _rules(spark: SparkSession, data_dir: str) -> DataFrame:
    # Validated once when the query starts and written to the checkpoint folder:
    # every micro-batch joins that small table instead of re-parsing the rules.
    return materialize(parse_ip_rules(read_table(spark, data_dir, "ip_rules")), spark, "ip-rules")


def _run_aggregate(spark: SparkSession, agg: DataFrame, keys: list[str], label: str,
                   output_mode: str = "complete", trigger: str | None = None) -> DataFrame:
    sink, checkpoint = _folders(spark, label)
    available_now = trigger is None
    query = sq.start_running_aggregate(agg, sink, checkpoint, output_mode, trigger, available_now, keys)
    sq.drain(query, available_now)
    return read_latest(spark, sink, keys, agg.schema)


def stream_batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of each micro-batch on the 5-second trigger, all batches together."""
    sink, checkpoint = _folders(spark, "batch-words")
    lines = table_stream(spark, data_dir, "text_lines")
    query = sq.start_batch_word_count(lines, sink, checkpoint)
    sq.drain(query)
    return read_batches(spark, sink, sq.running_word_counts(lines).schema).select(F.col("batch_id").cast("bigint"), "word", "counts")


def stream_console_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """The first ``rows`` lines of every micro-batch of the text stream, as printed."""
    sink, checkpoint = _folders(spark, "console-preview")
    lines = table_stream(spark, data_dir, "text_lines")
    query = sq.start_logged_preview(lines, sink, checkpoint, rows)
    sq.drain(query)
    return read_batches(spark, sink, lines.schema).select(F.col("batch_id").cast("bigint"), "line_id", "file", "value")


def stream_running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative word counts over the text stream."""
    agg = sq.running_word_counts(table_stream(spark, data_dir, "text_lines"))
    return _run_aggregate(spark, agg, ["word"], "running-words").select("word", "counts")


def stream_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total revenue under ``TOTAL_INCOME``."""
    agg = sq.total_revenue_stream(_orders(spark, data_dir))
    return _run_aggregate(spark, agg, ["key"], "total-revenue").select("key", "revenue")


def stream_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running revenue per category."""
    agg = sq.revenue_by_category_stream(_orders(spark, data_dir))
    return _run_aggregate(spark, agg, ["category"], "category-revenue", "update").select(
        "category", "revenue")


def stream_revenue_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running revenue per buyer province; rules are read once at start."""
    agg = sq.revenue_by_region_stream(_orders(spark, data_dir), _rules(spark, data_dir))
    return _run_aggregate(spark, agg, ["province"], "province-revenue", "update").select(
        "province", "revenue")


def stream_order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, category and province revenue from one query and one checkpoint."""
    agg = sq.order_metrics_stream(_orders(spark, data_dir), _rules(spark, data_dir))
    return _run_aggregate(spark, agg, ["metric", "key"], "order-metrics", "update").select(
        "metric", "key", "revenue")


def stream_hits_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running requests per province over the access log read as a stream."""
    log = parse_access_log(table_stream(spark, data_dir, "access_lines"))
    agg = sq.hits_by_region_stream(log, _rules(spark, data_dir))
    return _run_aggregate(spark, agg, ["province"], "province-hits", "update").select("province", "counts")


def stream_revenue_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running revenue and order count per minute of broker time."""
    agg = sq.revenue_per_minute_stream(_orders(spark, data_dir))
    return _run_aggregate(spark, agg, ["minute"], "minute-revenue", "update").select(
        "minute", "revenue", "orders")


def closed_hourly_revenue(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Revenue per hour of order time, closed ten minutes after the hour, and that of later orders.

    ``folder`` keeps results, late orders and progress from one call to the next.
    """
    folder = folder or fresh_dir(spark, "hourly-revenue")
    query = sq.start_closed_hourly_revenue(_orders(spark, data_dir), f"{folder}/hours", f"{folder}/late", f"{folder}/checkpoint", available_now=True)
    sq.drain(query, available_now=True)
    return sq.read_hourly_revenue(spark, f"{folder}/hours", f"{folder}/late")


def missing_logout_alerts(spark: SparkSession, data_dir: str, folder: str | None = None, limit_hours: int = 12) -> DataFrame:
    """One alert for each login still open after ``limit_hours``.

    ``folder`` keeps state and alerts from one call to the next, which goes on where the last one stopped.
    """
    folder = folder or fresh_dir(spark, "logout-alerts")
    events = parse_game_log(table_stream(spark, data_dir, "game_log"))
    query = sq.start_logout_watch(events, f"{folder}/players", f"{folder}/checkpoint", limit_hours, available_now=True)
    sq.drain(query, available_now=True)
    return sq.read_logout_alerts(spark, f"{folder}/players", limit_hours)


def order_visits(requests: DataFrame, orders: DataFrame, folder: str | None = None, gap_seconds: int = 1800) -> DataFrame:
    """Each order of a stream with the start of the web visit it came from, found in a stream of ``(ip_num, time)`` requests.

    Both streams are read to their present end. A later request can still join two visits, so requests are kept
    as running counts per address and stretch of time, and orders as they are; the two are joined when read.
    ``folder`` keeps both, and their progress, from one call to the next.
    """
    spark = orders.sparkSession
    folder = folder or fresh_dir(spark, "order-visits")
    stretches, keys = location.request_stretches(requests, gap_seconds), ["ip_num", "stretch"]
    counting = sq.start_running_aggregate(stretches, f"{folder}/requests", f"{folder}/requests-checkpoint", "update", available_now=True, keys=keys)
    timed = orders.select("topic", "partition", "offset", "ip_num", order_ops.order_time().alias("order_time"), "price")
    keep = batch_folder_writer(f"{folder}/orders", run=run_of(spark, f"{folder}/orders-checkpoint"))
    copying = sq.start_foreach_batch(timed, keep, f"{folder}/orders-checkpoint", available_now=True)
    for query in (counting, copying):
        sq.drain(query, available_now=True)
    found = read_batches(spark, f"{folder}/orders", timed.schema).select(*timed.columns)
    return location.with_visit_start(found, read_latest(spark, f"{folder}/requests", keys, stretches.schema), gap_seconds)


def order_revenue_counters(spark: SparkSession, data_dir: str, url: str, table: str, properties: dict[str, str] | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Revenue counters kept in a database ``table`` with one row per metric and key, read back from there.

    Every 5 seconds, the totals that changed are merged into the table as absolute values; progress
    is committed after that. The table is made if it doesn't exist. With the ``checkpoint`` of an earlier call, counting goes on from there.
    """
    checkpoint = checkpoint or fresh_dir(spark, "order-counters-checkpoint")
    agg = sq.order_counters(_orders(spark, data_dir), _rules(spark, data_dir))
    jdbc.write_jdbc(spark.createDataFrame([], agg.schema), url, table, properties, column_types="metric VARCHAR(1000), key VARCHAR(1000)")
    query = sq.start_foreach_batch(agg, merge_writer(url, table, ["metric", "key"], properties), checkpoint, "update", sq.DEFAULT_TRIGGER)
    sq.drain(query)
    return jdbc.read_jdbc(spark, url, table, properties).select("metric", "key", "value")


def stream_resumable_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages copied exactly once to a Parquet sink, read back."""
    sink, checkpoint = _folders(spark, "message-copy")
    messages = kafka.decode_messages(table_stream(spark, data_dir, "order_messages"))
    query = sq.start_message_copy(messages, sink, checkpoint, available_now=True)
    sq.drain(query, available_now=True)
    return spark.read.parquet(sink)


def copy_topic(spark: SparkSession, topic_log: str, folder: str | None = None) -> DataFrame:
    """Messages of a topic log, each copied exactly once, from the saved offsets on.

    ``folder`` keeps messages and offsets from one call to the next; each call starts where the last one stopped, with a
    checkpoint of its own. Every micro-batch is stored first, then the next offset of each partition. A stop between the
    two leaves a batch without offsets, so the start then also follows from the messages of such batches.
    """
    folder = folder or fresh_dir(spark, "topic-copy")
    sink, store, checkpoint = f"{folder}/messages", f"{folder}/offsets", fresh_dir(spark, "topic-copy-checkpoint")
    positions = kafka.offsets_as_dict(kafka.resume_positions(spark, read_batches(spark, sink, StructType.fromDDL(SCHEMA)), store))
    run = run_of(spark, checkpoint)
    keep = batch_folder_writer(sink, run=run)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        keep(batch, batch_id)
        kafka.save_offsets(batch, store, batch_id, run)
        batch.unpersist()

    query = sq.start_foreach_batch(topic_log_stream(spark, topic_log, positions), write, checkpoint, available_now=True)
    sq.drain(query, available_now=True)
    return read_batches(spark, sink, StructType.fromDDL(SCHEMA)).select(*kafka.MESSAGE_COLUMNS)


# --- SQL oracles (DuckDB dialect): a drained stream equals the batch result ---

STREAM_RUNNING_WORD_COUNT_SQL = _text_sql.WORD_COUNTS_SQL
STREAM_HITS_BY_PROVINCE_SQL = _ip_sql.HITS_BY_PROVINCE_SQL
STREAM_TOTAL_REVENUE_SQL = _orders_sql.TOTAL_REVENUE_BY_KEY_SQL
STREAM_REVENUE_BY_CATEGORY_SQL = _orders_sql.REVENUE_BY_CATEGORY_SQL
STREAM_REVENUE_BY_PROVINCE_SQL = _orders_sql.REVENUE_BY_PROVINCE_SQL
STREAM_ORDER_METRICS_SQL = _orders_sql.ORDER_METRICS_SQL
STREAM_REVENUE_PER_MINUTE_SQL = _orders_sql.REVENUE_PER_MINUTE_SQL
CLOSED_HOURLY_REVENUE_SQL = f"""SELECT hour, COALESCE(SUM(price) FILTER (WHERE NOT late), 0) AS revenue, COUNT(*) FILTER (WHERE NOT late) AS orders,
  COALESCE(SUM(price) FILTER (WHERE late), 0) AS late_revenue, COUNT(*) FILTER (WHERE late) AS late_orders
FROM (SELECT price, date_trunc('hour', epoch_ms(order_ms)) AS hour,
  COALESCE("timestamp" > date_trunc('hour', epoch_ms(order_ms)) + INTERVAL 70 MINUTE, FALSE) AS late FROM ({_orders_sql.ORDERS_WITH_TIME_SQL})) GROUP BY hour"""
MISSING_LOGOUT_ALERTS_SQL = f"""SELECT username, login_time, login_time + INTERVAL 12 HOUR AS alert_time FROM ({_game_sql.SESSION_LENGTHS_SQL})
WHERE (logout_time IS NULL OR logout_time > login_time + INTERVAL 12 HOUR)
  AND login_time + INTERVAL 12 HOUR <= (SELECT MAX(time) FROM ({_game_sql.PARSE_GAME_LOG_SQL}))"""
STREAM_RESUMABLE_COPY_SQL = 'SELECT key, value, topic, "partition", "offset" FROM order_messages'

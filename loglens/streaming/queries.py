"""Checkpointed streaming queries: word counts, running revenue, message copy.

Every ``start_*`` function returns a started ``StreamingQuery``. By default it
runs on a fixed processing-time trigger (5 seconds, the batch interval the
jobs were designed for); ``available_now=True`` instead processes what is
available in bounded batches and stops, which suits scheduled catch-up runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loglens.functions import truncate_wall_clock
from loglens.operators import orders as order_ops
from loglens.operators.text import words

DEFAULT_TRIGGER = "5 seconds"


def _trigger(writer, trigger: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)


def drain(query: StreamingQuery, available_now: bool = False) -> None:
    """Wait until the query has processed all input available now, then stop it."""
    if available_now:
        query.awaitTermination()
    else:
        query.processAllAvailable()
        query.stop()
    if query.exception() is not None:
        raise query.exception()


# --- words -------------------------------------------------------------------


def running_word_counts(lines: DataFrame) -> DataFrame:
    """Streaming ``(word, counts)`` over all batches so far; state keeps every word."""
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("counts"))


# --- running aggregates -------------------------------------------------------


def total_revenue_stream(orders: DataFrame) -> DataFrame:
    """Running total revenue under the key ``TOTAL_INCOME``."""
    return order_ops.total_revenue(orders).select(F.lit(order_ops.TOTAL_KEY).alias("key"), "revenue")


def revenue_by_category_stream(orders: DataFrame) -> DataFrame:
    return order_ops.revenue_by_category(orders)


def revenue_by_region_stream(orders: DataFrame, rules: DataFrame, default: str = "unknown") -> DataFrame:
    """Running revenue per province; ``rules`` is static and joined once per batch."""
    return order_ops.revenue_by_region(orders, rules, default)


def order_metrics_stream(orders: DataFrame, rules: DataFrame, default: str = "unknown") -> DataFrame:
    """Total, per-category and per-province revenue from one aggregation and checkpoint."""
    return order_ops.order_metrics(orders, rules, default)


def revenue_per_minute_stream(orders: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Running revenue and order count per minute of broker time.

    No watermark is set, so no late message is ever dropped; state holds one
    row per minute seen.
    """
    return order_ops.revenue_per_minute(orders, time_col)


def order_counters(orders: DataFrame, rules: DataFrame, default: str = "unknown") -> DataFrame:
    """``(metric, key, value)`` running revenue counters for the counter store."""
    return order_metrics_stream(orders, rules, default).withColumnRenamed("revenue", "value")


# --- message copy ---------------------------------------------------------------

def start_message_copy(messages: DataFrame, sink: str, checkpoint: str, columns: Sequence[str] = (
        "key", "value", "topic", "partition", "offset"), trigger: str | None = DEFAULT_TRIGGER,
        available_now: bool = False) -> StreamingQuery:
    """Copy messages to a Parquet folder exactly once across restarts.

    The file sink records each batch's files in its own log, so a replayed
    batch replaces, rather than adds to, its output.
    """
    writer = (messages.select(*columns).writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, trigger, available_now).start()


def start_console_preview(df: DataFrame, rows: int = 10, output_mode: str = "append",
                          trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Print the first ``rows`` rows of every micro-batch to the console."""
    writer = (df.writeStream.format("console").option("numRows", str(rows))
              .option("truncate", "false").outputMode(output_mode))
    return _trigger(writer, trigger, False).start()

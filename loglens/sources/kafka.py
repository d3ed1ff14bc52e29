"""Kafka messages as DataFrames, with positions saved between runs.

``kafka_stream`` and ``kafka_batch`` need Spark's Kafka connector on the class
path (``org.apache.spark:spark-sql-kafka-0-10``). The offset helpers work on any
DataFrame shaped like Kafka records (``topic, partition, offset, ...``), so the
same code can replay a topic that was exported to files.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def decode_messages(raw: DataFrame) -> DataFrame:
    """Keys and values as UTF-8 strings, broker time as wall-clock time."""
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic", F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
    )


def starting_offsets_json(saved: Mapping[str, Mapping[int, int]] | None, topics: Sequence[str],
                          partitions: Mapping[str, Sequence[int]] | None = None) -> str:
    """Kafka ``startingOffsets`` option: saved positions, ``-2`` (earliest) elsewhere.

    Kafka's reader wants every partition named, so ``partitions`` lists those of
    each topic; saved ones are known already.
    """
    if not saved:
        return "earliest"
    spec = {}
    for topic in topics:
        start = {p: -2 for p in (partitions or {}).get(topic, ())} | dict(saved.get(topic, {}))
        if not start:
            raise ValueError(f"no partition of topic {topic} is known; list them in partitions")
        spec[topic] = {str(p): int(o) for p, o in sorted(start.items())}
    return json.dumps(spec)


def kafka_stream(spark: SparkSession, brokers: str, topics: Sequence[str],
                 saved_offsets: Mapping[str, Mapping[int, int]] | None = None,
                 max_offsets_per_trigger: int | None = None, partitions: Mapping[str, Sequence[int]] | None = None,
                 **options: str) -> DataFrame:
    """A stream of decoded messages, starting at saved offsets or the earliest.

    Once a query has a checkpoint, Spark resumes from it and ignores the start.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets_json(saved_offsets, topics, partitions)))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in options.items():
        reader = reader.option(key, value)
    return decode_messages(reader.load())


def kafka_batch(spark: SparkSession, brokers: str, topics: Sequence[str],
                saved_offsets: Mapping[str, Mapping[int, int]] | None = None,
                partitions: Mapping[str, Sequence[int]] | None = None, **options: str) -> DataFrame:
    """The messages currently in the topics, from saved offsets to the latest."""
    reader = (spark.read.format("kafka").option("kafka.bootstrap.servers", brokers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets_json(saved_offsets, topics, partitions))
              .option("endingOffsets", "latest"))
    for key, value in options.items():
        reader = reader.option(key, value)
    return decode_messages(reader.load())


def after_saved_offsets(messages: DataFrame, saved: DataFrame | None) -> DataFrame:
    """Messages at or after each partition's saved next offset; all when none is saved.

    ``saved`` has one row per ``(topic, partition)`` with ``next_offset``; it is
    as small as the number of partitions of the topics.
    """
    if saved is None:
        return messages
    start = saved.select("topic", "partition", F.col("next_offset").alias("_start"))
    joined = messages.join(start, ["topic", "partition"], "left")
    return joined.where(F.col("offset") >= F.coalesce("_start", F.lit(0))).drop("_start")


def next_offsets(batch: DataFrame) -> DataFrame:
    """``(topic, partition, next_offset)``: one past the last offset read per partition."""
    return batch.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))


def save_offsets(batch: DataFrame, store: str, batch_id: int, run: int = 0) -> None:
    """Record the batch's next offsets under ``store``; rewriting a batch of the same run is harmless."""
    (next_offsets(batch).coalesce(1)
     .write.mode("overwrite").parquet(f"{store}/run={run}/batch_id={batch_id}"))


def load_offsets(spark: SparkSession, store: str) -> DataFrame | None:
    """The latest saved next offset per partition, or None when nothing is saved."""
    try:
        saved = spark.read.parquet(store)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return saved.groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset"))


def resume_positions(spark: SparkSession, stored: DataFrame, store: str) -> DataFrame:
    """Next offset per partition after a stop: the saved one, or that after messages stored without saving it.

    ``stored`` are the messages with their ``run`` and ``batch_id``; only batches without saved offsets are read.
    """
    after = next_offsets(stored)
    if (saved := load_offsets(spark, store)) is None:
        return after
    done = spark.read.parquet(store).select("run", "batch_id").distinct()
    unsaved = next_offsets(stored.join(F.broadcast(done), ["run", "batch_id"], "left_anti"))
    return saved.unionByName(unsaved).groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset"))


def offsets_as_dict(saved: DataFrame | None) -> dict[str, dict[int, int]]:
    """Saved offsets as ``{topic: {partition: offset}}`` for :func:`kafka_stream`.

    The table has one row per topic partition, so collecting it is cheap.
    """
    out: dict[str, dict[int, int]] = {}
    if saved is None:
        return out
    for row in saved.collect():
        out.setdefault(row["topic"], {})[int(row["partition"])] = int(row["next_offset"])
    return out

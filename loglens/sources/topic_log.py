"""Topics kept as files, and a stream that reads them by offset, as from a broker.

A log has one folder for each topic, partition and segment, which is named by the first
offset it may hold: ``topic=orders/partition=3/segment=200000``. A reader that starts at some offset
goes straight to its segment and never opens those before. ``_ends`` tells up to which offset each partition is complete.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from loglens.streaming.sinks import read_written

SCHEMA = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp_ntz"
SEGMENT = 100_000
_ENDS = "topic string, partition int, next_offset bigint"


def write_topic_log(messages: DataFrame, path: str, segment: int = SEGMENT) -> None:
    """Add messages (``SCHEMA``) to the log; they come after those that it holds.

    Readers see them once all are written. Each task writes whole segments, so a busy partition is spread like any other.
    """
    spark, first = messages.sparkSession, (F.col("offset") - F.col("offset") % segment).alias("segment")
    rows = messages.select("key", "value", "topic", "partition", "offset", F.col("timestamp").cast("timestamp_ntz").alias("timestamp"), first)
    place = ["topic", "partition", "segment"]
    rows.repartition(*place).sortWithinPartitions(*place, "offset").write.mode("append").partitionBy(*place).parquet(path)
    before = read_written(spark, f"{path}/_ends", f"{_ENDS}, load bigint")
    now = messages.select("topic", "partition", (F.col("offset") + 1).alias("next_offset"))
    ends = before.select("topic", "partition", "next_offset").unionByName(now).groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset"))
    ends.coalesce(1).write.parquet(f"{path}/_ends/load={time.time_ns()}")


def topic_log_stream(spark: SparkSession, path: str, saved_offsets: Mapping[str, Mapping[int, int]] | None = None) -> DataFrame:
    """The log's messages as a stream, starting at saved offsets, or at the earliest where none is saved.

    Once a query has a checkpoint, it goes on from there.
    """
    spark.dataSource.register(TopicLog)
    return spark.readStream.format(TopicLog.name()).option("path", path).option("startingOffsets", json.dumps(saved_offsets or {})).load()


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path.removeprefix("file:"))


def _folders(files: fs.FileSystem, path: str, name: str) -> dict[str, str]:
    """Values and paths of the folders ``<name>=<value>``."""
    found = files.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return {f.base_name.partition("=")[2]: f.path for f in found if f.base_name.startswith(f"{name}=")}


@dataclass
class Slice(InputPartition):
    """Messages of one segment from offset ``low`` on, before ``high``."""

    segment: str
    topic: str
    partition: int
    low: int
    high: int


class TopicLog(DataSource):
    """Spark data source ``topic_log``; see :func:`topic_log_stream`."""

    @classmethod
    def name(cls) -> str:
        return "topic_log"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return TopicLogReader(self.options["path"], json.loads(self.options.get("startingOffsets", "{}")))


class TopicLogReader(DataSourceStreamReader):
    """Positions are ``{topic: {partition: next offset}}``."""

    def __init__(self, path: str, start: dict[str, dict[str, int]]):
        self.path, self.start = path, start

    def initialOffset(self) -> dict:
        return self.start

    def latestOffset(self) -> dict:
        files, path = _open(self.path)
        loads = _folders(files, f"{path}/_ends", "load")
        ends: dict[str, dict[str, int]] = {}
        for load in sorted(loads, key=int, reverse=True):
            parts = [f.path for f in files.get_file_info(fs.FileSelector(loads[load])) if f.base_name.endswith(".parquet")]
            for row in ds.dataset(parts, filesystem=files).to_table().to_pylist() if parts else []:
                ends.setdefault(row["topic"], {})[str(row["partition"])] = row["next_offset"]
            if parts:  # the newest load knows all partitions
                break
        return ends

    def partitions(self, start: dict, end: dict) -> list[Slice]:
        files, path = _open(self.path)
        found = []
        for topic, ends in end.items():
            for partition, high in ends.items():
                low = start.get(topic, {}).get(partition, 0)
                if low >= high:
                    continue
                segments = _folders(files, f"{path}/topic={topic}/partition={partition}", "segment")
                firsts = sorted(map(int, segments))
                for first, after in zip(firsts, [*firsts[1:], high]):
                    if first < high and after > low:
                        found.append(Slice(segments[str(first)], topic, int(partition), low, high))
        return found

    def read(self, partition: Slice) -> Iterator[pa.RecordBatch]:
        files, _ = _open(self.path)
        parts = [f.path for f in files.get_file_info(fs.FileSelector(partition.segment)) if f.base_name.endswith(".parquet")]
        wanted = (ds.field("offset") >= partition.low) & (ds.field("offset") < partition.high)
        for batch in ds.dataset(parts, filesystem=files).to_batches(columns=["key", "value", "offset", "timestamp"], filter=wanted):
            n = len(batch)
            topic, number = pa.array([partition.topic] * n, pa.string()), pa.array([partition.partition] * n, pa.int32())
            time_ = batch.column("timestamp").cast(pa.timestamp("us"))
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("value"), topic, number, batch.column("offset"), time_],
                                             ["key", "value", "topic", "partition", "offset", "timestamp"])

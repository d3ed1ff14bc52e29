import datetime as dt
import decimal
import os
import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from loglens.plans.streams import closed_hourly_revenue, copy_topic, missing_logout_alerts
from loglens.sources import kafka
from loglens.sources.topic_log import TopicLogReader, write_topic_log

D = decimal.Decimal


def add_text(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def order_files(spark, folder, batches, base=0):
    for i, values in enumerate(batches):
        df = spark.createDataFrame([("orders", 0, base + i * 100 + j, v) for j, v in enumerate(values)],
                                   "topic string, partition int, offset bigint, value string")
        df.coalesce(1).write.mode("append").parquet(folder)


SCHEMA = "topic string, partition int, offset bigint, value string"


def test_saved_offsets(spark):
    msgs = spark.createDataFrame([("orders", p, o, "v") for p in (0, 1) for o in range(5)], SCHEMA)
    nxt = kafka.next_offsets(msgs.where("offset < 3"))
    rest = kafka.after_saved_offsets(msgs, nxt.where("partition = 0"))
    assert rest.count() == 2 + 5
    assert kafka.starting_offsets_json(None, ["orders"]) == "earliest"
    assert kafka.starting_offsets_json({"orders": {0: 3}}, ["orders"]) == '{"orders": {"0": 3}}'
    found = kafka.starting_offsets_json({"a": {0: 3}}, ["a", "b"], {"a": [0, 1], "b": [0]})
    assert found == '{"a": {"0": 3, "1": -2}, "b": {"0": -2}}'


def test_stream_without_messages_gives_an_empty_table(spark, scratch):
    from loglens.plans.streams import stream_revenue_by_category

    messages(spark, 0, 0).write.parquet(f"{scratch}/none/order_messages.parquet")
    assert stream_revenue_by_category(spark, scratch + "/none").collect() == []


def messages(spark, low, high):
    return spark.range(low, high, 1, 2).selectExpr(
        "CAST(NULL AS STRING) AS key", "'x 1.0.1.0 books x 1' AS value", "'orders' AS topic", "CAST(id % 2 AS INT) AS partition",
        "id DIV 2 AS offset", "TIMESTAMP'2024-02-01' AS timestamp")


def test_new_checkpoint_goes_on_from_saved_offsets(spark, scratch):
    log, kept = scratch + "/log", scratch + "/kept"
    write_topic_log(messages(spark, 0, 50), log, segment=10)
    assert copy_topic(spark, log, kept).count() == 50
    write_topic_log(messages(spark, 50, 80), log, segment=10)
    rows = copy_topic(spark, log, kept).collect()
    assert sorted((r.offset, r.partition) for r in rows) == [(n // 2, n % 2) for n in range(80)]
    assert copy_topic(spark, log, kept).count() == 80


def test_stop_before_offsets_are_saved_repeats_nothing(spark, scratch, monkeypatch):
    log, kept = scratch + "/log", scratch + "/kept"
    for low, high in ((0, 40), (40, 70)):
        write_topic_log(messages(spark, low, high), log)

        def stop(*_):
            raise RuntimeError("stopped")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(kafka, "save_offsets", stop)
            copy_topic(spark, log, kept)
        assert copy_topic(spark, log, kept).count() == high
    assert {r["count"] for r in copy_topic(spark, log, kept).groupBy("partition", "offset").count().collect()} == {1}


def test_log_is_read_from_the_start_offsets_on(spark, scratch):
    write_topic_log(messages(spark, 0, 100), scratch, segment=10)
    reader = TopicLogReader(scratch, {"orders": {"0": 37}})
    end = reader.latestOffset()
    assert end == {"orders": {"0": 50, "1": 50}}
    slices = reader.partitions(reader.initialOffset(), end)
    assert sorted(int(s.segment.rpartition("=")[2]) for s in slices if s.partition == 0) == [30, 40]
    assert sum(len(b) for s in slices for b in reader.read(s)) == 13 + 50
    assert TopicLogReader(scratch + "/none", {}).latestOffset() == {}


def test_late_orders_are_kept_apart_across_a_restart(spark, scratch):
    def at(clock):
        return int((dt.datetime.fromisoformat(f"2024-02-01T{clock}+00:00")).timestamp() * 1000)

    rows = [("09:59:00", "10:10:00", "1.00"), ("09:59:00", "10:10:01", "2.00"), ("09:00:00", "09:00:05", "4.00"), ("11:00:00", "11:00:01", "N/A")]
    for n, part in enumerate((rows[:2], rows[2:])):
        batch = spark.createDataFrame([(f"{at(o)} 1.0.1.0 books x {p}", "orders", 0, 10 * n + i, f"2024-02-01 {b}") for i, (o, b, p) in enumerate(part)],
                                      "value string, topic string, partition int, offset bigint, t string")
        batch.select("value", "topic", "partition", "offset", F.to_timestamp_ntz("t").alias("timestamp")).write.mode("append").parquet(f"{scratch}/order_messages.parquet")
        found = closed_hourly_revenue(spark, scratch, scratch + "/kept")
    assert {r.hour.hour: tuple(r)[1:] for r in found.collect()} == {9: (D("5.00"), 2, D("2.00"), 1), 11: (D("0.00"), 1, D("0.00"), 0)}


def test_alerts_on_missing_logouts_hold_across_restarts_and_late_lines(spark, scratch):
    def add(first, *events):
        # Game log lines made up for this test.
        lines = [(first + i, f"{kind}|2024年2月{day}日,星期四,{clock}|1.1.1.1|{name}|x|M|1|0|0") for i, (name, kind, day, clock) in enumerate(events)]
        spark.createDataFrame(lines, "line_id bigint, value string").write.mode("append").parquet(f"{scratch}/game_log.parquet")
        found = missing_logout_alerts(spark, scratch, scratch + "/kept").collect()
        assert all(r.alert_time - r.login_time == dt.timedelta(hours=12) for r in found)
        return sorted((r.username, r.login_time.hour) for r in found)

    assert add(0, ("on time", 2, 1, "08:00:00"), ("on time", 3, 1, "20:00:00"), ("late", 2, 1, "08:00:00"), ("twice", 2, 1, "07:00:00"),
               ("twice", 2, 1, "07:30:00"), ("twice", 3, 1, "07:30:00"), ("new", 2, 1, "19:00:00")) == [("late", 8)] + [("twice", 7)]
    assert add(10, ("late", 3, 1, "20:00:01"), ("new", 1, 2, "07:00:00"), ("new", 1, 2, "07:00:00")) == [("late", 8), ("new", 19), ("twice", 7)]
    # A line that comes last, but was written in time, takes its alert back.
    assert add(20, ("new", 3, 1, "23:00:00")) == [("late", 8), ("twice", 7)]

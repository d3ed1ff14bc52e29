"""Mixing and sharding."""

from pyspark.sql import functions as F

from loglens.llm.mixing import mix_sources, mix_stage
from loglens.llm.sharding import assign_shards, jump_shard, number_slots


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(4000).select(*[jump_shard(F.col("id"), n).alias(f"s{n}") for n in (1, 8, 9, 60)]).collect()
    assert {r.s1 for r in keys} == {0}
    assert all(r.s9 in (r.s8, 8) for r in keys)
    assert 300 < sum(r.s9 == 8 for r in keys) < 600
    assert {r.s60 for r in keys} == set(range(60))


def test_slots_have_no_gaps(spark):
    rows = assign_shards(spark.range(500).union(spark.range(100)).repartition(7), 4, "id")
    found = number_slots(rows, spark).collect()
    for shard in range(4):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert number_slots(rows.limit(0), spark).count() == 0


def test_sources_come_near_their_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 7)), source) for i, source in enumerate(["a"] * 3000 + ["b"] * 500 + ["c"] * 400 + [None] * 100)] + [(-1, None, "a"), (None, "", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, spark)
    assert mixed.count() == len(rows)
    found = mixed.groupBy("source").agg(F.sum("size").alias("size"), F.max("target").alias("target"), F.sum(F.col("size") * F.col("repeats")).alias("taken"), F.max("repeats").alias("most")).collect()
    assert sum(r.target for r in found) == sum(r.size for r in found) * 1.5
    for r in found:
        assert r.target <= 2 * r.size and r.most <= 2 and abs(r.taken - r.target) <= 14
    assert mix_stage(spark, docs, "").columns == docs.columns
    assert mix_sources(docs.limit(0), spark).count() == 0

"""Spread documents over shards by jump consistent hashing.

A document's key and the number of shards alone decide its shard; no ring or
lookup table is kept. When a shard is appended, a document either stays where
it was or moves into the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.session import materialize

SHARDS = 8
#: Jumps tried for every key; the few keys that need more go on from there.
FIRST_JUMPS = 48


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards`` - 1, of a key of any simple type.

    A key starts in shard 0 and jumps forward to ``(shard + 1) / r``, with ``r``
    drawn from (0, 1] by hashing the key and the jump's number, until it would
    leave the last shard. Null is a key like any other.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    seed = F.xxhash64(key.cast("string"))

    def jumps(first: int, last: int, state: Column) -> Column:
        def jump(at: Column, number: Column) -> Column:
            draw = F.shiftrightunsigned(F.xxhash64(seed, number), 33) + F.lit(1)
            ahead = F.floor((at["next"] + F.lit(1)) * F.lit(float(1 << 31)) / draw)
            return F.when(at["next"] < shards, F.struct(at["next"].alias("shard"), ahead.alias("next"))).otherwise(at)
        return F.aggregate(F.sequence(F.lit(first), F.lit(last)), state, jump)

    state = jumps(1, min(shards, FIRST_JUMPS), F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next")))
    if shards > FIRST_JUMPS:
        state = F.when(state["next"] < shards, jumps(FIRST_JUMPS + 1, shards, state)).otherwise(state)
    return state["shard"].cast("int")


def assign_shards(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id", into: str = "shard") -> DataFrame:
    """``docs`` with a column ``into`` naming each row's shard (replaced where it exists).

    Needs no shuffle. Rows with equal keys share a shard; an empty table stays empty.
    """
    return docs.withColumn(into, jump_shard(F.col(key), shards))


def number_slots(rows: DataFrame, spark: SparkSession, shard: str = "shard", into: str = "slot") -> DataFrame:
    """Number the rows of every shard from 0 without a gap.

    The rows are written once; each part as written is numbered on its own and
    shifted by what the parts before it hold. No task sees a whole shard, and
    equal rows get different slots. Pass narrow rows: they are shuffled once.
    """
    placed = materialize(rows.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")), spark, "slots")
    part = [F.col(shard), F.col("_part")]
    held = placed.groupBy(*part).agg(F.count("*").alias("_held"))
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = held.select(*part, F.coalesce(F.sum("_held").over(before), F.lit(0)).alias("_offset"))
    numbered = placed.withColumn("_at", F.row_number().over(Window.partitionBy(*part).orderBy("_row")))
    joined = numbered.join(offsets, [shard, "_part"])
    return joined.select(*[F.col(c) for c in rows.columns if c != into], (F.col("_offset") + F.col("_at") - 1).alias(into))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, key: str = "doc_id", rows_per_file: int = 1_000_000) -> None:
    """Write each shard to a folder ``shard=N`` below ``path``, which must not exist."""
    assign_shards(docs, shards, key).write.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard, slot, size and checksum of every document, and its shard if one more is appended.

    ``size`` is the text's UTF-8 bytes plus 1; a null text has none.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    rows = assign_shards(docs, SHARDS).select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", jump_shard(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))
    return number_slots(rows, spark).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def shard_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the shard that each belongs to."""
    return assign_shards(docs, SHARDS)
